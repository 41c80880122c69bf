"""Forecast, companions and yearly customers on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from shopvault.plans.history import active_customers
from shopvault.plans.products import companions, forecast_quarter


def test_forecast_uses_only_the_year_before(spark):
    rows = [("a", 1, "2024-07-01", 8.0), ("a", 1, "2025-06-30", 4.0), ("a", 1, "2025-07-01", 99.0), ("a", 2, "2024-06-30", 5.0), ("a", 3, "2025-07-02", 1.0)]
    facts = spark.createDataFrame(rows, "branch_code string, product_id long, day string, quantity double").withColumn("sale_date", F.to_date("day"))
    assert {r.product_id: r.quantity_forecast for r in forecast_quarter(facts, "2025-07-01").collect()} == {1: 3.0, 2: 0.0}


def test_companions_are_ranked_by_share_of_common_sales(spark):
    sales = {1: [1, 2, 9], 2: [1, 2, 9], 3: [3, 9], 4: [9], 5: [4]}
    baskets = spark.createDataFrame([("a", s, p) for s, ps in sales.items() for p in [*ps, ps[0]]], "branch_code string, sale_id long, product_id long")
    got = {(r.product_id, r.position): (r.companion_id, r.sales_together, r.affinity) for r in companions(baskets, 1).collect()}
    assert got == {(1, 1): (2, 2, 1.0), (2, 1): (1, 2, 1.0), (3, 1): (9, 1, 0.25), (9, 1): (1, 2, 0.5)}


def test_a_customer_counts_once_in_the_weeks_that_follow(spark):
    monday = dt.date(2024, 1, 1)
    visits = spark.createDataFrame([(1, monday + dt.timedelta(weeks=w), c) for w, c in ((0, 1), (0, 2), (2, 1), (4, 3))], "branch_key long, week_start date, customer_key long")
    stored = visits.groupBy("branch_key", "week_start").agg(F.hll_sketch_agg("customer_key", F.lit(12)).alias("customers"), F.lit(1).alias("run"))
    got = [round(r.customers_approx) for r in active_customers(stored, weeks=3).orderBy("week_start").collect()]
    assert got == [2, 2, 2, 1, 2]
