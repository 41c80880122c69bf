"""Reports over time: prices and discounts, customers who come back, and revenue as it was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.functions.calendar import iso_week, iso_year, utc_date, week_start
from shopvault.operators.cleaning import latest_versions
from shopvault.operators.replay import known_revenue, line_clean_spans
from shopvault.operators.warehouse import sale_month
from shopvault.plans.ingest import CLEAN_ROWS_SQL
from shopvault.plans.load import build_warehouse, read_fact_view
from shopvault.sources.extracts import BranchRegistry, read_extract, read_extracts
from shopvault.sources.store import TableStore

PRODUCT = ["branch_code", "product_id"]


def product_price_history(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Periods in which a product kept its name and list price, without gaps from its first version on.

    Versions without a valid price are left out. The last period has no end.
    """
    registry = BranchRegistry.read(spark, extracts_dir)
    versions = read_extract(spark, extracts_dir, "product").where(registry.is_registered() & (F.col("list_price") >= 0))
    versions = latest_versions(versions, [*PRODUCT, "modifieddate"], "rowguid")
    in_time = Window.partitionBy(*PRODUCT).orderBy("modifieddate")
    value = F.struct("product_name", "list_price")
    starts = versions.withColumn("_starts", ~F.lag(value).over(in_time).eqNullSafe(value)).where("_starts")
    ends = F.lead("modifieddate").over(in_time)
    periods = starts.select(*PRODUCT, "product_name", "list_price", F.col("modifieddate").alias("valid_from"), ends.alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def prices_on_days(sold: DataFrame, prices: DataFrame) -> DataFrame:
    """``branch_code, product_id, sale_date, price``: the list price in force at the end of each day in ``sold``.

    ``prices`` holds price changes: ``branch_code, product_id, valid_from, list_price``. Days of sale and price
    changes of a product are sorted together and the last price is carried forward; days before the first change
    take the first price. A product has at most one row for each day, so a product that is in most sales is no
    larger a group than others.
    """
    zone = sold.sparkSession.conf.get("spark.sql.session.timeZone")
    days = sold.select(*PRODUCT, F.col("sale_date").alias("day")).distinct().withColumns({"changed": F.lit(None).cast("timestamp"), "price": F.lit(None).cast(schemas.MONEY)})
    changes = prices.select(*PRODUCT, utc_date("valid_from", zone).alias("day"), F.col("valid_from").alias("changed"), F.col("list_price").alias("price"))
    in_time = Window.partitionBy(*PRODUCT).orderBy("day", F.col("changed").asc_nulls_last())
    later = in_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.coalesce(F.last("price", ignorenulls=True).over(earlier), F.first("price", ignorenulls=True).over(later))
    return days.union(changes).withColumn("price", carried).where("changed is null").select(*PRODUCT, F.col("day").alias("sale_date"), "price")


def weekly_discounts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Revenue per branch and ISO week against the list prices in force at the end of each day of sale."""
    wh, registry = build_warehouse(spark, extracts_dir)
    facts = read_fact_view(wh, registry).drop("list_price")
    priced = facts.join(prices_on_days(facts, product_price_history(spark, extracts_dir)), [*PRODUCT, "sale_date"])
    listed = F.round(F.col("quantity") * F.col("price"), 2)
    weekly = priced.groupBy("branch_code", iso_year("sale_date").alias("iso_year"), iso_week("sale_date").alias("iso_week")).agg(
        F.count("*").alias("lines_count"),
        F.count_if(F.col("unit_price") < F.col("price")).alias("discounted_lines"),
        F.sum("line_amount").cast(schemas.MART_MONEY).alias("revenue_total"),
        F.sum(listed).cast(schemas.MART_MONEY).alias("list_total"),
    )
    return weekly.withColumn("discount_total", (F.col("list_total") - F.col("revenue_total")).cast(schemas.MART_MONEY))


def revenue_as_known(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """How each month's revenue changed afterwards: what the warehouse would have held at every month end."""
    registry = BranchRegistry.read(spark, extracts_dir)
    return known_revenue(line_clean_spans(read_extracts(spark, extracts_dir), registry, monthly=True))


#: Size of a visitor summary: the standard error of an estimate is about 1.1 %.
SUMMARY_BITS = 13
ACTIVE_WEEKS = 52


def renew_visitor_summaries(wh: TableStore, weeks: DataFrame | None = None) -> None:
    """Store one summary of the customers of each branch and week, from the facts.

    ``weeks`` (``week_start``) limits the work to weeks with new facts. Newer summaries are appended and count
    instead of earlier ones.
    """
    days = wh.read("dim_date").select("date_key", week_start("full_date").alias("week_start"))
    months = None
    if weeks is not None:
        weeks = weeks.select("week_start").distinct()
        days = days.join(weeks, "week_start", "left_semi")
        ends = weeks.select(F.explode(F.array("week_start", F.date_add("week_start", 6))).alias("day")).select(sale_month("day")).distinct()
        months = [r[0] for r in ends.collect()]
    run = (wh.read("visitor_summary").agg(F.max("run")).first()[0] or 0) + 1 if wh.exists("visitor_summary") else 1
    facts = wh.read("fact_sale_item", months).join(days, "date_key")
    summary = F.hll_sketch_agg("customer_key", F.lit(SUMMARY_BITS)).alias("customers")
    wh.append("visitor_summary", facts.groupBy("branch_key", "week_start").agg(summary).withColumn("run", F.lit(run)))


def active_customers(summaries: DataFrame, weeks: int = ACTIVE_WEEKS) -> DataFrame:
    """Estimated distinct customers of each branch in the ``weeks`` weeks up to each week, from the summaries alone."""
    newest = summaries.groupBy("branch_key", "week_start").agg(F.max_by("customers", "run").alias("customers"))
    span = newest.groupBy("branch_key").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    all_weeks = span.select("branch_key", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    number = F.datediff("week_start", F.lit("2000-01-03").cast("date"))
    recent = Window.partitionBy("branch_key").orderBy(number).rangeBetween(-7 * (weeks - 1), 0)
    counted = all_weeks.join(newest, ["branch_key", "week_start"], "left").withColumn("seen", F.hll_union_agg("customers").over(recent))
    return counted.select("branch_key", "week_start", F.hll_sketch_estimate("seen").cast("double").alias("customers_approx"))


def yearly_active_customers(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Estimated distinct customers of the past 52 weeks, per branch and ISO week."""
    wh, registry = build_warehouse(spark, extracts_dir)
    renew_visitor_summaries(wh)
    return active_customers(wh.read("visitor_summary")).select(
        registry.code_of("branch_key").alias("branch_code"), iso_year("week_start").alias("iso_year"), iso_week("week_start").alias("iso_week"), "customers_approx"
    )


def customer_retention(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """How many customers of each month's first buyers come back in later months, and what they spend."""
    wh, registry = build_warehouse(spark, extracts_dir)
    month = F.trunc("sale_date", "month").alias("month")
    # One row per customer and month from here on, so no customer is a large group.
    monthly = read_fact_view(wh, registry).groupBy("branch_code", "customer_id", month).agg(F.sum("line_amount").alias("spent"))
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("branch_code", "customer_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = joined.groupBy("branch_code", "cohort_month", since).agg(F.count("*").alias("active_customers"), F.sum("spent").cast(schemas.MART_MONEY).alias("revenue_total"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("branch_code", "cohort_month"))
    return active.select("branch_code", "cohort_month", "months_since", size.alias("cohort_customers"), "active_customers", "revenue_total")


_FACTS_SQL = CLEAN_ROWS_SQL + """,
facts AS (SELECT i.*, s.sale_date, s.customer_id FROM c_sale_item i JOIN c_sale s USING (branch_code, sale_id))"""

_PERIODS_SQL = """,
versions AS (SELECT DISTINCT branch_code, product_id, product_name, list_price, modifieddate FROM shop_product
    WHERE list_price >= 0 AND branch_code IN (SELECT branch_code FROM reg)),
starts AS (SELECT * FROM versions QUALIFY lag((product_name, list_price)) OVER (PARTITION BY branch_code, product_id ORDER BY modifieddate)
    IS DISTINCT FROM (product_name, list_price)),
periods AS (SELECT branch_code, product_id, product_name, list_price, modifieddate AS valid_from,
    lead(modifieddate) OVER (PARTITION BY branch_code, product_id ORDER BY modifieddate) AS valid_to FROM starts)"""

PRODUCT_PRICE_HISTORY_SQL = CLEAN_ROWS_SQL + _PERIODS_SQL + " SELECT *, valid_to IS NULL FROM periods"

WEEKLY_DISCOUNTS_SQL = _FACTS_SQL + _PERIODS_SQL + """,
priced AS (SELECT f.*, coalesce(
    (SELECT arg_max(p.list_price, p.valid_from) FROM periods p
        WHERE p.branch_code = f.branch_code AND p.product_id = f.product_id AND p.valid_from < f.sale_date + INTERVAL 1 DAY),
    (SELECT arg_min(p.list_price, p.valid_from) FROM periods p WHERE p.branch_code = f.branch_code AND p.product_id = f.product_id)) AS price FROM facts f)
SELECT branch_code, CAST(isoyear(sale_date) AS INTEGER) AS y, CAST(week(sale_date) AS INTEGER) AS w, count(*), count(*) FILTER (unit_price < price),
    sum(line_amount), sum(round(quantity * price, 2)), sum(round(quantity * price, 2)) - sum(line_amount)
FROM priced GROUP BY branch_code, y, w
"""

CUSTOMER_RETENTION_SQL = _FACTS_SQL + """,
firsts AS (SELECT branch_code, customer_id, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort FROM facts GROUP BY ALL),
sizes AS (SELECT branch_code, cohort, count(*) AS n FROM firsts GROUP BY ALL)
SELECT branch_code, cohort, CAST(date_diff('month', cohort, sale_date) AS INTEGER) AS since, any_value(n), count(DISTINCT customer_id), sum(line_amount)
FROM facts JOIN firsts USING (branch_code, customer_id) JOIN sizes USING (branch_code, cohort) GROUP BY branch_code, cohort, since
"""

# The clean lines at the end of every month, and where their sums changed, in plain SQL (DuckDB).
REVENUE_AS_KNOWN_SQL = """
WITH t AS (SELECT min(modifieddate) AS lo, max(modifieddate) AS hi FROM (SELECT modifieddate FROM shop_customer UNION ALL SELECT modifieddate FROM shop_product
    UNION ALL SELECT modifieddate FROM shop_sale UNION ALL SELECT modifieddate FROM shop_sale_item)),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', lo), hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM t),
reg AS (SELECT branch_code FROM branch_site),
c AS (SELECT m, v.* FROM months, shop_customer v WHERE modifieddate < m + INTERVAL 1 MONTH AND branch_code IN (FROM reg)
    QUALIFY row_number() OVER (PARTITION BY m, branch_code, customer_id ORDER BY modifieddate DESC) = 1),
p AS (SELECT m, v.* FROM months, shop_product v WHERE modifieddate < m + INTERVAL 1 MONTH AND branch_code IN (FROM reg)
    QUALIFY row_number() OVER (PARTITION BY m, branch_code, product_id ORDER BY modifieddate DESC) = 1),
s AS (SELECT m, v.* FROM months, shop_sale v WHERE modifieddate < m + INTERVAL 1 MONTH AND branch_code IN (FROM reg)
    QUALIFY row_number() OVER (PARTITION BY m, branch_code, sale_id ORDER BY modifieddate DESC) = 1),
i AS (SELECT m, v.* FROM months, shop_sale_item v WHERE modifieddate < m + INTERVAL 1 MONTH AND branch_code IN (FROM reg)
    QUALIFY row_number() OVER (PARTITION BY m, branch_code, sale_item_id ORDER BY modifieddate DESC) = 1),
f AS (SELECT i.m, i.branch_code, CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month, sum(i.line_amount) AS revenue, count(*) AS n
    FROM i JOIN s USING (m, branch_code, sale_id) JOIN c USING (m, branch_code, customer_id) JOIN p USING (m, branch_code, product_id)
    WHERE i.quantity > 0 AND i.unit_price >= 0 AND i.line_amount >= 0 AND s.total_amount >= 0 AND c.customer_name IS NOT NULL AND p.list_price >= 0 GROUP BY ALL),
grid AS (SELECT branch_code, sale_month, m, coalesce(revenue, 0) AS revenue, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT branch_code, sale_month FROM f) CROSS JOIN months LEFT JOIN f USING (branch_code, sale_month, m)),
d AS (SELECT *, coalesce(lag(revenue) OVER w, 0) AS old_revenue, coalesce(lag(n) OVER w, 0) AS old_n FROM grid WINDOW w AS (PARTITION BY branch_code, sale_month ORDER BY m))
SELECT branch_code, sale_month, m, CAST(revenue AS DECIMAL(16,2)), n, CAST(revenue - old_revenue AS DECIMAL(16,2)) FROM d WHERE revenue <> old_revenue OR n <> old_n
"""
