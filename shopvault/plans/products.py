"""Reports about products and categories: chain-wide categories, baskets, and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvault.functions.calendar import as_date
from shopvault.plans.ingest import CLEAN_ROWS_SQL
from shopvault.plans.load import build_warehouse, read_fact_view
from shopvault.sources.store import TableStore

PRODUCT = ["branch_code", "product_id"]


def chain_name(name: Column) -> Column:
    """A category's name for the whole chain: lower case, single spaces inside and none around."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def map_chain_categories(wh: TableStore) -> DataFrame:
    """Write and return the table ``chain_category``: the chain category of every ``category_key``."""
    wh.replace("chain_category", wh.read("dim_category").select("category_key", chain_name(F.col("category_name")).alias("category_name")))
    return wh.read("chain_category")


def chain_category_sales(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Monthly sales of each category over all branches, however these number and spell it."""
    wh, _ = build_warehouse(spark, extracts_dir)
    named = wh.read("bridge_product_category").join(map_chain_categories(wh), "category_key").select("product_key", "category_name").distinct()
    days = wh.read("dim_date").select("date_key", F.trunc("full_date", "month").alias("sale_month"))
    # A sale's lines are summed per product first, then per category, so what is joined and counted shrinks at each step.
    per_product = wh.read("fact_sale_item").join(days, "date_key").groupBy("branch_key", "sale_id", "sale_month", "product_key").agg(F.sum("line_amount").alias("revenue"), F.sum("quantity").alias("qty"))
    per_sale = per_product.join(named, "product_key", "left").groupBy("category_name", "sale_month", "branch_key", "sale_id").agg(F.sum("revenue").alias("revenue"), F.sum("qty").alias("qty"))
    per_branch = per_sale.groupBy("category_name", "sale_month", "branch_key").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("qty").alias("qty"))
    return per_branch.groupBy("category_name", "sale_month").agg(
        F.count("*").alias("branches_count"),
        F.sum("orders").alias("orders_count"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue_total"),
        F.sum("qty").cast("decimal(18,3)").alias("items_qty_total"),
    )


def companions(baskets: DataFrame, count: int = 5) -> DataFrame:
    """For every product of ``branch_code, sale_id, product_id``, the products most typically in the same sale.

    ``affinity``: sales with both, as a share of the sales with either. Pairs are formed inside one sale, which
    holds a handful of products; a product that is in most sales makes no large group.
    """
    held = baskets.distinct()
    sales = held.groupBy(*PRODUCT).agg(F.count("*").alias("sales"))
    others = held.withColumnRenamed("product_id", "companion_id")
    pairs = held.join(others, ["branch_code", "sale_id"]).where("product_id < companion_id").groupBy(*PRODUCT, "companion_id").agg(F.count("*").alias("sales_together"))
    either = F.col("sales") + F.col("companion_sales") - F.col("sales_together")
    rated = (
        pairs.join(sales, PRODUCT)
        .join(sales.select("branch_code", F.col("product_id").alias("companion_id"), F.col("sales").alias("companion_sales")), ["branch_code", "companion_id"])
        .select(*PRODUCT, "companion_id", "sales_together", (F.col("sales_together") / either).alias("affinity"))
    )
    values = ["sales_together", "affinity"]
    both = rated.union(rated.select("branch_code", F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), *values))
    best = Window.partitionBy(*PRODUCT).orderBy(F.desc("affinity"), "companion_id")
    return both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= count).select(*PRODUCT, "position", "companion_id", *values)


def bought_together(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The five products most typically bought together with each product of a branch."""
    wh, registry = build_warehouse(spark, extracts_dir)
    return companions(read_fact_view(wh, registry).select("branch_code", "sale_id", "product_id"))


def forecast_quarter(facts: DataFrame, start) -> DataFrame:
    """Expected quantity of each product in the three months from ``start`` on: a quarter of the past year's.

    A whole year holds every season once and evens out chance in rarely sold products, which are most of them.
    Products last sold before that are expected to sell nothing. Facts from ``start`` on have no influence.
    """
    start = as_date(start)
    past = facts.where(F.col("sale_date") < F.lit(start))
    recent = F.when(F.col("sale_date") >= F.add_months(F.lit(start), -12), F.col("quantity"))
    return past.groupBy(*PRODUCT).agg((F.coalesce(F.sum(recent), F.lit(0)).cast("double") / 4).alias("quantity_forecast"))


FORECAST_START = dt.date(2025, 7, 1)


def product_demand_forecast(spark: SparkSession, extracts_dir: str, start=FORECAST_START) -> DataFrame:
    """How much of each product every branch will sell in the quarter from ``start`` on."""
    wh, registry = build_warehouse(spark, extracts_dir)
    return forecast_quarter(read_fact_view(wh, registry), start)


# ---- result SQL (DuckDB) --------------------------------------------------------

_FACTS_SQL = CLEAN_ROWS_SQL + """,
f AS (SELECT i.branch_code, i.sale_id, i.sale_item_id, i.product_id, i.quantity, i.line_amount, s.sale_date FROM c_sale_item i JOIN c_sale s USING (branch_code, sale_id))"""

CHAIN_CATEGORY_SALES_SQL = _FACTS_SQL + """,
n AS (SELECT DISTINCT l.branch_code, l.product_id, lower(regexp_replace(trim(k.category_name, ' '), ' +', ' ', 'g')) AS category_name
    FROM c_product_category l JOIN c_category k USING (branch_code, category_id))
SELECT category_name, CAST(date_trunc('month', sale_date) AS DATE), count(DISTINCT branch_code), count(DISTINCT (branch_code, sale_id)), sum(line_amount), sum(quantity)
FROM f LEFT JOIN n USING (branch_code, product_id) GROUP BY 1, 2
"""

BOUGHT_TOGETHER_SQL = _FACTS_SQL + """,
b AS (SELECT DISTINCT branch_code, sale_id, product_id FROM f),
n AS (SELECT branch_code, product_id, count(*) AS sales FROM b GROUP BY ALL),
p AS (SELECT x.branch_code, x.product_id, y.product_id AS companion_id, count(*) AS together FROM b x JOIN b y USING (branch_code, sale_id) WHERE x.product_id <> y.product_id GROUP BY ALL),
a AS (SELECT p.*, together / (x.sales + y.sales - together) AS affinity FROM p JOIN n x USING (branch_code, product_id)
    JOIN n y ON y.branch_code = p.branch_code AND y.product_id = p.companion_id)
SELECT branch_code, product_id, row_number() OVER (PARTITION BY branch_code, product_id ORDER BY affinity DESC, companion_id) AS position, companion_id, together, affinity
FROM a QUALIFY position <= 5
"""
