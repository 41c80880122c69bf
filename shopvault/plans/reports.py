"""Reports and reconciliations over clean rows, the warehouse and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvault import schemas
from shopvault.functions.calendar import iso_week, iso_year, week_start
from shopvault.functions.money import round_half_up
from shopvault.operators import mart as M
from shopvault.operators import warehouse as W
from shopvault.operators.cleaning import clean_tables
from shopvault.plans.incremental import SNAPSHOT_BEFORE
from shopvault.plans.ingest import CLEAN_ROWS_SQL, clean_rows_ctes
from shopvault.plans.load import build_warehouse, clean_rows, load_initial, read_fact_view, update_dimension
from shopvault.session import new_work_dir
from shopvault.sources.store import TableStore
from shopvault.sources.extracts import BranchRegistry, read_extracts

# Accuracy asked of approximate distinct counts (relative standard deviation of HyperLogLog++).
APPROX_RSD = 0.01


def _clean(spark: SparkSession, extracts_dir: str, tables: list[str], as_of=None):
    registry = BranchRegistry.read(spark, extracts_dir)
    ex = {t: df for t, df in read_extracts(spark, extracts_dir, as_of).items() if t in tables}
    return registry, clean_tables(ex, registry)


def sale_totals(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Each header with ``old_total``, the sum of its lines (0.00 without lines) and ``changed``."""
    sums = items.groupBy("branch_code", "sale_id").agg(F.sum("line_amount").alias("_sum"))
    joined = sales.select("branch_code", "sale_id", F.col("total_amount").alias("old_total")).join(sums, ["branch_code", "sale_id"], "left")
    return joined.select(
        "branch_code",
        "sale_id",
        "old_total",
        F.coalesce(F.col("_sum"), F.lit(0)).cast(schemas.AMOUNT).alias("total_amount"),
        F.col("_sum").isNull().alias("_no_lines"),
    ).withColumn("changed", F.col("old_total") != F.col("total_amount"))


def recompute_sale_totals(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Every clean header with its total reset to the sum of its clean lines (0.00 without lines)."""
    _, clean = _clean(spark, extracts_dir, ["customer", "product", "sale", "sale_item"])
    return sale_totals(clean["sale"], clean["sale_item"]).drop("_no_lines")


def header_line_reconciliation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per branch: clean headers, how many disagree with their lines, how many have none, total gap."""
    _, clean = _clean(spark, extracts_dir, ["customer", "product", "sale", "sale_item"])
    totals = sale_totals(clean["sale"], clean["sale_item"])
    return totals.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("changed")).alias("mismatched"),
        F.count_if(F.col("_no_lines")).alias("without_lines"),
        F.sum(F.abs(F.col("old_total") - F.col("total_amount"))).cast(T.DecimalType(18, 2)).alias("abs_difference"),
    )


def price_sale_items(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Clean lines repriced at their product's list price, one line per product and sale.

    The kept line per ``(branch, sale, product)`` is the one with the smallest
    ``sale_item_id``; ``line_amount`` = quantity x price, half up to cents.
    """
    _, clean = _clean(spark, extracts_dir, ["customer", "product", "sale", "sale_item"])
    first = clean["sale_item"].groupBy("branch_code", "sale_id", "product_id").agg(
        F.min(F.struct("sale_item_id", "quantity")).alias("_first")
    )
    prices = clean["product"].select("branch_code", "product_id", F.col("list_price").alias("unit_price"))
    priced = first.join(prices, ["branch_code", "product_id"])
    return priced.select(
        "branch_code",
        F.col("_first.sale_item_id").alias("sale_item_id"),
        "sale_id",
        "product_id",
        F.col("_first.quantity").alias("quantity"),
        "unit_price",
        round_half_up(F.col("_first.quantity") * F.col("unit_price"), 14, 2).alias("line_amount"),
    )


def mart_fact_reconciliation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per branch, fact totals beside the totals of the weekly mart that summarises them."""
    wh, registry = build_warehouse(spark, extracts_dir)
    facts = wh.read("fact_sale_item").groupBy("branch_key").agg(
        F.sum("line_amount").cast(T.DecimalType(18, 2)).alias("fact_revenue"),
        F.sum("quantity").cast(T.DecimalType(18, 3)).alias("fact_qty"),
        F.countDistinct("sale_id").cast("bigint").alias("fact_orders"),
    )
    mart = M.weekly_measures(M.dated_facts(wh.read("fact_sale_item"), wh.read("dim_date"))).groupBy("branch_key").agg(
        F.sum("revenue_total").cast(T.DecimalType(18, 2)).alias("mart_revenue"),
        F.sum("items_qty_total").cast(T.DecimalType(18, 3)).alias("mart_qty"),
        F.sum("orders_count").cast("bigint").alias("mart_orders"),
    )
    return facts.join(mart, "branch_key", "left").select(
        registry.code_of("branch_key").alias("branch_code"), "fact_revenue", "mart_revenue", "fact_qty", "mart_qty", "fact_orders", "mart_orders"
    )


def category_weekly_revenue(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Revenue, quantity and orders per branch, category and ISO week through the bridge.

    A fact counts once in every category of its product; facts of unlinked products
    count under a null category.
    """
    wh, registry = build_warehouse(spark, extracts_dir)
    dated = M.dated_facts(wh.read("fact_sale_item"), wh.read("dim_date"))
    cats = wh.read("bridge_product_category").join(wh.read("dim_category"), "category_key")
    linked = dated.join(cats.select("product_key", "category_id", "category_name"), "product_key", "left")
    return linked.groupBy(
        registry.code_of("branch_key").alias("branch_code"),
        "category_id",
        iso_year("full_date").alias("iso_year"),
        iso_week("full_date").alias("iso_week"),
    ).agg(
        F.first("category_name", ignorenulls=True).alias("category_name"),
        F.sum("line_amount").cast(T.DecimalType(18, 2)).alias("revenue"),
        F.sum("quantity").cast(T.DecimalType(18, 3)).alias("qty"),
        F.countDistinct("sale_id").cast("bigint").alias("orders"),
    )


def weekly_report_by_header(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Weekly report per week start and branch, averaging header totals at line grain.

    A sale with n lines weighs n times in ``avg_total_amount``; ``items_per_order`` is
    quantity over distinct sales as a double.
    """
    registry = BranchRegistry.read(spark, extracts_dir)
    clean = clean_rows(spark, extracts_dir, registry)
    wh = TableStore(spark, new_work_dir(spark, "warehouse"), new=True)
    load_initial(wh, clean, registry)
    facts = read_fact_view(wh, registry).join(clean["sale"].select("branch_code", "sale_id", "total_amount"), ["branch_code", "sale_id"])
    per_sale = facts.groupBy(week_start("sale_date").alias("week_start"), "branch_code", "sale_id").agg(
        F.sum("line_amount").alias("_rev"),
        F.sum("quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_lines"),
        F.first("total_amount").alias("_total"),
    )
    weekly = per_sale.groupBy("week_start", "branch_code").agg(
        F.sum("_rev").alias("_rev"),
        F.sum("_qty").alias("_qty"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("_total") * F.col("_lines")).alias("_weighted"),
        F.sum("_lines").alias("_lines"),
    )
    return weekly.select(
        "week_start",
        "branch_code",
        F.col("_rev").cast(schemas.MART_MONEY).alias("revenue"),
        F.col("_qty").cast(schemas.MART_QUANTITY).alias("qty"),
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("_weighted").cast("double") / F.col("_lines")).alias("avg_total_amount"),
        (F.col("_qty").cast("double") / F.col("orders")).alias("items_per_order"),
    )


def weekly_from_clean(clean: dict[str, DataFrame], registry: BranchRegistry) -> DataFrame:
    """Weekly measures straight from clean rows: every clean line is a fact."""
    lines = W.sale_lines(clean["sale_item"], clean["sale"], registry)
    return M.weekly_measures(lines, "sale_date", "branch_code", "customer_id")


def late_rows_affected_weeks(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Branch-weeks whose measures differ between the extracts before a moment and now."""
    tables = ["customer", "product", "sale", "sale_item"]
    registry, before_clean = _clean(spark, extracts_dir, tables, snapshot_before)
    _, after_clean = _clean(spark, extracts_dir, tables)
    keys = ["branch_code", "iso_year", "iso_week"]
    before = weekly_from_clean(before_clean, registry)
    after = weekly_from_clean(after_clean, registry)
    b = before.select(*keys, *[F.col(m).alias(f"b_{m}") for m in M.MEASURES])
    a = after.select(*keys, *[F.col(m).alias(f"a_{m}") for m in M.MEASURES])
    joined = b.join(a, keys, "full")
    differs = F.lit(False)
    for m in M.MEASURES:
        differs = differs | ~F.col(f"b_{m}").eqNullSafe(F.col(f"a_{m}"))
    return joined.where(differs).select(*keys, F.col("b_revenue_total").alias("revenue_before"), F.col("a_revenue_total").alias("revenue_after"))


def approx_weekly_distinct_counts(spark: SparkSession, extracts_dir: str, rsd: float = APPROX_RSD) -> DataFrame:
    """Weekly distinct orders and customers per branch estimated with HyperLogLog++.

    One aggregate with two sketches and no per-sale pre-aggregation: the sketches
    merge across tasks, so a dashboard scans the facts once.
    """
    wh, registry = build_warehouse(spark, extracts_dir)
    dated = M.dated_facts(wh.read("fact_sale_item"), wh.read("dim_date"))
    return dated.groupBy(
        registry.code_of("branch_key").alias("branch_code"), iso_year("full_date").alias("iso_year"), iso_week("full_date").alias("iso_week")
    ).agg(
        F.approx_count_distinct("sale_id", rsd).cast("double").alias("orders_approx"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers_approx"),
    )


def upsert_dimension_scd1(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Type 1 merge of current clean products into a snapshot's product dimension."""
    registry, old = _clean(spark, extracts_dir, ["product"], snapshot_before)
    _, new = _clean(spark, extracts_dir, ["product"])
    store = TableStore(spark, new_work_dir(spark, "warehouse"), new=True)
    store.create("dim_product", W.in_key_blocks("dim_product", W.build_dimension("dim_product", old["product"], registry)), divide_by=W.KEY_BLOCK)
    scratch = TableStore(spark, new_work_dir(spark, "changed-products"), new=True)
    changed = update_dimension(store, "dim_product", W.dimension_rows("product", new["product"], registry), scratch)
    marked = store.read("dim_product").join(changed.select("product_key", "action"), "product_key", "left")
    return marked.withColumn("action", F.coalesce("action", F.lit("unchanged")))


# Reconciliations in plain SQL (DuckDB) over clean rows.
SALE_TOTALS_SQL = CLEAN_ROWS_SQL + """,
sums AS (SELECT branch_code, sale_id, sum(line_amount) AS s FROM c_sale_item GROUP BY ALL),
t AS (SELECT h.branch_code, h.sale_id, h.total_amount AS old_total, CAST(coalesce(sums.s, 0) AS DECIMAL(14,2)) AS total_amount, sums.s IS NULL AS no_lines
    FROM c_sale h LEFT JOIN sums USING (branch_code, sale_id))
"""

RECOMPUTE_SALE_TOTALS_SQL = SALE_TOTALS_SQL + "SELECT branch_code, sale_id, old_total, total_amount, old_total <> total_amount AS changed FROM t"

HEADER_LINE_RECONCILIATION_SQL = SALE_TOTALS_SQL + """
SELECT branch_code, count(*) AS sales, count(*) FILTER (WHERE old_total <> total_amount) AS mismatched,
    count(*) FILTER (WHERE no_lines) AS without_lines, CAST(sum(abs(old_total - total_amount)) AS DECIMAL(18,2)) AS abs_difference
FROM t GROUP BY branch_code
"""

PRICE_SALE_ITEMS_SQL = CLEAN_ROWS_SQL + """,
firsts AS (SELECT * FROM (SELECT i.*, row_number() OVER (PARTITION BY branch_code, sale_id, product_id ORDER BY sale_item_id) AS rn FROM c_sale_item i) WHERE rn = 1)
SELECT f.branch_code, f.sale_item_id, f.sale_id, f.product_id, f.quantity, p.list_price AS unit_price,
    CAST(round(f.quantity * p.list_price, 2) AS DECIMAL(14,2)) AS line_amount
FROM firsts f JOIN c_product p ON p.branch_code = f.branch_code AND p.product_id = f.product_id
"""

UPSERT_DIMENSION_SCD1_SQL = "WITH " + clean_rows_ctes("o_", as_of=SNAPSHOT_BEFORE) + ",\n" + clean_rows_ctes("") + """,
dim AS (SELECT row_number() OVER (ORDER BY r.branch_key, p.product_id) AS product_key, r.branch_key, p.product_id, p.product_name, p.list_price
    FROM o_c_product p JOIN o_reg r USING (branch_code)),
inc AS (SELECT r.branch_key, p.product_id, p.product_name, p.list_price FROM c_product p JOIN reg r USING (branch_code)),
j AS (SELECT d.product_key, coalesce(d.branch_key, i.branch_key) AS branch_key, coalesce(d.product_id, i.product_id) AS product_id,
        CASE WHEN i.product_id IS NOT NULL THEN i.product_name ELSE d.product_name END AS product_name,
        CASE WHEN i.product_id IS NOT NULL THEN i.list_price ELSE d.list_price END AS list_price,
        CASE WHEN d.product_key IS NULL THEN 'inserted'
             WHEN i.product_id IS NOT NULL AND (d.product_name IS DISTINCT FROM i.product_name OR d.list_price IS DISTINCT FROM i.list_price) THEN 'updated'
             ELSE 'unchanged' END AS action
    FROM dim d FULL JOIN inc i ON d.branch_key = i.branch_key AND d.product_id = i.product_id)
SELECT CAST(coalesce(product_key, (SELECT max(product_key) FROM dim) + row_number() OVER (PARTITION BY product_key IS NULL ORDER BY branch_key, product_id)) AS BIGINT)
    AS product_key, branch_key, product_id, product_name, list_price, action FROM j
"""

CATEGORY_WEEKLY_REVENUE_SQL = CLEAN_ROWS_SQL + """,
facts AS (SELECT i.branch_code, i.sale_id, i.product_id, i.quantity, i.line_amount, s.sale_date
    FROM c_sale_item i JOIN c_sale s ON s.branch_code = i.branch_code AND s.sale_id = i.sale_id),
linked AS (SELECT f.*, l.category_id, k.category_name FROM facts f
    LEFT JOIN c_product_category l ON l.branch_code = f.branch_code AND l.product_id = f.product_id
    LEFT JOIN c_category k ON k.branch_code = l.branch_code AND k.category_id = l.category_id)
SELECT branch_code, category_id, CAST(isoyear(sale_date) AS INTEGER) AS iso_year, CAST(week(sale_date) AS INTEGER) AS iso_week,
    min(category_name) AS category_name, CAST(sum(line_amount) AS DECIMAL(18,2)) AS revenue, CAST(sum(quantity) AS DECIMAL(18,3)) AS qty,
    count(DISTINCT sale_id) AS orders
FROM linked GROUP BY branch_code, category_id, isoyear(sale_date), week(sale_date)
"""


def _weekly_ctes(p: str) -> str:
    return f""",
{p}facts AS (SELECT i.branch_code, i.sale_id, i.quantity, i.line_amount, s.sale_date, s.customer_id
    FROM {p}c_sale_item i JOIN {p}c_sale s ON s.branch_code = i.branch_code AND s.sale_id = i.sale_id),
{p}w AS (SELECT branch_code, CAST(isoyear(sale_date) AS INTEGER) AS iso_year, CAST(week(sale_date) AS INTEGER) AS iso_week,
    CAST(sum(line_amount * 100) AS HUGEINT) AS cents, CAST(sum(quantity * 1000) AS HUGEINT) AS millis,
    count(DISTINCT sale_id) AS n, count(DISTINCT customer_id) AS customers FROM {p}facts GROUP BY ALL),
{p}weekly AS (SELECT branch_code, iso_year, iso_week, CAST(cents / 100 AS DECIMAL(16,2)) AS revenue_total,
    CAST(millis / 1000 AS DECIMAL(16,3)) AS items_qty_total, n, customers,
    (2 * cents + n) // (2 * n) AS avg_check_cents, (2 * millis + n) // (2 * n) AS avg_items_millis FROM {p}w)"""


LATE_ROWS_AFFECTED_WEEKS_SQL = "WITH " + clean_rows_ctes("o_", as_of=SNAPSHOT_BEFORE) + ",\n" + clean_rows_ctes("") + _weekly_ctes("o_") + _weekly_ctes("") + """
SELECT coalesce(a.branch_code, b.branch_code) AS branch_code, coalesce(a.iso_year, b.iso_year) AS iso_year, coalesce(a.iso_week, b.iso_week) AS iso_week,
    b.revenue_total AS revenue_before, a.revenue_total AS revenue_after
FROM o_weekly b FULL JOIN weekly a ON a.branch_code = b.branch_code AND a.iso_year = b.iso_year AND a.iso_week = b.iso_week
WHERE a.branch_code IS NULL OR b.branch_code IS NULL OR a.revenue_total <> b.revenue_total OR a.items_qty_total <> b.items_qty_total
    OR a.n <> b.n OR a.customers <> b.customers OR a.avg_check_cents <> b.avg_check_cents OR a.avg_items_millis <> b.avg_items_millis
"""
