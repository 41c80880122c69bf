"""Integrity and housekeeping jobs over the extracts and the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvault import schemas
from shopvault.functions.calendar import iso_week, iso_year
from shopvault.operators import quality as Q
from shopvault.operators.mart import WEEK_PART, in_week_parts
from shopvault.operators.references import WAREHOUSE_REFERENCES, dependants, rows_to_delete
from shopvault.operators.warehouse import DIMENSIONS, FACT_MONTH, KEY_BLOCK, in_key_blocks, monthly_fact_rows
from shopvault.plans.ingest import CLEAN_ROWS_SQL
from shopvault.plans.load import build_warehouse
from shopvault.plans.mart import refresh_weeks
from shopvault.session import new_work_dir
from shopvault.sources.extracts import read_extract, read_extracts
from shopvault.sources.store import TableStore

# Price threshold of the example delete job.
DELETE_PRICE_AT_LEAST = "20.00"


def _named_extracts(spark: SparkSession, extracts_dir: str) -> dict[str, DataFrame]:
    return {schemas.EXTRACT_NAMES[t]: df for t, df in read_extracts(spark, extracts_dir).items()}


def check_not_null(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Null counts per extract table and column; every column is required."""
    return Q.check_not_null(_named_extracts(spark, extracts_dir))


def check_unique(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Primary-key values occurring more than once in the extracts, repeats and versions included."""
    parts = []
    for table in schemas.BRANCH_TABLE_ORDER:
        keys = schemas.BRANCH_KEYS[table]
        dup = Q.check_unique(read_extract(spark, extracts_dir, table), ["branch_code", *keys])
        parts.append(
            dup.select(
                F.lit(schemas.EXTRACT_NAMES[table]).alias("table_name"),
                "branch_code",
                F.col(keys[0]).alias("key_id"),
                (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("bigint")).alias("key_id2"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_domain(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Rows breaking non-negative money and positive quantity rules, per table and column."""
    tables = {schemas.EXTRACT_NAMES[t]: read_extract(spark, extracts_dir, t) for t in ["product", "sale", "sale_item"]}
    rules = [(schemas.EXTRACT_NAMES[t], c, r) for t, c, r in schemas.BRANCH_DOMAIN_RULES]
    return Q.check_domain(tables, rules)


def check_foreign_key(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Orphan references per reference, matched within the branch; any parent version counts."""
    ex = read_extracts(spark, extracts_dir)
    parts = []
    for child, col, parent, parent_col in schemas.BRANCH_REFERENCES:
        res = Q.check_foreign_key(ex[child], ex[parent], [("branch_code", "branch_code"), (col, parent_col)], ["branch_code", col])
        parts.append(res.select(F.lit(f"{child}.{col}").alias("reference"), "orphan_rows", "missing_ids"))
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Row count of every table of a freshly loaded warehouse."""
    wh, _ = build_warehouse(spark, extracts_dir)
    return Q.table_row_counts(wh.read_all(schemas.WAREHOUSE_ORDER))


def latest_restores(spark: SparkSession, extracts_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent restore runs (largest ids) from the restore log."""
    log = spark.read.schema(schemas.RESTORE_LOG).parquet(f"{extracts_dir.rstrip('/')}/restore_log.parquet")
    return Q.latest_restores(log, n)


#: The restore log's counter for each table that it counts.
LOGGED_TABLES = {
    "customer": "customers_inserted",
    "product": "products_inserted",
    "category": "categories_inserted",
    "sale": "sales_inserted",
    "sale_item": "sale_items_inserted",
}


def restore_log_audit(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """What each restore run logged against what it wrote, per table; runs that were never logged included."""
    folder = extracts_dir.rstrip("/")
    log = spark.read.schema(schemas.RESTORE_LOG).parquet(f"{folder}/restore_log.parquet")
    written = spark.read.schema("restore_id bigint, table_name string, row_id bigint").parquet(f"{folder}/restore_row.parquet")
    return Q.audit_restores(log, written, LOGGED_TABLES)


RESET_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType())]
)


def reset_branch(db: TableStore, branch_code: str) -> dict[str, tuple[int, int]]:
    """Rewrite the six operational tables of ``db`` without one branch's rows.

    Returns ``{table: (rows_before, rows_after)}``; other branches' rows are unchanged.
    """
    out = {}
    names = [schemas.EXTRACT_NAMES[t] for t in schemas.BRANCH_TABLE_ORDER]
    current = db.read_all(names)
    before = Q.table_row_counts(current).collect()
    counts = {r["table_name"]: int(r["row_count"]) for r in before}
    with db.transaction():
        for name, df in Q.without_branch(current, branch_code).items():
            out[name] = (counts[name], db.replace(name, df))
    return out


def delete_rows_with_cascade(spark: SparkSession, extracts_dir: str, price_at_least: str = DELETE_PRICE_AT_LEAST) -> DataFrame:
    """Delete products priced at or above a threshold: blocked while facts use them, cascading to the bridge."""
    wh, _ = build_warehouse(spark, extracts_dir)
    predicate = F.col("list_price") >= F.lit(price_at_least).cast(schemas.MONEY)
    outcome, dim, bridge = Q.delete_with_cascade(
        wh.read("dim_product"), predicate, "product_key", wh.read("fact_sale_item"), wh.read("bridge_product_category")
    )
    snapshot = TableStore(spark, new_work_dir(spark, "deletes"), new=True)
    snapshot.create("outcome", outcome)
    with wh.transaction():
        wh.replace("bridge_product_category", bridge)
        wh.replace("dim_product", in_key_blocks("dim_product", dim), divide_by=KEY_BLOCK)
    return snapshot.read("outcome")


#: First column of each table, which names a row; links are named by both of their columns.
ROW_KEYS = {t: [s.fieldNames()[0]] for t, s in (schemas.WAREHOUSE | schemas.MART).items()} | {"bridge_product_category": ["product_key", "category_key"]}


def delete_rows(source: TableStore, target: TableStore, start: str, condition: Column, cascade: bool) -> dict[str, int]:
    """Delete the rows of a warehouse table that meet ``condition``; returns rows lost per dependent table.

    The tables that lose rows are written to ``target`` without them, all together or none; ``target`` may be
    ``source`` itself. With ``cascade`` everything that refers to a deleted row goes too, otherwise rows in use stay.
    """
    names = dependants(start, WAREHOUSE_REFERENCES)
    tables = source.read_all(names)
    gone = rows_to_delete(tables, start, tables[start].where(condition), WAREHOUSE_REFERENCES, cascade)
    scratch = TableStore(source.spark, new_work_dir(source.spark, "deleted-rows"), new=True)
    with scratch.transaction():
        lost = {name: scratch.create(name, rows.select(*ROW_KEYS[name])) for name, rows in gone.items()}
    with target.transaction():
        for name in (n for n, rows in lost.items() if rows):
            kept = tables[name].join(scratch.read(name), ROW_KEYS[name], "left_anti").select(*tables[name].columns)
            if name == "fact_sale_item":
                days = source.read("dim_date").select("date_key", F.col("full_date").alias("sale_date"))
                target.replace(name, monthly_fact_rows(kept.join(days, "date_key")), divide_by=FACT_MONTH)
            elif name == "fact_week_sales":
                target.replace(name, in_week_parts(kept), divide_by=WEEK_PART)
            elif name in DIMENSIONS:
                target.replace(name, in_key_blocks(name, kept), divide_by=KEY_BLOCK)
            else:
                target.replace(name, kept)
    return {name: lost.get(name, 0) for name in names}


#: Example requests: a closed branch, a year, a branch's customers, cheap products, a branch's categories.
DELETE_REQUESTS = [
    ("dim_branch", "branch_code = 'mill'"),
    ("dim_date", "year = 2022"),
    ("dim_customer", "branch_key = (hill)"),
    ("dim_product", "list_price < 5.00"),
    ("dim_category", "branch_key = (lake)"),
]


def delete_with_dependants(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Rows that each warehouse table loses by the example requests, with rows in use kept or deleted as well."""
    wh, registry = build_warehouse(spark, extracts_dir)
    refresh_weeks(wh, wh, wh.read("dim_date").select(iso_year("full_date").alias("iso_year"), iso_week("full_date").alias("iso_week")))
    rows = []
    for start, condition in DELETE_REQUESTS:
        for code in ("hill", "lake"):
            condition = condition.replace(f"({code})", str(registry.keys.get(code, "null")))
        # Each request meets the untouched tables, so its result goes to a store of its own.
        plain, full = (delete_rows(wh, TableStore(spark, new_work_dir(spark, "after-delete"), new=True), start, F.expr(condition), cascade) for cascade in (False, True))
        rows += [(start, name, plain[name], full[name]) for name in plain]
    return spark.createDataFrame(rows, "start_table string, table_name string, plain_deleted bigint, full_deleted bigint")


# Checks in plain SQL (DuckDB) over the raw extracts.
CHECK_DOMAIN_SQL = """
SELECT * FROM (
    SELECT 'shop_product' AS table_name, 'list_price' AS rule, count(*) FILTER (WHERE list_price < 0) AS bad_rows FROM shop_product
    UNION ALL SELECT 'shop_sale', 'total_amount', count(*) FILTER (WHERE total_amount < 0) FROM shop_sale
    UNION ALL SELECT 'shop_sale_item', 'quantity', count(*) FILTER (WHERE quantity <= 0) FROM shop_sale_item
    UNION ALL SELECT 'shop_sale_item', 'unit_price', count(*) FILTER (WHERE unit_price < 0) FROM shop_sale_item
    UNION ALL SELECT 'shop_sale_item', 'line_amount', count(*) FILTER (WHERE line_amount < 0) FROM shop_sale_item
) WHERE bad_rows > 0
"""

LATEST_RESTORES_SQL = "SELECT * FROM restore_log ORDER BY id DESC LIMIT 5"

CHECK_NOT_NULL_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{schemas.EXTRACT_NAMES[t]}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {schemas.EXTRACT_NAMES[t]}"
    for t in schemas.BRANCH_TABLE_ORDER
    for c in schemas.extract_schema(t).fieldNames()
) + ") WHERE null_rows > 0"

CHECK_UNIQUE_SQL = "\nUNION ALL ".join(
    f"SELECT '{schemas.EXTRACT_NAMES[t]}' AS table_name, branch_code, {schemas.BRANCH_KEYS[t][0]} AS key_id, "
    f"{schemas.BRANCH_KEYS[t][1] if len(schemas.BRANCH_KEYS[t]) > 1 else 'CAST(NULL AS BIGINT)'} AS key_id2, count(*) AS row_count "
    f"FROM {schemas.EXTRACT_NAMES[t]} GROUP BY ALL HAVING count(*) > 1"
    for t in schemas.BRANCH_TABLE_ORDER
)

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL ".join(
    f"SELECT '{child}.{col}' AS reference, count(*) AS orphan_rows, count(DISTINCT (c.branch_code, c.{col})) AS missing_ids "
    f"FROM shop_{child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM shop_{parent} p WHERE p.branch_code = c.branch_code AND p.{pcol} = c.{col})"
    for child, col, parent, pcol in schemas.BRANCH_REFERENCES
)

TABLE_ROW_COUNTS_SQL = CLEAN_ROWS_SQL + """,
b AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM c_sale)
SELECT 'dim_branch' AS table_name, (SELECT count(*) FROM branch_site) AS row_count
UNION ALL SELECT 'dim_date', (SELECT hi - lo + 1 FROM b)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM c_customer)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM c_product)
UNION ALL SELECT 'dim_category', (SELECT count(*) FROM c_category)
UNION ALL SELECT 'bridge_product_category', (SELECT count(*) FROM c_product_category)
UNION ALL SELECT 'fact_sale_item', (SELECT count(*) FROM c_sale_item)
"""

RESTORE_LOG_AUDIT_SQL = """
WITH written AS (SELECT restore_id, table_name, count(*) AS n FROM (SELECT DISTINCT * FROM restore_row)
    WHERE table_name IN ('customer', 'product', 'category', 'sale', 'sale_item') GROUP BY ALL),
keys AS (SELECT id, t AS table_name FROM (SELECT id FROM restore_log UNION SELECT restore_id FROM written),
    (VALUES ('customer'), ('product'), ('category'), ('sale'), ('sale_item')) AS names(t)),
found AS (SELECT k.id, k.table_name, l.branch_code, coalesce(w.n, 0) AS written, CAST(CASE k.table_name
    WHEN 'customer' THEN customers_inserted WHEN 'product' THEN products_inserted WHEN 'category' THEN categories_inserted
    WHEN 'sale' THEN sales_inserted ELSE sale_items_inserted END AS BIGINT) AS logged
FROM keys k LEFT JOIN restore_log l ON l.id = k.id
LEFT JOIN written w ON w.restore_id = k.id AND w.table_name = k.table_name)
SELECT id, table_name, branch_code, logged, written,
    CASE WHEN logged IS NULL THEN 'unlogged' WHEN logged = written THEN 'match' ELSE 'mismatch' END FROM found
"""

# Counts of the example delete requests. Facts are f; w holds the weeks of each branch.
DELETE_WITH_DEPENDANTS_SQL = CLEAN_ROWS_SQL + """,
f AS (SELECT i.branch_code, i.product_id, s.customer_id, s.sale_date FROM c_sale_item i JOIN c_sale s USING (branch_code, sale_id)),
w AS (SELECT DISTINCT branch_code, isoyear(sale_date), week(sale_date) FROM f),
days AS (SELECT CAST(unnest(generate_series((SELECT min(sale_date) FROM c_sale), (SELECT max(sale_date) FROM c_sale), INTERVAL 1 DAY)) AS DATE) AS d),
l AS (SELECT DISTINCT branch_code, product_id, category_id FROM c_product_category),
mill AS (SELECT (SELECT count(*) FROM c_customer WHERE branch_code = 'mill') AS customers, (SELECT count(*) FROM c_product WHERE branch_code = 'mill') AS products,
    (SELECT count(*) FROM c_category WHERE branch_code = 'mill') AS categories, (SELECT count(*) FROM reg WHERE branch_code = 'mill') AS branches),
cheap AS (SELECT branch_code, product_id FROM c_product WHERE list_price < 5),
free AS (SELECT * FROM cheap WHERE (branch_code, product_id) NOT IN (SELECT (branch_code, product_id) FROM f))
SELECT 'dim_branch' AS start_table, 'dim_branch' AS table_name, CASE WHEN customers + products + categories = 0 THEN branches ELSE 0 END AS plain_deleted, branches AS full_deleted FROM mill
UNION ALL SELECT 'dim_branch', 'dim_customer', 0, customers FROM mill
UNION ALL SELECT 'dim_branch', 'dim_product', 0, products FROM mill
UNION ALL SELECT 'dim_branch', 'dim_category', 0, categories FROM mill
UNION ALL SELECT 'dim_branch', 'bridge_product_category', 0, count(*) FROM l WHERE branch_code = 'mill'
UNION ALL SELECT 'dim_branch', 'fact_sale_item', 0, count(*) FROM f WHERE branch_code = 'mill'
UNION ALL SELECT 'dim_branch', 'fact_week_sales', 0, count(*) FROM w WHERE branch_code = 'mill'
UNION ALL SELECT 'dim_date', 'dim_date', count(*) FILTER (WHERE d NOT IN (SELECT sale_date FROM f)), count(*) FROM days WHERE year(d) = 2022
UNION ALL SELECT 'dim_date', 'fact_sale_item', 0, count(*) FROM f WHERE year(sale_date) = 2022
UNION ALL SELECT 'dim_customer', 'dim_customer', count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM f WHERE branch_code = 'hill')), count(*) FROM c_customer WHERE branch_code = 'hill'
UNION ALL SELECT 'dim_customer', 'fact_sale_item', 0, count(*) FROM f WHERE branch_code = 'hill'
UNION ALL SELECT 'dim_product', 'dim_product', (SELECT count(*) FROM free), (SELECT count(*) FROM cheap)
UNION ALL SELECT 'dim_product', 'bridge_product_category', (SELECT count(*) FROM l JOIN free USING (branch_code, product_id)), (SELECT count(*) FROM l JOIN cheap USING (branch_code, product_id))
UNION ALL SELECT 'dim_product', 'fact_sale_item', 0, (SELECT count(*) FROM f JOIN cheap USING (branch_code, product_id))
UNION ALL SELECT 'dim_category', 'dim_category', count(*), count(*) FROM c_category WHERE branch_code = 'lake'
UNION ALL SELECT 'dim_category', 'bridge_product_category', count(*), count(*) FROM l WHERE branch_code = 'lake'
"""
