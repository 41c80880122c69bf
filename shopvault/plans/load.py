"""Warehouse loads: the initial load and the jobs that expose each of its steps.

The initial load writes, in dependency order, ``dim_branch``, ``dim_date``, the
customer, product and category dimensions, the bridge and the fact. Dimensions are
written first and re-read, which fixes their keys before anything refers to them.
Key uniqueness and reference checks run inside each write job (a violation fails
the job before it commits), so no extra pass over the data is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvault import schemas
from shopvault.operators import warehouse as W
from shopvault.operators.changes import upsert_dimension
from shopvault.operators.cleaning import clean_tables, latest_versions
from shopvault.plans.ingest import CLEAN_ROWS_SQL, clean_tables_from, ingest
from shopvault.session import new_work_dir
from shopvault.sources.extracts import BranchRegistry, read_extract, read_extracts, without_row_ids
from shopvault.sources.store import TableStore

BOUNDS = T.StructType([T.StructField("min_date", T.DateType()), T.StructField("max_date", T.DateType())])


def clean_rows(spark: SparkSession, extracts_dir: str, registry: BranchRegistry, as_of=None, staged: bool = True) -> dict[str, DataFrame]:
    """Clean rows of all six tables, staged ones without ``rowguid``.

    ``staged`` writes them once to a staging folder (the production path: every
    later stage reads written tables); otherwise they stay a lazy plan.
    """
    if not staged:
        return clean_tables(read_extracts(spark, extracts_dir, as_of), registry)
    return clean_tables_from(ingest_for_load(spark, extracts_dir, registry, as_of))


def ingest_for_load(spark: SparkSession, extracts_dir: str, registry: BranchRegistry, as_of=None, tables: list[str] = schemas.BRANCH_TABLE_ORDER) -> TableStore:
    """Clean and rejected rows of ``tables`` in a new staging folder, without ``rowguid``."""
    extracts = {t: read_extract(spark, extracts_dir, t, as_of) for t in tables}
    store = TableStore(spark, new_work_dir(spark, "staging"), new=True)
    ingest(without_row_ids(extracts), registry, store, verify_keys=False)
    return store


def fixed_bounds(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """Sale date bounds computed once and held as a one-row literal."""
    row = W.sale_date_bounds(sales).first()
    lo, hi = row["min_date"], row["max_date"]
    return spark.createDataFrame([(lo, hi)], BOUNDS)


def load_initial(store: TableStore, clean: dict[str, DataFrame], registry: BranchRegistry) -> dict[str, int]:
    """Build the whole warehouse into an empty ``store``; returns rows written per table."""
    if not store.is_empty():
        raise ValueError(f"destination {store.root} is not empty; use an incremental load")
    spark = store.spark
    written = {}
    with store.transaction():
        written["dim_branch"] = store.create("dim_branch", registry.dim_branch(spark))
        written["dim_date"] = store.create("dim_date", W.dim_date(fixed_bounds(spark, clean["sale"])))
        for name, (table, *_rest) in W.DIMENSIONS.items():
            written[name] = store.create(name, W.in_key_blocks(name, W.build_dimension(name, clean[table], registry)), divide_by=W.KEY_BLOCK)
        dims = store.read_all(["dim_date", "dim_customer", "dim_product", "dim_category"])
        bridge = W.bridge_pairs(clean["product_category"], dims["dim_product"], dims["dim_category"], registry)
        written["bridge_product_category"] = store.create("bridge_product_category", bridge.select("product_key", "category_key"))
        resolved = W.resolved_sale_lines(clean["sale_item"], clean["sale"], registry, dims, strict=True)
        stored = [c for c in schemas.WAREHOUSE["fact_sale_item"].fieldNames() if c != "fact_key"]
        facts = W.key_all_facts(resolved.select(*stored, "sale_date"), W.sale_line_offsets(clean["sale_item"], clean["sale"], registry))
        written["fact_sale_item"] = store.create("fact_sale_item", W.monthly_fact_rows(facts), divide_by=W.FACT_MONTH)
    return written


def update_dimension(store: TableStore, name: str, incoming: DataFrame, scratch: TableStore) -> DataFrame:
    """Bring a stored dimension up to date with ``incoming`` natural rows; returns the changed and new rows with their ``action``.

    Only these rows are written, to ``scratch``, and then the key ranges of the dimension that they
    lie in. Keys of existing rows stay.
    """
    _, id_col, attrs, key = W.DIMENSIONS[name]
    merged = upsert_dimension(store.read(name), incoming, ["branch_key", id_col], attrs, key)
    scratch.create(name, merged.where("action <> 'unchanged'"))
    changed = scratch.read(name)
    blocks = sorted(r[0] for r in changed.select(W.key_block(name)).distinct().collect())
    if blocks:
        kept = store.read(name, blocks).join(changed.select(key), key, "left_anti")
        store.replace_parts(name, W.in_key_blocks(name, kept.unionByName(changed.drop("action"))), blocks)
    return changed


def build_warehouse(spark: SparkSession, extracts_dir: str, as_of=None, max_load_order: int | None = None, staged: bool = True):
    """Load a new warehouse from the extracts; returns ``(store, registry)``."""
    registry = BranchRegistry.read(spark, extracts_dir, max_load_order)
    clean = clean_rows(spark, extracts_dir, registry, as_of, staged)
    store = TableStore(spark, new_work_dir(spark, "warehouse"), new=True)
    load_initial(store, clean, registry)
    return store, registry


def read_fact_view(store: TableStore, registry: BranchRegistry) -> DataFrame:
    dims = store.read_all(["dim_date", "dim_customer", "dim_product"])
    return W.fact_view(store.read("fact_sale_item"), dims, registry)


# ---- jobs over the extracts -----------------------------------------------------


def initial_warehouse_load(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Build the warehouse from all clean rows into a new folder; return its facts with natural columns."""
    store, registry = build_warehouse(spark, extracts_dir)
    return read_fact_view(store, registry)


def dim_branch_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Branch dimension: one row per registered branch, keyed by registration order."""
    return BranchRegistry.read(spark, extracts_dir).dim_branch(spark)


def _lazy_clean(spark: SparkSession, extracts_dir: str, tables: list[str], as_of=None):
    registry = BranchRegistry.read(spark, extracts_dir)
    extracts = {t: read_extract(spark, extracts_dir, t, as_of) for t in tables}
    return registry, clean_tables(extracts, registry)


def clean_sales(spark: SparkSession, extracts_dir: str, as_of=None) -> DataFrame:
    """Clean sale headers of all registered branches (a lazy plan)."""
    return _lazy_clean(spark, extracts_dir, ["customer", "sale"], as_of)[1]["sale"]


def sale_date_bounds(spark: SparkSession, extracts_dir: str, as_of=None) -> DataFrame:
    """Earliest and latest clean sale date over all registered branches."""
    _, clean = _lazy_clean(spark, extracts_dir, ["customer", "sale"], as_of)
    return W.sale_date_bounds(clean["sale"])


def dim_date_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Calendar dimension: every day between the clean sale date bounds."""
    _, clean = _lazy_clean(spark, extracts_dir, ["customer", "sale"])
    return W.dim_date(W.sale_date_bounds(clean["sale"]))


def latest_row_versions(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Latest version of every product row per ``(branch_code, product_id)``, all branch codes kept."""
    return latest_versions(read_extract(spark, extracts_dir, "product"), ["branch_code", "product_id"])


def _dimension_job(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    table = W.DIMENSIONS[name][0]
    registry, clean = _lazy_clean(spark, extracts_dir, [table])
    return W.build_dimension(name, clean[table], registry)


def dim_customer_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Customer dimension over clean customers, including those who never bought."""
    return _dimension_job(spark, extracts_dir, "dim_customer")


def dim_product_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Product dimension over clean products with their current list price."""
    return _dimension_job(spark, extracts_dir, "dim_product")


def dim_category_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Category dimension over clean categories; names are kept exactly."""
    return _dimension_job(spark, extracts_dir, "dim_category")


def bridge_product_category_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Distinct product-category key pairs of clean links, with their branch ids."""
    registry, clean = _lazy_clean(spark, extracts_dir, ["category", "product", "product_category"])
    dim_product = W.build_dimension("dim_product", clean["product"], registry)
    dim_category = W.build_dimension("dim_category", clean["category"], registry)
    return W.bridge_pairs(clean["product_category"], dim_product, dim_category, registry)


def fact_sale_item_build(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Fact rows by join semantics alone: latest versions of registered branches, no value checks.

    Lines without a header, with a null or unknown customer, or with an unknown
    product drop out; quantities and prices are carried as given.
    """
    registry = BranchRegistry.read(spark, extracts_dir)
    latest = {
        t: latest_versions(read_extract(spark, extracts_dir, t).where(registry.is_registered()), ["branch_code", *schemas.BRANCH_KEYS[t]])
        for t in ["customer", "product", "sale", "sale_item"]
    }
    customers = latest["customer"].select("branch_code", "customer_id").withColumn("_c", F.lit(True))
    products = latest["product"].select("branch_code", "product_id", "list_price")
    lines = W.sale_lines(latest["sale_item"], latest["sale"], registry)
    joined = lines.join(customers, ["branch_code", "customer_id"]).join(products, ["branch_code", "product_id"])
    keyed = W.key_facts(joined)
    return keyed.select(
        "fact_key", "branch_code", "sale_id", "sale_item_id", "sale_date", "customer_id", "product_id", "quantity", "unit_price", "list_price", "line_amount"
    )


def _dimension_sql(table: str, id_col: str, attrs: str, key: str) -> str:
    return CLEAN_ROWS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY r.branch_key, c.{id_col}) AS BIGINT) AS {key}, r.branch_key, c.{id_col}, {attrs}
FROM c_{table} c JOIN reg r USING (branch_code)
"""


# Dimensions in plain SQL (DuckDB): one row per clean (branch, id), keyed in (branch_key, id) order.
DIM_CUSTOMER_BUILD_SQL = _dimension_sql("customer", "customer_id", "c.customer_name", "customer_key")
DIM_PRODUCT_BUILD_SQL = _dimension_sql("product", "product_id", "c.product_name, c.list_price", "product_key")
DIM_CATEGORY_BUILD_SQL = _dimension_sql("category", "category_id", "c.category_name", "category_key")

DIM_BRANCH_BUILD_SQL = "SELECT DISTINCT CAST(load_order AS BIGINT) AS branch_key, branch_code FROM branch_site WHERE branch_code IS NOT NULL"

SALE_DATE_BOUNDS_SQL = CLEAN_ROWS_SQL + "SELECT min(sale_date) AS min_date, max(sale_date) AS max_date FROM c_sale"

DIM_DATE_BUILD_SQL = CLEAN_ROWS_SQL + """,
b AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM c_sale),
d AS (SELECT CAST(g AS DATE) AS full_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g))
SELECT CAST(d.full_date - b.lo + 1 AS BIGINT) AS date_key, d.full_date, CAST(year(d.full_date) AS INTEGER) AS year,
    CAST(month(d.full_date) AS INTEGER) AS month, CAST(day(d.full_date) AS INTEGER) AS day FROM d, b
"""

INITIAL_WAREHOUSE_LOAD_SQL = CLEAN_ROWS_SQL + """,
dc AS (SELECT row_number() OVER (ORDER BY r.branch_key, c.customer_id) AS customer_key, c.branch_code, c.customer_id FROM c_customer c JOIN reg r USING (branch_code)),
dp AS (SELECT row_number() OVER (ORDER BY r.branch_key, p.product_id) AS product_key, p.branch_code, p.product_id, p.list_price FROM c_product p JOIN reg r USING (branch_code)),
b AS (SELECT min(sale_date) AS lo FROM c_sale)
SELECT CAST(row_number() OVER (ORDER BY r.branch_key, i.sale_id, i.sale_item_id) AS BIGINT) AS fact_key, r.branch_key,
    CAST(s.sale_date - b.lo + 1 AS BIGINT) AS date_key, CAST(dc.customer_key AS BIGINT) AS customer_key, CAST(dp.product_key AS BIGINT) AS product_key,
    i.branch_code, i.sale_id, i.sale_item_id, s.sale_date, s.customer_id, i.product_id, i.quantity, i.unit_price, dp.list_price, i.line_amount
FROM c_sale_item i JOIN c_sale s ON s.branch_code = i.branch_code AND s.sale_id = i.sale_id
JOIN reg r ON r.branch_code = i.branch_code
JOIN dc ON dc.branch_code = i.branch_code AND dc.customer_id = s.customer_id
JOIN dp ON dp.branch_code = i.branch_code AND dp.product_id = i.product_id, b
"""

LATEST_ROW_VERSIONS_SQL = """
SELECT branch_code, product_id, product_name, list_price, rowguid, modifieddate FROM (
    SELECT t.*, row_number() OVER (PARTITION BY branch_code, product_id ORDER BY modifieddate DESC, rowguid DESC) AS rn FROM shop_product t) WHERE rn = 1
"""

BRIDGE_PRODUCT_CATEGORY_BUILD_SQL = CLEAN_ROWS_SQL + """,
dp AS (SELECT row_number() OVER (ORDER BY r.branch_key, p.product_id) AS product_key, p.branch_code, p.product_id FROM c_product p JOIN reg r USING (branch_code)),
dk AS (SELECT row_number() OVER (ORDER BY r.branch_key, k.category_id) AS category_key, k.branch_code, k.category_id FROM c_category k JOIN reg r USING (branch_code))
SELECT DISTINCT CAST(dp.product_key AS BIGINT) AS product_key, CAST(dk.category_key AS BIGINT) AS category_key, l.branch_code, l.product_id, l.category_id
FROM c_product_category l JOIN dp ON dp.branch_code = l.branch_code AND dp.product_id = l.product_id
JOIN dk ON dk.branch_code = l.branch_code AND dk.category_id = l.category_id
"""

# Join semantics only: latest versions of registered branches, no value checks.
FACT_SALE_ITEM_BUILD_SQL = CLEAN_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY r.branch_key, i.sale_id, i.sale_item_id) AS BIGINT) AS fact_key, i.branch_code, i.sale_id, i.sale_item_id,
    s.sale_date, s.customer_id, i.product_id, i.quantity, i.unit_price, p.list_price, i.line_amount
FROM l_sale_item i JOIN l_sale s ON s.branch_code = i.branch_code AND s.sale_id = i.sale_id
JOIN reg r ON r.branch_code = i.branch_code
JOIN l_customer c ON c.branch_code = i.branch_code AND c.customer_id = s.customer_id
JOIN l_product p ON p.branch_code = i.branch_code AND p.product_id = i.product_id
"""
