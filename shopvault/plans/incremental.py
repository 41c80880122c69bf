"""Incremental loads: append what is new in the extracts to an existing warehouse.

Steps run in dependency order: branches, dates, customers, products, categories,
bridge, facts. Each step anti-joins the incoming clean rows against the warehouse as
it is now and appends the rest with keys above those already issued, so

* a second run appends nothing;
* a run that stopped after some of its writes can simply run again: the finished
  steps now find nothing new, the others do their work, and the warehouse ends as
  if the first run had not stopped.

All tables of a load are published together: a load that fails or is refused leaves the
warehouse as it was. A regular load starts from the rows that changed since the last one
(:func:`load_changes`) and only cleans these and what depends on them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvault import schemas
from shopvault.functions.calendar import utc_date
from shopvault.operators import incremental as I
from shopvault.operators import replay
from shopvault.operators import warehouse as W
from shopvault.operators.changes import affected_ids, row_ids, with_referred_rows
from shopvault.operators.cleaning import clean_tables
from shopvault.plans.ingest import clean_rows_ctes, clean_tables_from, ingest
from shopvault.plans.load import build_warehouse, fixed_bounds
from shopvault.sources.extracts import BranchRegistry, read_extracts, without_row_ids
from shopvault.session import new_work_dir
from shopvault.sources.store import TableStore

# Default moment that splits the extracts into an already-loaded snapshot and later arrivals.
SNAPSHOT_BEFORE = "2025-07-01T00:00:00Z"

COUNT_NAMES = ["new_dates", "new_customers", "new_products", "new_categories", "new_bridge", "new_facts"]
COUNTS_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in COUNT_NAMES])
_DIM_COUNT = {"dim_customer": "new_customers", "dim_product": "new_products", "dim_category": "new_categories"}


def load_incremental(
    store: TableStore,
    clean: dict[str, DataFrame],
    registry: BranchRegistry,
    match: str = "sale_product",
    steps: list[str] | None = None,
    after_write: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Append new rows of every warehouse table; returns rows appended per count name.

    ``steps`` limits the run to some tables (by warehouse table name); ``after_write``
    is called with each table name once its rows are written. The tables are published together.
    """
    with store.transaction():
        return _append_new_rows(store, clean, registry, match, set(steps or schemas.WAREHOUSE_ORDER), after_write or (lambda _name: None))


def _append_new_rows(store: TableStore, clean: dict[str, DataFrame], registry: BranchRegistry, match: str, wanted: set[str], done: Callable[[str], None]) -> dict[str, int]:
    spark = store.spark
    counts = {"new_branches": 0, **{n: 0 for n in COUNT_NAMES}}
    if "dim_branch" in wanted:
        counts["new_branches"] = store.append("dim_branch", I.new_branches(registry, spark, store.read("dim_branch")))
        done("dim_branch")
    if "dim_date" in wanted:
        counts["new_dates"] = store.append("dim_date", I.new_dates(fixed_bounds(spark, clean["sale"]), store.read("dim_date")))
        done("dim_date")
    for name, (table, *_rest) in W.DIMENSIONS.items():
        if name in wanted:
            new = I.new_dimension_rows(name, clean[table], registry, store.read(name))
            counts[_DIM_COUNT[name]] = store.append(name, W.in_key_blocks(name, new))
            done(name)
    dims = store.read_all(["dim_date", "dim_customer", "dim_product", "dim_category"])
    if "bridge_product_category" in wanted:
        bridge = I.new_bridge(clean["product_category"], dims["dim_product"], dims["dim_category"], store.read("bridge_product_category"), registry)
        counts["new_bridge"] = store.append("bridge_product_category", bridge.select("product_key", "category_key"))
        done("bridge_product_category")
    if "fact_sale_item" in wanted:
        facts = I.new_facts(clean["sale_item"], clean["sale"], registry, dims, store.read("fact_sale_item"), match)
        counts["new_facts"] = store.append("fact_sale_item", W.monthly_fact_rows(facts))
        done("fact_sale_item")
    return counts


def changed_clean_rows(store: TableStore, extracts: dict[str, DataFrame], registry: BranchRegistry, since) -> dict[str, DataFrame]:
    """Clean rows that versions from ``since`` on can add to the warehouse, with the rows that they refer to.

    Of a branch that the warehouse doesn't know yet, all rows count as changed.
    """
    spark = store.spark
    known = [r["branch_code"] for r in store.read("dim_branch").select("branch_code").collect()]
    recent = (F.col("modifieddate") >= F.lit(since).cast("timestamp")) | ~F.col("branch_code").isin(known)
    changed = {t: row_ids(df.where(registry.is_registered() & recent), t) for t, df in extracts.items()}
    held = {
        table: store.read(name).select(registry.code_of("branch_key").alias("branch_code"), id_col)
        for name, (table, id_col, *_rest) in W.DIMENSIONS.items()
    }
    scratch = TableStore(spark, new_work_dir(spark, "changed-rows"), new=True)
    with scratch.transaction():
        for table, ids in affected_ids(extracts, changed, held).items():
            scratch.create(f"ids_{table}", ids)
        ids = {t: scratch.read(f"ids_{t}") for t in extracts}
        ingest(with_referred_rows(without_row_ids(extracts), ids), registry, scratch, verify_keys=False, stored=False)
    return clean_tables_from(scratch)


def last_change(extracts: dict[str, DataFrame]) -> dt.datetime:
    """The moment of the newest row version in any extract."""
    newest = [df.agg(F.max(F.unix_micros("modifieddate"))).first()[0] or 0 for df in extracts.values()]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=max(newest))


def load_changes(store: TableStore, extracts: dict[str, DataFrame], registry: BranchRegistry, since, match: str = "sale_product") -> dict[str, int]:
    """Incremental load of what changed from ``since`` on: the same result as a load of all rows."""
    return load_incremental(store, changed_clean_rows(store, extracts, registry, since), registry, match)


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([tuple(int(counts[n]) for n in COUNT_NAMES)], COUNTS_SCHEMA)


def snapshot_then_incremental(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE, match: str = "sale_product"):
    """Load the extracts as they stood before ``snapshot_before``, then what changed since.

    Returns ``(store, registry, counts)``.
    """
    store, registry = build_warehouse(spark, extracts_dir, as_of=snapshot_before)
    counts = load_changes(store, read_extracts(spark, extracts_dir), registry, snapshot_before, match)
    return store, registry, counts


# ---- jobs over the extracts -----------------------------------------------------


def incremental_warehouse_load(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Six counts of rows an incremental load appends after a snapshot load."""
    _store, _registry, counts = snapshot_then_incremental(spark, extracts_dir, snapshot_before)
    return counts_frame(spark, counts)


def _snapshot_dimension(spark, extracts_dir, name: str, snapshot_before, max_load_order=None):
    table = W.DIMENSIONS[name][0]
    registry = BranchRegistry.read(spark, extracts_dir)
    old_registry = registry.restricted(max_load_order) if max_load_order else registry
    old = clean_tables(read_extracts(spark, extracts_dir, None if max_load_order else snapshot_before), old_registry)[table]
    new = clean_tables(read_extracts(spark, extracts_dir), registry)[table]
    existing = W.build_dimension(name, old, old_registry)
    return I.new_dimension_rows(name, new, registry, existing)


def new_customers(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Customers absent from a snapshot's customer dimension, keyed after it; renames ignored."""
    return _snapshot_dimension(spark, extracts_dir, "dim_customer", snapshot_before)


def new_products(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Products absent from a snapshot's product dimension, keyed after it; price changes ignored."""
    return _snapshot_dimension(spark, extracts_dir, "dim_product", snapshot_before)


def new_categories(spark: SparkSession, extracts_dir: str, loaded_up_to: int = 6) -> DataFrame:
    """Categories of all branches absent from a dimension built for branches with ``load_order <= loaded_up_to``."""
    return _snapshot_dimension(spark, extracts_dir, "dim_category", None, max_load_order=loaded_up_to)


def new_dates(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Calendar days to add when the sale-date span grows, keyed after a snapshot's calendar."""
    registry = BranchRegistry.read(spark, extracts_dir)
    tables = ["customer", "sale"]
    old = clean_tables({t: df for t, df in read_extracts(spark, extracts_dir, snapshot_before).items() if t in tables}, registry)
    new = clean_tables({t: df for t, df in read_extracts(spark, extracts_dir).items() if t in tables}, registry)
    existing = W.dim_date(W.sale_date_bounds(old["sale"]))
    return I.new_dates(W.sale_date_bounds(new["sale"]), existing)


def new_bridge_links(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Bridge pairs absent from a snapshot's bridge, resolved after new products and categories."""
    registry = BranchRegistry.read(spark, extracts_dir)
    tables = ["category", "product", "product_category"]
    old = clean_tables({t: df for t, df in read_extracts(spark, extracts_dir, snapshot_before).items() if t in tables}, registry)
    new = clean_tables({t: df for t, df in read_extracts(spark, extracts_dir).items() if t in tables}, registry)
    old_product = W.build_dimension("dim_product", old["product"], registry)
    old_category = W.build_dimension("dim_category", old["category"], registry)
    bridge = W.bridge_pairs(old["product_category"], old_product, old_category, registry)
    product = old_product.unionByName(I.new_dimension_rows("dim_product", new["product"], registry, old_product))
    category = old_category.unionByName(I.new_dimension_rows("dim_category", new["category"], registry, old_category))
    return I.new_bridge(new["product_category"], product, category, bridge, registry)


def _new_facts_job(spark: SparkSession, extracts_dir: str, match: str, snapshot_before) -> DataFrame:
    store, registry = build_warehouse(spark, extracts_dir, as_of=snapshot_before)
    clean = changed_clean_rows(store, read_extracts(spark, extracts_dir), registry, snapshot_before)
    load_incremental(store, clean, registry, match, steps=["dim_branch", "dim_date", "dim_customer", "dim_product"])
    dims = store.read_all(["dim_date", "dim_customer", "dim_product"])
    facts = I.new_facts(clean["sale_item"], clean["sale"], registry, dims, store.read("fact_sale_item"), match)
    return facts.select(
        "fact_key", "branch_code", "sale_id", "sale_item_id", "sale_date", "customer_id", "product_id", "quantity", "unit_price", "list_price", "line_amount"
    )


def new_facts_by_sale_product(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Lines to append after a snapshot load, known when their sale already has a fact for the product."""
    return _new_facts_job(spark, extracts_dir, "sale_product", snapshot_before)


def new_facts_by_line(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Lines to append after a snapshot load, known by their (branch, sale, line) key."""
    return _new_facts_job(spark, extracts_dir, "line", snapshot_before)


ONBOARDING_SCHEMA = T.StructType(
    [
        T.StructField("branch_code", T.StringType()),
        T.StructField("branch_key", T.LongType()),
        T.StructField("new_customers", T.LongType()),
        T.StructField("new_products", T.LongType()),
        T.StructField("new_categories", T.LongType()),
        T.StructField("new_facts", T.LongType()),
    ]
)


def branch_onboarding_load(spark: SparkSession, extracts_dir: str, loaded_up_to: int = 10) -> DataFrame:
    """Load branches with ``load_order <= loaded_up_to``, then incrementally register and load the rest.

    Reports per newly registered branch the rows appended for it.
    """
    store, old_registry = build_warehouse(spark, extracts_dir, max_load_order=loaded_up_to)
    registry = BranchRegistry.read(spark, extracts_dir)
    known = set(old_registry.keys)
    extracts = read_extracts(spark, extracts_dir)
    # The first load has seen all versions of its branches; of branches that are new to the warehouse, all rows are looked at.
    clean = changed_clean_rows(store, extracts, registry, last_change(extracts))
    before = {n: store.read(n).agg(F.max(k)).first()[0] or 0 for n, k in [("dim_customer", "customer_key"), ("dim_product", "product_key"), ("dim_category", "category_key"), ("fact_sale_item", "fact_key")]}
    load_incremental(store, clean, registry, match="line")
    added = {
        n: store.read(n).where(F.col(k) > before[n]).groupBy("branch_key").agg(F.count(F.lit(1)).alias(c))
        for n, k, c in [("dim_customer", "customer_key", "new_customers"), ("dim_product", "product_key", "new_products"), ("dim_category", "category_key", "new_categories"), ("fact_sale_item", "fact_key", "new_facts")]
    }
    branches = store.read("dim_branch").where(~F.col("branch_code").isin(list(known)) if known else F.lit(True))
    out = branches
    for df in added.values():
        out = out.join(df, "branch_key", "left")
    return out.select(
        "branch_code",
        "branch_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["new_customers", "new_products", "new_categories", "new_facts"]],
    )


def daily_increment_replay(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """New and total facts per UTC day when arrivals after a snapshot are loaded day by day (by line).

    The snapshot's lines are loaded first, then all later days in one catch-up run.
    """
    registry = BranchRegistry.read(spark, extracts_dir)
    extracts = read_extracts(spark, extracts_dir)
    cut = dt.datetime.fromisoformat(str(snapshot_before).replace("Z", "+00:00"))
    snapshot_day = (cut - dt.timedelta(microseconds=1)).date()
    day = F.max(utc_date("modifieddate", spark.conf.get("spark.sql.session.timeZone")))
    last_day = max((d for df in extracts.values() if (d := df.agg(day).first()[0])), default=snapshot_day)
    store = TableStore(spark, new_work_dir(spark, "replay"), new=True)
    store.create("lines", replay.load_days(replay.line_clean_spans(extracts, registry), snapshot_day))
    for through in (snapshot_day, last_day):
        replay.append_days(store, store.read("lines"), through)
    return store.read("finished_days").where(F.col("day") > F.lit(snapshot_day))


# ---- result SQL (DuckDB) ------------------------------------------------------------
# "o_" names are the snapshot before the cut, unprefixed names the full extracts.


def _snapshot_sql(before: str = SNAPSHOT_BEFORE, max_load_order: int | None = None) -> str:
    old = clean_rows_ctes("o_", as_of=None if max_load_order else before, max_load_order=max_load_order)
    return "WITH " + old + ",\n" + clean_rows_ctes("") + ",\n"


def _dim_sql(table: str, id_col: str, attrs: str, key: str) -> str:
    return f"""
o_dim_{table} AS (SELECT CAST(row_number() OVER (ORDER BY r.branch_key, c.{id_col}) AS BIGINT) AS {key}, r.branch_key, c.{id_col}, {attrs}
    FROM o_c_{table} c JOIN o_reg r USING (branch_code)),
new_{table} AS (SELECT CAST((SELECT coalesce(max({key}), 0) FROM o_dim_{table}) + row_number() OVER (ORDER BY r.branch_key, c.{id_col}) AS BIGINT) AS {key},
    r.branch_key, c.{id_col}, {attrs}
    FROM c_{table} c JOIN reg r USING (branch_code)
    WHERE NOT EXISTS (SELECT 1 FROM o_dim_{table} d WHERE d.branch_key = r.branch_key AND d.{id_col} = c.{id_col})),
dim_{table} AS (SELECT * FROM o_dim_{table} UNION ALL SELECT * FROM new_{table})"""


_DIMS_SQL = ",".join(
    [
        _dim_sql("customer", "customer_id", "c.customer_name", "customer_key"),
        _dim_sql("product", "product_id", "c.product_name, c.list_price", "product_key"),
        _dim_sql("category", "category_id", "c.category_name", "category_key"),
    ]
)

_DATES_SQL = """,
o_b AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM o_c_sale),
n_b AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM c_sale),
new_days AS (SELECT CAST(g AS DATE) AS full_date FROM n_b, generate_series(n_b.lo, n_b.hi, INTERVAL 1 DAY) AS t(g)
    WHERE CAST(g AS DATE) NOT BETWEEN (SELECT lo FROM o_b) AND (SELECT hi FROM o_b)),
new_dates AS (SELECT CAST((SELECT hi - lo + 1 FROM o_b) + row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_key, full_date,
    CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day FROM new_days)"""

_BRIDGE_SQL = """,
o_bridge AS (SELECT DISTINCT p.product_key, k.category_key FROM o_c_product_category l JOIN o_reg r USING (branch_code)
    JOIN o_dim_product p ON p.branch_key = r.branch_key AND p.product_id = l.product_id
    JOIN o_dim_category k ON k.branch_key = r.branch_key AND k.category_id = l.category_id),
new_bridge AS (SELECT p.product_key, k.category_key, min(l.branch_code) AS branch_code, min(l.product_id) AS product_id, min(l.category_id) AS category_id
    FROM c_product_category l JOIN reg r USING (branch_code)
    JOIN dim_product p ON p.branch_key = r.branch_key AND p.product_id = l.product_id
    JOIN dim_category k ON k.branch_key = r.branch_key AND k.category_id = l.category_id
    WHERE NOT EXISTS (SELECT 1 FROM o_bridge o WHERE o.product_key = p.product_key AND o.category_key = k.category_key)
    GROUP BY p.product_key, k.category_key)"""


def _facts_sql(match: str) -> str:
    known = "f.product_key = x.product_key" if match == "sale_product" else "f.sale_item_id = x.sale_item_id"
    return f""",
o_facts AS (SELECT row_number() OVER (ORDER BY r.branch_key, i.sale_id, i.sale_item_id) AS fact_key, r.branch_key, i.sale_id, i.sale_item_id, p.product_key
    FROM o_c_sale_item i JOIN o_c_sale s ON s.branch_code = i.branch_code AND s.sale_id = i.sale_id JOIN o_reg r ON r.branch_code = i.branch_code
    JOIN o_dim_customer c ON c.branch_key = r.branch_key AND c.customer_id = s.customer_id
    JOIN o_dim_product p ON p.branch_key = r.branch_key AND p.product_id = i.product_id),
x AS (SELECT r.branch_key, i.branch_code, i.sale_id, i.sale_item_id, s.sale_date, s.customer_id, i.product_id, i.quantity, i.unit_price,
        p.list_price, i.line_amount, p.product_key
    FROM c_sale_item i JOIN c_sale s ON s.branch_code = i.branch_code AND s.sale_id = i.sale_id JOIN reg r ON r.branch_code = i.branch_code
    JOIN dim_customer c ON c.branch_key = r.branch_key AND c.customer_id = s.customer_id
    JOIN dim_product p ON p.branch_key = r.branch_key AND p.product_id = i.product_id),
new_facts AS (SELECT CAST((SELECT coalesce(max(fact_key), 0) FROM o_facts) + row_number() OVER (ORDER BY branch_key, sale_id, sale_item_id) AS BIGINT) AS fact_key,
        branch_code, sale_id, sale_item_id, sale_date, customer_id, product_id, quantity, unit_price, list_price, line_amount
    FROM x WHERE NOT EXISTS (SELECT 1 FROM o_facts f WHERE f.branch_key = x.branch_key AND f.sale_id = x.sale_id AND {known}))"""


NEW_CUSTOMERS_SQL = _snapshot_sql() + _DIMS_SQL + "\nSELECT * FROM new_customer"
NEW_PRODUCTS_SQL = _snapshot_sql() + _DIMS_SQL + "\nSELECT * FROM new_product"
NEW_CATEGORIES_SQL = _snapshot_sql(max_load_order=6) + _DIMS_SQL + "\nSELECT * FROM new_category"
NEW_DATES_SQL = _snapshot_sql() + _DIMS_SQL + _DATES_SQL + "\nSELECT * FROM new_dates"
NEW_BRIDGE_LINKS_SQL = _snapshot_sql() + _DIMS_SQL + _BRIDGE_SQL + "\nSELECT * FROM new_bridge"
NEW_FACTS_BY_SALE_PRODUCT_SQL = _snapshot_sql() + _DIMS_SQL + _facts_sql("sale_product") + "\nSELECT * FROM new_facts"
NEW_FACTS_BY_LINE_SQL = _snapshot_sql() + _DIMS_SQL + _facts_sql("line") + "\nSELECT * FROM new_facts"
INCREMENTAL_WAREHOUSE_LOAD_SQL = (
    _snapshot_sql() + _DIMS_SQL + _DATES_SQL + _BRIDGE_SQL + _facts_sql("sale_product")
    + """
SELECT (SELECT count(*) FROM new_dates) AS new_dates, (SELECT count(*) FROM new_customer) AS new_customers,
    (SELECT count(*) FROM new_product) AS new_products, (SELECT count(*) FROM new_category) AS new_categories,
    (SELECT count(*) FROM new_bridge) AS new_bridge, (SELECT count(*) FROM new_facts) AS new_facts"""
)

BRANCH_ONBOARDING_LOAD_SQL = _snapshot_sql(max_load_order=10) + """
lines AS (SELECT i.branch_code FROM c_sale_item i JOIN c_sale s ON s.branch_code = i.branch_code AND s.sale_id = i.sale_id)
SELECT r.branch_code, r.branch_key,
    (SELECT count(*) FROM c_customer c WHERE c.branch_code = r.branch_code) AS new_customers,
    (SELECT count(*) FROM c_product c WHERE c.branch_code = r.branch_code) AS new_products,
    (SELECT count(*) FROM c_category c WHERE c.branch_code = r.branch_code) AS new_categories,
    (SELECT count(*) FROM lines c WHERE c.branch_code = r.branch_code) AS new_facts
FROM reg r WHERE r.branch_code NOT IN (SELECT branch_code FROM o_reg)
"""
