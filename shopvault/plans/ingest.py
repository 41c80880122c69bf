"""Ingest: raw branch extracts → clean tables and a quarantine, with counts per table.

Each extract is read once with its declared schema. Unregistered branches, exact
repeats and superseded versions are dropped; the remaining rows are classified and
written in one job, partitioned into accepted and rejected rows (the quarantine,
with the reason). Row counts come from metrics observed during that same write.
Children are classified against the written clean parents, which also cuts the
lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvault import schemas
from shopvault.functions.audit import stamp_audit_columns
from shopvault.functions.keys import assign_surrogate_keys
from shopvault.operators.cleaning import classify, clean_tables, missing_parents, registered_latest
from shopvault.operators.keys import insert_missing
from shopvault.operators.quality import check_unique
from shopvault.session import new_work_dir
from shopvault.sources.extracts import BranchRegistry, read_extracts
from shopvault.sources.store import TableStore

INGEST_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_dropped", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_clean", T.LongType()),
    ]
)


def staged_name(table: str) -> str:
    return f"staged_{table}"


def clean_table(store: TableStore, table: str) -> DataFrame:
    """Clean rows of one branch table from an ingest store."""
    return store.read(staged_name(table)).where(F.col("accepted")).drop("accepted", "reject_reason")


def quarantine_table(store: TableStore, table: str) -> DataFrame:
    """Rejected rows of one branch table with their ``reject_reason``."""
    return store.read(staged_name(table)).where(~F.col("accepted")).drop("accepted")


def clean_tables_from(store: TableStore) -> dict[str, DataFrame]:
    return {t: clean_table(store, t) for t in schemas.BRANCH_TABLE_ORDER if store.exists(staged_name(t))}


def ingest(
    extracts: dict[str, DataFrame],
    registry: BranchRegistry,
    store: TableStore,
    verify_keys: bool = True,
    stored: bool = True,
) -> list[tuple[str, int, int, int, int]]:
    """Clean every extract into ``store``; returns ``(table, read, dropped, rejected, clean)`` per table.

    ``stored`` says that the extracts are files, not the result of joins, so that reading two of their columns again costs little.
    """
    report = []
    clean: dict[str, DataFrame] = {}
    with store.transaction():
        _ingest_tables(extracts, registry, store, verify_keys, stored, report, clean)
    return report


def _ingest_tables(extracts, registry, store, verify_keys, stored, report, clean) -> None:
    for table in (t for t in schemas.BRANCH_TABLE_ORDER if t in extracts):
        read_obs, kept_obs = Observation(), Observation()
        raw = extracts[table].observe(read_obs, F.count(F.lit(1)).alias("n"))
        missing = {}
        if stored and table in ("sale", "sale_item"):
            # Written first, so that Spark knows how few they are when it plans the join.
            for col, ids in missing_parents(table, extracts[table].where(registry.is_registered()), clean).items():
                store.create(f"missing_{col}", ids)
                missing[col] = store.read(f"missing_{col}")
        flagged = classify(table, registered_latest(raw, table, registry), clean, missing)
        staged = flagged.withColumn("accepted", F.col("reject_reason").isNull()).observe(
            kept_obs,
            F.count(F.lit(1)).alias("kept"),
            F.sum(F.when(F.col("reject_reason").isNotNull(), 1).otherwise(0)).alias("rejected"),
        )
        store.create(staged_name(table), staged, partition_by=["accepted"])
        read, kept = int(read_obs.get["n"]), int(kept_obs.get["kept"])
        rejected = int(kept_obs.get["rejected"] or 0)
        clean[table] = clean_table(store, table)
        report.append((table, read, read - kept, rejected, kept - rejected))
    if verify_keys:
        # One job checks every clean table's key: repeated keys of all tables, unioned.
        repeats = None
        for table, df in clean.items():
            keys = ["branch_code", *schemas.BRANCH_KEYS[table]]
            found = check_unique(df, keys).select(F.lit(table).alias("table_name"))
            repeats = found if repeats is None else repeats.unionByName(found)
        bad = repeats.limit(1).collect()
        if bad:
            raise ValueError(f"clean {bad[0]['table_name']} repeats a key")


def ingest_branch_extracts(spark: SparkSession, extracts_dir: str, as_of=None) -> DataFrame:
    """Clean all six extracts into a new staging folder and report counts per table.

    ``rows_read = rows_dropped + rows_rejected + rows_clean`` for every table.
    """
    registry = BranchRegistry.read(spark, extracts_dir)
    store = TableStore(spark, new_work_dir(spark, "ingest"), new=True)
    report = ingest(read_extracts(spark, extracts_dir, as_of), registry, store)
    return spark.createDataFrame([(schemas.EXTRACT_NAMES[t], *rest) for t, *rest in report], INGEST_REPORT)


def clean_rows_ctes(prefix: str = "", as_of: str | None = None, max_load_order: int | None = None) -> str:
    """Common table expressions (DuckDB) for clean rows, named ``{prefix}c_<table>``.

    ``as_of`` keeps row versions modified before that moment; ``max_load_order`` keeps
    only branches registered up to that order. Also defines ``{prefix}reg`` and the
    latest versions ``{prefix}l_<table>``.
    """
    p = prefix
    seen = f" AND modifieddate < TIMESTAMPTZ '{as_of}'" if as_of else ""
    reg_filter = f" WHERE load_order <= {max_load_order}" if max_load_order else ""

    def latest(table: str, keys: str) -> str:
        return (
            f"{p}l_{table} AS (SELECT * EXCLUDE (rn) FROM (SELECT t.*, row_number() OVER (PARTITION BY branch_code, {keys} "
            f"ORDER BY modifieddate DESC, rowguid DESC) AS rn FROM shop_{table} t WHERE branch_code IN (SELECT branch_code FROM {p}reg){seen}) WHERE rn = 1)"
        )

    def exists(parent: str, pairs: str) -> str:
        cond = " AND ".join(f"x.{a} = l.{b}" for a, b in [("branch_code", "branch_code"), *[tuple(x.split("=")) for x in pairs.split(",")]])
        return f"EXISTS (SELECT 1 FROM {p}c_{parent} x WHERE {cond})"

    return ",\n".join(
        [
            f"{p}reg AS (SELECT branch_code, CAST(load_order AS BIGINT) AS branch_key FROM branch_site{reg_filter})",
            latest("category", "category_id"),
            f"{p}c_category AS (SELECT * FROM {p}l_category WHERE category_id IS NOT NULL AND category_name IS NOT NULL AND modifieddate IS NOT NULL)",
            latest("customer", "customer_id"),
            f"{p}c_customer AS (SELECT * FROM {p}l_customer WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND modifieddate IS NOT NULL)",
            latest("product", "product_id"),
            f"{p}c_product AS (SELECT * FROM {p}l_product WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND list_price IS NOT NULL"
            " AND modifieddate IS NOT NULL AND list_price >= 0)",
            latest("product_category", "product_id, category_id"),
            f"{p}c_product_category AS (SELECT l.* FROM {p}l_product_category l WHERE l.product_id IS NOT NULL AND l.category_id IS NOT NULL"
            f" AND l.modifieddate IS NOT NULL AND {exists('product', 'product_id=product_id')} AND {exists('category', 'category_id=category_id')})",
            latest("sale", "sale_id"),
            f"{p}c_sale AS (SELECT l.* FROM {p}l_sale l WHERE l.sale_id IS NOT NULL AND l.customer_id IS NOT NULL AND l.sale_date IS NOT NULL"
            f" AND l.total_amount IS NOT NULL AND l.modifieddate IS NOT NULL AND l.total_amount >= 0 AND {exists('customer', 'customer_id=customer_id')})",
            latest("sale_item", "sale_item_id"),
            f"{p}c_sale_item AS (SELECT l.* FROM {p}l_sale_item l WHERE l.sale_item_id IS NOT NULL AND l.sale_id IS NOT NULL AND l.product_id IS NOT NULL"
            " AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.line_amount IS NOT NULL AND l.modifieddate IS NOT NULL"
            f" AND l.quantity > 0 AND l.unit_price >= 0 AND l.line_amount >= 0 AND {exists('sale', 'sale_id=sale_id')} AND {exists('product', 'product_id=product_id')})",
        ]
    )


# Clean rows in plain SQL (DuckDB dialect) over the raw extracts registered as views
# under their file names; the SQL stating each query's result starts from these CTEs.
CLEAN_ROWS_SQL = "WITH " + clean_rows_ctes() + "\n"

INGEST_COUNTS_SQL = CLEAN_ROWS_SQL + "".join(
    f"""{'SELECT' if i == 0 else 'UNION ALL SELECT'} 'shop_{t}' AS table_name,
    CAST((SELECT count(*) FROM shop_{t}) AS BIGINT) AS rows_read,
    CAST((SELECT count(*) FROM shop_{t}) - (SELECT count(*) FROM l_{t}) AS BIGINT) AS rows_dropped,
    CAST((SELECT count(*) FROM l_{t}) - (SELECT count(*) FROM c_{t}) AS BIGINT) AS rows_rejected,
    CAST((SELECT count(*) FROM c_{t}) AS BIGINT) AS rows_clean
"""
    for i, t in enumerate(schemas.BRANCH_TABLE_ORDER)
)


def surrogate_keys(spark: SparkSession, extracts_dir: str, after: int = 1000) -> DataFrame:
    """Keys for clean customers after ``after``, in branch registration order then id."""
    registry = BranchRegistry.read(spark, extracts_dir)
    extracts = read_extracts(spark, extracts_dir)
    customers = clean_tables({"customer": extracts["customer"]}, registry)["customer"]
    ordered = customers.select("branch_code", "customer_id", registry.key_of("branch_code").alias("_order"))
    keyed = assign_surrogate_keys(ordered, ["_order", "customer_id"], "customer_key", after=after)
    return keyed.select("branch_code", "customer_id", "customer_key")


def audit_column_stamp(spark: SparkSession, extracts_dir: str, run_at: str = "2026-01-15T00:00:00Z") -> DataFrame:
    """Every category row with a new random ``rowguid`` and ``modifieddate`` = the run time.

    The stamped rows are written once, so reading the result again returns the same ids.
    """
    rows = read_extracts(spark, extracts_dir)["category"]
    store = TableStore(spark, new_work_dir(spark, "stamped"), new=True)
    store.create("category", stamp_audit_columns(rows, run_at).select("branch_code", "category_id", "category_name", "rowguid", "modifieddate"))
    return store.read("category")


def insert_missing_keys(spark: SparkSession, extracts_dir: str, existing_before: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Customers of registered branches absent from the table as it stood before a moment; first version of each."""
    registry = BranchRegistry.read(spark, extracts_dir)
    incoming = read_extracts(spark, extracts_dir)["customer"].where(registry.is_registered())
    existing = read_extracts(spark, extracts_dir, existing_before)["customer"].where(registry.is_registered())
    return insert_missing(incoming, existing, ["branch_code", "customer_id"])


SURROGATE_KEYS_SQL = CLEAN_ROWS_SQL + """
SELECT c.branch_code, c.customer_id, CAST(1000 + row_number() OVER (ORDER BY r.branch_key, c.customer_id) AS BIGINT) AS customer_key
FROM c_customer c JOIN reg r USING (branch_code)
"""

INSERT_MISSING_KEYS_SQL = """
WITH reg AS (SELECT branch_code FROM branch_site),
inc AS (SELECT * FROM shop_customer WHERE branch_code IN (SELECT branch_code FROM reg)),
firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT i.*, row_number() OVER (PARTITION BY branch_code, customer_id
    ORDER BY modifieddate, customer_name NULLS FIRST, rowguid) AS rn FROM inc i) WHERE rn = 1)
SELECT branch_code, customer_id, customer_name, rowguid, modifieddate FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM inc e WHERE e.modifieddate < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND e.branch_code = f.branch_code AND e.customer_id = f.customer_id)
"""
