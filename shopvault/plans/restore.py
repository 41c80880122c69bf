"""Restore jobs: rebuild branch operational tables from the warehouse.

Branch databases are held in a :class:`TableStore` whose six tables (``customer``,
``product``, ``category``, ``product_category``, ``sale``, ``sale_item``) carry a
``branch_code`` column, so one store can hold the tables of many branches and one
run can restore several branches at once. The restore log lives in the same store.

Two flavours:

* :func:`restore_keep_ids` keeps the warehouse's ids where they are free in the
  target and issues new ones that collide with nothing otherwise;
* :func:`restore_by_name` matches customers and categories by exact name and
  products by exact name and price, and always inserts sales under new ids; with
  ``repeatable`` sales and lines are matched too, so repeating it adds nothing.

Both write parents before children, stamp fresh audit columns and report what they
inserted. Only counts and flags reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvault import schemas
from shopvault.functions.audit import stamp_audit_columns
from shopvault.functions.calendar import as_date
from shopvault.operators import restore as R
from shopvault.operators import warehouse as W
from shopvault.operators.quality import table_row_counts
from shopvault.plans.checks import LOGGED_TABLES
from shopvault.plans.ingest import CLEAN_ROWS_SQL
from shopvault.plans.load import build_warehouse, clean_rows, load_initial
from shopvault.session import new_work_dir
from shopvault.sources.extracts import BranchRegistry
from shopvault.sources.store import TableStore

# Defaults of the example restore jobs.
RESTORE_BRANCH, RESTORE_START, RESTORE_END = "west", "2024-01-01", "2024-03-31"
TARGET_BRANCH = "north"
RUN_AT = "2026-01-15T00:00:00Z"

TABLES = schemas.BRANCH_TABLE_ORDER


def branch_db_schema(table: str) -> T.StructType:
    return schemas.extract_schema(table)


def init_branch_db(db: TableStore) -> None:
    """Create the six branch tables and the restore log where absent."""
    db.init_tables({**{t: branch_db_schema(t) for t in TABLES}, "restore_log": schemas.RESTORE_LOG})


def _stamp(df: DataFrame, table: str, run_at) -> DataFrame:
    return stamp_audit_columns(df, run_at).select(*branch_db_schema(table).fieldNames())


def _scope(wh: TableStore, registry: BranchRegistry, branch_codes: list[str], start, end, require_facts: bool) -> tuple[DataFrame, list[int]]:
    start, end = R.validate_range(start, end)
    known = {r["branch_code"]: r["branch_key"] for r in wh.read("dim_branch").collect()}
    unknown = [b for b in branch_codes if b not in known]
    if unknown:
        raise R.RestoreError(f"unknown branch {unknown[0]!r}")
    keys = [int(known[b]) for b in branch_codes]
    scope = R.scope_facts(wh.read("fact_sale_item", W.months_between(start, end)), wh.read("dim_date"), start, end, keys)
    if require_facts and scope.isEmpty():
        raise R.RestoreError(f"no facts for {branch_codes} between {start} and {end}")
    return scope, keys


SCOPE_COLUMNS = [
    "fact_key", "branch_code", "sale_id", "sale_item_id", "sale_date", "customer_id", "product_id", "quantity", "unit_price", "list_price", "line_amount",
]


def restore_scope_frame(wh: TableStore, registry: BranchRegistry, branch: str, start, end) -> DataFrame:
    """The scope's facts with their natural columns; raises on a bad range, branch or empty scope."""
    scope, _ = _scope(wh, registry, [branch], start, end, require_facts=True)
    dims = wh.read_all(["dim_customer", "dim_product"])
    return (
        scope.join(dims["dim_customer"].select("customer_key", "customer_id"), "customer_key")
        .join(dims["dim_product"].select("product_key", "product_id"), "product_key")
        .withColumn("branch_code", registry.code_of("branch_key"))
        .select(*SCOPE_COLUMNS)
    )


def restore_keep_ids(
    wh: TableStore,
    registry: BranchRegistry,
    db: TableStore,
    branch_codes: list[str],
    start,
    end,
    force: bool = False,
    run_at=None,
    require_facts: bool = True,
    after_write: Callable[[str], None] | None = None,
) -> dict[str, dict[str, int]]:
    """Restore branches' facts in ``[start, end]`` into ``db``, keeping free ids.

    Fails, in this order, on a null or inverted range, an unknown branch, or (with
    ``require_facts``) no facts. Without ``force`` a target already holding customers
    of a branch is refused. Returns per branch the rows inserted per table.

    The six tables and the log row become visible together, so a run that stops anywhere
    leaves ``db`` as it was and can be repeated. ``after_write`` is called with each table
    name once its rows are written.
    """
    done = after_write or (lambda _name: None)
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    scope, keys = _scope(wh, registry, branch_codes, start, end, require_facts)
    init_branch_db(db)
    code = registry.code_of("branch_key")
    if not force and not db.read("customer").where(F.col("branch_code").isin(branch_codes)).isEmpty():
        raise R.RestoreError("target already holds customers; pass force=True to restore into it")

    # Persist the scope once: every table below derives from it.
    scratch = TableStore(wh.spark, new_work_dir(wh.spark, "restore-scope"), new=True)
    scratch.create("scope", scope.select("branch_key", "sale_id", "sale_item_id", "sale_date", "customer_key", "product_key", "quantity", "unit_price", "line_amount"))
    scope = scratch.read("scope")

    dims = wh.read_all(["dim_customer", "dim_product", "dim_category", "bridge_product_category"])
    target = {t: db.read(t).where(F.col("branch_code").isin(branch_codes)) for t in TABLES}
    by = ["branch_code"]

    customers = R.restore_customers(scope, dims["dim_customer"]).withColumn("branch_code", code)
    cmap = R.remap_ids(customers.select(*by, "customer_id"), target["customer"], "customer_id", by)
    customers_out = _apply_map(customers, cmap, "customer_id")

    products = R.restore_products(scope, dims["dim_product"]).withColumn("branch_code", code)
    pmap = R.remap_ids(products.select(*by, "product_id"), target["product"], "product_id", by)
    products_out = _apply_map(products, pmap, "product_id")

    cats = R.linked_categories(dims["dim_category"], dims["bridge_product_category"], keys).withColumn("branch_code", code)
    tcat = target["category"].groupBy("branch_code", "category_name").agg(F.min("category_id").alias("_reuse"))
    cats = cats.join(tcat, ["branch_code", "category_name"], "left")
    kmap = R.remap_ids(cats.where(F.col("_reuse").isNull()).select(*by, "category_id"), target["category"], "category_id", by)
    cats_all = cats.join(kmap.withColumnRenamed("old_id", "category_id"), [*by, "category_id"], "left").select(
        "branch_code", "category_key", "category_name",
        F.coalesce(F.col("_reuse"), F.col("new_id")).alias("category_id"), F.col("_reuse").isNotNull().alias("reused"),
    )

    links = (
        dims["bridge_product_category"]
        .join(products_out.select("product_key", "branch_code", "product_id"), "product_key")
        .join(cats_all.select("category_key", "category_id"), "category_key")
        .select("branch_code", "product_id", "category_id")
        .distinct()
        .join(target["product_category"].select("branch_code", "product_id", "category_id"), ["branch_code", "product_id", "category_id"], "left_anti")
    )

    headers = R.sale_headers(scope).withColumn("branch_code", code)
    smap = R.remap_ids(headers.select(*by, "sale_id"), target["sale"], "sale_id", by)
    lines = scope.withColumn("branch_code", code)
    imap = R.remap_ids(lines.select(*by, "sale_item_id"), target["sale_item"], "sale_item_id", by)

    sales_out = _apply_map(headers, smap, "sale_id").join(customers_out.select("customer_key", "customer_id"), "customer_key", "left")
    sales_out = R.fail_if_null(sales_out.select("branch_code", "sale_id", "customer_id", "sale_date", "total_amount"), ["customer_id"], "restored sale refers to a customer that was not restored")
    items_out = (
        _apply_map(_apply_map(lines, imap, "sale_item_id"), smap, "sale_id", how="left")
        .join(products_out.select("product_key", "product_id"), "product_key", "left")
        .select("branch_code", "sale_item_id", "sale_id", "product_id", "quantity", "unit_price", "line_amount")
    )
    items_out = R.fail_if_null(items_out, ["sale_id", "product_id"], "restored line has no sale or product mapping")

    frames = {
        "customer": customers_out.drop("customer_key"),
        "product": products_out.drop("product_key"),
        "category": cats_all.where(~F.col("reused")).drop("category_key", "reused"),
        "product_category": links,
        "sale": sales_out,
        "sale_item": items_out,
    }
    per_branch: dict[str, dict[str, int]] = {b: {t: 0 for t in TABLES} for b in branch_codes}
    with db.transaction():
        for t in TABLES:
            written = db.append(t, _stamp(frames[t], t, run_at))
            if len(branch_codes) == 1:
                per_branch[branch_codes[0]][t] = written
            else:
                for r in db.read_last_written(t).groupBy("branch_code").count().collect():
                    per_branch[r["branch_code"]][t] = int(r["count"])
            done(t)
        append_log(db, start, end, per_branch, run_at)
    return per_branch


def _apply_map(df: DataFrame, id_map: DataFrame, id_col: str, how: str = "inner") -> DataFrame:
    """Replace ``id_col`` by the map's ``new_id`` (the map holds ``branch_code, old_id, new_id``)."""
    renamed = id_map.select("branch_code", F.col("old_id").alias(id_col), F.col("new_id").alias("_new_id"))
    joined = df.join(renamed, ["branch_code", id_col], how)
    return joined.withColumn(id_col, F.col("_new_id")).drop("_new_id")


def append_log(db: TableStore, start, end, per_branch: dict[str, dict[str, int]], run_at) -> int:
    """Append one restore-log row per restored branch, ids after the largest existing id."""
    spark = db.spark
    top = db.read("restore_log").agg(F.max("id")).first()[0] or 0
    rows = []
    for i, (branch, counts) in enumerate(sorted(per_branch.items())):
        rows.append(
            (top + i + 1, branch, as_date(start), as_date(end), *[int(counts[t]) for t in LOGGED_TABLES], _ts(run_at))
        )
    return db.append("restore_log", spark.createDataFrame(rows, schemas.RESTORE_LOG))


def _ts(value) -> dt.datetime:
    """A moment with its time zone, UTC unless it names another: without one, Spark would take it in the driver's zone."""
    moment = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


LONG_SCHEMA = [
    ("table_name", "string"),
    ("row_id", "bigint"),
    ("ref_id", "bigint"),
    ("ref2_id", "bigint"),
    ("name", "string"),
    ("day", "date"),
    ("amount", "decimal(14,2)"),
    ("quantity", "decimal(12,3)"),
    ("price", "decimal(12,2)"),
]


def long_format(db: TableStore, branch: str) -> DataFrame:
    """The six restored tables of one branch as one long table (values, not only counts)."""
    def pick(table: str, **cols) -> DataFrame:
        df = db.read(table).where(F.col("branch_code") == branch)
        exprs = [F.lit(table).alias("table_name")]
        for name, dtype in LONG_SCHEMA[1:]:
            exprs.append((F.col(cols[name]) if name in cols else F.lit(None)).cast(dtype).alias(name))
        return df.select(*exprs)

    parts = [
        pick("customer", row_id="customer_id", name="customer_name"),
        pick("product", row_id="product_id", name="product_name", price="list_price"),
        pick("category", row_id="category_id", name="category_name"),
        pick("product_category", row_id="product_id", ref_id="category_id"),
        pick("sale", row_id="sale_id", ref_id="customer_id", day="sale_date", amount="total_amount"),
        pick("sale_item", row_id="sale_item_id", ref_id="sale_id", ref2_id="product_id", quantity="quantity", price="unit_price", amount="line_amount"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs over the extracts -----------------------------------------------------


def _fresh(spark: SparkSession, extracts_dir: str):
    wh, registry = build_warehouse(spark, extracts_dir)
    db = TableStore(spark, new_work_dir(spark, "branchdb"), new=True)
    return wh, registry, db


def restore_branch_keep_ids(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Restore one branch's date range into an empty target keeping ids; return the restored rows."""
    wh, registry, db = _fresh(spark, extracts_dir)
    restore_keep_ids(wh, registry, db, [branch], start, end, run_at=RUN_AT)
    return long_format(db, branch)


def restore_scope(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """The warehouse facts of one branch within an inclusive date range."""
    wh, registry = build_warehouse(spark, extracts_dir)
    return restore_scope_frame(wh, registry, branch, start, end)


def _scope_parts(spark, extracts_dir, branch, start, end):
    wh, registry = build_warehouse(spark, extracts_dir)
    scope, keys = _scope(wh, registry, [branch], as_date(start), as_date(end), require_facts=True)
    return wh, registry, scope, keys


def restore_customers(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Customers with at least one fact in the restore scope, named as in the warehouse."""
    wh, _, scope, _ = _scope_parts(spark, extracts_dir, branch, start, end)
    return R.restore_customers(scope, wh.read("dim_customer")).select("customer_id", "customer_name")


def restore_products(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Products with at least one fact in the restore scope, at the dimension's price."""
    wh, _, scope, _ = _scope_parts(spark, extracts_dir, branch, start, end)
    return R.restore_products(scope, wh.read("dim_product")).select("product_id", "product_name", "list_price")


def restore_product_links(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Bridge pairs of the branch whose product has a fact in scope (categories: all linked ones)."""
    wh, _, scope, keys = _scope_parts(spark, extracts_dir, branch, start, end)
    products = R.restore_products(scope, wh.read("dim_product"))
    cats = R.linked_categories(wh.read("dim_category"), wh.read("bridge_product_category"), keys)
    return R.restored_links(wh.read("bridge_product_category"), products, cats).select("product_id", "category_id")


def restore_sale_headers(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Sale headers rebuilt from the scope; each total is the sum of its restored lines."""
    wh, _, scope, _ = _scope_parts(spark, extracts_dir, branch, start, end)
    customers = wh.read("dim_customer").select("customer_key", "customer_id")
    heads = R.sale_headers(scope).join(customers, "customer_key", "left")
    heads = R.fail_if_null(heads, ["customer_id"], "restored sale refers to a customer that was not restored")
    return heads.select("sale_id", "customer_id", "sale_date", "total_amount")


def restore_sale_lines(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Sale lines rebuilt from the scope with product ids mapped back from the dimension."""
    wh, _, scope, _ = _scope_parts(spark, extracts_dir, branch, start, end)
    products = wh.read("dim_product").select("product_key", "product_id")
    lines = R.fail_if_null(scope.join(products, "product_key", "left"), ["product_id"], "restored line has no product mapping")
    return lines.select("sale_item_id", "sale_id", "product_id", "quantity", "unit_price", "line_amount")


def restore_log_entry(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Restore into an empty target whose log already holds the given restore log; return the appended row."""
    wh, registry, db = _fresh(spark, extracts_dir)
    init_branch_db(db)
    db.append("restore_log", spark.read.schema(schemas.RESTORE_LOG).parquet(f"{extracts_dir.rstrip('/')}/restore_log.parquet"))
    before = db.read("restore_log").agg(F.max("id")).first()[0] or 0
    restore_keep_ids(wh, registry, db, [branch], start, end, run_at=RUN_AT)
    return db.read("restore_log").where(F.col("id") > before)


RESTORED_SCHEMA = T.StructType(
    [T.StructField("branch_code", T.StringType()), T.StructField("table_name", T.StringType()), T.StructField("rows_restored", T.LongType())]
)


def restore_all_branches(spark: SparkSession, extracts_dir: str, start="2025-01-01", end="2025-12-31") -> DataFrame:
    """Disaster recovery: restore every registered branch with facts in range in one run."""
    wh, registry, db = _fresh(spark, extracts_dir)
    start_d, end_d = R.validate_range(start, end)
    scope = R.scope_facts(wh.read("fact_sale_item", W.months_between(start_d, end_d)), wh.read("dim_date"), start_d, end_d)
    present = {r["branch_key"] for r in scope.select("branch_key").distinct().collect()}
    codes = [c for c in registry.codes if registry.keys[c] in present]
    per_branch = restore_keep_ids(wh, registry, db, codes, start_d, end_d, run_at=RUN_AT) if codes else {}
    rows = [(b, t, int(n)) for b, counts in per_branch.items() for t, n in counts.items()]
    return spark.createDataFrame(rows, RESTORED_SCHEMA)


# ---- restores matching on natural keys ------------------------------------------

OUTCOME_COLUMNS = ["table_name", "source_id", "source_ref", "target_id", "outcome"]
NATURAL_KEYS = {"customer": ["customer_name"], "category": ["category_name"], "product": ["product_name", "list_price"]}


def target_from_clean(spark: SparkSession, extracts_dir: str, branch: str, db: TableStore) -> None:
    """Fill ``db`` with a branch's current clean rows: the target database of a restore."""
    registry = BranchRegistry.read(spark, extracts_dir)
    clean = clean_rows(spark, extracts_dir, registry, staged=False)
    init_branch_db(db)
    with db.transaction():
        for t in TABLES:
            db.replace(t, clean[t].where(F.col("branch_code") == branch))


def _merge_entities(wh: TableStore, registry, scope, keys, target: dict[str, DataFrame]):
    """Natural-key matches for customers and products of the scope and all linked categories."""
    dims = wh.read_all(["dim_customer", "dim_product", "dim_category", "bridge_product_category"])
    incoming = {
        "customer": R.restore_customers(scope, dims["dim_customer"]),
        "product": R.restore_products(scope, dims["dim_product"]),
        "category": R.linked_categories(dims["dim_category"], dims["bridge_product_category"], keys),
    }
    ids = {"customer": "customer_id", "product": "product_id", "category": "category_id"}
    return dims, incoming, {t: R.match_by_natural_key(incoming[t], target[t], NATURAL_KEYS[t], ids[t]) for t in incoming}


def _ids_after_merge(matched: DataFrame, held: DataFrame, natural: list[str], id_col: str, alias: str) -> DataFrame:
    """The id of every natural key in the target once the matched rows are merged into it."""
    both = matched.select(*natural, F.col("target_id").alias(alias)).union(held.select(*natural, F.col(id_col).alias(alias)))
    return both.groupBy(*natural).agg(F.min(alias).alias(alias))


def _resolved_links(dims, keys, matches, target: dict[str, DataFrame]) -> DataFrame:
    """All bridge links of the branches with both ends resolved by natural key (or null)."""
    target_links = target["product_category"]
    prod = dims["dim_product"].where(F.col("branch_key").isin(keys)).select("product_key", "product_id", "product_name", "list_price")
    cat = dims["dim_category"].where(F.col("branch_key").isin(keys)).select("category_key", "category_id", "category_name")
    pm = _ids_after_merge(matches["product"], target["product"], NATURAL_KEYS["product"], "product_id", "target_product_id")
    cm = _ids_after_merge(matches["category"], target["category"], NATURAL_KEYS["category"], "category_id", "target_category_id")
    links = dims["bridge_product_category"].join(prod, "product_key").join(cat, "category_key")
    resolved = links.join(pm, [links["product_name"].eqNullSafe(pm["product_name"]), links["list_price"].eqNullSafe(pm["list_price"])], "left").drop(pm["product_name"]).drop(pm["list_price"])
    resolved = resolved.join(cm, resolved["category_name"].eqNullSafe(cm["category_name"]), "left").drop(cm["category_name"])
    have = target_links.select(F.col("product_id").alias("target_product_id"), F.col("category_id").alias("target_category_id"), F.lit(True).alias("_have"))
    return resolved.join(have, ["target_product_id", "target_category_id"], "left").select(
        "product_id", "category_id", "target_product_id", "target_category_id", "_have"
    )


def restore_by_name(
    wh: TableStore,
    registry: BranchRegistry,
    db: TableStore,
    source_branch: str,
    target_branch: str,
    start,
    end,
    run_at=None,
    repeatable: bool = False,
) -> DataFrame:
    """Restore ``source_branch``'s range into ``target_branch``'s tables, matching by natural key.

    Returns the outcome per restored entity (``inserted``, ``existing`` or ``skipped``)
    and appends the inserted rows to ``db``. An empty scope is not an error. Without
    ``repeatable`` every scope sale and line is inserted again under new ids; with it a
    sale matches a target sale of the same customer, date and total, and a line a line
    of the matched sale with equal product, quantity, price and amount, equal keys
    paired by occurrence number.
    """
    spark = wh.spark
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    scope, keys = _scope(wh, registry, [source_branch], start, end, require_facts=False)
    init_branch_db(db)
    target = {t: db.read(t).where(F.col("branch_code") == target_branch).drop("branch_code") for t in TABLES}
    # Materialise the scope and the natural-key matches once: every output below reads them.
    scratch = TableStore(spark, new_work_dir(spark, "restore-by-name"), new=True)
    scratch.create("scope", scope.select("branch_key", "sale_id", "sale_item_id", "sale_date", "customer_key", "product_key", "quantity", "unit_price", "line_amount"))
    scope = scratch.read("scope")
    dims, incoming, matches = _merge_entities(wh, registry, scope, keys, target)
    with scratch.transaction():
        for t, m in matches.items():
            scratch.create(f"match_{t}", m)
    matches = {t: scratch.read(f"match_{t}") for t in matches}
    out = []
    for t in ["customer", "product", "category"]:
        m = matches[t]
        out.append(m.select(F.lit(t).alias("table_name"), "source_id", F.lit(None).cast("bigint").alias("source_ref"), "target_id",
                            F.when(F.col("matched"), "existing").otherwise("inserted").alias("outcome")))
    links = _resolved_links(dims, keys, matches, target)
    unresolved = F.col("target_product_id").isNull() | F.col("target_category_id").isNull()
    first_of_pair = F.row_number().over(Window.partitionBy("target_product_id", "target_category_id", F.when(unresolved, F.struct("product_id", "category_id"))).orderBy("product_id", "category_id"))
    link_rows = links.withColumn("_n", first_of_pair).select(
        F.lit("product_category").alias("table_name"),
        F.col("product_id").alias("source_id"),
        F.col("category_id").alias("source_ref"),
        F.lit(None).cast("bigint").alias("target_id"),
        F.when(unresolved, "skipped").when(F.col("_have") | (F.col("_n") > 1), "existing").otherwise("inserted").alias("outcome"),
        "target_product_id",
        "target_category_id",
    )
    scratch.create("link_rows", link_rows)
    link_rows = scratch.read("link_rows")
    out.append(link_rows.drop("target_product_id", "target_category_id"))

    cust_map = (
        R.restore_customers(scope, dims["dim_customer"]).alias("c")
        .join(matches["customer"].alias("m"), F.col("c.customer_name").eqNullSafe(F.col("m.customer_name")))
        .select(F.col("c.customer_key").alias("customer_key"), F.col("m.target_id").alias("target_customer_id"))
    )
    prod_map = (
        R.restore_products(scope, dims["dim_product"]).alias("p")
        .join(matches["product"].alias("m"), F.col("p.product_name").eqNullSafe(F.col("m.product_name")) & F.col("p.list_price").eqNullSafe(F.col("m.list_price")))
        .select(F.col("p.product_key").alias("product_key"), F.col("m.target_id").alias("target_product_id"))
    )
    heads = R.sale_headers(scope).join(cust_map, "customer_key", "left")
    lines = scope.join(prod_map, "product_key", "left")
    sale_top = target["sale"].agg(F.max("sale_id")).scalar()
    item_top = target["sale_item"].agg(F.max("sale_item_id")).scalar()
    if repeatable:
        heads, lines = _match_sales(heads, lines, target)
    else:
        heads = heads.withColumn("_matched", F.lit(None).cast("bigint"))
        lines = lines.withColumn("_matched", F.lit(None).cast("bigint"))
    heads, lines = R.merge_sales(heads, lines, sale_top, item_top)
    with scratch.transaction():
        scratch.create("heads", heads)
        scratch.create("lines", lines)
    heads, lines = scratch.read("heads"), scratch.read("lines")
    out.append(heads.select(
        F.lit("sale").alias("table_name"), F.col("sale_id").alias("source_id"), F.lit(None).cast("bigint").alias("source_ref"),
        F.col("new_sale_id").alias("target_id"),
        F.when(F.col("target_customer_id").isNull(), "skipped").when(F.col("_matched").isNotNull(), "existing").otherwise("inserted").alias("outcome"),
    ))
    out.append(lines.select(
        F.lit("sale_item").alias("table_name"), F.col("sale_item_id").alias("source_id"), F.lit(None).cast("bigint").alias("source_ref"),
        F.col("new_sale_item_id").alias("target_id"),
        F.when(F.col("new_sale_item_id").isNull(), "skipped").when(F.col("_matched").isNotNull(), "existing").otherwise("inserted").alias("outcome"),
    ))
    outcomes = out[0]
    for o in out[1:]:
        outcomes = outcomes.unionByName(o)

    scratch.create("outcomes", outcomes)
    outcomes = scratch.read("outcomes")
    tag = F.lit(target_branch).alias("branch_code")

    def inserted(t):
        return outcomes.where((F.col("table_name") == t) & (F.col("outcome") == "inserted"))

    frames = {
        "customer": inserted("customer").join(matches["customer"].select("source_id", "customer_name"), "source_id").select(tag, F.col("target_id").alias("customer_id"), "customer_name"),
        "product": inserted("product").join(matches["product"].select("source_id", "product_name", "list_price"), "source_id").select(tag, F.col("target_id").alias("product_id"), "product_name", "list_price"),
        "category": inserted("category").join(matches["category"].select("source_id", "category_name"), "source_id").select(tag, F.col("target_id").alias("category_id"), "category_name"),
        "product_category": link_rows.where(F.col("outcome") == "inserted").select(
            tag, F.col("target_product_id").alias("product_id"), F.col("target_category_id").alias("category_id")
        ),
        "sale": heads.where(F.col("_matched").isNull() & F.col("new_sale_id").isNotNull()).select(
            tag, F.col("new_sale_id").alias("sale_id"), F.col("target_customer_id").alias("customer_id"), "sale_date", "total_amount"
        ),
        "sale_item": lines.where(F.col("_matched").isNull() & F.col("new_sale_item_id").isNotNull()).select(
            tag, F.col("new_sale_item_id").alias("sale_item_id"), F.col("new_sale_id").alias("sale_id"), F.col("target_product_id").alias("product_id"), "quantity", "unit_price", "line_amount"
        ),
    }
    with db.transaction():
        for t in TABLES:
            db.append(t, _stamp(frames[t], t, run_at))
    return outcomes


def _match_sales(heads: DataFrame, lines: DataFrame, target: dict[str, DataFrame]):
    """Pair incoming sales and lines with equal target ones by occurrence number."""
    hk = ["target_customer_id", "sale_date", "total_amount"]
    inc = R.occurrence(heads, hk, ["sale_id"])
    tgt = R.occurrence(target["sale"].select(F.col("customer_id").alias("target_customer_id"), "sale_date", "total_amount", F.col("sale_id").alias("_tsale")), hk, ["_tsale"])
    heads = inc.join(tgt, [*hk, "_occ"], "left").withColumnRenamed("_tsale", "_matched").drop("_occ")
    lk = ["_tsale", "target_product_id", "quantity", "unit_price", "line_amount"]
    inc_lines = lines.join(heads.select("sale_id", F.col("_matched").alias("_tsale")), "sale_id", "left")
    # Lines of new sales match nothing; numbering them within their own sale keeps them from meeting under one null key.
    inc_lines = R.occurrence(inc_lines.withColumn("_new_sale", F.when(F.col("_tsale").isNull(), F.col("sale_id"))), ["_new_sale", *lk], ["sale_item_id"]).drop("_new_sale")
    tl = target["sale_item"].select(F.col("sale_id").alias("_tsale"), F.col("product_id").alias("target_product_id"), "quantity", "unit_price", "line_amount", F.col("sale_item_id").alias("_titem"))
    tl = R.occurrence(tl, lk, ["_titem"])
    lines = inc_lines.join(tl, [*lk, "_occ"], "left").withColumnRenamed("_titem", "_matched").drop("_occ", "_tsale")
    return heads, lines


def restore_branch_by_name(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, target_branch=TARGET_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Restore one branch's range into another branch's current tables by natural key; outcome per row."""
    wh, registry, db = _fresh(spark, extracts_dir)
    target_from_clean(spark, extracts_dir, target_branch, db)
    return restore_by_name(wh, registry, db, branch, target_branch, start, end, run_at=RUN_AT)


REPEAT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [("table_name", T.StringType()), ("rows_before", T.LongType()), ("rows_after_first", T.LongType()), ("rows_after_second", T.LongType())]])


def restore_branch_repeatable(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, target_branch=TARGET_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """Run the repeatable natural-key restore twice; table sizes before, after the first and the second run."""
    wh, registry, db = _fresh(spark, extracts_dir)
    target_from_clean(spark, extracts_dir, target_branch, db)

    def sizes():
        return {r["table_name"]: int(r["row_count"]) for r in table_row_counts({t: db.read(t).where(F.col("branch_code") == target_branch) for t in TABLES}).collect()}

    before = sizes()
    restore_by_name(wh, registry, db, branch, target_branch, start, end, run_at=RUN_AT, repeatable=True)
    first = sizes()
    restore_by_name(wh, registry, db, branch, target_branch, start, end, run_at=RUN_AT, repeatable=True)
    second = sizes()
    return spark.createDataFrame([(t, before[t], first[t], second[t]) for t in TABLES], REPEAT_SCHEMA)


def _clean_branch(spark: SparkSession, extracts_dir: str, table: str, branch: str) -> DataFrame:
    registry = BranchRegistry.read(spark, extracts_dir)
    return clean_rows(spark, extracts_dir, registry, staged=False)[table].where(F.col("branch_code") == branch)


def remap_ids(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, target_branch=TARGET_BRANCH) -> DataFrame:
    """Map a branch's clean customer ids into another branch's id space without collisions."""
    incoming = _clean_branch(spark, extracts_dir, "customer", branch)
    target = _clean_branch(spark, extracts_dir, "customer", target_branch)
    return R.remap_ids(incoming, target, "customer_id")


def merge_by_natural_key(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, target_branch=TARGET_BRANCH) -> DataFrame:
    """Match a branch's product dimension rows to another branch's products by exact name and price."""
    registry = BranchRegistry.read(spark, extracts_dir)
    clean = clean_rows(spark, extracts_dir, registry, staged=False)
    dim = W.build_dimension("dim_product", clean["product"], registry).where(F.col("branch_key") == registry.keys[branch])
    target = clean["product"].where(F.col("branch_code") == target_branch)
    return R.match_by_natural_key(dim, target, ["product_name", "list_price"], "product_id")


def restore_categories(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, target_branch=TARGET_BRANCH) -> DataFrame:
    """Categories linked to any product of a branch, reusing a target category of the same exact name."""
    wh, registry = build_warehouse(spark, extracts_dir)
    cats = R.linked_categories(wh.read("dim_category"), wh.read("bridge_product_category"), [registry.keys[branch]])
    target = _clean_branch(spark, extracts_dir, "category", target_branch)
    reuse = target.groupBy("category_name").agg(F.min("category_id").alias("_reuse"))
    flagged = cats.join(reuse, "category_name", "left")
    moved = R.remap_ids(flagged.where(F.col("_reuse").isNull()).select("category_id"), target, "category_id")
    return flagged.join(moved.withColumnRenamed("old_id", "category_id"), "category_id", "left").select(
        "category_id", "category_name", F.col("_reuse").isNotNull().alias("reused"), F.coalesce(F.col("_reuse"), F.col("new_id")).alias("target_id")
    )


def _scope_maps(spark, extracts_dir, branch, target_branch, start, end):
    wh, registry = build_warehouse(spark, extracts_dir)
    db = TableStore(spark, new_work_dir(spark, "branchdb"), new=True)
    target_from_clean(spark, extracts_dir, target_branch, db)
    target = {t: db.read(t).where(F.col("branch_code") == target_branch).drop("branch_code") for t in TABLES}
    return wh, registry, target


def merge_sales_new_ids(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, target_branch=TARGET_BRANCH, start=RESTORE_START, end=RESTORE_END) -> DataFrame:
    """New target ids for every scope sale and line after customers and products were merged by natural key."""
    wh, registry, target = _scope_maps(spark, extracts_dir, branch, target_branch, start, end)
    scope, keys = _scope(wh, registry, [branch], start, end, require_facts=False)
    dims, _incoming, matches = _merge_entities(wh, registry, scope, keys, target)
    cust_map = (
        R.restore_customers(scope, dims["dim_customer"]).alias("c")
        .join(matches["customer"].alias("m"), F.col("c.customer_name").eqNullSafe(F.col("m.customer_name")))
        .select(F.col("c.customer_key").alias("customer_key"), F.col("m.target_id").alias("target_customer_id"))
    )
    prod_map = (
        R.restore_products(scope, dims["dim_product"]).alias("p")
        .join(matches["product"].alias("m"), F.col("p.product_name").eqNullSafe(F.col("m.product_name")) & F.col("p.list_price").eqNullSafe(F.col("m.list_price")))
        .select(F.col("p.product_key").alias("product_key"), F.col("m.target_id").alias("target_product_id"))
    )
    heads = R.sale_headers(scope).join(cust_map, "customer_key", "left").withColumn("_matched", F.lit(None).cast("bigint"))
    lines = scope.join(prod_map, "product_key", "left").withColumn("_matched", F.lit(None).cast("bigint"))
    heads, lines = R.merge_sales(heads, lines, target["sale"].agg(F.max("sale_id")).scalar(), target["sale_item"].agg(F.max("sale_item_id")).scalar())
    per_line = lines.join(heads.select("sale_id", "target_customer_id"), "sale_id", "left")
    mapped = F.col("new_sale_item_id").isNotNull()
    return per_line.select(
        "sale_id",
        "sale_item_id",
        "new_sale_id",
        "new_sale_item_id",
        F.when(mapped, F.col("target_customer_id")).alias("target_customer_id"),
        F.when(mapped, F.col("target_product_id")).alias("target_product_id"),
    )


def merge_product_links_by_name(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH, target_branch=TARGET_BRANCH) -> DataFrame:
    """Resolve all of a branch's bridge links to another branch's ids by natural key.

    Products match on exact name and price and categories on exact name, after every
    product and category of the branch has been merged into the target (matched or
    given a new id). One row per distinct resolved pair, ``existing`` or ``inserted``,
    plus one ``skipped`` row counting links with an unresolved end, if there are any.
    """
    wh, registry, target = _scope_maps(spark, extracts_dir, branch, target_branch, None, None)
    key = registry.keys[branch]
    dims = wh.read_all(["dim_product", "dim_category", "bridge_product_category"])
    prods = dims["dim_product"].where(F.col("branch_key") == key)
    cats = dims["dim_category"].where(F.col("branch_key") == key)
    matches = {
        "product": R.match_by_natural_key(prods, target["product"], ["product_name", "list_price"], "product_id"),
        "category": R.match_by_natural_key(cats, target["category"], ["category_name"], "category_id"),
    }
    links = _resolved_links(dims, [key], matches, target)
    resolved = links.where(F.col("target_product_id").isNotNull() & F.col("target_category_id").isNotNull())
    pairs = resolved.groupBy("target_product_id", "target_category_id").agg(F.max("_have").alias("_have")).select(
        "target_product_id",
        "target_category_id",
        F.when(F.col("_have"), "existing").otherwise("inserted").alias("outcome"),
        F.lit(None).cast("bigint").alias("skipped_count"),
    )
    skipped = links.agg(F.count_if(F.col("target_product_id").isNull() | F.col("target_category_id").isNull()).alias("skipped_count")).select(
        F.lit(None).cast("bigint").alias("target_product_id"),
        F.lit(None).cast("bigint").alias("target_category_id"),
        F.lit("skipped").alias("outcome"),
        F.col("skipped_count").cast("bigint"),
    )
    return pairs.unionByName(skipped.where("skipped_count > 0"))


DIFF_SCHEMA = "table_name string, source_rows bigint, restored_rows bigint, missing_rows bigint, changed_rows bigint"


def round_trip_diff(source: dict[str, DataFrame], restored: dict[str, DataFrame]) -> DataFrame:
    """Per table: source rows, restored rows, source keys missing after the restore, restored rows that differ."""
    parts = []
    for t in TABLES:
        keys = schemas.BRANCH_KEYS[t]
        values = [c for c in schemas.BRANCH_TABLES[t].fieldNames() if c not in keys and c not in ("rowguid", "modifieddate")]
        s = source[t].select(*keys, *[F.col(c).alias(f"s_{c}") for c in values], F.lit(True).alias("_s"))
        r = restored[t].select(*keys, *[F.col(c).alias(f"r_{c}") for c in values], F.lit(True).alias("_r"))
        both = s.join(r, keys, "full")
        differs = F.lit(False)
        for c in values:
            differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
        parts.append(both.agg(
            F.count_if(F.col("_s").isNotNull()).alias("source_rows"),
            F.count_if(F.col("_r").isNotNull()).alias("restored_rows"),
            F.count_if(F.col("_s").isNotNull() & F.col("_r").isNull()).alias("missing_rows"),
            F.count_if(F.col("_s").isNotNull() & F.col("_r").isNotNull() & differs).alias("changed_rows"),
        ).select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restore_round_trip_diff(spark: SparkSession, extracts_dir: str, branch=RESTORE_BRANCH) -> DataFrame:
    """Restore a branch over its whole clean sale span into an empty target and measure the losses per table."""
    registry = BranchRegistry.read(spark, extracts_dir)
    clean = clean_rows(spark, extracts_dir, registry)
    wh = TableStore(spark, new_work_dir(spark, "warehouse"), new=True)
    load_initial(wh, clean, registry)
    source = {t: clean[t].where(F.col("branch_code") == branch).drop("branch_code") for t in TABLES}
    span = source["sale"].agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).first()
    db = TableStore(spark, new_work_dir(spark, "branchdb"), new=True)
    restore_keep_ids(wh, registry, db, [branch], span["lo"], span["hi"], run_at=RUN_AT)
    restored = {t: db.read(t).where(F.col("branch_code") == branch).drop("branch_code") for t in TABLES}
    return round_trip_diff(source, restored).select(*[c.split()[0] for c in DIFF_SCHEMA.split(", ")])


# ---- result SQL (DuckDB) for the example restore of west, 2024-01-01..2024-03-31 ----

def _restore_sql(select: str) -> str:
    return CLEAN_ROWS_SQL + """,
dc AS (SELECT row_number() OVER (ORDER BY r.branch_key, c.customer_id) AS customer_key, c.branch_code, c.customer_id FROM c_customer c JOIN reg r USING (branch_code)),
dp AS (SELECT row_number() OVER (ORDER BY r.branch_key, p.product_id) AS product_key, p.branch_code, p.product_id FROM c_product p JOIN reg r USING (branch_code)),
b AS (SELECT min(sale_date) AS lo FROM c_sale),
facts AS (SELECT CAST(row_number() OVER (ORDER BY r.branch_key, i.sale_id, i.sale_item_id) AS BIGINT) AS fact_key, r.branch_key,
        CAST(s.sale_date - b.lo + 1 AS BIGINT) AS date_key, CAST(dc.customer_key AS BIGINT) AS customer_key, CAST(dp.product_key AS BIGINT) AS product_key,
        i.branch_code, i.sale_id, i.sale_item_id, s.sale_date, s.customer_id, i.product_id, i.quantity, i.unit_price, p.list_price, i.line_amount
    FROM c_sale_item i JOIN c_sale s ON s.branch_code = i.branch_code AND s.sale_id = i.sale_id JOIN reg r ON r.branch_code = i.branch_code
    JOIN dc ON dc.branch_code = i.branch_code AND dc.customer_id = s.customer_id
    JOIN dp ON dp.branch_code = i.branch_code AND dp.product_id = i.product_id
    JOIN c_product p ON p.branch_code = i.branch_code AND p.product_id = i.product_id, b),
scope AS (SELECT * FROM facts WHERE branch_code = 'west' AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
""" + select


RESTORE_SCOPE_SQL = _restore_sql(f"SELECT {', '.join(SCOPE_COLUMNS)} FROM scope")
RESTORE_CUSTOMERS_SQL = _restore_sql(
    "SELECT c.customer_id, c.customer_name FROM c_customer c WHERE c.branch_code = 'west' AND c.customer_id IN (SELECT customer_id FROM scope)"
)
RESTORE_PRODUCTS_SQL = _restore_sql(
    "SELECT p.product_id, p.product_name, p.list_price FROM c_product p WHERE p.branch_code = 'west' AND p.product_id IN (SELECT product_id FROM scope)"
)
RESTORE_PRODUCT_LINKS_SQL = _restore_sql(
    "SELECT DISTINCT l.product_id, l.category_id FROM c_product_category l WHERE l.branch_code = 'west' AND l.product_id IN (SELECT product_id FROM scope)"
)
RESTORE_SALE_HEADERS_SQL = _restore_sql(
    "SELECT sale_id, customer_id, sale_date, CAST(sum(line_amount) AS DECIMAL(14,2)) AS total_amount FROM scope GROUP BY sale_id, customer_id, sale_date"
)
RESTORE_SALE_LINES_SQL = _restore_sql("SELECT sale_item_id, sale_id, product_id, quantity, unit_price, line_amount FROM scope")

REMAP_IDS_SQL = _restore_sql(""",
inc AS (SELECT DISTINCT customer_id AS old_id FROM c_customer WHERE branch_code = 'west'),
tgt AS (SELECT DISTINCT customer_id FROM c_customer WHERE branch_code = 'north'),
m AS (SELECT greatest((SELECT max(old_id) FROM inc), coalesce((SELECT max(customer_id) FROM tgt), 0)) AS m)
SELECT old_id, CAST(CASE WHEN old_id IN (SELECT customer_id FROM tgt)
    THEN (SELECT m FROM m) + row_number() OVER (PARTITION BY old_id IN (SELECT customer_id FROM tgt) ORDER BY old_id)
    ELSE old_id END AS BIGINT) AS new_id FROM inc
""")

MERGE_BY_NATURAL_KEY_SQL = _restore_sql(""",
inc AS (SELECT product_name, list_price, min(product_id) AS source_id FROM c_product WHERE branch_code = 'west' GROUP BY ALL),
tgt AS (SELECT product_name, list_price, min(product_id) AS tid FROM c_product WHERE branch_code = 'north' GROUP BY ALL),
j AS (SELECT inc.*, tgt.tid FROM inc LEFT JOIN tgt ON inc.product_name IS NOT DISTINCT FROM tgt.product_name AND inc.list_price IS NOT DISTINCT FROM tgt.list_price)
SELECT product_name, list_price, source_id, tid IS NOT NULL AS matched,
    CAST(coalesce(tid, (SELECT coalesce(max(product_id), 0) FROM c_product WHERE branch_code = 'north')
        + row_number() OVER (PARTITION BY tid IS NULL ORDER BY source_id)) AS BIGINT) AS target_id
FROM j
""")

RESTORE_CATEGORIES_SQL = _restore_sql(""",
cats AS (SELECT k.category_id, k.category_name FROM c_category k WHERE k.branch_code = 'west'
    AND k.category_id IN (SELECT category_id FROM c_product_category WHERE branch_code = 'west')),
tgt AS (SELECT category_id, category_name FROM c_category WHERE branch_code = 'north'),
flagged AS (SELECT c.*, (SELECT min(t.category_id) FROM tgt t WHERE t.category_name = c.category_name) AS reuse FROM cats c),
fresh AS (SELECT category_id FROM flagged WHERE reuse IS NULL),
m AS (SELECT greatest((SELECT max(category_id) FROM fresh), coalesce((SELECT max(category_id) FROM tgt), 0)) AS m),
moved AS (SELECT category_id, (SELECT m FROM m) + row_number() OVER (ORDER BY category_id) AS new_id FROM fresh
    WHERE category_id IN (SELECT category_id FROM tgt))
SELECT f.category_id, f.category_name, f.reuse IS NOT NULL AS reused,
    CAST(coalesce(f.reuse, mv.new_id, f.category_id) AS BIGINT) AS target_id
FROM flagged f LEFT JOIN moved mv ON mv.category_id = f.category_id AND f.reuse IS NULL
""")

_LONG_SQL = """,
r_customer AS (SELECT customer_id, customer_name FROM c_customer WHERE branch_code = '{b}' AND customer_id IN (SELECT customer_id FROM scope)),
r_product AS (SELECT product_id, product_name, list_price FROM c_product WHERE branch_code = '{b}' AND product_id IN (SELECT product_id FROM scope)),
r_category AS (SELECT category_id, category_name FROM c_category WHERE branch_code = '{b}'
    AND category_id IN (SELECT category_id FROM c_product_category WHERE branch_code = '{b}')),
r_link AS (SELECT DISTINCT product_id, category_id FROM c_product_category WHERE branch_code = '{b}' AND product_id IN (SELECT product_id FROM r_product)),
r_sale AS (SELECT sale_id, customer_id, sale_date, CAST(sum(line_amount) AS DECIMAL(14,2)) AS total_amount FROM scope GROUP BY ALL)
"""

RESTORE_BRANCH_KEEP_IDS_SQL = _restore_sql(_LONG_SQL.format(b="west") + """
SELECT 'customer' AS table_name, customer_id AS row_id, CAST(NULL AS BIGINT) AS ref_id, CAST(NULL AS BIGINT) AS ref2_id, customer_name AS name,
    CAST(NULL AS DATE) AS day, CAST(NULL AS DECIMAL(14,2)) AS amount, CAST(NULL AS DECIMAL(12,3)) AS quantity, CAST(NULL AS DECIMAL(12,2)) AS price FROM r_customer
UNION ALL SELECT 'product', product_id, NULL, NULL, product_name, NULL, NULL, NULL, list_price FROM r_product
UNION ALL SELECT 'category', category_id, NULL, NULL, category_name, NULL, NULL, NULL, NULL FROM r_category
UNION ALL SELECT 'product_category', product_id, category_id, NULL, NULL, NULL, NULL, NULL, NULL FROM r_link
UNION ALL SELECT 'sale', sale_id, customer_id, NULL, NULL, sale_date, total_amount, NULL, NULL FROM r_sale
UNION ALL SELECT 'sale_item', sale_item_id, sale_id, product_id, NULL, NULL, line_amount, quantity, unit_price FROM scope
""")

RESTORE_LOG_ENTRY_SQL = _restore_sql(_LONG_SQL.format(b="west") + """
SELECT CAST((SELECT max(id) FROM restore_log) + 1 AS BIGINT) AS id, 'west' AS branch_code, DATE '2024-01-01' AS start_date, DATE '2024-03-31' AS end_date,
    CAST((SELECT count(*) FROM r_customer) AS INTEGER) AS customers_inserted, CAST((SELECT count(*) FROM r_product) AS INTEGER) AS products_inserted,
    CAST((SELECT count(*) FROM r_category) AS INTEGER) AS categories_inserted, CAST((SELECT count(*) FROM r_sale) AS INTEGER) AS sales_inserted,
    CAST((SELECT count(*) FROM scope) AS INTEGER) AS sale_items_inserted, TIMESTAMPTZ '2026-01-15 00:00:00+00' AS run_at
""")

RESTORE_ALL_BRANCHES_SQL = _restore_sql(""",
s AS (SELECT * FROM facts WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
rb AS (SELECT DISTINCT branch_code FROM s),
rp AS (SELECT DISTINCT branch_code, product_id FROM s)
SELECT branch_code, 'customer' AS table_name, count(DISTINCT customer_id) AS rows_restored FROM s GROUP BY branch_code
UNION ALL SELECT branch_code, 'product', count(*) FROM rp GROUP BY branch_code
UNION ALL SELECT k.branch_code, 'category', count(*) FROM c_category k WHERE k.branch_code IN (SELECT branch_code FROM rb)
    AND EXISTS (SELECT 1 FROM c_product_category l WHERE l.branch_code = k.branch_code AND l.category_id = k.category_id) GROUP BY k.branch_code
UNION ALL SELECT rb.branch_code, 'product_category', (SELECT count(*) FROM c_product_category l JOIN rp ON rp.branch_code = l.branch_code AND rp.product_id = l.product_id
    WHERE l.branch_code = rb.branch_code) FROM rb
UNION ALL SELECT branch_code, 'sale', count(DISTINCT sale_id) FROM s GROUP BY branch_code
UNION ALL SELECT branch_code, 'sale_item', count(*) FROM s GROUP BY branch_code
""")


def _merge_ctes(table: str, source: str, names: list[str]) -> str:
    """``{table}_map``: the north id that each name in ``source`` gets, held already or new."""
    same = " AND ".join(f"i.{c} IS NOT DISTINCT FROM t.{c}" for c in names)
    return f""",
{table}_in AS (SELECT {', '.join(names)}, min({table}_id) AS source_id FROM {source} GROUP BY ALL),
{table}_held AS (SELECT {', '.join(names)}, min({table}_id) AS held_id FROM c_{table} WHERE branch_code = 'north' GROUP BY ALL),
{table}_ids AS (SELECT i.*, CAST(coalesce(t.held_id, (SELECT coalesce(max({table}_id), 0) FROM c_{table} WHERE branch_code = 'north')
        + row_number() OVER (PARTITION BY t.held_id IS NULL ORDER BY i.source_id)) AS BIGINT) AS target_id
    FROM {table}_in i LEFT JOIN {table}_held t ON {same}),
{table}_map AS (SELECT i.{table}_id, t.target_id FROM {source} i JOIN {table}_ids t ON {same})"""


MERGE_SALES_NEW_IDS_SQL = _restore_sql(
    _LONG_SQL.format(b="west") + _merge_ctes("customer", "r_customer", ["customer_name"]) + _merge_ctes("product", "r_product", ["product_name", "list_price"]) + """,
heads AS (SELECT sale_id, (SELECT max(sale_id) FROM c_sale WHERE branch_code = 'north') + row_number() OVER (ORDER BY sale_date, sale_id) AS new_sale_id FROM r_sale)
SELECT s.sale_id, s.sale_item_id, CAST(h.new_sale_id AS BIGINT) AS new_sale_id,
    CAST((SELECT max(sale_item_id) FROM c_sale_item WHERE branch_code = 'north') + row_number() OVER (ORDER BY s.sale_id, s.sale_item_id) AS BIGINT) AS new_sale_item_id,
    c.target_id AS target_customer_id, p.target_id AS target_product_id
FROM scope s JOIN heads h USING (sale_id) JOIN customer_map c USING (customer_id) JOIN product_map p USING (product_id)
""")

MERGE_PRODUCT_LINKS_BY_NAME_SQL = _restore_sql(""",
w_product AS (SELECT * FROM c_product WHERE branch_code = 'west'),
w_category AS (SELECT * FROM c_category WHERE branch_code = 'west')""" + _merge_ctes("product", "w_product", ["product_name", "list_price"]) + _merge_ctes("category", "w_category", ["category_name"]) + """,
pairs AS (SELECT DISTINCT p.target_id AS target_product_id, k.target_id AS target_category_id
    FROM c_product_category l JOIN product_map p USING (product_id) JOIN category_map k USING (category_id) WHERE l.branch_code = 'west')
SELECT pairs.*, CASE WHEN EXISTS (SELECT 1 FROM c_product_category n WHERE n.branch_code = 'north' AND n.product_id = target_product_id AND n.category_id = target_category_id)
    THEN 'existing' ELSE 'inserted' END AS outcome, CAST(NULL AS BIGINT) AS skipped_count
FROM pairs
""")
