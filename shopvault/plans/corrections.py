"""Jobs that bring corrections of loaded sales into the warehouse and its weekly mart.

A correcting delivery consists of ``shop_sale_change`` and ``shop_sale_item_change``: later
versions of sale headers and lines. Facts take the values of the newest valid version and keep
their keys; only the ISO weeks of corrected facts are computed again. Everything that one run
writes becomes visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.functions.calendar import iso_week, iso_year
from shopvault.operators import corrections as C
from shopvault.operators import incremental as I
from shopvault.operators import warehouse as W
from shopvault.operators.cleaning import missing_parents
from shopvault.plans.incremental import SNAPSHOT_BEFORE, load_incremental
from shopvault.plans.ingest import CLEAN_ROWS_SQL, clean_rows_ctes, clean_tables_from
from shopvault.plans.load import build_warehouse, clean_rows, fixed_bounds, ingest_for_load, load_initial, read_fact_view, update_dimension
from shopvault.plans.mart import read_mart, refresh_week_range, refresh_weeks
from shopvault.session import new_work_dir
from shopvault.sources.extracts import BranchRegistry, read_extract
from shopvault.sources.store import TableStore


class LineConflicts(ValueError):
    """A load was refused because loaded lines now name another product or sale; ``rows`` lists them."""

    def __init__(self, rows: DataFrame):
        super().__init__("loaded sale lines name another product or sale")
        self.rows = rows


def read_changes(spark: SparkSession, extracts_dir: str, table: str) -> DataFrame:
    """Later versions of ``sale`` or ``sale_item`` rows."""
    path = f"{extracts_dir.rstrip('/')}/{schemas.EXTRACT_NAMES[table]}_change.parquet"
    return spark.read.schema(schemas.extract_schema(table)).parquet(path)


def write_current_sales(spark: SparkSession, extracts_dir: str, clean: dict[str, DataFrame], registry: BranchRegistry, only_touched: bool = True) -> TableStore:
    """Tables ``sale`` and ``sale_item`` with the current headers and lines after the correcting delivery.

    Rejected versions go to ``rejected_sale`` and ``rejected_sale_item``, each with its reason.
    ``only_touched`` leaves out rows that the delivery can't affect.
    """
    store = TableStore(spark, new_work_dir(spark, "current-sales"), new=True)
    sales, items = read_extract(spark, extracts_dir, "sale"), read_extract(spark, extracts_dir, "sale_item")
    later = {t: read_changes(spark, extracts_dir, t) for t in ("sale", "sale_item")}

    def written(name: str, rows: DataFrame) -> DataFrame:
        store.create(name, rows)
        return store.read(name)

    if only_touched:
        sales, items = C.touched_rows(sales, items, later["sale"], later["sale_item"], written)
    parents = dict(clean)
    for table, rows in (("sale", sales), ("sale_item", items)):
        missing = {}
        if not only_touched:
            for col, ids in missing_parents(table, rows.unionByName(later[table]).where(registry.is_registered()), parents).items():
                store.create(f"missing_{col}", ids)
                missing[col] = store.read(f"missing_{col}")
        store.create(f"checked_{table}", C.checked_versions(table, rows, later[table], parents, registry, missing))
        checked = store.read(f"checked_{table}")
        store.create(table, C.current_rows(table, checked.drop("rowguid")))
        store.create(f"rejected_{table}", checked.where("reject_reason is not null").distinct())
        parents[table] = store.read(table)
    return store


def _resolved(wh: TableStore, current: TableStore, registry: BranchRegistry) -> DataFrame:
    """Current lines with their warehouse keys."""
    dims = wh.read_all(["dim_customer", "dim_product", "dim_date"])
    return W.resolved_sale_lines(current.read("sale_item"), current.read("sale"), registry, dims, strict=True)


def _replace_facts(wh: TableStore, changed: DataFrame) -> None:
    """Write the changed facts. Only the months in which they lay or lie are rewritten."""
    days = wh.read("dim_date").select("date_key", F.col("full_date").alias("sale_date"))
    keys = changed.select("date_key").union(changed.select("old_date_key")).distinct()
    months = sorted(r[0] for r in days.join(keys, "date_key").select(W.sale_month("sale_date")).distinct().collect())
    kept = wh.read("fact_sale_item", months).join(changed.select("fact_key"), "fact_key", "left_anti")
    rows = W.fact_table_rows(kept).unionByName(W.fact_table_rows(changed))
    wh.replace_parts("fact_sale_item", W.monthly_fact_rows(rows.join(days, "date_key")), months)


def correct_facts(wh: TableStore, current: TableStore, registry: BranchRegistry) -> DataFrame:
    """Give facts the values of their current lines; returns the corrected facts with ``old_date_key``.

    Lines without a fact are not added. Missing days are added to the calendar. Repeating it corrects nothing.
    """
    with wh.transaction():
        wh.append("dim_date", I.new_dates(fixed_bounds(wh.spark, current.read("sale")), wh.read("dim_date")))
        # Written first, so that Spark knows how few lines there are when it plans their join with all facts.
        current.create("resolved", _resolved(wh, current, registry))
        current.create("changed", C.changed_facts(wh.read("fact_sale_item"), current.read("resolved"), [*C.FACT_VALUES, "list_price"]))
        changed = current.read("changed")
        _replace_facts(wh, changed)
    return changed


def weeks_of(dim_date: DataFrame, date_keys: DataFrame) -> DataFrame:
    """The distinct ISO weeks of the one-column table ``date_keys``."""
    days = dim_date.join(date_keys.toDF("date_key").distinct(), "date_key", "left_semi")
    return days.select(iso_year("full_date").alias("iso_year"), iso_week("full_date").alias("iso_week")).distinct()


def _loaded(spark: SparkSession, extracts_dir: str) -> tuple[TableStore, BranchRegistry, dict[str, DataFrame]]:
    registry = BranchRegistry.read(spark, extracts_dir)
    clean = clean_rows(spark, extracts_dir, registry)
    wh = TableStore(spark, new_work_dir(spark, "warehouse"), new=True)
    load_initial(wh, clean, registry)
    return wh, registry, clean


def _fill_mart(store: TableStore) -> None:
    """Weekly measures of all facts, in the warehouse's own store, so that both change together."""
    span = store.read("dim_date").agg(F.min("full_date"), F.max("full_date")).first()
    refresh_week_range(store, store, span[0], span[1], "expand")


# ---- jobs over the extracts -----------------------------------------------------


def fact_corrections(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Apply later versions of loaded headers and lines to their facts; return all facts and whether each was corrected."""
    wh, registry, clean = _loaded(spark, extracts_dir)
    changed = correct_facts(wh, write_current_sales(spark, extracts_dir, clean, registry), registry)
    marked = read_fact_view(wh, registry).join(changed.select("fact_key", F.lit(True).alias("corrected")), "fact_key", "left")
    return marked.select(
        "fact_key", "branch_code", "sale_id", "sale_item_id", "sale_date", "customer_id", "product_id",
        "quantity", "unit_price", "list_price", "line_amount", F.coalesce("corrected", F.lit(False)).alias("corrected"),
    )


def mart_refresh_after_corrections(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Correct the facts, then refresh exactly the weeks in which a corrected fact lay or lies; return the mart."""
    wh, registry, clean = _loaded(spark, extracts_dir)
    _fill_mart(wh)
    current = write_current_sales(spark, extracts_dir, clean, registry)
    with wh.transaction():
        changed = correct_facts(wh, current, registry)
        current.create("weeks", weeks_of(wh.read("dim_date"), changed.select("date_key").union(changed.select("old_date_key"))))
        refresh_weeks(wh, wh, current.read("weeks"))
    weeks = current.read("weeks").withColumn("refreshed", F.lit(True))
    mart = read_mart(wh, registry).join(weeks, ["iso_year", "iso_week"], "left")
    return mart.select(*schemas.WEEKLY_COLUMNS, F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


def load_unless_conflicting(wh: TableStore, clean: dict[str, DataFrame], current: TableStore, registry: BranchRegistry) -> dict[str, int]:
    """Incremental load of the current lines that raises :class:`LineConflicts` before it writes anything."""
    lines = W.sale_lines(current.read("sale_item"), current.read("sale"), registry)
    products = wh.read("dim_product").select("branch_key", "product_id", "product_key")
    current.create("conflicts", C.line_conflicts(wh.read("fact_sale_item"), lines.join(products, ["branch_key", "product_id"])))
    if not current.read("conflicts").isEmpty():
        raise LineConflicts(current.read("conflicts"))
    return load_incremental(wh, {**clean, "sale": current.read("sale"), "sale_item": current.read("sale_item")}, registry)


def incremental_line_conflicts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Loaded lines that now name another sale or product; an incremental load that meets any is refused."""
    wh, registry, clean = _loaded(spark, extracts_dir)
    current = write_current_sales(spark, extracts_dir, clean, registry)
    try:
        load_unless_conflicting(wh, clean, current, registry)
    except LineConflicts as refused:
        found = refused.rows
    else:
        found = current.read("conflicts")
    ids = wh.read("dim_product").select("product_key", "product_id")
    for side in ("loaded", "new"):
        found = found.join(ids.toDF(f"{side}_product_key", f"{side}_product_id"), f"{side}_product_key")
    return found.withColumn("branch_code", registry.code_of("branch_key")).select(
        "branch_code", "sale_item_id", "loaded_sale_id", "loaded_product_id", "new_sale_id", "new_product_id"
    )


def update_warehouse(wh: TableStore, clean: dict[str, DataFrame], current: TableStore, registry: BranchRegistry) -> dict[str, tuple[int, int]]:
    """Add new rows, overwrite changed ones and refresh the mart weeks they lie in, all or nothing.

    Returns rows inserted and updated per table. Surrogate keys stay, and nothing is deleted.
    """
    spark, report = wh.spark, {}
    with wh.transaction():
        report["dim_branch"] = wh.append("dim_branch", I.new_branches(registry, spark, wh.read("dim_branch"))), 0
        report["dim_date"] = wh.append("dim_date", I.new_dates(fixed_bounds(spark, current.read("sale")), wh.read("dim_date"))), 0
        for name, (table, *_rest) in W.DIMENSIONS.items():
            changed = update_dimension(wh, name, W.dimension_rows(table, clean[table], registry), current)
            actions = {r["action"]: r["count"] for r in changed.groupBy("action").count().collect()}
            report[name] = actions.get("inserted", 0), actions.get("updated", 0)
        links = I.new_bridge(clean["product_category"], wh.read("dim_product"), wh.read("dim_category"), wh.read("bridge_product_category"), registry)
        report["bridge_product_category"] = wh.append("bridge_product_category", links.select("product_key", "category_key")), 0

        resolved, fact = _resolved(wh, current, registry), wh.read("fact_sale_item")
        # A fact keeps the list price it was stored with unless something else about it changed.
        current.create("new_or_changed", C.new_or_changed_lines(fact, resolved, C.FACT_VALUES))
        differing = current.read("new_or_changed")
        changed = differing.where("fact_key is not null").drop("sale_date")
        updated = changed.count()
        new = W.key_facts(differing.where("fact_key is null").drop("fact_key", "old_date_key"), after=fact.agg(F.max("fact_key")).scalar())
        if updated:
            _replace_facts(wh, changed)
        inserted = wh.append("fact_sale_item", W.monthly_fact_rows(new))
        report["fact_sale_item"] = inserted, updated
        dates = changed.select("date_key").union(changed.select("old_date_key")).union(wh.read_last_written("fact_sale_item").select("date_key"))
        current.create("weeks", weeks_of(wh.read("dim_date"), dates))
        refresh_weeks(wh, wh, current.read("weeks"))
    return report


def nightly_warehouse_update(spark: SparkSession, extracts_dir: str, snapshot_before=SNAPSHOT_BEFORE) -> DataFrame:
    """Bring a snapshot's warehouse and mart up to date in one run; rows inserted, updated and held per table."""
    wh, registry = build_warehouse(spark, extracts_dir, as_of=snapshot_before)
    _fill_mart(wh)
    # Headers and lines are cleaned together with their later versions.
    clean = clean_tables_from(ingest_for_load(spark, extracts_dir, registry, tables=["category", "customer", "product", "product_category"]))
    current = write_current_sales(spark, extracts_dir, clean, registry, only_touched=False)
    report = update_warehouse(wh, clean, current, registry)
    rows = [(t, *map(int, report[t]), wh.read(t).count()) for t in schemas.WAREHOUSE_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_inserted bigint, rows_updated bigint, rows_after bigint")


# Current headers and lines in plain SQL (DuckDB): of both deliveries, the newest valid version of each row.
CURRENT_SALES_SQL = CLEAN_ROWS_SQL + """,
hv AS (SELECT *, 0 AS later FROM shop_sale UNION ALL BY NAME SELECT *, 1 AS later FROM shop_sale_change),
h AS (SELECT * FROM hv v WHERE branch_code IN (SELECT branch_code FROM reg) AND sale_date IS NOT NULL AND total_amount >= 0
    AND EXISTS (SELECT 1 FROM c_customer c WHERE c.branch_code = v.branch_code AND c.customer_id = v.customer_id)
    QUALIFY row_number() OVER (PARTITION BY branch_code, sale_id ORDER BY modifieddate DESC, later DESC) = 1),
iv AS (SELECT *, 0 AS later FROM shop_sale_item UNION ALL BY NAME SELECT *, 1 AS later FROM shop_sale_item_change),
i AS (SELECT * FROM iv v WHERE quantity > 0 AND unit_price >= 0 AND line_amount >= 0
    AND EXISTS (SELECT 1 FROM h WHERE h.branch_code = v.branch_code AND h.sale_id = v.sale_id)
    AND EXISTS (SELECT 1 FROM c_product p WHERE p.branch_code = v.branch_code AND p.product_id = v.product_id)
    QUALIFY row_number() OVER (PARTITION BY branch_code, sale_item_id ORDER BY modifieddate DESC, later DESC) = 1),
loaded AS (SELECT row_number() OVER (ORDER BY r.branch_key, l.sale_id, l.sale_item_id) AS fact_key, l.*, s.sale_date, s.customer_id
    FROM c_sale_item l JOIN c_sale s USING (branch_code, sale_id) JOIN reg r USING (branch_code)),
corrected AS (SELECT l.fact_key, l.branch_code, i.sale_id, l.sale_item_id, h.sale_date, h.customer_id, i.product_id,
    i.quantity, i.unit_price, p.list_price, i.line_amount, l.sale_date AS old_date,
    (l.sale_id, l.sale_date, l.customer_id, l.product_id, l.quantity, l.unit_price, l.line_amount)
        <> (i.sale_id, h.sale_date, h.customer_id, i.product_id, i.quantity, i.unit_price, i.line_amount) AS corrected
    FROM loaded l JOIN i ON i.branch_code = l.branch_code AND i.sale_item_id = l.sale_item_id
    JOIN h ON h.branch_code = i.branch_code AND h.sale_id = i.sale_id
    JOIN c_product p ON p.branch_code = i.branch_code AND p.product_id = i.product_id)
"""

FACT_CORRECTIONS_SQL = CURRENT_SALES_SQL + "SELECT * EXCLUDE (old_date) FROM corrected"

INCREMENTAL_LINE_CONFLICTS_SQL = CURRENT_SALES_SQL + """
SELECT i.branch_code, i.sale_item_id, l.sale_id, l.product_id, i.sale_id, i.product_id
FROM i JOIN loaded l ON l.branch_code = i.branch_code AND l.sale_item_id = i.sale_item_id
WHERE NOT EXISTS (SELECT 1 FROM loaded k WHERE k.branch_code = i.branch_code AND k.sale_id = i.sale_id AND k.product_id = i.product_id)
"""

MART_REFRESH_AFTER_CORRECTIONS_SQL = CURRENT_SALES_SQL + """,
days AS (SELECT sale_date AS d FROM corrected WHERE corrected UNION SELECT old_date FROM corrected WHERE corrected),
w AS (SELECT branch_code, CAST(date_trunc('week', sale_date) AS DATE) AS monday, sum(line_amount) AS rev, sum(quantity) AS qty,
    count(DISTINCT sale_id) AS orders, count(DISTINCT customer_id) AS customers FROM corrected GROUP BY ALL)
SELECT branch_code, CAST(isoyear(monday) AS INTEGER), CAST(week(monday) AS INTEGER), monday, monday + 6, rev, qty, orders, customers,
    CAST((2 * CAST(rev * 100 AS HUGEINT) + orders) // (2 * orders) / 100.0 AS DECIMAL(16, 2)) AS avg_check,
    CAST((2 * CAST(qty * 1000 AS HUGEINT) + orders) // (2 * orders) / 1000.0 AS DECIMAL(16, 3)) AS avg_items,
    monday IN (SELECT CAST(date_trunc('week', d) AS DATE) FROM days) AS refreshed
FROM w
"""

# Without refreshing the mart: rows inserted, updated and held per table.
NIGHTLY_WAREHOUSE_UPDATE_SQL = CURRENT_SALES_SQL + "," + clean_rows_ctes("s_", as_of=SNAPSHOT_BEFORE) + """,
old_facts AS (SELECT l.*, s.sale_date, s.customer_id FROM s_c_sale_item l JOIN s_c_sale s USING (branch_code, sale_id)),
new_facts AS (SELECT i.*, h.sale_date, h.customer_id FROM i JOIN h ON h.branch_code = i.branch_code AND h.sale_id = i.sale_id),
span AS (SELECT max(sale_date) - min(sale_date) + 1 AS n FROM s_c_sale),
whole AS (SELECT greatest(max(h.sale_date), (SELECT max(sale_date) FROM s_c_sale)) - least(min(h.sale_date), (SELECT min(sale_date) FROM s_c_sale)) + 1 AS n FROM h),
found AS (
SELECT 'dim_branch' AS table_name, 0 AS inserted, 0 AS updated, (SELECT count(*) FROM reg) AS before
UNION ALL SELECT 'dim_date', whole.n - span.n, 0, span.n FROM whole, span
UNION ALL SELECT 'dim_customer', count(*) FILTER (o.customer_id IS NULL), count(*) FILTER (o.customer_name <> n.customer_name), (SELECT count(*) FROM s_c_customer)
    FROM c_customer n LEFT JOIN s_c_customer o ON o.branch_code = n.branch_code AND o.customer_id = n.customer_id
UNION ALL SELECT 'dim_product', count(*) FILTER (o.product_id IS NULL), count(*) FILTER ((o.product_name, o.list_price) <> (n.product_name, n.list_price)), (SELECT count(*) FROM s_c_product)
    FROM c_product n LEFT JOIN s_c_product o ON o.branch_code = n.branch_code AND o.product_id = n.product_id AND o.product_id IS NOT NULL
UNION ALL SELECT 'dim_category', count(*) FILTER (o.category_id IS NULL), count(*) FILTER (o.category_name <> n.category_name), (SELECT count(*) FROM s_c_category)
    FROM c_category n LEFT JOIN s_c_category o ON o.branch_code = n.branch_code AND o.category_id = n.category_id
UNION ALL SELECT 'bridge_product_category', count(*) FILTER (o.product_id IS NULL), 0, (SELECT count(*) FROM s_c_product_category)
    FROM c_product_category n LEFT JOIN s_c_product_category o ON o.branch_code = n.branch_code AND o.product_id = n.product_id AND o.category_id = n.category_id
UNION ALL SELECT 'fact_sale_item', count(*) FILTER (o.sale_item_id IS NULL), count(*) FILTER (o.sale_item_id IS NOT NULL AND
        (o.sale_id, o.sale_date, o.customer_id, o.product_id, o.quantity, o.unit_price, o.line_amount) <> (n.sale_id, n.sale_date, n.customer_id, n.product_id, n.quantity, n.unit_price, n.line_amount)),
        (SELECT count(*) FROM old_facts)
    FROM new_facts n LEFT JOIN old_facts o ON o.branch_code = n.branch_code AND o.sale_item_id = n.sale_item_id)
SELECT table_name, CAST(inserted AS BIGINT), CAST(updated AS BIGINT), CAST(before + inserted AS BIGINT) FROM found
"""
