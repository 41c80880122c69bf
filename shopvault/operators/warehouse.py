"""Building the star schema from clean branch rows.

Dimensions hold one row per ``(branch_key, id)``; ids from different branches never
merge. Keys are issued by :func:`assign_surrogate_keys` in natural-key order, which
also fails the job on a repeated natural key. The calendar is keyed by arithmetic
(days since the first date), with no window at all.

Fact rows join each line to its header (date and customer), then to the customer and
product dimensions. Joins against the customer and product dimensions are ordinary
equi-joins: those dimensions grow with the data, so adaptive execution decides at
run time whether to broadcast them and splits hot product keys (a carrier bag sold
with most sales) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.functions.calendar import as_date, days_between, with_calendar_parts
from shopvault.functions.keys import assign_surrogate_keys, default_buckets, write_with_keys
from shopvault.sources.extracts import BranchRegistry

DIMENSIONS = {
    # dimension: (branch table, id column, attribute columns, key column)
    "dim_customer": ("customer", "customer_id", ["customer_name"], "customer_key"),
    "dim_product": ("product", "product_id", ["product_name", "list_price"], "product_key"),
    "dim_category": ("category", "category_id", ["category_name"], "category_key"),
}


#: Dimensions are divided by ranges of their key, so that changed attributes rewrite only the ranges they lie in.
KEY_BLOCK = "key_block"
BLOCK_BITS = 18


def key_block(name: str, bits: int = BLOCK_BITS) -> Column:
    """The part of a stored dimension that holds a row: its key without the last ``bits`` bits."""
    return F.shiftright(F.col(DIMENSIONS[name][3]), bits).cast("string").alias(KEY_BLOCK)


def in_key_blocks(name: str, rows: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Rows of a dimension table with their part."""
    return rows.select(*schemas.WAREHOUSE[name].fieldNames(), key_block(name, bits))


def sale_date_bounds(sales: DataFrame) -> DataFrame:
    """Earliest and latest ``sale_date``; a branch without sales adds nothing."""
    return sales.agg(F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"))


def calendar_rows(bounds: DataFrame) -> DataFrame:
    """Every day of the inclusive bounds with year, month and day (no key)."""
    return with_calendar_parts(days_between(bounds, "min_date", "max_date", "full_date"))


def dim_date(bounds: DataFrame) -> DataFrame:
    """Calendar dimension: ``date_key`` 1 for the first day, increasing by one per day."""
    days = bounds.where(F.col("min_date").isNotNull() & (F.col("min_date") <= F.col("max_date"))).select(
        F.col("min_date"), F.explode(F.sequence("min_date", "max_date")).alias("full_date")
    )
    keyed = days.select((F.datediff("full_date", "min_date") + 1).cast("bigint").alias("date_key"), "full_date")
    return with_calendar_parts(keyed).select(*schemas.WAREHOUSE["dim_date"].fieldNames())


def dimension_rows(table: str, clean: DataFrame, registry: BranchRegistry) -> DataFrame:
    """A dimension's natural columns (``branch_key``, id, attributes) without the key."""
    _, id_col, attrs, _ = next(v for v in DIMENSIONS.values() if v[0] == table)
    return clean.where(registry.is_registered("branch_code")).select(
        registry.key_of("branch_code").alias("branch_key"), id_col, *attrs
    )


def build_dimension(name: str, clean: DataFrame, registry: BranchRegistry, after: int | Column = 0) -> DataFrame:
    """One keyed row per clean ``(branch, id)``; keys follow ``after`` in ``(branch_key, id)`` order."""
    table, id_col, attrs, key = DIMENSIONS[name]
    rows = dimension_rows(table, clean, registry)
    keyed = assign_surrogate_keys(rows, ["branch_key", id_col], key, after=after)
    return keyed.select(*schemas.WAREHOUSE[name].fieldNames())


def bridge_pairs(links: DataFrame, dim_product: DataFrame, dim_category: DataFrame, registry: BranchRegistry) -> DataFrame:
    """Distinct surrogate-key pairs of id links, resolved inside each link's branch.

    Returns ``product_key, category_key, branch_code, product_id, category_id``; links
    naming an absent product or category give nothing.
    """
    tagged = links.where(registry.is_registered("branch_code")).select(
        "branch_code", registry.key_of("branch_code").alias("branch_key"), "product_id", "category_id"
    )
    resolved = tagged.join(dim_product.select("branch_key", "product_id", "product_key"), ["branch_key", "product_id"]).join(
        dim_category.select("branch_key", "category_id", "category_key"), ["branch_key", "category_id"]
    )
    # A pair maps back to exactly one (branch, product_id, category_id), so one row per pair suffices.
    return resolved.groupBy("product_key", "category_key").agg(
        F.min("branch_code").alias("branch_code"), F.min("product_id").alias("product_id"), F.min("category_id").alias("category_id")
    )


def sale_lines(items: DataFrame, sales: DataFrame, registry: BranchRegistry) -> DataFrame:
    """Lines joined to their header: adds ``branch_key``, ``sale_date`` and ``customer_id``."""
    heads = sales.select("branch_code", "sale_id", "sale_date", "customer_id")
    lines = items.where(registry.is_registered("branch_code")).select(
        "branch_code", "sale_id", "sale_item_id", "product_id", "quantity", "unit_price", "line_amount"
    )
    return lines.join(heads, ["branch_code", "sale_id"]).withColumn("branch_key", registry.key_of("branch_code"))


def resolve_fact_keys(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date_df: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Attach ``customer_key``, ``product_key``, ``list_price`` and ``date_key`` to header-joined lines.

    Without ``strict`` lines whose customer, product or date is unknown drop out
    (inner joins). With ``strict`` they fail the job instead, so a load never
    writes a fact with a dangling reference.
    """
    how = "left" if strict else "inner"
    out = (
        lines.join(dim_customer.select("branch_key", "customer_id", "customer_key"), ["branch_key", "customer_id"], how)
        .join(dim_product.select("branch_key", "product_id", "product_key", "list_price"), ["branch_key", "product_id"], how)
        .join(dim_date_df.select(F.col("full_date").alias("sale_date"), "date_key"), ["sale_date"], how)
    )
    return _without_gaps(out) if strict else out


def resolved_sale_lines(
    items: DataFrame,
    sales: DataFrame,
    registry: BranchRegistry,
    dims: dict[str, DataFrame],
    strict: bool = False,
) -> DataFrame:
    """The same rows as :func:`resolve_fact_keys` over :func:`sale_lines`.

    Customer and date are looked up for each header, before its lines meet it: there are far fewer headers to shuffle.
    """
    how = "left" if strict else "inner"
    dates = dims["dim_date"].select(F.col("full_date").alias("sale_date"), "date_key")
    customers = dims["dim_customer"].select("branch_key", "customer_id", "customer_key")
    heads = sales.select("*", registry.key_of("branch_code").alias("branch_key")).join(customers, ["branch_key", "customer_id"], how).join(dates, "sale_date", how)
    products = dims["dim_product"].select("branch_key", "product_id", "product_key", "list_price")
    lines = items.where(registry.is_registered("branch_code")).select(
        "branch_code", registry.key_of("branch_code").alias("branch_key"), "sale_id", "sale_item_id", "product_id", "quantity", "unit_price", "line_amount"
    )
    heads = heads.select("branch_key", "sale_id", "sale_date", "customer_id", "customer_key", "date_key")
    out = lines.join(products, ["branch_key", "product_id"], how).join(heads, ["branch_key", "sale_id"])
    return _without_gaps(out) if strict else out


def _without_gaps(lines: DataFrame) -> DataFrame:
    """Fail the job if a line has no customer, product or date."""
    missing = F.col("customer_key").isNull() | F.col("product_key").isNull() | F.col("date_key").isNull()
    error = F.raise_error(F.lit("sale line refers to a missing dimension row")).cast("bigint")
    return lines.withColumn("date_key", F.when(missing, error).otherwise(F.col("date_key")))


FACT_ORDER = ["branch_key", "sale_id", "sale_item_id"]

# Columns of a fact as users read it: keys and natural columns together.
FACT_VIEW_COLUMNS = [
    "fact_key",
    "branch_key",
    "date_key",
    "customer_key",
    "product_key",
    "branch_code",
    "sale_id",
    "sale_item_id",
    "sale_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "list_price",
    "line_amount",
]


def key_facts(resolved: DataFrame, after: int | Column = 0) -> DataFrame:
    """Issue ``fact_key`` in ``(branch_key, sale_id, sale_item_id)`` order; a repeated line fails the job."""
    return write_with_keys(resolved, FACT_ORDER, "fact_key", after=after)


def sale_line_offsets(items: DataFrame, sales: DataFrame, registry: BranchRegistry) -> DataFrame:
    """``branch_key, sale_id, lines_before``: how many lines the sales before each one have, for sales with lines.

    Only ids and counts are put in order. That is far less to move than the lines themselves.
    """
    sale = ["branch_key", "sale_id"]
    lines, heads = (df.where(registry.is_registered("branch_code")).select(registry.key_of("branch_code").alias("branch_key"), "sale_id") for df in (items, sales))
    counts = lines.groupBy(*sale).agg(F.count("*").alias("_lines")).join(heads, sale, "left_semi").withColumn("_block", default_buckets(sale)[1])
    earlier_blocks = Window.orderBy("branch_key", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("branch_key", "_block").agg(F.sum("_lines").alias("_held"))
    blocks = blocks.select("branch_key", "_block", F.coalesce(F.sum("_held").over(earlier_blocks), F.lit(0)).alias("_earlier"))
    in_block = Window.partitionBy("branch_key", "_block").orderBy("sale_id").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("_earlier") + F.sum("_lines").over(in_block) - F.col("_lines")
    return counts.join(blocks, ["branch_key", "_block"]).select(*sale, before.alias("lines_before"))


def key_all_facts(resolved: DataFrame, offsets: DataFrame) -> DataFrame:
    """The keys of :func:`key_facts` for all lines of a first load, given their :func:`sale_line_offsets`.

    Lines meet their offset where they met their header, so they are neither shuffled nor written again for their keys.
    """
    sale = Window.partitionBy("branch_key", "sale_id").orderBy("sale_item_id")
    repeated = F.lag("sale_item_id").over(sale) == F.col("sale_item_id")
    error = F.raise_error(F.lit(f"duplicate key {FACT_ORDER} while assigning fact_key")).cast("bigint")
    key = F.when(repeated, error).otherwise(F.col("lines_before") + F.row_number().over(sale))
    return resolved.join(offsets, ["branch_key", "sale_id"]).withColumn("fact_key", key).drop("lines_before")


def fact_table_rows(facts: DataFrame) -> DataFrame:
    return facts.select(*schemas.WAREHOUSE["fact_sale_item"].fieldNames())


#: The fact table is divided by the month of sale, so a date range reads and a correction rewrites only its months.
FACT_MONTH = "sale_month"


def sale_month(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM").alias(FACT_MONTH)


def monthly_fact_rows(facts: DataFrame) -> DataFrame:
    """Rows for the fact table with their month, from facts that have a ``sale_date``."""
    return facts.select(*schemas.WAREHOUSE["fact_sale_item"].fieldNames(), sale_month("sale_date"))


def months_between(start, end) -> list[str]:
    """The months of an inclusive date range, as the fact table names them."""
    first, last = (d.year * 12 + d.month - 1 for d in (as_date(start), as_date(end)))
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(first, last + 1)]


def fact_view(fact: DataFrame, dims: dict[str, DataFrame], registry: BranchRegistry) -> DataFrame:
    """Stored facts with their natural columns: branch code, date, customer and product ids."""
    return (
        fact.join(dims["dim_date"].select("date_key", F.col("full_date").alias("sale_date")), "date_key")
        .join(dims["dim_customer"].select("customer_key", "customer_id"), "customer_key")
        .join(dims["dim_product"].select("product_key", "product_id"), "product_key")
        .withColumn("branch_code", registry.code_of("branch_key"))
        .select(*FACT_VIEW_COLUMNS)
    )
