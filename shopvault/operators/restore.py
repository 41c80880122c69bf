"""Rebuilding branch operational tables from the warehouse (reverse ETL).

A restore's scope is the facts of one or more branches dated in an inclusive range.
From it come the customers and products with a fact in scope, the categories linked
to any product of the branch (whatever the dates), the links between restored
products and categories, sale headers (their total is the sum of the restored lines)
and lines. Everything is set-based: id maps are joins, never row loops.

Restores are lossy by nature: customers and products without a sale in range,
unlinked categories, sales without lines and the original audit columns cannot come
back, and a header whose total differed from its lines returns with the lines' sum.

The functions keep ``branch_key`` on every row, so one run can restore many branches
at once; ids are kept per branch, so equal ids of different branches never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.functions.calendar import as_date
from shopvault.functions.keys import assign_surrogate_keys


class RestoreError(ValueError):
    """A restore request that cannot be served."""


def validate_range(start, end) -> tuple:
    start, end = as_date(start), as_date(end)
    if start is None or end is None:
        raise RestoreError("restore range has a null bound")
    if start > end:
        raise RestoreError(f"restore range is inverted: {start} > {end}")
    return start, end


def scope_facts(fact: DataFrame, dim_date: DataFrame, start, end, branch_keys: list[int] | None = None) -> DataFrame:
    """Facts dated in ``[start, end]`` (on the calendar date, never on ``date_key`` order)."""
    days = dim_date.where(F.col("full_date").between(F.lit(start), F.lit(end))).select("date_key", F.col("full_date").alias("sale_date"))
    scoped = fact if branch_keys is None else fact.where(F.col("branch_key").isin(branch_keys))
    return scoped.join(days, "date_key")


def restore_customers(scope: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """``branch_key, customer_key, customer_id, customer_name`` of customers with a fact in scope."""
    used = scope.select("customer_key").distinct()
    return dim_customer.join(used, "customer_key", "left_semi").select("branch_key", "customer_key", "customer_id", "customer_name")


def restore_products(scope: DataFrame, dim_product: DataFrame) -> DataFrame:
    """``branch_key, product_key, product_id, product_name, list_price`` of products with a fact in scope."""
    used = scope.select("product_key").distinct()
    return dim_product.join(used, "product_key", "left_semi").select("branch_key", "product_key", "product_id", "product_name", "list_price")


def linked_categories(dim_category: DataFrame, bridge: DataFrame, branch_keys: list[int] | None = None) -> DataFrame:
    """Categories bridged to any product of the branches, whatever the dates."""
    cats = dim_category if branch_keys is None else dim_category.where(F.col("branch_key").isin(branch_keys))
    return cats.join(bridge.select("category_key").distinct(), "category_key", "left_semi").select(
        "branch_key", "category_key", "category_id", "category_name"
    )


def restored_links(bridge: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct bridge pairs whose product and category are both restored, in branch ids."""
    return (
        bridge.join(products.select("product_key", "branch_key", "product_id"), "product_key")
        .join(categories.select("category_key", "category_id"), "category_key")
        .select("branch_key", "product_id", "category_id")
        .distinct()
    )


def sale_headers(scope: DataFrame) -> DataFrame:
    """One header per scope sale: its date, customer and the sum of its lines as ``decimal(14,2)``."""
    return scope.groupBy("branch_key", "sale_id", "sale_date", "customer_key").agg(
        F.sum("line_amount").cast(schemas.AMOUNT).alias("total_amount")
    )


def remap_ids(incoming: DataFrame, target: DataFrame, id_col: str, by: list[str] | None = None) -> DataFrame:
    """``old_id -> new_id``: keep an id free in the target, else issue one that collides with nothing.

    A conflicting id becomes ``M + rank`` among the conflicting ids in ascending order,
    where ``M`` is the larger of the largest target id and the largest incoming id, so
    a new id can take neither a target id nor an id another incoming row keeps.
    ``by`` partitions the mapping (for example per branch). Ranks come from bucketed
    surrogate keys minus each partition's first key, so even a partition holding most
    rows is ranked by many tasks.
    """
    by = by or []
    old = incoming.select(*by, F.col(id_col).alias("old_id")).where(F.col("old_id").isNotNull()).distinct()
    taken = target.select(*by, F.col(id_col).alias("old_id"), F.lit(True).alias("_taken")).distinct()
    flagged = old.join(taken, [*by, "old_id"], "left")
    free = flagged.where(F.col("_taken").isNull()).select(*by, "old_id", F.col("old_id").alias("new_id"))
    conflicting = flagged.where(F.col("_taken").isNotNull()).select(*by, "old_id")
    if by:
        tops = (
            old.groupBy(*by).agg(F.max("old_id").alias("_mi"))
            .join(target.groupBy(*by).agg(F.max(id_col).alias("_mt")), by, "left")
            .select(*by, F.greatest(F.col("_mi"), F.coalesce(F.col("_mt"), F.lit(0))).alias("_m"))
        )
        tag = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in by])
        ranked = assign_surrogate_keys(
            conflicting.withColumn("_part", tag), ["_part", "old_id"], "_g",
            buckets=[F.col("_part"), F.shiftright(F.col("old_id"), 16)],
        )
        starts = ranked.groupBy("_part").agg(F.min("_g").alias("_g0"))
        moved = ranked.join(starts, "_part").join(tops, by).select(
            *by, "old_id", (F.col("_m") + F.col("_g") - F.col("_g0") + 1).cast("bigint").alias("new_id")
        )
    else:
        m = F.greatest(old.agg(F.max("old_id")).scalar(), F.coalesce(target.agg(F.max(id_col)).scalar(), F.lit(0)))
        ranked = assign_surrogate_keys(conflicting, ["old_id"], "_rank")
        moved = ranked.select("old_id", (m + F.col("_rank")).cast("bigint").alias("new_id"))
    return free.unionByName(moved)


def match_by_natural_key(
    incoming: DataFrame,
    target: DataFrame,
    on: list[str],
    id_col: str,
) -> DataFrame:
    """Reuse target ids for incoming rows matching on ``on``; issue new ids for the rest.

    Incoming rows with equal keys collapse into one with ``source_id`` = their smallest
    id. A match takes the smallest target id with that key; unmatched keys get
    (largest target id) + rank of ``source_id`` among unmatched keys. Returns
    ``*on, source_id, matched, target_id``. Keys compare exactly (``<=>``, so nulls
    match nulls), with no trimming or case folding.
    """
    groups = incoming.groupBy(*on).agg(F.min(id_col).alias("source_id"))
    targets = target.groupBy(*on).agg(F.min(id_col).alias("_tid"))
    cond = [groups[c].eqNullSafe(targets[c]) for c in on]
    joined = groups.join(targets, cond, "left").select(*[groups[c] for c in on], "source_id", "_tid")
    matched = joined.where(F.col("_tid").isNotNull()).select(*on, "source_id", F.lit(True).alias("matched"), F.col("_tid").alias("target_id"))
    fresh = joined.where(F.col("_tid").isNull()).select(*on, "source_id")
    top = target.agg(F.max(id_col)).scalar()
    keyed = assign_surrogate_keys(fresh, ["source_id"], "target_id", after=top)
    inserted = keyed.select(*on, "source_id", F.lit(False).alias("matched"), "target_id")
    return matched.unionByName(inserted)


def fail_if_null(df: DataFrame, cols: list[str], message: str) -> DataFrame:
    """Fail the job (nothing is written) when any of ``cols`` is null on some row."""
    bad: Column = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull()
    first = cols[0]
    return df.withColumn(first, F.when(bad, F.raise_error(F.lit(message)).cast(df.schema[first].dataType)).otherwise(F.col(first)))


def occurrence(df: DataFrame, keys: list[str], order: list[str], name: str = "_occ") -> DataFrame:
    """Number rows with equal ``keys`` 1, 2, ... in ``order``, so equal rows pair one to one."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def merge_sales(heads: DataFrame, lines: DataFrame, sale_top, item_top) -> tuple[DataFrame, DataFrame]:
    """Issue new ids to mapped sales and lines that found no match.

    ``heads`` carry ``target_customer_id`` and ``_matched`` (a matched target sale or
    null); ``lines`` carry ``target_product_id`` and ``_matched``. New sale ids follow
    ``sale_top`` in ``(sale_date, sale_id)`` order; new line ids follow ``item_top`` in
    ``(sale_id, sale_item_id)`` order. A line whose customer or product is unmapped gets
    no id. Returns headers with ``new_sale_id`` and lines with ``new_sale_id`` and
    ``new_sale_item_id`` (null where unmapped).
    """
    fresh_heads = heads.where(F.col("_matched").isNull() & F.col("target_customer_id").isNotNull())
    # Buckets (sale_date, sale_id >> 16) follow the id order, so no bucket holds more than one day's 65,536 ids.
    keyed_heads = assign_surrogate_keys(
        fresh_heads, ["sale_date", "sale_id"], "new_sale_id", after=sale_top, buckets=[F.col("sale_date"), F.shiftright(F.col("sale_id"), 16)]
    )
    sale_ids = keyed_heads.select("sale_id", "new_sale_id").unionByName(
        heads.where(F.col("_matched").isNotNull()).select("sale_id", F.col("_matched").alias("new_sale_id"))
    )
    heads_out = heads.join(sale_ids, "sale_id", "left")
    with_sale = lines.join(sale_ids.withColumnRenamed("new_sale_id", "_sale_new"), "sale_id", "left")
    mapped = F.col("target_product_id").isNotNull() & F.col("_sale_new").isNotNull()
    fresh_lines = with_sale.where(F.col("_matched").isNull() & mapped)
    keyed_lines = assign_surrogate_keys(fresh_lines, ["sale_id", "sale_item_id"], "new_sale_item_id", after=item_top).select("sale_item_id", "new_sale_item_id")
    lines_out = with_sale.join(keyed_lines, "sale_item_id", "left").select(
        *[c for c in lines.columns],
        F.when(mapped, F.col("_sale_new")).alias("new_sale_id"),
        F.when(mapped, F.coalesce(F.col("new_sale_item_id"), F.col("_matched"))).alias("new_sale_item_id"),
    )
    return heads_out, lines_out
