"""Incremental load steps: rows to append to an existing warehouse.

Each step returns only new rows with keys above those already issued; existing rows
and keys never change (dimensions keep history type 0). Every step is an anti-join of
the incoming clean rows against the current warehouse, so re-running a step after
it was written returns nothing. That also makes a stopped load safe to rerun.

The largest issued key enters each plan as a scalar subquery, so no value travels
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.functions.keys import assign_surrogate_keys
from shopvault.operators import warehouse as W
from shopvault.sources.extracts import BranchRegistry


def absent_from(incoming: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose ``keys`` do not occur in ``existing``.

    The existing table is first reduced to the incoming keys, so of a large table only the
    matching keys meet the incoming rows. Adaptive execution decides from the real sizes
    whether the keys are broadcast or shuffled.
    """
    hits = existing.select(*keys).join(incoming.select(*keys), keys, "left_semi")
    return incoming.join(hits, keys, "left_anti")


def new_branches(registry: BranchRegistry, spark: SparkSession, dim_branch: DataFrame) -> DataFrame:
    """Registered branches absent from the branch dimension, keyed by their registration order."""
    return registry.dim_branch(spark).join(dim_branch.select("branch_code"), "branch_code", "left_anti").select(
        *schemas.WAREHOUSE["dim_branch"].fieldNames()
    )


def new_dates(bounds: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Days of the new sale-date span absent from the calendar, keyed after its largest key.

    Back-filled days before the old start get higher keys than existing days, so
    ``date_key`` order is not date order: always filter on ``full_date``.
    """
    # Bounds cover the existing calendar too, so the calendar never gets a gap even when
    # the incoming sales are a narrow slice far from it.
    spanned = bounds.select(
        F.least(F.col("min_date"), dim_date.agg(F.min("full_date")).scalar()).alias("min_date"),
        F.greatest(F.col("max_date"), dim_date.agg(F.max("full_date")).scalar()).alias("max_date"),
    )
    days = W.calendar_rows(spanned).join(dim_date.select("full_date"), "full_date", "left_anti")
    after = dim_date.agg(F.max("date_key")).scalar()
    keyed = assign_surrogate_keys(days, ["full_date"], "date_key", after=after, buckets=[F.year("full_date")])
    return keyed.select(*schemas.WAREHOUSE["dim_date"].fieldNames())


def new_dimension_rows(name: str, clean: DataFrame, registry: BranchRegistry, existing: DataFrame) -> DataFrame:
    """Clean ``(branch, id)`` rows absent from dimension ``name``, keyed after its largest key.

    Known ids are skipped even when their attributes changed (renames, price changes).
    """
    table, id_col, _attrs, key = W.DIMENSIONS[name]
    rows = W.dimension_rows(table, clean, registry).join(existing.select("branch_key", id_col), ["branch_key", id_col], "left_anti")
    keyed = assign_surrogate_keys(rows, ["branch_key", id_col], key, after=existing.agg(F.max(key)).scalar())
    return keyed.select(*schemas.WAREHOUSE[name].fieldNames())


def new_bridge(links: DataFrame, dim_product: DataFrame, dim_category: DataFrame, bridge: DataFrame, registry: BranchRegistry) -> DataFrame:
    """Key pairs absent from the bridge, resolved against dimensions that already hold new rows."""
    pairs = W.bridge_pairs(links, dim_product, dim_category, registry)
    return pairs.join(bridge.select("product_key", "category_key"), ["product_key", "category_key"], "left_anti")


MATCH_KEYS = {
    # A line is known when its sale already has a fact for the same product.
    "sale_product": ["branch_key", "sale_id", "product_key"],
    # A line is known by the fact's declared unique key.
    "line": ["branch_key", "sale_id", "sale_item_id"],
}


def new_facts(
    items: DataFrame,
    sales: DataFrame,
    registry: BranchRegistry,
    dims: dict[str, DataFrame],
    fact: DataFrame,
    match: str = "sale_product",
) -> DataFrame:
    """Clean lines not yet in the fact, keyed after the largest ``fact_key``.

    ``match="sale_product"`` treats a line as known when its sale already has a fact
    for the same product: a later line repeating a product of a loaded sale is never
    loaded, while several new lines of one sale with one product all are.
    ``match="line"`` uses the unique key ``(branch, sale, line)``. ``list_price`` is
    the dimension's, which is the first price the warehouse saw.

    Returns fact-table columns plus ``branch_code``, ``sale_date``, ``customer_id`` and
    ``product_id``.
    """
    keys = MATCH_KEYS[match]
    resolved = W.resolved_sale_lines(items, sales, registry, dims)
    fresh = absent_from(resolved, fact, keys)
    # A loaded line that now names another sale or product would get a second fact.
    line = ["branch_key", "sale_item_id"]
    clash = F.when(F.col("_held"), F.raise_error(F.lit("a loaded sale line names another sale or product")).cast("bigint")).otherwise(F.col("sale_item_id"))
    held = fact.join(fresh.select(*line), line, "left_semi").select(*line, F.lit(True).alias("_held"))
    fresh = fresh.join(held, line, "left").withColumn("sale_item_id", clash).drop("_held")
    return W.key_facts(fresh, after=fact.agg(F.max("fact_key")).scalar())

