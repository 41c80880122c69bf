"""Later versions of sale headers and lines, and the loaded facts that they change.

A branch delivers corrections as new versions of rows it sent before. Of each row the
newest *valid* version counts: a rejected version leaves the earlier one standing.
Only rows that a delivery can affect are looked at, so the work on the extracts and on
the facts is a filter by the keys of the delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.operators.cleaning import classify, latest_versions
from shopvault.sources.extracts import BranchRegistry

LINE = ["branch_key", "sale_item_id"]
#: What a correction can change in a stored fact.
FACT_VALUES = ["sale_id", "date_key", "customer_key", "product_key", "quantity", "unit_price", "line_amount"]


def checked_versions(table: str, rows: DataFrame, later: DataFrame, parents: dict[str, DataFrame], registry: BranchRegistry, missing: dict[str, DataFrame] | None = None) -> DataFrame:
    """All versions of a table's rows in two deliveries, with ``is_later`` and ``reject_reason`` (null: valid).

    ``parents`` holds the current rows that the versions may refer to, ``missing`` ids that name none (see ``classify``).
    """
    both = rows.withColumn("is_later", F.lit(False)).unionByName(later.withColumn("is_later", F.lit(True)))
    checked = classify(table, both.where(registry.is_registered("branch_code")), parents, missing)
    # Random ids would be half of what is written, and only rejected versions are looked up by them.
    return checked.withColumn("rowguid", F.when(F.col("reject_reason").isNotNull(), F.col("rowguid")))


def current_rows(table: str, checked: DataFrame) -> DataFrame:
    """The newest valid version of each row; of equally new ones, that of the later delivery."""
    valid = checked.where("reject_reason is null").withColumn("_age", F.struct("modifieddate", "is_later"))
    newest = latest_versions(valid.drop("reject_reason"), ["branch_code", *schemas.BRANCH_KEYS[table]], "_age")
    return newest.select(*(c for c in schemas.extract_schema(table).fieldNames() if c in checked.columns))


def touched_rows(
    sales: DataFrame, items: DataFrame, later_sales: DataFrame, later_items: DataFrame, written: Callable[[str, DataFrame], DataFrame] = lambda _name, ids: ids
) -> tuple[DataFrame, DataFrame]:
    """The earlier versions of headers and lines that a later delivery of both can affect.

    Affected lines are those delivered again and those that ever belonged to a header delivered again.
    ``written`` may write a named table of ids and return it read back. Spark then knows how few
    they are when it plans the joins, and needn't shuffle all headers and lines to meet them.
    """
    sale, line = ["branch_code", "sale_id"], ["branch_code", "sale_item_id"]
    of_headers = items.join(later_sales.select(*sale).distinct(), sale, "left_semi").select(*line)
    lines = items.join(written("touched_lines", of_headers.union(later_items.select(*line)).distinct()), line, "left_semi")
    named = lines.select(*sale).union(later_items.select(*sale)).union(later_sales.select(*sale)).distinct()
    return sales.join(written("touched_sales", named), sale, "left_semi"), lines


def changed_facts(fact: DataFrame, resolved: DataFrame, compare: list[str]) -> DataFrame:
    """Facts whose line now has other values in the columns ``compare``: the new fact rows and ``old_date_key``.

    ``resolved`` holds current lines with their warehouse keys. Keys of facts stay as they were.
    """
    # Ids alone are small enough to be sent to the facts for longer than whole lines are.
    fact = fact.join(resolved.select(*LINE), LINE, "left_semi")
    old = fact.select("fact_key", *LINE, F.col("date_key").alias("old_date_key"), F.struct(*compare).alias("_old"))
    met = old.join(resolved, LINE)
    return met.where(F.col("_old") != F.struct(*compare)).select(*schemas.WAREHOUSE["fact_sale_item"].fieldNames(), "old_date_key")


def new_or_changed_lines(fact: DataFrame, resolved: DataFrame, compare: list[str]) -> DataFrame:
    """Current lines without a fact (``fact_key`` is null) and those of :func:`changed_facts`, found in one join; with ``sale_date``."""
    old = fact.select("fact_key", *LINE, F.col("date_key").alias("old_date_key"), F.struct(*compare).alias("_old"))
    met = resolved.join(old, LINE, "left").where(F.col("fact_key").isNull() | (F.col("_old") != F.struct(*compare)))
    return met.select(*schemas.WAREHOUSE["fact_sale_item"].fieldNames(), "old_date_key", "sale_date")


def line_conflicts(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """Current lines that a load by sale and product would store a second time, beside the fact they have.

    Returns ``branch_key, sale_item_id`` with sale and product key of the fact (``loaded_``) and of the line (``new_``).
    """
    loaded = fact.select(*LINE, F.col("sale_id").alias("loaded_sale_id"), F.col("product_key").alias("loaded_product_key"))
    new = resolved.select(*LINE, F.col("sale_id").alias("new_sale_id"), F.col("product_key").alias("new_product_key"))
    moved = loaded.join(new, LINE).where("loaded_sale_id <> new_sale_id or loaded_product_key <> new_product_key")
    pair = ["branch_key", "new_sale_id", "new_product_key"]
    known = fact.select("branch_key", F.col("sale_id").alias("new_sale_id"), F.col("product_key").alias("new_product_key"))
    return moved.join(known.join(moved.select(*pair), pair, "left_semi"), pair, "left_anti")
