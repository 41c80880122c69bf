"""Key-level helpers: conflict-ignoring inserts (get-or-create)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_missing(incoming: DataFrame, existing: DataFrame, keys: list[str], first_by: str = "modifieddate") -> DataFrame:
    """Incoming rows whose key is absent from ``existing``, one per key: the first by ``first_by``.

    A conflict-ignoring insert: keys already present produce nothing, whatever their
    other columns say. Ties on ``first_by`` are broken on the remaining columns, so the
    choice is deterministic. The reduction is a grouped aggregate keyed on the natural
    key (map-side partial aggregation), and the existence test an anti-join.
    """
    others = [c for c in incoming.columns if c not in keys and c != first_by]
    packed = F.struct(F.col(first_by).alias(first_by), *[F.col(c).alias(c) for c in others])
    first = incoming.groupBy(*keys).agg(F.min(packed).alias("_first"))
    rows = first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [first_by, *others]]).select(*incoming.columns)
    return rows.join(existing.select(*keys).distinct(), keys, "left_anti")
