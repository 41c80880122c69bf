"""Turning raw branch extracts into clean rows.

Per extract, in parent-before-child order:

1. drop rows of branches that are not registered;
2. keep the latest version per key (the greatest ``modifieddate``); exact repeats
   collapse with it;
3. reject a remaining row that has a null (other than ``rowguid``), negative money,
   a non-positive quantity, or a reference to a row that is not clean in the same
   branch. Parents are cleaned first, so a rejection cascades to children.

The latest-version step is a grouped aggregate keyed on the row identity, so
repeats and superseded versions collapse on the map side before the shuffle; an
identity holds only its own versions, so no key can be hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.sources.extracts import BranchRegistry


def latest_versions(df: DataFrame, keys: list[str], version_col: str = "modifieddate") -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``.

    Ties are broken on the remaining columns, so the choice is deterministic even
    when two rows share a version time.
    """
    others = [c for c in df.columns if c not in keys and c != version_col]
    packed = F.struct(F.col(version_col).alias(version_col), *[F.col(c).alias(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [version_col, *others]]).select(*df.columns)


def missing_parents(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For columns of ``table`` that many rows share a value of: ``branch_code`` and the ids that name no clean parent."""
    found = {}
    for child, col, parent, parent_col in schemas.BRANCH_REFERENCES:
        if child == table and parent != "sale":
            on = ["branch_code", col]
            known = parents[parent].select("branch_code", F.col(parent_col).alias(col))
            found[col] = rows.select(*on).where(F.col(col).isNotNull()).distinct().join(known, on, "left_anti")
    return found


def _reject_reason(table: str, df: DataFrame, parents: dict[str, DataFrame], missing: dict[str, DataFrame]) -> tuple[DataFrame, Column]:
    """Attach markers of missing parents to ``df`` and build the first reason a row is rejected."""
    reasons: list[tuple[Column, str]] = []
    for col in df.columns:
        if col != "rowguid":
            reasons.append((F.col(col).isNull(), f"null {col}"))
    for t, col, rule in schemas.BRANCH_DOMAIN_RULES:
        if t == table:
            bad = F.col(col) < 0 if rule == ">=0" else F.col(col) <= 0
            reasons.append((bad, f"{'negative' if rule == '>=0' else 'non-positive'} {col}"))
    for child, col, parent, parent_col in schemas.BRANCH_REFERENCES:
        if child == table:
            marker = f"_parent_{col}"
            # Clean parents are unique per (branch_code, id), and so are missing ones, so the join adds no rows.
            keys = missing[col] if col in missing else parents[parent].select("branch_code", F.col(parent_col).alias(col))
            df = df.join(keys.withColumn(marker, F.lit(True)), ["branch_code", col], "left")
            absent = F.col(marker).isNotNull() if col in missing else F.col(marker).isNull()
            reasons.append((F.col(col).isNotNull() & absent, f"missing {parent}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(reasons):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return df, reason


def classify(table: str, current: DataFrame, parents: dict[str, DataFrame], missing: dict[str, DataFrame] | None = None) -> DataFrame:
    """Latest rows of one table with a ``reject_reason`` column (null for a clean row).

    ``missing`` may hold the ids of :func:`missing_parents`. They are few, so the rows needn't be shuffled to meet all parents.
    """
    columns = current.columns
    joined, reason = _reject_reason(table, current, parents, missing or {})
    return joined.select(*columns, reason.alias("reject_reason"))


def registered_latest(extract: DataFrame, table: str, registry: BranchRegistry) -> DataFrame:
    """Rows of registered branches, reduced to the latest version per key."""
    keys = ["branch_code", *schemas.BRANCH_KEYS[table]]
    return latest_versions(extract.where(registry.is_registered("branch_code")), keys)


def clean_tables(extracts: dict[str, DataFrame], registry: BranchRegistry, parents: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Lazily cleaned versions of the given extracts (no reject column). ``parents`` are tables that are clean already."""
    clean = dict(parents or {})
    for table in schemas.BRANCH_TABLE_ORDER:
        if table not in extracts:
            continue
        flagged = classify(table, registered_latest(extracts[table], table, registry), clean)
        clean[table] = flagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return clean
