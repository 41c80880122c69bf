"""Integrity checks and housekeeping.

Parquet enforces no constraints, so each constraint kind is a query returning its
violations: nulls in required columns, repeated keys, values out of their domain and
references to missing parents. Each check is one aggregate per table (columns are
counted together in a single pass), never a per-column loop of jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once, with ``row_count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, null_rows)`` for each listed column holding at least one null (one pass)."""
    cols = columns or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in cols])).alias("s")
    ).select("s.*")
    return stacked.where(F.col("null_rows") > 0)


def check_not_null(tables: dict[str, DataFrame], required: dict[str, list[str]] | None = None) -> DataFrame:
    """``(table_name, column_name, null_rows)`` over all tables; columns without nulls give no row."""
    parts = [
        null_counts(df, (required or {}).get(name)).select(F.lit(name).alias("table_name"), "column_name", "null_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def domain_violations(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``(rule, bad_rows)`` per broken rule; rules are ``(column, ">=0" | ">0")``; nulls pass."""
    def broken(col: str, rule: str) -> Column:
        return F.col(col) < 0 if rule == ">=0" else F.col(col) <= 0

    counts = df.agg(*[F.count_if(broken(c, r)).alias(c) for c, r in rules])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("bad_rows")) for c, _ in rules])).alias("s")
    ).select("s.*")
    return stacked.where(F.col("bad_rows") > 0)


def check_domain(tables: dict[str, DataFrame], rules: list[tuple[str, str, str]]) -> DataFrame:
    """``(table_name, rule, bad_rows)`` for rules ``(table, column, kind)`` broken at least once."""
    parts = []
    for name, df in tables.items():
        mine = [(c, r) for t, c, r in rules if t == name]
        if mine:
            parts.append(domain_violations(df, mine).select(F.lit(name).alias("table_name"), "rule", "bad_rows"))
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, parent: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Child rows whose non-null reference names no parent row (any version of the parent counts)."""
    child_cols = [c for c, _ in on]
    refs = child.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols]))
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in on]).distinct()
    return refs.join(parent_keys, child_cols, "left_anti")


def check_foreign_key(child: DataFrame, parent: DataFrame, on: list[tuple[str, str]], id_cols: list[str]) -> DataFrame:
    """``(orphan_rows, missing_ids)``: orphan rows and distinct missing ``id_cols`` values."""
    return orphans(child, parent, on).agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(*[F.col(c) for c in id_cols]).alias("missing_ids")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table, as one union of one-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def latest_restores(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` log rows with the largest id (a top-k, planned as a bounded sort per task)."""
    return log.orderBy(F.col("id").desc()).limit(n)


def without_branch(tables: dict[str, DataFrame], branch_code: str) -> dict[str, DataFrame]:
    """Every table minus one branch's rows, so the branch's ids restart; other rows untouched."""
    return {n: df.where(~F.col("branch_code").eqNullSafe(F.lit(branch_code))) for n, df in tables.items()}


def delete_with_cascade(
    dim: DataFrame,
    predicate: Column,
    key: str,
    referencing: DataFrame,
    cascading: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete ``dim`` rows matching ``predicate``.

    A row still referenced by ``referencing`` (facts) is blocked and stays; rows of
    ``cascading`` (the bridge) pointing at a deleted row go with it. Returns the
    outcome per matching key (``key, outcome, bridge_rows_removed``), the remaining
    dimension and the remaining cascading rows.
    """
    targets = dim.where(predicate).select(key)
    used = referencing.select(key).distinct().join(targets, key, "left_semi").withColumn("_blocked", F.lit(True))
    flagged = targets.join(used, key, "left")
    deleted = flagged.where(F.col("_blocked").isNull()).select(key)
    bridge_counts = cascading.join(deleted, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    outcome = flagged.join(bridge_counts, key, "left").select(
        key,
        F.when(F.col("_blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
        F.when(F.col("_blocked"), F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast(T.LongType()).alias("bridge_rows_removed"),
    )
    remaining_dim = dim.join(deleted, key, "left_anti")
    remaining_cascade = cascading.join(deleted, key, "left_anti")
    return outcome, remaining_dim, remaining_cascade


def audit_restores(log: DataFrame, written: DataFrame, counters: dict[str, str]) -> DataFrame:
    """Each run's logged counters beside the rows that it wrote, per table of ``counters`` (table to counter column).

    ``written`` has one row per written row: ``restore_id, table_name`` and the row's id; equal
    rows are repeats and count once. Runs that wrote rows but are not in ``log`` are 'unlogged'.
    """
    rows = written.where(F.col("table_name").isin(list(counters))).distinct().groupBy("restore_id", "table_name").agg(F.count("*").alias("n"))
    tables = F.explode(F.array(*(F.lit(t) for t in counters))).alias("table_name")
    runs = log.select(F.col("id").alias("restore_id")).union(rows.select("restore_id")).distinct().select("restore_id", tables)
    logged = log.select(
        F.col("id").alias("restore_id"),
        "branch_code",
        F.inline(F.array(*(F.struct(F.lit(t).alias("table_name"), F.col(c).cast("bigint").alias("logged_rows")) for t, c in counters.items()))),
    )
    key, count = ["restore_id", "table_name"], F.coalesce("n", F.lit(0))
    outcome = F.when(F.col("logged_rows").isNull(), "unlogged").when(F.col("logged_rows") == count, "match").otherwise("mismatch")
    return runs.join(logged, key, "left").join(rows, key, "left").select(*key, "branch_code", "logged_rows", count.alias("written_rows"), outcome.alias("outcome"))
