"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.session import new_work_dir

#: Rows that one step inside a Python task handles together, which bounds its memory.
SLICE_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, fixes generated ids, and survives the loss of executors.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``: never more than ``most``.

    Rows that are about equally frequent, within one percent, are all in it or all left out, so
    a small table of frequencies settles it and nothing is sorted in one task.
    """
    frequency = F.floor(F.log2("n") * 64)
    least, rows = None, 0
    for size in sorted(counts.groupBy(frequency.alias("frequency")).count().collect(), reverse=True):
        rows += size["count"]
        if rows > most:
            break
        least = size["frequency"]
    return counts.where(F.lit(False) if least is None else frequency >= least)


def keep_listed(docs: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """One row of ``docs`` for each key in the one-column table ``listed``, with the columns of ``docs``.

    ``key`` is never null. Rows with one key are repeats of each other; any one of them stays.
    """
    name = "_row_key"
    while name in docs.columns:
        name += "_"
    keys = listed.toDF(name)
    return docs.withColumn(name, key).join(keys, name, "left_semi").dropDuplicates([name]).select(*(F.col(f"`{c}`") for c in docs.columns))
