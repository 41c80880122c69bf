"""Surrogate keys that do not depend on partitioning.

``row_number()`` over a window without ``partitionBy`` moves every row to one task,
and ``monotonically_increasing_id`` changes with the partition layout. Instead rows
are grouped into buckets that are a prefix of the sort order (for example
``(branch_key, id div 65536)``): a small table of bucket sizes gives each bucket its
starting offset through a running sum, and a ``row_number`` inside each bucket
finishes the key. The result equals a global ``row_number()`` in the stated order.

The bucket-size table has one row per bucket, far fewer than the rows themselves;
its join back to the rows is left to adaptive execution, which broadcasts it when
it is small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvault.session import new_work_dir

# Ids per bucket, as a power of two: a bucket is ``id >> BUCKET_BITS`` (65,536 ids).
BUCKET_BITS = 16
# ``monotonically_increasing_id`` holds the partition above these bits and the place in it below.
PLACE_BITS = 33


def default_buckets(order_by: list[str], bits: int = BUCKET_BITS) -> list[Column]:
    """Bucket columns for an order: the first column, then the second integer column shifted right.

    An integer shift is an exact floor division for every ``bigint`` id.
    """
    if len(order_by) == 1:
        return [F.shiftright(F.col(order_by[0]).cast("bigint"), bits).alias("_kb0")]
    return [F.col(order_by[0]).alias("_kb0"), F.shiftright(F.col(order_by[1]).cast("bigint"), bits).alias("_kb1")]


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str],
    key: str,
    after: int | Column = 0,
    buckets: list[Column] | None = None,
    unique: bool = True,
) -> DataFrame:
    """Add ``key`` = ``after`` + rank of each row in ``order_by`` order (1, 2, ...).

    ``after`` is the largest key already issued (an int, or a scalar Column such as
    ``existing.agg(F.max(key)).scalar()``). With ``unique`` the job fails on the
    first repeated ``order_by`` value, before anything is written, instead of issuing
    two keys for one natural key. ``buckets`` must be a prefix of the sort order.
    """
    bucket_cols = buckets if buckets is not None else default_buckets(order_by)
    names = [f"_kb{i}" for i in range(len(bucket_cols))]
    bucket_cols = [c.alias(n) for c, n in zip(bucket_cols, names)]
    rows = df.select("*", *bucket_cols)

    sizes = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_kn"))
    running = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*names, F.coalesce(F.sum("_kn").over(running), F.lit(0)).alias("_koff"))

    within = Window.partitionBy(*names).orderBy(*order_by)
    keyed = rows.join(offsets, names, "inner").withColumn(
        key, (F.lit(after) if not isinstance(after, Column) else F.coalesce(after, F.lit(0))).cast("bigint")
        + F.col("_koff")
        + F.row_number().over(within)
    )
    if unique:
        current = F.struct(*[F.col(c) for c in order_by])
        repeated = F.lag(current).over(within) == current
        keyed = keyed.withColumn(
            key,
            F.when(repeated, F.raise_error(F.lit(f"duplicate key {order_by} while assigning {key}")).cast("bigint")).otherwise(F.col(key)),
        )
    return keyed.drop(*names, "_koff")


def write_with_keys(df: DataFrame, order_by: list[str], key: str, after: int | Column = 0, unique: bool = True) -> DataFrame:
    """The same keys as :func:`assign_surrogate_keys`, for large or costly inputs.

    The rows are computed and written once to the shared folder, range-partitioned and
    sorted in key order, each with its partition and place. The partition sizes then give
    every partition its first key, so the only single-task step reads one row per partition.

    ``after`` is the largest key already issued (an int, or a scalar Column such as
    ``existing.agg(F.max(key)).scalar()``). With ``unique`` the job fails on the
    first repeated ``order_by`` value, before a key is issued, instead of issuing
    two keys for one natural key.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()
    # Range partitioning keeps equal values together, so this window needs no further shuffle.
    same = Window.partitionBy(*order_by).orderBy(*order_by)
    ordered = df.repartitionByRange(*order_by).withColumn("_key_repeat", F.row_number().over(same))
    if unique:
        error = F.raise_error(F.lit(f"duplicate key {order_by} while assigning {key}")).cast("bigint")
        place = F.when(F.col("_key_repeat") > 1, error).otherwise(place)
    placed = ordered.withColumn("_key_place", place).drop("_key_repeat")
    path = new_work_dir(spark, "keyed-rows")
    placed.write.parquet(path, compression="zstd")

    part = F.shiftright("_key_place", PLACE_BITS)
    rows = spark.read.schema(placed.schema).parquet(path).withColumn("_key_part", part)
    sizes = rows.groupBy("_key_part").agg(F.count(F.lit(1)).alias("_key_rows"))
    earlier = Window.orderBy("_key_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_key_part", F.coalesce(F.sum("_key_rows").over(earlier), F.lit(0)).alias("_key_before"))
    issued = F.coalesce(after, F.lit(0)) if isinstance(after, Column) else F.lit(after)
    number = issued.cast("bigint") + F.col("_key_before") + F.col("_key_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    # One row per partition: left to itself, the join would shuffle all rows before it knew that.
    return rows.join(F.broadcast(first), "_key_part").withColumn(key, number).drop("_key_part", "_key_place", "_key_before")
