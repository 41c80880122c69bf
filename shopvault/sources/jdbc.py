"""Reading a branch's six tables straight from its live operational database.

Each table is read over JDBC in parallel ranges of its id column, so executors
fetch disjoint slices and no single connection carries a whole table. The bounds
only shape the slices; rows outside them are still read by the edge partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault import schemas


def read_branch_live(
    spark: SparkSession,
    url: str,
    branch_code: str,
    properties: dict[str, str],
    id_bounds: dict[str, tuple[int, int]],
    partitions: int = 16,
) -> dict[str, DataFrame]:
    """The six tables of one branch database, tagged with ``branch_code``.

    ``id_bounds`` gives ``(lower, upper)`` of each table's id column (``category_id``,
    ``customer_id``, ...) for range partitioning; ``properties`` carries the driver
    class, user and password. Columns are cast to the declared schemas.
    """
    out = {}
    for table in schemas.BRANCH_TABLE_ORDER:
        id_col = schemas.BRANCH_KEYS[table][0]
        lower, upper = id_bounds.get(table, (0, 1))
        df = spark.read.jdbc(
            url,
            table,
            column=id_col,
            lowerBound=lower,
            upperBound=max(upper, lower + 1),
            numPartitions=partitions,
            properties=properties,
        )
        typed = schemas.BRANCH_TABLES[table]
        out[table] = df.select(F.lit(branch_code).alias("branch_code"), *[F.col(f.name).cast(f.dataType).alias(f.name) for f in typed.fields])
    return out
