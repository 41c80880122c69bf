"""Reading branch extracts and the branch registry.

Extracts are Parquet files named ``shop_<table>.parquet`` holding the operational
rows of every branch, tagged with ``branch_code``. They are read with their
declared schema, so a drifted file fails at read time instead of deep in a job.
``as_of`` gives the view of the extracts as it stood before a moment: only row
versions modified earlier are visible. The filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault import schemas


def extract_path(extracts_dir: str, table: str) -> str:
    return f"{extracts_dir.rstrip('/')}/{schemas.EXTRACT_NAMES[table]}.parquet"


def read_extract(spark: SparkSession, extracts_dir: str, table: str, as_of=None) -> DataFrame:
    """One stacked extract with its declared schema; optionally as it stood before ``as_of``."""
    df = spark.read.schema(schemas.extract_schema(table)).parquet(extract_path(extracts_dir, table))
    if as_of is not None:
        df = df.where(F.col("modifieddate") < F.lit(as_of).cast("timestamp"))
    return df


def read_extracts(spark: SparkSession, extracts_dir: str, as_of=None) -> dict[str, DataFrame]:
    """All six stacked extracts keyed by branch table name (``customer``, ``sale``, ...)."""
    return {t: read_extract(spark, extracts_dir, t, as_of) for t in schemas.BRANCH_TABLE_ORDER}


def without_row_ids(extracts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The extracts without ``rowguid``: a warehouse has no use for it, and it hardly compresses, so it would be half of what a load shuffles and writes."""
    return {t: df.drop("rowguid") for t, df in extracts.items()}


def read_branch_site(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return spark.read.schema(schemas.BRANCH_SITE).parquet(f"{extracts_dir.rstrip('/')}/branch_site.parquet")


class BranchRegistry:
    """Registered branches and their warehouse keys (``branch_key`` = registration order).

    The registry is one row per branch, so it is read once to the driver and used as literal expressions: a pushed-down ``IN`` filter on
    ``branch_code`` and a map from code to key, with no join at all.
    """

    def __init__(self, keys: dict[str, int]):
        self.keys = dict(keys)

    @classmethod
    def from_site(cls, site: DataFrame, max_load_order: int | None = None) -> BranchRegistry:
        rows = site.where(F.col("branch_code").isNotNull()).select("branch_code", "load_order").collect()
        keys = {r["branch_code"]: int(r["load_order"]) for r in rows}
        if len(set(keys.values())) != len(keys):
            raise ValueError("branch registry repeats a load_order")
        registry = cls(keys)
        if max_load_order is not None:
            registry = registry.restricted(max_load_order)
        return registry

    @classmethod
    def read(cls, spark: SparkSession, extracts_dir: str, max_load_order: int | None = None) -> BranchRegistry:
        return cls.from_site(read_branch_site(spark, extracts_dir), max_load_order)

    def restricted(self, max_load_order: int) -> BranchRegistry:
        return BranchRegistry({c: k for c, k in self.keys.items() if k <= max_load_order})

    @property
    def codes(self) -> list[str]:
        return sorted(self.keys, key=self.keys.get)

    def is_registered(self, code_col: str | Column = "branch_code") -> Column:
        col = F.col(code_col) if isinstance(code_col, str) else code_col
        if not self.keys:
            return F.lit(False)
        return col.isin(self.codes)

    def key_of(self, code_col: str | Column = "branch_code") -> Column:
        col = F.col(code_col) if isinstance(code_col, str) else code_col
        if not self.keys:
            return F.lit(None).cast("bigint")
        mapping = F.create_map(*[x for c in self.codes for x in (F.lit(c), F.lit(self.keys[c]).cast("bigint"))])
        return mapping[col]

    def code_of(self, key_col: str | Column = "branch_key") -> Column:
        col = F.col(key_col) if isinstance(key_col, str) else key_col
        if not self.keys:
            return F.lit(None).cast("string")
        mapping = F.create_map(*[x for c in self.codes for x in (F.lit(self.keys[c]).cast("bigint"), F.lit(c))])
        return mapping[col.cast("bigint")]

    def dim_branch(self, spark: SparkSession) -> DataFrame:
        """The warehouse branch dimension: one row per registered branch."""
        rows = [(int(self.keys[c]), c) for c in self.codes]
        return spark.createDataFrame(rows, schemas.WAREHOUSE["dim_branch"])


def read_branch(extracts: dict[str, DataFrame], branch_code: str) -> dict[str, DataFrame]:
    """The six operational tables of one branch, without the branch tag."""
    return {
        t: df.where(F.col("branch_code") == F.lit(branch_code)).drop("branch_code")
        for t, df in extracts.items()
    }


def union_branches(inputs: dict[str, DataFrame]) -> DataFrame:
    """Stack per-branch inputs of one table, tagging each row with its branch code.

    Every row is kept, repeats included; an empty input contributes nothing.
    """
    if not inputs:
        raise ValueError("no branch inputs to stack")
    tagged = [df.select(F.lit(code).alias("branch_code"), *df.columns) for code, df in inputs.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
