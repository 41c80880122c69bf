"""A folder of named Parquet tables: the warehouse, the mart or a branch database.

Parquet files are never changed in place. Appends add files to the table's current
folder, or, inside a transaction, a folder of their own that becomes visible with the
rest of it; a rewrite (removing rows, replacing attributes) writes the table's next
version into a new folder. A small append-only Parquet log under ``_versions``
records each committed version with its schema, so readers always see the latest
committed version and a run that stopped part way leaves no half-visible table.
Nothing is ever deleted.

A table can be divided by the values of one column, such as the month of a sale. Readers
then name the parts that they need, and a rewrite can replace single parts.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        # The folder continues the table's earlier ones instead of replacing them.
        T.StructField("continues", T.BooleanType()),
        # Of a divided table: the dividing column, the parts that the folder holds, and those whose earlier rows it replaces.
        T.StructField("divided_by", T.StringType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("replaced", T.ArrayType(T.StringType())),
    ]
)


#: How tables are compressed. Rows are written several times on their way to a warehouse, and this makes them a third smaller than Spark's default.
COMPRESSION = "zstd"


class _Entry(NamedTuple):
    """One committed folder of a table."""

    name: str
    version: int
    schema: T.StructType
    continues: bool = False
    divided_by: str | None = None
    parts: list[str] | None = None
    replaced: list[str] | None = None


class _Table(NamedTuple):
    """The folders that make up a table, each with its part (null if it isn't divided)."""

    folders: list[tuple[int, str | None]]
    schema: T.StructType
    divided_by: str | None
    version: int


def append_rows(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet folder ``path`` and return the rows written.

    The count is an observed metric of the write job itself, not a re-count that
    could see another writer's rows.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path, compression=COMPRESSION)
    return int(obs.get["rows"])


class TableStore:
    """Named tables under ``root`` with committed versions."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """``new`` declares ``root`` a folder this run just named, so there is no log to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, _Table] | None = {} if new else None
        self._pending: list[_Entry] | None = None

    # -- catalog ---------------------------------------------------------------
    def _log_path(self) -> str:
        return f"{self.root}/_versions"

    def _catalog(self) -> dict[str, _Table]:
        if self._current is None:
            try:
                log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path())
                # Only folders since a table's last rewrite count, so the rows read here don't grow with history.
                start = log.where("not continues").groupBy("table_name").agg(F.max("version").alias("start"))
                rows = log.join(start, "table_name").where("version >= start").orderBy("table_name", "version").collect()
            except Exception as exc:  # no log yet: an empty store
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._current = {}
            for r in rows:
                schema = T.StructType.fromJson(json.loads(r["schema_json"]))
                self._add(self._current, _Entry(r["table_name"], r["version"], schema, r["continues"], r["divided_by"], r["parts"], r["replaced"]))
        return self._current

    @staticmethod
    def _add(catalog: dict[str, _Table], entry: _Entry) -> None:
        new = [(entry.version, part) for part in (entry.parts if entry.divided_by else [None])]
        earlier = catalog.get(entry.name)
        if entry.continues and earlier:
            kept = [f for f in earlier.folders if f[1] is None or f[1] not in (entry.replaced or [])]
            catalog[entry.name] = earlier._replace(folders=kept + new, version=entry.version)
        else:
            catalog[entry.name] = _Table(new, entry.schema, entry.divided_by, entry.version)

    def tables(self) -> list[str]:
        return sorted(self._catalog())

    def exists(self, name: str) -> bool:
        return name in self._catalog() or any(p.name == name for p in self._pending or [])

    def is_empty(self) -> bool:
        return not self._catalog()

    def _entry(self, name: str) -> _Table:
        seen = {name: self._catalog()[name]} if name in self._catalog() else {}
        for entry in self._pending or []:
            if entry.name == name:
                self._add(seen, entry)
        return seen[name]

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def schema(self, name: str) -> T.StructType:
        return self._entry(name).schema

    # -- reading ---------------------------------------------------------------
    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The current rows of a table; of a divided one, those of ``parts`` if given."""
        if not self.exists(name):
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return self._read_folders(name, [f for f in self._entry(name).folders if parts is None or f[1] in parts])

    def read_last_written(self, name: str) -> DataFrame:
        """The newest folder of a table: inside a transaction, exactly what its last write added."""
        table = self._entry(name)
        return self._read_folders(name, [f for f in table.folders if f[0] == table.version])

    def _read_folders(self, name: str, folders: list[tuple[int, str | None]]) -> DataFrame:
        table = self._entry(name)
        if not folders:
            return self.spark.createDataFrame([], table.schema)
        paths = [self._version_path(name, v) + (f"/{table.divided_by}={part}" if table.divided_by else "") for v, part in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def read_all(self, names) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in names}

    # -- writing ---------------------------------------------------------------
    def _commit(self, entries: list[_Entry]) -> None:
        catalog = self._catalog()
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(e.name, e.version, e.schema.json(), now, e.continues, e.divided_by, e.parts, e.replaced) for e in entries]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path())
        for entry in entries:
            self._add(catalog, entry)

    def transaction(self) -> _Batch:
        """Group several writes so they become visible together.

        Inside ``with store.transaction():`` writes land in new version folders and are
        published by one log entry when the block ends without error; a run that stops
        inside the block leaves the store as it was. A transaction inside another one is
        part of it.
        """
        return _Batch(self)

    def create(self, name: str, df: DataFrame, partition_by: list[str] | None = None, divide_by: str | None = None) -> int:
        """Write a new table; refuses a table that already exists. Returns rows written.

        ``divide_by`` names a text column whose values divide the table into parts. It is not a column of the table.
        """
        if self.exists(name):
            raise ValueError(f"table {name!r} already exists in {self.root}")
        return self._write_version(name, df, 1, partition_by, divide_by=divide_by)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None, divide_by: str | None = None) -> int:
        """Commit ``df`` as the next version of ``name`` (or its first). Returns rows written.

        The new version is written to its own folder, so ``df`` may read the
        current version of the same table.
        """
        return self._write_version(name, df, self._next_version(name), partition_by, divide_by=divide_by)

    def replace_parts(self, name: str, df: DataFrame, parts: list[str]) -> int:
        """Remove some parts of a divided table and add the rows ``df`` to their own parts. Returns rows written."""
        by = self._entry(name).divided_by
        return self._write_version(name, df, self._next_version(name), None, continues=True, divide_by=by, replaced=parts)

    def _next_version(self, name: str) -> int:
        return self._entry(name).version + 1 if self.exists(name) else 1

    def _write_version(self, name: str, df: DataFrame, version: int, partition_by, continues: bool = False, divide_by: str | None = None, replaced=None) -> int:
        if divide_by:
            # One file for each part, or several if a part is large.
            partition_by, df = [divide_by], df.hint("rebalance", divide_by)
        # A folder left by a run that stopped before committing is skipped, never reused.
        for attempt in count(version):
            obs = Observation()
            writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            try:
                writer.parquet(self._version_path(name, attempt), compression=COMPRESSION)
            except Exception as exc:
                if "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc):
                    continue
                raise
            schema, parts = df.schema, None
            if divide_by:
                schema = df.drop(divide_by).schema
                files = self.spark.read.schema(schema).parquet(self._version_path(name, attempt)).inputFiles() if int(obs.get["rows"]) else []
                parts = sorted({re.search(f"/{divide_by}=([^/]+)/", f)[1] for f in files})
            entry = _Entry(name, attempt, schema, continues, divide_by, parts, replaced)
            if self._pending is not None:
                self._pending.append(entry)
            else:
                self._commit([entry])
            return int(obs.get["rows"])

    def append(self, name: str, df: DataFrame) -> int:
        """Append to an existing table (created on first use). Returns rows written."""
        if not self.exists(name):
            return self.create(name, df)
        table = self._entry(name)
        if table.divided_by:
            rows = df.select(*table.schema.fieldNames(), table.divided_by)
            return self._write_version(name, rows, self._next_version(name), None, continues=True, divide_by=table.divided_by)
        rows = df.select(*table.schema.fieldNames())
        if self._pending is not None:
            return self._write_version(name, rows, self._next_version(name), None, continues=True)
        return append_rows(rows, self._version_path(name, table.version))

    def init_tables(self, tables: dict[str, T.StructType]) -> None:
        """Create the given empty typed tables where they are absent."""
        missing = {n: s for n, s in tables.items() if not self.exists(n)}
        if not missing:
            return
        if self._pending is not None:
            for name, schema in missing.items():
                self.create(name, self.spark.createDataFrame([], schema))
            return
        with self.transaction():
            for name, schema in missing.items():
                self.create(name, self.spark.createDataFrame([], schema))


class _Batch:
    def __init__(self, store: TableStore):
        self.store = store
        self.inner = store._pending is not None

    def __enter__(self) -> TableStore:
        if not self.inner:
            self.store._pending = []
        return self.store

    def __exit__(self, exc_type, exc, tb) -> None:
        if self.inner:
            return
        pending, self.store._pending = self.store._pending, None
        if exc_type is None and pending:
            self.store._commit(pending)
