"""Structured Streaming loads of sale headers and lines.

Headers and lines arrive as file streams. One streaming query reads both (as a union
of two typed sources) and, per micro-batch (``foreachBatch``):

1. lands the batch's raw rows in append-only landing tables;
2. applies the clean-row rules of a batch ingest to every row that the batch can affect,
   whichever batch it came in: its lines, and all lines of its headers;
3. appends what changed. A fact whose line was corrected gets a newer version, and one
   whose line was rejected or withdrawn an empty version; the newest version counts.
   The difference that this makes to each week goes to a table of changes per week.

So facts and weeks end equal to a batch load of everything delivered, in any order of
arrival. A batch cleans and writes only what it can affect, though it reads the keys of all
landed rows to find that. Customers and products are read when a run starts; lines that waited
for one, or lost it, are then judged again. Progress lives in the query's checkpoint folder. A
batch that is repeated after a failure changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.operators import mart as M
from shopvault.operators.cleaning import clean_tables
from shopvault.operators.corrections import touched_rows
from shopvault.sources.extracts import BranchRegistry, extract_path, read_extract
from shopvault.session import new_work_dir
from shopvault.sources.store import TableStore

STREAMED = ["sale", "sale_item"]


def _wide_columns() -> list[tuple[str, str]]:
    cols: dict[str, str] = {}
    for t in STREAMED:
        for f in schemas.extract_schema(t).fields:
            cols.setdefault(f.name, f.dataType.simpleString())
    return list(cols.items())


#: Bytes of each extract that are loaded in one batch. Every batch reads the keys of all landed rows, so batches are large.
EXTRACT_BATCH = 16 << 30


def sale_stream(spark: SparkSession, extracts_dir: str, max_files_per_trigger: int = 1, table_dirs: dict[str, str] | None = None) -> DataFrame:
    """Headers and lines as one stream of wide rows with a ``kind`` column.

    By default each table streams ``shop_<table>.parquet`` in ``extracts_dir``, a file or a folder
    of files, in large batches; ``table_dirs`` instead names one folder per table whose new files arrive over time.
    """
    wide = _wide_columns()
    parts = []
    for t in STREAMED:
        schema = schemas.extract_schema(t)
        reader = spark.readStream.schema(schema)
        if table_dirs and t in table_dirs:
            src = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(table_dirs[t])
        else:
            # Only as a pattern may the path of a stream name a single file.
            src = reader.option("maxBytesPerTrigger", EXTRACT_BATCH).parquet(extract_path(extracts_dir, t).removesuffix(".parquet") + "[.]parquet")
        names = set(schema.fieldNames())
        parts.append(src.select(F.lit(t).alias("kind"), *[(F.col(c) if c in names else F.lit(None).cast(d)).alias(c) for c, d in wide]))
    return parts[0].unionByName(parts[1])


LINE = ["branch_code", "sale_item_id"]
FACT = ["sale_id", "sale_date", "customer_id", "product_id", "quantity", "unit_price", "line_amount"]
WEEK = ["branch_code", "iso_year", "iso_week"]
#: Versions of facts are numbered by batch, with room for runs that start between two batches.
VERSIONS_PER_BATCH = 1000


def newest_facts(versions: DataFrame) -> DataFrame:
    """``branch_code, sale_item_id, fact``: the newest version of each line; ``fact`` is null once it is withdrawn."""
    newest = versions.groupBy(*LINE).agg(F.max(F.struct("batch_id", "fact")).alias("newest"))
    return newest.select(*LINE, "newest.fact")


def weekly_changes(changes: DataFrame) -> DataFrame:
    """What changed facts (``old``, ``new``: null if there is none) add to each branch and ISO week."""

    def signed(side: str, sign: int) -> DataFrame:
        day = F.col(f"{side}.sale_date")
        return changes.where(F.col(side).isNotNull()).select(
            "branch_code",
            M.iso_year(day).alias("iso_year"),
            M.iso_week(day).alias("iso_week"),
            F.lit(sign).alias("lines"),
            (F.col(f"{side}.line_amount") * sign).alias("revenue"),
            (F.col(f"{side}.quantity") * sign).alias("quantity"),
        )

    both = signed("old", -1).union(signed("new", 1))
    return both.groupBy(*WEEK).agg(*(F.sum(c).alias(c) for c in ("lines", "revenue", "quantity")))


class SaleStreamLoader:
    """``foreachBatch`` handler that keeps facts and weekly changes in ``store``.

    ``parents`` holds the clean customers and products that headers and lines refer to.
    """

    def __init__(self, store: TableStore, parents: dict[str, DataFrame], registry: BranchRegistry):
        self.store, self.parents, self.registry = store, parents, registry

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        scratch = TableStore(spark, new_work_dir(spark, f"stream-batch-{batch_id}"), new=True)
        scratch.create("batch", batch)
        new = {t: scratch.read("batch").where(F.col("kind") == t).select(*schemas.extract_schema(t).fieldNames()) for t in STREAMED}
        for t in STREAMED:
            self.store.append(f"landing_{t}", new[t])
        touched = touched_rows(self.store.read("landing_sale"), self.store.read("landing_sale_item"), new["sale"], new["sale_item"])
        self._update(scratch, *touched, int(batch_id) * VERSIONS_PER_BATCH)

    def reconsider(self) -> None:
        """Judge landed lines again that have no fact, or one whose customer or product is no longer clean."""
        facts, landed = self.store.read("fact_sale_item"), self.store.read("landing_sale_item")
        sound = newest_facts(facts).where("fact is not null").select(*LINE, "fact.customer_id", "fact.product_id")
        for table in ("customer", "product"):
            sound = sound.join(self.parents[table], ["branch_code", f"{table}_id"], "left_semi")
        lines = landed.join(sound.select(*LINE), LINE, "left_anti")
        sales = self.store.read("landing_sale").join(lines.select("branch_code", "sale_id").distinct(), ["branch_code", "sale_id"], "left_semi")
        scratch = TableStore(self.store.spark, new_work_dir(self.store.spark, "stream-start"), new=True)
        self._update(scratch, sales, lines, (facts.agg(F.max("batch_id")).first()[0] or 0) + 1)

    def _update(self, scratch: TableStore, sales: DataFrame, lines: DataFrame, version: int) -> None:
        """Bring the facts of ``lines`` up to date; ``sales`` holds all versions of their headers."""
        scratch.create("lines", lines)
        lines = scratch.read("lines")
        clean = clean_tables({"sale": sales, "sale_item": lines}, self.registry, self.parents)
        heads = clean["sale"].select("branch_code", "sale_id", "sale_date", "customer_id")
        facts = clean["sale_item"].join(heads, ["branch_code", "sale_id"]).select(*LINE, F.struct(*FACT).alias("new"))

        keys = lines.where(self.registry.is_registered()).select(*LINE).distinct()
        stored = newest_facts(self.store.read("fact_sale_item").join(keys, LINE, "left_semi")).withColumnRenamed("fact", "old")
        compared = keys.join(facts, LINE, "left").join(stored, LINE, "left")
        scratch.create("changes", compared.where(~F.col("old").eqNullSafe(F.col("new"))))
        changes, number = scratch.read("changes"), F.lit(version).cast("bigint").alias("batch_id")
        # Facts come last: until they are written, a repeated batch finds the same changes and adds equal rows.
        self.store.append("week_changes", weekly_changes(changes).select("*", number))
        self.store.append("fact_sale_item", changes.select(*LINE, number, F.col("new").alias("fact")))


FACT_VERSIONS = (
    "branch_code string, sale_item_id bigint, batch_id bigint, fact struct<sale_id: bigint, sale_date: date, customer_id: bigint, "
    "product_id: bigint, quantity: decimal(12,3), unit_price: decimal(12,2), line_amount: decimal(14,2)>"
)


def run_sale_stream(spark: SparkSession, extracts_dir: str, store: TableStore, checkpoint: str, table_dirs: dict[str, str] | None = None) -> None:
    """Consume all available header and line files into ``store`` and stop (resumable from ``checkpoint``)."""
    registry = BranchRegistry.read(spark, extracts_dir)
    if not store.exists("fact_sale_item"):
        store.create("fact_sale_item", spark.createDataFrame([], FACT_VERSIONS))
    parents = TableStore(spark, new_work_dir(spark, "stream-parents"), new=True)
    for t, rows in clean_tables({t: read_extract(spark, extracts_dir, t) for t in ("customer", "product")}, registry).items():
        parents.create(t, rows)
    loader = SaleStreamLoader(store, parents.read_all(["customer", "product"]), registry)
    if store.exists("landing_sale_item"):
        loader.reconsider()
    query = sale_stream(spark, extracts_dir, table_dirs=table_dirs).writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def streamed_facts(store: TableStore) -> DataFrame:
    """One row per line that is clean by now, with its header's date and customer."""
    return newest_facts(store.read("fact_sale_item")).where("fact is not null").select(*LINE, "fact.*")


def streamed_weeks(store: TableStore) -> DataFrame:
    """Revenue and quantity per branch and ISO week: the sum of all changes."""
    changes = store.read("week_changes").distinct()
    weeks = changes.groupBy(*WEEK).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(schemas.MART_MONEY).alias("revenue_total"), F.sum("quantity").cast(schemas.MART_QUANTITY).alias("items_qty_total")
    )
    return weeks.where("lines > 0").drop("lines")


def approximate_visitors(facts: DataFrame) -> DataFrame:
    """HyperLogLog++ estimates of distinct orders and customers per branch and ISO week."""
    return facts.groupBy("branch_code", M.iso_year("sale_date").alias("iso_year"), M.iso_week("sale_date").alias("iso_week")).agg(
        F.approx_count_distinct("sale_id", 0.01).cast("double").alias("orders_approx"),
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_approx"),
    )
