"""Exact duplicates by naming blocks of text.

Every text is cut into blocks of a fixed number of characters. Equal blocks get one
integer name, then equal pairs of neighbouring names get one name, and so on, until each
document has a single name. Two documents have the same name on the same level exactly
when their texts are equal. Only the first level moves text between machines, and copies
of a block are merged before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import read_table, settle, whole_text

#: Deleted before texts are compared: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def _blocks(text: Column, block_chars: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(found)


def _block_names(docs: DataFrame, block_chars: int) -> DataFrame:
    """``digest, name``: an integer for every distinct block of text.

    Blocks meet sorted by digest, and the texts under one digest are compared: a digest
    shared by two different blocks stops the job instead of merging them.
    """
    blocks = docs.select(F.explode(_blocks(normalised(whole_text()), block_chars)).alias("block"))
    met = blocks.groupBy(F.unhex(F.sha2("block", 256)).alias("digest")).agg(F.min("block").alias("low"), F.max("block").alias("high"))
    clash = F.raise_error(F.lit("two different blocks share one digest")).cast("long")
    return settle(met.select("digest", F.when(F.col("low") == F.col("high"), F.monotonically_increasing_id()).otherwise(clash).alias("name")), "block_names")


def document_names(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row, doc_id, chars, text_sha256, level, name`` for each input row; equal texts share ``level`` and ``name``."""
    text = whole_text()
    plain = normalised(text)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.char_length(text).cast("long").alias("chars"),
        F.sha2(plain, 256).alias("text_sha256"),
        F.transform(_blocks(plain, block_chars), lambda b: F.unhex(F.sha2(b, 256))).alias("digests"),
    )
    rows = settle(rows, "block_digests")
    parts = rows.select("row", F.size("digests").alias("parts"), F.posexplode("digests").alias("at", "digest"))
    now = settle(parts.join(_block_names(docs, block_chars), "digest").select("row", "parts", "at", "name"), "block_levels")
    level, done = 0, []
    while True:
        done.append(now.where("parts = 1").select("row", F.lit(level).alias("level"), "name"))
        left = now.where("parts > 1")
        if left.isEmpty():
            break
        left = left.withColumn("side", F.col("at") % 2).groupBy("row", "parts", F.floor(F.col("at") / 2).cast("int").alias("at"))
        pairs = left.agg(F.max(F.when(F.col("side") == 0, F.col("name"))).alias("first"), F.coalesce(F.max(F.when(F.col("side") == 1, F.col("name"))), F.lit(-1)).alias("second"))
        pairs = settle(pairs, "name_pairs")
        names = settle(pairs.select("first", "second").distinct().withColumn("name", F.monotonically_increasing_id()), "pair_names")
        halved = F.ceil(F.col("parts") / 2).cast("int").alias("parts")
        now, level = settle(pairs.join(names, ["first", "second"]).select("row", halved, "at", "name"), "block_levels"), level + 1
    named = done[0]
    for more in done[1:]:
        named = named.union(more)
    return rows.drop("digests").join(named, "row")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal without their white space.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``, ``keep_id``
    (the document that stays: most characters, then smallest doc_id), ``group_size``,
    ``kept``, ``text_sha256`` (of the text without white space) and ``chars``. A null text
    counts as empty, and empty texts are equal. Of repeated rows one is kept. Null ids come
    after all others. An empty table gives an empty result; other columns are ignored.
    """
    named = settle(document_names(docs, block_chars), "document_names")
    best = F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("best")
    groups = settle(named.groupBy("level", "name").agg(best, F.count("*").alias("group_size")), "text_groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "chars"
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups over all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
