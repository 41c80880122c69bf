"""Byte-pair encoding and decoding of whole corpora.

The words of a corpus are counted in Spark, and the most frequent ones are encoded once, in a
distinct-word table that every task receives and looks the words of its texts up in. Words too
rare for the table are encoded where they occur. Decoding looks up the piece of every id.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import most_frequent, read_table, settle, slices, whole_text
from shopvault.llm.wordpieces import encoder_for, piece_bytes, tokenizer_definition

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
#: Most words that the broadcast table holds, and the longest of them in characters.
TABLE_WORDS = 100_000
TABLE_WORD_CHARS = 64
_COUNTED_WORDS = 300_000


def _word_counts(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder, counts = encoder_for(definition), Counter()

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            counts.update(encoder.words(text))
        if len(counts) > _COUNTED_WORDS:
            yield told()
            counts.clear()
    yield told()


def _encoded_words(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(definition)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["word"], pa.array([encoder.encode_word(w) for w in batch["word"].to_pylist()], pa.binary())], ["word", "ids"])
    encoder.forget()


def word_table(docs: DataFrame, definition: str) -> dict[str, bytes]:
    """The ids of the most frequent words of all texts. Never more than ``TABLE_WORDS`` short words."""
    counts = docs.select(whole_text().alias("text")).mapInArrow(lambda b: _word_counts(b, definition), "word string, n long")
    words = counts.where(F.char_length("word") <= TABLE_WORD_CHARS).groupBy("word").agg(F.sum("n").alias("n"))
    frequent = most_frequent(settle(words.where("n > 1"), "repeated_words"), TABLE_WORDS).select("word")
    table = frequent.repartition(8).mapInArrow(lambda b: _encoded_words(b, definition), "word string, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist(), strict=True))


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` for each input row: the token ids of its whole ``text``, special tokens not added.

    The ids are those of the tokenizers library with the same file. A null text counts as
    empty and has no ids. Repeated rows are each encoded; other columns are ignored.
    """
    definition = tokenizer_definition(tokenizer_path)
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, definition))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = encoder_for(definition), table.value
        for batch in slices(batches):
            ids = [encoder.encode(t, known) for t in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])
        encoder.forget()

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(rows, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``doc_id, ids`` with the column ``text``, read from the ids alone. Null ids give an empty text."""
    definition = tokenizer_definition(tokenizer_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [piece_bytes(p) for p in encoder_for(definition).pieces()]
        for batch in slices(batches):
            ends = batch["ids"].value_lengths().to_numpy(zero_copy_only=False)
            flat, at, texts = batch["ids"].flatten().to_numpy(), 0, []
            for length in np.nan_to_num(ends).astype(int):
                texts.append(b"".join(map(pieces.__getitem__, flat[at : at + length].tolist())).decode("utf-8", "replace"))
                at += length
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids array<int>, text string")


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``docs``, decode the ids again, and give length and digests of both."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{BYTE_LEVEL_FILE}"
    read = decode(encode(docs, path), path)
    return read.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return encoded_documents(read_table(spark, folder, "documents"))
