"""Clean a corpus in stages and turn it into token ids.

Every stage takes all documents that the one before it kept, as a table with the columns of
``documents``, and returns those that it keeps. The last one returns the encoded documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm import bpe, decontamination, exact_dedup, language, simhash
from shopvault.llm.common import keep_listed, read_table, settle, whole_text


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages."""
    return language.in_known_language(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the longest and then first one."""

    def key(doc_id: Column, chars: Column, digest: Column) -> Column:
        return F.concat_ws(":", digest, chars, doc_id)

    found = exact_dedup.exact_duplicates(docs).where("kept").select(key(F.col("doc_id"), F.col("chars"), F.col("text_sha256")))
    text = whole_text()
    return keep_listed(docs, key(F.col("doc_id"), F.char_length(text), F.sha2(exact_dedup.normalised(text), 256)), found)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with linked fingerprints, keep the first one."""
    found = simhash.near_duplicates(docs).where("kept").select(F.concat_ws(":", "text_sha256", "doc_id"))
    return keep_listed(docs, F.concat_ws(":", F.sha2(whole_text(), 256), "doc_id"), found)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return docs.where(F.size(decontamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))) == 0)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left: ``doc_id, n_tokens, ids``."""
    encoded = bpe.encode(docs, f"{os.environ['TOKENIZER_DIR']}/{bpe.BYTE_LEVEL_FILE}")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to the shared folder before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
