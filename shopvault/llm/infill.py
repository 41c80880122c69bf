"""Fill-in-the-middle training texts.

A share of the documents is cut into prefix, middle and suffix at places between words, and
the three are put in an order in which a model sees both ends before it writes the middle.
Which documents are cut, where, and in which order follows from a digest of their ids, so a
rerun gives the same texts. The cutting works on whole Arrow batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import read_table, slices, whole_text

SEED = 42
#: Percent of the documents that are cut, and percent of those that start with their suffix.
CUT_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A word with the white space before it, or white space that ends the text.
_UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
#: A byte that never occurs in UTF-8.
_CUT = b"\xff"
_SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 for each document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _cut_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut the texts of a batch and join the pieces of each in the order of its form."""
    marked = pc.replace_substring_regex(batch["text"].cast(pa.binary()), pattern=_UNIT, replacement=rb"\1" + _CUT)
    # Every list ends with the empty piece behind the last mark.
    units = pc.split_pattern(marked, pattern=_CUT)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    lengths = pc.list_value_length(units).to_numpy()
    count = lengths.astype(np.int64) - 1
    ordinal = np.arange(len(flat)) - np.repeat(np.cumsum(lengths, dtype=np.int64) - lengths, lengths)
    first, second = (batch[c].to_numpy() % (count + 1) for c in ("draw_1", "draw_2"))
    role = (ordinal >= np.minimum(first, second)[parent]).astype(np.int8) + (ordinal >= np.maximum(first, second)[parent])

    def piece(which: int) -> pa.Array:
        chosen = role == which
        ends = np.r_[0, np.cumsum(np.bincount(parent[chosen], minlength=len(units)))].astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), flat.filter(pa.array(chosen))), b"").cast(pa.string())

    prefix, middle, suffix = map(piece, range(3))
    form = batch["form"]
    output = pc.case_when(
        pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        batch["text"],
    )
    plain = pc.equal(form, "plain")
    chars = [pc.if_else(plain, None, pc.utf8_length(p).cast(pa.int64())) for p in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(count), form, *chars, output], ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_cut_batch, slices(batches))


def fill_in_middle(docs: DataFrame, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """Reorder a share of the texts for fill-in-the-middle training.

    Reads ``doc_id`` and ``text``; returns one row per input row: ``doc_id``, ``n_units``
    (words, each with the white space before it; white space at the end counts as one more),
    ``form``, ``prefix_chars`` and ``middle_chars`` (null if not cut) and ``output``:

    * ``plain``: the text itself. So are empty texts and those that contain a marker.
    * ``psm``: prefix, suffix, middle, each behind its marker.
    * ``spm``: suffix, prefix, middle, each behind its marker.

    A null text counts as empty. Repeated rows get the same output; a null id counts as an
    id of its own. Other columns are ignored. A text is cut as a whole and may take up to
    half of Arrow's 2 GB for one column of a batch.
    """
    text, (draw_1, draw_2, draw_3, draw_4) = whole_text(), _draws(F.col("doc_id"), seed)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw_3 % 100 >= cut_percent), "plain")
        .when(draw_4 % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), form.alias("form"), draw_1.alias("draw_1"), draw_2.alias("draw_2"))
    return rows.mapInArrow(_cut_rows, _SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The form of every document, with digests of its output and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
