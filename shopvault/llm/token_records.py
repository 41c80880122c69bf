"""Token ids in binary record files.

A file is a sequence of records, in ascending order of document id from file to file:

    length of the payload   unsigned 32 bits
    checksum of the length  unsigned 32 bits
    payload                 document id (signed 64 bits), bytes for each id (8 bits), the ids
    checksum of the payload unsigned 32 bits
    line feed

All numbers are little-endian. A checksum is a CRC-32, rotated right by 15 bits plus a constant,
so that data which themselves contain checksums stay well protected. An index beside the files
gives file and offset of every document, for reading in shuffled order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvault.llm.common import read_table, slices, whole_text
from shopvault.llm.wordpieces import encoder_for, tokenizer_definition
from shopvault.session import new_work_dir

END_ID = 2
#: Files are planned to hold the ids of about so many bytes of text, because a task reads a file at once.
FILE_TEXT_BYTES = 16 << 20
NO_ID = -(1 << 63)
_MASK = 0xA282EAD8
_HEAD, _PAYLOAD, _SUM = struct.Struct("<II"), struct.Struct("<qB"), struct.Struct("<I")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record, without the line feed."""
    payload = _PAYLOAD.pack(NO_ID if doc_id is None else doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<I", len(payload))
    return length + _SUM.pack(masked_checksum(length)) + payload + _SUM.pack(masked_checksum(payload))


def read_frames(data: bytes) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Offset, document id and ids of every record. Damaged data raise an error."""
    at = 0
    while at < len(data):
        length, length_sum = _HEAD.unpack_from(data, at)
        payload = data[at + 8 : at + 8 + length]
        if masked_checksum(data[at : at + 4]) != length_sum or len(payload) < length or masked_checksum(payload) != _SUM.unpack_from(data, at + 8 + length)[0]:
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = _PAYLOAD.unpack_from(payload)
        yield at, None if doc_id == NO_ID else doc_id, np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD.size)
        at += 8 + length + 5


def _record_rows(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(definition)
    width = 2 if max(encoder.size, end_id + 1) <= 1 << 16 else 4
    for batch in slices(batches):
        rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array([frame(d, np.r_[encoder.encode(t), np.uint32(end_id)], width) for d, t in rows], pa.binary())], ["record"])


def write_token_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` and write record files under ``folder``/records and their index under ``folder``/index.

    Every text is followed by ``end_id``. A null text counts as empty, a null id is kept and comes
    last, repeated ids and rows are all written. An empty table gives an empty index. Other columns
    are ignored. The files are written by Spark's own writer, so a lost task leaves nothing behind.
    """
    definition = tokenizer_definition(tokenizer_path)
    texts = docs.select("doc_id", whole_text().alias("text"), F.monotonically_increasing_id().alias("row"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("doc_id").asc_nulls_last(), F.col("row").asc()]
    dealt = texts.repartitionByRange(max(1, -(-size // FILE_TEXT_BYTES)), *order).sortWithinPartitions(*order).drop("row")
    records = dealt.mapInArrow(lambda batches: _record_rows(batches, definition, end_id), "record binary")
    records.select(F.col("record").cast("string").alias("value")).write.text(f"{folder}/records")
    found = read_token_records(docs.sparkSession, folder)
    found.select("doc_id", "file", "offset", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")).write.parquet(f"{folder}/index")


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file", "offset", "doc_id", "before", "ids"]
    for batch in slices(batches, 1):
        before, rows, held = 0, [], 0
        for offset, doc_id, ids in read_frames(batch["content"][0].as_py()):
            rows.append((batch["path"][0].as_py(), offset, doc_id, before, ids.astype("<u4").tobytes()))
            before, held = before + len(ids), held + 4 * len(ids)
            if held > FILE_TEXT_BYTES // 2:
                yield _read_batch(rows, names)
                rows, held = [], 0
        if rows:
            yield _read_batch(rows, names)


def _read_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """``file, offset, doc_id, before, ids`` of every record: ``before`` counts the ids before it in its file,
    ``ids`` holds its ids as little-endian unsigned 32-bit integers."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records").select("path", "content")
    return files.mapInArrow(_read_rows, "file string, offset long, doc_id long, before long, ids binary")


def document_token_records(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records and describe what the files hold: where each document starts among all ids, its length and checksum."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    out = new_work_dir(spark, "token_records")
    write_token_records(read_table(spark, folder, "documents"), path, out)
    index = spark.read.parquet(f"{out}/index")
    files = index.groupBy("file").agg(F.max(F.col("before") + F.col("n_tokens")).alias("held"))
    so_far = F.sum("held").over(Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("long"))) - F.col("held")
    return index.join(files.select("file", so_far.alias("earlier")), "file").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
