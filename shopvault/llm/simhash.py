"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits, and similar texts have
fingerprints that differ in few bits. To find fingerprints within ``max_bits`` of each
other without comparing all pairs, the bits are cut into ``max_bits // 2 + 1`` segments:
at least one segment then differs in at most one bit. Every fingerprint is listed under
each segment with each single bit of it deleted, and only fingerprints that are listed
under an equal key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import read_table, settle, slices, whole_text
from shopvault.llm.components import connected_components

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2

#: Lists up to this length are compared pair by pair; longer ones look up the neighbours of each member.
PAIRWISE_ROWS = 512
_HASH_STEP = 1 << 18
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, as an unsigned number.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))
    count, ones = len(words) - length + 1, np.zeros((8, 256), np.int64)
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles)
    lanes = np.arange(8, dtype=np.int64) * 256
    for start in range(0, count, _HASH_STEP):
        part = np.fromiter(hashes, np.uint64, min(_HASH_STEP, count - start))
        ones += np.bincount((part.view(np.uint8).reshape(-1, 8) + lanes).ravel(), minlength=2048).reshape(8, 256)
    bits = (ones @ _BYTE_BITS).ravel() * 2 > count
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"].to_pylist()), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_sha256"], pa.array(found.view(np.int64))], ["doc_id", "text_sha256", "fingerprint"])


def _forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the given distinct fingerprints exactly as all their links within ``max_bits`` would.

    At most one link for each member. Walks from neighbour to neighbour; the work grows
    with the number of members, not with its square.
    """
    prints = np.sort(prints)
    free = [np.uint64(1 << b) for b in range(BITS) if int(np.bitwise_or.reduce(prints ^ prints[0])) >> b & 1]
    masks = np.array([np.bitwise_or.reduce(np.array(c, np.uint64)) for k in range(1, max_bits + 1) for c in combinations(free, k)], np.uint64)
    new, links = np.ones(len(prints), bool), []
    for root in range(len(prints)):
        if not new[root]:
            continue
        new[root], queue = False, [root]
        while queue:
            node = queue.pop()
            if len(prints) <= PAIRWISE_ROWS:
                near = np.flatnonzero(new & (np.bitwise_count(prints ^ prints[node]) <= max_bits))
            else:
                sought = prints[node] ^ masks
                at = np.minimum(np.searchsorted(prints, sought), len(prints) - 1)
                near = np.unique(at[(prints[at] == sought) & new[at]])
            new[near] = False
            queue += near.tolist()
            links += [(int(prints[node]), int(prints[k])) for k in near]
    return links


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between fingerprints with equal keys; the rows come sorted by key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    pairs = starts[sizes == 2]
    a, b = prints[pairs], prints[pairs + 1]
    near = np.bitwise_count(a ^ b) <= max_bits
    found = [np.stack([a[near], b[near]], axis=1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        if links := _forest(prints[start : start + size], max_bits):
            found.append(np.array(links, np.uint64))
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def _link_rows(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal keys. A run that reaches the end of a batch waits for the next one."""
    keys, prints = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]

    def links(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
        ends = _linked(k, p, max_bits).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key, fp = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
        last = np.searchsorted(key, key[-1])
        if last or (len(keys[-1]) and keys[-1][-1] != key[0]):
            done_k, done_p = np.concatenate([*keys, key[:last]]), np.concatenate([*prints, fp[:last]])
            keys, prints = [key[last:]], [fp[last:]]
            yield links(done_k, done_p)
        else:
            keys.append(key)
            prints.append(fp)
    if sum(map(len, keys)):
        yield links(np.concatenate(keys), np.concatenate(prints))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect the distinct values of the long column ``fingerprint`` within ``max_bits`` bits.

    Every pair within the distance is joined by a link or by a chain of links.
    """
    segments = max_bits // 2 + 1
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    keep = [sum(1 << b for b in range(low, high) if b != gone) for low, high in zip(edges, edges[1:], strict=False) for gone in range(low, high)]
    signed = [k - (1 << BITS) if k >> (BITS - 1) else k for k in keep]
    variants = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(k))) for i, k in enumerate(signed))))
    listed = prints.select("fingerprint").distinct().select(variants.alias("key"), "fingerprint")
    found = listed.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_link_rows, max_bits=max_bits), "a long, b long")
    return found.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits), ``component_id`` (smallest doc_id of the group),
    ``kept`` (true for one row of each group, the one with the smallest doc_id) and
    ``text_sha256``. A null text counts as empty; empty texts have fingerprint zero and form
    a group. Null ids come after all others. Repeated rows are members of one group. An
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", F.sha2(whole_text(), 256).alias("text_sha256"), whole_text().cast("binary").alias("text"))
    prints = texts.mapInArrow(partial(_fingerprint_rows, shingle_words=shingle_words), "doc_id long, text_sha256 string, fingerprint long")
    prints = settle(prints.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = settle(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint_groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    groups = settle(placed.groupBy("root").agg(first), "first_documents")
    return placed.join(groups, "root").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
