"""Approximate nearest neighbours with a hash-prefix forest.

Every vector gets one long hash string for each tree: its bits say on which side of random
hyperplanes the vector lies, so near vectors tend to share long prefixes. A tree is the sorted
array of these strings. A query finds its longest prefix match in every tree by binary search,
then all trees go up together, one bit at a time, until they hold enough candidates. These are
compared exactly.

The rows are dealt into blocks of bounded size, each with a forest of its own, and the queries
visit all blocks. So the share of neighbours found doesn't depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvault.llm.common import read_table

NEIGHBOURS = 20
TREES = 64
HASH_BITS = 24
SEED = 7
#: The trees of a block go up until they hold this share of its rows, counted once per tree.
CANDIDATE_SHARE = 0.45
#: A block holds at most MOST_ROWS. Small tables are cut finer, for more tasks, but never below LEAST_ROWS or beyond BLOCKS.
MOST_ROWS, LEAST_ROWS, BLOCKS = 200_000, 8192, 32
QUERY_EVERY = 20

_QUERIES_AT_ONCE = 1024
#: Candidates that are held before the best of them are picked.
_MERGED_AT = 1 << 17
#: Approximate scores this close may be equal, so both are compared exactly.
_CLOSE = 1e-9


class Forest:
    """The sorted hash strings of a block of distinct vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = HASH_BITS, seed: int = SEED) -> None:
        self.vectors, self.trees, self.bits = vectors, trees, bits
        self.reach = float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))) or 1.0
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, bits))
        # One more component makes all rows equally long, so the nearest angle is the largest product.
        rest = np.sqrt(np.maximum(self.reach**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        hashes = self._hashes(np.c_[vectors, rest])
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.hashes = np.take_along_axis(hashes, self.order, axis=1)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        places = np.uint64(1) << np.arange(self.bits - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ p) > 0) @ places for p in self.planes])

    def ranges(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the range of the sorted array with ``least`` candidates over all trees."""
        sought = self._hashes(np.c_[queries, np.zeros(len(queries))])
        low, high = np.zeros(sought.shape, np.int64), np.zeros(sought.shape, np.int64)
        waiting = np.arange(len(queries))
        for free in range(self.bits + 1):
            below = np.uint64((1 << free) - 1)
            for tree in range(self.trees):
                at = sought[tree, waiting]
                low[tree, waiting] = np.searchsorted(self.hashes[tree], at & ~below, "left")
                high[tree, waiting] = np.searchsorted(self.hashes[tree], at | below, "right")
            waiting = waiting[(high - low)[:, waiting].sum(axis=0) < least]
            if not len(waiting):
                break
        return low, high

    def nearest(self, queries: np.ndarray, count: int, share: float = CANDIDATE_SHARE) -> tuple[np.ndarray, np.ndarray]:
        """``query, row`` places of all candidates that may be among the ``count`` nearest of their query."""
        low, high = self.ranges(queries, max(share * len(self.vectors), 4 * count))
        bar, kept, waiting = np.full(len(queries), -np.inf), [], 0
        for tree in range(self.trees):
            spans, of = np.unique(low[tree] * (len(self.vectors) + 1) + high[tree], return_inverse=True)
            askers = np.split(np.argsort(of, kind="stable"), np.cumsum(np.bincount(of))[:-1])
            for span, asking in zip(spans, askers, strict=True):
                start, end = divmod(int(span), len(self.vectors) + 1)
                rows = self.order[tree, start:end]
                scores = queries[asking] @ self.vectors[rows].T
                query, row = np.nonzero(scores >= bar[asking, None])
                kept.append((asking[query], rows[row], scores[query, row]))
                waiting += len(query)
            if waiting > _MERGED_AT or tree == self.trees - 1:
                leaders, bar = _leaders(kept, len(queries), count)
                kept, waiting = [leaders], len(leaders[0])
        return kept[0][:2]


def _leaders(found: list[tuple[np.ndarray, ...]], queries: int, count: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The candidates that reach the ``count``-th best score of their query, each once, and that score."""
    query, row, score = map(np.concatenate, zip(*found, strict=True))
    _, first = np.unique(query * (row.max(initial=0) + 1) + row, return_index=True)
    query, row, score = query[first], row[first], score[first]
    order = np.lexsort((-score, query))
    query, row, score = query[order], row[order], score[order]
    starts = np.searchsorted(query, np.arange(queries))
    sizes = np.diff(np.r_[starts, len(query)])
    bar = np.full(queries, -np.inf)
    full = sizes >= count
    bar[full] = score[starts[full] + count - 1] - _CLOSE * np.maximum(1, np.abs(score[starts[full]]))
    keep = score >= bar[query]
    return (query[keep], row[keep], score[keep]), bar


class Block:
    """The rows of one block: distinct vectors in a forest, each with the ids that have it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> None:
        self.count = count
        distinct, of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, of))
        starts = np.searchsorted(of[order], np.arange(len(distinct)))
        # More rows with one vector can't be among the nearest: so many have smaller ids, the query aside.
        order = order[np.arange(len(order)) - starts[of[order]] <= count]
        self.ids, self.of = ids[order], of[order]
        self.starts = np.searchsorted(self.of, np.arange(len(distinct) + 1))
        self.forest = Forest(distinct)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """The nearest rows found for each query, itself excluded."""
        query, row = self.forest.nearest(vectors, self.count + 1)
        copies = self.starts[row + 1] - self.starts[row]
        place = np.repeat(self.starts[row] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        query, row, found = np.repeat(query, copies), np.repeat(row, copies), self.ids[place]
        other = found != ids[query]
        query, row, found = query[other], row[other], found[other]
        # Summed in the same order for every pair, so that equal vectors have equal scores.
        score = (vectors[query] * self.forest.vectors[row]).sum(axis=1)
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < self.count
        return pa.RecordBatch.from_arrays([pa.array(x[top]) for x in (ids[query], found, score)], ["query_id", "vec_id", "score"])


def _search_rows(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Search one block. Its rows come first, then the queries, both in the order of their ids.

    Of rows with the same id, the first one counts.
    """
    ids, vectors, block, last = [], [], None, (None, None)
    for batch in batches:
        if not batch.num_rows:
            continue
        asks, keys = batch["asks"].to_numpy(zero_copy_only=False), batch["vec_id"].to_numpy()
        table = batch["vector"].flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
        new = np.r_[last != (asks[0], keys[0]), (keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])]
        last = (asks[-1], keys[-1])
        ids.append(keys[new & ~asks])
        vectors.append(table[new & ~asks])
        asking = np.flatnonzero(new & asks)
        if len(asking) and block is None and sum(map(len, ids)):
            block = Block(np.concatenate(ids), np.concatenate(vectors), count)
        for start in range(0, len(asking) if block else 0, _QUERIES_AT_ONCE):
            some = asking[start : start + _QUERIES_AT_ONCE]
            yield block.search(keys[some], table[some])


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one of them is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(rows: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` rows with the largest inner product found for each query row.

    Reads ``vec_id`` and ``vector`` (an array of numbers) and returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, nearest first, equal scores by smaller ``vec_id``.
    Queries are the rows that meet ``is_query``; they are candidates for each other, but
    never for themselves. With fewer than ``count`` other rows, all of them are returned.

    Vectors that are null, empty, zero, or hold nulls or numbers that aren't finite take no
    part, nor do rows without id or with another number of components than most rows have.
    Of several rows with one id, the one with the smallest vector counts. Any number of rows
    may share a vector. Other columns are ignored; an empty table gives an empty result.

    Every row is searched. Each block receives all queries once, so the queries sent grow
    with the number of blocks: at most ``BLOCKS``, or one for each ``MOST_ROWS`` rows.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    usable = usable.select(F.col("vec_id").cast("long"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = sizes or (0, 0)
    blocks = max(-(-total // MOST_ROWS), min(BLOCKS, -(-total // LEAST_ROWS)), 1)
    same = usable.where(F.size("vector") == size)
    held = same.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asking = same.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "asks", "vec_id", "vector")
    placed = held.union(asking).repartitionById(blocks, F.col("block")).sortWithinPartitions("asks", "vec_id", "vector").drop("block")
    found = placed.mapInArrow(partial(_search_rows, count=count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, F.col("vec_id") % QUERY_EVERY == 0)
