"""Benchmark items that occur in documents, also reworded.

Passages of text are weighted by TF-IDF over the words of the benchmark and projected into a
latent space, which a randomised singular value decomposition of the benchmark items and all
corpus passages spans. Every window of every document is compared with the items by cosine there; short
items have shorter windows, so that the words around them count for less, and long ones are searched
for in overlapping pieces as long as a window. What comes near is then checked word by word: most of
the whole item has to occur in order (longest common subsequence), and so do the words of its answer.
Items that occur word for word are also found as phrases, whatever their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import read_table, settle, slices, whole_text

WINDOW_WORDS = 24
#: Windows of items with fewer than ``SHORT_ITEM`` words. Each window begins a third of its length after the one before.
SHORT_WINDOW, SHORT_ITEM = 12, 16
RANK, OVERSAMPLING, ITERATIONS = 96, 16, 2
#: How near a window has to come to an item, by length of the windows. A changed word turns a short item further away.
LEAST_COSINE = {SHORT_WINDOW: 0.45, WINDOW_WORDS: 0.65}
#: The least part of a piece's squared weight that the words of a window hold, whatever else is in the window.
LEAST_HELD = 0.4
LEAST_OVERLAP = 0.6
LEAST_ANSWER = 0.5
#: Shorter items are only found word for word, since a few changed words leave nothing of them.
LEAST_WORDS = 8
#: An item tells nothing about a document if its words would come together by chance in a larger share of passages.
CHANCE_SHARE = 0.01
#: Pairs of window and piece, and windows, that are compared in one step, which bounds its memory.
STEP_PAIRS, STEP_WINDOWS = 1 << 20, 1 << 10
#: Items that are searched for at once. A task counts all pairs of their words.
BLOCK_ITEMS = 300
#: All passages of the corpus together weigh as much in the latent space as so many passages of the items.
CORPUS_WEIGHT = 4000
#: Divisible by most numbers of words in a passage, so that whole numbers can be added in any order.
UNIT = 5040
#: Texts that are counted in one step.
SLICE_TEXTS = 500
_SUM_TASKS = 8

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))
MATCHES = "array<struct<item_id: long, cosine: double, overlap: double>>"


def words_of(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case and without ASCII punctuation."""
    return text.encode().translate(_LETTERS).split()


def pieces(words: list[bytes]) -> list[list[bytes]]:
    """The words in pieces of at most a window's length. Each begins in the middle of the one before; the last ends with the words."""
    last = max(0, len(words) - WINDOW_WORDS)
    return [words[i : i + WINDOW_WORDS] for i in [*range(0, last, WINDOW_WORDS // 2), last]]


def common_subsequence(words: list[bytes], item: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        if match := places.get(word, 0):
            kept = row & match
            row = (row + kept | row - kept) & full
    return len(item) - row.bit_count()


@dataclass
class Items:
    """A block of benchmark items with the words that they consist of."""

    ids: list[int]
    words: list[list[bytes]]
    answers: list[list[bytes]]
    places: dict[bytes, int]

    def features(self, words: list[bytes]) -> np.ndarray:
        """The place of each word among the items' words; one past the last for any other word."""
        other = len(self.places)
        return np.fromiter(map(self.places.get, words, repeat(other)), np.int64, len(words))


@dataclass
class Search:
    """Items and the latent space in which they are searched for."""

    items: Items
    weights: np.ndarray
    space: np.ndarray
    #: For each length of windows: the items whose pieces are searched for with it, the pieces' directions in the latent space, the squared weights of their words, and how much of those a window has to hold.
    latent: dict[int, tuple[np.ndarray, np.ndarray, list[dict[int, float]], np.ndarray]]
    #: Items whose words weigh less together are too common to be searched for.
    least_weight: float

    def __post_init__(self) -> None:
        #: For the least common word of each item: the item, and the word's place in it.
        self.anchors: dict[int, list[tuple[int, int]]] = {}
        for i, words in enumerate(self.items.words):
            places = self.items.features(words)
            if self.weights[places].sum() < self.least_weight:
                continue
            at = int(np.argmax(self.weights[places]))
            self.anchors.setdefault(int(places[at]), []).append((i, at))
        self.anchoring = np.zeros(len(self.space), bool)
        self.anchoring[list(self.anchors)] = True

    def phrases(self, words: list[bytes], places: np.ndarray) -> Iterator[tuple[int, int]]:
        """Item and first word of everything that occurs word for word."""
        for at in np.flatnonzero(self.anchoring[places]).tolist():
            for i, ahead in self.anchors[int(places[at])]:
                item = self.items.words[i]
                if at >= ahead and words[at - ahead : at - ahead + len(item)] == item:
                    yield i, at - ahead

    def candidates(self, places: np.ndarray) -> dict[tuple[int, int], float]:
        """For item and first word of the windows that come near an item: the cosine."""
        near: dict[tuple[int, int], float] = {}
        for width, (owners, latent, contents, bars) in self.latent.items():
            stride = width // 3
            windows = max(1, -(-(len(places) - width) // stride) + 1)
            padded = np.full((windows + 2) * stride, len(self.space) - 1)
            padded[: len(places)] = places
            squares = np.r_[self.weights**2, 0][padded].reshape(-1, stride).sum(axis=1)
            inside = squares[:-2] + squares[1:-1] + squares[2:]
            possible = np.flatnonzero(inside >= bars.min())
            step = max(1, min(STEP_PAIRS // len(latent), STEP_WINDOWS))
            for first in range(0, len(possible), step):
                chosen = possible[first : first + step]
                thirds, of = np.unique(chosen[:, None] + np.arange(3), return_inverse=True)
                vectors = self.space[padded.reshape(-1, stride)[thirds]].sum(axis=1)[of.reshape(-1, 3)].sum(axis=1)
                lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
                products = vectors @ latent.T
                window, near_piece = np.nonzero(products >= (LEAST_COSINE[width] * lengths)[:, None])
                full = inside[chosen[window]] >= bars[near_piece]
                for w, p in zip(window[full].tolist(), near_piece[full].tolist(), strict=True):
                    piece, start = contents[p], int(chosen[w]) * stride
                    if sum(piece[x] for x in piece.keys() & padded[start : start + width].tolist()) >= bars[p]:
                        key = int(owners[p]), start
                        near[key] = max(near.get(key, 0.0), float(products[w, p] / lengths[w]))
        return near

    def matches(self, text: str) -> list[dict]:
        """Every item found in the text, with its best cosine and the share of its words found in order."""
        words, found = words_of(text), {}
        if not words or not self.items.ids:
            return []
        places = self.items.features(words)
        for i, start in self.phrases(words, places):
            if i not in found and self._answered(i, self._region(words, i, start)):
                found[i] = (1.0, 1.0)
        for (i, start), cosine in self.candidates(places).items():
            best = found.get(i, (0.0, 0.0))
            if best[1] == 1.0:
                continue
            region, item = self._region(words, i, start), self.items.words[i]
            overlap = common_subsequence(region, item) / len(item)
            if overlap >= LEAST_OVERLAP and self._answered(i, region):
                found[i] = (max(best[0], cosine), max(best[1], overlap))
        return [{"item_id": self.items.ids[i], "cosine": min(c, 1.0), "overlap": o} for i, (c, o) in sorted(found.items())]

    def _region(self, words: list[bytes], i: int, start: int) -> list[bytes]:
        length = len(self.items.words[i])
        return words[max(0, start - length) : start + WINDOW_WORDS + length]

    def _answered(self, i: int, region: list[bytes]) -> bool:
        answer = set(self.items.answers[i])
        return len(answer.intersection(region)) >= LEAST_ANSWER * len(answer)


def _pair_starts(size: int) -> np.ndarray:
    """Where the pairs of each word with itself and later words begin, less its own place, if all pairs of ``size`` words stand in one row."""
    places = np.arange(size, dtype=np.int64)
    return places * size - places * (places + 1) // 2


def passage_sums(texts: Iterable[str], items: Items) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of passages, those that each word of the items occurs in, and how often two words come together.

    Words of a passage with k words of the items come together 1/k times, in units of 1/``UNIT``; the last array has one
    number for each pair of words (see ``_pair_starts``). Passages with one or two such words don't count there.
    """
    size = len(items.places) + 1
    total, counts, pairs = 0, np.zeros(size, np.int64), np.zeros(size * (size + 1) // 2, np.int64)
    starts, texts = _pair_starts(size), iter(texts)
    while some := list(islice(texts, SLICE_TEXTS)):
        places = [items.features(words_of(t)) for t in some]
        ends = np.cumsum([-(-len(p) // WINDOW_WORDS) * WINDOW_WORDS for p in places])
        padded = np.full(ends[-1], size - 1)
        for p, end in zip(places, ends.tolist(), strict=True):
            start = end + -(-len(p) // WINDOW_WORDS) * -WINDOW_WORDS
            padded[start : start + len(p)] = p
        passages = np.sort(padded.reshape(-1, WINDOW_WORDS), axis=1)
        total += len(passages)
        first = np.ones(passages.shape, bool)
        first[:, 1:] = passages[:, 1:] != passages[:, :-1]
        counts += np.bincount(passages[first], minlength=size)

        # Other words come last in a passage. With the fullest passages first, those with words so far apart are at the top.
        known = (passages < size - 1).sum(axis=1)
        order = np.argsort(-known, kind="stable")[: np.count_nonzero(known > 2)]
        passages, known = passages[order], known[order]
        begins, part = starts[passages], UNIT // np.maximum(known, 1)
        for apart in range(int(known[0]) if len(known) else 0):
            n = np.count_nonzero(known > apart)
            cells = begins[:n, : WINDOW_WORDS - apart] + passages[:n, apart:]
            # A word and itself are one pair, two places are two: one for each order.
            np.add.at(pairs, cells.ravel(), np.repeat(part[:n] * (2 if apart else 1), WINDOW_WORDS - apart))
    return total, counts[:-1], pairs


def _sum_rows(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """The sums of ``passage_sums`` that aren't zero: under -1 the passages, then the words, then the pairs."""
    total, counts, pairs = passage_sums((t for batch in slices(batches) for t in batch["text"].to_pylist()), items)
    sums = np.r_[total, counts, pairs]
    cells = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(cells - 1), pa.array(sums[cells])], ["cell", "n"])


def _product_rows(batches: Iterator[pa.RecordBatch], weights: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Some pairs' share of (A' A) basis, where the rows of A are passages, with words weighted by TF-IDF."""
    size = len(weights) + 1
    starts, matrix = _pair_starts(size), np.zeros((size, size), np.float32)
    for batch in batches:
        cells = batch["pair"].to_numpy()
        one = np.searchsorted(starts + np.arange(size), cells, side="right") - 1
        matrix[one, cells - starts[one]] = batch["n"].to_numpy()
    # Each pair has been counted for both orders.
    matrix = matrix[:-1, :-1] * weights[:, None].astype(np.float32) * weights.astype(np.float32)
    out = (matrix @ basis + matrix.T @ basis) / 2
    yield pa.RecordBatch.from_arrays([pa.array([out.astype(np.float32).tobytes()], pa.binary())], ["part"])


def latent_space(pairs: DataFrame, weights: np.ndarray, rank: int = RANK, seed: int = 0) -> np.ndarray:
    """The leading right singular vectors of the passages whose words come together as ``pairs`` says, one column each.

    Randomised: a random basis is multiplied with the matrix and its transpose, in Spark, until it
    spans the leading directions. Only one small product for each of a fixed number of tasks reaches the driver.
    """
    width = min(rank + OVERSAMPLING, len(weights))
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(weights), width)))[0]
    for _ in range(ITERATIONS + 1):
        parts = pairs.mapInArrow(lambda b, basis=basis: _product_rows(b, weights, basis), "part binary").toArrow()["part"].to_pylist()
        product = sum((np.frombuffer(p, np.float32).reshape(basis.shape).astype(float) for p in parts), np.zeros_like(basis))
        inner, basis = basis, np.linalg.qr(product)[0]
    values, turns = np.linalg.eigh(inner.T @ product)
    return inner @ turns[:, np.argsort(-values)[:rank]]


def prepare_search(docs: DataFrame, items: Items) -> Search:
    """Weights and the latent space from all passages of all documents, and from the items."""
    spark, size = docs.sparkSession, len(items.places)
    texts = docs.select(whole_text().alias("text"))
    sums = settle(texts.mapInArrow(lambda b: _sum_rows(b, items), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), "passages")
    counts = sums.where(F.col("cell") < size).toPandas()
    seen = dict(zip(counts["cell"], counts["n"], strict=True))
    total = seen.get(-1, 0)
    weights = np.log((total + 2) / (np.array([seen.get(i, 0) for i in range(size)]) + 1.0))

    # However large the corpus is, the items keep their part in the space.
    share = min(1.0, CORPUS_WEIGHT / max(total, 1))
    own = spark.createDataFrame([(b" ".join(piece).decode(),) for ws in items.words for piece in pieces(ws)], "text string")
    own = own.coalesce(1).mapInArrow(lambda b: _sum_rows(b, items), "cell long, n long")
    both = sums.select("cell", (F.col("n") * share).alias("n")).union(own.select("cell", F.col("n").cast("double"))).where(F.col("cell") >= size)
    pairs = both.groupBy((F.col("cell") - size).alias("pair")).agg((F.sum("n") / UNIT).alias("n"))
    space = latent_space(settle(pairs.repartition(_SUM_TASKS, "pair"), "pairs").coalesce(_SUM_TASKS), weights)
    space = np.r_[space * weights[:, None], np.zeros((1, space.shape[1]))].astype(np.float32)
    latent = {}
    for width, least, most in ((SHORT_WINDOW, LEAST_WORDS, SHORT_ITEM), (WINDOW_WORDS, SHORT_ITEM, np.inf)):
        if searched := [(i, piece) for i, w in enumerate(items.words) if least <= len(w) < most for piece in pieces(w)]:
            vectors = np.stack([space[items.features(piece)].sum(axis=0) for _, piece in searched])
            held = [{int(p): float(weights[p] ** 2) for p in items.features(piece)} for _, piece in searched]
            latent[width] = np.array([i for i, _ in searched]), vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None], held, np.array([LEAST_HELD * sum(h.values()) for h in held])
    # In a corpus of few passages, no word can weigh much.
    return Search(items, weights, space, latent, min(-np.log(CHANCE_SHARE), np.log(total + 2) / 2))


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.select("item_id", whole_text().alias("text"), answer.cast("string").alias("answer"))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()
        kept = [(r["item_id"], w, words_of(r["answer"] or "")) for r in part if (w := words_of(r["text"]))]
        if kept:
            ids, words, answers = map(list, zip(*kept, strict=True))
            yield Items(ids, words, answers, {w: i for i, w in enumerate(sorted({w for ws in words for w in ws}))})


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> Column:
    """For the rows of ``docs``: the benchmark items in ``text``, as an array of item id, cosine and overlap.

    ``benchmark`` has ``item_id``, ``text`` and, if there is one, ``answer``. Items without an answer are
    checked on their least common words instead. Items of fewer than eight words are only found word for word,
    and items that consist of words so common that they come together by chance are left out. Repeated rows are
    each searched, with other columns left as they are; texts are searched as a whole.
    A null or empty text has no matches, and neither has anything if the benchmark is empty.
    """
    found = F.array().cast(MATCHES)
    for items in _item_blocks(benchmark):
        search = prepare_search(docs, items)
        for i, (words, answer) in enumerate(zip(items.words, items.answers, strict=True)):
            rare = sorted(set(words), key=lambda w: (-search.weights[items.places[w]], w))
            items.answers[i] = answer or rare[: max(1, len(rare) // 2)]
        found = F.concat(found, _finder(docs.sparkSession, search)(whole_text()))
    return found


def _finder(spark: SparkSession, search: Search) -> Callable[[Column], Column]:
    known = spark.sparkContext.broadcast(search)

    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64())]))

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([known.value.matches(t.as_py()) for t in texts], kind)

    return find


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, item_id, cosine, overlap`` for every benchmark item that a document contains."""
    docs = read_table(spark, folder, "documents")
    matches = benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(matches).alias("m")).select("doc_id", "m.item_id", "m.cosine", "m.overlap")
