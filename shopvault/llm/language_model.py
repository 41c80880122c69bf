"""A log-bilinear language model that scores whole texts.

The model predicts a token from the two before it. Frequent words are units of their own; the
others fall into classes by their ending, and within a class by their share of its occurrences.
Vectors of the two context units add up to a prediction, whose products with the vectors of all
units give their scores. The vectors are trained with noise-contrastive estimation on how often
each unit follows each context in all training texts. Because contexts are few, matrix products
normalise all of them at once, and the probability of a text needs only lookups.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import most_frequent, read_table, settle, slices, whole_text

WORD_UNITS = 256
CLASSES = 128
UNITS = WORD_UNITS + CLASSES
#: The unit two places back counts by its group: the most frequent words, groups of endings, and the start of a text.
WORD_GROUPS, CLASS_GROUPS = 24, 23
GROUPS = WORD_GROUPS + CLASS_GROUPS + 1
SIZE = 32
NOISE = 8
STEPS = 600
STEP_CONTEXTS = 1536
RATE = 0.02
SMOOTHING = 0.1
HELD_OUT_FOLDS = 10
#: Most words whose counts every task receives, and the longest of them in bytes; other words are joined.
TABLE_WORDS, TABLE_WORD_BYTES = 100_000, 64
END = b""
_COUNTED_WORDS = 300_000


def tokens_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end of the text."""
    return [*text.lower().split(), END]


def _class_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % CLASSES


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            counts.update(tokens_of(text))
        if len(counts) > _COUNTED_WORDS:
            yield told()
            counts.clear()
    yield told()


@dataclass
class Vocabulary:
    """Counts of all training tokens, and for the most frequent words their counts and units."""

    words: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    class_totals: np.ndarray
    class_sizes: np.ndarray
    units: np.ndarray = field(init=False)
    groups: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        classes = np.array([WORD_UNITS + _class_of(w) for w in self.words] or [0], np.int64)
        place = np.arange(len(classes))
        self.units = np.where(place < WORD_UNITS, place, classes)
        self.groups = np.r_[np.zeros(WORD_UNITS, np.int64), WORD_GROUPS + np.arange(CLASSES) % CLASS_GROUPS, GROUPS - 1]
        few = min(WORD_UNITS, len(classes))
        self.groups[:few] = np.where(place[:few] < WORD_GROUPS, place[:few], WORD_GROUPS + (classes[:few] - WORD_UNITS) % CLASS_GROUPS)

    def places(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place in the table (-1: not in it) and unit of every token."""
        at = np.fromiter(map(self.words.get, tokens, repeat(-1)), np.int64, len(tokens))
        units = self.units[at]
        rare = np.flatnonzero(at < 0)
        units[rare] = [WORD_UNITS + _class_of(tokens[i]) for i in rare]
        return at, units

    def contexts(self, units: np.ndarray) -> np.ndarray:
        """For every token the number of its context: the unit before it and the group of the unit before that."""
        before = np.r_[UNITS, UNITS, units]
        return self.groups[before[:-2]] * (UNITS + 1) + before[1:-1]


def learn_vocabulary(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Count the tokens of the binary column ``text``. Also returns the full table ``word, n``."""
    counts = settle(texts.mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    short = counts.where(F.octet_length("word") <= TABLE_WORD_BYTES)
    ends = short.where(F.octet_length("word") == 0)
    found = ends.union(most_frequent(short.where(F.octet_length("word") > 0), TABLE_WORDS - 1)).collect()
    top = sorted(((bytes(r["word"]), r["n"]) for r in found), key=lambda r: (r[0] != b"", -r[1], r[0]))
    words = [word for word, _ in top]
    own = counts.sparkSession.createDataFrame([(bytearray(w),) for w in words[:WORD_UNITS]], "word binary")
    kind = (F.crc32(F.substring("word", -2, 2)) % CLASSES).cast("int").alias("kind")
    classes = counts.join(F.broadcast(own), "word", "left_anti").groupBy(kind).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    totals, sizes = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in classes:
        totals[row["kind"]], sizes[row["kind"]] = row["n"], row["words"]
    return Vocabulary({w: i for i, w in enumerate(words)}, np.array([n for _, n in top] or [0], float), total or 0, distinct, totals, sizes), counts


def _following(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(GROUPS * (UNITS + 1) * UNITS, np.int32)
    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            units = vocabulary.places(tokens_of(text))[1]
            cells, n = np.unique(vocabulary.contexts(units) * UNITS + units, return_counts=True)
            seen[cells] += n.astype(np.int32)
    cells = np.flatnonzero(seen)
    for start in range(0, len(cells), 1 << 18):
        part = cells[start : start + (1 << 18)]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(seen[part].astype(np.int64))], ["cell", "n"])


@dataclass
class Model:
    """Vectors for the units that are predicted and for both places of the context."""

    near: np.ndarray
    far: np.ndarray
    unit: np.ndarray
    bias: np.ndarray

    def scores(self, contexts: np.ndarray) -> np.ndarray:
        return (self.near[contexts % (UNITS + 1)] + self.far[contexts // (UNITS + 1)]) @ self.unit.T + self.bias

    def log_probabilities(self) -> np.ndarray:
        """The log10 probability of every unit in every context."""
        out = np.empty((GROUPS * (UNITS + 1), UNITS), np.float32)
        for start in range(0, len(out), 1024):
            scores = self.scores(np.arange(start, min(start + 1024, len(out))))
            scores -= scores.max(axis=1, keepdims=True)
            out[start : start + 1024] = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)
        return out


def train(seen: np.ndarray, seed: int = 0) -> Model:
    """Fit the vectors to ``seen``, the count of each unit in each context.

    Every context meets its own tokens and ``NOISE`` times as many noise tokens, drawn by their
    overall frequency; the model learns to tell them apart. The noise enters with its expected
    count, so no samples are drawn.
    """
    rng = np.random.default_rng(seed)
    noise = seen.sum(axis=0, dtype=float) + 1
    noise = (noise / noise.sum()).astype(np.float32)
    sizes = seen.sum(axis=1, dtype=float)
    met = np.flatnonzero(sizes)
    shapes = {"near": (UNITS + 1, SIZE), "far": (GROUPS, SIZE), "unit": (UNITS, SIZE)}
    parts = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()} | {"bias": np.log(noise)}
    first, second = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(2))
    for step in range(1, STEPS + 1 if len(met) else 1):
        contexts = rng.choice(met, min(STEP_CONTEXTS, len(met)), replace=False)
        model = Model(**parts)
        own, all_own = seen[contexts].astype(np.float32), sizes[contexts].astype(np.float32)[:, None]
        real = 1 / (1 + np.exp(np.clip(np.log(NOISE * noise) - model.scores(contexts), -30, 30)))
        wrong = ((own + NOISE * all_own * noise) * real - own) / np.float32(all_own.sum())
        back, near, far = wrong @ model.unit, contexts % (UNITS + 1), contexts // (UNITS + 1)
        context = model.near[near] + model.far[far]
        slopes = {"unit": wrong.T @ context, "bias": wrong.sum(axis=0), "near": np.zeros_like(model.near), "far": np.zeros_like(model.far)}
        np.add.at(slopes["near"], near, back)
        np.add.at(slopes["far"], far, back)
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for k, slope in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.98 * second[k] + 0.02 * slope**2
            parts[k] = (parts[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.98**step)) + 1e-8)).astype(np.float32)
    return Model(**parts)


def learn_model(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Train on all tokens of the binary column ``text``. What reaches the driver is bounded by the number of contexts and units."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)
    cells = texts.mapInArrow(lambda batches: _following(batches, known.value), "cell int, n long").groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    seen = np.zeros(GROUPS * (UNITS + 1) * UNITS, np.float32)
    seen[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return train(seen.reshape(-1, UNITS))


def _scored(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, model: Model) -> Iterator[pa.RecordBatch]:
    chances = model.log_probabilities()
    shares = np.r_[np.zeros(WORD_UNITS), -np.log10(vocabulary.class_totals + SMOOTHING * (vocabulary.class_sizes + 1))]
    weights = np.log10(vocabulary.counts + SMOOTHING)
    for batch in slices(batches):
        rows = []
        for text in batch["text"].to_pylist():
            tokens = tokens_of(text)
            at, units = vocabulary.places(tokens)
            listed, rare = at >= 0, np.flatnonzero(at < 0)
            score = chances[vocabulary.contexts(units), units].sum(dtype=float) + shares[units].sum()
            score += weights[at[listed & (units >= WORD_UNITS)]].sum()
            rows.append((len(tokens), len(tokens) - len(rare), weights[at[listed]].sum(), score, [tokens[i] for i in rare]))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], *columns], ["doc_id", "held_out", "n_tokens", "n_listed", "base", "score", "rare"])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all rows of ``doc_id, text``.

    Returns for each input row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the model). A null text counts as empty and is scored as one end of text. Repeated
    rows are each scored. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", held_out.alias("held_out"), whole_text().cast("binary").alias("text"))
    learned_from = texts.where("not held_out").select("text")
    vocabulary, counts = learn_vocabulary(learned_from)
    model = learn_model(learned_from, vocabulary)
    known = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    schema = "doc_id long, held_out boolean, n_tokens long, n_listed long, base double, score double, rare array<binary>"
    local = settle(texts.mapInArrow(lambda batches: _scored(batches, *known.value), schema).withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    met = local.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    seen = F.coalesce("n", F.lit(0))
    rest = met.groupBy("row").agg(F.sum(F.log10(seen + SMOOTHING)).alias("weight"), F.count("n").alias("known"))
    weight, each = F.coalesce("weight", F.lit(0.0)), float(np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    return local.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + weight - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + weight).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them, chosen by id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))
    return score_texts(read_table(spark, folder, "documents"), held_out)
