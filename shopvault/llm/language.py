"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A run of three letters is bound into
one vector: the product of its letters' vectors, each rotated by its place. The vectors of all
runs in a text are summed (bundled) into the profile of the text, and those of a language's
texts into the prototype of the language. A text has the language whose prototype has the
largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import read_table, slices

DIMENSIONS = 1024
SEED = 1
RUN = 3
_GAP = 0
#: Bits for one letter's code point in the number of a run.
_BITS = 21
#: Texts of another language that should be told apart, and texts of a learned one that may be lost for it.
FOREIGN_SHARE, LOST_SHARE = 0.95, 0.03
HELD_OUT_FOLDS = 5
UNKNOWN = "und"
#: Texts and letter runs that are held as one dense table.
SLICE_TEXTS = 128
_STEP_RUNS = 1 << 12


class Profiles:
    """Letter vectors, and the vectors of letter runs bound from them."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = SEED) -> None:
        self.dimensions, self.seed = dimensions, seed
        self.letters: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        """The random vector of a code point, the same in every task."""
        if code not in self.letters:
            self.letters[code] = np.random.default_rng([self.seed, code]).integers(0, 2, self.dimensions).astype(np.int8) * 2 - 1
        return self.letters[code]

    def bound(self, runs: np.ndarray) -> np.ndarray:
        """One vector for each run."""
        out = np.ones((len(runs), self.dimensions), np.int8)
        for place in range(RUN):
            codes, at = np.unique(runs >> _BITS * (RUN - 1 - place) & (1 << _BITS) - 1, return_inverse=True)
            out *= np.roll(np.stack([self.letter(int(c)) for c in codes]), place, axis=1)[at]
        return out.astype(np.float32)


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter runs of a text and how often each occurs. Empty if the text has no letter.

    Letters are in lower case; whatever lies between words counts as one gap.
    """
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.int64), np.empty(0, np.float32)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = (codes >= 97) & (codes <= 122) | (codes >= 0xAA) & (codes != 0xD7) & (codes != 0xF7) & ~((codes >= 0x2000) & (codes <= 0x2BFF)) & ~((codes >= 0x3000) & (codes <= 0x3004))
    marks = np.r_[_GAP, np.where(letter, codes, _GAP), _GAP].astype(np.int64)
    marks = marks[np.r_[True, (marks[1:] != _GAP) | (marks[:-1] != _GAP)]]
    if len(marks) < RUN:
        marks = np.r_[marks, [_GAP] * (RUN - len(marks))]
    return _counted((marks[:-2] << 2 * _BITS) | (marks[1:-1] << _BITS) | marks[2:])


def _counted(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(runs, return_counts=True)
    return found, counts.astype(np.float32)


def _stacked(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All distinct runs of the texts; then for each text and run in it: text, place among the runs, count."""
    each = [letter_runs(t) for t in texts]
    runs, places = np.unique(np.concatenate([r for r, _ in each] or [np.empty(0, np.int64)]), return_inverse=True)
    return runs, np.repeat(np.arange(len(each)), [len(r) for r, _ in each]), places, np.concatenate([c for _, c in each] or [np.empty(0, np.float32)])


def _bundle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every language in a task, the sum of its texts' profiles, each text with weight one."""
    profiles, sums = Profiles(), {}
    for batch in slices(batches):
        texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
        runs, rows, places, counts = _stacked(texts)
        names, of = np.unique(np.array(langs, dtype=object).astype(str), return_inverse=True)
        length = np.maximum(np.sqrt(np.bincount(rows, counts.astype(float) ** 2, len(texts))), 1)
        table = np.bincount(of[rows] * len(runs) + places, counts / length[rows], len(names) * len(runs)).reshape(len(names), len(runs))
        for start in range(0, len(runs), _STEP_RUNS):
            part = table[:, start : start + _STEP_RUNS].astype(np.float32) @ profiles.bound(runs[start : start + _STEP_RUNS])
            for name, vector in zip(names, part, strict=True):
                sums[name] = sums.get(name, 0) + vector.astype(float)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each language, from all rows of ``text, lang`` in which both are given."""
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    parts = rows.mapInArrow(_bundle_rows, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    found = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "x")))["x"].alias("vector")).collect()
    vectors = {r["lang"]: np.array(r["vector"]) for r in sorted(found, key=lambda r: r["lang"])}
    return {k: (v / (np.linalg.norm(v) or 1)).astype(np.float32) for k, v in vectors.items()}


def _profiles_of(texts: list[str], profiles: Profiles) -> np.ndarray:
    """The bundled profile of each text, as the product of run counts and run vectors."""
    runs, rows, places, counts = _stacked(texts)
    vectors = np.zeros((len(texts), profiles.dimensions), np.float32)
    for start in range(0, len(runs), _STEP_RUNS):
        here = (places >= start) & (places < start + _STEP_RUNS)
        table = np.zeros((len(texts), min(_STEP_RUNS, len(runs) - start)), np.float32)
        table[rows[here], places[here] - start] = counts[here]
        vectors += table @ profiles.bound(runs[start : start + _STEP_RUNS])
    return vectors


def _similarities(texts: list[str], prototypes: dict[str, np.ndarray], profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """The cosine of each text with each language, and which texts have a letter at all."""
    vectors = _profiles_of(texts, profiles)
    length = np.linalg.norm(vectors, axis=1)
    known = length > 0
    return vectors @ np.stack(list(prototypes.values())).T / np.where(known, length, 1)[:, None], known


def predict(texts: list[str], prototypes: dict[str, np.ndarray], profiles: Profiles) -> tuple[list[str], np.ndarray]:
    """The most similar language of each text, and the cosine, from 0 to 1."""
    if not prototypes:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    names = list(prototypes)
    cosine, known = _similarities(texts, prototypes, profiles)
    score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0).astype(float)
    return [names[b] if k else UNKNOWN for b, k in zip(cosine.argmax(axis=1), known, strict=True)], score


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang, score`` of a text: its most similar language and the cosine between 0 and 1.

    ``und`` with score 0 if the text is null or has no letter, or if no language was learned.
    """

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiles = Profiles()
        for batch in batches:
            parts = [predict(batch.slice(i, SLICE_TEXTS).to_pylist(), prototypes, profiles) for i in range(0, len(batch), SLICE_TEXTS)]
            names, scores = [x for found, _ in parts for x in found], np.concatenate([s for _, s in parts] or [np.empty(0)])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify(F.coalesce(text, F.lit("")))


def _length_class(text: Column) -> Column:
    """0 for the empty text, then one class for each doubling of the length."""
    chars = F.char_length(text)
    return F.when(chars == 0, 0).otherwise(F.char_length(F.bin(chars)))


def learn_limits(labelled: DataFrame, prototypes: dict[str, np.ndarray]) -> list[float]:
    """For each length class, the similarity that a text must exceed or it is in none of the learned languages.

    ``labelled`` holds texts that the prototypes were not learned from. How similar a text of
    an unknown language gets is seen from each text's similarity with all languages but its own.
    The limit lies half-way between most such texts and nearly all texts of learned languages;
    where these overlap, it only turns away so many of the latter. Each
    text counts in its own class and in both next to it. A class without texts has the limit
    of the next shorter one.
    """

    def similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, names = Profiles(), np.array(list(prototypes), dtype=object)
        for batch in slices(batches, SLICE_TEXTS):
            cosine, _ = _similarities(batch["text"].to_pylist(), prototypes, profiles)
            others = np.where(names == np.array(batch["lang"].to_pylist(), dtype=object)[:, None], -1, cosine).max(axis=1)
            foreign = pa.array(others.astype(float), mask=np.full(len(others), len(names) == 1))
            yield pa.RecordBatch.from_arrays([batch["length"], pa.array(cosine.max(axis=1).astype(float)), foreign], ["length", "best", "foreign"])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang", _length_class(F.col("text")).alias("length"))
    found = rows.mapInArrow(similarities, "length int, best double, foreign double")
    found = found.withColumn("length", F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1))).groupBy("length")
    foreign, best = F.percentile_approx("foreign", FOREIGN_SHARE), F.percentile_approx("best", LOST_SHARE)
    cut = found.agg(F.least((foreign + best) / 2, best).alias("limit"))
    known, limits = {r["length"]: r["limit"] for r in cut.collect()}, [0.0]
    for length in range(1, 33):
        limits.append(max(0.0, known.get(length, limits[-1])))
    return limits


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that their column ``lang`` names.

    Languages are learned from four fifths of the labelled rows and the limits from the rest;
    the label of a row itself doesn't decide about it. Texts that are null, empty or without
    letters go. If no row has a label, all texts with a letter stay. Repeated rows are each
    judged; all columns are kept. A text counts as a whole, however long it is.
    """
    held_out = _held_out(F.col("doc_id"))
    prototypes = learn_prototypes(docs.where(~held_out)) or learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    limits = F.array(*map(F.lit, learn_limits(docs.where(held_out), prototypes)))
    found = language_of(F.col("text"), prototypes)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] > F.get(limits, _length_class(F.col("text")))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. A fifth of them, chosen by id, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _held_out(F.col("doc_id"))
    prototypes = learn_prototypes(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
