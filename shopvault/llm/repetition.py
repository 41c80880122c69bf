"""Passages that repeat the same words over and over.

A run is a stretch of consecutive words that repeats with a period: the words one period apart
are identical, and neither neighbour of the stretch continues it. Loops of a text generator,
copied table rows and crawler traps look like this.

Runs are found with a suffix automaton. Its suffix links form a tree in which the path from
the root to a text position holds all word sequences that end there. The access step of a
link-cut tree marks this path with the position, word by word. Each segment of the path that
was marked before tells where its longest sequence ended last. If that is no further back than
the sequence is long, the sequence directly repeats itself, and the repetition is extended to a
run. Words that can't be in a run, because nothing near them recurs, never enter the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvault.llm.common import slices, whole_text

#: A run counts if it has so many words and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Words in the sequences by which repetitive stretches are told from others.
_GRAM = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state, and the state of every prefix.

    State 1 is the root; 0 stands for no state.
    """
    follow, longest, link, prefixes = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for word in words:
        state, new = last, len(longest)
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        while state and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state:
            target = follow[state][word]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                copy = new + 1
                follow.append(follow[target].copy())
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state and follow[state].get(word) == target:
                    follow[state][word] = copy
                    state = link[state]
        prefixes.append(new)
        last = new
    return longest, link, prefixes


class MarkedPaths:
    """A tree cut into paths, each marked with the last position whose root path covered it.

    Every path is a splay tree ordered by depth. The mark is kept at its top node.
    """

    def __init__(self, parents: list[int]) -> None:
        self.above = parents.copy()
        self.upper, self.lower = [0] * len(parents), [0] * len(parents)
        self.mark = [-1] * len(parents)

    def _lift(self, node: int) -> None:
        """Rotate ``node`` to the top of its splay tree."""
        above, upper, lower = self.above, self.upper, self.lower
        turns = []
        top = node
        while (up := above[top]) and (upper[up] == top or lower[up] == top):
            turns.append(up)
            top = up
        if top == node:
            return
        self.mark[node] = self.mark[top]
        while up := above[node]:
            if upper[up] != node and lower[up] != node:
                break
            over = above[up]
            if over and (upper[over] == up or lower[over] == up):
                self._rotate(up if (upper[over] == up) == (upper[up] == node) else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        above, upper, lower = self.above, self.upper, self.lower
        up = above[node]
        over = above[up]
        if upper[up] == node:
            inner = upper[up] = lower[node]
            lower[node] = up
        else:
            inner = lower[up] = upper[node]
            upper[node] = up
        if inner:
            above[inner] = up
        above[up], above[node] = node, over
        if upper[over] == up:
            upper[over] = node
        elif lower[over] == up:
            lower[over] = node

    def access(self, node: int, position: int) -> list[tuple[int, int]]:
        """Mark the path from the root to ``node``; give ``mark, deepest node`` of each segment marked before."""
        found, below = [], 0
        while node:
            self._lift(node)
            if cut := self.lower[node]:
                self.mark[cut] = self.mark[node]
            if self.mark[node] >= 0:
                found.append((self.mark[node], node))
            self.lower[node] = below
            below, node = node, self.above[node]
        self.mark[below] = position
        return found


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    most, start, step = min(len(a), len(b)), 0, 16
    while start < most:
        different = a[start : min(start + step, most)] != b[start : min(start + step, most)]
        if different.any():
            return start + int(different.argmax())
        start, step = start + step, step * 4
    return most


def runs_within(words: np.ndarray, low: int, high: int) -> set[tuple[int, int, int]]:
    """``start, length, period`` of the runs of ``words`` that repeat somewhere in ``low:high``."""
    longest, link, prefixes = suffix_automaton(words[low:high].tolist())
    paths, known, found = MarkedPaths(link), {}, set()
    for end, state in enumerate(prefixes, low):
        for before, deepest in paths.access(state, end):
            period = end - before
            if period > longest[deepest] or known.get(period, -1) >= end:
                continue
            first = end + 1 - 2 * period
            first -= _agreeing(words[:first][::-1], words[: first + period][::-1])
            last = end + _agreeing(words[end + 1 :], words[end + 1 - period :])
            known[period] = last
            if last + 1 - first >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.add((first, last + 1 - first, period))
    return found


def _repetitive_stretches(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """``text, low, high``: disjoint stretches of the texts that hold all their runs.

    Texts are given one after another, as numbers for words. In a run, every sequence of four
    words after the first period recurs within a period. So only stretches are kept in which
    all sequences recur that near, checked for periods up to each power of two.
    """
    count = len(words) - _GRAM + 1
    if count < 1:
        return []
    text = np.repeat(np.arange(len(starts)), ends - starts)
    key = text[:count].astype(np.uint64)
    for place in range(_GRAM):
        key = (key + words[place : place + count].astype(np.uint64)) * _MIX
        key ^= key >> np.uint64(29)
    places = np.uint64((1 << int(count).bit_length()) - 1)
    # Sorting brings equal sequences together, in text order. Two that only share a key do no harm.
    key = np.sort((key & ~places) | np.arange(count, dtype=np.uint64))
    place = (key & places).astype(np.int64)
    again = (key[1:] & ~places) == (key[:-1] & ~places)
    later, gap = place[1:][again], np.diff(place)[again]
    inside = text[later] == text[later + _GRAM - 1]
    order = np.argsort(later[inside])
    later, gap = later[inside][order], gap[inside][order]

    found, period = [], 1
    while len(later):
        least = 3 * (period // 2) if period > 1 else LEAST_WORDS - _GRAM
        if least > len(later):
            break
        near = later[gap <= period]
        if len(near):
            edges = np.flatnonzero((np.diff(near) != 1) | (text[near[1:]] != text[near[:-1]]))
            first, last = near[np.r_[0, edges + 1]], near[np.r_[edges, len(near) - 1]]
            long = last - first + 1 >= least
            of = text[first[long]]
            found.append(np.stack([of, np.maximum(first[long] - period, starts[of]), last[long] + _GRAM], axis=1))
        period *= 2
    if not found:
        return []
    merged = []
    for of, low, high in sorted(map(tuple, np.concatenate(found).tolist())):
        if merged and merged[-1][0] == of and low <= merged[-1][2]:
            merged[-1][2] = max(high, merged[-1][2])
        else:
            merged.append([of, low, high])
    return [tuple(m) for m in merged]


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        parts = pc.ascii_split_whitespace(batch["text"])
        parent, flat = pc.list_parent_indices(parts).to_numpy(), pc.list_flatten(parts)
        real = pc.not_equal(flat, "")
        flat, parent = flat.filter(real), parent[real.to_numpy(zero_copy_only=False)]
        sizes = np.bincount(parent, minlength=batch.num_rows)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        words = flat.dictionary_encode().indices.to_numpy()
        runs, kept = [set() for _ in sizes], np.ones(len(words), bool)
        for text, low, high in _repetitive_stretches(words, starts, ends):
            start = starts[text]
            runs[text] |= runs_within(words[start : ends[text]], low - start, high - start)
        for start, found in zip(starts, runs, strict=True):
            for first, length, period in found:
                kept[start + first + period : start + first + length] = False
        rest = np.r_[0, np.cumsum(np.bincount(parent[kept], minlength=batch.num_rows))].astype(np.int32)
        collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(rest), flat.filter(pa.array(kept))), " ")
        rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in sorted(found, key=lambda r: (r[0], r[2]))] for found in runs]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes.astype(np.int64)), pa.array(rows, kind), collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and cut each down to its first period.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``, ``n_words``,
    ``runs`` (``start`` as a word number from 0, ``length`` and ``period`` in words, ordered by
    start, then period) and ``collapsed``: the words that no run repeats, joined by one space.
    Words are separated by ASCII white space. A run has at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` times its smallest period.

    A null or empty text has no runs and collapses to the empty text. Repeated rows are each
    examined; other columns are ignored; an empty table gives an empty result. A text is
    examined as a whole: memory grows with its longest repetitive stretch, by about a
    kilobyte for each word of it.
    """
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(_run_rows, _SCHEMA)


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first one of equals, null without runs."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn("most", most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
