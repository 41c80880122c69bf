"""Runs of repeated words against brute force. All texts are made up."""

import random
import re

from shopvault.llm.repetition import most_repeated, periodic_runs


def _brute_force(words):
    """All maximal repetitions with their smallest period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    rng = random.Random(5)
    for _ in range(300):
        words = []
        while len(words) < rng.randint(0, 70):
            words += [rng.choice("abc") for _ in range(rng.randint(1, 6))] * rng.randint(1, 6)
        yield rng.choice([" ", "\n", " \t"]).join(words)
    yield from ["", None, " \n", "a", "a " * 5, "a " * 6, "a\x1cb " * 9, "é  " * 8, "one two " * 20_000, " ".join(map(str, range(30_000)))]


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rows = list(enumerate(_texts())) + [(None, "x y " * 4), (3, "x y " * 4), (3, "x y " * 4)]
    docs = spark.createDataFrame([(i, t, 0, "own") for i, t in rows], "doc_id long, text string, runs int, collapsed string")
    found = periodic_runs(docs)
    got = found.withColumn("most", most_repeated(found["runs"])).collect()
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 2)] if len(words) == 40_000 else [] if len(words) == 30_000 else _brute_force(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        most = max(runs, key=lambda r: r[1] / r[2], default=None)
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in repeated), most))
    rows = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"], r["most"] and tuple(r["most"])) for r in got]
    assert sorted(map(repr, rows)) == sorted(map(repr, expected))


def test_an_empty_table_gives_an_empty_result(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
