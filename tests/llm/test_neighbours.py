"""Nearest neighbours against brute force. All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from shopvault.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, vector array<double>, score string, rank int"


def _brute_force(rows, count):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = {}
    for query, vector in zip(ids, vectors, strict=True):
        if query % 5 == 0:
            scores = (vectors * vector).sum(axis=1)
            found[int(query)] = [int(ids[k]) for k in np.lexsort((ids, -scores)) if ids[k] != query][:count]
    return found


def _search(spark, rows, count):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "own", 0) for i, v in rows], SCHEMA)
    found = {}
    for row in sorted(nearest_neighbours(table, F.col("vec_id") % 5 == 0, count).collect()):
        found.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["rank"] == len(found[row["query_id"]])
    return found


def test_most_true_neighbours_are_found_whatever_the_lengths(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(16) * rng.uniform(0.5, 2)) for i in range(3000)]
    got, expected = _search(spark, rows, 10), _brute_force(rows, 10)
    assert got.keys() == expected.keys()
    assert sum(len(set(got[q]) & set(expected[q])) for q in expected) >= 0.9 * 10 * len(expected)


def test_copies_odd_vectors_and_repeated_ids(spark):
    usable = [(i, [1.0, 0.0]) for i in range(60)] + [(100 + i, [0.0, -2.0]) for i in range(3)]
    odd = [(200, None), (205, []), (210, [0.0, 0.0]), (215, [None, 1.0]), (220, [float("nan"), 1.0]), (225, [float("inf"), 1.0]), (230, [1.0, 1.0, 1.0]), (None, [1.0, 0.0])]
    again = [(0, [1.0, 0.0]), (1, [5.0, 0.0])]
    got = _search(spark, usable + odd + again, 20)
    assert got == _brute_force(usable, 20)


def test_few_rows_and_none(spark):
    rows = [(0, [1.0]), (1, [2.0]), (5, [-1.0])]
    assert _search(spark, rows, 20) == {0: [1, 5], 5: [0, 1]}
    assert _search(spark, rows[:1], 20) == {}
    assert _search(spark, [], 20) == {}
