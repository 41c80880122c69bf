"""Exact and near duplicates against brute force. All texts are made up."""

import random

import xxhash
from pyspark.sql import functions as F

from shopvault.llm.components import connected_components
from shopvault.llm.exact_dedup import exact_duplicates
from shopvault.llm.simhash import fingerprint, fingerprint_links, near_duplicates

ODD = [(1, "a b c"), (1, "a b c"), (2, "abc"), (3, None), (4, ""), (5, " \n"), (None, "a bc"), (6, "x" * 5000), (7, "x " * 5000), (8, "x" * 5001), (9, "é\u00a0b")]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "own", 0) for i, t in rows], "doc_id long, text string, name string, row long")


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    rows = ODD + [(100 + i, "".join(rng.choices("ab \t", k=rng.randint(0, 9)))) for i in range(150)]
    for block in (3, 4096):
        got = exact_duplicates(_docs(spark, rows), block_chars=block).collect()
        groups = {}
        for doc_id, text in rows:
            groups.setdefault((text or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r"))), []).append((-len(text or ""), doc_id is None, doc_id or 0))
        assert len(got) == len(rows)
        assert sum(r["kept"] for r in got) == len(groups)
        expected = sorted((min(g)[2], len(g)) for g in groups.values() for _ in g)
        assert sorted((r["keep_id"], r["group_size"]) for r in got) == expected


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, ODD).where("doc_id = -5")
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == 0


def _slow_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _slow_components(values, most):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= most:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in values}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    base = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(400)]
    texts = [t for _, t in ODD] + [" ".join(base[:i] + ["Zz"] * (i % 3) + base[i:]) for i in range(0, 400, 7)]
    rows = list(enumerate(texts, 1))
    got = {r["doc_id"]: r for r in near_duplicates(_docs(spark, rows)).collect()}
    prints = {i: _slow_fingerprint(t or "") for i, t in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints == {i: fingerprint((t or "").encode()) for i, t in rows}
    roots = _slow_components(sorted(set(prints.values())), 2)
    first = {}
    for i in sorted(prints):
        first.setdefault(roots[prints[i]], i)
    assert {i: r["component_id"] for i, r in got.items()} == {i: first[roots[p]] for i, p in prints.items()}
    assert sorted(i for i, r in got.items() if r["kept"]) == sorted(first.values())


def test_links_join_what_lies_within_the_distance(spark):
    rng = random.Random(3)
    for most in (2, 4):
        values = {rng.getrandbits(64) for _ in range(20)}
        for v in list(values):
            for _ in range(40):
                v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
                values.add(v)
        signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
        links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), most).collect()
        pairs = {v: v for v in values}
        for a, b in ((r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in links):
            assert (a ^ b).bit_count() <= most
            old, new = pairs[a], pairs[b]
            pairs = {k: new if x == old else x for k, x in pairs.items()}
        slow = _slow_components(sorted(values), most)
        assert len(set(pairs.values())) == len(set(slow.values()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, 1000 + i) for i in range(1, 60)] + [(7, 7), (2000, 2001), (2001, 2000)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(1000, 1060), 1000), 2000: 2000, 2001: 2000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).agg(F.count("*")).first()[0] == 0
