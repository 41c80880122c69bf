"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. From its parsed form follows which trigrams every
match must contain. Documents are indexed in slices: for every trigram that some rule asks
for, a slice has a posting list of the documents that contain it. Intersecting the lists
leaves the few documents on which a rule has to run; a rule without mandatory trigrams
runs on all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvault.llm.common import read_table, slices, whole_text

MAX_STRINGS = 64
MAX_CLASS = 4


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments to names of credentials, cloud access keys, and long hexadecimal numbers.
GENERAL_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that single providers publish for their keys.
PROVIDER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = GENERAL_RULES + PROVIDER_RULES

#: Every clause must hold; a clause holds if all trigrams of one of its alternatives occur.
Query = list[list[frozenset[bytes]]]


def _exact(items: Iterable) -> set[str] | None:
    """All strings that the parsed items match, or None if there are too many."""
    found = {""}
    for op, value in items:
        if op is sre.LITERAL:
            more = {chr(value)}
        elif op is sre.IN and len(value) <= MAX_CLASS and all(o is sre.LITERAL for o, _ in value):
            more = {chr(v) for _, v in value}
        elif op is sre.SUBPATTERN:
            more = _exact(value[3])
        elif op is sre.BRANCH:
            each = [_exact(x) for x in value[1]]
            more = None if None in each else set().union(*each)
        elif op is sre.MAX_REPEAT and value[1] == 1:
            more = _exact(value[2])
            more = more if more is None or value[0] else more | {""}
        else:
            return None
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def _clause(strings: set[str]) -> list[frozenset[bytes]] | None:
    """What a text must contain if it contains one of the strings; None if that is nothing."""
    each = {frozenset(low[i : i + 3] for i in range(len(low) - 2)) for low in (s.encode().lower() for s in strings)}
    return None if frozenset() in each else sorted((x for x in each if not any(y < x for y in each)), key=sorted)


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every text with a match of ``pattern`` contains. Empty: no demand."""
    query: Query = []

    def walk(items: Iterable) -> None:
        run = {""}

        def close() -> None:
            nonlocal run
            if clause := _clause(run):
                query.append(clause)
            run = {""}

        for item in items:
            more = _exact([item])
            if more is not None and len(run) * len(more) <= MAX_STRINGS:
                run = {a + b for a, b in product(run, more)}
                continue
            close()
            op, value = item
            if more is not None:
                run = more
            elif op is sre.SUBPATTERN:
                walk(value[3])
            elif op is sre.MAX_REPEAT and value[0]:
                walk(value[2])
        close()

    walk(_parser.parse(pattern))
    return query


def _find(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    compiled = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
    wanted = sorted({t for _, _, query in compiled for clause in query for option in clause for t in option})
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in slices(batches):
        texts = batch["text"].to_pylist()
        low = [t.lower() for t in texts]
        postings = {t: np.fromiter((t in x for x in low), bool, len(low)) for t in wanted}
        spans: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(compiled):
            rows = np.ones(len(texts), bool)
            for clause in query:
                rows &= np.logical_or.reduce([np.logical_and.reduce([postings[t] for t in option]) for option in clause])
            for row in np.flatnonzero(rows):
                for m in pattern.finditer(texts[row].decode()):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        spans[row].append((m.start(), order, rule.kind, m.end()))
        found = [[{"kind": k, "start": s, "end": e} for s, _, k, e in sorted(x)] for x in spans]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for each input row: the matches of all rules in its whole text.

    A span has ``kind``, ``start`` and ``end`` (exclusive), in characters; spans are sorted by
    start, then by the order of the rules, and spans of one kind never overlap. A null text
    counts as empty and has no spans. Repeated rows are each reported; other columns are ignored.
    """
    texts = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(lambda batches: _find(batches, rules), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and all spans of secrets for every document."""
    found, spans = find_secrets(read_table(spark, folder, "documents")), F.col("spans")
    kinds = [r.kind for r in GENERAL_RULES]
    counts = [F.size(_of_kind(spans, k)).cast("long").alias(f"n_{k}") for k in kinds]
    general = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(_written(general), 256).alias("base_sha256"), _written(spans).alias("spans"))
