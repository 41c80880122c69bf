"""Fill-in-the-middle texts against a plain version. All texts are made up."""

import hashlib
import re

from shopvault.llm.infill import fill_in_middle, restored_text

TEXTS = ["", None, " ", "one", " one two\n", "\t\n", "a b c\x1cd é 😀 z ", "has <P> inside", "a <S>", "<M>", "< P> <<S <", "x " * 40_000, "y" * 200_000]


def _plain_version(doc_id, text, cut, suffix_first):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= cut:
        return doc_id, len(units), "plain", None, None, text, text
    if draws[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_texts_match_the_plain_version_and_can_be_restored(spark):
    rows = [(i * 100 + j, t) for i, t in enumerate(TEXTS) for j in range(12)] + [(None, "no id here"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in rows], "doc_id long, text string, output string, n_units int")
    for cut, suffix_first in ((50, 80), (100, 50), (0, 0)):
        made = fill_in_middle(docs, cut, suffix_first)
        got = made.withColumn("restored", restored_text(made["output"], made["form"])).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(repr(_plain_version(i, t, cut, suffix_first)) for i, t in rows)


def test_an_empty_table_gives_an_empty_result(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
