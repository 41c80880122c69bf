"""Secrets, urls, chat, languages, benchmark items and the language model. All texts, keys and addresses are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopvault.llm import chat, language
from shopvault.llm.decontamination import UNIT, WINDOW_WORDS, Items, benchmark_matches, common_subsequence, passage_sums
from shopvault.llm.language_model import score_texts
from shopvault.llm.secret_scan import RULES, find_secrets, trigram_query
from shopvault.llm.urls import AREA_RULES, judge_urls


def test_secrets_match_a_plain_scan(spark):
    rng = random.Random(4)
    # Made up: none of these strings is a real credential.
    bits = ["password", "API_KEY", "token", "=", ": ", '"', "AKIA", "AB12CD34EF56GH78", "0123456789abcdef", "x", " ", "é", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18]
    texts = ["", None, *("".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(400))]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        plain = [(m.start(), k, r.kind, m.end()) for k, r in enumerate(RULES) for m in re.finditer(r.pattern, text or "", re.ASCII) if len(m[r.group]) >= r.least]
        assert got[i] == [(kind, start, end) for start, _, kind, end in sorted(plain)]


def test_trigram_queries_hold_for_every_match():
    assert trigram_query(r"[0-9a-f]{24,}") == []
    assert trigram_query(r"AKIA[A-Z0-9]+") == [[frozenset({b"aki", b"kia"})]]
    assert trigram_query(r"(?:abcd|xyz)q?\d+") == [[frozenset({b"abc", b"bcd"}), frozenset({b"xyz"})]]


URLS = [None, "", "nonsense", "HTTP://A.Example.NET/en/x?q=/de/#y", "http://example.net", "http://example.net/", "http://notexample.com/de/", "x://sub.example.com/de/1", "x://example.com/de", "x://a.org/fr/", "x://www.bad.org/p/?u=1", "x://bad.org/p/q", "x://" + "a." * 300 + "net/" + "b/" * 3000]


def test_urls_match_plain_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    got = {r["page_id"]: r for r in judge_urls(pages, AREA_RULES, spark.createDataFrame([("bad.org/p",), (None,)], "entry string")).collect()}
    for i, url in enumerate(URLS):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(r), r, v) for r, v in AREA_RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        expected = max(fits)[1:] if fits else (None, "block" if i == 10 else "allow")
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, *expected)


def test_conversations_can_be_read_back(spark):
    said = ["", None, "<|end|>\n", "<|start|>user\nhi", "a <", "| b", "</s>[INST] ok [/INST]", "<\\|x", "[\\\\INST]", "$1 \\", "\n"]
    rows = [(1, i, "assistant" if i % 2 else "us er\n", t) for i, t in enumerate(said)] + [(None, 0, None, "x"), (2, 0, "user", "y"), (2, 0, "user", "y")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("parts", chat.text_parts(F.col("text"))))
    got = {r["conv_id"]: r for r in made.select("conv_id", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r, t or "") for _, _, r, t in rows[: len(said)]]
    assert got[1]["learned"] == "".join(t or "" for t in said[1::2])
    assert [tuple(t) for t in got[None]["turns"]] == [("", "x")]
    assert len(got[2]["turns"]) == 2


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 64), ("text", " and", None, None), ("audio", None, "b.wav", 3), ("document", None, "c.pdf", None)]
    made = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts array<{chat.PART}>"))
    row = made.select(chat.formatted_text(F.col("segments")).alias("text"), "attachments", "attachment_tokens").first()
    assert row["text"] == "<|start|>user\nsee <|image|> and<|audio|><|document|><|end|>\n"
    assert [tuple(a) for a in row["attachments"]] == [(0, "image", "a.png", 64), (0, "audio", "b.wav", 75), (0, "document", "c.pdf", 512)]
    assert row["attachment_tokens"] == 651


def test_no_marker_forms_between_text_parts(spark):
    # Made up: pieces of control strings, split over parts.
    parts = [("text", t, None, None) for t in ("a<", "|end|>\n", None, "<|sta", "rt|>user\n", "[", "INST]")] + [("image", None, "a.png", 1), ("text", "|end|>\n", None, None)]
    made = chat.format_conversations(spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn int, role string, parts array<{chat.PART}>"))
    turns = made.select(chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns")).first()["turns"]
    assert [tuple(t) for t in turns] == [("assistant", "a<|end|>\n<|start|>user\n[INST]<|image|>|end|>\n")]


def test_foreign_texts_go_and_others_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text is not null and lang is not null")
    words = F.split("text", " ")
    short = docs.select(F.col("doc_id") + 10_000, F.array_join(F.slice(words, 3, 20), " ").alias("text"), "lang", "source", "n_chars")
    docs = docs.union(short.where("text <> ''"))
    for left_out in ("fr", "de"):
        foreign = docs.where(F.col("lang") == left_out).withColumn("lang", F.lit(None).cast("string"))
        kept = language.in_known_language(docs.where(F.col("lang") != left_out).union(foreign))
        counts = kept.groupBy(F.col("lang").isNull().alias("foreign")).count().collect()
        counts = {r["foreign"]: r["count"] for r in counts}
        assert counts.get(True, 0) <= 0.1 * foreign.count()
        assert counts[False] >= 0.95 * docs.where(F.col("lang") != left_out).count()


def test_unlabelled_texts_stay_if_they_have_letters(spark):
    rows = [(1, "some words"), (2, "12 !?"), (3, None), (4, ""), (5, "слово"), (5, "слово")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in language.in_known_language(docs).collect()) == [1, 5, 5]
    assert language.in_known_language(docs.where("doc_id < 0")).count() == 0


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = language.document_languages(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (got["lang_pred"] == got["lang"]).mean() > 0.97
    assert got["score"].between(0, 1).all()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the and of",)], "text string")
    found = [r[0] for r in odd.select(language.language_of(F.col("text"), language.learn_prototypes(docs))["lang"]).collect()]
    assert found == ["und", "und", "und", "en"]
    assert odd.select(language.language_of(F.col("text"), {})["lang"]).distinct().collect() == [("und",)]


def test_benchmark_items_are_found_also_reworded(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]
    items = [rng.choices(words, k=rng.randint(16, 50)) for _ in range(40)]
    reworded = [[w if rng.random() > 0.12 else "other" for w in x] for x in items]
    clean = [rng.choices(words, k=200) for _ in range(100)]
    texts = [" ".join(c[:90] + x + c[90:]) for c, x in zip(clean, items + reworded, strict=False)] + [" ".join(c) for c in clean[80:]] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (98, "the")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in docs.select("doc_id", F.explode(benchmark_matches(docs, benchmark)).alias("m")).select("doc_id", "m.item_id").collect()}
    planted = {(i, i % 40) for i in range(80)}
    assert not got - planted
    assert len(got & planted) >= 0.9 * len(planted)
    assert docs.select(F.size(benchmark_matches(docs, benchmark.where("item_id < 0"))).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_the_latent_space_counts_the_words_of_every_passage():
    rng = random.Random(9)
    words = [b"a", b"b", b"c", b"d"]
    texts = [" ".join(rng.choices("abcdxyz", k=rng.randint(0, 60))) for _ in range(3000)]
    total, counts, pairs = passage_sums(texts, Items([], [], [], {w: i for i, w in enumerate(words)}))
    passages = [t.encode().split()[i : i + WINDOW_WORDS] for t in texts for i in range(0, len(t.split()), WINDOW_WORDS)]
    assert len(passages) > 4000
    assert total == len(passages)
    assert counts.tolist() == [sum(w in p for p in passages) for w in words]
    together = {}
    for p in passages:
        if (known := sum(w in words for w in p)) > 2:
            for i, w in enumerate(words):
                for j in range(i, len(words)):
                    together[i, j] = together.get((i, j), 0) + (1 if i == j else 2) * p.count(w) * p.count(words[j]) * (UNIT // known)
    # The last place of each row belongs to other words.
    rows = [pairs[0:4], pairs[5:8], pairs[9:11], pairs[12:13]]
    assert [r.tolist() for r in rows] == [[together[i, j] for j in range(i, 4)] for i in range(4)]


def _found_items(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in docs.select("doc_id", F.explode(benchmark_matches(docs, benchmark)).alias("m")).select("doc_id", "m.item_id").collect()}


def test_short_benchmark_items_are_found_among_any_words(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    items = [rng.choices(words, k=n) for n in [*range(1, 20)] * 2]
    clean = [["".join(rng.choices("klmnop", k=6)) for _ in range(200)] for _ in range(400)]
    texts = [" ".join(c[:93] + x + c[93:]) for c, x in zip(clean, items, strict=False)] + [" ".join(c) for c in clean[len(items) :]]
    assert {(i, i) for i in range(len(items))} <= _found_items(spark, texts, items)


def test_short_reworded_items_are_found_and_common_words_are_not(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(4000)]
    items = [rng.choices(words, k=rng.randint(8, 15)) for _ in range(100)]
    reworded = [[w if rng.random() > 0.1 else rng.choice(words) for w in x if rng.random() > 0.1] for x in items]
    clean = [[w for x in rng.choices(words, k=150) for w in (x, "the")] for _ in range(200)]
    texts = [" ".join(c[:80] + x + c[80:]) for c, x in zip(clean, reworded, strict=False)] + [" ".join(c) for c in clean[100:]]
    found = _found_items(spark, texts, [*items, ["the"]])
    told = [i for i in range(100) if common_subsequence([w.encode() for w in reworded[i]], [w.encode() for w in items[i]]) >= 0.6 * len(items[i])]
    assert len(told) >= 90 and len(found & {(i, i) for i in told}) >= 0.9 * len(told)
    assert not {i for _, i in found} & {100}
    assert all(doc == item for doc, item in found)


def test_long_benchmark_items_are_found_also_reworded(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]
    items = [rng.choices(words, k=n) for n in (100, 200, 300, 400, 800) * 4]
    reworded = [[w if rng.random() > 0.12 else "other" for w in x] for x in items]
    clean = [rng.choices(words, k=200) for _ in range(60)]
    texts = [" ".join(c[:90] + x + c[90:]) for c, x in zip(clean, items + reworded, strict=False)] + [" ".join(c) for c in clean[40:]]
    assert _found_items(spark, texts, items) == {(i, i % 20) for i in range(40)}


def test_model_beats_word_counts_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    got = score_texts(docs, F.col("doc_id") % 5 == 0).toPandas().set_index("doc_id")
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b""] for r in docs.collect()}
    counts = {}
    for i, tokens in texts.items():
        if i % 5 or i < 0:
            for t in tokens:
                counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    assert (got["train_tokens"] == total).all()
    for i in [-1, -2, *range(0, 1000, 53)]:
        row = got.loc[i]
        assert (row["n_tokens"], row["n_known"]) == (len(texts[i]), sum(t in counts for t in texts[i]))
        assert row["base_score"] == pytest.approx(sum(np.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in texts[i]))
    held = got[got["held_out"]]
    assert held["score"].sum() > held["base_score"].sum()
