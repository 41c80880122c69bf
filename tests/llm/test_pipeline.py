"""The corpus pipeline on made-up documents, stage by stage."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_removes_what_it_is_for(spark, data_dir):
    sample = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang = 'en' and n_chars between 600 and 5000").orderBy("doc_id").limit(60).collect()
    item = next(r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").collect() if r["text"] and len(r["text"].split()) > 20)
    rng = random.Random(2)
    foreign = " ".join("".join(rng.choices("бвгджзклмнпрстаеиоу", k=rng.randint(2, 8))) for _ in range(80))
    texts = {r["doc_id"]: r["text"] for r in sample}
    first = min(texts)
    rows = [(i, t, "en") for i, t in texts.items()]
    rows += [(10_001, texts[first].replace(" ", "  "), "en"), (10_002, item, "en"), (10_003, foreign, None), (10_004, None, "en"), (10_005, "", None), (10_006, "7 8 9", "en"), (10_007, "word " * 50_000, "en")]
    docs = spark.createDataFrame([(i, t, lang, "own", 0) for i, t, lang in rows], SCHEMA)
    folder, kept = f"{data_dir}/sf0.01", {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.settle(stage(spark, docs, folder), "stage")
        assert name == "token ids" or docs.columns == before.columns
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert not kept["language"] & {10_003, 10_004, 10_005, 10_006}
    assert len(kept["language"] & set(texts)) >= 0.95 * len(texts)
    assert 10_001 in kept["exact copies"] and first not in kept["exact copies"]
    assert kept["near copies"] <= kept["exact copies"]
    assert 10_002 in kept["near copies"] and 10_002 not in kept["benchmark items"]
    assert kept["token ids"] == kept["benchmark items"]


def test_stages_accept_an_empty_table(spark, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.01")
        assert docs.count() == 0
        docs = spark.createDataFrame([], SCHEMA)
