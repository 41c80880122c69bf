"""Token ids against the tokenizers library, and record files read back. All texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopvault.llm.bpe import BYTE_LEVEL_FILE, decode, encode
from shopvault.llm.token_records import frame, read_frames, read_token_records, write_token_records
from shopvault.llm.wordpieces import WordEncoder, encoder_for, tokenizer_definition
from shopvault.session import new_work_dir

LETTERS = [*"aB 'sΣßİéÉ\n\t\u3000  12٣½$.!<|>日\x00\x0b\x85\u200b\x1c", "<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "'LL", "ΑΣ ", "\U0001f600", "e\u0301", " the", " the"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = ["", None, "the " * 3000, *("".join(rng.choices(LETTERS, k=rng.randint(0, 40))) for _ in range(1500))]
    return [*enumerate(texts), (5, "again"), (5, "again"), (None, "no id")]


def _tokenizer(name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    return path, Tokenizer.from_file(path)


def test_encoding_equals_the_library_and_decodes(spark, rows):
    path, library = _tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int")
    got = sorted((str(r["doc_id"]), r["ids"], r["text"]) for r in decode(encode(docs, path), path).collect())
    ids = [(str(i), library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert got == sorted((i, x, library.decode(x, skip_special_tokens=False)) for i, x in ids)
    assert encode(docs.where("doc_id = -1"), path).count() == 0


def test_records_hold_all_documents_in_order(spark, rows):
    path, library = _tokenizer("word_bpe_49k.json")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = new_work_dir(spark, "records_test")
    write_token_records(docs, path, folder)
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_records(spark, folder).orderBy("file", "offset").collect()]
    known = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    assert [i for i, _ in got] == [i for i, _ in known]
    expected = [(str(i), [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in known]
    assert sorted((str(i), x) for i, x in got) == sorted(expected)
    assert spark.read.parquet(f"{folder}/index").agg(F.sum("n_tokens")).first()[0] == sum(len(x) for _, x in expected)


def test_damaged_records_are_noticed():
    data = frame(7, np.array([1, 2, 70000]), 4) + b"\n" + frame(None, np.array([], int), 2) + b"\n"
    assert [(i, x.tolist()) for _, i, x in read_frames(data)] == [(7, [1, 2, 70000]), (None, [])]
    for at in (0, 5, 12, 20, 30):
        with pytest.raises(ValueError, match="damaged"):
            list(read_frames(data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :]))


def test_encoding_leaves_no_words_in_python_processes(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/{BYTE_LEVEL_FILE}"
    docs = spark.range(64).selectExpr("id doc_id", "concat('only', id, ' here', id * 7) text").repartition(8)
    assert len([r for r in encode(docs, path).collect() if r.ids]) == 64

    def remembered(batches):
        encoder = encoder_for(tokenizer_definition(path))
        yield from (pa.RecordBatch.from_arrays([pa.array([len(encoder._new) + len(encoder._old) + len(encoder._merged)])], ["n"]) for _ in batches)

    assert {r.n for r in docs.select("doc_id").mapInArrow(remembered, "n long").collect()} == {0}


def test_few_words_are_remembered_beside_a_table():
    path, library = _tokenizer(BYTE_LEVEL_FILE)
    encoder = WordEncoder(tokenizer_definition(path))
    table, most = {" the": encoder.encode_word(" the")}, 0
    for start in range(0, 240_000, 4000):
        text = "".join(f" the {''.join(chr(97 + int(c)) for c in str(i))}," for i in range(start, start + 4000))
        assert encoder.encode(text, table).tolist() == library.encode(text, add_special_tokens=False).ids
        most = max(most, len(encoder._new) + len(encoder._old), len(encoder._merged))
    assert most < 120_000


@pytest.mark.parametrize("name", [BYTE_LEVEL_FILE, "word_bpe_49k.json"])
def test_letters_are_encoded_without_splitting_them(name):
    path, library = _tokenizer(name)
    encoder = WordEncoder(tokenizer_definition(path))
    encoder._parts = regex.compile("no such word")
    text = "Words of letters, Größe... \u00c9tat?! and signs after'' them"
    assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
