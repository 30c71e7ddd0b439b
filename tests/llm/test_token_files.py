"""Token id files against the tokenizer on whole texts, over small rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import token_files
from vitrine.llm.tables import new_folder
from vitrine.llm.token_files import WordEncoder, read_token_ids, token_positions, write_token_ids

SCHEMA = "doc_id long, text string, part string, start string, ids int"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    r = random.Random(2)
    odd = "aAbZ09 \t\n.,'!-_<|>éßİΣσς́ͅ  \u0085\x1c\x00漢字👍🏽‍½²ǅﬁ"
    rows = ["".join(r.choice(odd) for _ in range(r.randrange(60))) for _ in range(1500)]
    return [*rows, None, "", "   ", "it's <|endoftext|> here<|startoftext|>now", "é ́e", "long text of words. " * 20_000, "same", "same"]


def test_words_encode_like_whole_texts(tokenizer_file, texts, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 500)  # forget now and then
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder = WordEncoder(definition)
    whole = [e.ids for e in Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = [i for start in range(0, len(texts), 100) for i in encoder.encode(token_files.pa.array(texts[start:start + 100], "string"), 1).to_pylist()]
    assert found == [[*ids, 1] for ids in whole]


def test_files_hold_every_document_in_order(spark, tokenizer_file, texts):
    rows = [(i * 7 % 5000, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, None), (3, "an id again")]
    path = new_folder(spark, "token-ids")
    write_token_ids(spark.createDataFrame([(*r, "x", "y", 0) for r in rows], SCHEMA).repartition(7), path, tokenizer_file, 1)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = sorted(((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows), key=lambda x: (x[0] is not None, x[0] or 0))
    found = token_positions(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == [i for i, _ in expected]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    checks = sorted((str(i), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in expected)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == checks


def test_a_document_is_found_by_its_id_alone(spark, tokenizer_file):
    path = new_folder(spark, "token-ids")
    write_token_ids(spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text")), path, tokenizer_file, 1)
    one = read_token_ids(spark, path).where("doc_id = 4711")
    assert one.count() == 1 and len(one.first().ids) == 6
    assert "EqualTo(doc_id,4711)" in one._jdf.queryExecution().toString()


def test_no_documents(spark, tokenizer_file):
    path = new_folder(spark, "token-ids")
    write_token_ids(spark.createDataFrame([], SCHEMA), path, tokenizer_file, 1)
    assert token_positions(spark, path).collect() == []
