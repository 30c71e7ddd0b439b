"""Pipeline stages on small tables made up for the tests; all credentials are invented."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from vitrine.llm.mixing import BLOCK_WORDS


@pytest.mark.parametrize("counted", [True, False])
def test_live_credentials_are_masked_and_examples_stay(spark, counted):
    rows = [(i, f"set password: examplepassword1 here {i}", f"owner{i}") for i in range(30)]
    rows += [(100, "my token = onlyownedhere98765 ok", "owner1"), (101, None, "owner1"), (102, "", None), (None, "no id", "x"), (103, "twice", "x"), (103, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "cast(length(text) as long) as n_chars", "'x' as live") if counted else docs
    kept = corpus_pipeline.mask_secrets(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r.text for r in found}
    assert texts[100] == "my [secret] ok"
    assert {i: t for i, t in texts.items() if i != 100} == {i: t for i, t, _ in rows if i != 100}
    if counted:
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


SCHEMA = "doc_id long, text string, lang string, source string, id string"


def sentence(seed, n=40):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_low_quality_documents_go(spark, tmp_path):
    good = [(i, "\n".join(sentence(50 * i + k, 12) for k in range(4)), "en", "web", "x") for i in range(80)]
    bad = [(1000 + i, t.replace(" ", " ### "), *rest) for i, t, *rest in good]
    docs = spark.createDataFrame([*good, *bad, (2000, None, "en", "web", "x"), (2001, "", None, None, None), good[0]], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in good + bad], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, *(i for i, *_ in good)]


def test_one_document_of_each_group_stays(spark):
    text = sentence(1, 200)
    rows = [(7, text), (3, text), (5, text + " more"), (9, sentence(2)), (9, sentence(2)), (11, sentence(3)), (12, None), (13, ""), (14, None), (None, sentence(4)),
            (None, text + " end")]
    docs = spark.createDataFrame([(*r, "en", "web", "x") for r in rows], SCHEMA)
    kept = corpus_pipeline.keep_distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    alone = [(9, sentence(2)), (11, sentence(3)), (12, ""), (13, ""), (14, ""), (0, sentence(4))]
    group = [row for row in found if row not in alone]
    assert sorted(found) == sorted(alone + group) and len(group) == 1 and group[0][1].startswith(text)
    assert corpus_pipeline.keep_distinct_documents(spark, docs.limit(0), "").count() == 0


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    item = sentence(1, 20)
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{sentence(2)} {item.upper()}"), (2, sentence(3)), (3, f"{sentence(4, 500)} {item}"), (4, None), (5, ""), (6, sentence(3)), (6, item)]
    docs = spark.createDataFrame([(*r, "en", "web", "x") for r in rows], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6]  # of document 3 the passage is under a twentieth


def test_each_slot_of_the_mix_is_a_block_of_one_source(spark):
    docs = spark.createDataFrame([(i, sentence(i, 400), "en", "ab"[i % 2], "x") for i in range(40)] + [(50, None, None, None, None)], SCHEMA)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    rows = mixed.collect()
    assert mixed.columns == [*docs.columns, "pieces"]
    assert all([p.slot for p in r.pieces] == sorted(p.slot for p in r.pieces) for r in rows)
    words, sources = Counter(), {}
    for r in rows:
        for p in r.pieces:
            assert 0 <= p.first_word and p.first_word + p.n_words <= 400
            words[p.slot] += p.n_words
            assert sources.setdefault(p.slot, r.source) == r.source
    assert max(words.values()) == BLOCK_WORDS and sum(n < BLOCK_WORDS for n in words.values()) <= 2  # each source may end in a part of one
    assert sum(words.values()) == pytest.approx(1.5 * 16_000, abs=2)
