"""Ranked search against scoring every document, over small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from vitrine.llm import search as module
from vitrine.llm.search import search

SCHEMA = "doc_id long, text string, rank int, item_id string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                m = 100 - 75 + 75 * sum(c.values()) * n_docs // total
                score += weight * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs():
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeéß") for _ in range(r.randrange(1, 4))) for _ in range(300)]
    rows = [(i, " ".join(r.choice(vocabulary) for _ in range(r.randrange(120)))) for i in range(400)]
    rows += [(1000 - i, "Same, words. in MANY copies") for i in range(60)]  # ties
    rows += [(None, "many copies of a null id"), (None, None), (2000, None), (2001, ""), (2002, " .,"), (7, "an id twice"), (7, "an id twice"),
             (2003, "b c d " * 30_000)]
    return rows


@pytest.mark.parametrize("slots, block, batch", [(1024, 2000, 2000), (4, 3, 50), (64, 2000, 7)])
def test_best_documents_match_scoring_all(spark, docs, monkeypatch, slots, block, batch):
    monkeypatch.setattr(module, "SLOTS", slots)  # few slots make loose bounds
    monkeypatch.setattr(module, "BLOCK_QUERIES", block)
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", batch)
    items = [("i1", docs[3][1]), ("i2", "many many copies"), ("i3", "copies"), (None, "same"), ("i4", None), ("i5", ""), ("i6", "nowhere-found"),
             ("i7", docs[9][1] + " b b b"), ("i7", "id twice")]
    found = search(spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA).repartition(3),
                   spark.createDataFrame(items, "item_id string, text string"), k=7)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 1, "x")], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
