"""Phrases against a plain count of every phrase, over small texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from vitrine.llm import collocations as module
from vitrine.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, score double, phrase string, state long"


def brute_force(rows, longest, least, percent, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * f[p] >= percent * f[p[i:j]]}
        found = []
        for p in set(frequent) - inside:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    common = ["the", "of", "Ab", "é", "zz", "x-y", "ß"]
    rows = []
    for i in range(150):
        text = "".join(r.choice(common) + r.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "\x1c", "\xa0"])
                       for _ in range(r.randrange(80)))
        rows.append((text, r.choice(["en", "de", None, "und", ""])))
    rows += [("New York City hall is old", "en")] * 9 + [(None, "en"), ("", None), (" \t. ,", "en"), ("one", "en"), ("the of Ab é zz " * 5000, "fr")]
    return rows


@pytest.mark.parametrize("shard, longest, least, percent, top", [(2_000_000, 5, 8, 100, 2000), (500, 5, 5, 60, 12), (3000, 2, 3, 100, 50)])
def test_phrases_match_counting_all(spark, rows, monkeypatch, shard, longest, least, percent, top):
    monkeypatch.setattr(module, "SHARD_WORDS", shard)
    docs = spark.createDataFrame([(i, t, lang, 0.5, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = collocations(docs, longest=longest, least=least, covered_percent=percent, top=top)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, longest, least, percent, top)


def test_scores_are_exact_beyond_64_bits(spark):
    huge = 10**13
    row = spark.createDataFrame([(huge, 3 * huge, huge + 1, huge + 7)], "a long, n long, l long, r long")
    assert row.select(module._score()).first()[0] == 1000 * huge * 3 * huge // ((huge + 1) * (huge + 7))


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, "too rare", "en", 0.0, "", 0)], SCHEMA)).collect() == []
