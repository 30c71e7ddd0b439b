"""Ranked lexical search of a set of queries over all documents, by hashed max-sketches.

A document's impact for a term is what the term would add to its score. Impacts fold into a short
array of slots, each keeping the largest impact of the terms hashed to it. A query's slots, looked up
for a whole block of documents at once, sum to an upper bound of every score. Documents are then scored
exactly in descending order of their bounds, until no bound reaches the lowest score still wanted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import map_texts, saved
from vitrine.llm.words import PUNCTUATION, Words, chunks, lower_ascii

#: Slots of a document's sketch.
SLOTS = 1024
#: Queries, and their words, that one pass over the documents answers.
BLOCK_QUERIES, BLOCK_TERMS = 2000, 1_000_000
#: Documents that a task sketches together.
BLOCK_DOCUMENTS = 2000
#: Impacts are in billionths of a term's weight.
SCALE = 1_000_000_000


@dataclass
class Queries:
    """A block of queries: their ids, the distinct terms of all (hashes, ascending), and each query's terms with repeats."""

    ids: pa.Array
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray


def _words(text: str | None) -> np.ndarray:
    """Hashes of all words of a text."""
    found = [Words(lower_ascii(data), offsets, PUNCTUATION).hashes() for _, data, offsets in chunks(pa.array([text], pa.string()))]
    return np.concatenate([*found, np.zeros(0, np.uint64)])


def _query_blocks(items: DataFrame, id_type: pa.DataType) -> Iterator[Queries]:
    """All queries in blocks of bounded size; one block at least."""
    ids: list = []
    words: list[np.ndarray] = []

    def block() -> Queries:
        every = np.concatenate([*words, np.zeros(0, np.uint64)])
        terms, term = np.unique(every, return_inverse=True)
        query = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pair, times = np.unique(query * max(1, len(terms)) + term, return_counts=True)
        return Queries(pa.array(ids, id_type), terms, pair // max(1, len(terms)), pair % max(1, len(terms)), times)

    size = 0
    for item, text in items.toLocalIterator():
        found = _words(text)
        if ids and (len(ids) >= BLOCK_QUERIES or size + len(found) > BLOCK_TERMS):
            yield block()
            ids, words, size = [], [], 0
        ids.append(item)
        words.append(found)
        size += len(found)
    yield block()


def _term_counts(terms: np.ndarray, texts: pa.Array) -> list[pa.Array]:
    """Per text: its number of words, and which of ``terms`` (ascending hashes) it has how often."""
    n_words, per_row, which, times = [], [], [], []
    for _, data, offsets in chunks(texts):
        words = Words(lower_ascii(data), offsets, PUNCTUATION)
        n_words.append(np.diff(words.first))
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
        known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), np.bool_)
        pair, count = np.unique(words.row[known] * max(1, len(terms)) + at[known], return_counts=True)
        row = pair // max(1, len(terms))
        per_row.append(np.bincount(row, minlength=len(offsets) - 1))
        which.append(pair % max(1, len(terms)))
        times.append(count)
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(per_row))]).astype(np.int32))
    lists = (pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32))) for x in (which, times))
    return [pa.array(np.concatenate(n_words)), *lists]


class TopDocuments:
    """The best documents so far for each query of a block."""

    def __init__(self, queries: Queries, weight: np.ndarray, n_documents: int, n_terms: int, k: int):
        self.queries, self.weight, self.k = queries, weight, k
        self.n_documents, self.n_terms = n_documents, max(1, n_terms)
        self.slot = (queries.terms & np.uint64(SLOTS - 1)).astype(np.int64)
        self.lookup = np.zeros((SLOTS, len(queries.ids)))
        np.add.at(self.lookup, (self.slot[queries.term], queries.query), queries.times)
        self.first = np.searchsorted(queries.query, np.arange(len(queries.ids) + 1))
        self.best: list[list[tuple]] = [[] for _ in queries.ids]
        self.least = np.ones(len(queries.ids))

    def impacts(self, n: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each term adds to the score of its document of ``n`` words."""
        length = 100 - 75 + (75 * n * self.n_documents) // self.n_terms
        return self.weight[term] * ((SCALE * times) // (1000 * times + 8 * length))

    def add(self, ids: pa.Array, n: np.ndarray, first: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        """Take in documents; the terms of the i-th are ``term[first[i]:first[i + 1]]``."""
        size = np.diff(first)
        row = np.repeat(np.arange(len(n)), size)
        impact = self.impacts(n[row], term, times)
        sketch = np.zeros((len(n), SLOTS))
        rising = np.argsort(impact, kind="stable")  # of several impacts in one slot, the last and largest stays
        sketch[row[rising], self.slot[term[rising]]] = impact[rising]
        bounds = sketch @ self.lookup
        place = pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="first").to_numpy()
        asked = np.zeros(len(self.queries.terms), np.int64)
        for q in np.flatnonzero((bounds >= self.least).any(axis=0)).tolist():
            own = slice(self.first[q], self.first[q + 1])
            asked[self.queries.term[own]] = self.queries.times[own]
            hopeful = np.flatnonzero(bounds[:, q] >= self.least[q])
            hopeful = hopeful[np.argsort(-bounds[hopeful, q], kind="stable")]
            step = 4 * self.k
            while len(hopeful) and bounds[hopeful[0], q] >= self.least[q]:
                chosen, hopeful = hopeful[:step], hopeful[step:]
                step *= 2
                counts = size[chosen]
                at = np.repeat(first[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                score = np.zeros(len(chosen), np.int64)
                np.add.at(score, np.repeat(np.arange(len(chosen)), counts), impact[at] * asked[term[at]])
                self._keep(q, ids, chosen, score, place[chosen])
            asked[self.queries.term[own]] = 0

    def _keep(self, q: int, ids: pa.Array, chosen: np.ndarray, score: np.ndarray, place: np.ndarray) -> None:
        order = np.lexsort((place, -score))[:self.k]
        order = order[score[order] >= self.least[q]]
        new = [(-int(score[i]), (d := ids[int(chosen[i])].as_py()) is not None, d) for i in order]
        if new:
            self.best[q] = sorted(self.best[q] + new, key=lambda x: x if x[1] else x[:2])[:self.k]
            if len(self.best[q]) == self.k:
                self.least[q] = -self.best[q][-1][0]


def _search_block(docs: DataFrame, queries: Queries, number: int, item_type: T.DataType, k: int) -> DataFrame:
    """(query, item_id, doc_id, score) of the best documents that each task finds for each query."""
    found = saved(map_texts(docs, {"doc_id": F.col("doc_id")}, F.col("text"), lambda texts: _term_counts(queries.terms, texts),
                            "n long, terms array<int>, times array<int>"), "terms")
    n_documents, n_terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = TopDocuments(queries, weight, n_documents, n_terms, k)
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_DOCUMENTS):
                batch = whole.slice(start, BLOCK_DOCUMENTS)
                terms, times = batch.column(2), batch.column(3)
                first = np.concatenate([[0], np.cumsum(pc.list_value_length(terms).to_numpy())]).astype(np.int64)
                best.add(batch.column(0), batch.column(1).to_numpy(), first, terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64))
        rows = [(q, d, -s) for q, own in enumerate(best.best) for s, _, d in own]
        yield pa.RecordBatch.from_arrays([
            pa.array([number + q for q, *_ in rows], pa.int64()), queries.ids.take(pa.array([q for q, *_ in rows], pa.int64())),
            pa.array([d for _, d, _ in rows], schema_id), pa.array([s for *_, s in rows], pa.int64())], ["query", "item_id", "doc_id", "score"])

    schema_id = _arrow_type(docs, "doc_id")
    return found.mapInArrow(search, T.StructType([
        T.StructField("query", T.LongType()), T.StructField("item_id", item_type), docs.schema["doc_id"], T.StructField("score", T.LongType())]))


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of ``docs`` for each row of ``items``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. A term that ``df`` of N
    documents hold weighs w = floor(1000 ln((2N + 2) / (2 df + 1))); standing ``tf`` times in a document it
    adds w * (10^9 tf div (1000 tf + 8 m)), where m = 25 + 75 n N div L grows with the document's n of all L
    terms. A query's repeated terms count again. Scores are exact; equal ones rank by ascending id, null
    first. Only documents with a score above 0 are returned, so null and empty texts never are, and an item
    without words gives no rows. Repeated rows of either table count as rows of their own.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    found, number = [], 0
    for queries in _query_blocks(items, _arrow_type(items, "item_id")):
        found.append(_search_block(docs, queries, number, items.schema["item_id"].dataType, k))
        number += len(queries.ids)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
