"""Toxicity severity from a cumulative-link ordinal regression on the words of a text.

One weight per word is shared by all grades; ordered thresholds cut the sum of a text's weights into
grades: P(grade > k) = sigmoid(sum - threshold k). The expected severity is the sum of these
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.quality_model import sample_per_class
from vitrine.llm.tables import map_texts
from vitrine.llm.words import PUNCTUATION, Words, chunks, lower_ascii

#: Training documents of each class.
SAMPLE_PER_CLASS = 4000
#: Least likelihood ratio (G-test) between a word and toxicity for a weight of its own; one in 100 words
#: without any link reaches it. Weights for all words would fit chance.
LEAST_LINK = 6.635


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _distinct_words(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, word) for the distinct words of each text; with a vocabulary, (row, index) of those in it."""
    rows, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64 if vocabulary is None else np.int64)]
    for first, data, offsets in chunks(texts):
        words = Words(lower_ascii(data), offsets, PUNCTUATION)
        row, value = words.row, words.hashes()
        if vocabulary is not None:
            at = np.searchsorted(vocabulary, value)
            known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == value if len(vocabulary) else np.zeros(len(at), np.bool_)
            row, value = row[known], at[known]
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        new = np.ones(len(row), np.bool_)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        rows.append(first + row[new])
        values.append(value[new])
    return np.concatenate(rows), np.concatenate(values)


@dataclass
class SeverityModel:
    """Sorted word hashes with their weights, and ascending thresholds between grades."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text (rows) and threshold k (columns)."""
        row, word = _distinct_words(texts, self.vocabulary)
        total = np.bincount(row, self.weights[word], minlength=len(texts))
        return _sigmoid(total[:, None] - self.thresholds[None, :])


def fit_cumulative_link(row: np.ndarray, word: np.ndarray, size: int, grade: np.ndarray, grades: int, rounds: int = 400,
                        decay: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of an ordinal regression by gradient ascent on the likelihood.

    Text ``row[i]`` has word ``word[i]`` of ``size`` words; ``grade`` is each text's grade from 0 to
    ``grades`` - 1. Thresholds stay in order because their distances are fitted as logarithms.
    """
    parameters = np.zeros(size + grades - 1)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    counts = np.maximum(np.bincount(grade, minlength=grades), 1)
    balance = (len(grade) / counts / grades)[grade]
    padded = np.full(grades + 1, np.inf)
    padded[0] = -np.inf
    for step in range(1, rounds + 1):
        gaps = np.exp(parameters[size + 1:])
        padded[1:-1] = parameters[size] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, parameters[word], minlength=len(grade))
        low, high = _sigmoid(padded[grade] - score), _sigmoid(padded[grade + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        low_slope, high_slope = balance * low * (1 - low) / chance, balance * high * (1 - high) / chance
        by_threshold = (np.bincount(grade, high_slope, minlength=grades)[:-1]
                        - np.bincount(grade, low_slope, minlength=grades)[1:])
        after = np.cumsum(by_threshold[::-1])[::-1]  # moving a threshold moves those above it
        by_word = np.bincount(word, (low_slope - high_slope)[row], minlength=size)
        gradient = np.concatenate([by_word, after[:1], after[1:] * gaps]) / len(grade)
        gradient[:size] -= decay * parameters[:size]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters + 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(parameters[size + 1:])
    return parameters[:size], parameters[size] + np.concatenate([[0], np.cumsum(gaps)])


def _links(toxic_with: np.ndarray, other_with: np.ndarray, toxic: int, other: int) -> np.ndarray:
    """The G-test statistic of each word from the toxic and the other documents that have it."""
    share = (toxic_with + other_with) / (toxic + other)
    total = np.zeros(len(share))
    for seen, expected in ((toxic_with, toxic * share), (other_with, other * share),
                           (toxic - toxic_with, toxic * (1 - share)), (other - other_with, other * (1 - share))):
        total += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return total


def train_severity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> SeverityModel:
    """Fit severity grades 0 (not toxic), 1 (toxic) and 2 (heavily toxic) from toxic / not toxic labels.

    Uses at most ``per_class`` labelled documents of each class. Every word whose link with
    toxicity is hardly chance gets a weight, however rare it is. A toxic document counts as heavy
    when it has more distinct words typical of toxic ones than the median toxic document. Rows with a
    null id, label or text teach nothing; without toxic rows or linked words every text has severity near 0.
    """
    chosen = sample_per_class(labels, id_column, F.col(label_column), per_class)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("label_id"))

    def words(texts: pa.Array) -> list[pa.Array]:
        row, word = _distinct_words(texts)
        offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(word.view(np.int64)))]

    keep = {"id": F.col("id"), "toxic": F.col("good")}
    texts = map_texts(source, keep, F.col("text"), words, "words array<long>").dropDuplicates(["id"])
    frame = texts.toPandas().sort_values("id")
    is_toxic = frame["toxic"].to_numpy(np.bool_)
    toxic, other = int(is_toxic.sum()), int((~is_toxic).sum())
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([5.0, 10.0]))
    if not toxic or not other:
        return nothing
    row = np.repeat(np.arange(len(frame)), frame["words"].str.len())
    vocabulary, word = np.unique(np.concatenate(frame["words"].to_list()).astype(np.int64).view(np.uint64), return_inverse=True)
    toxic_with, other_with = (np.bincount(word, kind[row], minlength=len(vocabulary)) for kind in (is_toxic, ~is_toxic))
    known = _links(toxic_with, other_with, toxic, other) >= LEAST_LINK
    if not known.any():
        return nothing
    row, word, vocabulary = row[known[word]], (np.cumsum(known) - 1)[word[known[word]]], vocabulary[known]
    a, b = toxic_with[known] / toxic, other_with[known] / other
    is_typical = (a - b) / np.sqrt((a + b) / 2 + 1 / toxic) > 0.3
    typical = np.bincount(row, is_typical[word], minlength=len(frame))
    grade = is_toxic.astype(np.int64) + (is_toxic & (typical > np.median(typical[is_toxic])))
    return SeverityModel(vocabulary, *fit_cumulative_link(row, word, len(vocabulary), grade, 3))


def score_severity(docs: DataFrame, model: SeverityModel, keep: dict[str, Column], text: Column) -> DataFrame:
    """The columns ``keep``, then ``severity`` (expected grade), ``grade`` (likeliest to be reached) and
    ``toxic`` (grade above 0) of ``text``. Null and empty texts have no words and score lowest."""

    def score(texts: pa.Array) -> list[pa.Array]:
        above = model.exceeds(texts)
        grade = (above >= 0.5).sum(1)
        return [pa.array(above.sum(1)), pa.array(grade), pa.array(grade > 0)]

    return map_texts(docs, keep, text, score, "severity double, grade long, toxic boolean")
