"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its log-odds come from statistics of the line and of its neighbours, and
the chain adds how strongly adjacent lines agree. Forward-backward gives each line's probability of
being good; their mean, weighted by length, is the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import map_texts
from vitrine.llm.words import Words, chunks, row_grams

#: Training documents taken of each class.
SAMPLE_PER_CLASS = 2000
#: Bytes counted per line.
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'")
WINDOW = 3
LINE_FEATURES = 8


@dataclass
class Lines:
    """Lines with a word: their text's row, words in them, and one row of features each."""

    row: np.ndarray
    words: np.ndarray
    features: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Statistics of every line that has a word: length, word length, capitals, marks, digits, repeats."""
    rows, sizes, features = [], [], []
    for first, data, offsets in chunks(texts):
        words = Words(data, offsets)
        if not len(words):
            continue
        breaks = np.flatnonzero(data == 10)
        start = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
        start = start[start < len(data)]
        from_word = np.searchsorted(words.start, start)
        n = np.diff(np.append(from_word, len(words)))
        start, from_word, n = start[n > 0], from_word[n > 0], n[n > 0]
        line = np.repeat(np.arange(len(n)), n)

        def per_word(kind: bytes, words: Words = words, data: np.ndarray = data) -> np.ndarray:
            table = np.zeros(256, np.bool_)
            table[list(kind)] = True
            sums = np.concatenate([[0], np.cumsum(table[data])])
            return sums[words.end] - sums[words.start]

        def total(values: np.ndarray, line: np.ndarray = line, n: np.ndarray = n) -> np.ndarray:
            return np.bincount(line, values, minlength=len(n))

        size = words.end - words.start
        chars = total(size)
        hashes = words.hashes()
        at, grams = row_grams(words, hashes, WINDOW)
        order = np.lexsort((grams, words.row[at]))
        same = (grams[order][1:] == grams[order][:-1]) & (words.row[at][order][1:] == words.row[at][order][:-1])
        again = np.zeros(len(words), np.bool_)
        again[at[order[1:]][same]] = True
        twice = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])])
        features.append(np.stack([
            np.ones(len(n)), np.log1p(n) / 4, np.log(chars / n) - 1.5, 4 * total(per_word(UPPER)) / chars,
            4 * np.sqrt(total(per_word(MARKS)) / chars), 2 * np.sqrt(total(per_word(DIGITS)) / chars),
            4 * total(again) / n, 4 * total(twice) / n], 1).astype(np.float32))
        rows.append(first + words.row[from_word])
        sizes.append(n)
    if not rows:
        return Lines(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, LINE_FEATURES), np.float32))
    return Lines(np.concatenate(rows), np.concatenate(sizes), np.concatenate(features))


def with_neighbours(row: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Append the features of the previous and the next line of the same text; zeros at its ends."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    same = (row[1:] == row[:-1])[:, None]
    before[1:], after[:-1] = features[:-1] * same, features[1:] * same
    return np.concatenate([features, before, after], 1)


class Chains:
    """The lines of each text in order, for forward-backward.

    What a line passes on is a 2x2 matrix on the odds it receives. Products over 1, 2, 4, ... lines
    reach all lines of a text in steps that grow with the logarithm of its length.
    """

    def __init__(self, row: np.ndarray):
        _, first, length = np.unique(row, return_index=True, return_counts=True)
        place = np.arange(len(row)) - np.repeat(first, length)
        left = np.repeat(length, length) - 1 - place
        self.directions = [(1, self._reached(place)), (-1, self._reached(left))]

    @staticmethod
    def _reached(place: np.ndarray) -> list[np.ndarray]:
        """Lines with a line before them in their text, then those with more than 1, 2, 4, ... of them."""
        steps = int(place.max(initial=0)).bit_length()
        return [np.flatnonzero(place > 0), *(np.flatnonzero(place > 1 << k) for k in range(steps))]

    def messages(self, score: np.ndarray, agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds that each line receives from the lines before it and from those after it."""
        logs = np.stack([score + agree[0], np.zeros(len(score)), score, np.full(len(score), agree[1])])
        passed = np.exp(logs - logs.max(0, initial=-np.inf))
        out = []
        for sign, (following, *reached) in self.directions:
            m = np.repeat([[1.0], [0.0], [0.0], [1.0]], len(score), 1)
            m[:, following] = passed[:, following - sign]
            for k, here in enumerate(reached):
                there = here - sign * (1 << k)
                a, b, c, d = m[:, here]
                e, f, g, h = m[:, there]
                product = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
                m[:, here] = product / product.max(0)
            out.append(np.log(m[0] + m[1]) - np.log(m[2] + m[3]))
        return out[0], out[1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass
class LineField:
    """A fitted field: weights of line and neighbour features, and how much good and bad lines agree."""

    weights: np.ndarray
    agree: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The quality of each text, 0 to 1; a text without words scores 0."""
        lines, out = line_features(texts), np.zeros(len(texts))
        if len(lines.row):
            score = with_neighbours(lines.row, lines.features) @ self.weights
            before, after = Chains(lines.row).messages(score, self.agree)
            good = _sigmoid(score + before + after)
            size = np.bincount(lines.row, lines.words, minlength=len(out))
            out = np.bincount(lines.row, lines.words * good, minlength=len(out)) / np.maximum(size, 1)
        return np.clip(out, 0, 1)


def fit_line_field(row: np.ndarray, features: np.ndarray, good: np.ndarray, rounds: int = 300,
                   decay: float = 0.002) -> LineField:
    """Maximum-likelihood fit by gradient ascent; each line carries its document's label.

    ``decay`` pulls all parameters to zero, which keeps lines from agreeing without limit.
    """
    x, chains = with_neighbours(row, features).astype(np.float64), Chains(row)
    both = np.flatnonzero(row[1:] == row[:-1])
    parameters = np.zeros(x.shape[1] + 2)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    balance = np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    for step in range(1, rounds + 1):
        weights, agree = parameters[:-2], parameters[-2:]
        score = x @ weights
        before, after = chains.messages(score, agree)
        line = balance * (good - _sigmoid(score + before + after))
        left, right = score[both] + before[both], score[both + 1] + after[both + 1]
        kinds = np.stack([left + right + agree[0], left, right, np.full(len(both), agree[1])])
        kinds = np.exp(kinds - kinds.max(0))
        kinds /= kinds.sum(0)
        pairs = [balance[both] @ (good[both] - kinds[0]), balance[both] @ (~good[both] - kinds[3])]
        gradient = np.concatenate([x.T @ line, pairs]) / len(x) - decay * parameters
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters + 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(parameters[:-2], parameters[-2:])


def sample_per_class(labels: DataFrame, id_column: str, label: Column, size: int) -> DataFrame:
    """(label_id, good): up to ``size`` ids of either class, drawn by a hash of the id."""
    known = labels.select(F.col(id_column).alias("label_id"), label.cast("boolean").alias("good")).where(
        "label_id is not null and good is not null")
    drawn = [known.where(F.col("good") == kind).orderBy(F.xxhash64("label_id"), "label_id").limit(size) for kind in (True, False)]
    return drawn[0].unionByName(drawn[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> LineField:
    """Fit the field on at most ``per_class`` labelled documents of each class.

    All their lines are used, as numbers and not as texts. Rows with a null id, label or text teach
    nothing; without any labelled row every line is as likely good as bad.
    """
    chosen = sample_per_class(labels, id_column, F.col(label_column), per_class)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("label_id"))

    def sample(texts: pa.Array) -> list[pa.Array]:
        lines = line_features(texts)
        offsets = np.searchsorted(lines.row, np.arange(len(texts) + 1)) * LINE_FEATURES
        return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(lines.features.ravel()))]

    frame = map_texts(source, {"id": F.col("id"), "good": F.col("good")}, F.col("text"), sample, "features array<float>").toPandas()
    frame = frame[frame["features"].str.len() > 0].sort_values("id").drop_duplicates("id")
    if frame.empty:
        return LineField(np.zeros(3 * LINE_FEATURES), np.zeros(2))
    features = [np.reshape(f, (-1, LINE_FEATURES)) for f in frame["features"]]
    row = np.repeat(np.arange(len(frame)), [len(f) for f in features])
    return fit_line_field(row, np.concatenate(features), frame["good"].to_numpy(np.bool_)[row])


def score_quality(docs: DataFrame, model: LineField, keep: dict[str, Column], text: Column,
                  name: str = "score") -> DataFrame:
    """The columns ``keep`` (by new name) and the column ``name``, the quality of ``text`` from 0 to 1, per row."""
    return map_texts(docs, keep, text, lambda texts: [pa.array(model.scores(texts))], f"`{name}` double")
