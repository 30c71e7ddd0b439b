"""Rule-based document quality: fixed limits, then robust outliers per language and source.

Documents are described by counts (words, characters in words, symbols, repeated lines, repeated
three-word windows). Those that pass the fixed limits are compared with their own language and
source: a minimum-covariance-determinant estimate gives the group's centre and spread from the half of
its rows that lies closest together, so bad documents don't widen it while they are the smaller part,
and rows with a large Mahalanobis distance go. The fewer rows a group has, the more its estimate is drawn
towards that of its language.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import map_texts, saved, small_side
from vitrine.llm.words import SPACES, Words, chunks, range_hashes, row_grams

SYMBOLS = b"#*$%&|<>"
WINDOW = 3
#: Statistics of a document, transformed so that ordinary documents spread about evenly. One repeated
#: line is ordinary (a licence, a heading), and would be a large share of a document of few lines.
FEATURES = {
    "length": "ln(n_words)",
    "word_length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / word_chars)",
    "dup_lines": "sqrt(greatest(n_dup_lines - 1, 0) / n_lines)",
    "repeats": "sqrt(n_repeat_words / n_words)",
}
#: Least standard deviation of each feature: where nearly all documents of a group agree exactly,
#: small differences (a few repeated words or symbols) are no outliers. Repeated lines or repeated words
#: alone pass ``MOST_DISTANCE`` from a share of about 0.44.
LEAST_SPREAD = (1.0, 0.08, 0.05, 0.12, 0.12)
#: Squared distance that one in 100,000 rows of a five-dimensional normal distribution exceeds: the
#: chi-square quantile with five degrees of freedom.
MOST_DISTANCE = 30.856
#: Share of a group's rows that the estimates rest on, and the factor from the covariance of that
#: central share of a five-dimensional normal distribution to the covariance of all of it.
CENTRAL, WIDEN = 0.5, 1.912
#: A search ends when a step lowers the logarithm of the determinant by less.
LEAST_GAIN = 0.001
#: Rows with which a group's own estimate weighs as much as that of its whole language.
OWN_ROWS = 200


def _repeats(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(has an equal earlier entry in its row, has any equal entry in its row) per entry."""
    order = np.lexsort((values, rows))
    same = (values[order][1:] == values[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    earlier, any_equal = np.zeros(len(values), np.bool_), np.zeros(len(values), np.bool_)
    earlier[order[1:]] = same
    any_equal[order[1:]] = same
    any_equal[order[:-1]] |= same
    return earlier, any_equal


def _statistics(texts: pa.Array) -> list[pa.Array]:
    """The columns of ``STATISTICS`` for each text."""
    columns: list[list[np.ndarray]] = [[] for _ in range(6)]
    symbol = np.zeros(256, np.bool_)
    symbol[list(SYMBOLS)] = True
    for _, data, offsets in chunks(texts):
        rows = len(offsets) - 1
        words = Words(data, offsets, SPACES)
        sums = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = np.concatenate([[0], np.cumsum(sums[words.end] - sums[words.start])])[words.first]
        symbols = np.concatenate([[0], np.cumsum(symbol[data])])[offsets]

        at, windows = row_grams(words, words.hashes(), WINDOW)
        again = at[_repeats(windows, words.row[at])[1]]
        covered = np.zeros(len(words), np.bool_)
        for k in range(WINDOW):
            covered[again + k] = True

        breaks = np.flatnonzero(data == 10)
        filled = np.flatnonzero(np.diff(offsets))  # a text without bytes has no line with a word
        start = np.union1d(offsets[filled], breaks + 1)
        start = start[start < len(data)]
        end = np.append(start[1:], len(data))[:len(start)]
        end = end - (data[end - 1] == 10) if len(start) else start
        line_row = np.searchsorted(offsets, start, "right") - 1
        worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        start, end, line_row = start[worded], end[worded], line_row[worded]
        earlier = _repeats(range_hashes(data, start, end), line_row)[0]
        for column, values in zip(columns, (
                np.diff(words.first), np.diff(chars), np.diff(symbols),
                np.bincount(line_row[earlier], minlength=rows), np.bincount(words.row[covered], minlength=rows),
                np.bincount(line_row, minlength=rows)), strict=True):
            column.append(values.astype(np.int64))
    return [pa.array(np.concatenate(c)) for c in columns]


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def text_statistics(docs: DataFrame, keep: dict[str, Column], text: Column) -> DataFrame:
    """The columns ``keep`` (by new name) and the counts of each text; a null text has none of anything."""
    return map_texts(docs, keep, text, _statistics, ", ".join(f"{c} long" for c in STATISTICS))


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of array x from ``centre`` under the flat matrix ``inverse``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum((off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def _estimates(rows: DataFrame, size: int, widen: float) -> DataFrame:
    """Centre, inverse covariance and determinant of the rows of each part and start.

    ``before`` is the ``log_det`` of the estimate that chose the rows.
    """
    floor = np.diag(np.square(LEAST_SPREAD))
    sums = rows.groupBy("part", "start").agg(
        F.max("log_det").alias("before"), F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(size))).alias("sums"),
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(size))).alias("products"))

    def solve(frames):
        for frame in frames:
            centres, inverses, log_dets = [], [], []
            for n, s, products in zip(frame["n"], frame["sums"], frame["products"], strict=True):
                centre = np.asarray(s) / n
                spread = widen * (np.asarray(products).reshape(size, size) / n - np.outer(centre, centre)) + floor
                centres.append(centre)
                inverses.append(np.linalg.inv(spread).ravel())
                log_dets.append(np.linalg.slogdet(spread)[1])
            yield frame[["part", "start", "before"]].assign(log_det=log_dets, centre=centres, inverse=inverses)

    return sums.mapInPandas(
        solve, "part string, start string, before double, log_det double, centre array<double>, inverse array<double>")


def _starts(rows: DataFrame, size: int) -> DataFrame:
    """Two first estimates of each part: mean and covariance, and medians with median deviations."""
    columns = ["part", "start", "log_det", "centre", "inverse"]
    unknown = F.lit(float("inf"))
    plain = _estimates(rows.select("part", "x", F.lit("mean").alias("start"), unknown.alias("log_det")), size, 1.0)
    medians = saved(rows.groupBy("part").agg(
        F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(size))).alias("centre")), "medians")
    apart = rows.join(medians, "part").groupBy("part").agg(F.any_value("centre").alias("centre"), F.array(*(
        F.percentile_approx(F.abs(F.col("x")[i] - F.col("centre")[i]), 0.5, 1000) for i in range(size))).alias("apart"))
    # 1.4826 median deviations are one standard deviation of a normal distribution
    inverse = F.array(*(1 / (F.pow(1.4826 * F.col("apart")[i], 2) + LEAST_SPREAD[i]**2) if i == j else F.lit(0.0)
                        for i in range(size) for j in range(size)))
    middle = apart.select("part", F.lit("median").alias("start"), unknown.alias("log_det"), "centre", inverse.alias("inverse"))
    return plain.withColumn("log_det", unknown).select(columns).unionByName(middle)


def robust_estimates(rows: DataFrame, size: int) -> DataFrame:
    """(part, centre, inverse): the central half of each part's rows (part, x).

    Each step keeps the rows of a part nearest to its current estimate (a share of ``CENTRAL``) and
    estimates anew from them, which lowers the determinant of the covariance, until it stays. Of the
    searches from both starts the estimate with the smallest determinant counts. Parts are
    aggregation keys only, so one may hold most rows.
    """
    estimate, found = saved(_starts(rows, size), "starts"), []
    while not found or not estimate.isEmpty():
        limit = rows.join(small_side(estimate), "part").groupBy("part", "start").agg(
            F.percentile_approx(_distance(size), CENTRAL, 1000).alias("limit"))
        limited = saved(estimate.join(limit, ["part", "start"]), "limits")
        near = rows.join(small_side(limited), "part").where(_distance(size) <= F.col("limit"))
        found.append(saved(_estimates(near, size, WIDEN), "estimates"))
        estimate = found[-1].where(F.col("log_det") < F.col("before") - LEAST_GAIN)
    return reduce(DataFrame.unionByName, found).groupBy("part").agg(
        F.min_by(F.struct("centre", "inverse"), "log_det").alias("best")).select("part", "best.*")


def _drawn_to_whole(groups: DataFrame, size: int) -> DataFrame:
    """(part, centre, inverse) of groups, averaged with the estimates of their language.

    A group's own estimate weighs n / (n + ``OWN_ROWS``), so it matters more with every row and never switches.
    """
    def draw(frames):
        for frame in frames:
            centres, inverses = [], []
            for n, centre, inverse, whole_centre, whole_inverse in frame[["n", "centre", "inverse", "whole_centre", "whole_inverse"]].itertuples(index=False):
                own = n / (n + OWN_ROWS)
                spread = own * np.linalg.inv(np.reshape(inverse, (size, size))) + (1 - own) * np.linalg.inv(np.reshape(whole_inverse, (size, size)))
                centres.append(own * np.asarray(centre) + (1 - own) * np.asarray(whole_centre))
                inverses.append(np.linalg.inv(spread).ravel())
            yield frame[["part"]].assign(centre=centres, inverse=inverses)

    return groups.mapInPandas(draw, "part string, centre array<double>, inverse array<double>")


def robust_distances(rows: DataFrame, features: list[str]) -> DataFrame:
    """Add ``distance``: each row's squared Mahalanobis distance within its ``part``, a group of the larger ``whole``."""
    size = len(features)
    rows = saved(rows.withColumn("x", F.array(*(F.expr(f).cast("double") for f in features))), "features")
    best = saved(robust_estimates(rows.select(F.explode(F.array("part", "whole")).alias("part"), "x"), size), "best")
    groups = rows.groupBy("part", "whole").agg(F.count("*").alias("n")).join(best, "part").join(
        best.toDF("whole", "whole_centre", "whole_inverse"), "whole")
    drawn = saved(_drawn_to_whole(groups, size), "groups")
    return rows.join(small_side(drawn), "part").withColumn("distance", _distance(size)).drop("x", "centre", "inverse")


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  source_column: str = "source", least_words: int = 50, most_repeated_percent: int = 50,
                  most_distance: float = MOST_DISTANCE) -> DataFrame:
    """(id, the counts of ``STATISTICS``, base_failed, distance, kept) for every row of ``docs``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated_percent`` % of
    them in repeated three-word windows. Other rows are kept when their squared distance from their
    language and source is at most ``most_distance``; ``distance`` is null for rows that failed.
    Null languages and sources form groups of their own; a null or empty text has no words and fails.
    """
    rows = text_statistics(docs, {"id": F.col(id_column), "lang": F.col(lang_column), "source": F.col(source_column)},
                           F.col(text_column))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    rows = saved(rows.withColumn("base_failed", failed), "statistics")
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in ("lang", "source"))
    passed = rows.where("not base_failed").withColumn("part", F.to_json(F.array(lang, source))).withColumn("whole", F.to_json(F.array(lang)))
    judged = robust_distances(passed, list(FEATURES.values()))
    columns = ["id", *STATISTICS, "base_failed"]
    return judged.select(*columns, "distance", (F.col("distance") <= most_distance).alias("kept")).unionByName(
        rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
