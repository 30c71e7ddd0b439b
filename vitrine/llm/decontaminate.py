"""Find benchmark passages inside documents by winnowed fingerprints.

Of every run of ``window`` consecutive words, the smallest hash among its ``GRAM``-word grams is
kept as a fingerprint, in documents and benchmark items alike, so any shared run of that length has
a fingerprint in common. Matches are extended word by word in both directions, from the few
neighbouring word hashes that each fingerprint carries, and count when the shared run is long enough.
Items shorter than a window are one gram of their own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import map_texts, saved, text_id
from vitrine.llm.words import PUNCTUATION, Words, chunks, lower_ascii, row_grams

#: Words in a fingerprinted gram.
GRAM = 8
#: Slots of the table that tells tasks which fingerprints the benchmark may have; its size is fixed.
SLOTS = 1 << 22

PRINTS = "array<struct<print: long, gram: int, at: int, before: array<long>, after: array<long>>>"


def winnow(grams: np.ndarray, row: np.ndarray, span: int) -> np.ndarray:
    """Which grams are the smallest of some ``span`` consecutive ones of their row.

    ``row`` are the grams' row numbers. Equal smallest grams all count.
    """
    if span <= 1:
        return np.ones(len(grams), np.bool_)
    count = len(grams) - span + 1
    chosen = np.zeros(len(grams), np.bool_)
    if count <= 0:
        return chosen
    whole = row[:count] == row[span - 1:]
    least = grams[:count].copy()
    for k in range(1, span):
        np.minimum(least, grams[k:k + count], out=least)
    for k in range(span):
        chosen[k:k + count] |= whole & (grams[k:k + count] == least)
    return chosen


def _prints(texts: pa.Array, window: int, lengths: list[int], slots: np.ndarray | None) -> list[pa.Array]:
    """(n_words, prints) per text; of the prints only those whose slot is taken."""
    n_words, counts, columns = [], [], {k: [] for k in ("print", "gram", "at")}
    around: dict[str, list[np.ndarray]] = {"before": [], "after": []}
    sizes: dict[str, list[np.ndarray]] = {"before": [], "after": []}
    reach = window - GRAM
    for _, data, offsets in chunks(texts):
        words = Words(lower_ascii(data), offsets, PUNCTUATION)
        hashes, rows = words.hashes(), len(offsets) - 1
        length = np.diff(words.first)
        n_words.append(length)
        found = []
        for gram in [0, *lengths]:  # 0: winnowed grams, else whole short items of that length
            at, values = row_grams(words, hashes, gram or GRAM)
            row = words.row[at]
            if slots is None:
                keep = length[row] == gram if gram else (length[row] >= window)
            else:
                keep = slots[(values & np.uint64(SLOTS - 1)).astype(np.int64)]
            if not gram:
                keep &= winnow(values, row, window - GRAM + 1)
            found.append((at[keep], values[keep], np.full(keep.sum(), gram)))
        at, values, gram = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(words.row[at], kind="stable")
        at, values, gram = at[order], values[order], gram[order]
        row = words.row[at]
        counts.append(np.bincount(row, minlength=rows))
        columns["print"].append(values.view(np.int64))
        columns["gram"].append(gram)
        columns["at"].append(at - words.first[row])
        size = np.where(gram == 0, GRAM, gram)
        room = {"before": np.minimum(at - words.first[row], reach), "after": np.minimum(words.first[row + 1] - at - size, reach)}
        for side, n in room.items():
            n = np.where(gram == 0, n, 0)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = np.repeat(at - 1 if side == "before" else at + size, n)
            around[side].append(hashes[start - step if side == "before" else start + step].view(np.int64))
            sizes[side].append(n)

    def lists(counts: list[np.ndarray], values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)), values)

    fields = [pa.array(np.concatenate(columns["print"])), pa.array(np.concatenate(columns["gram"]).astype(np.int32)),
              pa.array(np.concatenate(columns["at"]).astype(np.int32)),
              *(lists(sizes[s], pa.array(np.concatenate(around[s]))) for s in ("before", "after"))]
    prints = lists(counts, pa.StructArray.from_arrays(fields, ["print", "gram", "at", "before", "after"]))
    return [pa.array(np.concatenate(n_words)), prints]


def _fingerprints(df: DataFrame, id_column: str, text_column: str, window: int, lengths: list[int],
                  slots: np.ndarray | None) -> DataFrame:
    packed = None if slots is None else np.packbits(slots)

    def run(texts: pa.Array) -> list[pa.Array]:
        return _prints(texts, window, lengths, None if packed is None else np.unpackbits(packed).view(np.bool_))

    keep = {"id": F.col(id_column), "text_id": text_id(F.col(text_column))}
    return map_texts(df, keep, F.col(text_column), run, f"n_words long, prints {PRINTS}")


def _same_run(a: str, b: str) -> Column:
    """How many leading entries of two arrays are equal."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(equal, False)
    return F.when(first > 0, first - 1).otherwise(F.size(equal)).cast("int")


def _passages(items: DataFrame) -> DataFrame:
    """(item, print, gram, item_before, item_after) of the benchmark's fingerprints, once for each surrounding.

    Where an item repeats a word or passage, most of its places look alike, and one of them finds the same hits as all.
    """
    return items.select(F.col("id").cast("string").alias("item"), F.explode("prints").alias("p")).select(
        "item", "p.print", "p.gram", F.col("p.before").alias("item_before"), F.col("p.after").alias("item_after")).distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", window: int = 13) -> DataFrame:
    """(id, text_id, n_words, n_hit, items) for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, ASCII letters in lower case. A word
    is hit when it lies in an occurrence of ``window`` consecutive words of a benchmark item, or of
    a whole item that is shorter; ``items`` are the ids of those items as sorted text. Texts without
    words, null included, hit nothing, and so do items without words. Repeated rows each get their
    result. ``text_id`` tells rows with the same id apart.
    """
    kept = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    lengths = list(range(1, window))  # at most window - 1 numbers, narrowed to those that occur
    items = saved(_fingerprints(kept, "item", "text", window, lengths, None), "benchmark")
    lengths = [r[0] for r in items.where(f"n_words between 1 and {window - 1}").select("n_words").distinct().collect()]
    items = saved(_passages(items), "passages")
    taken = items.select(F.expr(f"cast(print & {SLOTS - 1} as int)").alias("slot")).distinct().toPandas()["slot"]
    slots = np.zeros(SLOTS, np.bool_)
    slots[taken.to_numpy()] = True

    found = saved(_fingerprints(docs, id_column, text_column, window, sorted(lengths), slots), "prints")
    hits = (found.select("id", "text_id", F.explode("prints").alias("p")).select("id", "text_id", "p.*")
            .join(items, ["print", "gram"])
            .withColumn("size", F.when(F.col("gram") == 0, GRAM).otherwise(F.col("gram")))
            .withColumn("left", _same_run("before", "item_before"))
            .withColumn("right", _same_run("after", "item_after"))
            .where(f"gram > 0 or left + size + right >= {window}")
            .withColumn("range", F.struct((F.col("at") - F.col("left")).alias("start"),
                                          (F.col("at") + F.col("size") + F.col("right")).alias("end"))))
    covered = F.aggregate(
        F.sort_array(F.collect_set("range")), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, r: F.struct((s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], s["upto"]))).alias("n"),
                              F.greatest(s["upto"], r["end"]).alias("upto")), lambda s: s["n"].cast("long"))
    by_text = hits.groupBy(F.col("id").alias("hit_id"), F.col("text_id").alias("hit_text")).agg(
        covered.alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    return found.join(by_text, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_id") == F.col("hit_text")), "left").select(
        "id", "text_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_hit: Column, n_words: Column, least_percent: int = 5) -> Column:
    """Whether benchmark passages make up at least ``least_percent`` of a document's words."""
    return (n_hit > 0) & (100 * n_hit >= least_percent * n_words)
