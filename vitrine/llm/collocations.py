"""Phrases whose words stand together more often than chance, counted by weighted automata.

Every shard of texts becomes an acyclic automaton: its states are the phrases that begin there, its
arcs add one word, and a state's weight is how often the phrase occurs. A state's number is a hash of
its words, so automata of different shards unite by summing weights for one range of numbers at a time.
A phrase's parts are looked up in the united automaton under the numbers that their own words give.

A phrase occurs at most as often as its parts. Automata therefore grow in steps: shards follow arcs only
through words, then pairs, then phrases that the whole corpus has often enough. Bit tables of fixed
size carry this knowledge. They come from weights summed by the leading 32 bits of the states' numbers,
so they may let rare phrases through, which the last, exact sums drop, but never stop a frequent one.
Words are compared as 64-bit hashes, sums and scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import saved
from vitrine.llm.words import Words, chunks, lower_ascii, mix

#: Characters that end a piece of text; phrases don't reach across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Words of one shard.
SHARD_WORDS = 2_000_000
#: Words of the corpus for which one range of state numbers is united in one go.
RANGE_WORDS = 1_000_000
#: Binary logarithm of the bits in a table of frequent states (16 MB).
TABLE_BITS = 27

_ENDS = np.zeros(256, np.int32)
_ENDS[list(PIECE_ENDS)] = 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Shard:
    """Consecutive words: ``label`` numbers word and language, ``joined`` tells whether the next word follows in the same piece.

    The other fields tell how words are spelled, and are left empty where nobody asks.
    """

    label: np.ndarray
    joined: np.ndarray
    lang: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def _shards(batches: Iterable[pa.RecordBatch], spelled: bool = False) -> Iterator[Shard]:
    """The words of batches (lang_key, text), ``SHARD_WORDS`` or little more at a time."""
    none = np.zeros(0, np.int64)
    parts: list[Shard] = []
    words = size = 0
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for first, data, offsets in chunks(batch.column(1)):
            data = lower_ascii(data)
            found = Words(data, offsets, b" \t" + PIECE_ENDS)
            if not len(found):
                continue
            lang = langs[first + found.row]
            ended = np.concatenate([[0], np.cumsum(_ENDS[data])])
            joined = np.zeros(len(found), np.bool_)
            joined[:-1] = (found.row[1:] == found.row[:-1]) & (ended[found.start[1:]] == ended[found.end[:-1]])
            label = mix(found.hashes() + lang.view(np.uint64) * _STEP)
            spelling = (lang, found.start + size, found.end + size, data) if spelled else (none,) * 4
            parts.append(Shard(label, joined, *spelling))
            words, size = words + len(found), size + len(data)
            if words >= SHARD_WORDS:
                yield _together(parts)
                parts, words, size = [], 0, 0
    if parts:
        yield _together(parts)


def _together(parts: list[Shard]) -> Shard:
    return Shard(*(np.concatenate([getattr(p, name) for p in parts]) for name in Shard.__dataclass_fields__))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's distinct words with their counts."""
    for shard in _shards(batches, spelled=True):
        label, first, count = np.unique(shard.label, return_index=True, return_counts=True)
        data = shard.data.tobytes()
        words = [data[a:b] for a, b in zip(shard.start[first].tolist(), shard.end[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard.lang[first]), pa.array(words, pa.binary()).cast(pa.string()), pa.array(label.view(np.int64)), pa.array(count)],
            ["lang_key", "word", "label", "count"])


def follow(state: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The states that arcs with these labels lead to."""
    return mix(state * _STEP + label + np.uint64(1))


def _frequent(states: DataFrame, column: str) -> np.ndarray:
    """A bit table of the leading ``TABLE_BITS`` bits of the states: at most 4096 rows of 4 KB reach the driver."""
    slot = F.shiftrightunsigned(column, 64 - TABLE_BITS) + 1
    rows = states.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect()
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for bucket, bits in rows:
        at = (bucket - 1) * 4096
        table[at:at + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _listed(table: np.ndarray, state: np.ndarray) -> np.ndarray:
    slot = (state >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


@dataclass
class Known:
    """What the corpus is known to have often enough: words, and phrases of up to ``size`` words."""

    words: np.ndarray
    phrases: np.ndarray | None = None
    size: int = 1


def shard_automaton(shard: Shard, longest: int, known: Known) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(state, first word's place) of each occurrence of a phrase of 2, 3, ... ``longest`` words."""
    label, go = shard.label, shard.joined.copy()
    frequent = _listed(known.words, label)
    go[:-1] &= frequent[:-1] & frequent[1:]
    if known.size > 1:
        at = np.flatnonzero(go)
        go[at] = _listed(known.phrases, follow(label[at], label[at + 1]))
    at = np.arange(len(label))
    state = label
    for size in range(2, longest + 1):
        goes = go[at + size - 2]
        at = at[goes]
        state = follow(state[goes], label[at + size - 1])
        if 2 < size <= known.size:
            goes = _listed(known.phrases, state)
            at, state = at[goes], state[goes]
        yield state, at


def _ranges(state: np.ndarray, ranges: int) -> list[tuple[int, slice]]:
    """Where ascending states, or their leading 32 bits, fall into each range of numbers."""
    leading = state >> np.uint64(32) if state.dtype == np.uint64 else state.astype(np.uint64)
    cut = np.searchsorted(leading * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64)).tolist()
    return [(r, slice(a, b)) for r, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if a < b]


def _sum_equal(state: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a place of each distinct state, its summed weight)."""
    order = np.argsort(state)
    first = np.flatnonzero(np.diff(state[order], prepend=~state[order[:1]]))
    return order[first], np.add.reduceat(weight[order].astype(np.int64), first)


def _frequent_phrases(docs: DataFrame, longest: int, least: int, ranges: int, known: Known) -> Known:
    """A table of phrases of up to ``longest`` words whose leading bits occur ``least`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = pa.Codec("zstd").compress
        for shard in _shards(batches):
            states = [(state >> np.uint64(32)).astype(np.uint32) for state, _ in shard_automaton(shard, longest, shared.value)]
            slot, weight = np.unique(np.concatenate(states), return_counts=True)
            rows = _ranges(slot, ranges)
            steps = [np.diff(slot[own], prepend=np.uint32(0)) for _, own in rows]
            yield pa.RecordBatch.from_arrays([
                pa.array([r for r, _ in rows], pa.int32()), pa.array([len(x) for x in steps], pa.int32()),
                pa.array([pack(x.tobytes(), asbytes=True) for x in steps], pa.binary()),
                pa.array([pack(weight[own].astype(np.uint32).tobytes(), asbytes=True) for _, own in rows], pa.binary())],
                ["part", "count", "steps", "weights"])

    def unite(group: pa.Table) -> pa.Table:
        unpack = pa.Codec("zstd").decompress
        sizes = group["count"].to_pylist()
        steps, weights = ([np.frombuffer(unpack(x, 4 * n, asbytes=True), np.uint32) for n, x in zip(sizes, group[name].to_pylist(), strict=True)]
                          for name in ("steps", "weights"))
        slot = np.concatenate([np.cumsum(x, dtype=np.uint32) for x in steps])
        place, total = _sum_equal(slot, np.concatenate(weights))
        return pa.table([pa.array((slot[place[total >= least]].astype(np.uint64) << np.uint64(32)).view(np.int64))], ["state"])

    shards = docs.mapInArrow(build, "part int, count int, steps binary, weights binary")
    return Known(known.words, _frequent(shards.groupBy("part").applyInArrow(unite, "state long"), "state"), longest)


def _states(docs: DataFrame, longest: int, least: int, ranges: int, known: Known) -> DataFrame:
    """(state, size, a, path, heads, tails) of phrases that occur ``least`` times: the united automaton.

    ``path`` holds the labels of the words; ``heads`` and ``tails`` the states of both parts when the
    phrase is cut after its first, second, ... word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            for size, (state, at) in enumerate(shard_automaton(shard, longest, shared.value), 2):
                state, first, weight = np.unique(state, return_index=True, return_counts=True)
                path = shard.label[at[first][:, None] + np.arange(size)]
                rows = _ranges(state, ranges)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r for r, _ in rows], pa.int32()), pa.array([size] * len(rows), pa.int32()),
                    *(pa.array([x[own].tobytes() for _, own in rows], pa.binary()) for x in (state, weight.astype(np.uint32), path))],
                    ["part", "size", "states", "weights", "paths"])

    def unite(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        state, weight, path = (np.concatenate([np.frombuffer(x, kind) for x in group[name].to_pylist()])
                               for name, kind in (("states", np.uint64), ("weights", np.uint32), ("paths", np.uint64)))
        place, total = _sum_equal(state, weight)
        kept = place[total >= least]
        path = path.reshape(-1, size)[kept]
        heads, tails = [path[:, 0]], [path[:, size - 1]]
        for k in range(1, size - 1):
            heads.append(follow(heads[-1], path[:, k]))
            tail = path[:, k]
            for other in range(k + 1, size):
                tail = follow(tail, path[:, other])
            tails.insert(k - 1, tail)
        lists = [path, np.stack(heads, 1), np.stack(tails, 1)]
        return pa.table([pa.array(state[kept].view(np.int64)), pa.array(np.full(len(kept), size, np.int32)), pa.array(total[total >= least]),
                         *(pa.ListArray.from_arrays(np.arange(len(kept) + 1, dtype=np.int32) * x.shape[1], x.ravel().view(np.int64)) for x in lists)],
                        ["state", "size", "a", "path", "heads", "tails"])

    shards = docs.mapInArrow(build, "part int, size int, states binary, weights binary, paths binary")
    return shards.groupBy("part", "size").applyInArrow(
        unite, "state long, size int, a long, path array<long>, heads array<long>, tails array<long>")


def _score() -> F.Column:
    """floor(1000 * a * n / (l * r)) in decimals of 38 digits."""
    return F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = 5, least: int = 100,
                 covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` is how often a phrase occurs (``least`` times or more), ``l`` and ``r`` how often the two parts
    of its weakest cut do, ``n`` the language's words, and ``score`` = floor(1000 a n / (l r)). A phrase
    inside a longer one that occurs at least ``covered_percent`` % as often is left out. Ties rank by ``a``
    descending, then by phrase. Words are lower-cased (A-Z) and separated by spaces and tabs; phrases end at
    ``.,;:!?`` and line breaks. Null and empty texts have no words, a null language is ``und``, repeated
    rows count again, and a table without frequent phrases gives no rows.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("lang_key"), F.col(text_column).cast("string").alias("text"))
    counted = texts.mapInArrow(_count_words, "lang_key long, word string, label long, count long")
    words = saved(counted.groupBy("lang_key", "word", "label").agg(F.sum("count").alias("a")), "words")
    sizes = words.groupBy("lang_key").agg(F.sum("a").alias("n"))
    n_words = sizes.agg(F.sum("n")).first()[0] or 0
    words = words.where(F.col("a") >= least)
    ranges = 64 + n_words // RANGE_WORDS
    known = Known(_frequent(words, "label"))
    for size in sorted({2, longest}):
        known = _frequent_phrases(texts, size, least, ranges, known)
    phrases = saved(_states(texts, longest, least, ranges, known), "phrases")

    counts = phrases.select("state", "a").unionByName(words.select(F.col("label").alias("state"), "a"))
    spelled = phrases.select("state", F.posexplode("path").alias("at", "label")).join(words.select("label", "lang_key", "word"), "label")
    spelled = spelled.groupBy("state", "lang_key").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")).select(
        "state", "lang_key", F.array_join("words.word", " ").alias("phrase"))
    cuts = (phrases.select("state", "size", "a", F.posexplode(F.arrays_zip("heads", "tails")).alias("k", "cut"))
            .select("state", "size", "a", "k", F.col("cut.heads").alias("head"), F.col("cut.tails").alias("tail"))
            .join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail"))

    def covered(part: str, count: str, at: F.Column) -> DataFrame:
        often = 100 * F.col("a") >= covered_percent * F.col(count)
        return cuts.where((F.col("size") > 2) & (F.col("k") == at) & often).select(F.col(part).alias("state"))

    # A phrase inside a much longer one is also inside one that is a single word longer, and at least as frequent.
    inside = covered("head", "l", F.col("size") - 2).unionByName(covered("tail", "r", F.lit(0)))
    names = docs.select(lang.alias("lang")).distinct().withColumn("lang_key", F.xxhash64("lang"))
    scored = (cuts.join(inside, "state", "left_anti").join(spelled, "state").join(sizes, "lang_key")
              .withColumn("score", _score())
              .groupBy("state", "lang_key", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(names, "lang_key").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
