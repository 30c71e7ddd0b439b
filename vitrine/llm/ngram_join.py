"""Near-duplicate documents by a Jaccard join on word shingles with several token orders.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold. In
any global order of shingles, similar sets must share shingles near their beginning, so each order
gives a filter, and a pair has to pass several of them before its sets are compared:

1. *Two hash orders.* Of a set of n shingles at most d = n - ceil(t n) are missing from a similar
   set, so of its first d + l shingles at least l also begin another document's set. Sets that fail
   this are dropped, in the first order among all documents and in the second among the rest; only
   these beginnings are shuffled.
2. *Rare-first order, surviving sets.* Sets that share a shingle among their first d + 1, rarest
   first, meet in one candidate group. Common passages come last in this order and join nothing.
3. *Ascending hashes, groups.* A group falls apart into the sets that shingles at their beginnings
   connect in this order too. Chains of unlike sets rarely hold in both.
4. *Pairs.* Two sets of a group are compared only if they share a shingle at their beginnings in the
   ascending, the descending and a rare-first order.

Equal sets count as one node throughout. Candidate groups are cut into blocks of bounded size, and
each pair of blocks is verified exactly in one task, which returns at most one edge per set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.tables import map_texts, saved, saved_for_now, small_side, text_id
from vitrine.llm.words import Words, chunks, lower_ascii, mix, shingle_sets

#: Shingles verified in one task; a set counts for at least ``LEAST_WEIGHT`` of them.
BLOCK_WEIGHT = 400_000
LEAST_WEIGHT = 200
#: Shingles in more sets than this are counted by matrix products, others pair by pair.
DENSE = 16


def _missing(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of ``n`` shingles a set at least ``percent`` similar can lack."""
    return n - -(-n * percent // 100)


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _sets(texts: pa.Array, words: int, percent: int, order: int | None) -> list[pa.Array]:
    """Per text: set size, set id, the shared shingles it needs, and how its set begins.

    Each number ``order`` gives another order of all shingles; without one the whole set is returned.
    """
    sizes, ids, needs, counts, values = [], [], [], [], []
    for _, data, offsets in chunks(texts):
        rows, found = shingle_sets(Words(lower_ascii(data), offsets), words)
        n = np.bincount(rows, minlength=len(offsets) - 1)
        first = np.cumsum(n) - n
        own = np.zeros(len(n), np.uint64)
        if len(rows):
            own[n > 0] = np.add.reduceat(mix(found ^ np.uint64(0xA5A5)), first[n > 0])
        keep = 2 * _missing(n, percent) + 1
        smallest_partner = -(-n * percent // 100)
        if order is not None:
            if order:  # the shingles come in the order of their hashes
                found = found[np.lexsort((mix(found ^ np.uint64(order)), rows))]
            found = found[np.arange(len(rows)) - first[rows] < keep[rows]]
        sizes.append(n)
        ids.append(mix(own + n.astype(np.uint64)))
        needs.append(1 + _missing(smallest_partner, percent))
        counts.append(n if order is None else np.minimum(n, keep))
        values.append(found)
    return [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(ids).view(np.int64)), pa.array(np.concatenate(needs)),
            _lists(np.concatenate(counts), np.concatenate(values))]


def shingle_table(docs: DataFrame, id_column: str, text_column: str, words: int, percent: int, order: int | None) -> DataFrame:
    """(id, text_id, n_shingles, set_id, need, shingles) of each row: how its set begins in ``order``, or all of it."""
    keep = {"id": F.col(id_column).cast("long"), "text_id": text_id(F.col(text_column))}
    return map_texts(docs, keep, F.col(text_column), lambda texts: _sets(texts, words, percent, order),
                     "n_shingles long, set_id long, need long, shingles array<long>")


def _distinct(table: DataFrame) -> DataFrame:
    """One row per set, with the smallest id of its documents."""
    return table.where("n_shingles > 0").groupBy("set_id", "n_shingles", "need").agg(
        F.min("id").alias("id"), F.first("shingles").alias("shingles"))


def _sharing(sets: DataFrame) -> DataFrame:
    """(set_id, id) of the sets whose beginning shares as many shingles with other sets' as it needs."""
    begin = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared = begin.groupBy("shingle").count().where("count > 1").select("shingle")
    found = begin.join(shared, "shingle").groupBy("set_id").count()
    return found.join(sets.select("set_id", "need", "id"), "set_id").where("count >= need").select("set_id", "id")


def _connected(begin: DataFrame) -> DataFrame:
    """(node, root): sets ``a`` of one ``part`` that shingles at their beginnings connect."""
    hubs = begin.groupBy("part", "shingle").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return connected_components(begin.join(hubs, ["part", "shingle"]).select("a", "b"))


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root): sets connected by shared shingles at their beginning, in each of two orders.

    In the first order, rarest first, shingles that no other set has join nothing, so only shared ones
    are ordered. The order of the hashes then parts these groups further.
    """
    length = F.expr(f"cast(n_shingles - ceil(n_shingles * {percent} / 100) + 1 as int)")
    each = sets.select("set_id", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    whole, rarest = Window.partitionBy("set_id"), Window.partitionBy("set_id").orderBy("n", "shingle")
    place = F.col("n_shingles") - F.count("*").over(whole) + F.row_number().over(rarest)
    groups = _connected(saved(each.join(shared, "shingle").withColumn("place", place).where(F.col("place") <= length)
                              .select(F.lit(0).alias("part"), F.col("set_id").alias("a"), "shingle"), "rarest"))
    begin = sets.select(F.col("set_id").alias("node"), F.slice("shingles", 1, length).alias("begin")).join(groups, "node")
    return _connected(begin.select(F.col("root").alias("part"), F.col("node").alias("a"), F.explode("begin").alias("shingle")))


def _blocks(sets: DataFrame, groups: DataFrame, copies: DataFrame) -> DataFrame:
    """Deal the sets of candidate groups to units of bounded size.

    Small groups share units. A large group is cut into parts, and there is one unit for each pair
    of parts, so that every two sets of a group meet in exactly one unit.
    """
    members = saved(sets.select("set_id", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight")).join(
        groups.withColumnRenamed("node", "set_id"), "set_id").join(copies.select("set_id", "copies"), "set_id"), "members")
    totals = saved(members.groupBy("root").agg(F.sum("weight").alias("total")), "groups")
    small = totals.where(F.col("total") <= BLOCK_WEIGHT).agg(F.sum("total")).first()[0] or 0
    units = int(small) // BLOCK_WEIGHT + 1
    parts = F.ceil(F.col("total") * 2 / BLOCK_WEIGHT).cast("int")
    dealt = (members.join(totals, "root")
             .withColumn("parts", F.when(F.col("total") > BLOCK_WEIGHT, parts).otherwise(1))
             .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    unit = F.when(F.col("parts") == 1, F.concat(F.lit("g"), F.pmod(F.xxhash64("root"), F.lit(units)))).otherwise(
        F.concat_ws("-", "root", F.least("part", "other"), F.greatest("part", "other")))
    dealt = saved(dealt.select(unit.alias("unit"), "part", (F.col("part") != F.col("other")).alias("crossing"), "set_id", "copies"), "dealt")
    return sets.select("set_id", "n_shingles", "shingles").join(dealt, "set_id")


def _overlaps(doc: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets share, as an n x n matrix."""
    order = np.lexsort((doc, shingle))
    doc, shingle = doc[order], shingle[order]
    _, group, count = np.unique(shingle, return_inverse=True, return_counts=True)
    out = np.zeros((n, n), np.float32)
    few = count[group] <= DENSE
    d, g = doc[few], group[few]
    for step in range(1, DENSE):
        same = g[step:] == g[:-step]
        if not same.any():
            break
        out += np.bincount(d[:-step][same] * n + d[step:][same], minlength=n * n).reshape(n, n)
    out += out.T
    d, g = doc[~few], np.unique(group[~few], return_inverse=True)[1]
    for low in range(0, int(g.max()) + 1 if len(g) else 0, 2048):
        inside = (g >= low) & (g < low + 2048)
        table = np.zeros((n, 2048), np.float32)
        table[d[inside], g[inside] - low] = 1
        out += table @ table.T
    return out


def _candidates(doc: np.ndarray, shingle: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Which two sets share a shingle at their beginnings in each of three orders, as an n x n matrix.

    ``shingle`` numbers the shingles of all sets, set by set, in the order of their hashes.
    """
    place = np.arange(len(doc)) - (np.cumsum(size) - size)[doc]
    rare_first = np.empty_like(place)
    rare_first[np.lexsort((shingle, np.bincount(shingle)[shingle], doc))] = place
    passed = np.ones((len(size), len(size)), np.bool_)
    for at in place, size[doc] - 1 - place, rare_first:
        begin = at <= _missing(size, percent)[doc]
        passed &= _overlaps(doc[begin], shingle[begin], len(size)) > 0
    return passed


def _reachable(linked: np.ndarray) -> np.ndarray:
    """Per node of an n x n matrix of links the smallest node reachable by them."""
    a, b = np.nonzero(linked)
    label = np.arange(len(linked))
    while len(a):
        new = label.copy()
        np.minimum.at(new, a, label[b])
        if (new == label).all():
            break
        label = new
    return label


def _verify(percent: int, frame: pd.DataFrame) -> pd.DataFrame:
    """Links of one unit: per set the smallest set reachable inside the unit, and its number of links."""
    frame = frame.sort_values("set_id")
    size, ids = frame["n_shingles"].to_numpy(), frame["set_id"].to_numpy()
    doc = np.repeat(np.arange(len(size)), size)
    values, shingle = np.unique(np.concatenate(frame["shingles"].to_numpy()).view(np.uint64), return_inverse=True)
    linked = _candidates(doc, shingle, size, percent)
    if frame["crossing"].iloc[0]:
        part = frame["part"].to_numpy()
        linked &= part[:, None] != part[None, :]
    np.fill_diagonal(linked, False)
    compared = linked.any(axis=1)[doc]  # only sets that candidate pairs connect meet in a comparison
    doc, shingle = doc[compared], (shingle + _reachable(linked)[doc] * len(values))[compared]
    shared = _overlaps(doc, shingle, len(size)).astype(np.int64)
    linked &= 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    links = linked @ frame["copies"].to_numpy()
    found = links > 0
    return pd.DataFrame({"node": ids[found], "root": ids[_reachable(linked)[found]], "links": links[found]})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    min_percent: int = 80) -> DataFrame:
    """(id, text_id, n_shingles, component_id, n_links, group) for every row of ``docs``.

    Rows link when the Jaccard similarity of their sets of ``shingle_words``-word shingles (ASCII
    letters in lower case, words between white space) is at least ``min_percent`` / 100.
    ``component_id`` is the smallest id reachable by links, ``n_links`` the number of rows linked
    directly. ``group`` names the component also where ids are null. Ids are whole numbers, also as
    text; other text is an error. A text with fewer words is one shingle; a null or empty text, or one
    of white space only, has none, links with nothing and keeps its own id. Repeated rows link with
    each other. A null id never names a component unless all its ids are null. Other columns are not read.
    """
    how = id_column, text_column, shingle_words, min_percent
    beginnings, delete_beginnings = saved_for_now(shingle_table(docs, *how, order=0), "beginnings")
    tables = saved(beginnings.drop("need", "shingles"), "sizes")

    sets, delete_sets = saved_for_now(_distinct(beginnings), "distinct")
    delete_beginnings()
    passed = saved(_sharing(sets), "passed")
    delete_sets()

    def again(order: int | None) -> DataFrame:
        """The sets that passed so far, made anew from one document of each."""
        chosen = docs.join(small_side(passed.select(F.col("id").alias("passed id"))),
                           F.col(id_column).cast("long").eqNullSafe(F.col("passed id")), "left_semi")
        return _distinct(shingle_table(chosen, *how, order=order).join(
            small_side(passed.select("set_id")), "set_id", "left_semi"))

    sets, delete_sets = saved_for_now(again(1), "distinct")
    passed = saved(_sharing(sets), "passed")
    delete_sets()
    sets = saved(again(None), "sets")
    copies = saved(tables.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("id").alias("least_id")), "copies")
    units = _blocks(sets, _groups(sets, min_percent), copies)

    def verify(unit: pd.DataFrame) -> pd.DataFrame:
        return _verify(min_percent, unit)

    links = saved(units.groupBy("unit").applyInPandas(verify, "node long, root long, links long"), "links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = roots.withColumnRenamed("node", "set_id").join(copies.select("set_id", "least_id"), "set_id")
    least = roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = links.groupBy(F.col("node").alias("set_id")).agg(F.sum("links").alias("links"))
    named = roots.join(least, "root").join(linked, "set_id").select("set_id", "component_id", "links", "root")
    known = copies.join(named, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "least_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "set_id").alias("group"))
    none = F.col("n_shingles") == 0
    return tables.select("id", "text_id", "n_shingles", F.when(~none, F.col("set_id")).alias("set_id")).join(
        known, "set_id", "left").select(
        "id", "text_id", "n_shingles", F.when(none, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(none, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"), "group")
