"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of equal numbers of words.
Slot i of the mix goes to the source whose share of [0, 1) holds the fractional part of i times the
golden ratio, so that every stretch of the mix has nearly the target shares. A source's n-th slot takes
its n-th block; sources with targets above their size are read again from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import saved, text_id

WORDS = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
BLOCK_WORDS = 2048
#: Documents of a source ordered in one task, and slots ranked in one task.
ORDERED_ROWS, RANKED_SLOTS = 5000, 4096


def by_order(weights: list[float]) -> Column:
    """Weights that repeat over the sources in order of their names, the null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Column, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """(source, source_size, target): the words each source gives, from (source, size) rows.

    Targets add up to ``share`` times all words and are in proportion to ``weight``, but none exceeds
    ``most_repeats`` times its source; the excess goes to the others by weight. With sources in order
    of cap to weight, the common level is the largest of (total - caps before) / (weights from here on).
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    cap, everything = F.col("source_size") * most_repeats, Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * share
    return (sources.withColumn("level", (total - before) / onward)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(cap, F.col("level") * F.col("weight")).alias("target")))


def _slots(sources: DataFrame, words: float) -> DataFrame:
    """(number, block, slot): the source and the block of every slot of a mix of ``words`` words."""
    count = int(words // BLOCK_WORDS) + 1
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = sources.withColumn("high", F.sum("target").over(so_far) / words).withColumn(
        "low", F.col("high") - F.col("target") / words)
    cells = min(4 * sources.count(), 1 << 20)  # slots find their source by an equi-join on cells of [0, 1)
    shares = shares.select("number", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))).alias("cell"))
    point = (F.col("id") + 0.5) * GOLDEN
    slots = sources.sparkSession.range(count).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("point"))
    placed = slots.withColumn("cell", F.floor(F.col("point") * cells)).join(shares, "cell").where(
        "point >= low and point < high").select("number", "slot", F.floor(F.col("slot") / RANKED_SLOTS).alias("run"))
    runs = placed.groupBy("number", "run").count().withColumn("before", F.coalesce(F.sum("count").over(
        Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("number", "run").orderBy("slot"))
    return placed.withColumn("rank", rank).join(runs, ["number", "run"]).select(
        "number", (F.col("before") + F.col("rank") - 1).alias("block"), "slot")


def mix_sources(docs: DataFrame, weight: Column, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """(id, text_id, row, size, source, source_size, target, slot, first_word, n_words): the pieces of the mix.

    A piece is ``n_words`` words of a document from ``first_word`` on, placed in ``slot``; slots give
    the order of the mix. Every document has a row, and one without a piece has a null slot. ``row``
    numbers the rows of ``docs``. Sizes count words between white space; null and empty texts have
    size 0. Documents without a source form a source of their own. A source takes exactly its target,
    rounded down: blocks for which the schedule has no slot left come at its end.
    """
    sizes = saved(docs.select(F.col(id_column).alias("id"), text_id(F.col(text_column)).alias("text_id"),
                              F.col(source_column).cast("string").alias("source"),
                              F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORDS)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    sources = saved(source_targets(sizes, weight, share, most_repeats).withColumn(
        "number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "sources")
    total, rows = sources.agg(F.sum("target")).first()[0] or 0.0, sizes.count()

    named = sources.select(F.col("source").alias("of"), "number", "source_size", "target")
    shuffled = F.xxhash64("id", "text_id", F.lit("mix"))
    placed = sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("order", shuffled).withColumn(
        "part", F.pmod("order", F.lit(rows // ORDERED_ROWS + 1)))
    parts = placed.groupBy("number", "part").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"))
    inside = Window.partitionBy("number", "part").orderBy("order", "text_id", "id")
    start = F.col("words_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = placed.withColumn("nth", F.row_number().over(inside)).join(parts, ["number", "part"]).withColumn("start", start)

    # A document stands once in every pass over its source; each pass is cut by the target.
    end = F.floor("target").cast("long")
    passes = F.sequence(F.lit(0), F.lit(int(-(-most_repeats // 1)) - 1))
    spans = F.filter(F.transform(passes, lambda p: F.struct(
        (F.col("start") + p * F.col("source_size")).alias("low"),
        F.least(F.col("start") + F.col("size") + p * F.col("source_size"), end).alias("high"))), lambda s: s["low"] < s["high"])
    blocks = F.flatten(F.transform(spans, lambda s: F.transform(
        F.sequence(F.floor(s["low"] / BLOCK_WORDS), F.floor((s["high"] - 1) / BLOCK_WORDS)), lambda b: F.struct(
            b.alias("block"), F.greatest(s["low"], b * BLOCK_WORDS).alias("low"),
            F.least(s["high"], (b + 1) * BLOCK_WORDS).alias("high")))))
    pieces = laid.withColumn("piece", F.explode_outer(blocks)).select(
        "id", "text_id", F.struct("number", "part", "nth").alias("row"), "size", "source", "source_size", "target", "number",
        F.col("piece.block").alias("block"), ((F.col("piece.low") - F.col("start")) % F.col("source_size")).alias("first_word"),
        (F.col("piece.high") - F.col("piece.low")).alias("n_words"))
    late = int(total // BLOCK_WORDS) + 1 + F.col("block")
    return pieces.join(_slots(sources, max(total, 1.0)), ["number", "block"], "left").select(
        "id", "text_id", "row", "size", "source", "source_size", "target",
        F.when(F.col("block").isNotNull(), F.coalesce("slot", late)).alias("slot"), "first_word", "n_words")
