"""Keeping one row per key.

"First" and "last" refer to source order, so the rules are aggregations that keep the row with the
smallest or largest ordering struct. An aggregation (rather than a ranking window) lets Spark
combine rows map-side before the shuffle, so a key that holds a large share of the rows (a
reseller's tax id, the null key) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_ROW = "__kept_row"


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     largest: bool = False) -> DataFrame:
    """One row per ``keys`` value: the row whose ``order`` tuple is smallest (or largest).

    ``order`` may hold expressions; null keys form one group, as in SQL grouping.
    The output has the input's columns, in the input's order.
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in payload]
    )
    pick = F.max(packed) if largest else F.min(packed)
    kept = df.groupBy(*keys).agg(pick.alias(_ROW))
    return kept.select(*[F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in df.columns])


def first_in_source_order(df: DataFrame, keys: Sequence[str],
                          position: Sequence[str] = ("src_file", "src_row")) -> DataFrame:
    """The first row per key in source order."""
    return keep_one_per_key(df, keys, list(position))


def last_in_source_order(df: DataFrame, keys: Sequence[str],
                         position: Sequence[str] = ("src_file", "src_row")) -> DataFrame:
    """The last row per key in source order."""
    return keep_one_per_key(df, keys, list(position), largest=True)


def latest_by(df: DataFrame, keys: Sequence[str], recency: str,
              position: Sequence[str] = ("src_file", "src_row")) -> DataFrame:
    """The most recent row per key: largest ``recency``, nulls last, ties to the later source position."""
    order = [F.col(recency).isNotNull(), F.col(recency), *position]
    return keep_one_per_key(df, keys, order, largest=True)


#: Source rows numbered in one task.
ROWS_PER_BLOCK = 1000


def number_rows(df: DataFrame, order: Sequence[str], column: str = "row_id") -> DataFrame:
    """Add a 1-based position in ``order``, which must be unique: a name, a row number, then any further columns.

    Rows are counted per block of row numbers. Running totals over the blocks of one name, and over one total
    per name, give each block's first position, and rows are ranked inside their block. All steps follow from
    the rows' own values, so the numbering is the same for any partitioning and any further columns.
    """
    name, row, block = order[0], order[1], "__block"
    placed = df.withColumn(block, F.floor(F.col(row) / ROWS_PER_BLOCK))
    blocks = placed.groupBy(F.col(name).alias("__name"), F.col(block).alias("__of")).agg(F.count("*").alias("__n"))

    def earlier(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("__n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    names = blocks.groupBy(F.col("__name").alias("__whole")).agg(F.sum("__n").alias("__n")).select(
        "__whole", earlier(Window.orderBy("__whole")).alias("__names_before"))
    within = blocks.select("__name", "__of", earlier(Window.partitionBy("__name").orderBy("__of")).alias("__blocks_before"))
    firsts = within.join(names, F.col("__name").eqNullSafe(F.col("__whole"))).select(
        "__name", "__of", (F.col("__names_before") + F.col("__blocks_before")).alias("__before"))
    rank = F.row_number().over(Window.partitionBy(name, block).orderBy(*order))
    same = F.col(name).eqNullSafe(F.col("__name")) & F.col(block).eqNullSafe(F.col("__of"))
    return placed.withColumn("__rank", rank).join(firsts, same).withColumn(
        column, (F.col("__before") + F.col("__rank")).cast("long")).drop(block, "__name", "__of", "__before", "__rank")
