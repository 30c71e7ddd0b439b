"""Reading the store's raw exports.

An export can be delivered twice, so the same (src_file, src_row) may appear more than once with
equal values. Every job counts such a row once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.schema import SOURCE_POSITION, raw_schema


def export_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The raw export ``table`` (a Parquet dataset named ``<table>.parquet`` in ``folder``), with its
    columns chosen by name and in their declared types, whatever types the file has."""
    found = spark.read.parquet(export_path(folder, table))
    return found.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in raw_schema(table).fields))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per source position. Repeats of a position are copies, so any one of them will do.

    A ``row_number`` window per (src_file, src_row) keeping the first row: positions are unique
    apart from copies, so no window holds more than a few rows, and Spark limits each position
    to one row map-side before the shuffle. Measured alternatives: ``any_value`` aggregation
    (sort-based for text columns, 1.5x slower), ``distinct`` over all columns (lets the optimizer
    copy later filters, with their parsing, below the shuffle) and ``dropDuplicates`` (its plan
    cannot be resolved under ``exceptAll`` in this Spark version).
    """
    keys = list(SOURCE_POSITION)
    missing = [c for c in keys if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack their source position columns {missing}")
    w = Window.partitionBy(*keys).orderBy(*keys)
    return df.withColumn("__copy", F.row_number().over(w)).where(F.col("__copy") == 1).drop("__copy")


def select_mapped(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = SOURCE_POSITION) -> DataFrame:
    """Select export columns by header name and rename them; a missing header is an error."""
    missing = [h for h in mapping.values() if h not in df.columns]
    if missing:
        raise ValueError(f"export lacks required columns: {missing}")
    return df.select(*[F.col(h).alias(name) for name, h in mapping.items()], *keep)
