"""Staging copies of the raw exports, as Parquet or as CSV with a header.

CSV needs care to round-trip text exactly: values are quoted when they hold separators, quotes or
line breaks (``escape='"'`` doubles embedded quotes), leading and trailing spaces are kept (Spark
trims them on write by default), and null is written as an empty field while the empty string is
written as ``""`` so the two stay distinct (the reader maps a quoted empty field back to ``""``). Reading uses ``multiLine`` so quoted line breaks
survive; such a file cannot be split, so CSV scales by the number of files written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.schema import SOURCE_POSITION
from vitrine.sources.exports import distinct_rows

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "\u0000",
    "inferSchema": "false",
    "encoding": "UTF-8",
}
# The reader turns an empty *quoted* field into this marker (an unquoted empty field is null) and
# ``read_csv`` maps it back to the empty string: Spark otherwise reads both as null.
EMPTY_MARKER = "\u0000"


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string, so a CSV copy holds exactly the text Spark shows for it."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing any earlier copy at ``path``."""
    as_text(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV export by header name. Every value is read as text (nothing is inferred); with a
    ``schema``, its columns are selected by name and cast to its types, and a missing header is an
    error."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    df = raw.select(*[F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns])
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_export(raw: DataFrame, path: str, columns: list[str], fmt: str = "parquet") -> None:
    """Save the distinct source rows of an export (its columns, unchanged) as a staging copy."""
    rows = distinct_rows(raw.select(*columns))
    if fmt == "csv":
        write_csv(rows, path)
    else:
        rows.write.mode("overwrite").format(fmt).save(path)


def row_digests(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The columns ``key`` and 96 bits of hashes over all others and over which of them are null."""
    values = [F.col(c) for c in df.columns if c not in key]
    nulls = [F.isnull(c) for c in values]
    return df.select(*key, F.xxhash64(*values, *nulls).alias("h1"), F.hash(*values, *nulls).alias("h2"))


def mismatched_rows(source: DataFrame, copy: DataFrame, key: Sequence[str] = SOURCE_POSITION) -> DataFrame:
    """The ``key`` of source rows whose copy is missing or differs in any column (null-safe).

    Every value is hashed where it is read, so only keys and hashes are shuffled. Source rows that
    were delivered again count once.
    """
    rows = distinct_rows(row_digests(source, key))
    copies = row_digests(copy.select(*source.columns), key)
    return rows.join(copies, [*key, "h1", "h2"], "left_anti").select(*key)


def staged_counts(counts: Mapping[str, tuple[int, int]], spark: SparkSession) -> DataFrame:
    rows = [(t, int(n), int(m)) for t, (n, m) in counts.items()]
    return spark.createDataFrame(rows, "table string, n_rows long, n_mismatched long")
