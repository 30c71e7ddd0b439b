"""Typed processed tables: the dimensions and the fact, the fact split into folders by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_PARTITION = "sale_month"


def fingerprint(df: DataFrame) -> DataFrame:
    """A 96-bit fingerprint per row: two independent hashes over all columns and over which are null,
    so that two tables can be compared as multisets of rows by shuffling one narrow column pair."""
    cols = [F.col(c) for c in df.columns]
    nulls = [F.isnull(c) for c in cols]
    return df.select(F.xxhash64(*cols, *nulls).alias("h1"), F.hash(*cols, *nulls).alias("h2"))


def count_differences(expected: DataFrame, actual: DataFrame) -> int:
    """Rows that differ between two tables, compared as multisets; a changed row counts once."""
    actual = actual.select(*expected.columns)
    if [f.dataType for f in actual.schema.fields] != [f.dataType for f in expected.schema.fields]:
        return max(expected.count(), actual.count())
    sides = fingerprint(expected).withColumn("n", F.lit(1)).unionByName(fingerprint(actual).withColumn("n", F.lit(-1)))
    surplus = sides.groupBy("h1", "h2").agg(F.sum("n").alias("n"))
    missing, added = surplus.agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
    return max(missing or 0, added or 0)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact split by UTC month of ``created_at`` (``yyyy-MM``); null dates get a folder of
    their own. Reports that filter on a month read only its folder.

    Rows are brought together by month, but adaptive execution cuts a busy month among several tasks.
    """
    (fact.withColumn(FACT_PARTITION, F.date_format("created_at", "yyyy-MM"))
     .hint("rebalance", FACT_PARTITION)
     .write.mode("overwrite").partitionBy(FACT_PARTITION).parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(FACT_PARTITION)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
