"""Shared plumbing of the corpus operators: saved intermediate tables and Arrow map functions."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows in one Arrow batch unless the session sets its own number: documents are large rows.
BATCH_ROWS = 1000
#: Rows of a table of ids that every task may hold, about 50 MB.
SMALL_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, or where unset the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later jobs read the rows instead of computing them again, also after an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """``saved``, and a function that deletes the table again once nothing will read it any more."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    df.write.parquet(path)

    def delete() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        release_shuffles(spark)

    return spark.read.schema(df.schema).parquet(path), delete


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, which it does when their plans are garbage-collected."""
    gc.collect()
    spark._jvm.System.gc()


def small_side(df: DataFrame) -> DataFrame:
    """A saved table of few, narrow columns, to be sent to all tasks if it has at most ``SMALL_ROWS`` rows.

    That spares shuffling the texts it is joined with; a larger table is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def map_texts(docs: DataFrame, keep: dict[str, Column], text: Column, function: Callable[[pa.Array], list[pa.Array]],
              added: str) -> DataFrame:
    """The columns ``keep`` (by new name) and those that ``function`` computes from each batch of texts.

    ``added`` declares the computed columns. Batches have few rows, as texts can be long.
    """
    spark = docs.sparkSession
    if spark.conf.get(BATCH_CONF, "10000") == "10000":
        spark.conf.set(BATCH_CONF, str(BATCH_ROWS))
    unused = max([*keep, ""], key=len) + "text"
    source = docs.select(*(c.alias(k) for k, c in keep.items()), text.cast("string").alias(unused))
    kept = T.StructType(source.schema.fields[:-1])
    schema = T.StructType(kept.fields + T.StructType.fromDDL(added).fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *function(batch.column(batch.num_columns - 1))], names)

    return source.mapInArrow(run, schema)


def text_id(text: Column) -> Column:
    """A hash that tells rows with one id but different texts apart; null is the empty text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
