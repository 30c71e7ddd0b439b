"""How streaming jobs read export files, and what they keep between runs: the identity of a checkpoint, and tables merged by key.

A merged table is split into buckets by a hash of its key. A merge writes the buckets that its rows
touch to a new folder and then, as its last step, one small file that names the folder of every bucket.
Readers follow the newest such file, so a merge that stops half-way leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schema import raw_schema

#: Bytes of waiting files that one micro-batch takes, unless a number of files is given.
BATCH_BYTES = 4 * 1024**3
BUCKET, PART = "__bucket", "__part"
#: Parts of a bucket that different tasks merge.
BUCKET_PARTS = 8
COMMIT_SCHEMA = "version long, folders array<string>"


def arriving_files(spark: SparkSession, table: str, source_dir: str, source_format: str = "parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """The export files of ``table`` in ``source_dir`` as a stream, in order of arrival.

    A batch has fixed costs, and a merge also rewrites what the table holds. Batches are therefore cut by size:
    a backlog of many small files takes few of them.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(raw_schema(table)).format(source_format).options(**limit).load(source_dir)


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def checkpoint_run(spark: SparkSession, checkpoint_dir: str) -> str:
    """A name for this checkpoint, kept inside it: batches count from 0 again only under a new name."""
    path = f"{checkpoint_dir}/run-name"
    kept = existing_table(spark, path)
    if kept is None:
        spark.createDataFrame([(f"r{uuid.uuid4().hex}",)], "name string").write.parquet(path)
        kept = spark.read.parquet(path)
    return kept.first()[0]


class MergedTable:
    """A table with the winning rows of each key, merged batch by batch by a single writer.

    ``keep`` is given rows and the columns to group them by, the key among them. It picks the winners among rows of
    any age by their own values, so merging rows again, or in another order, changes nothing. ``buckets`` is settled by the first merge. The writer deletes folders
    that it replaced itself, once the version after them is replaced too, so that readers can finish;
    what stopped or earlier runs left behind is listed by ``unused_folders``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], keep: Callable[[DataFrame, list[str]], DataFrame], buckets: int = 32):
        self.spark, self.path, self.keys, self.keep, self.buckets = spark, path, list(keys), keep, buckets
        self._own: list[str] = []
        self._replaced: list[str] = []

    def _newest(self) -> tuple[int, list[str | None]] | None:
        """The number of the newest finished version and each bucket's folder (None: no rows)."""
        commits = existing_table(self.spark, f"{self.path}/commits")
        newest = None if commits is None else commits.orderBy(F.desc("version")).first()
        return None if newest is None else (newest.version, newest.folders)

    def _read(self, folders: Sequence[str | None], buckets: Sequence[int]) -> DataFrame | None:
        paths = [f"{self.path}/data/{folders[b]}/{BUCKET}={b}" for b in buckets if folders[b]]
        return self.spark.read.parquet(*paths) if paths else None

    def rows(self) -> DataFrame | None:
        """The newest finished version; None before the first."""
        newest = self._newest()
        return None if newest is None else self._read(newest[1], range(len(newest[1])))

    def merge(self, new: DataFrame) -> None:
        """Merge rows into the table, rewriting only the buckets of their keys."""
        version, folders = self._newest() or (0, [None] * self.buckets)
        part = F.pmod(F.xxhash64(*self.keys), F.lit(len(folders) * BUCKET_PARTS)).cast("int")
        bucket = F.pmod(part, F.lit(len(folders)))
        name = f"{version + 1}-{uuid.uuid4().hex}"
        with self.saved(new.withColumn(BUCKET, bucket)) as rows:
            touched = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
            if not touched:
                return
            old = self._read(folders, touched)
            rows = rows.drop(BUCKET)
            rows = rows if old is None else old.unionByName(rows)
            # One shuffle serves both picking the winners and writing them by bucket.
            placed = rows.withColumn(PART, part).withColumn(BUCKET, bucket).repartition(BUCKET, PART)
            self.keep(placed, [BUCKET, PART, *self.keys]).drop(PART).write.partitionBy(BUCKET).parquet(f"{self.path}/data/{name}")
            folders = [name if b in touched else f for b, f in enumerate(folders)]
            # One row is one file, which appears whole or not at all.
            self.spark.createDataFrame([(version + 1, folders)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
            self._own.append(name)
            self._clean(folders)

    @contextmanager
    def saved(self, rows: DataFrame) -> Iterator[DataFrame]:
        """``rows`` saved beside the table while they are read several times, so that they are computed once."""
        path = f"{self.path}/incoming/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        yield self.spark.read.parquet(path)
        self._delete(path)

    def _clean(self, folders: Sequence[str | None]) -> None:
        for name in self._replaced:
            self._delete(f"{self.path}/data/{name}")
        self._replaced = [name for name in self._own if name not in folders]
        self._own = [name for name in self._own if name in folders]

    def _delete(self, path: str) -> None:
        """Delete a folder that this object wrote."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def unused_folders(self) -> list[str]:
        """Folders that the newest version doesn't read; delete them when no reader or merge is at work."""
        newest = self._newest()
        data = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/data")
        system = data.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [s.getPath().getName() for s in system.listStatus(data)] if system.exists(data) else []
        return sorted(f"{self.path}/data/{name}" for name in found if newest is None or name not in newest[1])
