"""Session settings and the shared work folder for jobs that write intermediate or output tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "vitrine.work.dir"


def set_conventions(spark: SparkSession) -> None:
    """Reports and parsed dates are in UTC; labels are rendered in the session time zone.

    JSON objects may repeat a key, as the store platform writes them; the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``vitrine.work.dir``, else the checkpoint folder, else the warehouse."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_vitrine"
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, key: str, *parts: str) -> str:
    """A new folder for one run of ``job`` over one input (``key``, e.g. the input folder).

    A result is read lazily from what its run wrote, so a later run must not write to the same place.
    """
    tag = f"{hashlib.sha1(key.encode()).hexdigest()[:12]}-{uuid.uuid4().hex[:12]}"
    return "/".join([work_root(spark), job, tag, *parts])


def build_session(master: str = "local[8]", app: str = "vitrine", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for (UTC, AQE with skew handling, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def materialize(df, path: str):
    """Write ``df`` to ``path`` (Parquet, replacing what was there) and return it read back.

    Cuts the lineage at a table in the shared work folder: later jobs over it (several actions, a
    range partitioner's sampling pass) read the saved rows instead of recomputing them, and a lost
    executor costs a re-read instead of a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
