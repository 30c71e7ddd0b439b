"""Incremental ingest of order export files into the sales fact.

Every source row (src_file, src_row) is applied at most once: a ledger of applied rows is anti-joined with
each batch, so a file delivered twice or a row already loaded adds nothing. It is split by a hash of the file
name, and a batch reads only the parts of its own export files, however many files came before. Rows
with old creation dates are applied like any other. Lines go to the fact, rows that cannot be
fully loaded to the reject table, exactly as the batch cleaning job builds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.sales import FACT_COLUMNS, item_lines_from, known_product_filter, order_rejects, prepared_orders
from vitrine.schema import RAW_ORDERS, SOURCE_POSITION
from vitrine.session import materialize
from vitrine.sources.exports import distinct_rows
from vitrine.streaming.state import arriving_files, checkpoint_run, existing_table

RUN, BATCH, FILES = "run", "batch_id", "files"
#: Parts of the ledger, each with the rows of some export files.
LEDGER_PARTS = 64


def apply_order_batch(batch: DataFrame, batch_id: int, product_ids: DataFrame, out_dir: str, run: str = "r0") -> None:
    """Apply one micro-batch of order export rows.

    ``run`` names the stream's checkpoint. Output is stored under (run, batch), so a replayed batch
    replaces its own output only, and a stream with a new checkpoint adds to what others applied.
    """
    spark = batch.sparkSession
    rows = distinct_rows(batch)
    files = F.pmod(F.hash("src_file"), F.lit(LEDGER_PARTS)).cast("int")
    ledger = existing_table(spark, f"{out_dir}/applied")
    if ledger is not None:
        parts = [r[0] for r in batch.select(files).distinct().collect()]
        earlier = ledger.where(F.col(FILES).isin(parts) & ~((F.col(RUN) == run) & (F.col(BATCH) == batch_id)))
        rows = rows.join(earlier.select(*SOURCE_POSITION), list(SOURCE_POSITION), "left_anti")
    place = f"{RUN}={run}/{BATCH}={batch_id}"
    # Parsed once and saved where all executors read it.
    prepared = materialize(prepared_orders(rows), f"{out_dir}/parsed/{place}")
    lines = known_product_filter(item_lines_from(prepared), product_ids).select(*FACT_COLUMNS)
    # Rebalancing gives few files for a small batch.
    lines.hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/fact_sales/{place}")
    order_rejects(prepared).hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/order_rejects/{place}")
    # The ledger is written last: a crash before this point replays the batch from scratch.
    (prepared.select(*SOURCE_POSITION, files.alias(FILES)).hint("rebalance", FILES).write.mode("overwrite").partitionBy(FILES)
     .parquet(f"{out_dir}/applied/{place}"))


def start_order_ingest(spark: SparkSession, source_dir: str, product_ids: DataFrame, out_dir: str,
                       checkpoint_dir: str, files_per_trigger: int | None = None, source_format: str = "parquet",
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over ``source_dir``; returns the running query.

    With ``available_now`` the query processes every file present and stops (a scheduled run);
    otherwise it keeps polling for new files.
    """
    stream = arriving_files(spark, RAW_ORDERS, source_dir, source_format, files_per_trigger)
    run = checkpoint_run(spark, checkpoint_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: apply_order_batch(df, bid, product_ids, out_dir, run)).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact as applied so far (every committed or replayed batch)."""
    return spark.read.parquet(f"{out_dir}/fact_sales").select(*FACT_COLUMNS)


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/order_rejects").drop(RUN, BATCH)
