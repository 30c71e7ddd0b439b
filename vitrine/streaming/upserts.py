"""Keeping customers, products and sales current as export files arrive.

Each micro-batch is reduced to one candidate per key and merged into a table. The winner rules are
orderings on the rows' own values, so the result does not depend on the order in which files arrive, on
restarts, or on a file delivered twice. An unfinished merge is never seen by readers; the stream repeats it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.customers import DIM_CUSTOMER_COLUMNS, customer_columns, dedup_customers_latest, parse_customer_dates
from vitrine.operators.dedup import last_in_source_order, latest_by
from vitrine.operators.products import blank_names_to_null, finish_dim_product, parent_products, product_columns
from vitrine.operators.sales import last_order_rows, lines_of_orders, order_candidates, order_rejects, prepared_orders
from vitrine.schema import DIM_PRODUCT_SCHEMA, RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, SOURCE_POSITION
from vitrine.streaming.state import MergedTable, arriving_files


def _start(spark: SparkSession, table: str, source_dir: str, checkpoint_dir: str, apply: Callable[[DataFrame], None],
           files_per_trigger: int | None, source_format: str, available_now: bool) -> StreamingQuery:
    stream = arriving_files(spark, table, source_dir, source_format, files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, _: apply(batch)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- customers: per tax id, the most recent record wins ---------------------------------------


def customer_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """The merged customer table at ``table_dir``."""
    return MergedTable(spark, table_dir, ["tax_id"], lambda rows, keys: latest_by(rows, keys, "created_at"))


def customer_candidates(batch: DataFrame) -> DataFrame:
    """The batch's most recent record per tax id, parsed like the customer dimension."""
    return dedup_customers_latest(parse_customer_dates(customer_columns(batch))).select(*DIM_CUSTOMER_COLUMNS)


def merge_customers(batch: DataFrame, table: MergedTable) -> None:
    """Merge one micro-batch of customer export rows into the table."""
    table.merge(customer_candidates(batch))


def start_customer_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_trigger: int | None = None, source_format: str = "parquet",
                          available_now: bool = True) -> StreamingQuery:
    table = customer_table(spark, table_dir)
    return _start(spark, RAW_CUSTOMERS, source_dir, checkpoint_dir, lambda batch: merge_customers(batch, table),
                  files_per_trigger, source_format, available_now)


def current_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The customer table now: one row per tax id, latest sign-up date first (nulls last), then the
    later source position."""
    return customer_table(spark, table_dir).rows().select(*DIM_CUSTOMER_COLUMNS)


# --- products: per SKU, the last exported record wins -----------------------------------------


def product_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """The merged product table at ``table_dir``."""
    return MergedTable(spark, table_dir, ["role", "sku"], last_in_source_order)


def product_candidates(batch: DataFrame) -> DataFrame:
    """Per SKU, the batch's last row (role 'row') and its last parent row (role 'parent'); the
    parent rows feed name and category inheritance when the table is read."""
    rows = blank_names_to_null(product_columns(batch)).where(F.col("sku").isNotNull())
    last = last_in_source_order(rows, ["sku"]).withColumn("role", F.lit("row"))
    parents = last_in_source_order(parent_products(rows), ["sku"]).withColumn("role", F.lit("parent"))
    return last.unionByName(parents)


def merge_products(batch: DataFrame, table: MergedTable) -> None:
    """Merge one micro-batch of product export rows into the table."""
    table.merge(product_candidates(batch))


def start_product_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None, source_format: str = "parquet",
                         available_now: bool = True) -> StreamingQuery:
    table = product_table(spark, table_dir)
    return _start(spark, RAW_PRODUCTS, source_dir, checkpoint_dir, lambda batch: merge_products(batch, table),
                  files_per_trigger, source_format, available_now)


def current_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """The product table now: per SKU its last row, name and category inherited from the last
    parent row of its parent SKU over everything received."""
    latest = product_table(spark, table_dir).rows()
    rows = latest.where(F.col("role") == "row").drop("role")
    lookup = latest.where(F.col("role") == "parent").select("sku", "name", "category")
    return finish_dim_product(rows, lookup).select(*[f.name for f in DIM_PRODUCT_SCHEMA.fields])


# --- sales: per order, the lines of its last loadable export row count -------------------------


def sales_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """The sales lines of every order's last loadable export row, and one row that only says where that row stands.

    It stays where there are no lines, so that an older row can't come back.
    """
    return MergedTable(spark, f"{table_dir}/sales", ["order_id"], last_order_rows)


def reject_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """Order rows that can't be fully loaded, once per source row."""
    return MergedTable(spark, f"{table_dir}/rejects", SOURCE_POSITION, last_in_source_order)


def merge_orders(batch: DataFrame, product_ids: DataFrame, sales: MergedTable, rejects: MergedTable) -> None:
    """Merge one micro-batch of order export rows: rejects first, so that no merged batch lacks them."""
    # Source rows that were delivered again stay in here, as merging drops them.
    with sales.saved(prepared_orders(batch, repeats=True)) as prepared:
        rejects.merge(order_rejects(prepared))
        sales.merge(order_candidates(prepared, product_ids))


def start_order_upsert(spark: SparkSession, source_dir: str, product_ids: DataFrame, table_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None, source_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Keep the sales fact current: an order exported again replaces its earlier lines.

    ``start_order_ingest`` instead adds the lines of every export and never replaces any.
    """
    sales, rejects = sales_table(spark, table_dir), reject_table(spark, table_dir)
    return _start(spark, RAW_ORDERS, source_dir, checkpoint_dir, lambda batch: merge_orders(batch, product_ids, sales, rejects),
                  files_per_trigger, source_format, available_now)


def current_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sales fact now: per order, the lines of its last loadable row in source order."""
    return lines_of_orders(sales_table(spark, table_dir).rows())


def current_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """All order rows received so far that can't be fully loaded, with the reason."""
    return reject_table(spark, table_dir).rows()
