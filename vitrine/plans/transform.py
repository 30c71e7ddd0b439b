"""The cleaning step: raw exports -> typed product dimension, customer dimension, sales fact and
order rejects, written as processed tables.

The product dimension is built before the fact because the fact keeps only known products. The
parsed order rows are saved once and feed both the fact and the reject table, so each order's
JSON and dates are parsed once per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.customers import build_dim_customer
from vitrine.operators.products import build_dim_product, product_ids
from vitrine.operators.sales import item_lines_from, known_product_filter, order_rejects, prepared_orders
from vitrine.schema import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from vitrine.session import materialize
from vitrine.sources.exports import read_export
from vitrine.sources.processed import read_fact, write_fact, write_table

PROCESSED_TABLES = ("dim_product", "dim_customer", "fact_sales", "order_rejects")


@dataclass
class CleanTables:
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame
    order_rejects: DataFrame


def clean_exports(raw_products: DataFrame, raw_customers: DataFrame, raw_orders: DataFrame,
                  customer_rule: str = "first") -> CleanTables:
    """The four cleaned tables as lazy DataFrames (nothing is computed yet)."""
    prepared = prepared_orders(raw_orders)
    fact = known_product_filter(item_lines_from(prepared), product_ids(raw_products))
    return CleanTables(build_dim_product(raw_products), build_dim_customer(raw_customers, customer_rule),
                       fact, order_rejects(prepared))


def transform_exports(spark: SparkSession, export_folder: str, out_folder: str,
                      customer_rule: str = "first") -> dict[str, int]:
    """Build and write the processed tables under ``out_folder``; return each table's row count
    (counted from the written files, not by recomputing)."""
    rp = read_export(spark, export_folder, RAW_PRODUCTS)
    rc = read_export(spark, export_folder, RAW_CUSTOMERS)
    ro = read_export(spark, export_folder, RAW_ORDERS)
    prepared = materialize(prepared_orders(ro), f"{out_folder}/_prepared")
    fact = known_product_filter(item_lines_from(prepared), product_ids(rp))
    write_table(build_dim_product(rp), f"{out_folder}/dim_product")
    write_table(build_dim_customer(rc, customer_rule), f"{out_folder}/dim_customer")
    write_fact(fact, f"{out_folder}/fact_sales")
    write_table(order_rejects(prepared), f"{out_folder}/order_rejects")
    return {t: read_processed(spark, out_folder, t).count() for t in PROCESSED_TABLES}


def read_processed(spark: SparkSession, out_folder: str, table: str) -> DataFrame:
    if table == "fact_sales":
        return read_fact(spark, f"{out_folder}/fact_sales")
    return spark.read.parquet(f"{out_folder}/{table}")
