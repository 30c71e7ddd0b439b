"""Loading the warehouse: run the declared checks, number the sales, replace the tables.

Checks run first and their reports are saved. By default violations are reported and the load
goes on (sales with unknown customers included); in strict mode any violation stops the load
before anything is written, so the previous tables stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.dedup import number_rows
from vitrine.operators.quality import (
    check_foreign_keys, check_not_null, check_primary_key, check_types, check_unique,
)
from vitrine.sources.warehouse import WarehouseTarget, replace_tables

SALE_ORDER = ("src_file", "src_row", "item_pos")
#: What numbering and the key checks need of a sale.
SALE_KEYS = (*SALE_ORDER, "order_id", "customer_tax_id", "product_id")


class ConstraintViolation(RuntimeError):
    """Raised in strict mode when a check finds violations."""


def number_sales(fact: DataFrame) -> DataFrame:
    """Add ``sale_id``: 1-based position in (src_file, src_row, item_pos) order."""
    return number_rows(fact, list(SALE_ORDER), "sale_id")


def with_sale_ids(fact: DataFrame, numbered: DataFrame) -> DataFrame:
    """The lines of ``fact`` that ``numbered`` has, with their ``sale_id``."""
    return fact.join(numbered.select(*SALE_ORDER, "sale_id"), list(SALE_ORDER)).select(*fact.columns, "sale_id")


def run_checks(dim_customer: DataFrame, dim_product: DataFrame, fact_with_ids: DataFrame,
               dim_customer_raw: DataFrame, dim_product_raw: DataFrame, fact_raw: DataFrame,
               report_folder: str) -> dict[str, int]:
    """Run every check, save its rows under ``report_folder``, and return its violation count."""
    reports = {
        "primary_key": (check_primary_key(dim_customer, dim_product, fact_with_ids), "n_rows"),
        "unique": (check_unique(dim_product, fact_with_ids), "n_rows"),
        "not_null": (check_not_null(dim_customer, dim_product, fact_with_ids), "n_null"),
        "foreign_keys": (check_foreign_keys(fact_with_ids, dim_customer, dim_product), None),
        "types": (check_types(dim_customer_raw, dim_product_raw, fact_raw), None),
    }
    spark = fact_with_ids.sparkSession
    counts = {}
    for name, (df, measure) in reports.items():
        path = f"{report_folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        saved = spark.read.parquet(path)
        if measure:
            counts[name] = int(saved.agg(F.coalesce(F.sum(measure), F.lit(0))).first()[0])
        else:
            counts[name] = saved.count()
    return counts


def load_warehouse(dim_customer: DataFrame, dim_product: DataFrame, fact_with_ids: DataFrame, target: WarehouseTarget,
                   check_counts: dict[str, int], strict: bool = False) -> dict[str, DataFrame]:
    """Replace the warehouse tables (customers, products, then the numbered sales that were checked)."""
    if strict and any(n > 0 for n in check_counts.values()):
        bad = {k: v for k, v in check_counts.items() if v}
        raise ConstraintViolation(f"constraint checks failed, nothing loaded: {bad}")
    tables = {"dim_customer": dim_customer, "dim_product": dim_product, "fact_sales": fact_with_ids}
    replace_tables(tables, target)
    return tables
