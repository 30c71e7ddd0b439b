"""Product dimension: one row per product export row, variants filled from their parent.

A product row is a *parent* when its parent SKU is null or empty. Variants without a name or
category take those of their parent's lookup entry (the last parent row with that SKU in source
order, even when its value is null), one level deep, and placeholders fill what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numbers import parse_whole_text
from vitrine.functions.text import blank_to_null, fill_default, strip_ws
from vitrine.operators.dedup import last_in_source_order
from vitrine.schema import CATEGORY_NOT_FOUND, NAME_NOT_FOUND, PRODUCT_HEADERS
from vitrine.sources.exports import distinct_rows, select_mapped


def product_columns(raw_products: DataFrame) -> DataFrame:
    """The six product columns under their dimension names (values unchanged), one row per source row."""
    return distinct_rows(select_mapped(raw_products, PRODUCT_HEADERS))


def blank_names_to_null(products: DataFrame) -> DataFrame:
    """Empty names and categories become null; white space is not empty."""
    return products.withColumn("name", blank_to_null(F.col("name"))).withColumn(
        "category", blank_to_null(F.col("category")))


def is_parent() -> F.Column:
    return F.col("parent_sku").isNull() | (F.col("parent_sku") == F.lit(""))


def parent_products(products: DataFrame) -> DataFrame:
    """Parent rows: parent SKU null or exactly empty (a value of spaces is not empty)."""
    return products.where(is_parent())


def parent_lookup(products: DataFrame) -> DataFrame:
    """Per parent SKU, the name and category of its last parent row in source order (even if null).

    Columns: sku, name, category, src_file, src_row.
    """
    parents = parent_products(products).select("sku", "name", "category", "src_file", "src_row")
    return last_in_source_order(parents, ["sku"])


def inherit_from_parent(products: DataFrame, columns: tuple[str, ...] = ("name", "category"),
                        lookup: DataFrame | None = None) -> DataFrame:
    """Fill each of ``columns`` that is null from the lookup entry of the row's parent SKU.

    Each column is filled independently and only one level deep (a variant of a variant uses its
    direct parent's entry, which exists only when that parent is a parent row).

    Only rows that miss a value and name a parent look anything up. Every other row gets a join key
    that cannot match (flag false plus its own source position), which spreads parent rows evenly
    over the join instead of sending all of them to the partition of the null key. ``lookup``
    defaults to ``parent_lookup(products)``.
    """
    lookup = (parent_lookup(products) if lookup is None else lookup).select(
        F.lit(True).alias("__lk_flag"), F.col("sku").alias("__lk_key"),
        *[F.col(c).alias(f"__parent_{c}") for c in columns],
    )
    needs = F.col("parent_sku").isNotNull() & F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False))
    keyed = products.withColumn("__flag", needs).withColumn(
        "__key", F.when(needs, F.col("parent_sku")).otherwise(F.concat_ws("\u0000", F.col("src_file"), F.col("src_row").cast("string"))))
    joined = keyed.join(
        lookup, (F.col("__flag") == F.col("__lk_flag")) & (F.col("__key") == F.col("__lk_key")), "left")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"__parent_{c}")))
    return joined.select(*products.columns)


def fill_product_defaults(products: DataFrame) -> DataFrame:
    """Names and categories still missing get the fixed placeholder texts."""
    return products.withColumn("name", fill_default(F.col("name"), NAME_NOT_FOUND)).withColumn(
        "category", fill_default(F.col("category"), CATEGORY_NOT_FOUND))


def stock_quantity(c: F.Column) -> F.Column:
    """Stock text trimmed, read as a whole number with '.' or ',' as decimal mark; other text gives null."""
    return parse_whole_text(F.translate(strip_ws(c), ",", "."), "int")


def finish_dim_product(products: DataFrame, lookup: DataFrame | None = None,
                       keep_source_text: bool = False) -> DataFrame:
    """Inherit, fill placeholders and type the stock of product rows (names already blank-to-null)."""
    filled = fill_product_defaults(inherit_from_parent(products, lookup=lookup))
    return filled.select(
        "product_id", "parent_sku", "sku", "name", "category",
        stock_quantity(F.col("stock_text")).alias("stock_qty"), "src_file", "src_row",
        *(["stock_text"] if keep_source_text else []),
    )


def build_dim_product(raw_products: DataFrame, keep_source_text: bool = False) -> DataFrame:
    """The product dimension: one row per distinct source row; row count equals the distinct source rows.
    ``keep_source_text`` also keeps ``stock_text`` for type checks."""
    return finish_dim_product(blank_names_to_null(product_columns(raw_products)), None, keep_source_text)


def product_ids(raw_products: DataFrame) -> DataFrame:
    """Distinct product ids of the dimension, computed straight from the export (no lookup needed)."""
    return raw_products.select(F.col(PRODUCT_HEADERS["product_id"]).alias("product_id")).where(
        F.col("product_id").isNotNull()).distinct()
