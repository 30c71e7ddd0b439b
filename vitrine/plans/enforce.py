"""Loading a warehouse in which every declared key, required column and reference holds.

Rows that break a constraint go to a quarantine with the first reason that applies. Customers and
products are settled before sales, so a sale whose customer was blocked is blocked too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import quality as Q
from vitrine.plans.load import SALE_ORDER, ConstraintViolation, number_sales
from vitrine.session import materialize
from vitrine.sources.warehouse import WarehouseTarget, replace_tables

NOT_NULL, FOREIGN_KEY, UNIQUE = "not_null", "foreign_key", "unique"


def _any_null(*columns: str) -> Column:
    return reduce(Column.__or__, (F.col(c).isNull() for c in columns))


def judge_customers(dim_customer: DataFrame) -> DataFrame:
    """Add ``reason``: why a customer can't load, or null. Tax ids are already unique."""
    return dim_customer.withColumn("reason", F.when(_any_null("tax_id", "name"), F.lit(NOT_NULL)))


def judge_products(dim_product: DataFrame) -> DataFrame:
    """Add ``reason``; of complete products that share an id or SKU, only one on no earlier row than the others loads."""
    complete = dim_product.withColumn("reason", F.when(_any_null("sku", "name"), F.lit(NOT_NULL)))
    place = F.struct("src_file", "src_row")

    def superseded(key: str) -> Column:
        alone = F.when(F.col(key).isNull(), place)  # rows without a value share it with none
        last = F.max(F.when(F.col("reason").isNull(), place)).over(Window.partitionBy(F.col(key), alone))
        return F.col(key).isNotNull() & (place < last)

    repeated = complete.withColumn("repeated", superseded("product_id") | superseded("sku"))
    return repeated.withColumn("reason", F.coalesce("reason", F.when(F.col("repeated"), F.lit(UNIQUE)))).drop("repeated")


def judge_sales(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reason``, given the customers and products that load. Of lines with one order and product, the first loads.

    Adaptive execution splits a customer or product with a large share of the lines in the joins.
    """
    known = (fact.join(customers.select(F.col("tax_id").alias("customer_tax_id"), F.lit(True).alias("__customer")), "customer_tax_id", "left")
             .join(products.select("product_id", F.lit(True).alias("__product")), "product_id", "left"))
    judged = known.withColumn("reason", F.when(_any_null("customer_tax_id"), F.lit(NOT_NULL)).when(_any_null("__customer", "__product"), F.lit(FOREIGN_KEY)))
    line = Window.partitionBy("order_id", "product_id", F.col("reason").isNull()).orderBy("src_file", "src_row", "item_pos")
    repeated = F.col("order_id").isNotNull() & (F.col("__nth") > 1)
    return judged.withColumn("__nth", F.row_number().over(line)).select(
        *fact.columns, F.coalesce("reason", F.when(repeated, F.lit(UNIQUE))).alias("reason"))


def quarantine(judged: dict[str, DataFrame]) -> DataFrame:
    """(table, src_file, src_row, item_pos, reason) of every blocked row."""
    return reduce(DataFrame.unionByName, (
        rows.where(F.col("reason").isNotNull()).select(
            F.lit(table).alias("table"), "src_file", "src_row",
            (F.col("item_pos") if "item_pos" in rows.columns else F.lit(None).cast("int")).alias("item_pos"), "reason")
        for table, rows in judged.items()))


def enforced_load(dim_customer: DataFrame, dim_product: DataFrame, fact: DataFrame, target: WarehouseTarget, out: str) -> DataFrame:
    """Replace the warehouse tables with the rows that keep every constraint; return the saved quarantine.

    Judged rows are saved under ``out``. Before anything is replaced, the declared checks run on what would
    load; should one find a violation, the load stops and the target keeps its tables. Sales are judged,
    numbered and checked by their keys alone, and whole lines meet the outcome only once, as they load.
    """
    customers = materialize(judge_customers(dim_customer), f"{out}/dim_customer")
    products = materialize(judge_products(dim_product), f"{out}/dim_product")
    kept = {name: rows.where(F.col("reason").isNull()).drop("reason") for name, rows in (("dim_customer", customers), ("dim_product", products))}
    lines = materialize(fact, f"{out}/fact_sales")
    keys = lines.select(*SALE_ORDER, "order_id", "customer_tax_id", "product_id")
    sales = materialize(judge_sales(keys, kept["dim_customer"], kept["dim_product"]), f"{out}/judged_sales")
    numbered = materialize(number_sales(sales.where(F.col("reason").isNull()).drop("reason")), f"{out}/numbered_sales")
    blocked = materialize(quarantine({"dim_customer": customers, "dim_product": products, "fact_sales": sales}), f"{out}/quarantine")
    require_constraints(kept["dim_customer"], kept["dim_product"], numbered)
    kept["fact_sales"] = lines.join(numbered.select(*SALE_ORDER, "sale_id"), list(SALE_ORDER)).select(*lines.columns, "sale_id")
    replace_tables(kept, target)
    return blocked


def require_constraints(dim_customer: DataFrame, dim_product: DataFrame, numbered_sales: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if a key, required column or reference is violated."""
    found = {
        "primary_key": Q.check_primary_key(dim_customer, dim_product, numbered_sales),
        "unique": Q.check_unique(dim_product, numbered_sales),
        "not_null": Q.check_not_null(dim_customer, dim_product, numbered_sales).where("n_null > 0"),
        "foreign_keys": Q.check_foreign_keys(numbered_sales, dim_customer, dim_product),
    }
    if broken := [name for name, rows in found.items() if not rows.isEmpty()]:
        raise ConstraintViolation(f"constraints still violated, nothing loaded: {broken}")
