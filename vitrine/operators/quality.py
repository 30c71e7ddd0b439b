"""Declared warehouse constraints, checked as data-quality jobs.

Spark tables carry no enforced keys, so each constraint becomes a query that returns its
violations; loading can then report them or stop (strict mode). All checks are aggregations or
anti joins on the key columns only, so they shuffle narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip_ws
from vitrine.schema import FIXED_WIDTH, ITEM_PRICES, ORDER_AMOUNTS, PRIMARY_KEYS, REQUIRED_COLUMNS, UNIQUE_KEYS

VIOLATION_COLUMNS = ["table", "key_value", "n_rows"]


def _as_text(c: Column) -> Column:
    return c.cast("string")


def primary_key_violations(table: str, df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or appear on more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table).alias("table"), _as_text(F.col(key)).alias("key_value"), "n_rows")


def check_primary_key(dim_customer: DataFrame, dim_product: DataFrame, fact_with_ids: DataFrame) -> DataFrame:
    """Primary keys: customer tax id, product id and sale id must be present and unique."""
    tables = {"dim_customer": dim_customer, "dim_product": dim_product, "fact_sales": fact_with_ids}
    parts = [primary_key_violations(t, tables[t], k) for t, k in PRIMARY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_violations(table: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Key values (without nulls) found on more than one row; several columns are joined by '|'."""
    present = df.where(F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)) == F.lit(False))
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    value = _as_text(F.col(keys[0])) if len(keys) == 1 else F.concat_ws("|", *[_as_text(F.col(k)) for k in keys])
    return counts.select(F.lit(table).alias("table"), value.alias("key_value"), "n_rows")


def check_unique(dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Unique keys: product SKU, and (order number, product id) on sales lines."""
    tables = {"dim_product": dim_product, "fact_sales": fact}
    parts = [unique_violations(t, tables[t], keys) for t, keys in UNIQUE_KEYS.items()]
    return parts[0].unionByName(parts[1])


def check_not_null(dim_customer: DataFrame, dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Null counts of the six required columns: one small aggregation per table, then unpivoted."""
    tables = {"dim_customer": dim_customer, "dim_product": dim_product, "fact_sales": fact}
    parts = []
    for table, df in tables.items():
        cols = [c for t, c in REQUIRED_COLUMNS if t == table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).cast("long").alias("n_null"))
            for c in cols])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_amount_audit(orders: DataFrame, lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """(src_file, src_row, order_id, check, expected, found): orders whose amounts are unreadable or don't add up.

    ``orders`` are typed order rows, ``lines`` all their typed items. ``unreadable``: no total or shipping fee, so the
    order has no revenue. ``total``: it isn't subtotal plus shipping less discount. ``items``: the subtotal isn't
    the sum of the items' prices. The last two are skipped where an amount is missing.
    """
    position = ["src_file", "src_row"]
    price = F.col("quantity").cast("decimal(10,0)") * F.col("sale_price")
    sums = lines.groupBy(*position).agg(F.sum(price).alias("priced"), F.count_if(price.isNull()).alias("unpriced"))
    amounts = orders.select(*position, "order_id", "subtotal", "shipping_fee", "discount", "total").join(sums, position, "left")

    def failed(check: str, condition: Column, expected: Column, found: Column) -> Column:
        money = "decimal(38,4)"
        return F.when(condition, F.struct(F.lit(check).alias("check"), expected.cast(money).alias("expected"), found.cast(money).alias("found")))

    def differs(expected: Column, found: Column) -> Column:
        return F.abs(expected - found) > F.lit(tolerance).cast("decimal(18,4)")

    owed, nothing = F.col("subtotal") + F.col("shipping_fee") - F.col("discount"), F.lit(None)
    checks = F.array_compact(F.array(
        failed("unreadable", F.col("total").isNull() | F.col("shipping_fee").isNull(), nothing, nothing),
        failed("total", differs(owed, F.col("total")), owed, F.col("total")),
        failed("items", (F.col("unpriced") == 0) & differs(F.col("priced"), F.col("subtotal")), F.col("priced"), F.col("subtotal"))))
    return amounts.select(*position, "order_id", F.explode(checks).alias("c")).select(*position, "order_id", "c.*")


def check_foreign_keys(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales lines whose customer tax id or product id has no row in its dimension (null keys are
    not checked); such lines stay in the fact.

    One pass over the fact: left joins to the distinct keys of each dimension (so no line is
    multiplied) mark the missing references, and each line emits one row per missing reference.
    Adaptive execution splits a hot key (a reseller's tax id) in the joins.
    """
    key = ["src_file", "src_row", "item_pos"]
    customers = dim_customer.select(F.col("tax_id").alias("customer_tax_id"), F.lit(True).alias("__c")).distinct()
    products = dim_product.select("product_id", F.lit(True).alias("__p")).distinct()
    marked = (fact.select(*key, "customer_tax_id", "product_id")
              .join(customers, "customer_tax_id", "left").join(products, "product_id", "left"))
    missing = F.array_compact(F.array(
        F.when(F.col("customer_tax_id").isNotNull() & F.col("__c").isNull(),
               F.struct(F.lit("customer").alias("fk"), F.col("customer_tax_id").alias("value"))),
        F.when(F.col("product_id").isNotNull() & F.col("__p").isNull(),
               F.struct(F.lit("product").alias("fk"), _as_text(F.col("product_id")).alias("value"))),
    ))
    rows = marked.select(*key, F.explode(missing).alias("m"))
    return rows.select(*key, F.col("m.fk").alias("fk"), F.col("m.value").alias("value"))


def _present(raw: Column) -> Column:
    return raw.isNotNull() & (strip_ws(raw) != "")


TYPE_VIOLATION_COLUMNS = ["table", "column", "src_file", "src_row", "item_pos", "raw_value"]


def _violations(df: DataFrame, table: str, checks: list[tuple[str, Column, Column]], has_item: bool) -> DataFrame:
    """One pass over ``df``: each row carries the array of its failed checks, which is exploded."""
    found = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(column).alias("column"), raw.cast("string").alias("raw_value")))
        for column, bad, raw in checks]))
    rows = df.select("src_file", "src_row", (F.col("item_pos") if has_item else F.lit(None).cast("int")).alias(
        "item_pos"), F.explode(found).alias("v"))
    return rows.select(F.lit(table).alias("table"), F.col("v.column").alias("column"), "src_file", "src_row",
                       "item_pos", F.col("v.raw_value").alias("raw_value"))


def check_types(dim_customer_raw: DataFrame, dim_product_raw: DataFrame, fact_raw: DataFrame) -> DataFrame:
    """Values that do not fit the declared types.

    * length: fixed-width codes longer than declared;
    * parsing: a present source value (not null, JSON null or blank) whose typed value is null.

    ``dim_customer_raw`` is the customer dimension with ``birth_text`` and ``created_text``;
    ``dim_product_raw`` the product dimension with ``stock_text``; ``fact_raw`` the fact with
    ``raw_<column>`` source text of every parsed number. Each table is read once.
    """
    checks: dict[str, list[tuple[str, Column, Column]]] = {"dim_customer": [], "dim_product": [], "fact_sales": []}
    for table, column, width in FIXED_WIDTH:
        checks[table].append((column, F.length(column) > width, F.col(column)))
    for c in (*ORDER_AMOUNTS, "quantity", *ITEM_PRICES):
        raw = F.col(f"raw_{c}")
        checks["fact_sales"].append((c, _present(raw) & F.col(c).isNull(), raw))
    checks["dim_product"].append(("stock_qty", _present(F.col("stock_text")) & F.col("stock_qty").isNull(),
                                  F.col("stock_text")))
    for c, raw in (("birth_date", "birth_text"), ("created_at", "created_text")):
        checks["dim_customer"].append((c, _present(F.col(raw)) & F.col(c).isNull(), F.col(raw)))
    tables = {"dim_customer": dim_customer_raw, "dim_product": dim_product_raw, "fact_sales": fact_raw}
    parts = [_violations(tables[t], t, checks[t], t == "fact_sales") for t in ("dim_customer", "dim_product",
                                                                              "fact_sales")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
