"""Data-quality checks find planted violations and nothing on clean rows (rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

from vitrine.operators import quality as Q


def test_keys_and_nulls(spark):
    cust = spark.createDataFrame([("1", "a"), ("1", "b"), (None, "c"), ("2", None)], "tax_id string, name string")
    prod = spark.createDataFrame([(1, "S", "n"), (2, "S", "m"), (3, "T", None)], "product_id long, sku string, name string")
    fact = spark.createDataFrame([(1, 10, 1, "1"), (2, 10, 1, "9"), (3, 11, None, None)],
                                 "sale_id long, order_id long, product_id long, customer_tax_id string")
    pk = {(r.table, r.key_value): r.n_rows for r in Q.check_primary_key(cust, prod, fact).collect()}
    assert pk == {("dim_customer", "1"): 2, ("dim_customer", None): 1}
    uq = {(r.table, r.key_value): r.n_rows for r in Q.check_unique(prod, fact).collect()}
    assert uq == {("dim_product", "S"): 2, ("fact_sales", "10|1"): 2}
    nn = {(r.table, r.column): r.n_null for r in Q.check_not_null(cust, prod, fact).collect()}
    assert nn == {("dim_customer", "name"): 1, ("dim_product", "sku"): 0, ("dim_product", "name"): 1,
                  ("fact_sales", "order_id"): 0, ("fact_sales", "customer_tax_id"): 1, ("fact_sales", "product_id"): 1}


def test_foreign_keys(spark):
    fact = spark.createDataFrame([("f", 2, 0, "1", 1), ("f", 3, 0, "01", 5), ("f", 4, 0, None, None)],
                                 "src_file string, src_row int, item_pos int, customer_tax_id string, product_id long")
    cust = spark.createDataFrame([("1",)], "tax_id string")
    prod = spark.createDataFrame([(1,)], "product_id long")
    got = {(r.src_row, r.fk, r.value) for r in Q.check_foreign_keys(fact, cust, prod).collect()}
    assert got == {(3, "customer", "01"), (3, "product", "5")}


def test_types(spark):
    cust = spark.createDataFrame(
        [("f", 2, "123456789012", "sp", "0123-456", None, "31/02/1990", dt.datetime(2020, 1, 1), "01/01/2020"),
         ("f", 3, "1", "SPX", "1", dt.date(2000, 1, 1), "01/01/2000", None, " ")],
        "src_file string, src_row int, tax_id string, state string, postal_code string, birth_date date, "
        "birth_text string, created_at timestamp, created_text string")
    prod = spark.createDataFrame([("f", 2, None, "abc"), ("f", 3, 5, "5,0")],
                                 "src_file string, src_row int, stock_qty int, stock_text string")
    amounts = ["subtotal", "shipping_fee", "discount", "total", "weight", "quantity", "sale_price", "promo_price",
               "cost_price"]
    cols = ", ".join(f"{c} decimal(18,4), raw_{c} string" for c in amounts)
    vals = []
    for c in amounts:
        vals += [Decimal("1") if c != "total" else None, "1" if c != "total" else "1.234,56"]
    fact = spark.createDataFrame([("f", 2, 0, "12345678901", "123456789", *vals)],
                                 f"src_file string, src_row int, item_pos int, customer_tax_id string, "
                                 f"ship_postal_code string, {cols}")
    got = {(r.table, r.column, r.raw_value) for r in Q.check_types(cust, prod, fact).collect()}
    assert got == {("dim_customer", "tax_id", "123456789012"), ("dim_customer", "state", "SPX"),
                   ("dim_customer", "birth_date", "31/02/1990"), ("fact_sales", "ship_postal_code", "123456789"),
                   ("fact_sales", "total", "1.234,56"), ("dim_product", "stock_qty", "abc")}


def test_one_parse_gives_lines_and_rejects(spark):
    """Made-up orders: whole, broken, empty, and cut short after one or no item."""
    from tests import builders as B
    from vitrine.operators.sales import lines_and_rejects
    items = ['[{"produto_id":1},{"produto_id":2}]', "junk", "[]", '[{"produto_id":3},4]', "[5]"]
    parsed = lines_and_rejects(B.orders(spark, [{"pedido_numero": i, "pedido_data_criacao": "03/04/2024", "items_json": j} for i, j in enumerate(items)])).collect()
    assert sorted((r.order_id, r.item_pos, r.product_id) for r in parsed if r.item_pos is not None) == [(0, 0, 1), (0, 1, 2), (3, 0, 3)]
    assert sorted((r.order_id, r.reason, r.payload) for r in parsed if r.rejected) == [
        (1, "invalid_json", "junk"), (3, "non_object_item", items[3]), (4, "non_object_item", "[5]")]
