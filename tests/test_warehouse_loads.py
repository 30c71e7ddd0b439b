"""Loads that report, stop at or quarantine broken constraints; all rows are made up for the tests."""

import pytest

from tests import builders as B
from vitrine.plans import enforce, jobs
from vitrine.plans.load import ConstraintViolation
from vitrine.sources.warehouse import LOAD_ORDER, WarehouseTarget

CUSTOMERS = [{"cpf": "1", "nome": "Ana"}, {"cpf": "2", "nome": None}, {"cpf": None, "nome": "No id"}, {"cpf": "3", "nome": ""}]
PRODUCTS = [
    {"id": 1, "sku": "A", "nome": "a"},  # same SKU as the next
    {"id": 2, "sku": "A", "nome": "a"},  # same id as the next, which blocks both
    {"id": 2, "sku": "B", "nome": "b"},
    {"id": 3, "sku": None, "nome": "c"}, {"id": 4, "sku": "D", "nome": "d"},
]


def order(number, tax_id, *products):
    items = ",".join(f'{{"produto_id":{p}}}' for p in products)
    return {"pedido_numero": number, "endereco_entrega_cpf": tax_id, "pedido_data_criacao": "03/04/2024", "items_json": f"[{items}]"}


ORDERS = [order(10, "1", 2, 4, 4), order(11, None, 1), order(12, "2", 2), order(13, "3", 1, 2), order(10, "1", 2), order(14, "1", 3, 4)]


def save(spark, folder, customers, products, orders):
    for name, rows in (("customers", B.customers(spark, customers)), ("products", B.products(spark, products)), ("orders", B.orders(spark, orders))):
        rows.write.parquet(f"{folder}/raw_{name}.parquet")
    return str(folder)


def test_blocked_and_loaded_rows_add_up(spark, tmp_path):
    folder = save(spark, tmp_path / "in", CUSTOMERS, PRODUCTS, ORDERS)
    target = WarehouseTarget(root=str(tmp_path / "out"))
    blocked = jobs.enforced_warehouse_load(spark, folder, target).collect()
    assert sorted((r.table, r.src_row, r.item_pos or 0, r.reason) for r in blocked) == [
        ("dim_customer", 3, 0, "not_null"), ("dim_customer", 4, 0, "not_null"),
        ("dim_product", 2, 0, "unique"), ("dim_product", 3, 0, "unique"), ("dim_product", 5, 0, "not_null"),
        ("fact_sales", 2, 2, "unique"),  # product 4 twice in one order
        ("fact_sales", 3, 0, "not_null"), ("fact_sales", 4, 0, "foreign_key"), ("fact_sales", 5, 0, "foreign_key"),
        ("fact_sales", 6, 0, "unique"),  # the order was exported again
        ("fact_sales", 7, 0, "foreign_key")]
    tables = {name: target.read(spark, name).count() for name in LOAD_ORDER}
    assert tables == {"dim_customer": 2, "dim_product": 2, "fact_sales": 4}
    assert sum(tables.values()) + len(blocked) == 4 + 5 + 10
    assert sorted(r.sale_id for r in target.read(spark, "fact_sales").collect()) == [1, 2, 3, 4]


def test_violation_left_after_judging_keeps_the_previous_tables(spark, tmp_path, monkeypatch):
    target = WarehouseTarget(root=str(tmp_path / "out"))
    good = save(spark, tmp_path / "good", CUSTOMERS[:1], PRODUCTS[2:3], [order(1, "1", 2)])
    jobs.enforced_warehouse_load(spark, good, target)
    monkeypatch.setattr(enforce, "judge_customers", lambda rows: rows.selectExpr("*", "cast(null as string) as reason"))
    with pytest.raises(ConstraintViolation, match="not_null"):
        jobs.enforced_warehouse_load(spark, save(spark, tmp_path / "bad", CUSTOMERS, PRODUCTS, ORDERS), target)
    assert [target.read(spark, name).count() for name in LOAD_ORDER] == [1, 1, 1]


def test_strict_load_stops_before_writing(spark, tmp_path):
    target = WarehouseTarget(root=str(tmp_path / "out"))
    good = save(spark, tmp_path / "good", CUSTOMERS[:1], PRODUCTS[2:3], [order(1, "1", 2)])
    assert {r.table: r.n_rows for r in jobs.load_warehouse(spark, good, strict=True, target=target).collect()} == dict.fromkeys(LOAD_ORDER, 1)
    bad = save(spark, tmp_path / "bad", CUSTOMERS, PRODUCTS, ORDERS)
    with pytest.raises(ConstraintViolation):
        jobs.load_warehouse(spark, bad, strict=True, target=target)
    assert target.read(spark, "fact_sales").count() == 1
    jobs.load_warehouse(spark, bad, target=target)  # by default violations are only reported
    assert target.read(spark, "fact_sales").count() == 10


def test_sales_are_judged_by_their_keys_alone(spark, tmp_path, monkeypatch):
    judge, seen = enforce.judge_sales, []
    monkeypatch.setattr(enforce, "judge_sales", lambda fact, *known: seen.append(fact.columns) or judge(fact, *known))
    target = WarehouseTarget(root=str(tmp_path / "out"))
    jobs.enforced_warehouse_load(spark, save(spark, tmp_path / "in", CUSTOMERS[:1], PRODUCTS[2:3], [order(1, "1", 2)]), target)
    assert seen == [["src_file", "src_row", "item_pos", "order_id", "customer_tax_id", "product_id"]]
    assert "ship_name" in target.read(spark, "fact_sales").columns
