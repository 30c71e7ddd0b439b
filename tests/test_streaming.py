"""Exactly-once application of order batches and merge-on-read upserts (rows made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from vitrine.operators.products import product_ids
from vitrine.streaming.orders import apply_order_batch, ingested_fact, ingested_rejects, start_order_ingest
from vitrine.streaming.upserts import (
    current_customers, current_products, current_rejects, current_sales, customer_table, merge_customers, merge_orders, merge_products,
    product_table, reject_table, sales_table, start_order_upsert,
)

from tests import builders as B


def _orders(spark, rows):
    return B.orders(spark, [{"pedido_data_criacao": "03/04/2024", **r} for r in rows])


def test_replayed_and_repeated_batches_add_nothing(spark, tmp_path):
    ids = product_ids(B.products(spark, [{"id": 1, "sku": "A"}, {"id": 2, "sku": "B"}]))
    out = str(tmp_path / "out")
    first = _orders(spark, [
        {"pedido_numero": 10, "items_json": '[{"produto_id":1},{"produto_id":2}]', "src_file": "a.xlsx", "src_row": 2},
        {"pedido_numero": 11, "items_json": "junk", "src_file": "a.xlsx", "src_row": 3},
    ])
    apply_order_batch(first, 0, ids, out)
    apply_order_batch(first, 0, ids, out)  # the same batch replayed after a failure
    assert ingested_fact(spark, out).count() == 2
    assert ingested_rejects(spark, out).count() == 1
    # a later batch repeats a whole file and brings one new row
    second = first.unionByName(_orders(spark, [
        {"pedido_numero": 12, "items_json": '[{"produto_id":2}]', "src_file": "b.xlsx", "src_row": 2}]))
    apply_order_batch(second, 1, ids, out)
    fact = ingested_fact(spark, out)
    assert sorted((r.src_file, r.src_row, r.item_pos) for r in fact.collect()) == [
        ("a.xlsx", 2, 0), ("a.xlsx", 2, 1), ("b.xlsx", 2, 0)]
    assert ingested_rejects(spark, out).count() == 1


def test_new_checkpoint_keeps_what_was_applied(spark, tmp_path):
    """Stop, restart, repeated file and new checkpoint with real streams over made-up orders."""
    ids = product_ids(B.products(spark, [{"id": 1, "sku": "A"}]))
    out, incoming = str(tmp_path / "out"), str(tmp_path / "in")

    def deliver_and_run(name: str, row: int, checkpoint: str) -> None:
        _orders(spark, [{"pedido_numero": row, "items_json": '[{"produto_id":1}]', "src_file": name, "src_row": row}]).coalesce(
            1).write.mode("append").parquet(incoming)
        start_order_ingest(spark, incoming, ids, out, str(tmp_path / checkpoint), files_per_trigger=1).awaitTermination()

    deliver_and_run("a.xlsx", 2, "first")
    deliver_and_run("b.xlsx", 3, "first")
    deliver_and_run("a.xlsx", 2, "first")
    deliver_and_run("c.xlsx", 4, "second")
    rows = sorted((r.src_file, r.src_row) for r in ingested_fact(spark, out).collect())
    assert rows == [("a.xlsx", 2), ("b.xlsx", 3), ("c.xlsx", 4)]


def test_customer_upsert_keeps_latest_whatever_the_order(spark, tmp_path):
    older = B.customers(spark, [{"cpf": "1", "nome": "Old", "data_criacao": "01/01/2020", "src_file": "c2.xlsx"}])
    newer = B.customers(spark, [{"cpf": "1", "nome": "New", "data_criacao": "01/01/2023", "src_file": "c1.xlsx"}])
    other = B.customers(spark, [{"cpf": "2", "nome": "Other", "data_criacao": "01/01/2021", "src_file": "c3.xlsx"}])
    path = str(tmp_path / "t")
    for batch in [newer, older, other, newer]:
        merge_customers(batch, customer_table(spark, path))
    rows = current_customers(spark, path).collect()
    assert sorted((r.tax_id, r.name) for r in rows) == [("1", "New"), ("2", "Other")]


def _customer(spark, *tax_ids, file="c1.xlsx"):
    return B.customers(spark, [{"cpf": t, "nome": f"Name {t} {file}", "data_criacao": "01/01/2020", "src_file": file} for t in tax_ids])


def test_unfinished_merge_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    table = customer_table(spark, path)
    merge_customers(_customer(spark, *map(str, range(50))), table)

    # The job dies after writing new buckets, before naming them.
    monkeypatch.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("executor lost")))
    with pytest.raises(RuntimeError):
        table.merge(current_customers(spark, path).limit(3).withColumn("name", F.lit("half")))
    monkeypatch.undo()
    assert current_customers(spark, path).count() == 50
    assert current_customers(spark, path).where("name = 'half'").count() == 0
    assert len(customer_table(spark, path).unused_folders()) == 1

    merge_customers(_customer(spark, "new"), customer_table(spark, path))
    assert current_customers(spark, path).count() == 51


def test_merge_rewrites_only_touched_buckets_and_drops_old_ones(spark, tmp_path):
    path = str(tmp_path / "t")
    table = customer_table(spark, path)
    merge_customers(_customer(spark, *map(str, range(200))), table)
    before = table._newest()[1]
    merge_customers(_customer(spark, "7", file="c2.xlsx"), table)
    after = table._newest()[1]
    assert sum(a != b for a, b in zip(before, after, strict=True)) == 1
    assert current_customers(spark, path).where("name = 'Name 7 c2.xlsx'").count() == 1
    for file in ("c3.xlsx", "c4.xlsx", "c5.xlsx"):
        merge_customers(_customer(spark, *map(str, range(200)), file=file), table)
    folders = list((tmp_path / "t" / "data").iterdir())
    assert len(folders) == 2  # the newest version and the one before it
    assert current_customers(spark, path).count() == 200


def test_product_upsert_inherits_from_the_last_parent(spark, tmp_path):
    path = str(tmp_path / "t")
    first = B.products(spark, [{"id": 1, "sku": "P", "nome": "Old", "categoria_nome_nivel_1": "Cat"}, {"id": 2, "sku": "V", "sku_pai": "P"}])
    second = B.products(spark, [{"id": 3, "sku": "P", "nome": "New", "src_file": "f-001.xlsx"}])
    for batch in (second, first, second):
        merge_products(batch, product_table(spark, path))
    rows = {r.sku: (r.product_id, r.name, r.category) for r in current_products(spark, path).collect()}
    assert rows == {"P": (3, "New", "CATEGORIA NÃO ENCONTRADA"), "V": (2, "New", "CATEGORIA NÃO ENCONTRADA")}


def test_orders_exported_again_replace_their_lines(spark, tmp_path):
    ids = product_ids(B.products(spark, [{"id": 1, "sku": "A"}, {"id": 2, "sku": "B"}]))
    both, one, unknown = '[{"produto_id":1},{"produto_id":2}]', '[{"produto_id":2}]', '[{"produto_id":9}]'
    files = {
        "a.xlsx": [(10, "Pago", both), (11, "Pago", one), (12, "Pago", both), (13, "Pago", one)],
        "b.xlsx": [(10, "Pedido Cancelado", one), (11, "Pago", "junk"), (12, "Pago", unknown), (14, "Pago", both), (14, "Entregue", one)],
        "c.xlsx": [(13, "Pago", "[]")],
    }
    batches = {name: _orders(spark, [
        {"pedido_numero": o, "pedido_situacao": s, "items_json": items, "src_file": name, "src_row": i} for i, (o, s, items) in enumerate(rows, 2)])
        for name, rows in files.items()}
    path = str(tmp_path / "t")
    for name in ("b.xlsx", "c.xlsx", "a.xlsx", "b.xlsx", "a.xlsx"):  # late and repeated files
        merge_orders(batches[name], ids, sales_table(spark, path), reject_table(spark, path))
    found = sorted((r.order_id, r.status, r.product_id, r.src_file, r.src_row, r.item_pos) for r in current_sales(spark, path).collect())
    assert found == [(10, "Pedido Cancelado", 2, "b.xlsx", 2, 0), (11, "Pago", 2, "a.xlsx", 3, 0), (14, "Entregue", 2, "b.xlsx", 6, 0)]
    assert [(r.order_id, r.reason) for r in current_rejects(spark, path).collect()] == [(11, "invalid_json")]


def test_order_upsert_survives_a_stop(spark, tmp_path):
    ids = product_ids(B.products(spark, [{"id": 1, "sku": "A"}]))
    path, incoming = str(tmp_path / "out"), str(tmp_path / "in")
    for name, status, checkpoint in [("a.xlsx", "Pago", "one"), ("c.xlsx", "Entregue", "one"), ("b.xlsx", "Enviado", "two")]:
        _orders(spark, [{"pedido_numero": 1, "pedido_situacao": status, "items_json": '[{"produto_id":1}]', "src_file": name}]).coalesce(
            1).write.mode("append").parquet(incoming)
        start_order_upsert(spark, incoming, ids, path, str(tmp_path / checkpoint), files_per_trigger=1).awaitTermination()
    assert [(r.status, r.src_file) for r in current_sales(spark, path).collect()] == [("Entregue", "c.xlsx")]


def test_a_backlog_of_small_files_is_one_batch(spark, tmp_path):
    """Forty files of one made-up order each: merging them one by one or in small groups would rewrite the table again and again."""
    ids = product_ids(B.products(spark, [{"id": 1, "sku": "A"}]))
    path, incoming = str(tmp_path / "out"), str(tmp_path / "in")
    rows = [{"pedido_numero": i % 30, "items_json": '[{"produto_id":1},{"produto_id":1}]', "src_file": f"{i:02}.xlsx"} for i in range(40)]
    _orders(spark, rows).repartition(40, "src_file").write.partitionBy("src_file").parquet(incoming)
    start_order_upsert(spark, incoming, ids, path, str(tmp_path / "checkpoint")).awaitTermination()
    assert sales_table(spark, path)._newest()[0] == 1
    found = sorted((r.order_id, r.src_file, r.item_pos) for r in current_sales(spark, path).collect())
    assert found == sorted((o, f"{o + 30 if o < 10 else o:02}.xlsx", i) for o in range(30) for i in (0, 1))


def test_ledger_has_few_folders_however_many_files(spark, tmp_path):
    ids = product_ids(B.products(spark, [{"id": 1, "sku": "A"}]))
    batch = _orders(spark, [{"pedido_numero": i, "items_json": '[{"produto_id":1}]', "src_file": f"{i:03}.xlsx"} for i in range(150)])
    for number in (0, 1):  # the second delivery adds nothing
        apply_order_batch(batch, number, ids, str(tmp_path))
    assert len(list(tmp_path.glob("applied/*/batch_id=0/*=*"))) <= 64
    assert ingested_fact(spark, str(tmp_path)).count() == 150
