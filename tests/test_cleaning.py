"""Hand-worked cleaning cases: product inheritance, customer dedup, item arrays and rejects.
All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from vitrine.operators.customers import build_dim_customer
from vitrine.operators.products import build_dim_product, parent_lookup, product_columns, product_ids
from vitrine.operators.sales import build_fact_sales, item_lines, orphan_lines, prepared_orders

from tests import builders as B

NAME_NF, CAT_NF = "NOME NÃO ENCONTRADO", "CATEGORIA NÃO ENCONTRADA"


def product_rows():
    return [
        {"id": 1, "sku_pai": None, "sku": "A", "nome": "Old shirt", "categoria_nome_nivel_1": "Tops",
         "estoque_quantidade": "12"},
        {"id": 2, "sku_pai": "A", "sku": "A-P", "nome": None, "categoria_nome_nivel_1": "",
         "estoque_quantidade": "5.0"},
        {"id": 3, "sku_pai": "", "sku": "A", "nome": "Shirt", "categoria_nome_nivel_1": None,
         "estoque_quantidade": "5,0"},
        {"id": 4, "sku_pai": "A", "sku": "A-M", "nome": "Own name", "categoria_nome_nivel_1": "Sale",
         "estoque_quantidade": "-2"},
        {"id": 5, "sku_pai": "Z", "sku": "Z-P", "nome": None, "categoria_nome_nivel_1": None,
         "estoque_quantidade": "5.5"},
        {"id": 6, "sku_pai": "A-M", "sku": "A-M-1", "nome": "", "categoria_nome_nivel_1": None,
         "estoque_quantidade": None},
        {"id": 7, "sku_pai": None, "sku": "B", "nome": "Cap", "categoria_nome_nivel_1": "Hats",
         "estoque_quantidade": "x"},
        {"id": 8, "sku_pai": "B", "sku": "B-1", "nome": None, "categoria_nome_nivel_1": None,
         "estoque_quantidade": " 3 "},
        {"id": 9, "sku_pai": " ", "sku": "C", "nome": None, "categoria_nome_nivel_1": None},
    ]


def test_product_dimension_inherits_one_level(spark):
    raw = B.products(spark, product_rows())
    # the same source row delivered twice counts once
    raw = raw.unionByName(raw.where("id = 7"))
    dim = {r.product_id: r for r in build_dim_product(raw).collect()}
    assert len(dim) == 9
    assert (dim[1].name, dim[1].category) == ("Old shirt", "Tops")
    assert (dim[2].name, dim[2].category) == ("Shirt", CAT_NF)  # last parent 'A' wins, even its null
    assert (dim[3].name, dim[3].category) == ("Shirt", CAT_NF)
    assert (dim[4].name, dim[4].category) == ("Own name", "Sale")
    assert (dim[5].name, dim[5].category) == (NAME_NF, CAT_NF)  # parent not exported
    assert (dim[6].name, dim[6].category) == (NAME_NF, CAT_NF)  # variant of a variant: one level only
    assert (dim[8].name, dim[8].category) == ("Cap", "Hats")
    assert (dim[9].name, dim[9].category) == (NAME_NF, CAT_NF)  # a parent SKU of spaces is not empty
    assert [dim[i].stock_qty for i in range(1, 10)] == [12, 5, 5, -2, None, None, None, 3, None]


def test_parent_lookup_takes_last_row_even_if_null(spark):
    cols = product_columns(B.products(spark, product_rows()))
    from vitrine.operators.products import blank_names_to_null
    lk = {r.sku: r for r in parent_lookup(blank_names_to_null(cols)).collect()}
    assert set(lk) == {"A", "B"}
    assert (lk["A"].name, lk["A"].category, lk["A"].src_row) == ("Shirt", None, 4)


def customer_rows():
    return [
        {"cpf": "00000000001", "nome": "First", "data_nascimento": "03/04/2000", "data_criacao": "01/01/2020",
         "src_file": "c-001.xlsx"},
        {"cpf": "00000000001", "nome": "Newer", "data_nascimento": "03/04/2000", "data_criacao": "01/01/2023",
         "src_file": "c-002.xlsx"},
        {"cpf": "00000000002", "nome": "Bad date", "data_nascimento": "31/02/2000", "data_criacao": "01/01/2021"},
        {"cpf": None, "nome": "No id A", "data_criacao": "01/01/2021", "src_file": "c-001.xlsx", "src_row": 9},
        {"cpf": None, "nome": "No id B", "data_criacao": "01/01/2022", "src_file": "c-002.xlsx", "src_row": 9},
        {"cpf": "", "nome": "Empty id", "data_nascimento": "21/08/96 ", "data_criacao": "2021-05-06 10:00:00"},
    ]


def test_customer_dimension_first_and_latest(spark):
    raw = B.customers(spark, customer_rows())
    first = {r.tax_id: r for r in build_dim_customer(raw).collect()}
    assert first["00000000001"].name == "First"
    assert first[None].name == "No id A"
    assert first["00000000002"].birth_date is None
    assert first["00000000001"].birth_date == dt.date(2000, 4, 3)
    assert first[""].birth_date == dt.date(1996, 8, 21)
    assert first[""].created_at == dt.datetime(2021, 5, 6, 10)
    latest = {r.tax_id: r for r in build_dim_customer(raw, keep="latest").collect()}
    assert latest["00000000001"].name == "Newer"
    assert latest[None].name == "No id B"
    assert len(first) == len(latest) == 4


ITEM_CASES = [
    # (items_json, date text, expected lines as (product_id, quantity, sale_price), reject reason)
    ('[{"produto_id":1,"quantidade":2,"preco_venda":"49,9"},{"produto_id":2}]', "03/04/2024",
     [(1, 2, Decimal("49.9")), (2, 1, Decimal("0"))], None),
    ('[{"produto_id":1,"quantidade":null}]', "03/04/2024", [(1, None, Decimal("0"))], None),
    ('[{"produto_id":999},{"produto_id":7}]', "03/04/2024", [(7, 1, Decimal("0"))], None),
    ('[{"produto_id":1},{"produto_id":1}]', "03/04/2024", [(1, 1, Decimal("0")), (1, 1, Decimal("0"))], None),
    ('[{"produto_id":1},5,{"produto_id":2}]', "03/04/2024", [(1, 1, Decimal("0"))], "non_object_item"),
    ("[]", "03/04/2024", [], None),
    ('{"produto_id":1}', "03/04/2024", [], "invalid_json"),
    ('[{"produto_id":1', "03/04/2024", [], "invalid_json"),
    (None, "03/04/2024", [], "invalid_json"),
    ("[{'produto_id':1}]", "03/04/2024", [], "invalid_json"),
    ('[{"produto_id":1}]xyz', "03/04/2024", [], "invalid_json"),
    ('[{"produto_id":1}]', "junk", [], "invalid_date"),
    ("[]", "junk", [], "invalid_date"),
    ('[{"produto_id":1}]', None, [(1, 1, Decimal("0"))], None),
    ('[{"produto_id":"2.0","quantidade":"3","preco_venda":36.699999999999996}]', "",
     [(2, 3, Decimal("36.7"))], None),
    ('[{"produto_id":"2.5"},{}]', "03/04/2024", [], None),
]


def test_items_lines_and_rejects(spark):
    prods = B.products(spark, [{"id": i, "sku": f"S{i}"} for i in (1, 2, 7)])
    rows = [{"pedido_numero": 100 + i, "items_json": j, "pedido_data_criacao": d, "src_row": i + 2}
            for i, (j, d, _, _) in enumerate(ITEM_CASES)]
    raw = B.orders(spark, rows)
    fact, rejects = build_fact_sales(raw, product_ids(prods))
    lines = {}
    for r in fact.orderBy("src_row", "item_pos").collect():
        lines.setdefault(r.src_row, []).append((r.product_id, r.quantity, r.sale_price))
    reasons = {r.src_row: r.reason for r in rejects.collect()}
    for i, (_, _, want_lines, want_reason) in enumerate(ITEM_CASES):
        got = [(p, q, None if s is None else s.normalize()) for p, q, s in lines.get(i + 2, [])]
        want = [(p, q, None if s is None else s.normalize()) for p, q, s in want_lines]
        assert got == want, ITEM_CASES[i]
        assert reasons.get(i + 2) == want_reason, ITEM_CASES[i]
    # the law: kept lines plus orphans are all item lines
    all_lines = item_lines(raw)
    assert fact.count() + orphan_lines(all_lines, product_ids(prods)).count() == all_lines.count()
    # '{}' is an item, product id '2.5' is not whole
    empty_obj = [r for r in all_lines.collect() if r.src_row == len(ITEM_CASES) + 1]
    assert [(r.item_pos, r.product_id, r.quantity) for r in empty_obj] == [(0, None, 1), (1, None, 1)]


def test_parse_counts(spark):
    raw = B.orders(spark, [{"pedido_numero": 1, "items_json": '[{"a":1},{}, 5, {"b":2}]'},
                           {"pedido_numero": 2, "items_json": "[]"}, {"pedido_numero": 3, "items_json": ""}])
    got = {r.order_id: (r.is_array, r.n_elements, r.n_objects) for r in prepared_orders(raw).collect()}
    assert got == {1: (True, 4, 2), 2: (True, 0, 0), 3: (False, None, None)}
