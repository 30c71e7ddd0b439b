"""Recognising persons across records, worked by hand on keys made up for the tests."""

import random

from tests import builders as B
from vitrine.operators.identities import customer_identities, smallest_connected_key


def test_records_join_through_chains_of_keys(spark, tmp_path):
    customers = [
        {"cpf": "012.345.678-90", "email": " Ana@X.com "},
        {"cpf": "1234567890", "email": "zoe@x.com"},  # the same tax id without its zero
        {"cpf": "000", "email": "nobody"}, {"cpf": "123456789012", "email": None}, {"cpf": None, "email": None},
        {"cpf": "5", "email": ""},
    ]
    orders = [
        {"pedido_numero": 1, "endereco_entrega_cpf": None, "cliente_email": "ZOE@x.com"},
        {"pedido_numero": 2, "endereco_entrega_cpf": "7", "cliente_email": "ana@x.com"},
        {"pedido_numero": 3, "endereco_entrega_cpf": "", "cliente_email": "guest@x.com", "src_row": 9},
        {"pedido_numero": 3, "endereco_entrega_cpf": "", "cliente_email": "guest@x.com", "src_row": 9},
    ]
    rows = customer_identities(B.customers(spark, customers), B.orders(spark, orders), str(tmp_path)).collect()
    ana = "cpf:00000000007"
    assert sorted((r.kind, r.src_row, r.person_id or "") for r in rows) == [
        ("customer", 2, ana), ("customer", 3, ana), ("customer", 4, ""), ("customer", 5, ""), ("customer", 6, ""),
        ("customer", 7, "cpf:00000000005"), ("order", 2, ana), ("order", 3, ana), ("order", 9, "email:guest@x.com")]


def test_exports_without_rows(spark, tmp_path):
    assert customer_identities(B.customers(spark, []), B.orders(spark, []), str(tmp_path)).count() == 0


def test_long_chains_and_stars_end_at_their_smallest_key(spark, tmp_path):
    names = [f"k{i:03}" for i in range(300)]
    random.Random(5).shuffle(names)
    chain, star = names[:200], names[200:]
    links = [*zip(chain, chain[1:], strict=False), *((star[0], other) for other in star[1:])]
    found = dict(smallest_connected_key(spark.createDataFrame(links, "a string, b string"), str(tmp_path)).collect())
    assert found == {**dict.fromkeys(chain, min(chain)), **dict.fromkeys(star, min(star))}
