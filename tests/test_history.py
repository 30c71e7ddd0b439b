"""Customers over time and amounts that don't add up, worked by hand on rows made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from tests import builders as B
from vitrine.operators.quality import order_amount_audit
from vitrine.operators.sales import item_lines_from, prepared_orders


def test_audit_lists_every_failed_check(spark):
    def order(number, subtotal, fee, discount, total, items):
        return {"pedido_numero": number, "pedido_valor_subtotal": subtotal, "pedido_valor_envio": fee, "pedido_valor_desconto": discount,
                "pedido_valor_total": total, "items_json": items, "pedido_data_criacao": "never" if number == 3 else "03/04/2024"}

    item = '[{"quantidade":2,"preco_venda":"5,00"}]'
    prepared = prepared_orders(B.orders(spark, [
        order(1, "10", "2", "1", "11,01", item), order(2, "10", "2", "1", "11,02", item), order(3, "9", "2", "0", "99", item),
        order(4, "x", None, "0", "5", item), order(5, "7", "0", "0", "7", "[]"), order(6, "7", "0", "0", "7", '[{"quantidade":null,"preco_venda":1}]')]))
    found = order_amount_audit(prepared, item_lines_from(prepared, any_date=True)).collect()
    assert sorted((r.order_id, r.check, r.expected, r.found) for r in found) == [
        (2, "total", D(11), D("11.02")), (3, "items", D(10), D(9)), (3, "total", D(11), D(99)), (4, "unreadable", None, None)]
