"""Hand-worked report cases on a small invented fact (as_of 15 January 2024, 12:00 UTC)."""

import datetime as dt
from decimal import Decimal

import pytest

from tests import builders
from vitrine.operators import customers as C
from vitrine.operators import reports as R
from vitrine.plans import jobs
from vitrine.plans.dashboard import sales_dashboard
from vitrine.schema import FACT_SALES_SCHEMA

AS_OF = dt.datetime(2024, 1, 15, 12, 0)

# order, tax id, status, payment, total, shipping, created_at, product, quantity -- made up for the tests
LINES = [
    (10, "c1", "Pago", "MercadoPago V1", "110", "10", dt.datetime(2024, 1, 5), "Shirt", 1),
    (10, "c1", "Pago", "MercadoPago V1", "110", "10", dt.datetime(2024, 1, 5), "Cap", 5),
    (11, "c1", None, "Mercado Pago", "220", "20", dt.datetime(2024, 1, 20), "Shirt", 2),
    (12, "c2", "Pago", "Pix", "50", None, dt.datetime(2024, 1, 7), "Bag", 1),
    (13, "c2", "Pedido Cancelado", "Pix", "999", "0", dt.datetime(2024, 1, 8), "Cap", 9),
    (14, None, "Pago", None, "160", "10", dt.datetime(2023, 12, 31), "Cap", 3),
    (15, "c3", "Pago", "Pix", "70", "0", dt.datetime(2023, 1, 15, 11, 59, 59), "Cap", 1),
    (16, "c3", "Pago", "Pix", "40", "0", dt.datetime(2023, 1, 15, 12, 0, 0), "Cap", 1),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = []
    item_pos = {}
    for i, (order, tax, status, pay, total, ship, created, product, qty) in enumerate(LINES):
        pos = item_pos.get(order, 0)
        item_pos[order] = pos + 1
        values = {
            "order_id": order, "customer_tax_id": tax, "status": status, "payment_method": pay,
            "shipping_method": "Expresso", "total": Decimal(total), "shipping_fee": None if ship is None else Decimal(ship),
            "created_at": created, "ship_name": f"name-{tax}", "ship_phone": None, "product_id": 1,
            "product_name": product, "quantity": qty, "src_file": "p-000.xlsx", "src_row": 2 + order, "item_pos": pos,
        }
        rows.append(tuple(values.get(f.name) for f in FACT_SALES_SCHEMA.fields))
    return spark.createDataFrame(rows, FACT_SALES_SCHEMA)


@pytest.fixture(scope="module")
def orders(fact):
    return R.reporting_orders(fact, AS_OF)


def test_reporting_orders_cutoff_and_first_line(orders):
    got = {r.order_id: r for r in orders.collect()}
    assert sorted(got) == [10, 11, 12, 14, 16]  # 13 cancelled, 15 one second before the cutoff
    assert got[10].product_name == "Shirt" and got[10].net_revenue == Decimal("100")
    assert got[12].net_revenue is None


def test_kpi_cards(orders, fact):
    assert R.kpi_cards(orders, R.units_by_month(R.line_rollup(fact)), AS_OF).collect() == \
        R.kpi_cards_from_fact(fact, AS_OF).collect()
    k = R.kpi_cards_from_fact(fact, AS_OF).first()
    assert (k.revenue_current, k.revenue_previous, k.revenue_change_pct) == (Decimal("300"), Decimal("150"), 100.0)
    assert (k.orders_current, k.orders_previous, k.orders_change_pct) == (3, 1, 200.0)
    assert (k.ticket_current, k.ticket_previous) == (100.0, 150.0)
    assert round(k.ticket_change_pct, 2) == -33.33
    assert (k.units_current, k.units_previous, k.units_change_pct) == (9, 3, 200.0)


def test_grouped_reports(orders, fact):
    assert {r.month: r.revenue for r in R.revenue_by_month(orders).collect()} == {
        "2023/01": Decimal("40"), "2023/12": Decimal("150"), "2024/01": Decimal("300")}
    assert {r.payment_method: r.revenue for r in R.revenue_by_payment(orders, AS_OF).collect()} == {
        "Mercado Pago": Decimal("300"), "Pix": Decimal("0")}
    assert [(r.rank, r.product_name, r.n_orders) for r in
            R.top_products(R.product_frequency(orders, AS_OF)).orderBy("rank").collect()] == [
        (1, "Shirt", 2), (2, "Bag", 1)]
    by_units = R.top_products_by_units(fact, AS_OF).orderBy("rank").collect()
    assert [(r.product_name, r.units) for r in by_units] == [("Cap", 5), ("Shirt", 3), ("Bag", 1)]


def test_customer_summary(orders):
    got = {r.customer_tax_id: r for r in R.customer_summary(orders).collect()}
    assert set(got) == {"c1", "c2", "c3"}
    c1, c2, c3 = got["c1"], got["c2"], got["c3"]
    assert (c1.total_spent, c1.n_orders, c1.avg_ticket, c1.last_purchase) == (Decimal("300"), 2, 150.0, "05/01/2024")
    assert (c3.total_spent, c3.n_orders, c3.avg_ticket, c3.last_purchase) == (Decimal("40"), 1, 40.0, "15/01/2023")
    assert (c2.total_spent, c2.n_orders, c2.avg_ticket, c2.last_purchase) == (Decimal("0"), 0, None, "07/01/2024")
    latest = {r.customer_tax_id: r.last_purchase for r in R.customer_summary(orders, "latest").collect()}
    assert latest["c1"] == "20/01/2024"
    top = R.top_customers(R.customer_summary(orders)).orderBy("rank").collect()
    assert [(t.rank, t.total_spent_brl, t.avg_ticket_brl) for t in top] == [
        (1, "R$ 300,00", "R$ 150,00"), (2, "R$ 40,00", "R$ 40,00"), (3, "R$ 0,00", None)]


def test_sales_goal(orders):
    g = R.sales_goal(orders, AS_OF).first()
    assert (g.pct_of_goal, g.gap_pct, g.band_floor) == (3.0, -97.0, 0)


def test_empty_month_gives_zeros(orders, fact):
    later = dt.datetime(2030, 1, 15, 12)
    k = R.kpi_cards_from_fact(fact, later).first()
    assert (k.revenue_current, k.orders_current, k.ticket_current, k.units_current) == (Decimal("0"), 0, 0.0, 0)
    assert k.revenue_change_pct == 0.0


def test_history_and_monthly_change(fact, orders):
    hist = {r.month: r for r in R.kpi_history(fact).collect()}
    assert hist["2024/01"].revenue == Decimal("300") and hist["2024/01"].units == 9
    assert hist["2024/01"].revenue_change_pct == 100.0
    assert hist["2023/01"].orders == 2 and hist["2023/01"].revenue_change_pct == 0.0
    change = {r.month: r for r in R.monthly_revenue_change(orders).collect()}
    assert change["2023/12"].previous_revenue == Decimal("0") and change["2023/12"].change_pct == 0.0
    assert change["2024/01"].previous_revenue == Decimal("150")


def test_shares_and_ranks(spark, orders):
    pay = R.revenue_by_payment(orders, AS_OF)
    ship = R.shipping_mix(orders, AS_OF)
    shares = {(r.kind, r.value): r.pct for r in R.category_share(pay, ship).collect()}
    assert shares[("payment", "Mercado Pago")] == 100.0 and shares[("payment", "Pix")] == 0.0
    assert shares[("shipping", "Expresso")] == 100.0
    one_pass = {(r.kind, r.value): (r.amount, r.pct) for r in R.category_share_from_orders(orders, AS_OF).collect()}
    assert one_pass == {(r.kind, r.value): (r.amount, r.pct) for r in R.category_share(pay, ship).collect()}
    counts = spark.createDataFrame([("a", 3), ("b", 5), ("c", 3)], "age_band string, n_customers long")
    ranked = R.sort_by_count(counts, ship).where("kind = 'age_band'").orderBy("rank").collect()
    assert [(r.value, r.rank) for r in ranked] == [("b", 1), ("a", 2), ("c", 3)]
    share = {r.age_band: r.pct for r in R.age_band_share(counts).collect()}
    assert share == {"a": 27.27, "b": 45.45, "c": 27.27}


def test_jobs_report_another_month_from_a_saved_fact(spark, fact):
    december = dt.datetime(2023, 12, 31, 12, 0)
    k = jobs.kpi_cards(spark, "no exports are read", december, fact).first()
    assert (k.revenue_current, k.orders_current, k.units_current, k.revenue_previous) == (Decimal("150"), 1, 3, Decimal("0"))
    products = jobs.top_products(spark, "no exports are read", december, fact).collect()
    assert [(r.product_name, r.n_orders) for r in products] == [("Cap", 1)]


def test_dashboard_panels(spark, fact, tmp_path):
    people = C.build_dim_customer(builders.customers(spark, [{"cpf": "c1", "data_nascimento": "01/02/2000"}, {"cpf": "c2"}]))
    rows = sales_dashboard(spark, fact, people, str(tmp_path), AS_OF).collect()
    panels = {(r.section, r.label): r.value for r in rows}
    assert {label: v for (section, label), v in panels.items() if section == "kpi"} == {
        "revenue": 300.0, "orders": 3.0, "ticket": 100.0, "units": 9.0}
    assert panels["revenue_by_month", "2023/12"] == 150.0 and panels["mix", "payment:Mercado Pago"] == 300.0
    assert panels["mix", "shipping:Expresso"] == 3.0 and panels["top_products", "Shirt"] == 2.0
    assert sum(r.value for r in rows if r.section == "age_band") == 2.0
    texts = {r.label: r.text for r in rows if r.section == "kpi"}
    assert texts["orders"].startswith("1 | ") and "200" in texts["orders"]


def test_month_measures(orders, fact):
    """January against December; cancelled lines never count, and an order without revenue still divides."""
    assert tuple(R.month_order_count(orders, AS_OF).first()) == (3, 1)
    assert tuple(R.month_avg_ticket(orders, AS_OF).first()) == (100.0, 150.0)
    assert tuple(R.month_units(fact, AS_OF).first()) == (9, 3)


def test_displayed_customers_hide_tax_id_and_phone(orders):
    shown = R.customer_report_columns(R.customer_summary(orders))
    assert not {"customer_tax_id", "phone", "tax_id"} & set(shown.columns)
    rows = {r[0]: tuple(r)[1:] for r in shown.collect()}
    assert set(rows) == {"name-c1", "name-c2", "name-c3"}
    assert "R$ 300,00" in rows["name-c1"] and "R$ 150,00" in rows["name-c1"] and 2 in rows["name-c1"]


def test_sold_products_missing_from_the_export_and_stored_times(spark, tmp_path):
    items = '[{"produto_id":1},{"produto_id":9},{"produto_id":"9.0"},{"nome":"no id"},{"produto_id":8}]'
    builders.orders(spark, [{"pedido_numero": 1, "pedido_data_criacao": "03/04/2024 10:30", "items_json": items},
                            {"pedido_numero": 2, "pedido_data_criacao": None, "items_json": '[{"produto_id":1}]'}]).write.parquet(
        str(tmp_path / "raw_orders.parquet"))
    builders.products(spark, [{"id": 1, "sku": "A"}]).write.parquet(str(tmp_path / "raw_products.parquet"))
    assert sorted(r.product_id for r in jobs.missing_product_ids(spark, str(tmp_path)).collect()) == [8, 9]
    stored = jobs.coerce_stored_timestamps(spark, str(tmp_path)).orderBy("src_row").collect()
    assert [r.created_at for r in stored] == [dt.datetime(2024, 4, 3, 10, 30), None]
