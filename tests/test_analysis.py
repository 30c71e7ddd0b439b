"""Reports across months, customers and products, worked by hand on small invented facts."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tests import builders as B
from vitrine.plans import jobs


def day(year, month, number=10):
    return dt.datetime(year, month, number)


# order, tax id, name, status, payment, total, shipping, created_at, product name, product id -- made up for the tests
LINES = [
    (1, "c1", None, "Pago", "Pix", "100", "0", day(2023, 1), "Cap", 1),
    (1, "c1", None, "Pago", "Pix", "100", "0", day(2023, 1), "Bag", 2),
    (2, "c1", "Ana", None, "MercadoPago V1", "60", "10", day(2023, 3), "Bag", 2),
    (3, "c2", "Bia", "Pago", "Mercado Pago", "50", "0", day(2023, 3), "Cap", 1),
    (4, "c2", "Bea", "Pago", None, "80", None, day(2023, 12), "Cap", 1),
    (5, "c1", "Ana", "Pago", "Pix", "7", "0", day(2024, 1), "Cap", 1),
    (5, "c1", "Ana", "Pago", "Pix", "7", "0", day(2024, 1), "Bag", 2),
    (6, "c3", "Cid", "Pedido Cancelado", "Pix", "999", "0", day(2024, 1), "Cap", 1),
    (7, None, "Dan", "Pago", "Pix", "5", "0", day(2024, 1), None, 3),
    (8, "", "Eva", "Pago", "Pix", "3", "0", day(2024, 1), "Fan", 3),
    (9, "c1", "Ana", "Pago", "Pix", "1", "0", None, "Cap", 1),
]
COLUMNS = ("order_id", "customer_tax_id", "ship_name", "status", "payment_method", "total", "shipping_fee", "created_at", "product_name", "product_id")


@pytest.fixture(scope="module")
def fact(spark):
    return B.fact_lines(spark, [{**dict(zip(COLUMNS, line, strict=True)), "shipping_method": "Expresso"} for line in LINES])


@pytest.mark.parametrize("files", [1, 8])
def test_repeated_deliveries_change_no_order_report(spark, tmp_path, files):
    """Few files and many take different plans."""
    rows = [{"pedido_numero": 1, "pedido_data_criacao": "03/11/2024", "pedido_valor_total": "10,5", "pedido_valor_envio": "0",
             "endereco_entrega_cpf": "1", "items_json": '[{"produto_id":1},{"produto_id":2}]', "src_row": 2}]
    for name, copies in (("once", 1), ("twice", 2)):
        B.orders(spark, rows * copies * files).repartition(files, F.rand(1)).write.parquet(str(tmp_path / name / "raw_orders.parquet"))
        B.products(spark, [{"id": 1, "sku": "A"}, {"id": 2, "sku": "B"}]).write.parquet(str(tmp_path / name / "raw_products.parquet"))
    for job in (jobs.reporting_orders, jobs.products_bought_together, jobs.cohort_retention, jobs.monthly_revenue_by_category, jobs.product_profit):
        once, twice = (job(spark, str(tmp_path / name)).collect() for name in ("once", "twice"))
        assert once and sorted(once) == sorted(twice)
