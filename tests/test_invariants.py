"""Properties that must hold whatever the data: repartitioning, idempotence, numbering, laws."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators import customers as C
from vitrine.operators import products as P
from vitrine.operators import reports as R
from vitrine.operators import sales as S
from vitrine.operators.dedup import number_rows
from vitrine.sources.exports import read_export


@pytest.fixture(scope="module")
def raw(spark, medium_folder):
    return {t: read_export(spark, medium_folder, t) for t in ("raw_products", "raw_customers", "raw_orders")}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(raw):
    shuffled = {t: df.repartition(13, F.rand(seed=7)) for t, df in raw.items()}
    assert _same(P.build_dim_product(raw["raw_products"]), P.build_dim_product(shuffled["raw_products"]))
    assert _same(C.build_dim_customer(raw["raw_customers"]), C.build_dim_customer(shuffled["raw_customers"]))
    ids = P.product_ids(raw["raw_products"])
    assert _same(S.build_fact_sales(raw["raw_orders"], ids)[0], S.build_fact_sales(shuffled["raw_orders"], ids)[0])


def test_dedup_is_idempotent(raw):
    first = C.dedup_customers_first(C.customer_columns(raw["raw_customers"]))
    assert _same(first, C.dedup_customers_first(first))
    fact = S.build_fact_sales(raw["raw_orders"], P.product_ids(raw["raw_products"]))[0]
    orders = R.orders_from_lines(R.exclude_statuses(fact))
    assert _same(orders, R.orders_from_lines(orders))


def test_number_rows_matches_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).cast("string").alias("a"), (F.col("id") * 7 % 1009).alias("b"))
    df = df.dropDuplicates(["a", "b"]).repartition(11)
    numbered = number_rows(df, ["a", "b"], "n")
    brute = df.withColumn("n", F.row_number().over(Window.orderBy("a", "b")).cast("long"))
    assert _same(numbered, brute)
    ids = [r.n for r in numbered.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_laws_of_the_fact(raw):
    ids = P.product_ids(raw["raw_products"])
    lines = S.item_lines(raw["raw_orders"])
    kept = S.known_product_filter(lines, ids)
    assert kept.count() + S.orphan_lines(lines, ids).count() == lines.count()
    dim = P.build_dim_product(raw["raw_products"])
    assert dim.count() == raw["raw_products"].select("src_file", "src_row").distinct().count()
    assert dim.where("name IS NULL OR category IS NULL").count() == 0
    cust = C.build_dim_customer(raw["raw_customers"])
    assert cust.count() == cust.select("tax_id").distinct().count()


def test_monthly_revenue_adds_up(raw):
    fact = S.build_fact_sales(raw["raw_orders"], P.product_ids(raw["raw_products"]))[0]
    orders = R.reporting_orders(fact)
    total = orders.agg(F.coalesce(F.sum("net_revenue"), F.lit(0))).first()[0]
    assert R.revenue_by_month(orders).agg(F.sum("revenue")).first()[0] == total
    counts = R.age_band_counts(C.build_dim_customer(raw["raw_customers"]))
    shares = R.age_band_share(counts).agg(F.sum("pct")).first()[0]
    assert abs(shares - 100.0) < 0.05
