"""The monthly sales dashboard as one long table.

The fact and the order-level base are computed once and saved to the shared work folder, and
every panel reads those saved tables: the export is parsed once per run however many panels there
are, and each panel is a small aggregation over Parquet.

Output rows: (section, label, rank, value, text) -- ``value`` is the panel's number, ``text`` its
display form where the dashboard shows one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.formatting import format_brl, format_percent_fixed, format_percent_short
from vitrine.operators import reports as R


def _rows(df: DataFrame, section: str, label, value, rank=None, text=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), F.col(label).cast("string").alias("label") if isinstance(label, str) else label,
        (F.col(rank) if isinstance(rank, str) else F.lit(rank)).cast("int").alias("rank"),
        F.col(value).cast("double").alias("value") if isinstance(value, str) else value.cast("double").alias("value"),
        (text if text is not None else F.lit(None)).cast("string").alias("text"),
    )


def sales_dashboard(spark: SparkSession, fact: DataFrame, customers: DataFrame, work_folder: str,
                    as_of: datetime = R.DEFAULT_AS_OF, goal: float = R.DEFAULT_SALES_GOAL) -> DataFrame:
    """Every panel of the dashboard for ``as_of``: KPI cards, monthly revenue, payment and shipping
    mixes, top products, top customers, goal gauge and age bands."""
    fact_path, orders_path = f"{work_folder}/fact", f"{work_folder}/orders"
    fact.write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    R.reporting_orders(fact, as_of).write.mode("overwrite").parquet(orders_path)
    orders = spark.read.parquet(orders_path)

    kpi = R.kpi_cards(orders, R.units_by_month(R.line_rollup(fact)), as_of)
    kpi_rows = kpi.select(F.explode(F.array(*[
        F.struct(F.lit("kpi").alias("section"), F.lit(m).alias("label"), F.lit(None).cast("int").alias("rank"),
                 F.col(f"{m}_current").cast("double").alias("value"),
                 F.concat_ws(" | ", F.col(f"{m}_previous").cast("string"),
                             format_percent_fixed(F.col(f"{m}_change_pct"))).alias("text"))
        for m in ("revenue", "orders", "ticket", "units")])).alias("r")).select("r.*")

    monthly = _rows(R.revenue_by_month(orders), "revenue_by_month", "month", "revenue",
                    text=format_brl(F.col("revenue")))
    payment = R.revenue_by_payment(orders, as_of)
    shipping = R.shipping_mix(orders, as_of)
    shares = R.category_share(payment, shipping)
    mix = _rows(shares, "mix", F.concat_ws(":", "kind", "value").alias("label"), "amount",
                text=format_percent_short(F.bround("pct", 2)))
    top_p = _rows(R.top_products(R.product_frequency(orders, as_of)), "top_products", "product_name", "n_orders",
                  rank="rank")
    summary = R.customer_summary(orders)
    top_c = R.top_customers(summary).select(
        F.lit("top_customers").alias("section"), F.col("name").alias("label"), F.col("rank"),
        F.col("n_orders").cast("double").alias("value"),
        F.concat_ws(" | ", "total_spent_brl", "avg_ticket_brl", "last_purchase").alias("text"))
    gauge = R.sales_goal(orders, as_of, goal)
    goal_rows = _rows(gauge, "goal", F.lit("pct_of_goal").alias("label"), "pct_of_goal",
                      text=F.concat_ws(" | ", F.col("gap_pct").cast("string"), F.col("band_floor").cast("string")))
    ages = R.age_band_share(R.age_band_counts(customers, as_of))
    age_rows = _rows(ages, "age_band", "age_band", "n_customers", text=format_percent_short(F.col("pct")))
    out = kpi_rows
    for part in (monthly, mix, top_p, top_c, goal_rows, age_rows):
        out = out.unionByName(part)
    return out
