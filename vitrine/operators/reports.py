"""Sales reports over the fact and the customer dimension.

Money is summed per *order* and units per *line*: order amounts repeat on every line of an order,
so the order-level base keeps one line per order number (the first remaining line in source order)
before revenue is added up, while units add up the quantity of every line.

Reports take an explicit ``as_of`` (a UTC instant) instead of reading the clock. "This month" is
the UTC calendar month containing ``as_of`` and "last month" the one before. Month tests are
half-open timestamp ranges with literal bounds, which Spark can push into scans of a fact
partitioned or sorted by time. Sums over empty inputs are 0, never null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import (
    DEFAULT_AGE_BANDS, UNKNOWN_AGE_BAND, add_months, age_band, age_years, day_label, in_month, month_label,
    month_start, to_utc,
)
from vitrine.functions.formatting import format_brl
from vitrine.functions.numbers import net_revenue, pct_change, share_pct_rounded
from vitrine.functions.text import replace_whole_values
from vitrine.operators.dedup import first_in_source_order

DEFAULT_AS_OF = datetime(2024, 11, 15, 12, 0, 0)
# Statuses whose lines never count in reports: cancelled order, refunded payment.
EXCLUDED_STATUSES = ("Pedido Cancelado", "Pagamento devolvido")
# Legacy payment method name -> current name.
PAYMENT_ALIASES = {"MercadoPago V1": "Mercado Pago"}
DEFAULT_SALES_GOAL = 10000
TRAILING_MONTHS = 12

REVENUE = "decimal(38,4)"
LINE_ORDER = ("src_file", "src_row", "item_pos")

REPORTING_ORDER_COLUMNS = [
    "order_id", "customer_tax_id", "status", "payment_method", "shipping_method", "product_name",
    "ship_name", "ship_phone", "total", "shipping_fee", "net_revenue", "created_at", "month",
    "src_file", "src_row", "item_pos",
]


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE)


def _count_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


# --- order-level base -------------------------------------------------------------------------


def exclude_statuses(lines: DataFrame, statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Drop lines whose status is exactly one of ``statuses``; lines without status stay."""
    return lines.where(~F.coalesce(F.col("status").isin(list(statuses)), F.lit(False)))


def orders_from_lines(lines: DataFrame) -> DataFrame:
    """One row per order number: its first line in (src_file, src_row, item_pos) order, all columns.

    When an order number was exported more than once, its earliest exported row wins.
    """
    return first_in_source_order(lines, ["order_id"], LINE_ORDER)


def trailing_cutoff(as_of: datetime, months: int = TRAILING_MONTHS) -> datetime:
    """``as_of`` minus ``months`` calendar months, time of day kept, day clamped to the month's end."""
    return add_months(to_utc(as_of), -months)


def trailing_months(orders: DataFrame, as_of: datetime, months: int = TRAILING_MONTHS) -> DataFrame:
    """Orders created at or after the cutoff; null dates are dropped and there is no upper bound."""
    return orders.where(F.col("created_at") >= F.lit(trailing_cutoff(as_of, months)))


def with_net_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("net_revenue", net_revenue(F.col("total"), F.col("shipping_fee")))


def order_base(fact: DataFrame, statuses: Sequence[str] = EXCLUDED_STATUSES, extra: Sequence[str] = ()) -> DataFrame:
    """Orders without the 12-month cut: first non-excluded line per order, with net revenue and ``extra`` fact columns."""
    cols = [*(c for c in REPORTING_ORDER_COLUMNS if c not in ("net_revenue", "month")), *extra]
    return with_net_revenue(orders_from_lines(exclude_statuses(fact, statuses).select(*cols)))


def reporting_orders(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF, months: int = TRAILING_MONTHS,
                     statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The order-level base of the sales reports: one row per order number, from its first
    non-cancelled line, created within ``months`` months before ``as_of`` (no upper bound)."""
    orders = trailing_months(order_base(fact, statuses), as_of, months)
    return orders.withColumn("month", month_label(F.col("created_at"))).select(*REPORTING_ORDER_COLUMNS)


def calendar_month_filter(orders: DataFrame, year: int, month: int) -> DataFrame:
    """Orders created in one UTC calendar month (half-open range on the timestamp)."""
    return orders.where(in_month(F.col("created_at"), to_utc(datetime(year, month, 15)), 0))


# --- this month versus last month -------------------------------------------------------------


def _month_sums(df: DataFrame, as_of: datetime, value: Column, name: str, kind: str) -> list[Column]:
    cur, prev = in_month(F.col("created_at"), as_of, 0), in_month(F.col("created_at"), as_of, -1)
    agg = _zero_sum if kind == "money" else _count_sum
    return [agg(F.when(cur, value)).alias(f"{name}_current"), agg(F.when(prev, value)).alias(f"{name}_previous")]


def month_revenue(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Net revenue of this month and last month (nulls skipped, 0 when none)."""
    as_of = to_utc(as_of)
    return orders.agg(*_month_sums(orders, as_of, F.col("net_revenue"), "revenue", "money"))


def month_order_count(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders this month and last month. The base holds one row per order number, so counting rows
    counts distinct orders without a distinct aggregation."""
    as_of = to_utc(as_of)
    return orders.agg(*_month_sums(orders, as_of, F.lit(1), "orders", "count"))


def _ticket(revenue: Column, orders: Column) -> Column:
    return F.when(orders == 0, F.lit(0.0)).otherwise(revenue.cast("double") / orders.cast("double"))


def month_avg_ticket(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue per order this month and last month; 0 with no orders. Orders with null revenue
    still count in the divisor."""
    as_of = to_utc(as_of)
    sums = orders.agg(*_month_sums(orders, as_of, F.col("net_revenue"), "revenue", "money"),
                      *_month_sums(orders, as_of, F.lit(1), "orders", "count"))
    return sums.select(_ticket(F.col("revenue_current"), F.col("orders_current")).alias("ticket_current"),
                       _ticket(F.col("revenue_previous"), F.col("orders_previous")).alias("ticket_previous"))


def month_units(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Units this month and last month over every non-excluded line (no per-order collapse)."""
    as_of = to_utc(as_of)
    lines = exclude_statuses(fact, statuses)
    return lines.agg(*_month_sums(lines, as_of, F.col("quantity"), "units", "count"))


def line_rollup(fact: DataFrame, statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Non-excluded lines rolled up per (order number, UTC month of the line): the group's first
    line in source order (as struct ``first_line``) and its units.

    Both the order-level base (first line per order = smallest of its groups' first lines) and
    units per month follow from this one aggregation, so a report needing both reads the fact
    once; Spark reuses the rollup's shuffle for the two branches.
    """
    cols = [c for c in REPORTING_ORDER_COLUMNS if c not in ("order_id", "net_revenue", "month", *LINE_ORDER)]
    first = F.min(F.struct(*[F.col(c) for c in LINE_ORDER], *[F.col(c) for c in cols]))
    return exclude_statuses(fact, statuses).groupBy(
        "order_id", month_label(F.col("created_at")).alias("line_month")).agg(
        first.alias("first_line"), F.sum("quantity").alias("units"))


def orders_from_rollup(rollup: DataFrame) -> DataFrame:
    """The order-level base (without the 12-month cut) from ``line_rollup``."""
    kept = rollup.groupBy("order_id").agg(F.min("first_line").alias("__l"))
    cols = [c for c in REPORTING_ORDER_COLUMNS if c not in ("order_id", "net_revenue", "month")]
    return with_net_revenue(kept.select("order_id", *[F.col(f"__l.{c}").alias(c) for c in cols]))


def units_by_month(rollup: DataFrame) -> DataFrame:
    """Units per UTC month label over all non-excluded lines (nulls skipped; lines without a date left out)."""
    return rollup.where(F.col("line_month").isNotNull()).groupBy(F.col("line_month").alias("month")).agg(
        _count_sum(F.col("units")).alias("units"))


def _label(ts: datetime) -> str:
    return f"{ts.year:04d}/{ts.month:02d}"


def kpi_cards(orders: DataFrame, units: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, orders, average ticket and units: this month, last month and the change (one row).

    ``orders`` is the reporting base; ``units`` holds (month, units) as ``units_by_month`` gives.
    Both are tagged and aggregated in a single global aggregation (partial sums per task, one
    small merge), so no join is needed to put the two halves on one row.
    """
    as_of = to_utc(as_of)
    cur_label, prev_label = _label(as_of), _label(month_start(as_of, -1))
    o = orders.select(F.lit(True).alias("__is_order"), "created_at", "net_revenue",
                      F.lit(None).cast("string").alias("month"), F.lit(None).cast("long").alias("units"))
    u = units.select(F.lit(False).alias("__is_order"), F.lit(None).cast("timestamp").alias("created_at"),
                     F.lit(None).cast("decimal(19,4)").alias("net_revenue"), "month", F.col("units").cast("long"))
    both = o.unionByName(u)
    is_order = F.col("__is_order")
    sums = both.agg(
        *_month_sums(both, as_of, F.when(is_order, F.col("net_revenue")), "revenue", "money"),
        *_month_sums(both, as_of, F.when(is_order, F.lit(1)), "orders", "count"),
        _count_sum(F.when(~is_order & (F.col("month") == cur_label), F.col("units"))).alias("units_current"),
        _count_sum(F.when(~is_order & (F.col("month") == prev_label), F.col("units"))).alias("units_previous"),
    )
    cols = []
    for name in ("revenue", "orders", "ticket", "units"):
        if name == "ticket":
            cur = _ticket(F.col("revenue_current"), F.col("orders_current"))
            prev = _ticket(F.col("revenue_previous"), F.col("orders_previous"))
        else:
            cur, prev = F.col(f"{name}_current"), F.col(f"{name}_previous")
        cols += [cur.alias(f"{name}_current"), prev.alias(f"{name}_previous"),
                 pct_change(cur, prev).alias(f"{name}_change_pct")]
    return sums.select(*cols)


def flag_order_rows(rollup: DataFrame) -> DataFrame:
    """Mark, per order number, the rollup group that holds the order's first line (``is_order_row``).

    A window over each order's few (order, month) groups: the rows stay in one chain, so a report
    can add up revenue from order rows and units from every row in a single aggregation, and the
    fact is computed once (two branches over the rollup would be pruned to different columns and
    could not share its shuffle).
    """
    first = F.min("first_line").over(Window.partitionBy("order_id"))
    return rollup.withColumn("is_order_row", F.col("first_line") == first)


def kpi_cards_from_fact(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF, months: int = TRAILING_MONTHS,
                        statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The KPI cards straight from the fact in one chain: rollup, order-row flag, one aggregation."""
    as_of = to_utc(as_of)
    rows = flag_order_rows(line_rollup(fact, statuses))
    created = F.col("first_line.created_at")
    order_row = F.col("is_order_row") & (created >= F.lit(trailing_cutoff(as_of, months)))
    revenue = net_revenue(F.col("first_line.total"), F.col("first_line.shipping_fee"))
    cur, prev = in_month(created, as_of, 0), in_month(created, as_of, -1)
    sums = rows.agg(
        _zero_sum(F.when(order_row & cur, revenue)).alias("revenue_current"),
        _zero_sum(F.when(order_row & prev, revenue)).alias("revenue_previous"),
        _count_sum(F.when(order_row & cur, F.lit(1))).alias("orders_current"),
        _count_sum(F.when(order_row & prev, F.lit(1))).alias("orders_previous"),
        _count_sum(F.when(F.col("line_month") == _label(as_of), F.col("units"))).alias("units_current"),
        _count_sum(F.when(F.col("line_month") == _label(month_start(as_of, -1)), F.col("units"))).alias(
            "units_previous"),
    )
    return _cards(sums)


def _cards(sums: DataFrame) -> DataFrame:
    cols = []
    for name in ("revenue", "orders", "ticket", "units"):
        if name == "ticket":
            cur = _ticket(F.col("revenue_current"), F.col("orders_current"))
            prev = _ticket(F.col("revenue_previous"), F.col("orders_previous"))
        else:
            cur, prev = F.col(f"{name}_current"), F.col(f"{name}_previous")
        cols += [cur.alias(f"{name}_current"), prev.alias(f"{name}_previous"),
                 pct_change(cur, prev).alias(f"{name}_change_pct")]
    return sums.select(*cols)


def sales_goal(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF, goal: float = DEFAULT_SALES_GOAL) -> DataFrame:
    """This month's net revenue as a percentage of the goal (uncapped), the gap to 100 and the
    gauge band floor (0 below 50, 50 below 75, else 75)."""
    rev = month_revenue(orders, as_of).select(F.col("revenue_current").alias("revenue"))
    pct = F.col("revenue").cast("double") / F.lit(float(goal)) * 100.0
    return rev.select(
        "revenue", F.lit(goal).cast("decimal(18,2)").alias("goal"), pct.alias("pct_of_goal"),
        (pct - 100.0).alias("gap_pct"),
        F.when(pct < 50, 0).when(pct < 75, 50).otherwise(75).cast("int").alias("band_floor"),
    )


# --- grouped reports --------------------------------------------------------------------------


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Net revenue per month label present among the orders (months without orders are absent)."""
    return orders.groupBy("month").agg(_zero_sum(F.col("net_revenue")).alias("revenue"))


def with_previous_month(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``previous_<m>`` for each measure: its value in the row of the preceding calendar month,
    0 when that month has no row (a gap is not bridged).

    A range window one month back over a month index. The input is an aggregate with one row per
    month, so the unpartitioned window sorts a handful of rows; a self-join would instead be a
    second branch over the whole plan below.
    """
    idx = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    w = Window.orderBy("__month_idx").rangeBetween(-1, -1)
    out = df.withColumn("__month_idx", idx)
    for m in measures:
        out = out.withColumn(f"previous_{m}", F.coalesce(F.first(m).over(w), F.lit(0).cast(df.schema[m].dataType)))
    return out.drop("__month_idx")


def monthly_revenue_change(orders: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and the percentage change."""
    rev = with_previous_month(revenue_by_month(orders), ["revenue"])
    return rev.select("month", "revenue", F.col("previous_revenue").cast(REVENUE).alias("previous_revenue"),
                      pct_change(F.col("revenue"), F.col("previous_revenue")).alias("change_pct"))


def normalize_payment(orders: DataFrame, aliases: Mapping[str, str] = PAYMENT_ALIASES) -> DataFrame:
    """Replace legacy payment method names (whole, exact values) by their current names."""
    return orders.withColumn("payment_method", replace_whole_values(F.col("payment_method"), aliases))


def this_month(orders: DataFrame, as_of: datetime) -> DataFrame:
    return orders.where(in_month(F.col("created_at"), to_utc(as_of), 0))


def revenue_by_payment(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       aliases: Mapping[str, str] = PAYMENT_ALIASES) -> DataFrame:
    """This month's net revenue per payment method after merging legacy names; null methods left out."""
    month = normalize_payment(this_month(orders, as_of), aliases).where(F.col("payment_method").isNotNull())
    return month.groupBy("payment_method").agg(_zero_sum(F.col("net_revenue")).alias("revenue"))


def product_frequency(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """This month's orders per product name of each order's first line; null names left out."""
    month = this_month(orders, as_of).where(F.col("product_name").isNotNull())
    return month.groupBy("product_name").agg(F.count(F.lit(1)).alias("n_orders"))


def shipping_mix(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """This month's orders per shipping method (exact values); null methods left out."""
    month = this_month(orders, as_of).where(F.col("shipping_method").isNotNull())
    return month.groupBy("shipping_method").agg(F.count(F.lit(1)).alias("n_orders"))


def _first_non_null(c: str) -> Column:
    pos = [F.col(p) for p in LINE_ORDER]
    return F.min(F.when(F.col(c).isNotNull(), F.struct(*pos, F.col(c).alias("v"))))["v"]


def customer_summary(orders: DataFrame, last_purchase: str = "first") -> DataFrame:
    """Per customer tax id (non-null): first non-null name and phone in source order, total spent,
    number of non-null revenues, their mean, and the day shown as last purchase.

    ``last_purchase="first"`` shows the creation day of the customer's first row in source order
    (what the dashboard shows, right only for newest-first exports); ``"latest"`` shows the latest
    creation day. The aggregation combines map-side, so a reseller with a large share of the orders
    does not load one task.
    """
    pos = [F.col(p) for p in LINE_ORDER]
    if last_purchase == "first":
        shown = F.min(F.struct(*pos, F.col("created_at").alias("v")))["v"]
    elif last_purchase == "latest":
        shown = F.max("created_at")
    else:
        raise ValueError("last_purchase must be 'first' or 'latest'")
    grouped = orders.where(F.col("customer_tax_id").isNotNull()).groupBy("customer_tax_id").agg(
        _first_non_null("ship_name").alias("name"),
        _first_non_null("ship_phone").alias("phone"),
        _zero_sum(F.col("net_revenue")).alias("total_spent"),
        F.count("net_revenue").alias("n_orders"),
        F.sum("net_revenue").cast("double").alias("__sum"),
        shown.alias("__shown"),
    )
    return grouped.select(
        "customer_tax_id", "name", "phone", "total_spent", "n_orders",
        F.when(F.col("n_orders") > 0, F.col("__sum") / F.col("n_orders")).alias("avg_ticket"),
        day_label(F.col("__shown")).alias("last_purchase"),
    )


def customer_report_columns(summary: DataFrame) -> DataFrame:
    """The displayed customer table: readable names, money formatted, tax id and phone removed."""
    return summary.select(
        "name", format_brl(F.col("total_spent")).alias("total_spent_brl"), "n_orders",
        format_brl(F.col("avg_ticket")).alias("avg_ticket_brl"), "last_purchase",
    )


def format_customer_money(summary: DataFrame) -> DataFrame:
    return summary.select("customer_tax_id", format_brl(F.col("total_spent")).alias("total_spent_brl"),
                          format_brl(F.col("avg_ticket")).alias("avg_ticket_brl"))


# --- top-k and rankings -----------------------------------------------------------------------


def _ranked_top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based rank. ``orderBy().limit()`` plans as a
    per-partition top-k and a merge of at most ``k`` rows per partition; the rank window then
    runs over those ``k`` rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(frequency: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with most orders this month; ties by name ascending."""
    return _ranked_top(frequency, [F.desc("n_orders"), F.asc("product_name")], k).select(
        "rank", "product_name", "n_orders")


def top_products_by_units(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 5,
                          statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The ``k`` product names with most units sold this month, over all non-excluded lines."""
    lines = this_month(exclude_statuses(fact, statuses), as_of).where(F.col("product_name").isNotNull())
    units = lines.groupBy("product_name").agg(_count_sum(F.col("quantity")).alias("units"))
    return _ranked_top(units, [F.desc("units"), F.asc("product_name")], k).select("rank", "product_name", "units")


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers who spent most (by the number, ties by tax id), formatted after the limit."""
    top = _ranked_top(summary, [F.desc("total_spent"), F.asc("customer_tax_id")], k)
    return top.select(
        "rank", "name", format_brl(F.col("total_spent")).alias("total_spent_brl"), "n_orders",
        format_brl(F.col("avg_ticket")).alias("avg_ticket_brl"), "last_purchase",
    )


def sort_by_count(age_counts: DataFrame, shipping: DataFrame) -> DataFrame:
    """Age bands by customer count and shipping methods by order count, largest first."""
    rows = age_counts.select(F.lit("age_band").alias("kind"), F.col("age_band").alias("value"),
                             F.col("n_customers").alias("n")).unionByName(
        shipping.select(F.lit("shipping").alias("kind"), F.col("shipping_method").alias("value"),
                        F.col("n_orders").alias("n")))
    w = Window.partitionBy("kind").orderBy(F.desc("n"), F.asc("value"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def category_share(payment: DataFrame, shipping: DataFrame) -> DataFrame:
    """Payment revenue shares and shipping order shares as percentages (not rounded; null when the
    kind's total is 0). Both inputs are small grouped reports."""
    rows = payment.select(F.lit("payment").alias("kind"), F.col("payment_method").alias("value"),
                          F.col("revenue").cast(REVENUE).alias("amount")).unionByName(
        shipping.select(F.lit("shipping").alias("kind"), F.col("shipping_method").alias("value"),
                        F.col("n_orders").cast(REVENUE).alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("kind"))
    return rows.withColumn(
        "pct", F.when(total != 0, F.col("amount").cast("double") * 100.0 / total.cast("double")))


def category_share_from_orders(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                               aliases: Mapping[str, str] = PAYMENT_ALIASES) -> DataFrame:
    """``category_share`` in one pass over the orders: each order of the month emits a payment row
    (its net revenue) and a shipping row (one order), and a single aggregation sums both kinds."""
    month = normalize_payment(this_month(orders, as_of), aliases)
    pay = F.when(F.col("payment_method").isNotNull(), F.struct(
        F.lit("payment").alias("kind"), F.col("payment_method").alias("value"),
        F.col("net_revenue").cast(REVENUE).alias("amount")))
    ship = F.when(F.col("shipping_method").isNotNull(), F.struct(
        F.lit("shipping").alias("kind"), F.col("shipping_method").alias("value"),
        F.lit(1).cast(REVENUE).alias("amount")))
    rows = month.select(F.explode(F.array_compact(F.array(pay, ship))).alias("r")).select("r.*")
    sums = rows.groupBy("kind", "value").agg(_zero_sum(F.col("amount")).alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("kind"))
    return sums.withColumn(
        "pct", F.when(total != 0, F.col("amount").cast("double") * 100.0 / total.cast("double")))


# --- customers by age -------------------------------------------------------------------------


def customer_ages(customers: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                  bands: Sequence[tuple[int, int, str]] = DEFAULT_AGE_BANDS) -> DataFrame:
    as_of = to_utc(as_of)
    aged = customers.withColumn("age", age_years(F.col("birth_date"), as_of))
    return aged.withColumn("age_band", age_band(F.col("age"), bands, UNKNOWN_AGE_BAND))


def age_band_counts(customers: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    bands: Sequence[tuple[int, int, str]] = DEFAULT_AGE_BANDS) -> DataFrame:
    """Customers per age band over the whole dimension (bands with at least one customer)."""
    return customer_ages(customers, as_of, bands).groupBy("age_band").agg(
        F.count(F.lit(1)).alias("n_customers"))


def age_band_share(counts: DataFrame) -> DataFrame:
    """Each band's share of all customers in percent, rounded to 2 places half to even."""
    total = F.sum("n_customers").over(Window.partitionBy())
    return counts.select("age_band", "n_customers", share_pct_rounded(F.col("n_customers"), total).alias("pct"))


# --- history ----------------------------------------------------------------------------------


def kpi_history(fact: DataFrame, statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The four monthly measures for every month in the data, each with its change against the
    preceding calendar month (0 when that month has no row). One chain over the fact: rollup,
    order-row flag, one aggregation per month."""
    rows = flag_order_rows(line_rollup(fact, statuses)).where(F.col("line_month").isNotNull())
    order_row = F.col("is_order_row")
    revenue = net_revenue(F.col("first_line.total"), F.col("first_line.shipping_fee"))
    monthly = rows.groupBy(F.col("line_month").alias("month")).agg(
        _zero_sum(F.when(order_row, revenue)).alias("revenue"),
        _count_sum(F.when(order_row, F.lit(1))).alias("orders"),
        _count_sum(F.col("units")).alias("units"),
    ).withColumn("ticket", _ticket(F.col("revenue"), F.col("orders")))
    hist = with_previous_month(monthly, ["revenue", "orders", "ticket", "units"])
    return hist.select(
        "month", "revenue", "orders", "ticket", "units",
        *[pct_change(F.col(m), F.col(f"previous_{m}")).alias(f"{m}_change_pct")
          for m in ("revenue", "orders", "ticket", "units")],
    )
