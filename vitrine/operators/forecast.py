"""Forecasting how many units of each product a month will sell, from the months before it only."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import month_label, to_utc
from vitrine.operators import reports as R
from vitrine.operators.analysis import month_number, month_of
from vitrine.session import materialize

#: Months back from ``as_of`` whose forecasts are shown beside what was sold.
CHECKED_MONTHS = 12
#: Months that a product's forecast looks back on, and how much each counts relative to the next one.
HISTORY_MONTHS, DECAY = 24, 0.85
#: A month a year ago tells the season if the store then sold at least this share of its usual units.
LEAST_SEASON = 0.2


def monthly_units(fact: DataFrame) -> DataFrame:
    """(number, product_id, units) per month and product, without cancelled, refunded and undated lines."""
    lines = R.exclude_statuses(fact).where(F.col("created_at").isNotNull())
    return lines.groupBy(month_number(month_label(F.col("created_at"))).alias("number"), "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))


def store_levels(totals: DataFrame, first: int, last: int) -> DataFrame:
    """(target, level, season) of the months ``first`` to ``last``, from the whole store's (number, total) before each.

    ``level`` is the usual month of the last twelve. ``season`` is how far the same month a year ago stood out
    from the twelve months around and before it that were known half a year ago; 1 without such a month.
    """
    ago = F.col("target") - F.col("number")
    seen = totals.where((F.col("total") > 0) & (F.col("number") < last)).withColumn(
        "target", F.explode(F.sequence(F.greatest(F.col("number") + 1, F.lit(first)), F.lit(last))))
    levels = seen.groupBy("target").agg(
        F.median(F.when(ago <= 12, F.col("total"))).alias("level"), F.median(F.when(ago.between(7, 18), F.col("total"))).alias("usual"),
        F.max(F.when(ago == 12, F.col("total"))).alias("year_ago"))
    season = F.when(F.col("year_ago") >= LEAST_SEASON * F.col("usual"), F.col("year_ago") / F.col("usual")).otherwise(1.0)
    return levels.select("target", "level", season.alias("season"))


def demand_forecast(fact: DataFrame, out: str, as_of: datetime = R.DEFAULT_AS_OF) -> DataFrame:
    """(month, product_id, actual_units, forecast_units) for the month of ``as_of`` and the twelve before it.

    Each month lists the products sold before it. The forecast is the product's mean month, recent months
    counting more and the store's peak months toned down to its usual level, times the season. The month
    of ``as_of`` isn't over and has no actual units. Monthly sums are saved under ``out``.
    """
    now = to_utc(as_of)
    last = now.year * 12 + now.month - 1
    first = last - CHECKED_MONTHS
    units = materialize(monthly_units(fact), f"{out}/units")
    totals = units.groupBy("number").agg(F.sum("units").alias("total"))
    ago = F.col("target") - F.col("number")
    toned = units.where(F.col("number") <= last).join(totals, "number").withColumn(
        "target", F.explode(F.sequence(F.greatest(F.col("number"), F.lit(first)), F.lit(last)))).join(
        store_levels(totals, first, last), "target", "left")
    usual = F.coalesce(F.least(F.lit(1.0), F.col("level") / F.when(F.col("total") > 0, F.col("total"))), F.lit(1.0))
    weighted = F.when(ago.between(1, HISTORY_MONTHS), F.col("units") * usual * F.pow(F.lit(DECAY), ago - 1))
    sums = toned.groupBy("target", "product_id").agg(
        F.max(F.when(ago > 0, ago)).alias("age"), F.coalesce(F.sum(weighted), F.lit(0.0)).alias("weighted"),
        F.coalesce(F.sum(F.when(ago == 0, F.col("units"))), F.lit(0)).alias("sold"), F.max("season").alias("season"))
    weights = (1 - F.pow(F.lit(DECAY), F.least("age", F.lit(HISTORY_MONTHS)))) / (1 - DECAY)
    expected = F.col("weighted") / weights * F.coalesce("season", F.lit(1.0))
    return sums.where("age is not null").select(
        month_of(F.col("target")).alias("month"), "product_id", F.when(F.col("target") < last, F.col("sold")).alias("actual_units"),
        F.greatest(F.lit(0.0), expected).alias("forecast_units"))
