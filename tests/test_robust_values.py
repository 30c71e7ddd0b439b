"""Values that exports should not hold but do: each must give a defined result (all made up for the tests)."""

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import items
from vitrine.functions.dates import with_timestamp
from vitrine.functions.numbers import parse_decimal_comma, parse_whole_text
from vitrine.operators.dedup import number_rows
from vitrine.operators.reports import calendar_month_filter
from vitrine.sources.processed import count_differences


@pytest.mark.parametrize("text", ["1705312800000", "20240115103000", "+55 (11) 91234-5678", "9" * 400, "99999999999/1/2024"])
def test_digit_runs_are_no_dates(spark, text):
    parsed = with_timestamp(spark.createDataFrame([(text,)], "t string"), "t", "at").first()
    assert parsed["at"] is None


def test_long_fractions_are_cut_to_microseconds(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00.1234567891",)], "t string")
    assert with_timestamp(df, "t", "at").select(F.col("at").cast("string")).first()[0] == "2024-01-01 10:00:00.123456"


def test_item_arrays_are_strict_json(spark):
    good = ['[{"a":1}]', '[{"a":1,"a":2}]', "[]", " [1] "]
    bad = ['[{"a":1}]]', '[{"a":1}]]xyz', "[]][", "[1],[2]", "{}", "", "[1", '[1],"end of items"']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = df.select("t", items.items_array(items.parse_wrapped(F.col("t"))).isNotNull().alias("ok")).collect()
    assert {r.t for r in found if r.ok} == set(good)


def test_only_exactly_whole_text_is_a_whole_number(spark):
    values = {"122.99999999999": None, "123.0": 123, "123.": 123, "123": 123, "1.2e3": 1200, "1.25e1": None, "x": None, "-7.00": -7}
    df = spark.createDataFrame([(t,) for t in values], "t string")
    assert {r[0]: r[1] for r in df.select("t", parse_whole_text(F.col("t"))).collect()} == values


def test_numbering_does_not_depend_on_further_columns(spark):
    df = spark.range(60_000).select(F.concat(F.lit("f"), F.col("id") % 7).alias("file"), (F.col("id") * 13 % 60_000).cast("int").alias("row"),
                                    F.sha2(F.col("id").cast("string"), 512).alias("extra")).repartition(9)
    ids = number_rows(df, ["file", "row"], "n")
    assert ids.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (1, 60_000, 60_000)
    order = [(r.file, r.row) for r in ids.orderBy("n").select("file", "row").collect()]
    assert order == sorted(order)


def test_comparison_sees_moved_nulls_and_counts_a_change_once(spark):
    one = spark.createDataFrame([("a", None), ("x", "y")], "p string, q string")
    assert count_differences(one, spark.createDataFrame([(None, "a"), ("x", "y")], "p string, q string")) == 1
    assert count_differences(one, one) == 0


def test_month_bounds_are_utc_whatever_the_local_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        utc = dt.timezone.utc
        days = [dt.datetime(2024, 11, 1, tzinfo=utc), dt.datetime(2024, 12, 1, 1, tzinfo=utc), dt.datetime(2024, 10, 31, 23, tzinfo=utc)]
        df = spark.createDataFrame([(i, d.isoformat()) for i, d in enumerate(days)], "n int, t string").select(
            "n", F.to_timestamp("t").alias("created_at"))
        assert [r.n for r in calendar_month_filter(df, 2024, 11).collect()] == [0]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_extreme_exponents_and_lengths_are_settled_in_seconds(spark):
    """Each text with its amount and its whole number."""
    values = {
        "1e-99999999": (0, None), "0e99999999": (0, 0), "1e99999999": (None, None), "1e-100": (0, None), "1e3": (1000, 1000),
        "120e-1": (12, 12), "125e-1": ("12.5", None), "1.20e1": (12, 12), "2e0000000001": (20, 20), "0" * 3000 + "12,75": ("12.75", None),
        "1.5" + "0" * 5000: ("1.5", None), "7." + "0" * 5000: (7, 7), "9" * 2_000_000: (None, None),
    }
    df = spark.createDataFrame([(t,) for t in values], "t string")
    start = time.monotonic()
    found = {r[0]: (r[1], r[2]) for r in df.select("t", parse_decimal_comma(F.col("t")), parse_whole_text(F.col("t"))).collect()}
    assert time.monotonic() - start < 30
    assert found == {t: (None if a is None else Decimal(a), n) for t, (a, n) in values.items()}
