"""Column functions on hand-worked values (all inputs are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import dates as D
from vitrine.functions.numbers import parse_decimal_comma, pct_change, share_pct_rounded
from vitrine.functions.text import blank_to_null, replace_whole_values, strip_ws


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_parse_decimal_comma(spark):
    cases = {
        " 49,9 ": Decimal("49.9"), "1.234": Decimal("1.234"), "1e3": Decimal("1000"), "2.": Decimal("2"),
        ".5": Decimal("0.5"), " 182,70": Decimal("182.70"), "-5,50": Decimal("-5.5"), "182": Decimal("182"),
        "nan": None, "NaN": None, "": None, "1.234,56": None, "12 3": None, "abc": None, None: None,
    }
    rows = one_column(spark, list(cases)).select("x", parse_decimal_comma(F.col("x")).alias("y")).collect()
    got = {r.x: r.y for r in rows}
    for text, want in cases.items():
        assert got[text] == want, text


def test_order_timestamp_forms(spark):
    cases = {
        "03/04/2024": dt.datetime(2024, 4, 3),
        "04/25/2024": dt.datetime(2024, 4, 25),
        "31/01/2024 22:30:00-03:00": dt.datetime(2024, 2, 1, 1, 30),
        "31/01/2024 22:30": dt.datetime(2024, 1, 31, 22, 30),
        "5-3-2024 7:05": dt.datetime(2024, 3, 5, 7, 5),
        "2024-03-05T10:11:12Z": dt.datetime(2024, 3, 5, 10, 11, 12),
        "2024-03-05 10:11:12": dt.datetime(2024, 3, 5, 10, 11, 12),
        "2024-03-05": dt.datetime(2024, 3, 5),
        " 03/04/2024 ": dt.datetime(2024, 4, 3),
        "31/02/2024": None, "2024-13-01": None, "00/00/0000": None, "ontem": None, "#VALUE!": None,
        "21/08/96": None, "": None, None: None,
    }
    df = D.with_order_timestamp(one_column(spark, list(cases)), "x", "ts", ok_col="ok")
    got = {r.x: (r.ts, r.ok) for r in df.collect()}
    for text, want in cases.items():
        assert got[text][0] == want, text
    assert got["31/02/2024"][1] is False and got["ontem"][1] is False
    assert got[""][1] is True and got[None][1] is True and got["03/04/2024"][1] is True


def test_customer_dates_two_digit_years(spark):
    cases = {"21/08/96": dt.date(1996, 8, 21), "21/08/68": dt.date(2068, 8, 21), "01/01/69": dt.date(1969, 1, 1),
             "1996-08-21": dt.date(1996, 8, 21), "31/02/1990": None, "00/00/0000": None}
    df = D.with_customer_date(one_column(spark, list(cases)), "x", "d")
    got = {r.x: r.d for r in df.collect()}
    assert got == cases


def test_pct_change(spark):
    df = spark.createDataFrame([(150, 100), (5, 0), (0, 100), (50, -100)], "c int, p int")
    got = [r.v for r in df.select(pct_change(F.col("c"), F.col("p")).alias("v")).collect()]
    assert got == [50.0, 0.0, -100.0, -150.0]


def test_share_rounding_is_exact_half_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 32), (3, 32), (0, 5), (5, 5)], "n long, t long")
    got = [r.p for r in df.select(share_pct_rounded(F.col("n"), F.col("t")).alias("p")).collect()]
    assert got == [12.5, 33.33, 66.67, 3.12, 9.38, 0.0, 100.0]


def test_age_years(spark):
    births = [(dt.date(2000, 2, 29),), (dt.date(2023, 6, 1),), (None,)]
    df = spark.createDataFrame(births, "b date")

    def at(d):
        return [r.a for r in df.select(D.age_years(F.col("b"), d).alias("a")).collect()]

    assert at(dt.date(2023, 2, 28)) == [22, -1, None]
    assert at(dt.date(2023, 3, 1)) == [23, -1, None]


def test_age_band(spark):
    df = spark.createDataFrame([(0,), (17,), (18,), (23,), (24,), (29,), (30,), (35,), (36,), (-1,), (None,)], "a int")
    got = [r.b for r in df.select(D.age_band(F.col("a")).alias("b")).collect()]
    assert got == ["0 a 17 anos", "0 a 17 anos", "18 a 23 anos", "18 a 23 anos", "24 a 29 anos", "24 a 29 anos",
                   "30 a 35 anos", "30 a 35 anos", "Desconhecido", "Desconhecido", "Desconhecido"]


def test_calendar_arithmetic():
    assert D.add_months(dt.datetime(2024, 2, 29, 10), -12) == dt.datetime(2023, 2, 28, 10)
    assert D.add_months(dt.datetime(2024, 3, 31), -1) == dt.datetime(2024, 2, 29)
    assert D.month_start(dt.datetime(2024, 1, 15, 12), -1) == dt.datetime(2023, 12, 1)


def test_text_helpers(spark):
    df = one_column(spark, ["", " ", " a ", "MercadoPago V1", "MercadoPago V1 ", None])
    rows = df.select(blank_to_null(F.col("x")).alias("b"), strip_ws(F.col("x")).alias("s"),
                     replace_whole_values(F.col("x"), {"MercadoPago V1": "Mercado Pago"}).alias("r")).collect()
    assert [r.b for r in rows] == [None, " ", " a ", "MercadoPago V1", "MercadoPago V1 ", None]
    assert [r.s for r in rows][:3] == ["", "", "a"]
    assert [r.r for r in rows] == ["", " ", " a ", "Mercado Pago", "MercadoPago V1 ", None]


@pytest.mark.parametrize("label_fn,want", [(D.month_label, "2024/01"), (D.day_label, "31/01/2024")])
def test_labels(spark, label_fn, want):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 59),)], "t timestamp")
    assert df.select(label_fn(F.col("t")).alias("l")).first().l == want
