"""Demand forecasts: worked by hand on sales made up for the tests, and measured on the test tables."""

import datetime as dt

import pytest

from tests import builders as B
from vitrine.operators.forecast import demand_forecast
from vitrine.plans import jobs

NOW = dt.datetime(2024, 11, 15, 12)


def sale(product, year, month, quantity, status=None):
    return {"order_id": 1, "product_id": product, "created_at": dt.datetime(year, month, 3), "quantity": quantity, "status": status}


def forecasts(spark, out, lines):
    rows = demand_forecast(B.fact_lines(spark, lines), str(out), NOW).collect()
    assert len({(r.month, r.product_id) for r in rows}) == len(rows)
    return {(r.month, r.product_id): (r.actual_units, r.forecast_units) for r in rows}


STEADY = [sale(1, 2023 + m // 12, m % 12 + 1, 10) for m in range(22)]


def test_steady_sales_continue(spark, tmp_path):
    found = forecasts(spark, tmp_path, [*STEADY, sale(2, 2024, 9, None), sale(3, 2024, 10, 5, "Pedido Cancelado"), sale(4, 2024, 11, 8)])
    assert sorted(month for month, product in found if product == 1) == [*("2023/11", "2023/12"), *(f"2024/{m:02}" for m in range(1, 12))]
    assert found["2024/10", 1] == (10, pytest.approx(10)) and found["2024/11", 1] == (None, pytest.approx(10))
    assert found["2024/10", 2] == (0, 0) and ("2024/09", 2) not in found  # sold before, though nobody knows how many
    assert not {3, 4} & {product for _, product in found}


def test_a_peak_a_year_ago_comes_again(spark, tmp_path):
    found = forecasts(spark, tmp_path, [*STEADY, sale(1, 2023, 11, 20)])
    assert found["2024/11", 1][1] == pytest.approx(30)
    assert found["2023/12", 1][1] == pytest.approx(10)  # the peak itself doesn't raise the next month


def test_later_sales_change_no_earlier_forecast(spark, tmp_path):
    before = forecasts(spark, tmp_path / "a", STEADY)
    after = forecasts(spark, tmp_path / "b", [*STEADY, sale(1, 2024, 6, 500), sale(1, 2026, 1, 9)])
    assert all(after[k][1] == pytest.approx(v[1]) for k, v in before.items() if k[0] <= "2024/06")
    assert after["2024/06", 1][0] == 510


def test_better_than_repeating_the_last_month(spark, medium_folder):
    rows = jobs.demand_forecast(spark, medium_folder).toPandas()
    units = rows.pivot(index="product_id", columns="month", values="actual_units")
    known = rows[rows.actual_units.notna() & (rows.month > "2023/11")].copy()
    months = sorted(units.columns)
    previous = [units.at[p, months[months.index(m) - 1]] for p, m in zip(known.product_id, known.month, strict=True)]
    known["previous"] = previous
    known = known.dropna()
    assert (known.forecast_units - known.actual_units).abs().sum() <= 0.9 * (known.previous - known.actual_units).abs().sum()
    assert rows.forecast_units.min() >= 0
