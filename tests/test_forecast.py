"""Demand forecasts on weekly series the tests build."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from ordercraft.plans.forecast import category_demand_forecast

MONDAY = date(2021, 1, 4)
WEEKS = 130


def series(spark, change=lambda k, units: units):
    """Two categories with a yearly peak, one of them growing, and one that sold only once."""
    rows = [(c, MONDAY + timedelta(weeks=k), change(k, round((base + growth * k) * (3 if k % 52 in (18, 19, 20) else 1))))
            for c, base, growth in (("a", 40, 0), ("b", 20, 1)) for k in range(WEEKS + 1)]
    return spark.createDataFrame([*rows, ("c", MONDAY + timedelta(weeks=WEEKS - 2), 5)], "category string, week_start date, units long")


@pytest.fixture(scope="module")
def found(spark):
    return {(r.category, r.week_start): r for r in category_demand_forecast(series(spark)).collect()}


def test_every_category_has_eight_weeks_before_and_after(found):
    latest = MONDAY + timedelta(weeks=WEEKS)
    assert sorted(found) == [(c, latest + timedelta(weeks=k)) for c in "abc" for k in range(-8, 8)]
    assert all((r.actual_units is None) == (r.week_start >= latest) and r.forecast_units >= 0 for r in found.values())
    assert sum(r.actual_units or 0 for (c, _), r in found.items() if c == "c") == 5


def test_backtest_beats_the_units_of_the_week_before(spark, found):
    sold = {(r.category, r.week_start): r.units for r in series(spark).collect()}
    tested = [r for r in found.values() if r.actual_units is not None and r.category != "c"]
    missed = sum(abs(r.forecast_units - r.actual_units) for r in tested)
    naive = sum(abs(sold[r.category, r.week_start - timedelta(weeks=1)] - r.actual_units) for r in tested)
    assert missed < naive / 2


def test_later_units_leave_the_backtest_alone(spark, found):
    changed = category_demand_forecast(series(spark, lambda k, units: units * 7 if k >= WEEKS - 8 else units)).collect()
    for r in changed:
        before = found[r.category, r.week_start]
        if r.actual_units is not None:
            assert r.forecast_units == before.forecast_units
        elif r.category != "c":
            assert r.forecast_units > before.forecast_units


def test_no_sales_give_no_forecast(spark):
    assert category_demand_forecast(series(spark).limit(0)).count() == 0
