"""Approximate reports stay within their stated errors of exact counts."""

from __future__ import annotations

from collections import defaultdict

import pytest
from ordercraft.plans.cleaning import CleanTables
from ordercraft.plans.delivery import approx_delivery_day_quantiles_job, delivery_days, orders_with_state
from ordercraft.plans.quality import approx_product_medians_job
from ordercraft.schema import PRODUCT_MEASURES


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(spark, request):
    folder = request.getfixturevalue(request.param)
    return folder, CleanTables.load(spark, folder)


def assert_rank(values: list, value: float, share: float, accuracy: int = 10_000) -> None:
    """``value`` is one of ``values`` and stands where the share falls, give or take the error."""
    slack = len(values) / accuracy + 1
    below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
    assert value in values and below - slack <= share * len(values) <= up_to + slack


def test_delivery_quantiles(spark, tables):
    folder, c = tables
    days = defaultdict(list)
    for r in delivery_days(orders_with_state(c.orders, c.customer_states)).where("delivery_days IS NOT NULL").collect():
        days[r.customer_state].append(r.delivery_days)
    found = approx_delivery_day_quantiles_job(spark, folder).collect()
    assert {r.customer_state: r.orders for r in found} == {s: len(d) for s, d in days.items()}
    for r in found:
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert_rank(days[r.customer_state], value, share)


def test_product_medians(spark, tables):
    folder, c = tables
    rows = c.raw.products.collect()
    found = {r.column_name: r for r in approx_product_medians_job(spark, folder).collect()}
    assert sorted(found) == sorted(PRODUCT_MEASURES)
    for name, r in found.items():
        values = [p[name] for p in rows if p[name] is not None and p[name] == p[name]]
        assert r.n == len(values)
        assert_rank(values, r.approx_median, 0.5)
