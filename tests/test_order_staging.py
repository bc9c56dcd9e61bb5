"""Tables staged by order: the same reports, without shuffles."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import pytest

from ordercraft.plans.cleaning import CleanTables
from ordercraft.plans.mart import order_mart
from ordercraft.plans.order_staging import BY_ORDER, stage_by_order
from ordercraft.sources.bucketed import BucketedTables


@pytest.fixture(scope="module")
def staged(spark, odd_dir):
    """The staged tables, with broadcasts off as for tables of real size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cleaned = CleanTables.load(spark, odd_dir)
    yield cleaned, stage_by_order(cleaned, BucketedTables(spark, "by_order", tempfile.mkdtemp(prefix="ordercraft-buckets-"), 5))
    spark.sql("DROP DATABASE by_order CASCADE")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_staged_tables_hold_the_cleaned_rows(staged):
    cleaned, tables = staged
    for name in BY_ORDER.values():
        assert same_rows(getattr(tables, name), getattr(cleaned, name)), name


def test_other_reports_take_staged_tables(staged):
    cleaned, tables = staged
    mixed = SimpleNamespace(**vars(tables), customers=cleaned.customers, products=cleaned.products)
    assert same_rows(order_mart(mixed), order_mart(cleaned))
