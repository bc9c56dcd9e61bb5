"""Streams over many small files: few batches, and results that add up over restarts."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from ordercraft.session import local_path, new_run_folder
from ordercraft.streaming import lines

ORDER = "order_id string, customer_id string, order_purchase_timestamp string, " \
        "order_delivered_customer_date string, order_estimated_delivery_date string"
LINE = "order_id string, order_item_id long, product_id string, shipping_limit_date string, " \
       "price decimal(18,2), freight_value decimal(18,2)"
PAYMENT = "order_id string, payment_sequential long, payment_type string, payment_value decimal(18,2)"


@pytest.fixture
def landed(spark):
    """Rows land as one file each; ``run`` is a fresh folder for the stream."""
    run = new_run_folder(spark, "test-streams")

    def land(name: str, schema: str, rows: list[tuple]):
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{run}/{name}")
        return f"{run}/{name}", spark.createDataFrame([], schema).schema

    return run, land


def batches_with_files(run: str) -> int:
    """Batches of the stream's checkpoint that took files from its first source."""
    folder = os.path.join(local_path(run), "checkpoint", "sources", "0")
    found = set()
    for name in os.listdir(folder):
        if not name.startswith("."):
            with open(os.path.join(folder, name)) as log:
                found |= {json.loads(row)["batchId"] for row in log.read().splitlines()[1:]}
    return len(found)


def state_stores(run: str) -> bool:
    """Whether the stream keeps state stores, which every batch opens and
    commits once per shuffle partition, however few rows it has."""
    return os.path.exists(os.path.join(local_path(run), "checkpoint", "state"))


def order(i: int, hour: int = 10) -> tuple:
    return f"o{i}", f"c{i}", f"2018-01-0{i} {hour}:30:00", "2018-02-10 00:00:00", "2018-02-01 00:00:00"


def line(i: int, price: str) -> tuple:
    return f"o{i}", 1, "p1", "2018-01-09 00:00:00", Decimal(price), Decimal("1.00")


def test_daily_revenue(spark, landed):
    run, land = landed
    stored = spark.createDataFrame([("o1", datetime(2018, 1, 1, 10)), ("o2", datetime(2018, 1, 1, 11))],
                                   "order_id string, order_purchase_timestamp timestamp_ntz")
    for rows in ([line(1, "5.00"), line(2, "7.00"), line(1, "5.00")], [line(2, "7.00"), line(2, "8.00")]):
        folder, schema = land("items", LINE, rows)
        found = lines.daily_revenue(spark, folder, schema, stored, f"{run}/sink", f"{run}/checkpoint")
    assert [tuple(r) for r in found.collect()] == [(date(2018, 1, 1), 2, 3, Decimal("23.00"))]
    assert batches_with_files(run) == 2


def test_payment_reconciliation(spark, landed):
    run, land = landed
    for items, paid in (([line(1, "5.00"), line(2, "7.00")], [("o1", 1, "Card", Decimal("4.00"))]),
                        ([line(1, "5.00")], [("o1", 2, "card", Decimal("2.00")), ("o1", 1, "card", Decimal("4.00"))])):
        (a, a_schema), (b, b_schema) = land("items", LINE, items), land("payments", PAYMENT, paid)
        found = lines.payment_reconciliation(spark, a, a_schema, b, b_schema, f"{run}/sink", f"{run}/checkpoint")
    assert [tuple(r) for r in found.collect()] == [("o1", Decimal("6.00"), Decimal("6.00"), Decimal("0.00"), False)]
    assert batches_with_files(run) == 2


def test_appended_facts(spark, landed):
    run, land = landed
    stored = spark.createDataFrame([("o1", "c1", datetime(2018, 1, 1, 10)), ("o2", "c2", datetime(2018, 1, 2, 11))],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([("c1", 1), ("c2", 2)], "customer_id string, customer_key long")
    products = spark.createDataFrame([("p1", 5)], "product_id string, product_key long")
    for rows in ([line(1, "5.00"), line(2, "7.00"), line(1, "5.00")], [line(2, "7.00"), line(2, "8.00")]):
        folder, schema = land("items", LINE, rows)
        found = lines.fact_orders_append(spark, folder, schema, stored, customers, products, f"{run}/sink", f"{run}/checkpoint")
    assert sorted((r.customer_key, r.product_key, r.total_revenue) for r in found.collect()) == [
        (1, 5, Decimal("6.00")), (2, 5, Decimal("8.00")), (2, 5, Decimal("9.00"))]
    assert batches_with_files(run) == 2


def test_payments_and_lines_are_recognised_across_batches(spark, landed):
    run, land = landed
    for items, paid in (([line(1, "5.00")], [("o1", 1, "card", None)]),
                        ([line(1, "5.00"), line(1, "6.00")], [("o1", 1, "card", None), ("o1", 2, "card", Decimal("13.00"))]),
                        ([line(1, "6.00")], [("o1", 2, " Card", Decimal("13.00"))])):
        (a, a_schema), (b, b_schema) = land("items", LINE, items), land("payments", PAYMENT, paid)
        found = lines.payment_reconciliation(spark, a, a_schema, b, b_schema, f"{run}/sink", f"{run}/checkpoint")
    assert [tuple(r) for r in found.collect()] == [("o1", Decimal("13.00"), Decimal("13.00"), Decimal("0.00"), False)]
    assert not state_stores(run)


def test_facts_are_appended_once_after_restarts(spark, landed):
    run, land = landed
    stored = spark.createDataFrame([("o1", "c1", datetime(2018, 1, 1, 10))],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([("c1", 1)], "customer_id string, customer_key long")
    products = spark.createDataFrame([("p1", 5)], "product_id string, product_key long")
    for rows in ([line(1, "5.00")], [line(1, "5.00"), line(1, "6.00")], [line(1, "6.00")]):
        folder, schema = land("items", LINE, rows)
        found = lines.fact_orders_append(spark, folder, schema, stored, customers, products, f"{run}/sink", f"{run}/checkpoint")
    assert sorted(r.total_revenue for r in found.collect()) == [Decimal("6.00"), Decimal("7.00")]
    assert not state_stores(run)


def test_only_used_columns_are_kept_of_known_rows(spark, landed):
    run, land = landed
    for rows in ([line(1, "5.00"), ("o1", 2, *line(1, "5.00")[2:])], [line(1, "5.00"), ("o1", 3, *line(1, "5.00")[2:])]):
        (a, a_schema), (b, b_schema) = land("items", LINE, rows), land("payments", PAYMENT, [("o1", 1, "card", Decimal("18.00"))])
        found = lines.payment_reconciliation(spark, a, a_schema, b, b_schema, f"{run}/sink", f"{run}/checkpoint")
    assert [tuple(r) for r in found.collect()] == [("o1", Decimal("18.00"), Decimal("18.00"), Decimal("0.00"), False)]
    assert not {"order_item_id", "product_id", "shipping_limit_date"} & set(spark.read.parquet(f"{run}/checkpoint/known").columns)
