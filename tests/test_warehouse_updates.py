"""A warehouse loaded in batches against one built from all rows at once."""

from __future__ import annotations

import tempfile

import pytest

from compare import plan_of
from ordercraft.plans import warehouse_updates

RAW = ["customers", "shop_orders", "products", "order_items", "payments", "reviews", "sellers"]


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stored_rows_are_compared_by_digest(spark):
    stored = spark.createDataFrame([(1, None), (2, "b")], "id long, city string")
    rows = spark.createDataFrame([(1, None), (2, None), (3, "b")], "id long, city string")
    new = warehouse_updates._unseen(rows, stored)
    assert plan_of(new).count("Exchange") <= 2
    assert sorted(r.id for r in new.collect()) == [2, 3]
