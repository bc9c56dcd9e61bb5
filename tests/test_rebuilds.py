"""Rebuilds, refreshes and time parsing, on small rows with known answers."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pytest
from ordercraft.functions.time import parse_timestamp
from ordercraft.operators.graph import connected_components
from ordercraft.plans.batch import refresh_all
from ordercraft.schema import RAW_TYPES
from ordercraft.sources.store import TableStore


def test_time_text_with_a_line_break_is_null(spark):
    rows = spark.createDataFrame([("2022-01-01 10:00:00",), ("2022-01-01 10:00:00\n",), ("2022-01-01\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [False, True, True]


def test_long_chains_are_one_component(spark):
    up = list(range(100))
    mixed = random.Random(3).sample(up, len(up))
    for order in (up, mixed):
        edges = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001)], "a long, b long")
        found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
        assert {found[i] for i in up} == {0} and found[1001] == 1000


def test_half_written_table_is_not_there(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-store-"))
    store.replace("t", spark.range(3))
    assert store.exists("t") and not store.exists("u")
    os.remove(f"{store.path('t')}/_SUCCESS")
    assert not store.exists("t")


def test_second_refresh_sees_new_data(spark, small_dir):
    source, root = tempfile.mkdtemp(prefix="ordercraft-src-"), tempfile.mkdtemp(prefix="ordercraft-refresh-")
    for table in RAW_TYPES:
        shutil.copy(os.path.join(small_dir, f"{table}.parquet"), source)
    first = refresh_all(spark, source, root).first()
    lines = spark.read.parquet(f"{small_dir}/order_items.parquet").where("order_item_id = 1")
    lines.coalesce(1).write.mode("overwrite").parquet(f"{source}/order_items.parquet")
    second = refresh_all(spark, source, root).first()
    assert second["staging_revenue"] < first["staging_revenue"]
    assert second["staging_revenue"] == refresh_all(spark, source, root).first()["staging_revenue"]
    assert sorted(os.listdir(f"{root}/warehouse/builds")) == ["0", "1"]


def test_stored_tables_take_little_space(spark):
    table = TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-space-")).replace("rows", spark.range(9))
    assert all(name.endswith(".zstd.parquet") for name in table.inputFiles())
