"""Table-generic operators checked against brute-force versions on small
tables the tests build, including nulls, copies and one hot key."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest

from ordercraft.operators import graph
from ordercraft.operators.aggregates import grouped_median
from ordercraft.operators.graph import bipartite_components, connected_components
from ordercraft.plans.quality import approx_heavy_sellers


def _rows_with_a_hot_copy_group():
    rng = random.Random(7)
    rows = [("hot", "same city", None)] * 2500
    rows += [(f"id{i % 400}", rng.choice(["a", "b", None]), rng.choice([1.5, None, 3.0])) for i in range(1200)]
    rows += [(None, None, None)] * 3
    return rows


def test_grouped_median_matches_statistics_median(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3001)]
    rows += [(f"g{i % 9}", float(rng.randint(-20, 20))) for i in range(500)]
    rows += [("g1", None), ("only_nulls", None), ("pair", 1.0), ("pair", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in grouped_median(df, ["g"], "v", buckets=8).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(("L", a))] = find(("R", b))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    return {frozenset(g) for g in groups.values()}


def test_bipartite_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"p{rng.randint(0, 300)}", f"s{rng.randint(0, 120)}") for _ in range(400)]
    edges += [(f"chain{i}", f"link{i}") for i in range(30)] + [(f"chain{i + 1}", f"link{i}") for i in range(29)]
    edges += edges[:50]
    df = spark.createDataFrame(edges, "person string, seller string")
    left, right = bipartite_components(df, "person", "seller")
    groups = {}
    for r in left.collect():
        groups.setdefault(r.label, set()).add(("L", r.node_id))
    for r in right.collect():
        groups.setdefault(r.label, set()).add(("R", r.node_id))
    assert {frozenset(g) for g in groups.values()} == _union_find_components(edges)


def test_heavy_sellers_keep_every_heavy_and_no_light_seller(spark):
    rng = random.Random(5)
    sellers = ["big"] * 3000 + ["edge"] * 60 + [f"s{rng.randint(0, 3000)}" for _ in range(2940)]
    df = spark.createDataFrame([(f"o{i}", s) for i, s in enumerate(sellers)], "order_id string, seller_id string")
    got = {r.seller_id: r.approx_lines for r in approx_heavy_sellers(df).collect()}
    truth = Counter(sellers)
    m = len(sellers)
    for s, n in truth.items():
        if n >= 0.01 * m:
            assert s in got
    for s, n in got.items():
        assert truth[s] >= 0.009 * m
        assert abs(n - truth[s]) <= 0.001 * m


def test_only_the_right_side_is_searched_for_components(spark, monkeypatch):
    searched = []

    def record(edges, src, dst):
        searched.extend(edges.select(src, dst).collect())
        return connected_components(edges, src, dst)

    monkeypatch.setattr(graph, "connected_components", record)
    df = spark.createDataFrame([("p1", "s1"), ("p1", "s2"), ("p2", "s2"), ("s1", "s3"), (None, "s4")], "person string, seller string")
    left, right = bipartite_components(df, "person", "seller")
    assert {tuple(r) for r in left.collect()} == {("p1", "s1"), ("p2", "s1"), ("s1", "s3")}
    assert {tuple(r) for r in right.collect()} == {("s1", "s1"), ("s2", "s1"), ("s3", "s3")}
    assert {tuple(r) for r in searched} == {("s1", "s1"), ("s1", "s2"), ("s2", "s2"), ("s3", "s3")}
