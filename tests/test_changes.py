"""Differences between two states of a table against sets in plain Python."""

from __future__ import annotations

import random

import pytest

from ordercraft.operators.changes import changes

COLUMNS = ["a", "b", "text", "number"]


def _expected(earlier: list[tuple], later: list[tuple]) -> set[tuple]:
    """NaN is replaced by a text, since it does not equal itself."""
    def by_key(rows):
        found: dict[tuple, set] = {}
        for row in rows:
            found.setdefault(row[:2], set()).add(tuple("NaN" if v != v else v for v in row))
        return found

    old, new, out = by_key(earlier), by_key(later), set()
    for key in old.keys() | new.keys():
        was, now = old.get(key), new.get(key)
        if was == now:
            continue
        change = "added" if not was else "removed" if not now else "changed"
        differing = [c for i, c in enumerate(COLUMNS) if was and now and {r[i] for r in was} != {r[i] for r in now}]
        out.add((",".join(str(k) for k in key if k is not None), change, ",".join(differing) if was and now else None))
    return out


@pytest.fixture(scope="module")
def states(spark):
    """Made-up rows: few values, so that keys repeat with equal and different rows."""
    pick = random.Random(5)
    rows = [(pick.choice(["x", "y ", "y", None]), pick.randrange(12), pick.choice(["t", "T", "", None]),
             pick.choice([0.5, float("nan"), None])) for _ in range(160)]
    parts = rows[:110] + rows[:20], rows[40:]
    return parts, [spark.createDataFrame(p, "a string, b long, text string, number double") for p in parts]


def test_changes_equal_a_comparison_of_sets(states):
    (earlier, later), (old, new) = states
    found = [tuple(r) for r in changes(old, new, ["a", "b"]).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(earlier, later)
    assert {c for _, c, _ in found} == {"added", "removed", "changed"}


def test_equal_states_have_no_changes_and_swapping_turns_them_round(states):
    _, (old, new) = states
    assert changes(old, old.union(old).repartition(3), ["a", "b"]).isEmpty()
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(r[0], swap[r[1]], r[2]) for r in changes(old, new, ["a", "b"]).collect()} == \
        {tuple(r) for r in changes(new, old, ["a", "b"]).collect()}


def test_values_may_change_places_and_columns_may_be_new(spark):
    old = spark.createDataFrame([(1, "p", "q"), (1, "r", "s")], "id int, a string, b string")
    crossed = spark.createDataFrame([(1, "p", "s"), (1, "r", "q")], "id int, a string, b string")
    assert [tuple(r) for r in changes(old, crossed, ["id"]).collect()] == [("1", "changed", "")]
    wider = old.selectExpr("*", "'n' AS c")
    assert [tuple(r) for r in changes(old, wider, ["id"]).collect()] == [("1", "changed", "c")]
