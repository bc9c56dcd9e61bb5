"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["shop_orders", "order_items", "payments", "reviews", "customers", "products", "sellers",
              "geolocation", "category_translation"]


def duck_connection(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _exact_part(row):
    """The row with every float replaced by a marker: rows must agree exactly here."""
    return tuple("<float>" if isinstance(x, float) else x for x in row)


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if isinstance(x, float) else str(x)) for x in row)


def _close(r, s) -> bool:
    for x, y in zip(r, s):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    """Return a list of differences (empty when equal as multisets).

    Non-float values must match exactly; floats match within a small tolerance,
    since the two engines may sum in different orders."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    groups_a, groups_b = {}, {}
    for r in spark_rows:
        groups_a.setdefault(_exact_part(r), []).append(r)
    for r in duck_rows:
        groups_b.setdefault(_exact_part(r), []).append(r)
    only_a, only_b = [], []
    for key in set(groups_a) | set(groups_b):
        a = sorted(groups_a.get(key, []), key=_sort_key)
        b = sorted(groups_b.get(key, []), key=_sort_key)
        for r, s in zip(a, b):
            if not _close(r, s):
                only_a.append(r)
                only_b.append(s)
        only_a.extend(a[len(b):])
        only_b.extend(b[len(a):])
    for r in only_a[:limit]:
        problems.append(f"spark only: {r}")
    for r in only_b[:limit]:
        problems.append(f"duckdb only: {r}")
    return problems


def plan_of(df) -> str:
    """The physical plan as text, for tests of what is moved between tasks."""
    return df._jdf.queryExecution().executedPlan().toString()
