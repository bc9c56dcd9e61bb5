"""Money and ratio expressions.  Money is ``decimal(18,2)`` and stays exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(28,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_total(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """``price + freight``; null if either part is null."""
    return _c(price) + _c(freight)


def money_sum(col: Column | str, zero_if_empty: bool = False) -> Column:
    """Exact decimal sum as ``decimal(28,2)``; nulls add nothing."""
    s = F.sum(_c(col)).cast(MONEY_TOTAL)
    return F.coalesce(s, F.lit(0).cast(MONEY_TOTAL)) if zero_if_empty else s


def abs_difference(a: Column | str, b: Column | str) -> Column:
    return F.abs(_c(a) - _c(b))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole for counts, rounded half up to two places.

    Integer arithmetic keeps the rounding exact: round(x) = floor(x + 1/2),
    with x = 10000 * part / whole.  Null when ``whole`` is 0 or null.
    """
    p, w = _c(part).cast("long"), _c(whole).cast("long")
    a, b = p * 20000 + w, w * 2
    hundredths = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(w > 0, hundredths / F.lit(100.0))


def ratio(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a double; null when ``whole`` is 0 or null."""
    w = _c(whole)
    return F.when(w != 0, _c(part).cast("double") / w.cast("double"))
