"""Measure helpers: conditional sums and counts, guarded ratios.

Many report figures are sums of the same column under different date
conditions (yesterday, this month, last 30 days...). They are all computed
in one aggregation pass as ``sum(CASE WHEN cond THEN x END)``, so the fact is
scanned and shuffled once no matter how many periods a report shows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(cond: Column, value: Column, zero: bool = True) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds (0 when none if ``zero``)."""
    s = F.sum(F.when(cond, value))
    return F.coalesce(s, F.lit(0)) if zero else s


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def pct_change(current: Column, base: Column, zero_base: Column | None = None,
               digits: int | None = None) -> Column:
    """(current - base) / base * 100.

    When the base is 0 (or null) the result is ``zero_base`` (null unless
    given). ``digits`` rounds half to even.
    """
    b = base.cast("double")
    change = (current.cast("double") - b) / b * F.lit(100.0)
    if digits is not None:
        change = F.bround(change, digits)
    fallback = zero_base if zero_base is not None else F.lit(None).cast("double")
    return F.when(b.isNull() | (b == 0), fallback).otherwise(change)


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double; null when ``whole`` is 0 or null."""
    w = whole.cast("double")
    return F.when(w.isNull() | (w == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * part.cast("double") / w)
