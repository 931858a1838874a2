"""Wide bucket matrices: one column per time bucket, newest first.

Reports are computed in long form (key, bucket_start, value); a matrix view
pivots them with an explicit, bounded list of buckets derived from the date
range on the driver (pure date arithmetic, no job), so the pivot needs no
extra pass to discover its columns and its width is fixed by the range, not
by the data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.clock import add_months

_WEEK = _dt.timedelta(days=7)
_DAY = _dt.timedelta(days=1)

MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov",
               "Dec")


def _start(d: _dt.date, grain: str) -> _dt.date:
    if grain == "Year":
        return _dt.date(d.year, 1, 1)
    if grain == "Quarter":
        return _dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    if grain == "Month":
        return d.replace(day=1)
    if grain == "Week":
        return d - _dt.timedelta(days=d.weekday())
    return d


def _next(d: _dt.date, grain: str) -> _dt.date:
    if grain == "Year":
        return _dt.date(d.year + 1, 1, 1)
    if grain == "Quarter":
        return add_months(d, 3)
    if grain == "Month":
        return add_months(d, 1)
    if grain == "Week":
        return d + _WEEK
    return d + _DAY


def label(start: _dt.date, grain: str) -> str:
    """Driver-side twin of :func:`spendlens.functions.buckets.bucket_label`."""
    if grain == "Year":
        return f"{start.year}"
    if grain == "Quarter":
        return f"{start.year}Q{(start.month - 1) // 3 + 1}"
    if grain == "Month":
        return f"{MONTH_NAMES[start.month - 1]}-{start.year % 100:02d}"
    if grain == "Week":
        return f"{start.year} - week {start.isocalendar()[1]}"
    return start.isoformat()


def bucket_starts(lo: _dt.date, hi: _dt.date, grain: str) -> list[_dt.date]:
    """Start dates of every bucket touching lo..hi, newest first."""
    out, s = [], _start(lo, grain)
    while s <= hi:
        out.append(s)
        s = _next(s, grain)
    return out[::-1]


def pivot_buckets(long: DataFrame, keys: Sequence[str], value: str, grain: str,
                  lo: _dt.date, hi: _dt.date, total: str | None = "total") -> DataFrame:
    """Pivot (keys, bucket_start, value) to one column per bucket, newest
    first, named by the bucket label (a repeated label gets its start date
    appended). Empty cells are null; ``total`` sums the row's cells."""
    starts = bucket_starts(lo, hi, grain)
    labels = [label(s, grain) for s in starts]
    names = [lb if labels.count(lb) == 1 else f"{lb} ({s.isoformat()})"
             for lb, s in zip(labels, starts)]
    rows = long.filter(F.col("bucket_start").between(F.lit(starts[-1]), F.lit(starts[0])))
    wide = rows.groupBy(*keys).pivot("bucket_start", starts).agg(F.sum(value))
    cells = [F.col(f"`{s.isoformat()}`").alias(n) for s, n in zip(starts, names)]
    out = wide.select(*keys, *cells)
    if total:
        out = out.withColumn(total, sum((F.coalesce(F.col(f"`{n}`"), F.lit(0)) for n in names),
                                        F.lit(0)))
    return out
