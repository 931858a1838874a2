"""Time buckets: start date and display label per grain.

Buckets are grouped and ordered by their start date; the label is only for
display (text order of labels such as 'Jan-24' is not time order). Labels
are computed from the bucket start so one bucket has exactly one label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("Year", "Quarter", "Month", "Week", "Date")


def _check(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return grain


def bucket_start(dt: Column, grain: str) -> Column:
    """First day of the bucket holding ``dt`` (weeks start on Monday, ISO)."""
    g = _check(grain)
    if g == "Year":
        return F.trunc(dt, "year")
    if g == "Quarter":
        return F.trunc(dt, "quarter")
    if g == "Month":
        return F.trunc(dt, "month")
    if g == "Week":
        return F.trunc(dt, "week")
    return dt


def bucket_label(start: Column, grain: str) -> Column:
    """Display label of a bucket from its start date.

    Year '2024'; Quarter '2024Q1'; Month 'Jan-24'; Week: calendar year of the
    date, ' - week ', ISO week number (so 2024-12-30 reads '2024 - week 1');
    Date 'yyyy-MM-dd'.
    """
    g = _check(grain)
    if g == "Year":
        return F.date_format(start, "yyyy")
    if g == "Quarter":
        return F.concat(F.year(start).cast("string"), F.lit("Q"),
                        F.quarter(start).cast("string"))
    if g == "Month":
        return F.date_format(start, "MMM-yy")
    if g == "Week":
        return F.concat(F.year(start).cast("string"), F.lit(" - week "),
                        F.weekofyear(start).cast("string"))
    return F.date_format(start, "yyyy-MM-dd")
