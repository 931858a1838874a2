"""Reporting dates derived from an explicit as-of date.

Reports never read the wall clock: every "yesterday", "this month" or
"last 30 days" is computed from the ``as_of`` date passed in, so a report for
a given day is reproducible. The dates are computed once on the driver and
enter the plan as literals, which lets Catalyst push them into Parquet scans.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

DEFAULT_AS_OF = _dt.date(2025, 6, 20)


def to_date(value: _dt.date | str | None, default: _dt.date = DEFAULT_AS_OF) -> _dt.date:
    if value is None:
        return default
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def month_start(d: _dt.date) -> _dt.date:
    return d.replace(day=1)


def add_months(d: _dt.date, n: int) -> _dt.date:
    """First-of-month arithmetic (only used on month starts)."""
    m = d.year * 12 + (d.month - 1) + n
    return _dt.date(m // 12, m % 12 + 1, 1)


def quarter_start(d: _dt.date) -> _dt.date:
    return _dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


@dataclass(frozen=True)
class AsOf:
    """Calendar anchors of a report day.

    ``today`` is the as-of day itself (its data is incomplete and is excluded
    from the spend fact); ``yesterday`` is the last complete day.
    """

    today: _dt.date

    @classmethod
    def of(cls, value: _dt.date | str | None = None) -> "AsOf":
        return cls(to_date(value))

    @property
    def yesterday(self) -> _dt.date:
        return self.today - _dt.timedelta(days=1)

    @property
    def day_before(self) -> _dt.date:
        return self.today - _dt.timedelta(days=2)

    def days_ago(self, n: int) -> _dt.date:
        return self.today - _dt.timedelta(days=n)

    @property
    def month_start(self) -> _dt.date:
        return month_start(self.today)

    @property
    def last_month_start(self) -> _dt.date:
        return add_months(self.month_start, -1)

    @property
    def last_month_end(self) -> _dt.date:
        return self.month_start - _dt.timedelta(days=1)

    @property
    def quarter_start(self) -> _dt.date:
        return quarter_start(self.today)

    @property
    def year_start(self) -> _dt.date:
        return _dt.date(self.today.year, 1, 1)


# Named reporting time frames: name -> days back (None for calendar frames).
TIME_FRAMES = ("last_7_days", "last_30_days", "last_60_days", "last_90_days",
               "last_month", "current_month", "overall")
_FRAME_DAYS = {"last_7_days": 7, "last_30_days": 30, "last_60_days": 60,
               "last_90_days": 90}


def frame_bounds(frame: str, as_of: _dt.date | str | None = None,
                 lo: _dt.date | str | None = None,
                 hi: _dt.date | str | None = None) -> tuple[_dt.date | None, _dt.date | None]:
    """Resolve a named time frame to inclusive (first day, last day).

    ``overall`` gives (None, None): no filter, the data's own extent. ``custom``
    takes ``lo`` and ``hi`` as given.
    """
    a = AsOf.of(as_of)
    if frame in _FRAME_DAYS:
        return a.days_ago(_FRAME_DAYS[frame]), a.yesterday
    if frame == "last_month":
        return a.last_month_start, a.last_month_end
    if frame == "current_month":
        return a.month_start, a.yesterday
    if frame == "overall":
        return None, None
    if frame == "custom":
        return to_date(lo), to_date(hi)
    raise ValueError(f"unknown time frame {frame!r}")
