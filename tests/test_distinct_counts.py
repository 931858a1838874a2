"""Distinct counts without copying rows, and estimates that can be merged."""

import datetime as dt
import os

import pytest

from spendlens.plans import portfolio, spend
from spendlens.session import WorkRun, work_folder
from spendlens.sources import sinks
from spendlens.sources.catalog import Catalog


@pytest.fixture(scope="module")
def fact(spark, sf_dir):
    cat = Catalog(spark, sf_dir)
    return sinks.stored(spend.usd_fact(spend.spend_fact_from(cat), cat.fx_rates), "test_fact")


def test_owner_counts_copy_no_rows_and_are_exact(fact):
    rows = [r for r in fact.collect() if r.euid is not None]
    for build in (portfolio.owner_activity, portfolio.owner_statement):
        assert "Expand" not in build(fact)._jdf.queryExecution().executedPlan().toString()
    got = {r.euid: (r.first_dt, r.last_dt, r.days, r.accounts, r.spend)
           for r in portfolio.owner_activity(fact).collect()}
    by_owner = {}
    for r in rows:
        if r.spend > 0:
            by_owner.setdefault(r.euid, []).append(r)
    assert got == {e: (min(r.dt for r in own), max(r.dt for r in own), len({r.dt for r in own}),
                       len({r.ad_account_id for r in own}), sum(r.spend for r in own))
                   for e, own in by_owner.items()}
    months = {}
    for r in rows:
        key = r.euid, r.dt.replace(day=1), "INR" if r.currency_code == "INR" else "other"
        months.setdefault(key, []).append(r)
    assert {(r.euid, r.month, r.book): (r.days, r.accounts) for r in portfolio.owner_statement(fact).collect()} \
        == {k: (len({r.dt for r in own}), len({r.ad_account_id for r in own})) for k, own in months.items()}


def test_any_range_of_months_is_estimated_from_stored_sketches(fact):
    sketches = sinks.stored(portfolio.monthly_active_sketches(fact), "test_sketches")
    rows = [(r.dt.replace(day=1), r.ad_account_id, r.euid) for r in fact.filter("spend > 0").collect()]

    def exact(lo, hi):
        own = [r for r in rows if lo <= r[0] <= hi]
        return len({r[1] for r in own}), len({r[2] for r in own} - {None})

    def near(got, want):
        return all(abs(g - w) <= 0.05 * w for g, w in zip(got, want))

    first, last = dt.date(2024, 1, 1), dt.date(2025, 6, 1)
    for lo, hi in ((first, last), (first, first), (dt.date(2024, 3, 1), dt.date(2024, 11, 1))):
        assert near(tuple(portfolio.active_in_months(sketches, lo, hi).first()), exact(lo, hi))
    trailing = portfolio.trailing_active_estimate(sketches, (1, 6)).collect()
    assert len(trailing) == 2 * len({r[0] for r in rows})
    for r in trailing:
        back = r.month.year * 12 + r.month.month - r.months
        assert near((r.accounts, r.owners), exact(dt.date(back // 12, back % 12 + 1, 1), r.month))


def test_a_run_releases_its_own_folders_only(spark):
    def keep(n):
        return sinks.stored(spark.range(n), "test_kept")

    def folder(df):
        return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))

    before = keep(1)
    with WorkRun(spark) as outer:
        first = keep(2)
        with WorkRun(spark) as inner:
            second = keep(3)
            work_folder(spark, "test_kept", fresh=False)
        third = keep(4)
    after = keep(5)
    paths = [folder(df) for df in (before, first, second, third, after)]
    assert [len(r.folders) for r in (outer, inner)] == [2, 1]
    inner.release()
    assert [os.path.exists(p) for p in paths] == [True, True, False, True, True]
    outer.release()
    outer.release()
    assert [os.path.exists(p) for p in paths] == [True, False, False, False, True]
    assert before.count() == 1 and after.count() == 5
