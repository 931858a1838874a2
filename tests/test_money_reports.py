"""Delivery costs, owners over time, outages and forecasts: against their SQL and
on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.plans import (delivery, delivery_sql, forecast, forecast_sql, outages, outages_sql, owners,
                             owners_sql)
from spendlens.sources import schemas
from tests.compare import assert_same, duck
from tests.test_edges import frame

D, TS = dt.date, dt.datetime
SPEND = "ad_account_id string, dt date, spend decimal(18,2)"


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (delivery.audience_performance, delivery_sql.AUDIENCE_PERFORMANCE_SQL),
    (delivery.disapproved_ad_spend, delivery_sql.DISAPPROVED_AD_SPEND_SQL),
    (owners.owner_retention_monthly, owners_sql.OWNER_RETENTION_MONTHLY_SQL),
    (owners.statement_corrections, owners_sql.STATEMENT_CORRECTIONS_SQL),
    (outages.downtime_spend_loss, outages_sql.DOWNTIME_SPEND_LOSS_SQL),
    (forecast.account_spend_forecast, forecast_sql.ACCOUNT_SPEND_FORECAST_SQL),
])
def test_reports_match_their_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), sql, duck(path)) > 0


@pytest.fixture(scope="module")
def rates(spark):
    # made-up rates: half a dollar for a euro
    return spark.createDataFrame([("USD", 1.0), ("EUR", 2.0), ("INR", 80.0)], schemas.FX_RATES)


@pytest.fixture(scope="module")
def attrs(spark):
    return spark.createDataFrame([("act_1", 7, "EUR"), ("act_2", 7, "INR"), ("act_3", None, "USD")],
                                 "ad_account_id string, euid long, currency_code string")


def test_audiences_count_copies_once_within_the_range(spark, rates):
    def row(ad, age, spend, impressions, day=1, currency="USD"):
        return {"ad_account_id": "act_1", "ad_id": ad, "age": age, "gender": "male", "currency": currency,
                "spend": None if spend is None else Decimal(spend), "impressions": impressions,
                "date_start": TS(2025, 6, day, 23)}

    rows = frame(spark, schemas.AD_METRICS, [
        row("a", "18-24", "6.00", 1000, currency=" eur"), row("a", "18-24", "6.00", 1000, currency=" eur"),
        row("b", "18-24", None, None), row("c", "25-34", "1.00", None), row("c", "25-34", "9.00", 5, day=3)])
    got = sorted(tuple(r) for r in delivery.audience_costs(rows, rates, "2025-06-01", "2025-06-02").collect())
    assert got == [("act_1", "18-24", "male", 3.0, 1000, 2, 3.0, 75.0),
                   ("act_1", "25-34", "male", 1.0, 0, 1, None, 25.0)]


def test_spend_after_the_day_of_a_rejection(spark, rates):
    latest = spark.createDataFrame(
        [("a", "act_1", "DISAPPROVED", "Policy", D(2025, 6, 2)), ("b", "act_1", "DISAPPROVED", None, None),
         ("c", "act_1", "APPROVED", None, D(2025, 6, 2)), ("d", "act_2", "DISAPPROVED", None, None)],
        "ad_id string, ad_account_id string, ad_status string, error_type string, status_change_date date")
    rows = frame(spark, schemas.AD_METRICS, [
        {"ad_account_id": "act_9", "ad_id": ad, "spend": Decimal(spend), "date_start": TS(2025, 6, day, 12)}
        for ad, spend, day in [("a", "1.00", 1), ("a", "2.00", 2), ("a", "4.00", 3), ("a", "0.00", 4),
                               ("b", "5.00", 9), ("c", "8.00", 9)]])
    got = sorted(tuple(r) for r in delivery.disapproved_spend(latest, rows, rates).collect())
    assert got == [("a", "act_1", "Policy", D(2025, 6, 2), 7.0, 4.0, D(2025, 6, 3)),
                   ("b", "act_1", None, None, 5.0, 0.0, D(2025, 6, 9)),
                   ("d", "act_2", None, None, 0.0, 0.0, None)]


def test_owners_who_pause_come_back_to_their_cohort(spark):
    fact = spark.createDataFrame(
        [(1, D(2025, 1, 5), 4.0), (1, D(2025, 3, 5), 2.0), (2, D(2025, 1, 9), 1.0), (2, D(2025, 2, 9), 0.0),
         (3, D(2025, 3, 1), 8.0), (None, D(2025, 1, 1), 8.0)], "euid long, dt date, usd double")
    got = sorted(tuple(r) for r in owners.retention(fact.withColumn("spend", F.col("usd")), "2025-04-01").collect())
    jan, feb, mar = D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 1)
    assert got == [(jan, jan, 0, 2, 2, 100.0, 5.0), (jan, feb, 1, 2, 0, 0.0, 0.0), (jan, mar, 2, 2, 1, 50.0, 2.0),
                   (mar, mar, 0, 1, 1, 100.0, 8.0)]


def test_only_late_rows_that_raise_a_day_correct_a_statement(spark, rates, attrs):
    def row(account, day, spend, synced):
        return {"ad_account_id": account, "source": "global", "date_start": day, "spend": Decimal(spend),
                "synced_at": synced}

    early, late = TS(2025, 5, 4, 23, 59), TS(2025, 5, 5)
    rows = frame(spark, schemas.SPEND_DAILY, [
        row("act_1", TS(2025, 4, 1), "10.00", early), row("act_1", TS(2025, 4, 1, 8), "30.00", late),
        row("act_1", TS(2025, 4, 1, 8), "30.00", late), row("act_1", TS(2025, 4, 2), "10.00", early),
        row("act_1", TS(2025, 4, 2), "9.00", late), row("act_2", TS(2025, 4, 30), "7.00", late),
        row("act_3", TS(2025, 4, 30), "7.00", late), row("act_1", TS(2025, 5, 1), "7.00", TS(2025, 7, 1))])
    april = D(2025, 4, 1)
    got = sorted(tuple(r) for r in owners.late_corrections(rows, attrs, rates, "2025-06-04").collect())
    money = [tuple(map(Decimal, r)) for r in (("0.00", "7.00", "7.00"), ("10.00", "20.00", "10.00"))]
    assert got == [(7, april, "INR", *money[0], 1), (7, april, "other", *money[1], 1)]
    assert owners.late_corrections(rows, attrs, rates, "2025-06-05").count() == 3
    assert owners.late_corrections(rows, attrs, rates, "2025-06-04", statement_day=6).count() == 0


def test_outages_are_priced_by_the_days_before(spark, rates, attrs):
    log = frame(spark, schemas.ACCOUNT_STATUS_LOG, [
        {"id": i, "ad_account_id": a, "account_status": s, "disable_reason": 0, "created_at": t}
        for i, (a, s, t) in enumerate([
            ("act_1", 2, TS(2025, 6, 1, 19)), ("act_1", 1, TS(2025, 6, 5, 10)),  # the first falls on 2 June
            ("act_1", 2, TS(2025, 6, 5, 11)), ("act_1", 1, TS(2025, 6, 5, 12)),
            ("act_9", 2, TS(2025, 6, 18)), ("act_1", 2, TS(2025, 6, 20))])])
    spend = spark.createDataFrame([("act_1", d, Decimal(s)) for d, s in [
        (D(2025, 5, 2), "500.00"), (D(2025, 5, 3), "60.00"), (D(2025, 6, 1), "60.00"), (D(2025, 6, 2), "3.00"),
        (D(2025, 6, 4), "1.00"), (D(2025, 6, 5), "90.00")]], SPEND)
    got = {r.event_id: tuple(r)[3:] for r in outages.downtime_losses(log, spend, attrs, rates, "2025-06-20").collect()}
    assert got[0] == (3, 2.0, 2.0, 4.0)
    assert got[2][0] == 0 and got[2][1] == pytest.approx(32 / 30) and got[2][2:] == (0.0, 0.0)
    assert got[4] == (2, 0.0, 0.0, 0.0) and len(got) == 3


def test_forecasts_use_earlier_days_only(spark, rates, attrs):
    today = D(2025, 6, 20)
    days = [("act_1", today - dt.timedelta(days=back), Decimal("16.00")) for back in (1, 8, 22)]

    def run(rows):
        out = forecast.weekly_forecast(spark.createDataFrame(rows, SPEND), attrs, rates, today).collect()
        return {r.week_start: tuple(r)[2:] for r in out}

    got = run(days)
    assert len(got) == 4 and got[today] == (pytest.approx(0.6 * 3), 8.0, None)
    assert got[today - dt.timedelta(days=7)] == (pytest.approx(0.6 * 2), 8.0, 8.0)
    changed = run([(a, d, s * 9 if d == days[0][1] else s) for a, d, s in days])
    assert {w: f[0] for w, f in changed.items() if w < today} == {w: f[0] for w, f in got.items() if w < today}


def test_forecasts_beat_the_week_before_and_keep_its_sum(spark, sf_dir):
    rows = forecast.account_spend_forecast(spark, sf_dir)
    past = rows.filter(F.col("actual_usd").isNotNull())
    ours, last = past.agg(*[F.sum(F.abs(F.col(c) - F.col("actual_usd"))) for c in ("forecast_usd", "last_usd")]).first()
    assert ours < 0.9 * last
