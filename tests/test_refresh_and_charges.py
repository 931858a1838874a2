"""The daily refresh against the standalone reports, and the charge ledger
on small exports built here (ids, e-mails and amounts are made up)."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.plans import charges, ledger, portfolio, refresh, status
from spendlens.sources import schemas
from tests.compare import duck


def _rows(df):
    """Rows as a multiset; doubles to 9 significant digits (sums of doubles
    may differ in the last bits with the order of addition)."""
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_stored_delivery_keeps_the_rows_of_an_ad_together(spark, scratch):
    rows = spark.range(400).selectExpr("cast(id % 20 as string) ad_id", "timestamp_seconds(id) date_start")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        stored = refresh.store_delivery(rows.unionAll(rows), f"{scratch}/delivery")
    finally:
        spark.conf.set(key, before)
    files = stored.withColumn("file", F.input_file_name()).groupBy("ad_id").agg(
        F.count_distinct("file").alias("files"), F.count("*").alias("rows"))
    assert len(stored.inputFiles()) > 1 and {(r.files, r.rows) for r in files.collect()} == {(1, 20)}


def _exports(spark):
    t0 = 1_735_689_600  # 2025-01-01 00:00:00 UTC
    charge_rows = [
        ("ch_1", "pi_1", "succeeded", "usd", None, "a@corp.example", "txn_1", 1999, t0),
        ("ch_2", "pi_2", "failed", "usd", "retry", "a@corp.example", None, 500, t0 + 60),
        ("ch_3", "pi_2", "succeeded", "eur", "second try", "A@corp.example", "txn_3", 500,
         t0 + 120),
        ("ch_4", "pi_4", "succeeded", "inr", "top-up", None, "txn_missing", 100000, t0 + 3600),
    ]
    fee_rows = [("txn_1", 88, "usd"), ("txn_3", 45, "eur")]
    return (spark.createDataFrame(charge_rows, schemas.CHARGES),
            spark.createDataFrame(fee_rows, schemas.BALANCE_TRANSACTIONS))


def test_charge_ledger_normalises_and_attaches_fees(spark):
    ledger_df = charges.charge_ledger(*_exports(spark))
    got = {r.charge_id: r for r in ledger_df.collect()}
    assert got["ch_1"].status == "Succeeded" and got["ch_1"].currency == "USD"
    assert float(got["ch_1"].amount) == 19.99 and float(got["ch_1"].fee) == 0.88
    assert got["ch_1"].fee_currency == "USD" and got["ch_1"].description == "No description"
    assert got["ch_1"].created_at == dt.datetime(2025, 1, 1)
    assert got["ch_4"].fee is None and float(got["ch_4"].amount) == 1000.0


def test_charge_lookups(spark):
    ledger_df = charges.charge_ledger(*_exports(spark))
    by_email = charges.charges_by_email(ledger_df, ["a@corp.example"])
    assert sorted(r.charge_id for r in by_email.collect()) == ["ch_1"]
    emails = spark.createDataFrame([("A@corp.example",), (None,)], "email string")
    assert [r.charge_id for r in charges.charges_by_email(ledger_df, emails).collect()] == ["ch_3"]
    first = charges.charge_by_payment_intent(ledger_df, ["pi_2", "pi_9"]).collect()
    assert [(r.payment_intent, r.charge_id, r.status) for r in first] == [("pi_2", "ch_3", "Succeeded")]


def test_key_account_pivot_defaults_to_whole_history(spark, sf_dir):
    wide = portfolio.key_account_spend_pivot(spark, sf_dir, months=None)
    months = [c for c in wide.columns if c[:3].isalpha() and c[3:4] == "-"]
    assert months[0] == "Jun-25" and months[-1] == "Jan-24"
    assert wide.agg(F.sum("range_total")).first()[0] == \
        wide.agg(F.sum("spend_total")).first()[0]


def test_refresh_rebuilding_recent_months_keeps_older_ones(spark, sf_dir, scratch):
    from spendlens.plans.spend import read_fact, store_spend_fact

    root = f"{scratch}/fact"
    old = F.col("dt") < F.lit("2025-05-01").cast("date")
    full = store_spend_fact(spark, sf_dir, root, "2025-06-20")
    total_before, old_before = full.count(), _rows(full.filter(old))
    # a later day rebuilding only its last two months (May and June 2025)
    store_spend_fact(spark, sf_dir, root, "2025-06-21", since="2025-05-15")
    after = read_fact(spark, f"{root}/fact")
    assert _rows(after.filter(old)) == old_before
    assert after.filter(F.col("dt") == F.lit("2025-06-20").cast("date")).count() > 0
    assert total_before < after.count()


def test_rebuild_since_the_last_run_takes_in_late_rows_of_any_age(spark, sf_dir, scratch):
    from spendlens.plans.spend import store_spend_fact
    from spendlens.sources.catalog import Catalog

    cat, day = Catalog(spark, sf_dir), "2025-05-15"
    for name in ("ad_accounts", "business_profiles", "business_users"):
        cat.table(name).write.parquet(f"{scratch}/{name}.parquet")
    early = cat.spend_daily.filter(F.col("synced_at") < F.lit(day).cast("timestamp_ntz"))
    early.write.parquet(f"{scratch}/spend_daily.parquet")
    store_spend_fact(spark, scratch, f"{scratch}/out", day)
    cat.spend_daily.write.mode("overwrite").parquet(f"{scratch}/spend_daily.parquet")
    kept = store_spend_fact(spark, scratch, f"{scratch}/out", "2025-06-20", since=day)
    assert _rows(kept) == _rows(store_spend_fact(spark, sf_dir, f"{scratch}/whole", "2025-06-20"))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_charges_by_email_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = duck(path).sql("""SELECT id FROM charges WHERE lower(status) = 'succeeded'
        AND email IN (SELECT email FROM business_users WHERE email IS NOT NULL)""").fetchall()
    got = charges.charge_ledger_lookup(spark, path).select("charge_id").collect()
    assert sorted(r[0] for r in got) == sorted(r[0] for r in want) and want
