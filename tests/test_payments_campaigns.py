import pytest
from pyspark.sql import functions as F

from spendlens.plans import (ledger, ledger_sql, metrics,
                             metrics_sql)
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_amount_due_export_order_and_file(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    out = f"{scratch}/due"
    df = ledger.amount_due_export(spark, path, csv_path=out)
    assert_same(df, ledger_sql.AMOUNT_DUE_EXPORT_SQL, duck(path), ordered=True)
    import glob
    files = glob.glob(f"{out}/part-*.csv")
    assert len(files) == 1
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["name", "ad_account_id", "currency", "amount_due"]
    got = [float(r.amount_due) for r in back.collect()]
    assert got == sorted(got, reverse=True) and len(got) == df.count()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_distinct_ads_per_account_and_month(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.ad_account_id, r.month): r for r in
           metrics.approx_distinct_ads_per_account(spark, path).collect()}
    exact = duck(path).sql(metrics_sql.DISTINCT_ADS_PER_ACCOUNT_EXACT_SQL).fetchall()
    assert len(got) == len(exact) > 0
    for account, month, ads, spend in exact:
        r = got[(account, month)]
        assert r.ads == ads
        assert float(r.spend) == pytest.approx(float(spend))


def test_merge_loads_equal_one_full_load(spark, sf_dir, scratch):
    import os
    from collections import Counter

    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf_dir}/ad_metrics.parquet")
    half = table.num_rows // 2
    # two exports that overlap (the middle rows are delivered twice)
    os.makedirs(f"{scratch}/e1"), os.makedirs(f"{scratch}/e2")
    pq.write_table(table.slice(0, half + 500), f"{scratch}/e1/part.parquet")
    pq.write_table(table.slice(half - 500), f"{scratch}/e2/part.parquet")
    merged = f"{scratch}/merged"
    metrics.ingest_delivery(spark, f"{scratch}/e1", merged)
    metrics.ingest_delivery(spark, f"{scratch}/e2", merged)
    again = metrics.ingest_delivery(spark, f"{scratch}/e2", merged)
    full = metrics.ingest_delivery(spark, f"{sf_dir}/ad_metrics.parquet", f"{scratch}/full")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, full.collect()))
    raw = metrics.stored_delivery(spark, merged)
    assert raw.columns == cat_columns()
    assert raw.count() == spark.read.parquet(f"{sf_dir}/ad_metrics.parquet").distinct().count()


def test_a_load_adds_to_its_days_or_replaces_them(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from spendlens.sources import schemas
    from tests.test_edges import frame

    def export(name, *rows):
        frame(spark, schemas.AD_METRICS, [
            {"ad_id": ad, "date_start": dt.datetime(2025, 6, day), "spend": Decimal(day), "currency": " usd"}
            for ad, day in rows]).write.parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    def ads(rows):
        return sorted((r.ad_id, r.dt.day, r.currency) for r in rows.collect())

    path = f"{scratch}/table"
    first = [("a", 1, "USD"), ("a", 2, "USD"), ("b", 1, "USD")]
    assert ads(metrics.ingest_delivery(spark, export("e1", ("a", 1), ("b", 1), ("a", 2), ("a", 2)), path)) == first
    # a part of a day adds to it
    assert ads(metrics.ingest_delivery(spark, export("e2", ("c", 1), ("a", 1)), path)) == \
        sorted([*first, ("c", 1, "USD")])
    # a load that stops before its commit changes nothing
    table = metrics.delivery_table(spark, path)
    stored = metrics.stored_delivery(spark, path)
    table.write(metrics.without_copies(stored.limit(1).withColumn("dt", F.lit("2025-06-01")), 1, 1))
    assert len(ads(metrics.read_clean_delivery(spark, path))) == 4
    got = metrics.ingest_delivery(spark, export("e3", ("d", 1)), path, replace_days=True)
    assert ads(got) == [("a", 2, "USD"), ("d", 1, "USD")]
    assert len(table.superseded()) == 3 and not {f.rsplit("/", 1)[0] for f in got.inputFiles()} & {
        "file://" + f for f in table.superseded()}


def test_delivery_rows_are_shuffled_once(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/ad_metrics.parquet").withColumn("dt", F.to_date("date_start"))
    plan = metrics.without_copies(rows, 3, 8)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_delivery_is_dealt_evenly_to_its_writers(spark):
    rows = spark.range(6400).selectExpr(
        "cast(id as string) ad_id", "cast(date_add(date'2025-01-01', cast(id % 64 as int)) as string) dt")
    written = metrics.without_copies(rows.unionAll(rows), 1, 8)
    sizes = [r["count"] for r in written.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6400 and max(sizes) <= 1.5 * 6400 / 8


def cat_columns():
    from spendlens.sources.schemas import AD_METRICS
    return AD_METRICS.fieldNames()


def test_command_line_ingest_merge(spark, sf_dir, scratch, capsys):
    from spendlens.__main__ import main

    out = f"{scratch}/cli_delivery"
    for _ in range(2):
        main(["ingest", "--data", f"{sf_dir}/ad_metrics.parquet", "--out", out])
    counts = [int(x) for x in capsys.readouterr().out.split()]
    expected = spark.read.parquet(f"{sf_dir}/ad_metrics.parquet").distinct().count()
    assert counts == [expected, expected]


def delivery_frame(spark):
    """Two ads of one account over two days and audiences, every row twice."""
    import datetime as dt
    from decimal import Decimal

    from spendlens.sources import schemas
    from tests.test_edges import frame

    return frame(spark, schemas.AD_METRICS, [
        {"ad_id": ad, "ad_account_id": "act_1", "date_start": dt.datetime(2025, 6, day), "age": age,
         "gender": "female", "currency": "usd", "spend": Decimal(day), "impressions": 10}
        for ad in "ab" for day in (1, 2) for age in ("18-24", "25-34") for _ in range(2)])


def below_first_shuffle(df):
    """The part of the plan that runs before delivery rows are first shuffled."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning"), plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_daily_sums_follow_where_copies_are_removed(spark):
    daily = metrics.account_daily(delivery_frame(spark))
    shuffles, before = below_first_shuffle(daily)
    assert shuffles == 2 and "Aggregate" not in before
    assert sorted((r.dt.day, r.spend, r.impressions, r.ads) for r in daily.collect()) == [(1, 4, 40, 2), (2, 8, 40, 2)]


def test_audience_sums_follow_where_copies_are_removed(spark):
    from spendlens.plans import delivery

    rates = spark.createDataFrame([("USD", 1.0)], "currency string, units_per_usd double")
    costs = delivery.audience_costs(delivery_frame(spark), rates)
    shuffles, before = below_first_shuffle(costs)
    assert shuffles == 3 and "Aggregate" not in before
    assert sorted((r.age, r.usd_spend, r.impressions, r.ads, r.share_pct) for r in costs.collect()) == [
        ("18-24", 6, 40, 2, 50), ("25-34", 6, 40, 2, 50)]


def test_monthly_ads_follow_where_copies_are_removed(spark):
    monthly = metrics.monthly_ads(delivery_frame(spark))
    shuffles, before = below_first_shuffle(monthly)
    assert shuffles == 2 and "Aggregate" not in before
    assert [(r.month.month, r.ads, r.spend) for r in monthly.collect()] == [(6, 2, 12)]
