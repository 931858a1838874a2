import pytest

from spendlens.plans import spend, spend_sql, accounts
from tests.compare import assert_same, duck

CASES = [
    (spend.spend_fact_build, spend_sql.SPEND_FACT_BUILD_SQL),
    (spend.daily_spend_merge, spend_sql.DAILY_SPEND_MERGE_SQL),
    (spend.spend_fact_dedupe, spend_sql.SPEND_FACT_DEDUPE_SQL),
    (spend.fx_reciprocal, spend_sql.FX_RECIPROCAL_SQL),
    (spend.usd_convert, spend_sql.USD_CONVERT_SQL),
    (spend.distinct_currencies, spend_sql.DISTINCT_CURRENCIES_SQL),
    (spend.raw_spend_dump, spend_sql.RAW_SPEND_DUMP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    n = assert_same(job(spark, path), sql, duck(path))
    assert n > 0


def test_rebuild_replaces_only_the_months_rebuilt(spark, sf_dir, scratch):
    from pyspark.sql import functions as F

    out = f"{scratch}/fact"
    full = spend.store_spend_fact(spark, sf_dir, out, "2025-06-20")
    before = full.groupBy(F.date_format("dt", "yyyy-MM").alias("m")).count().collect()
    # a second build for an earlier day rewrites only May 2025
    spend.store_spend_fact(spark, sf_dir, out, "2025-05-10", months=["2025-05"])
    after = {r.m: r["count"] for r in spend.read_fact(spark, f"{out}/fact")
             .groupBy(F.date_format("dt", "yyyy-MM").alias("m")).count().collect()}
    for r in before:
        if r.m != "2025-05":
            assert after[r.m] == r["count"]
    assert after["2025-05"] < dict((r.m, r["count"]) for r in before)["2025-05"]
    assert spend.read_rejected(spark, f"{out}/rejected").count() == 0


def test_malformed_rows_are_kept_by_month(spark, sf_dir, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    source, out = f"{scratch}/tables", f"{scratch}/fact"
    for name in ("ad_accounts", "business_profiles", "business_users"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    rows = spark.read.parquet(f"{sf_dir}/spend_daily.parquet").limit(2)

    def deliver(*days):
        for day in days:
            (rows.withColumn("ad_account_id", F.lit("made-up")).withColumn("date_start", F.lit(day))
             .withColumn("synced_at", F.lit(day)).write.mode("append").parquet(f"{source}/spend_daily.parquet"))

    rows.write.parquet(f"{source}/spend_daily.parquet")
    deliver(dt.datetime(2025, 3, 4), dt.datetime(2025, 5, 6))
    spend.store_spend_fact(spark, source, out, "2025-06-20")
    assert spend.read_rejected(spark, f"{out}/rejected").count() == 4
    deliver(dt.datetime(2025, 5, 9))
    for _ in range(2):  # running again changes nothing
        spend.store_spend_fact(spark, source, out, "2025-06-20", since="2025-05-08")
        assert spend.read_rejected(spark, f"{out}/rejected").count() == 6


def test_command_line_fact_job(spark, sf_dir, scratch, capsys):
    from spendlens.__main__ import main

    main(["fact", "--data", sf_dir, "--out", f"{scratch}/cli", "--as-of", "2025-06-20",
          "--months", "2025-05,2025-06"])
    printed = int(capsys.readouterr().out.strip().splitlines()[-1])
    stored = spend.read_fact(spark, f"{scratch}/cli/fact")
    assert printed == stored.count() > 0
    assert {r.m for r in stored.selectExpr("date_format(dt, 'yyyy-MM') AS m").distinct()
            .collect()} == {"2025-05", "2025-06"}
