"""The daily spend fact: one row per ad account and day.

Spend arrives from two stores that overlap: the same account and day can be
reported by both, repeatedly, late, or with null amounts. The fact keeps the
largest non-null amount reported for an (account, day) pair (never a sum)
and attaches the resolved account attributes.

Plan shape: the max is computed by a hash aggregation with a map-side
partial step (copies and both stores collapse before the shuffle), then the
per-account attribute rows (bounded by the number of accounts) are joined
on the account id; adaptive execution broadcasts them when their measured
size allows and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf, to_date
from spendlens.functions.money import USD, fx_factors, with_usd
from spendlens.operators.ranking import keep_first
from spendlens.plans.accounts import GLOBAL, LEGACY, account_attributes
from spendlens.session import work_folder
from spendlens.sources import sinks
from spendlens.sources.catalog import Catalog
from spendlens.sources.schemas import SPEND_DAILY

log = logging.getLogger(__name__)

# Valid ad account ids: 'act_' followed by digits.
ACCOUNT_ID_PATTERN = r"^act_[0-9]+\z"

FACT_COLUMNS = ("ad_account_id", "dt", "spend", "euid", "business_name", "company_name",
                "ad_account_name", "business_manager_name", "business_manager_id",
                "currency_code")


def merge_daily_spend(spend_daily: DataFrame) -> DataFrame:
    """Largest non-null spend per (ad_account_id, dt) over both stores.

    ``n_sources`` is the number of stores that reported a non-null amount.
    Pairs with only null amounts have no row.
    """
    def reported(store: str):
        return F.max(F.col("source") == store).cast("int")

    return (spend_daily
            .filter(F.col("spend").isNotNull())
            .groupBy("ad_account_id", F.to_date("date_start").alias("dt"))
            .agg(F.max("spend").alias("spend"),
                 (reported(LEGACY) + reported(GLOBAL)).alias("n_sources")))


@dataclass
class SpendFact:
    """The fact and the input rows rejected for a malformed account id."""

    fact: DataFrame
    rejected: DataFrame


def build_spend_fact(spend_daily: DataFrame, ad_accounts: DataFrame,
                     business_profiles: DataFrame, business_users: DataFrame,
                     as_of: _dt.date | str | None = None,
                     currency_overrides: DataFrame | None = None) -> SpendFact:
    """Build the spend fact for days before ``as_of``.

    Rows whose account id is not 'act_' + digits are set aside in
    ``rejected`` (count them with ``rejected.count()``) and do not enter the
    fact. Accounts missing from ``ad_accounts`` keep null attributes.
    ``currency_overrides`` is passed to :func:`account_attributes`.
    """
    attrs = account_attributes(ad_accounts, business_profiles, business_users,
                               currency_overrides)
    fact = fact_core(spend_daily, as_of).join(attrs, "ad_account_id", "left") \
        .select(*FACT_COLUMNS)
    return SpendFact(fact=fact, rejected=spend_daily.filter(~_valid_id()))


def _valid_id():
    return F.coalesce(F.col("ad_account_id").rlike(ACCOUNT_ID_PATTERN), F.lit(False))


def fact_core(spend_daily: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """(ad_account_id, dt, spend) of the fact, without attributes.

    The fact has exactly these rows (attributes are a left join on a key
    unique per account), so reports that use no attribute read this and skip
    the dimension work entirely.
    """
    return merge_daily_spend(complete_days(spend_daily, as_of)).select("ad_account_id", "dt", "spend")


def complete_days(spend_daily: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """The input rows that the fact is made of: valid accounts, days before ``as_of``."""
    today = AsOf.of(as_of).today
    return spend_daily.filter((F.to_date("date_start") < F.lit(today)) & _valid_id())


def spend_fact_from(cat: Catalog, as_of: _dt.date | str | None = None) -> DataFrame:
    return build_spend_fact(cat.spend_daily, cat.ad_accounts, cat.business_profiles,
                            cat.business_users, as_of).fact


def usd_fact(fact: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """The fact with ``factor`` and ``usd`` (spend in US dollars, double)."""
    return with_usd(fact, fx_rates, currency_col="currency_code", amount_col="spend")


def dedupe_candidates(merged: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """One enriched row per (account, day) from the merged spend.

    Every ad_accounts row of the account is a candidate; the first by
    store ('legacy' before 'global'), manager id descending, name and
    currency ascending (nulls last) wins. Because every candidate of a pair
    has the same spend, the winner depends only on the account, so it is
    chosen once per account and joined to the days: no per-day fan-out.
    """
    best = keep_first(
        ad_accounts.select("ad_account_id", "source", "name", "currency",
                           "app_business_manager_id"),
        ["ad_account_id"],
        [F.when(F.col("source") == LEGACY, 0).when(F.col("source") == "global", 1)
         .otherwise(2),
         F.col("app_business_manager_id").desc_nulls_last(),
         F.col("name").asc_nulls_last(), F.col("currency").asc_nulls_last(),
         F.col("source").asc_nulls_last()])
    return (merged.select("ad_account_id", "dt", "spend")
            .join(best.drop("source"), "ad_account_id", "left")
            .select("ad_account_id", "dt", "spend", "name", "currency",
                    "app_business_manager_id"))


def currencies_needing_rate(fact: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Non-USD currency codes of the fact, whether they have a usable rate,
    and how many fact rows carry them."""
    rated = (fx_rates.filter(F.col("units_per_usd").isNotNull() & (F.col("units_per_usd") != 0))
             .select(F.col("currency").alias("currency_code")).distinct()
             .withColumn("has_rate", F.lit(True)))
    counts = (fact.filter(F.col("currency_code").isNotNull()
                          & (F.col("currency_code") != F.lit(USD)))
              .groupBy("currency_code").agg(F.count(F.lit(1)).alias("rows")))
    return (counts.join(F.broadcast(rated), "currency_code", "left")
            .select("currency_code",
                    F.coalesce(F.col("has_rate"), F.lit(False)).alias("has_rate"),
                    "rows"))


def in_range(dt, lo: _dt.date | str | None, hi: _dt.date | str | None):
    """lo <= dt <= hi; an omitted bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (dt >= F.lit(to_date(lo)))
    if hi is not None:
        cond = cond & (dt <= F.lit(to_date(hi)))
    return cond


def fact_range(fact: DataFrame, lo: _dt.date | str | None, hi: _dt.date | str | None) -> DataFrame:
    """Fact rows with lo <= dt <= hi, unchanged (an omitted bound is open)."""
    return fact.filter(in_range(F.col("dt"), lo, hi))


def write_fact(fact: DataFrame, path: str) -> str:
    """Store the fact partitioned by month of dt; only the months present in
    ``fact`` are replaced, so a rebuild of recent months leaves older months
    as they were."""
    return sinks.write_partitioned(
        fact.withColumn("month", F.date_format("dt", "yyyy-MM")), path, ["month"])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Input rows set aside for a malformed account id; there may be none."""
    return spark.read.schema(SPEND_DAILY).parquet(path)


# --- jobs over a table folder ------------------------------------------------

def daily_spend_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spend per account and day, the larger of the two stores' amounts."""
    return merge_daily_spend(Catalog(spark, data_dir).spend_daily)


def store_spend_fact(spark: SparkSession, data_dir: str, out: str, as_of=None,
                     months: list[str] | None = None,
                     since: _dt.date | str | None = None) -> DataFrame:
    """Build the fact and store it under ``out``: the fact partitioned by month
    of dt (only the months built are replaced) and the rejected input rows
    of these months beside it. Returns the stored fact (all months).

    ``months`` limits the rebuild to those 'yyyy-MM' months; ``since``, the day
    of the last run, to the months that hold rows which arrived or are dated
    from that day on, however old the months are.
    """
    cat = Catalog(spark, data_dir)
    spend_rows = cat.spend_daily
    if since is not None:
        start = F.lit(to_date(since).isoformat()).cast("timestamp_ntz")
        month = F.date_format("date_start", "yyyy-MM")
        changed = spend_rows.filter((F.col("synced_at") >= start) | (F.col("date_start") >= start))
        touched = [r[0] for r in changed.select(month).distinct().collect()]
        first = F.lit(f"{min(touched, default='9999-12')}-01").cast("timestamp_ntz")
        spend_rows = spend_rows.filter((F.col("date_start") >= first) & month.isin(touched))
    built = build_spend_fact(spend_rows, cat.ad_accounts, cat.business_profiles,
                             cat.business_users, as_of)
    fact = built.fact
    if months:
        fact = fact.filter(F.date_format("dt", "yyyy-MM").isin(list(months)))
    write_fact(fact, f"{out}/fact")
    sinks.write_partitioned(built.rejected.withColumn("month", F.date_format("date_start", "yyyy-MM")),
                            f"{out}/rejected", ["month"])
    rejected = read_rejected(spark, f"{out}/rejected").count()
    log.info("spend fact stored under %s; %d input rows rejected for a malformed account id",
             out, rejected)
    return read_fact(spark, f"{out}/fact")


def spend_fact_build(spark: SparkSession, data_dir: str, as_of=None,
                     out: str | None = None) -> DataFrame:
    """The enriched daily spend fact for days before ``as_of``, stored by month
    under ``out`` (by default a new folder under the session's checkpoint
    folder) and returned from the stored table. Rerunning into the same
    ``out`` replaces only the months it rebuilds."""
    path = out or work_folder(spark, "spend_fact")
    return store_spend_fact(spark, data_dir, path, as_of)


def spend_fact_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged daily spend with one deterministically chosen account row."""
    cat = Catalog(spark, data_dir)
    return dedupe_candidates(merge_daily_spend(cat.spend_daily), cat.ad_accounts)


def fx_reciprocal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar factor per currency of the rate table."""
    return fx_factors(Catalog(spark, data_dir).fx_rates)


def usd_convert(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every fact row with its dollar factor and dollar amount."""
    cat = Catalog(spark, data_dir)
    f = usd_fact(spend_fact_from(cat, as_of), cat.fx_rates)
    return f.select("ad_account_id", "dt", "currency_code", "spend", "factor", "usd")


def distinct_currencies(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Non-USD currencies of the fact with rate availability and row counts."""
    cat = Catalog(spark, data_dir)
    return currencies_needing_rate(spend_fact_from(cat, as_of), cat.fx_rates)


def raw_spend_dump(spark: SparkSession, data_dir: str, lo=None, hi=None,
                   as_of=None, out_dir: str | None = None) -> DataFrame:
    """Fact rows of an inclusive date range (whole history by default),
    written as header CSV files under ``out_dir`` (by default a new folder
    under the session's checkpoint folder) and returned."""
    rows = sinks.stored(fact_range(spend_fact_from(Catalog(spark, data_dir), as_of), lo, hi),
                        "raw_spend_rows")
    sinks.write_csv(rows, out_dir or work_folder(spark, "raw_spend_dump"))
    return rows
