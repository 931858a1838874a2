"""Expected ad spend of the next seven days, per account.

Accounts spend in bursts: many weeks are empty, and a few are large. The median
of the last ``HISTORY`` weeks says what a usual week takes and errs least for
one account, but leaves out the bursts, so the sum over accounts would be far
too low. The mean has them all. The forecast is a weighted sum of both. A median
of amounts lies between 0 and twice their mean, so with ``MEAN_WEIGHT`` above a
half, forecasts add up to more than half and less than twice the mean week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf
from spendlens.functions.money import with_usd
from spendlens.operators.measures import sum_if
from spendlens.plans.accounts import account_attributes
from spendlens.plans.spend import fact_core
from spendlens.sources.catalog import Catalog

HISTORY = 8
BACKTEST = 12
MEAN_WEIGHT = 0.6


def weekly_forecast(spend: DataFrame, attrs: DataFrame, fx_rates: DataFrame, as_of=None) -> DataFrame:
    """Forecasts for the week from ``as_of`` and for ``BACKTEST`` weeks before,
    each made from earlier days only, beside the week before and what came.

    ``spend`` holds the fact's accounts, days and amounts. One aggregation sums
    every week that any forecast needs; the rest is arithmetic on one row for
    each account.
    """
    today = F.lit(AsOf.of(as_of).today)
    age = F.floor((F.date_diff(today, F.col("dt")) - 1) / 7)
    weeks = [sum_if(age == w, F.col("spend")).cast("double") for w in range(BACKTEST + HISTORY)]
    sums = spend.groupBy("ad_account_id").agg(
        F.min("dt").alias("first_day"), F.sum("spend").alias("spend"), F.array(*weeks).alias("weeks"))
    accounts = with_usd(sums.join(attrs.select("ad_account_id", "currency_code"), "ad_account_id", "left"),
                        fx_rates)
    back = F.col("back")
    rows = (accounts.select("ad_account_id", "first_day",
                            F.transform("weeks", lambda w: w * F.col("factor")).alias("weeks"),
                            F.explode(F.sequence(F.lit(0), F.lit(BACKTEST))).alias("back"))
            .withColumn("week_start", F.date_sub(today, back * 7))
            .filter("first_day < week_start")
            .withColumn("recent", F.array_sort(F.slice("weeks", back + 1, HISTORY))))
    recent = F.col("recent")
    mean = F.aggregate(recent, F.lit(0.0), lambda total, week: total + week) / HISTORY
    median = (recent[(HISTORY - 1) // 2] + recent[HISTORY // 2]) / 2
    expected = MEAN_WEIGHT * mean + (1 - MEAN_WEIGHT) * median
    return rows.select("week_start", "ad_account_id", F.greatest(expected, F.lit(0.0)).alias("forecast_usd"),
                       F.get("weeks", back).alias("last_usd"), F.get("weeks", back - 1).alias("actual_usd"))


# --- jobs over a table folder ------------------------------------------------

def account_spend_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Expected spend per account, to arrange funds in time, with a backtest."""
    cat = Catalog(spark, data_dir)
    attrs = account_attributes(cat.ad_accounts, cat.business_profiles, cat.business_users)
    return weekly_forecast(fact_core(cat.spend_daily, as_of), attrs, cat.fx_rates, as_of)
