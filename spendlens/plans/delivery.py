"""What ad delivery costs: per audience, and for ads that were rejected.

Delivery is the largest input, and exports repeat rows. Copies are removed where
the rows of one ad and day, or one ad and audience, meet, so that no account
gathers in one task, and sums per ad follow there without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.money import with_usd
from spendlens.functions.text import normalise_code
from spendlens.operators.measures import share_pct, sum_if
from spendlens.plans.metrics import distinct_delivery
from spendlens.plans.review import DISAPPROVED, latest_reviews
from spendlens.plans.spend import in_range
from spendlens.sources import sinks
from spendlens.sources.catalog import Catalog


def delivery_usd(ad_metrics: DataFrame, fx_rates: DataFrame, keys: tuple[str, ...],
                 rows_distinct: bool = False) -> DataFrame:
    """Delivery rows without copies, with their day ``dt`` and dollars ``usd``,
    dealt out by ``keys``. ``rows_distinct`` says copies were already removed."""
    dated = ad_metrics.withColumn("dt", F.to_date("date_start"))
    unique_rows = dated if rows_distinct else distinct_delivery(dated, *keys)
    return with_usd(unique_rows.withColumn("code", normalise_code(F.col("currency"))), fx_rates, "code")


def audience_costs(ad_metrics: DataFrame, fx_rates: DataFrame, lo=None, hi=None,
                   rows_distinct: bool = False) -> DataFrame:
    """Per account, age group and gender: dollars, impressions, ads, the price of
    a thousand impressions and the group's share of the account's dollars.

    ``lo`` and ``hi`` limit the days (both included; open when omitted). Rows
    are summed per ad first, which makes the count of ads a plain one.
    """
    group = ["ad_account_id", "age", "gender"]
    rows = delivery_usd(ad_metrics.filter(in_range(F.to_date("date_start"), lo, hi)), fx_rates,
                        ("ad_id", "age", "gender"), rows_distinct)
    per_ad = rows.groupBy(*group, "ad_id").agg(F.sum("usd").alias("usd"),
                                               F.sum("impressions").alias("impressions"))
    groups = per_ad.groupBy(*group).agg(
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("usd_spend"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.count(F.lit(1)).alias("ads"))
    account = F.sum("usd_spend").over(Window.partitionBy("ad_account_id"))
    per_1000 = F.when(F.col("impressions") != 0, 1000 * F.col("usd_spend") / F.col("impressions"))
    return groups.select("*", per_1000.alias("usd_per_1000"),
                         share_pct(F.col("usd_spend"), account).alias("share_pct"))


def disapproved_spend(latest: DataFrame, ad_metrics: DataFrame, fx_rates: DataFrame,
                      rows_distinct: bool = False) -> DataFrame:
    """Per ad that is now disapproved: dollars spent, the part spent after the
    day of the rejection, and the last day with spend.

    ``latest`` is read twice, so pass a stored table. Only delivery of the ads
    in question is shuffled, and it is summed per day before it meets them.
    """
    ads = latest.filter(F.col("ad_status") == DISAPPROVED).select(
        "ad_id", "ad_account_id", "error_type", "status_change_date")
    rows = delivery_usd(ad_metrics.join(ads.select("ad_id"), "ad_id", "left_semi"), fx_rates,
                        ("ad_id", "dt"), rows_distinct)
    days = rows.groupBy("ad_id", "dt").agg(F.sum("usd").alias("usd"), F.max("spend").alias("most"))
    usd = F.col("usd")
    return ads.join(days, "ad_id", "left").groupBy(*ads.columns).agg(
        F.coalesce(F.sum(usd), F.lit(0.0)).alias("usd_spend"),
        sum_if(F.col("dt") > F.col("status_change_date"), usd).alias("usd_after"),
        F.max(F.when(F.col("most") > 0, F.col("dt"))).alias("last_day"))


# --- jobs over a table folder ------------------------------------------------

def audience_performance(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Which audiences each account's money reaches, and at what price."""
    cat = Catalog(spark, data_dir)
    return audience_costs(cat.ad_metrics, cat.fx_rates, lo, hi)


def disapproved_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money spent on ads that are now disapproved, for disputes with the network."""
    cat = Catalog(spark, data_dir)
    latest = sinks.stored(latest_reviews(cat.ad_reviews), "latest_reviews")
    return disapproved_spend(latest, cat.ad_metrics, cat.fx_rates)
