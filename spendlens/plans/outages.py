"""What outages of ad accounts cost in ad spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf
from spendlens.functions.money import with_usd
from spendlens.plans.accounts import account_attributes
from spendlens.plans.spend import fact_core
from spendlens.plans.status import downtimes
from spendlens.sources import sinks
from spendlens.sources.catalog import Catalog

USUAL_DAYS = 30


def spent_before(days: DataFrame, spend: DataFrame) -> DataFrame:
    """An account's whole spend before each of the ``days`` (ad_account_id, day).

    An account has at most one row for a day on either side, so its part of the
    window stays as short as the calendar.
    """
    asked = days.distinct().select("ad_account_id", "day", F.lit(None).cast("decimal(18,2)").alias("spend"))
    rows = spend.select("ad_account_id", F.col("dt").alias("day"), "spend").withColumn("asked", F.lit(False))
    earlier = (Window.partitionBy("ad_account_id").orderBy(F.unix_date("day"))
               .rangeBetween(Window.unboundedPreceding, -1))
    return (rows.unionByName(asked.withColumn("asked", F.lit(True)))
            .withColumn("before", F.coalesce(F.sum("spend").over(earlier), F.lit(0)))
            .filter("asked").select("ad_account_id", "day", "before"))


def downtime_losses(log: DataFrame, spend: DataFrame, attrs: DataFrame, fx_rates: DataFrame,
                    as_of=None) -> DataFrame:
    """Per outage that began before ``as_of``: days out, the usual dollars a day
    in the ``USUAL_DAYS`` days before it, dollars spent all the same, and the loss.

    ``spend`` holds the fact's accounts, days and amounts. The spend of a period
    is the difference of two running totals, so an outage is matched with three
    days instead of every day that it covers.
    """
    today = F.lit(AsOf.of(as_of).today)
    start = F.to_date("down_from")
    end = F.least(F.coalesce(F.to_date("down_to"), today), today)
    outages = sinks.stored(downtimes(log).filter(start < today).select(
        "event_id", "ad_account_id", "disable_reason", start.alias("start"), end.alias("end")), "outages")

    def total_at(day, usual: int, spent: int):
        return F.struct(day.alias("day"), F.lit(usual).alias("usual"), F.lit(spent).alias("spent"))

    points = outages.select("*", F.inline(F.array(
        total_at(F.date_sub("start", USUAL_DAYS), -1, 0), total_at(F.col("start"), 1, -1),
        total_at(F.col("end"), 0, 1))))
    sums = (points.join(spent_before(points.select("ad_account_id", "day"), spend), ["ad_account_id", "day"])
            .groupBy(*outages.columns)
            .agg(F.sum(F.col("usual") * F.col("before")).alias("usual"),
                 F.sum(F.col("spent") * F.col("before")).alias("spent")))
    rows = with_usd(sums.join(attrs.select("ad_account_id", "currency_code"), "ad_account_id", "left"),
                    fx_rates, amount_col="spent", usd_col="spent_usd")
    days_out, usual = F.date_diff("end", "start"), F.col("usual").cast("double") * F.col("factor") / USUAL_DAYS
    return rows.select("event_id", "ad_account_id", "disable_reason", days_out.alias("days_out"),
                       usual.alias("usual_usd"), "spent_usd",
                       (usual * days_out - F.col("spent_usd")).alias("lost_usd"))


# --- jobs over a table folder ------------------------------------------------

def downtime_spend_loss(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What each outage cost in ad spend, to rank disable reasons by money."""
    cat = Catalog(spark, data_dir)
    attrs = account_attributes(cat.ad_accounts, cat.business_profiles, cat.business_users)
    return downtime_losses(cat.account_status_log, fact_core(cat.spend_daily, as_of), attrs, cat.fx_rates, as_of)
