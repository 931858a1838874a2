"""Business owners over time: who keeps spending, and what late data adds to
statements that they were already sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf, month_start
from spendlens.functions.money import with_usd
from spendlens.operators.measures import count_if, share_pct
from spendlens.plans.accounts import account_attributes
from spendlens.plans.portfolio import is_inr
from spendlens.plans.spend import complete_days, spend_fact_from, usd_fact
from spendlens.sources.catalog import Catalog

STATEMENT_DAY = 5


def retention(fact_usd: DataFrame, as_of=None) -> DataFrame:
    """Per cohort (the month in which owners first spent) and month since then:
    how many of its owners spent, and how much in dollars.

    Months in which nobody of a cohort spent are filled in. A cohort has one
    entry for each month of the calendar, which it carries in a map, so the fact
    is read once.
    """
    last_month = F.lit(month_start(AsOf.of(as_of).yesterday))
    active = (fact_usd.filter(F.col("euid").isNotNull())
              .groupBy("euid", F.trunc("dt", "month").alias("month"))
              .agg(F.sum("usd").alias("usd"), F.max("spend").alias("most")).filter("most > 0"))
    counts = (active.withColumn("cohort", F.min("month").over(Window.partitionBy("euid")))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("owners"), F.sum("usd").alias("usd")))
    cohorts = counts.groupBy("cohort").agg(F.map_from_entries(F.collect_list(
        F.struct("month", F.struct("owners", "usd")))).alias("months"))
    months = F.explode(F.sequence("cohort", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month")
    found, first = F.col("months")[F.col("month")], F.col("months")[F.col("cohort")]
    return (cohorts.select("cohort", "months", months)
            .select("cohort", "month", F.months_between("month", "cohort").cast("int").alias("month_no"),
                    first["owners"].alias("cohort_owners"),
                    F.coalesce(found["owners"], F.lit(0)).alias("active_owners"),
                    F.coalesce(found["usd"], F.lit(0.0)).alias("usd_spend"))
            .select("cohort", "month", "month_no", "cohort_owners", "active_owners",
                    share_pct(F.col("active_owners"), F.col("cohort_owners")).alias("retention_pct"),
                    "usd_spend"))


def late_corrections(spend_daily: DataFrame, attrs: DataFrame, fx_rates: DataFrame, as_of=None,
                     statement_day: int = STATEMENT_DAY) -> DataFrame:
    """Owner statements whose amount has changed since they were made.

    The statement of a month is made when ``statement_day`` of the next month
    begins, from the rows synced by then. One aggregation finds each day's
    largest spend both among those rows and among all. Attributes and rates are
    today's on both sides, so a correction comes from late spend alone.
    """
    if not 1 <= statement_day <= 28:
        raise ValueError(f"statement_day must be from 1 to 28, got {statement_day}")
    day = F.to_date("date_start")
    made = F.date_add(F.add_months(F.trunc(day, "month"), 1), statement_day - 1)
    on_time = F.col("synced_at") < made.cast("timestamp_ntz")
    days = (complete_days(spend_daily, as_of)
            .filter(F.col("spend").isNotNull() & (made <= F.lit(AsOf.of(as_of).today)))
            .groupBy("ad_account_id", day.alias("dt"))
            .agg(F.max("spend").alias("spend"), F.max(F.when(on_time, F.col("spend"))).alias("seen")))
    months = days.groupBy("ad_account_id", F.trunc("dt", "month").alias("month")).agg(
        F.sum("spend").alias("spend"), F.coalesce(F.sum("seen"), F.lit(0)).alias("seen"),
        count_if(~F.col("spend").eqNullSafe(F.col("seen"))).alias("late_days"))
    owned = attrs.filter(F.col("euid").isNotNull()).select("ad_account_id", "euid", "currency_code")
    rows = with_usd(months.join(owned, "ad_account_id"), fx_rates)
    inr = is_inr(F.col("currency_code"))
    factor = F.when(inr, F.lit(1.0)).otherwise(F.col("factor"))

    def total(column: str):
        # the first rounding takes off what binary fractions add to half a cent
        return F.round(F.sum(F.col(column).cast("double") * factor), 6).cast("decimal(28,2)")

    return (rows.groupBy("euid", "month", F.when(inr, "INR").otherwise("other").alias("book"))
            .agg(total("seen").alias("billed"), total("spend").alias("amount"),
                 F.sum("late_days").alias("late_days"))
            .withColumn("correction", (F.col("amount") - F.col("billed")).cast("decimal(28,2)"))
            .filter("correction != 0")
            .select("euid", "month", "book", "billed", "amount", "correction", "late_days"))


# --- jobs over a table folder ------------------------------------------------

def owner_retention_monthly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many owners keep spending in the months after their first."""
    cat = Catalog(spark, data_dir)
    return retention(usd_fact(spend_fact_from(cat, as_of), cat.fx_rates), as_of)


def statement_corrections(spark: SparkSession, data_dir: str, as_of=None,
                          statement_day: int = STATEMENT_DAY) -> DataFrame:
    """What finance still has to bill or credit on statements already sent."""
    cat = Catalog(spark, data_dir)
    attrs = account_attributes(cat.ad_accounts, cat.business_profiles, cat.business_users)
    return late_corrections(cat.spend_daily, attrs, cat.fx_rates, as_of, statement_day)
