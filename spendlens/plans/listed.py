"""Statistics for a supplied list of ad accounts: dollar spend over recent
windows, status, activity, landing domains, objectives and targeting.

The list can be long; it is de-duplicated once and used as a semi-join
filter on every input before aggregating, so only listed accounts are
aggregated, and the list is the left side of every join so ids without any
data still get a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf
from spendlens.operators.measures import sum_if
from spendlens.plans.creative import account_domains, account_objectives, account_targeting
from spendlens.plans.status import ACTIVE


def listed_ids(ids: DataFrame) -> DataFrame:
    """Distinct non-null ids from the first column of ``ids``."""
    return (ids.select(F.col(ids.columns[0]).alias("ad_account_id"))
            .filter(F.col("ad_account_id").isNotNull()).distinct())


def listed_stats(ids: DataFrame, fact_usd: DataFrame, transitions: DataFrame,
                 ad_creatives: DataFrame, ad_objects: DataFrame, as_of=None) -> DataFrame:
    a = AsOf.of(as_of)
    keys = listed_ids(ids)
    rows = fact_usd.join(keys, "ad_account_id", "left_semi")
    best = F.max_by(F.struct("ad_account_name", "business_manager_id"), F.struct("spend", "dt"))
    per = rows.groupBy("ad_account_id").agg(
        sum_if(F.col("dt") >= F.lit(a.days_ago(7)), F.col("usd")).alias("d7"),
        sum_if(F.col("dt") >= F.lit(a.days_ago(30)), F.col("usd")).alias("d30"),
        sum_if(F.col("dt") >= F.lit(a.quarter_start), F.col("usd")).alias("qtd"),
        best.alias("best"))
    status = transitions.join(keys, "ad_account_id", "left_semi") \
        .select("ad_account_id", F.col("flag").alias("t_flag"))
    domains = account_domains(ad_creatives.join(keys, "ad_account_id", "left_semi"))
    objectives = account_objectives(ad_objects.join(keys, "ad_account_id", "left_semi"))
    targeting = account_targeting(ad_objects.join(keys, "ad_account_id", "left_semi"))
    joined = (keys.join(per, "ad_account_id", "left")
              .join(status, "ad_account_id", "left")
              .join(domains, "ad_account_id", "left")
              .join(objectives, "ad_account_id", "left")
              .join(targeting, "ad_account_id", "left"))
    has_row = F.col("best").isNotNull()
    zero = F.lit(0.0)
    d7 = F.coalesce(F.col("d7"), zero)
    return joined.select(
        "ad_account_id",
        F.when(has_row, F.col("best.ad_account_name")).otherwise(F.lit("")).alias("ad_account_name"),
        F.when(has_row, F.col("best.business_manager_id")).otherwise(F.lit(""))
         .alias("business_manager_id"),
        d7.alias("d7"), F.coalesce(F.col("d30"), zero).alias("d30"),
        F.coalesce(F.col("qtd"), zero).alias("qtd"),
        F.coalesce(F.col("t_flag"), F.lit(ACTIVE)).alias("account_status"),
        F.when(d7 > 0, F.lit("Active")).otherwise(F.lit("Inactive")).alias("active_status"),
        F.coalesce(F.col("unique_domains"), F.lit("")).alias("domains"),
        F.coalesce(F.col("campaign_objectives"), F.lit("")).alias("objective"),
        F.coalesce(F.col("targeting_type"), F.lit("")).alias("targeting"))
