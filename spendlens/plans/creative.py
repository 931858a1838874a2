"""Creatives and campaign settings per account: landing links, their
domains, and the sorted lists of domains, objectives and destination types.

Links are parsed before copies are removed, so the de-duplicating shuffle
carries three short columns instead of the creative JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.json_fields import landing_link
from spendlens.functions.text import netloc
from spendlens.sources.catalog import Catalog


def creative_links(ad_creatives: DataFrame) -> DataFrame:
    """One row per creative: account, id and landing link (or null)."""
    link = landing_link(F.col("object_story_spec"), F.col("asset_feed_spec"))
    return ad_creatives.select("ad_account_id", "adcreative_id", link.alias("link")).distinct()


def link_domains(links: DataFrame) -> DataFrame:
    """Creatives with a link and the link's network location."""
    return (links.filter(F.col("link").isNotNull())
            .select("adcreative_id", "ad_account_id", "link",
                    netloc(F.col("link")).alias("domain")))


def sorted_join(values: Column) -> Column:
    """Distinct non-null values sorted in binary order, joined with ', '."""
    return F.array_join(F.array_sort(F.collect_set(values)), ", ")


def account_domains(ad_creatives: DataFrame) -> DataFrame:
    """Per account with creatives: its distinct non-empty landing domains.

    Domains are made distinct per account before they are collected, so the
    collected list is only as long as the account's distinct domains.
    """
    domains = link_domains(creative_links(ad_creatives))
    per_account = (domains.filter(F.col("domain") != "")
                   .select("ad_account_id", "domain").distinct()
                   .groupBy("ad_account_id")
                   .agg(sorted_join(F.col("domain")).alias("unique_domains"),
                        F.count(F.lit(1)).alias("n_domains")))
    accounts = ad_creatives.select("ad_account_id").distinct()
    return (accounts.join(per_account, "ad_account_id", "left")
            .select("ad_account_id",
                    F.coalesce(F.col("unique_domains"), F.lit("")).alias("unique_domains"),
                    F.coalesce(F.col("n_domains"), F.lit(0)).alias("n_domains")))


def _sorted_values(ad_objects: DataFrame, level: str, col: str, out: str) -> DataFrame:
    rows = ad_objects.filter(F.col("level") == level)
    distinct = rows.select("ad_account_id", col).distinct()
    values = F.array_sort(F.collect_list(col))
    return (distinct.groupBy("ad_account_id")
            .agg(F.when(F.size(values) > 0, F.array_join(values, ", ")).alias(out)))


def account_objectives(ad_objects: DataFrame) -> DataFrame:
    """Per account with campaigns: distinct campaign objectives, sorted."""
    return _sorted_values(ad_objects, "campaign", "objective", "campaign_objectives")


def account_targeting(ad_objects: DataFrame) -> DataFrame:
    """Per account with ad sets: distinct destination types, sorted."""
    return _sorted_values(ad_objects, "adset", "destination_type", "targeting_type")


# --- jobs over a table folder ------------------------------------------------

def creative_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing link of every creative."""
    return creative_links(Catalog(spark, data_dir).ad_creatives)


def link_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network location of every creative's landing link."""
    return link_domains(creative_links(Catalog(spark, data_dir).ad_creatives))


def domains_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's distinct landing domains as one sorted text."""
    return account_domains(Catalog(spark, data_dir).ad_creatives)


def objectives_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's distinct campaign objectives as one sorted text."""
    return account_objectives(Catalog(spark, data_dir).ad_objects)


def targeting_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's distinct ad-set destination types as one sorted text."""
    return account_targeting(Catalog(spark, data_dir).ad_objects)
