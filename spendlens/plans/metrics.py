"""Ad-level delivery: clean daily ingest and account roll-ups.

Delivery exports are re-sent, so exact copies of a row occur; they are
removed where the rows of an ad meet (which spreads rows evenly, even when one
account holds a large share of them). Sums per ad follow in the same task, and
only these are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.text import normalise_code
from spendlens.session import work_folder
from spendlens.sources.catalog import Catalog
from spendlens.sources.schemas import AD_METRICS
from spendlens.sources.versions import VersionedTable

INGEST_COLUMNS = ("ad_id", "adset_id", "campaign_id", "ad_account_id", "account_name",
                  "currency", "dt", "age", "gender", "spend", "impressions")


def distinct_delivery(ad_metrics: DataFrame, *keys: str) -> DataFrame:
    """Delivery rows with exact copies removed, all columns as stored.

    Rows are dealt out by ``keys`` (default: the ad and its time) before copies
    are looked for: few rows have any, so looking before the shuffle would hold
    and spill nearly all rows for nothing. Sums by these and further columns
    need no other shuffle.
    """
    return ad_metrics.repartition(*(keys or ("ad_id", "date_start"))).distinct()


DAY = "dt"
ROWS_PER_FILE = 1_000_000


def delivery_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """The stored delivery: distinct rows as delivered, partitioned by day."""
    return VersionedTable(spark, table_path, AD_METRICS, DAY)


def without_copies(rows: DataFrame, pieces: int, tasks: int) -> DataFrame:
    """Distinct delivery rows, dealt out as they are to be written.

    Copies of a row share its day and its hash. Rows are dealt by ranges of both,
    so that copies meet in one task, no account gathers in one, and all tasks hold
    about as many rows, however many there are; the rows are shuffled only once.
    A day is cut into ``pieces`` that stay whole. The number of tasks is fixed,
    since few rows can still be many files to write.
    """
    piece = F.pmod(F.xxhash64(*rows.columns), F.lit(pieces))
    return rows.withColumn("_piece", piece).repartitionByRange(tasks, DAY, "_piece").distinct().drop("_piece")


def ingest_delivery(spark: SparkSession, source_path: str, table_path: str,
                    replace_days: bool = False) -> DataFrame:
    """Add an export to the stored delivery and drop re-delivered copies;
    returns the clean table.

    The stored rows of the export's days are read, combined with the new ones
    and written anew without copies (a row and its copies have the same day), so
    a load costs in proportion to the days it touches, and loading an export
    again leaves the table's rows as they were. With ``replace_days`` the export
    is the full delivery of its days, and stored rows that it lacks are dropped.
    Readers see the days as they were until all are written; a load that stops
    before has no effect.
    """
    table = delivery_table(spark, table_path)
    before = table.last()
    rows = spark.read.schema(AD_METRICS).parquet(source_path)
    rows = rows.withColumn(DAY, F.to_date("date_start").cast("string"))
    days = [r[DAY] for r in rows.select(DAY).distinct().collect()]
    if not replace_days:
        stored = {d: before.folders[d] for d in days if d in before.folders}
        rows = rows.unionByName(table.read(stored).drop("part"))
    busiest, total = (n or 0 for n in rows.groupBy(DAY).count().agg(F.max("count"), F.sum("count")).first())
    tasks = max(spark.sparkContext.defaultParallelism, 2 * total // ROWS_PER_FILE)
    part, written = table.write(without_copies(rows, 1 + busiest // ROWS_PER_FILE, tasks))
    table.commit(before, part, written, days)
    return read_clean_delivery(spark, table_path)


def read_clean_delivery(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean daily table: normalised currencies and the calendar day."""
    rows = stored_delivery(spark, table_path)
    return (rows.withColumn(DAY, F.to_date("date_start"))
            .withColumn("currency", normalise_code(F.col("currency"))).select(*INGEST_COLUMNS))


def stored_delivery(spark: SparkSession, table_path: str) -> DataFrame:
    """The distinct delivery rows, columns as delivered."""
    table = delivery_table(spark, table_path)
    return table.read(table.last().folders).select(*AD_METRICS.fieldNames())


def account_daily(ad_metrics: DataFrame, rows_distinct: bool = False) -> DataFrame:
    """Spend, impressions and delivering ads per account, currency and day.

    Rows are first summed per ad, so counting ads is a plain count of the
    per-ad rows (no distinct aggregate). ``rows_distinct`` says copies were
    already removed (a stored distinct delivery table), skipping that shuffle.
    """
    dated = ad_metrics.withColumn(DAY, F.to_date("date_start"))
    unique_rows = dated if rows_distinct else distinct_delivery(dated, "ad_id", DAY)
    rows = unique_rows.select("ad_account_id", normalise_code(F.col("currency")).alias("currency"),
                              DAY, "ad_id", "spend", "impressions")
    per_ad = rows.groupBy("ad_account_id", "currency", "dt", "ad_id").agg(
        F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"))
    return per_ad.groupBy("ad_account_id", "currency", "dt").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.count(F.lit(1)).alias("ads"))


def monthly_ads(ad_metrics: DataFrame) -> DataFrame:
    """Delivering ads and spend per account and month, over rows with spend.

    Accounts run few ads a month, where an estimate is off by more than it
    saves; summing per ad first makes the exact count a plain one.
    """
    spent = ad_metrics.filter(F.col("spend") > 0).withColumn("month", F.trunc(F.to_date("date_start"), "month"))
    rows = distinct_delivery(spent, "ad_id", "month")
    per_ad = rows.groupBy("ad_account_id", "month", "ad_id").agg(F.sum("spend").alias("spend"))
    return per_ad.groupBy("ad_account_id", "month").agg(
        F.count("ad_id").alias("ads"), F.sum("spend").cast("decimal(28,2)").alias("spend"))


# --- jobs over a table folder ------------------------------------------------

def ad_metrics_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Clean daily delivery table; stored under ``table_path`` (by default a
    new folder under the session's checkpoint folder)."""
    path = table_path or work_folder(spark, "ad_metrics_daily")
    return ingest_delivery(spark, Catalog(spark, data_dir).path("ad_metrics"), path)


def ad_account_daily_from_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend, impressions and ads per account and currency."""
    return account_daily(Catalog(spark, data_dir).ad_metrics)


def approx_distinct_ads_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivering ads and spend per account and month."""
    return monthly_ads(Catalog(spark, data_dir).ad_metrics)
