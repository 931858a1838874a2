"""Key-customer lists: which curated list an account belongs to.

Three lists are maintained outside the warehouse (list A, list B with a
media buyer per account, list C). Reports tag spend rows and accounts with
the list they belong to. Lists are turned into one membership row per
account first, so tagging is a single left join on the account id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.plans.spend import spend_fact_from, usd_fact
from spendlens.sources.catalog import Catalog

LIST_A, LIST_B, LIST_C, OTHERS = "list_a", "list_b", "list_c", "Others"
NO_BUYER = "Null"
# List B applies to spend only after this day.
LIST_B_FROM = _dt.date(2024, 9, 30)

LISTS_CSV_SCHEMA = T.StructType([
    T.StructField("list_a", T.StringType()), T.StructField("list_b", T.StringType()),
    T.StructField("media_buyer", T.StringType()), T.StructField("list_c", T.StringType())])


def read_customer_lists(spark: SparkSession, csv_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the lists export: one column per list (ragged, null padded) and
    list B's media buyer beside it. Returns (list_a, list_b, list_c) id sets;
    null ids are dropped, and so are list B ids without a media buyer."""
    raw = spark.read.schema(LISTS_CSV_SCHEMA).option("header", True).csv(csv_path)
    a = raw.select(F.col("list_a").alias("ad_account_id")).na.drop().distinct()
    b = (raw.select(F.col("list_b").alias("ad_account_id"), "media_buyer")
         .na.drop())
    c = raw.select(F.col("list_c").alias("ad_account_id")).na.drop().distinct()
    return a, b, c


def read_account_list(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a supplied list of ad accounts (a CSV export with a header row and
    an ``ad_account_id`` column); ids stay as they are written."""
    return (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(csv_path).select("ad_account_id"))


def known_accounts(listed: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Distinct listed ids, how often each is listed, and whether a store knows it."""
    times = (listed.filter("ad_account_id != ''").groupBy("ad_account_id")
             .agg(F.count("*").alias("times")))
    known = ad_accounts.select("ad_account_id").distinct().withColumn("known", F.lit(True))
    return (times.join(known, "ad_account_id", "left")
            .select("ad_account_id", "times", F.coalesce("known", F.lit(False)).alias("known")))


def supplied_account_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied account list, with the ids that no store knows marked."""
    cat = Catalog(spark, data_dir)
    return known_accounts(cat.account_list, cat.ad_accounts)


def list_membership(list_a: DataFrame, list_b: DataFrame, list_c: DataFrame) -> DataFrame:
    """One row per listed account: in_a, in_b, in_c and list B's buyer.

    ``list_b`` may carry a ``media_buyer`` column; an account listed twice in
    B takes the smallest buyer name.
    """
    def ids(df: DataFrame, flag: str, buyer: bool = False) -> DataFrame:
        cols = [F.col(df.columns[0]).alias("ad_account_id"),
                F.lit(flag == "a").alias("in_a"), F.lit(flag == "b").alias("in_b"),
                F.lit(flag == "c").alias("in_c"),
                (F.col("media_buyer") if buyer else F.lit(None).cast("string")).alias("buyer")]
        return df.select(*cols).filter(F.col("ad_account_id").isNotNull())

    has_buyer = "media_buyer" in list_b.columns
    rows = ids(list_a, "a").unionByName(ids(list_b, "b", has_buyer)).unionByName(ids(list_c, "c"))
    return rows.groupBy("ad_account_id").agg(
        F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"), F.max("in_c").alias("in_c"),
        F.min("buyer").alias("media_buyer"))


def lists_of_table(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The id sets of a lists table. A list B id counts only with a media buyer
    beside it; of several buyers the one in the earliest row is taken."""
    a, c = (rows.select(F.col(name).alias("ad_account_id")).na.drop().distinct()
            for name in (LIST_A, LIST_C))
    b = (rows.filter("list_b is not null and media_buyer is not null")
         .groupBy(F.col("list_b").alias("ad_account_id"))
         .agg(F.min_by("media_buyer", "row_id").alias("media_buyer")))
    return a, b, c


def flag_spend_rows(fact: DataFrame, membership: DataFrame,
                    list_b_from: _dt.date = LIST_B_FROM, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag fact rows: A, else B (only after ``list_b_from``), else C, else
    'Others'; with list B's media buyer regardless of the date and the fact
    columns named in ``keep``."""
    joined = fact.select("ad_account_id", "dt", *keep).join(membership, "ad_account_id", "left")
    true = F.lit(True)
    flag = (F.when(F.col("in_a") == true, F.lit(LIST_A))
            .when((F.col("in_b") == true) & (F.col("dt") > F.lit(list_b_from)), F.lit(LIST_B))
            .when(F.col("in_c") == true, F.lit(LIST_C))
            .otherwise(F.lit(OTHERS)))
    buyer = F.when(F.col("in_b") == true, F.coalesce(F.col("media_buyer"), F.lit(NO_BUYER))) \
        .otherwise(F.lit(NO_BUYER))
    return joined.select("ad_account_id", "dt", flag.alias("flag"), buyer.alias("media_buyer"),
                         *keep)


def key_customer_monthly_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Dollar spend and accounts per key-customer list, media buyer and month."""
    cat = Catalog(spark, data_dir)
    rows = flag_spend_rows(usd_fact(spend_fact_from(cat, as_of), cat.fx_rates),
                           list_membership(*lists_of_table(cat.customer_lists)), keep=("usd",))
    return (rows.groupBy(F.col("flag").alias("customer_list"), "media_buyer",
                         F.trunc("dt", "month").alias("month"))
            .agg(F.sum("usd").alias("usd_spend"),
                 F.count_distinct("ad_account_id").alias("accounts")))


def flag_accounts(accounts: DataFrame, membership: DataFrame) -> DataFrame:
    """Tag distinct accounts with precedence B, then C, then A, no date gate."""
    ids = accounts.select("ad_account_id").filter(F.col("ad_account_id").isNotNull()).distinct()
    true = F.lit(True)
    flag = (F.when(F.col("in_b") == true, F.lit(LIST_B))
            .when(F.col("in_c") == true, F.lit(LIST_C))
            .when(F.col("in_a") == true, F.lit(LIST_A))
            .otherwise(F.lit(OTHERS)))
    return ids.join(membership, "ad_account_id", "left").select("ad_account_id", flag.alias("flag"))
