"""Account status: latest events, disable / reactivation transitions and the
reports built on them.

The status webhook log holds one row per status event. Only the newest two
events of an account decide its transition, so the plan keeps the two
newest per account with a ``row_number() <= 2`` window: the partial group
limit runs before the shuffle and forwards at most two events per account
from every task, so an account with a huge event history costs no more
shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf
from spendlens.functions import codes
from spendlens.functions.codes import ACTIVE_STATUS
from spendlens.operators.measures import count_if
from spendlens.operators.ranking import keep_first
from spendlens.plans.accounts import account_attributes, build_account_directory
from spendlens.plans.spend import fact_range, spend_fact_from
from spendlens.sources.catalog import Catalog

# Event times are stored in UTC; reports show them in local time (UTC+05:30).
LOCAL_OFFSET_MINUTES = 330

DISABLED = "Disabled"
REACTIVATED = "Reactivated"
ACTIVE = "Active"

TRANSITION_COLUMNS = ("ad_account_id", "flag", "disable_date", "reactivation_date",
                      "disable_reason", "euid", "ad_account_name", "currency")


def local_time(ts: Column) -> Column:
    return F.timestamp_add("MINUTE", F.lit(LOCAL_OFFSET_MINUTES), ts)


def newest_events(log: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` newest events per account (created_at, then id, descending)
    with ``event_rank`` 1 for the newest."""
    return keep_first(log, ["ad_account_id"],
                      [F.col("created_at").desc(), F.col("id").desc()],
                      k=k, rank_col="event_rank")


def transition_state(newest_two: DataFrame) -> DataFrame:
    """Newest (n_*) and previous (p_*) event per account from the two newest."""
    def at(rank: int, c: str) -> Column:
        return F.max(F.when(F.col("event_rank") == rank, F.col(c)))

    return newest_two.groupBy("ad_account_id").agg(
        at(1, "created_at").alias("n_created_at"),
        at(1, "account_status").alias("n_status"),
        at(1, "disable_reason").alias("n_reason"),
        at(2, "created_at").alias("p_created_at"),
        at(2, "account_status").alias("p_status"),
        count_if(F.col("event_rank") == 2).alias("p_count"))


def classify_transitions(state: DataFrame) -> DataFrame:
    """Flag and dates from the newest and previous events.

    Newest not active: 'Disabled' at the newest event. Newest active after a
    non-active previous event: 'Reactivated', disabled at the previous and
    reactivated at the newest event. Anything else has no row.
    """
    return transition_columns(state).filter(F.col("flag").isNotNull())


def transition_columns(state: DataFrame) -> DataFrame:
    """Flag, dates and reason for every account of ``state`` (flag null when
    the newest events make no transition)."""
    n_active = F.col("n_status") == ACTIVE_STATUS
    reactivated = n_active & (F.col("p_count") > 0) & (F.col("p_status") != ACTIVE_STATUS)
    flag = F.when(~n_active, F.lit(DISABLED)).when(reactivated, F.lit(REACTIVATED))
    return (state.withColumn("flag", flag)
            .select(
                "ad_account_id", "flag",
                F.when(F.col("flag") == DISABLED, local_time(F.col("n_created_at")))
                 .otherwise(local_time(F.col("p_created_at"))).alias("disable_date"),
                F.when(F.col("flag") == REACTIVATED, local_time(F.col("n_created_at")))
                 .alias("reactivation_date"),
                codes.disable_reason_label(F.col("n_reason")).alias("disable_reason")))


def with_account_attributes(transitions: DataFrame, attrs: DataFrame) -> DataFrame:
    a = attrs.select("ad_account_id", "euid", "ad_account_name",
                     F.col("currency_code").alias("currency"))
    return transitions.join(a, "ad_account_id", "left").select(*TRANSITION_COLUMNS)


def account_transitions(log: DataFrame) -> DataFrame:
    """One row per account whose newest event disables or reactivates it."""
    return classify_transitions(transition_state(newest_events(log, 2)))


def build_transitions(log: DataFrame, attrs: DataFrame) -> DataFrame:
    """:func:`account_transitions` with the accounts' attributes."""
    return with_account_attributes(account_transitions(log), attrs)


def downtimes(log: DataFrame) -> DataFrame:
    """Every period in which an account was out of service.

    A period begins with the first event that is not active and ends with the
    next active one; ``down_to`` and ``down_days`` are null while it lasts.

    Events are put in order within an account's day only. One row for each of
    these days says what was before it and when the account is next active
    after it, so an account with a huge log is spread over as many tasks as it
    has days.
    """
    events = log.withColumns({"day": F.to_date("created_at"), "down": F.col("account_status") != ACTIVE_STATUS})
    account = Window.partitionBy("ad_account_id").orderBy("day")
    days = (events.groupBy("ad_account_id", "day")
            .agg(F.max(F.struct("created_at", "id", "down"))["down"].alias("last_down"),
                 F.min(F.when(~F.col("down"), F.col("created_at"))).alias("first_up"))
            .select("ad_account_id", "day", F.lag("last_down", 1, False).over(account).alias("came_down"),
                    F.first("first_up", ignorenulls=True).over(
                        account.rowsBetween(1, Window.unboundedFollowing)).alias("later_up")))
    order = Window.partitionBy("ad_account_id", "day").orderBy("created_at", "id")
    turns = (events.join(days, ["ad_account_id", "day"])
             .withColumn("was_down", F.coalesce(F.lag("down").over(order), "came_down"))
             .filter(F.col("down") != F.col("was_down"))
             .withColumn("ended_at", F.coalesce(F.lead("created_at").over(order), "later_up")))
    length = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("ended_at"))
    return turns.filter("down").select(
        F.col("id").alias("event_id"), "ad_account_id",
        local_time(F.col("created_at")).alias("down_from"),
        local_time(F.col("ended_at")).alias("down_to"),
        (length / F.lit(86_400_000_000.0)).alias("down_days"),
        codes.disable_reason_label(F.col("disable_reason")).alias("disable_reason"))


def latest_status(log: DataFrame) -> DataFrame:
    """Newest event of every account and its number of events.

    One aggregation: the newest event is the maximum of
    (created_at, id, ...) and is found with a map-side partial step.
    """
    newest = F.max(F.struct("created_at", "id", "account_status", "disable_reason"))
    return (log.groupBy("ad_account_id")
            .agg(newest.alias("e"), F.count(F.lit(1)).alias("event_count"))
            .select("ad_account_id", F.col("e.id").alias("id"),
                    F.col("e.account_status").alias("account_status"),
                    F.col("e.disable_reason").alias("disable_reason"),
                    F.col("e.created_at").alias("created_at"), "event_count"))


def reason_labels(log: DataFrame) -> DataFrame:
    return log.select("id", "disable_reason",
                      codes.disable_reason_label(F.col("disable_reason")).alias("label"))


def transition_counts(transitions: DataFrame, as_of=None) -> DataFrame:
    """Per flag, transitions whose disable day is today, yesterday, in this
    calendar month and in the last one. One pass; both flags always present."""
    a = AsOf.of(as_of)
    d = F.to_date("disable_date")
    month = F.trunc(d, "month")

    def counts(flag: str) -> list[Column]:
        is_flag = F.col("flag") == flag
        return [count_if(is_flag & (d == F.lit(a.today))),
                count_if(is_flag & (d == F.lit(a.yesterday))),
                count_if(is_flag & (month == F.lit(a.month_start))),
                count_if(is_flag & (month == F.lit(a.last_month_start)))]

    names = ("today", "yesterday", "current_month", "last_month")
    aggs = []
    for flag in (DISABLED, REACTIVATED):
        aggs += [c.alias(f"{flag}_{n}") for c, n in zip(counts(flag), names)]
    totals = transitions.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(flag).alias("flag"),
                              *[F.col(f"{flag}_{n}").alias(n) for n in names])
                     for flag in (DISABLED, REACTIVATED)])
    return totals.select(F.inline(rows))


ANALYSIS_COLUMNS = ("euid", "ad_account_id", "ad_account_name", "currency", "business_name",
                    "company_name", "business_manager_name", "ad_account_created_at", "flag",
                    "disable_date", "reactivation_date", "disable_reason")


def account_status_directory(directory: DataFrame, transitions: DataFrame) -> DataFrame:
    """Directory rows with the account's transition, else status 'Active'."""
    t = transitions.select("ad_account_id", F.col("flag").alias("t_flag"),
                           "disable_date", "reactivation_date", "disable_reason")
    return (directory.join(t, "ad_account_id", "left")
            .withColumn("flag", F.coalesce(F.col("t_flag"), F.lit(ACTIVE)))
            .select(*ANALYSIS_COLUMNS))


def with_range_spend(rows: DataFrame, fact: DataFrame, lo=None, hi=None) -> DataFrame:
    """Append each account's fact spend within lo..hi (0 when none)."""
    spend = (fact_range(fact, lo, hi).groupBy("ad_account_id")
             .agg(F.sum("spend").alias("range_spend")))
    return (rows.join(spend, "ad_account_id", "left")
            .withColumn("spend", F.coalesce(F.col("range_spend"), F.lit(0))
                        .cast("decimal(28,2)"))
            .drop("range_spend"))


def flag_counts(rows: DataFrame, keys: list[str], distinct_col: str | None = None) -> DataFrame:
    """Per ``keys``: rows (or distinct ``distinct_col``) per flag and total.

    Distinct counts are taken in two levels (first one row per key and
    ``distinct_col`` with flags, then counts of those rows), so no row is
    expanded per counted flag.
    """
    flags = {"active": ACTIVE, "disabled": DISABLED, "reactivated": REACTIVATED}
    if distinct_col:
        rows = (rows.filter(F.col(distinct_col).isNotNull())
                .groupBy(*keys, distinct_col)
                .agg(*[F.max(F.col("flag") == f).alias(f"has_{n}") for n, f in flags.items()]))
        measures = [count_if(F.col(f"has_{n}")).alias(n) for n in flags]
    else:
        measures = [count_if(F.col("flag") == f).alias(n) for n, f in flags.items()]
    out = rows.groupBy(*keys).agg(*measures)
    return out.withColumn("total", F.col("active") + F.col("disabled") + F.col("reactivated"))


def onboarding_flag(created_at: Column, as_of=None) -> Column:
    """'Onboarded <30d ago' when created on or after as_of - 30 days."""
    recent = F.to_date(created_at) >= F.lit(AsOf.of(as_of).days_ago(30))
    return F.when(recent, F.lit("Onboarded <30d ago")).otherwise(F.lit("Onboarded >30d ago"))


# --- jobs over a table folder ------------------------------------------------

def _directory(cat: Catalog) -> DataFrame:
    return build_account_directory(cat.ad_accounts, cat.business_profiles, cat.business_users)


def account_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose newest status event disables or reactivates them."""
    cat = Catalog(spark, data_dir)
    attrs = account_attributes(cat.ad_accounts, cat.business_profiles, cat.business_users)
    return build_transitions(cat.account_status_log, attrs)


def account_downtime_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's periods out of service with their length and reason."""
    return downtimes(Catalog(spark, data_dir).account_status_log)


def disable_reason_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status event with the name of its disable reason code."""
    return reason_labels(Catalog(spark, data_dir).account_status_log)


def latest_status_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest status event of every account, with its event count."""
    return latest_status(Catalog(spark, data_dir).account_status_log)


def status_event_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Disabled / reactivated counts for today, yesterday and two months."""
    return transition_counts(
        account_transitions(Catalog(spark, data_dir).account_status_log), as_of)


def disabled_account_analysis(spark: SparkSession, data_dir: str, lo=None, hi=None,
                              as_of=None) -> DataFrame:
    """Directory with current status, disable details and spend in lo..hi."""
    cat = Catalog(spark, data_dir)
    rows = account_status_directory(_directory(cat),
                                    account_transitions(cat.account_status_log))
    return with_range_spend(rows, spend_fact_from(cat, as_of), lo, hi)


def status_flag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, directory rows in each status with a total."""
    cat = Catalog(spark, data_dir)
    rows = account_status_directory(_directory(cat),
                                    account_transitions(cat.account_status_log))
    return flag_counts(rows.filter(F.col("euid").isNotNull()), ["euid"])


def created_accounts_monthly(spark: SparkSession, data_dir: str, book: str = "all") -> DataFrame:
    """Per creation month, distinct accounts in each status with a total.

    ``book``: 'all', 'INR' (currency 'INR') or 'other' (everything else).
    """
    cat = Catalog(spark, data_dir)
    rows = account_status_directory(_directory(cat),
                                    account_transitions(cat.account_status_log))
    is_inr = F.col("currency") == F.lit("INR")
    if book == "INR":
        rows = rows.filter(is_inr)
    elif book == "other":
        rows = rows.filter(~F.coalesce(is_inr, F.lit(False)))
    elif book != "all":
        raise ValueError(f"book must be 'all', 'INR' or 'other', got {book!r}")
    rows = (rows.withColumn("month", F.trunc(F.to_date("ad_account_created_at"), "month"))
            .filter(F.col("month").isNotNull()))
    return flag_counts(rows, ["month"], distinct_col="ad_account_id")


def user_onboarding_flag(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every business user labelled as onboarded within 30 days or earlier."""
    users = Catalog(spark, data_dir).business_users
    return users.select("id", "created_at",
                        onboarding_flag(F.col("created_at"), as_of).alias("user_flag"))
