"""Portfolio reports over the spend fact: headline figures, changes, top
lists, period summaries and time-bucketed spend.

Design notes for large facts:

* All figures of one report come from a single conditional aggregation
  (``sum(CASE WHEN period THEN x END)``), so the fact is scanned once.
* Fixed-shape outputs (one row per metric or per book) are produced by
  unpivoting the one aggregated row with ``inline``; no join, no driver loop.
* Calendar roll-ups first reduce the fact to one row per day (bounded by the
  number of days, not by the data volume) and only then fan out to grains.
* Top-n lists use take-ordered plans, and attributes join the n winners.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.buckets import GRAINS, bucket_label, bucket_start
from spendlens.functions.clock import AsOf, TIME_FRAMES, add_months, frame_bounds
from spendlens.functions.money import INR, truncate_to_long
from spendlens.functions.text import remove_phrases
from spendlens.operators.matrix import pivot_buckets
from spendlens.operators.measures import count_if, pct_change, sum_if
from spendlens.operators.ranking import keep_first, top_n, top_n_per_group
from spendlens.plans.spend import fact_core, in_range, spend_fact_from, usd_fact
from spendlens.plans.status import ACTIVE, account_transitions
from spendlens.session import work_folder
from spendlens.sources import sinks
from spendlens.sources.catalog import Catalog

DEFAULT_PHRASES = ("manager Ad Account", "manager ad account")


def _unpivot(row: DataFrame, items: Sequence[tuple[str, Column]], name_col: str,
             value_col: str) -> DataFrame:
    """Turn a one-row frame into one row per (name, value) item."""
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias(name_col), v.cast("double").alias(value_col))
        for n, v in items])))


def is_inr(currency: Column) -> Column:
    return F.coalesce(currency == F.lit(INR), F.lit(False))


# --- time buckets --------------------------------------------------------------

def daily_totals(fact: DataFrame) -> DataFrame:
    """Spend and rows per day (one row per calendar day present)."""
    return fact.groupBy("dt").agg(F.sum("spend").alias("spend"),
                                  F.count(F.lit(1)).alias("rows"))


def spend_by_bucket_all_grains(fact: DataFrame, grains: Iterable[str] = GRAINS) -> DataFrame:
    """(grain, bucket_start, bucket, spend) for every grain."""
    days = daily_totals(fact)
    per_grain = F.array(*[F.struct(F.lit(g).alias("grain"),
                                   bucket_start(F.col("dt"), g).alias("bucket_start"))
                          for g in grains])
    exploded = days.select(F.inline(per_grain), "spend")
    sums = exploded.groupBy("grain", "bucket_start").agg(F.sum("spend").alias("spend"))
    label = F.coalesce(*[F.when(F.col("grain") == g, bucket_label(F.col("bucket_start"), g))
                         for g in grains])
    return sums.select("grain", "bucket_start", label.alias("bucket"), "spend")


def owner_bucket_spend(fact: DataFrame, grain: str) -> DataFrame:
    start = bucket_start(F.col("dt"), grain)
    return (fact.filter(F.col("euid").isNotNull())
            .groupBy("euid", start.alias("bucket_start"))
            .agg(F.sum("spend").alias("spend"),
                 F.count_distinct("ad_account_id").alias("accounts"))
            .select("euid", "bucket_start", bucket_label(F.col("bucket_start"), grain)
                    .alias("bucket"), "spend", "accounts"))


def key_account_matrix(fact: DataFrame, transitions: DataFrame, grain: str,
                       euids: Iterable[int] | None = None, as_of=None) -> DataFrame:
    """Spend per (owner, account, bucket) with status and per-account totals.

    Yesterday / current-month / lifetime figures are summed inside the same
    bucket aggregation and then added up across an account's buckets with a
    window, so the fact is aggregated once.
    """
    a = AsOf.of(as_of)
    rows = fact.filter(F.col("euid").isNotNull())
    if euids is not None:
        rows = rows.filter(F.col("euid").isin([int(e) for e in euids]))
    start = bucket_start(F.col("dt"), grain)
    per_bucket = rows.groupBy("euid", "ad_account_id", "ad_account_name",
                              start.alias("bucket_start")).agg(
        F.sum("spend").alias("spend"),
        sum_if(F.col("dt") == F.lit(a.yesterday), F.col("spend")).alias("b_yesterday"),
        sum_if(F.trunc("dt", "month") == F.lit(a.month_start), F.col("spend")).alias("b_month"))
    pair = Window.partitionBy("euid", "ad_account_id")
    status = transitions.select("ad_account_id", F.col("flag").alias("t_flag"))
    dec = "decimal(28,2)"
    return (per_bucket
            .withColumn("spend_yesterday", F.sum("b_yesterday").over(pair).cast(dec))
            .withColumn("spend_current_month", F.sum("b_month").over(pair).cast(dec))
            .withColumn("spend_total", F.sum("spend").over(pair).cast(dec))
            .join(status, "ad_account_id", "left")
            .select("euid", "ad_account_id", "ad_account_name",
                    F.coalesce(F.col("t_flag"), F.lit(ACTIVE)).alias("status"),
                    "bucket_start", bucket_label(F.col("bucket_start"), grain).alias("bucket"),
                    "spend", "spend_yesterday", "spend_current_month", "spend_total"))


def key_account_pivot(matrix: DataFrame, grain: str = "Month", months: int | None = None,
                      as_of=None, first_day=None) -> DataFrame:
    """Wide form of :func:`key_account_matrix`: one row per owner and account
    with its status and totals, one column per bucket up to yesterday, newest
    first, and a row total. ``months`` limits the columns to the last
    calendar months; by default they start with ``first_day``."""
    a = AsOf.of(as_of)
    if months is None:
        lo = first_day or a.yesterday
    else:
        lo = add_months(a.yesterday.replace(day=1), -(months - 1))
    keys = ["euid", "ad_account_id", "ad_account_name", "status", "spend_yesterday",
            "spend_current_month", "spend_total"]
    return pivot_buckets(matrix, keys, "spend", grain, lo, a.yesterday, total="range_total")


# --- time frames -----------------------------------------------------------------

def frame_row_counts(fact: DataFrame, as_of=None) -> DataFrame:
    """Every named time frame with its first and last day and fact rows."""
    days = daily_totals(fact)
    aggs = [F.min("dt").alias("overall_lo"), F.max("dt").alias("overall_hi")]
    bounds = {}
    for frame in TIME_FRAMES:
        if frame == "overall":
            continue
        lo, hi = frame_bounds(frame, as_of)
        bounds[frame] = (lo, hi)
        aggs.append(sum_if(F.col("dt").between(F.lit(lo), F.lit(hi)), F.col("rows"))
                    .alias(f"{frame}_rows"))
    aggs.append(F.coalesce(F.sum("rows"), F.lit(0)).alias("overall_rows"))
    one = days.agg(*aggs)
    items = []
    for frame in TIME_FRAMES:
        if frame == "overall":
            lo, hi = F.col("overall_lo"), F.col("overall_hi")
        else:
            lo, hi = F.lit(bounds[frame][0]), F.lit(bounds[frame][1])
        items.append(F.struct(F.lit(frame).alias("frame"), lo.alias("lo"), hi.alias("hi"),
                              F.col(f"{frame}_rows").cast("bigint").alias("rows")))
    return one.select(F.inline(F.array(*items)))


def frame_condition(frame: str, as_of=None, lo=None, hi=None) -> Column:
    """Filter on dt for a named frame ('custom' uses lo..hi)."""
    a = AsOf.of(as_of)
    dt = F.col("dt")
    days = {"last_7_days": 7, "last_30_days": 30, "last_60_days": 60, "last_90_days": 90}
    if frame in days:
        return dt >= F.lit(a.days_ago(days[frame]))
    if frame == "last_month":
        return dt.between(F.lit(a.last_month_start), F.lit(a.last_month_end))
    if frame == "current_month":
        return F.trunc(dt, "month") == F.lit(a.month_start)
    if frame == "overall":
        return F.lit(True)
    if frame == "custom":
        return in_range(dt, lo, hi)
    raise ValueError(f"unknown time frame {frame!r}")


def top_accounts(fact_usd: DataFrame, transitions: DataFrame, frame: str, n: int,
                 as_of=None, lo=None, hi=None) -> DataFrame:
    """The n accounts with the most dollar spend in a frame, with attributes
    from their latest day in the frame and their status."""
    rows = fact_usd.filter(frame_condition(frame, as_of, lo, hi))
    attrs = F.struct("ad_account_name", "euid", "business_name", "currency_code")
    per_account = rows.groupBy("ad_account_id").agg(
        F.sum("usd").alias("usd_spend"), F.max_by(attrs, F.col("dt")).alias("a"))
    best = top_n(per_account, n, [F.col("usd_spend").desc(), F.col("ad_account_id").asc()])
    status = transitions.select("ad_account_id", F.col("flag").alias("t_flag"))
    return (best.join(status, "ad_account_id", "left")
            .select("rank", "ad_account_id", F.col("a.ad_account_name").alias("ad_account_name"),
                    F.col("a.euid").alias("euid"), F.col("a.business_name").alias("business_name"),
                    F.col("a.currency_code").alias("currency_code"), "usd_spend",
                    F.coalesce(F.col("t_flag"), F.lit(ACTIVE)).alias("status")))


# --- headline figures --------------------------------------------------------------

def per_account_periods(rows: DataFrame, amount: Column, as_of=None) -> DataFrame:
    """Per account: the amount yesterday, the day before, this and last
    calendar month and in total, with flags for activity in each month.

    Headline figures add these rows up and count the flags: two aggregation
    levels (the first keyed on the account, with a map-side partial step)
    instead of distinct aggregates, which would expand every row once per
    distinct count.
    """
    a = AsOf.of(as_of)
    month = F.trunc("dt", "month")
    current, last = month == F.lit(a.month_start), month == F.lit(a.last_month_start)
    return rows.groupBy("ad_account_id").agg(
        sum_if(F.col("dt") == F.lit(a.yesterday), amount).alias("yesterday"),
        sum_if(F.col("dt") == F.lit(a.day_before), amount).alias("day_before"),
        sum_if(current, amount).alias("current_month"),
        sum_if(last, amount).alias("last_month"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("total"),
        F.max(current).alias("in_current_month"),
        F.max(last).alias("in_last_month"))


def _headline(per_account: DataFrame, zero) -> DataFrame:
    known = F.col("ad_account_id").isNotNull()
    return per_account.agg(
        *[F.coalesce(F.sum(c), zero).alias(c)
          for c in ("yesterday", "day_before", "current_month", "last_month", "total")],
        count_if(known & F.col("in_current_month")).alias("active_current_month"),
        count_if(known & F.col("in_last_month")).alias("active_last_month"))


def _changes() -> list[tuple[str, Column]]:
    zero = F.lit(0.0)
    return [("change_day", pct_change(F.col("yesterday"), F.col("day_before"), zero, 2)),
            ("change_month", pct_change(F.col("current_month"), F.col("last_month"), zero, 2))]


def inr_overview(fact: DataFrame, as_of=None) -> DataFrame:
    """Headline rupee figures of the INR book, one row per metric."""
    rows = fact.filter(is_inr(F.col("currency_code")))
    one = _headline(per_account_periods(rows, F.col("spend"), as_of), F.lit(0))
    items = [(c, F.col(c)) for c in ("yesterday", "day_before", "current_month", "last_month",
                                     "total", "active_current_month", "active_last_month")]
    return _unpivot(one, items + _changes(), "metric", "value")


def foreign_overview(fact_usd: DataFrame, as_of=None) -> DataFrame:
    """Headline dollar figures of the other book and last month's top ten
    accounts, both from one per-account aggregation."""
    rows = fact_usd.filter(~is_inr(F.col("currency_code")))
    per_account = per_account_periods(rows, F.col("usd"), as_of)
    one = _headline(per_account, F.lit(0.0))
    items = [(c, F.col(c)) for c in ("yesterday", "day_before", "current_month", "last_month",
                                     "total", "active_current_month")]
    kpis = (_unpivot(one, items + _changes(), "name", "value")
            .select(F.lit("kpi").alias("section"), "name", F.lit(None).cast("int").alias("rank"),
                    "value"))
    last = (per_account.filter(F.col("in_last_month"))
            .select("ad_account_id", F.col("last_month").alias("value")))
    top = (top_n(last, 10, [F.col("value").desc(), F.col("ad_account_id").asc()])
           .select(F.lit("top_last_month").alias("section"),
                   F.col("ad_account_id").alias("name"), "rank", "value"))
    return kpis.unionByName(top)


def book_amount(fact_usd: DataFrame) -> DataFrame:
    """Add ``book`` ('INR' or 'other') and ``amount``: rupees for the INR book,
    dollars truncated toward zero per row for the other book."""
    inr = is_inr(F.col("currency_code"))
    return (fact_usd
            .withColumn("book", F.when(inr, F.lit("INR")).otherwise(F.lit("other")))
            .withColumn("amount", F.when(inr, F.col("spend").cast("double"))
                        .otherwise(truncate_to_long(F.col("usd")).cast("double"))))


def book_kpis(fact_usd: DataFrame, as_of=None) -> DataFrame:
    """Per book: yesterday, day before, month to date, last month, daily
    average and changes; months are relative to yesterday."""
    a = AsOf.of(as_of)
    y = a.yesterday
    y_month = y.replace(day=1)
    prev_month = add_months(y_month, -1)
    rows = book_amount(fact_usd)
    month = F.trunc("dt", "month")
    amt = F.col("amount")
    aggs = []
    for book in ("INR", "other"):
        b = F.col("book") == book
        aggs += [sum_if(b & (F.col("dt") == F.lit(y)), amt).alias(f"{book}_yesterday"),
                 sum_if(b & (F.col("dt") == F.lit(a.day_before)), amt).alias(f"{book}_day_before"),
                 sum_if(b & (month == F.lit(y_month)) & (F.col("dt") <= F.lit(y)), amt)
                 .alias(f"{book}_mtd"),
                 sum_if(b & (month == F.lit(prev_month)), amt).alias(f"{book}_last_month")]
    one = rows.agg(*aggs)
    zero = F.lit(0.0)
    structs = []
    for book in ("INR", "other"):
        c = {k: F.col(f"{book}_{k}").cast("double")
             for k in ("yesterday", "day_before", "mtd", "last_month")}
        structs.append(F.struct(
            F.lit(book).alias("book"), c["yesterday"].alias("yesterday"),
            c["day_before"].alias("day_before"), c["mtd"].alias("mtd"),
            c["last_month"].alias("last_month"),
            (c["mtd"] / F.lit(y.day)).cast("bigint").alias("daily_avg"),
            pct_change(c["yesterday"], c["day_before"], zero, 2).alias("change_day"),
            pct_change(c["mtd"], c["last_month"], zero, 2).alias("change_month")))
    return one.select(F.inline(F.array(*structs)))


def yesterday_top_by_book(fact_usd: DataFrame, as_of=None,
                          phrases: Iterable[str] = DEFAULT_PHRASES) -> DataFrame:
    a = AsOf.of(as_of)
    rows = book_amount(fact_usd.filter(F.col("dt") == F.lit(a.yesterday)))
    top = top_n_per_group(rows, ["book"], 10,
                          [F.col("amount").desc(), F.col("ad_account_id").asc()])
    return top.select("book", "rank", "euid", "ad_account_id",
                      remove_phrases(F.col("ad_account_name"), phrases).alias("clean_name"),
                      "amount")


def monthly_average_per_account(fact_usd: DataFrame) -> DataFrame:
    monthly = (fact_usd.groupBy(F.trunc("dt", "month").alias("month"))
               .agg(F.sum("usd").alias("spend"),
                    F.count_distinct("ad_account_id").alias("active"))
               .withColumn("avg_per_account", F.col("spend") / F.col("active")))
    # one row for each month, so the window needs no partitions
    before = F.lag(F.struct("month", "avg_per_account")).over(Window.orderBy("month"))
    prev = F.when(F.col("before.month") == F.add_months("month", -1),
                  F.col("before.avg_per_account"))
    return (monthly.withColumn("before", before).withColumn("prev_avg", prev)
            .select("month", "spend", "active", "avg_per_account",
                    pct_change(F.col("avg_per_account"), F.col("prev_avg")).alias("change_pct")))


def ytd_by_book(fact_usd: DataFrame, as_of=None) -> DataFrame:
    a = AsOf.of(as_of)
    year = F.year("dt")
    inr = is_inr(F.col("currency_code"))
    aggs = []
    for book, cond in (("INR", inr), ("other", ~inr)):
        aggs += [sum_if(cond & (year == a.today.year), F.col("usd")).alias(f"{book}_ytd"),
                 sum_if(cond & (year == a.today.year - 1), F.col("usd")).alias(f"{book}_prev")]
    one = fact_usd.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(b).alias("book"), F.col(f"{b}_ytd").cast("double").alias("ytd"),
                 F.col(f"{b}_prev").cast("double").alias("prev_year"),
                 pct_change(F.col(f"{b}_ytd"), F.col(f"{b}_prev")).alias("change_pct"))
        for b in ("INR", "other")])))


SUMMARY_KEYS = ("business_name", "company_name", "ad_account_name", "business_manager_name",
                "ad_account_id", "currency_code")
UNKNOWN = "Unknown"
SHARE_PERIODS = ("total", "year", "quarter", "month", "last_month", "yesterday")


def period_summary(fact: DataFrame, side: str = "INR", as_of=None) -> DataFrame:
    """Per account with its attributes ('Unknown' where one is missing): spend
    over nine periods and share of each period's portfolio total. Grand totals are a one-row aggregate of the groups,
    broadcast to every group."""
    a = AsOf.of(as_of)
    inr = is_inr(F.col("currency_code"))
    if side == "INR":
        rows = fact.filter(inr)
    elif side == "other":
        rows = fact.filter(~inr)
    else:
        raise ValueError(f"side must be 'INR' or 'other', got {side!r}")
    rows = rows.na.fill(UNKNOWN, list(SUMMARY_KEYS))
    dt, s = F.col("dt"), F.col("spend")
    dec = "decimal(28,2)"
    periods = {
        "total": F.lit(True),
        "year": dt >= F.lit(a.year_start),
        "quarter": dt >= F.lit(a.quarter_start),
        "month": dt >= F.lit(a.month_start),
        "last_month": dt.between(F.lit(a.last_month_start), F.lit(a.last_month_end)),
        "yesterday": dt == F.lit(a.yesterday),
        "d7": dt >= F.lit(a.days_ago(7)),
        "d14": dt >= F.lit(a.days_ago(14)),
        "d30": dt >= F.lit(a.days_ago(30)),
    }
    groups = sinks.stored(rows.groupBy(*SUMMARY_KEYS).agg(
        F.max("dt").alias("latest_dt"),
        *[sum_if(cond, s).cast(dec).alias(p) for p, cond in periods.items()]), "period_groups")
    # the portfolio totals are one row: attach it to every group with a
    # broadcast join on a constant key
    grand = groups.agg(*[F.sum(p).alias(f"grand_{p}") for p in SHARE_PERIODS]) \
        .withColumn("_one", F.lit(1))
    out = groups.withColumn("_one", F.lit(1)).join(F.broadcast(grand), "_one").drop("_one")
    shares = []
    for p in SHARE_PERIODS:
        g = F.col(f"grand_{p}").cast("double")
        share = (F.when(F.col("total") == 0, F.lit(0.0))
                 .when(g.isNull() | (g == 0), F.lit(None).cast("double"))
                 .otherwise(F.lit(100.0) * F.col(p).cast("double") / g))
        shares.append(share.alias(f"share_{p}"))
    return out.select(*SUMMARY_KEYS, "latest_dt", *periods.keys(), *shares)


BOOKS = ("INR", "other")


def book_matrix(fact_usd: DataFrame, grain: str = "Year", lo=None, hi=None,
                as_of=None) -> DataFrame:
    """Spend per account and time bucket within lo..hi, rupees in the INR book
    and dollars in the other, beside the account's current month."""
    a = AsOf.of(as_of)
    inr, dt = is_inr(F.col("currency_code")), F.col("dt")
    amount = F.when(inr, F.col("spend").cast("double")).otherwise(F.col("usd"))
    start = bucket_start(dt, grain)
    label = F.date_format("bucket_start", "MMM yy") if grain == "Month" \
        else bucket_label(F.col("bucket_start"), grain)
    asked, current = in_range(dt, lo, hi), F.trunc(dt, "month") == F.lit(a.month_start)
    keys = ["book", "euid", "ad_account_id", "ad_account_name", "currency_code", "bucket_start"]
    cells = (fact_usd.filter(asked | current)
             .withColumn("book", F.when(inr, BOOKS[0]).otherwise(BOOKS[1]))
             .withColumn("bucket_start", start).groupBy(*keys)
             .agg(F.max(asked).alias("asked"), F.sum(F.when(asked, amount)).alias("spend"),
                  F.sum(F.when(current, amount)).alias("in_month")))
    account = Window.partitionBy("ad_account_id")
    month = F.coalesce(F.sum("in_month").over(account), F.lit(0.0))
    return (cells.withColumn("current_month", month).filter("asked")
            .select(*keys, label.alias("bucket"), "spend", "current_month"))


def wide_book(matrix: DataFrame, book: str, grain: str) -> DataFrame:
    """One book of :func:`book_matrix` with a column for each bucket, newest
    first; in the dollar book the current month stands before them."""
    rows = matrix.filter(F.col("book") == book)
    lo, hi = rows.agg(F.min("bucket_start"), F.max("bucket_start")).first()
    keys = ["euid", "ad_account_id", "ad_account_name", "currency_code"]
    if book != BOOKS[0]:
        keys.append("current_month")
    if lo is None:
        return rows.select(*keys)
    return pivot_buckets(rows, keys, "spend", grain, lo, hi, total=None)


def owner_statement(fact_usd: DataFrame) -> DataFrame:
    """Per business owner, month and book: the amount (rupees for the INR
    book, US dollars for the other), spending accounts and spending days.

    Each account's days of a month are kept as the bits of one number; the
    accounts of an owner are then counted as rows and their days put together.
    """
    rows = book_amount(fact_usd.filter(F.col("euid").isNotNull()))
    amount = F.when(F.col("book") == "INR", F.col("spend").cast("double")) \
        .otherwise(F.col("usd"))
    keys = ["euid", "month", "book"]
    per_account = (rows.groupBy("euid", F.trunc("dt", "month").alias("month"), "book", "ad_account_id")
                   .agg(F.sum(amount).alias("amount"),
                        F.bit_or(F.expr("shiftleft(1, day(dt) - 1)")).alias("days")))
    return per_account.groupBy(*keys).agg(
        F.sum("amount").alias("amount"), F.count("ad_account_id").alias("accounts"),
        F.bit_count(F.bit_or("days")).cast("bigint").alias("days"))


def tail_mean(fact: DataFrame, days: int = 30) -> DataFrame:
    """Mean daily spend over each account's ``days`` most recent days."""
    recent = keep_first(fact, ["ad_account_id"], [F.col("dt").desc()], k=days)
    return recent.groupBy("ad_account_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg(F.col("spend").cast("double")).alias("tail_mean"))


def owner_activity(fact: DataFrame) -> DataFrame:
    """Per owner: first and last spending day, distinct days and accounts, spend.

    Days are first gathered per account as a bitmap (a bit for each day since
    1970, good for 89 years), so that no row is copied for a distinct count.
    """
    rows = fact.filter((F.col("spend") > 0) & F.col("euid").isNotNull())
    per_account = rows.groupBy("euid", "ad_account_id").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.sum("spend").alias("spend"),
        F.bitmap_construct_agg(F.bitmap_bit_position(F.unix_date("dt"))).alias("days"))
    return per_account.groupBy("euid").agg(
        F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"),
        F.bitmap_count(F.bitmap_or_agg("days")).alias("days"),
        F.count("ad_account_id").alias("accounts"), F.sum("spend").cast("decimal(28,2)").alias("spend"))


SKETCH_BITS = 14  # a sketch of 2**14 registers errs by about 0.7 %


def monthly_active_sketches(fact: DataFrame) -> DataFrame:
    """Per month a HyperLogLog sketch of its spending accounts and one of its
    owners. A sketch has at most a few KB however many it has seen, and sketches
    of several months can be merged without counting anyone twice."""
    spending = F.col("spend") > 0
    return fact.groupBy(F.trunc("dt", "month").alias("month")).agg(
        F.hll_sketch_agg(F.when(spending, F.col("ad_account_id")), SKETCH_BITS).alias("accounts"),
        F.hll_sketch_agg(F.when(spending, F.col("euid")), SKETCH_BITS).alias("owners"))


def monthly_active_estimate(sketches: DataFrame) -> DataFrame:
    """Estimated spending accounts and owners of each month."""
    return sketches.select("month", *[F.hll_sketch_estimate(c).alias(c) for c in ("accounts", "owners")])


def active_in_months(sketches: DataFrame, lo=None, hi=None) -> DataFrame:
    """Estimated accounts and owners that spent in any month from lo to hi."""
    return sketches.filter(in_range(F.col("month"), lo, hi)).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("accounts", "owners")])


def trailing_active_estimate(sketches: DataFrame, spans: Sequence[int] = (3, 12)) -> DataFrame:
    """For every month with spend and each span: estimated accounts and owners
    that spent in the ``months`` months up to it.

    A month's sketches are handed to the months that they count for, a fixed
    number of small rows."""
    handed = sketches.select(
        F.explode(F.array(*[F.lit(s) for s in spans])).alias("months"), "month", "accounts", "owners") \
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
    merged = (handed.groupBy("months", F.add_months("month", F.col("ahead")).alias("month"))
              .agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("accounts", "owners")]))
    return (merged.join(sketches.select("month"), "month", "left_semi")
            .select("month", "months", "accounts", "owners"))


def last_month_top10(fact: DataFrame, as_of=None) -> DataFrame:
    a = AsOf.of(as_of)
    rows = fact.filter(F.col("dt").between(F.lit(a.last_month_start), F.lit(a.last_month_end)))
    per = rows.groupBy("ad_account_id").agg(F.sum("spend").alias("spend"))
    return (top_n(per, 10, [F.col("spend").desc(), F.col("ad_account_id").asc()])
            .select("rank", "ad_account_id", "spend"))


# --- jobs over a table folder ------------------------------------------------------

def _fact(spark, data_dir, as_of):
    cat = Catalog(spark, data_dir)
    return cat, spend_fact_from(cat, as_of)


def _core(spark, data_dir, as_of) -> DataFrame:
    """Fact rows without attributes, for reports that use none."""
    return fact_core(Catalog(spark, data_dir).spend_daily, as_of)


def spend_bucket_labels(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fact spend per bucket at every grain, with label and start date."""
    return spend_by_bucket_all_grains(_core(spark, data_dir, as_of))


def euid_bucket_spend(spark: SparkSession, data_dir: str, grain: str = "Date",
                      as_of=None) -> DataFrame:
    """Spend and active accounts per owner and bucket."""
    return owner_bucket_spend(_fact(spark, data_dir, as_of)[1], grain)


def key_account_spend_matrix(spark: SparkSession, data_dir: str, grain: str = "Date",
                             euids: Iterable[int] | None = None, as_of=None) -> DataFrame:
    """Bucketed spend of key owners' accounts with status and totals
    (all owners when ``euids`` is not given)."""
    cat, fact = _fact(spark, data_dir, as_of)
    return key_account_matrix(fact, account_transitions(cat.account_status_log), grain, euids, as_of)


def key_account_spend_pivot(spark: SparkSession, data_dir: str, grain: str = "Month",
                            months: int | None = None, euids: Iterable[int] | None = None,
                            as_of=None) -> DataFrame:
    """Key accounts' spend as a matrix: buckets as columns, newest first, over
    the whole history or the last ``months`` (all owners when ``euids`` is not
    given)."""
    cat, fact = _fact(spark, data_dir, as_of)
    matrix = key_account_matrix(fact, account_transitions(cat.account_status_log), grain, euids, as_of)
    first = None if months else fact_core(cat.spend_daily, as_of).agg(F.min("dt")).first()[0]
    return key_account_pivot(matrix, grain, months, as_of, first)


def book_spend_matrix(spark: SparkSession, data_dir: str, grain: str = "Year", lo=None, hi=None,
                      as_of=None, out: str | None = None) -> DataFrame:
    """Spend of every account of both books per time bucket in lo..hi, also
    written as one wide table for each book under ``out`` (by default a new
    folder under the session's checkpoint folder)."""
    cat, fact = _fact(spark, data_dir, as_of)
    matrix = sinks.stored(book_matrix(usd_fact(fact, cat.fx_rates), grain, lo, hi, as_of),
                          "book_matrix")
    path = out or work_folder(spark, "book_spend_matrix")
    for book in BOOKS:
        sinks.write_table(wide_book(matrix, book, grain), f"{path}/{book}")
    return matrix


def time_frame_bounds(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every named time frame's first and last day and fact rows inside."""
    return frame_row_counts(_core(spark, data_dir, as_of), as_of)


def top_accounts_in_time_frame(spark: SparkSession, data_dir: str, frame: str = "last_30_days",
                               n: int = 10, lo=None, hi=None, as_of=None) -> DataFrame:
    """Top n accounts by dollar spend in a named time frame."""
    cat, fact = _fact(spark, data_dir, as_of)
    return top_accounts(usd_fact(fact, cat.fx_rates), account_transitions(cat.account_status_log), frame, n, as_of, lo, hi)


def inr_portfolio_overview(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Headline rupee figures of the INR accounts."""
    return inr_overview(_fact(spark, data_dir, as_of)[1], as_of)


def foreign_portfolio_overview(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Headline dollar figures of the non-INR accounts and last month's top 10."""
    cat, fact = _fact(spark, data_dir, as_of)
    return foreign_overview(usd_fact(fact, cat.fx_rates), as_of)


def portfolio_kpis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Key figures of the INR book (rupees) and the other book (dollars)."""
    cat, fact = _fact(spark, data_dir, as_of)
    return book_kpis(usd_fact(fact, cat.fx_rates), as_of)


def yesterday_top_accounts_by_region(spark: SparkSession, data_dir: str, as_of=None,
                                     phrases: Iterable[str] = DEFAULT_PHRASES) -> DataFrame:
    """Yesterday's ten biggest accounts per book with cleaned names."""
    cat, fact = _fact(spark, data_dir, as_of)
    return yesterday_top_by_book(usd_fact(fact, cat.fx_rates), as_of, phrases)


def top10_accounts_last_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The ten accounts with the most spend last calendar month."""
    return last_month_top10(_core(spark, data_dir, as_of), as_of)


def avg_spend_per_active_account(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly dollar spend per active account and its month-over-month change."""
    cat, fact = _fact(spark, data_dir, as_of)
    return monthly_average_per_account(usd_fact(fact, cat.fx_rates))


def ytd_change(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Dollar spend this year to date against the previous year, per book."""
    cat, fact = _fact(spark, data_dir, as_of)
    return ytd_by_book(usd_fact(fact, cat.fx_rates), as_of)


def period_spend_summary(spark: SparkSession, data_dir: str, side: str = "INR",
                         as_of=None) -> DataFrame:
    """Per account: spend over nine periods and shares of the book total."""
    return period_summary(_fact(spark, data_dir, as_of)[1], side, as_of)


def tail_mean_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per account, mean spend over its 30 most recent spending days."""
    return tail_mean(_core(spark, data_dir, as_of))


def first_last_active_day(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per owner: first and last spending day, days, accounts and spend."""
    return owner_activity(_fact(spark, data_dir, as_of)[1])


def _stored_sketches(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return sinks.stored(monthly_active_sketches(_fact(spark, data_dir, as_of)[1]), "active_sketches")


def approx_active_accounts_monthly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Approximate distinct spending accounts and owners per month."""
    return monthly_active_estimate(_stored_sketches(spark, data_dir, as_of))


def active_accounts_trailing(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Approximate accounts and owners active in the last 3 and 12 months, as of
    each month."""
    return trailing_active_estimate(_stored_sketches(spark, data_dir, as_of))


def owner_monthly_statement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly spend per business owner in each book, the basis of owner
    statements."""
    cat, fact = _fact(spark, data_dir, as_of)
    return owner_statement(usd_fact(fact, cat.fx_rates))
