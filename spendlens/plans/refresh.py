"""Daily refresh: rebuild the shared inputs for an as-of date once, store
them, and write every report table for that date from the stored copies.

The spend fact and the status transitions feed most reports. They are
built once, written (the fact partitioned by month, only the rebuilt months
replaced) and read back, which cuts the lineage: each report then starts
from the stored tables instead of recomputing the fact, and a lost executor
late in the run costs one report, not the whole chain.

Reports are written under ``<out>/<report>/``; the run returns one row per
report with its path and row count (read from the written files). A rerun
for the same day overwrites the same folders with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf
from spendlens.plans import (campaign, creative, delivery as delivery_costs, forecast, funds, ledger, metrics,
                             outages, owners, portfolio, review, status)
from spendlens.plans.accounts import account_attributes, build_account_directory
from spendlens.plans.spend import currencies_needing_rate, read_rejected, store_spend_fact, usd_fact
from spendlens.session import WorkRun, work_folder
from spendlens.sources import sinks
from spendlens.sources.catalog import Catalog


def report_builders(cat: Catalog, fact: DataFrame, transitions: DataFrame,
                    as_of, delivery: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every daily report as a function of the stored fact, transitions and
    distinct delivery rows. Latest reviews and campaign spend, which several
    reports read, are stored first."""
    fx = cat.fx_rates
    fu = usd_fact(fact, fx)
    directory = build_account_directory(cat.ad_accounts, cat.business_profiles,
                                        cat.business_users)
    attrs = account_attributes(cat.ad_accounts, cat.business_profiles, cat.business_users)
    analysis = status.account_status_directory(directory, transitions)
    latest = sinks.stored(review.latest_reviews(cat.ad_reviews), "latest_reviews")
    profile_owners = review.global_owner(cat.ad_accounts, cat.business_profiles, cat.business_users)
    campaigns = campaign.platform_campaigns(cat.ad_objects, cat.business_profiles,
                                            cat.business_users, as_of)
    report = sinks.stored(campaign.campaign_spend_rows(
        delivery, campaigns, as_of, campaign.platform_campaign_ids(cat.ad_objects),
        rows_distinct=True), "campaign_spend")
    by_month = portfolio.key_account_matrix(fact, transitions, "Month", None, as_of)
    return {
        "usd_convert": lambda: fu.select("ad_account_id", "dt", "currency_code", "spend",
                                         "factor", "usd"),
        "distinct_currencies": lambda: currencies_needing_rate(fact, fx),
        "status_event_counts": lambda: status.transition_counts(transitions, as_of),
        "disabled_account_analysis": lambda: status.with_range_spend(analysis, fact),
        "status_flag_matrix": lambda: status.flag_counts(
            analysis.filter(F.col("euid").isNotNull()), ["euid"]),
        "spend_bucket_labels": lambda: portfolio.spend_by_bucket_all_grains(fact),
        "euid_bucket_spend": lambda: portfolio.owner_bucket_spend(fact, "Date"),
        "key_account_spend_matrix": lambda: portfolio.key_account_matrix(fact, transitions, "Date", None,
                                                                         as_of),
        "time_frame_bounds": lambda: portfolio.frame_row_counts(fact, as_of),
        "top_accounts_in_time_frame": lambda: portfolio.top_accounts(
            fu, transitions, "last_30_days", 10, as_of),
        "inr_portfolio_overview": lambda: portfolio.inr_overview(fact, as_of),
        "foreign_portfolio_overview": lambda: portfolio.foreign_overview(fu, as_of),
        "portfolio_kpis": lambda: portfolio.book_kpis(fu, as_of),
        "yesterday_top_accounts_by_region": lambda: portfolio.yesterday_top_by_book(fu, as_of),
        "top10_accounts_last_month": lambda: portfolio.last_month_top10(fact, as_of),
        "avg_spend_per_active_account": lambda: portfolio.monthly_average_per_account(fu),
        "ytd_change": lambda: portfolio.ytd_by_book(fu, as_of),
        "period_spend_summary_inr": lambda: portfolio.period_summary(fact, "INR", as_of),
        "period_spend_summary_other": lambda: portfolio.period_summary(fact, "other", as_of),
        "tail_mean_spend": lambda: portfolio.tail_mean(fact),
        "first_last_active_day": lambda: portfolio.owner_activity(fact),
        "active_sketches_monthly": lambda: portfolio.monthly_active_sketches(fact),
        "approx_active_accounts_monthly": lambda: portfolio.monthly_active_estimate(
            portfolio.monthly_active_sketches(fact)),
        "owner_monthly_statement": lambda: portfolio.owner_statement(fu),
        "rejection_reasons_monthly": lambda: review.rejection_reasons_by_month(latest),
        "yesterday_rejected_accounts": lambda: review.accounts_rejected_yesterday(latest, as_of),
        "ad_rejection_stats": lambda: review.rejection_stats(latest, cat.ad_accounts, profile_owners,
                                                            as_of),
        "domains_per_account": lambda: creative.account_domains(cat.ad_creatives),
        "objectives_per_account": lambda: creative.account_objectives(cat.ad_objects),
        "targeting_per_account": lambda: creative.account_targeting(cat.ad_objects),
        "campaign_spend_report": lambda: report,
        "campaign_spend_kpis": lambda: campaign.campaign_kpis(
            campaign.report_usd(report, fx), as_of),
        "overage_fee_monthly": lambda: ledger.monthly_overage(
            ledger.flag_plan_model(cat.wallet_orders, cat.subscriptions)),
        "payment_fee_monthly": lambda: ledger.monthly_gateway_fees(cat.wallet_orders),
        "payments_total_by_account": lambda: ledger.paid_per_account(cat.wallet_orders),
        "subscription_utilisation": lambda: funds.allowance_use(cat.subscriptions, cat.wallet_orders, fx,
                                                                as_of),
        "account_funds_position": lambda: funds.funds_position(
            cat.wallet_orders, fact.select("ad_account_id", "dt", "spend"),
            attrs, fx, as_of),
        "platform_spend_share": lambda: funds.platform_share(delivery, cat.ad_objects, fact, as_of,
                                                             rows_distinct=True),
        "payment_ledger_all": lambda: ledger.build_ledger(
            cat.subscriptions, cat.wallet_orders, cat.business_users, cat.ad_accounts,
            stripe_only=False, with_contacts=True),
        "account_directory": lambda: directory,
        "created_accounts_monthly": lambda: status.created_accounts_monthly(cat.spark, cat.root),
        "latest_status_per_account": lambda: status.latest_status_per_account(cat.spark, cat.root),
        "review_latest": lambda: latest,
        "key_account_spend_pivot": lambda: portfolio.key_account_pivot(
            by_month, as_of=as_of, first_day=fact.agg(F.min("dt")).first()[0]),
        "book_spend_matrix": lambda: portfolio.book_matrix(fu, as_of=as_of),
        "account_downtime_history": lambda: status.downtimes(cat.account_status_log),
        "campaign_spend_by_bucket": lambda: campaign.campaign_buckets(
            campaign.report_usd(report, fx)),
        "wallet_order_account_match": lambda: ledger.wallet_order_account_match(cat.spark, cat.root),
        "subscription_status_counts": lambda: ledger.subscription_status_counts(cat.spark, cat.root),
        "payment_ledger_us": lambda: ledger.payment_ledger_us(cat.spark, cat.root),
        "ad_account_daily_from_metrics": lambda: metrics.account_daily(delivery,
                                                                       rows_distinct=True),
        "audience_performance": lambda: delivery_costs.audience_costs(delivery, fx, rows_distinct=True),
        "disapproved_ad_spend": lambda: delivery_costs.disapproved_spend(latest, delivery, fx,
                                                                         rows_distinct=True),
        "owner_retention_monthly": lambda: owners.retention(fu, as_of),
        "statement_corrections": lambda: owners.late_corrections(cat.spend_daily, attrs, fx, as_of),
        "downtime_spend_loss": lambda: outages.downtime_losses(
            cat.account_status_log, fact.select("ad_account_id", "dt", "spend"), attrs, fx, as_of),
        "account_spend_forecast": lambda: forecast.weekly_forecast(fact, attrs, fx, as_of),
    }


def store_delivery(ad_metrics: DataFrame, path: str) -> DataFrame:
    """Store the distinct delivery rows and read them back. All rows of an ad are
    in one file, so that sums per ad shrink them before they are shuffled."""
    sinks.write_table(metrics.distinct_delivery(ad_metrics, "ad_id"), path)
    return ad_metrics.sparkSession.read.parquet(path)


def refresh(spark: SparkSession, data_dir: str, out: str, as_of=None,
            parallel_reports: int | None = None, fact_root: str | None = None,
            changed_since=None,
            delivery_table: str | None = None) -> DataFrame:
    """Rebuild the fact and transitions for ``as_of`` and write all reports
    under ``out``; returns (report, path, rows).

    The fact is stored under ``fact_root`` (default ``<out>/spend_fact``).
    Point it at a table kept across days and pass the day of the last run as
    ``changed_since`` to rebuild only the months that got rows since then.

    ``delivery_table`` names a clean delivery table kept up to date by
    per-export loads (:func:`spendlens.plans.metrics.ingest_delivery`); the delivery reports then read it instead of removing copies
    from the whole delivery history again.

    Reports are independent once the fact and transitions are stored, so up
    to ``parallel_reports`` of them (default: 8, or fewer cores) are submitted
    as concurrent Spark jobs; small reports then share the cluster instead of
    queueing behind each other. What they keep for themselves is removed once all
    are written.
    """
    a = AsOf.of(as_of)
    cat = Catalog(spark, data_dir)
    fact_root = fact_root or f"{out}/spend_fact"
    fact = store_spend_fact(spark, data_dir, fact_root, a.today, since=changed_since)
    attrs = account_attributes(cat.ad_accounts, cat.business_profiles, cat.business_users)
    sinks.write_table(status.build_transitions(cat.account_status_log, attrs),
                      f"{out}/account_status_transitions")
    transitions = spark.read.parquet(f"{out}/account_status_transitions")
    written = [("spend_fact", f"{fact_root}/fact"),
               ("rejected_spend_rows", f"{fact_root}/rejected"),
               ("account_status_transitions", f"{out}/account_status_transitions")]
    # ad delivery is the largest input: copies are removed once, stored, and
    # the delivery reports read the stored rows
    if delivery_table:
        delivery = metrics.stored_delivery(spark, delivery_table)
    else:
        delivery = store_delivery(cat.ad_metrics, f"{out}/delivery_distinct")
    workers = parallel_reports or max(1, min(8, spark.sparkContext.defaultParallelism))
    with WorkRun(spark) as work, ThreadPoolExecutor(max_workers=workers) as pool:
        builders = report_builders(cat, fact, transitions, a.today, delivery)

        def write(name: str) -> tuple[str, str]:
            sinks.write_table(builders[name](), f"{out}/{name}")
            return name, f"{out}/{name}"

        written += [job.result() for job in
                    [pool.submit(copy_context().run, write, name) for name in builders]]
    work.release()
    ledger.export_amounts_due(cat.ad_accounts, f"{out}/amount_due_export")
    written.append(("amount_due_export", f"{out}/amount_due_export"))
    summaries = []
    for name, path in written:
        if name == "amount_due_export":
            reader = spark.read.option("header", True).csv(path)
        else:
            reader = read_rejected(spark, path) if name == "rejected_spend_rows" else spark.read.parquet(path)
        summaries.append(reader.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def daily_report_refresh(spark: SparkSession, data_dir: str, as_of=None,
                         out: str | None = None) -> DataFrame:
    """Daily entry point: all report tables for ``as_of`` (default output: a
    new folder under the session's checkpoint folder)."""
    return refresh(spark, data_dir, out or work_folder(spark, "daily_reports"), as_of)
