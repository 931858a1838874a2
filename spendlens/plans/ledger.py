"""Payments: plan flags on wallet orders, monthly fees, per-account totals,
payment ledgers, subscription status counts and the amount-due export.

Membership tests against other tables (is the user known, is the account in
the legacy store, does the user hold an allowance-free plan) are semi or
left joins against the distinct keys, so an order is never repeated however
many matching rows the other table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans.accounts import GLOBAL, LEGACY
from spendlens.session import work_folder
from spendlens.sources import sinks
from spendlens.sources.catalog import Catalog

PAID = "1"
PM_MODEL = "PM Model"
NORMAL = "Normal"
# Wallet orders from this day on are flagged for the plan model.
PLAN_MODEL_START = "2025-01-01"
# Placeholder service period of ad-spend payments in the ledgers.
NO_PERIOD = "2001-01-01"
ACCOUNT_PREFIX = "act_"
INTERNAL_DOMAIN = "in-house.test"

LEDGER_COLUMNS = ("ref", "buid", "bid", "flag", "currency", "start_date", "end_date", "amount",
                  "gateway_charge", "processing_fee", "tax", "convenience_fee")
CONTACT_COLUMNS = ("name", "mobile", "email", "city", "state", "country", "gst_number")

_MONEY = "decimal(18,2)"


def full_account_id(digits: Column) -> Column:
    """Wallet orders keep the digits of an ad account id; add the prefix."""
    return F.concat(F.lit(ACCOUNT_PREFIX), digits)


def plan_model_users(subscriptions: DataFrame) -> DataFrame:
    """Users holding any plan without an ad-spend allowance (limit 0)."""
    return (subscriptions.filter(F.col("plan_adspend_limit") == 0)
            .select(F.col("business_user_id").alias("user_id")).distinct())


def flag_plan_model(wallet_orders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Wallet orders paid from 2025 on, flagged 'PM Model' or 'Normal'."""
    users = plan_model_users(subscriptions).withColumn("pm", F.lit(True))
    orders = wallet_orders.filter(F.col("payment_date") >= F.lit(PLAN_MODEL_START).cast("timestamp_ntz"))
    return (orders.join(users, "user_id", "left")
            .select("id", "user_id", "payment_date", "currency", "overage_fee",
                    F.when(F.col("pm"), F.lit(PM_MODEL)).otherwise(F.lit(NORMAL)).alias("flag")))


def monthly_overage(flagged: DataFrame) -> DataFrame:
    rows = flagged.filter(F.col("user_id").isNotNull() & F.col("currency").isNotNull())
    return (rows.groupBy("user_id", "flag", "currency",
                         F.trunc(F.to_date("payment_date"), "month").alias("month"))
            .agg(F.coalesce(F.sum(F.col("overage_fee").cast("double")), F.lit(0.0))
                 .alias("overage_fee")))


def monthly_gateway_fees(wallet_orders: DataFrame) -> DataFrame:
    """Gateway fees per user and month, each payment counted once."""
    payments = (wallet_orders
                .select("payment_transaction_id", "user_id", "currency",
                        "gateway_processing_fee", "payment_date")
                .filter(F.col("user_id").isNotNull()).distinct())
    return (payments.groupBy("user_id", F.trunc(F.to_date("payment_date"), "month").alias("month"))
            .agg(F.coalesce(F.sum("gateway_processing_fee"), F.lit(0))
                 .cast("decimal(28,2)").alias("fee"),
                 F.count_distinct("payment_transaction_id").alias("payments")))


def paid_per_account(wallet_orders: DataFrame) -> DataFrame:
    rows = wallet_orders.filter((F.col("status") == PAID) & F.col("ad_account_id").isNotNull())
    return (rows.groupBy(full_account_id(F.col("ad_account_id")).alias("ad_account_id"))
            .agg(F.sum("final_adspend_amount").alias("total_paid"),
                 F.count(F.lit(1)).alias("orders")))


def order_account_match(wallet_orders: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Each order's prefixed account id, whether it is known and how often."""
    counts = ad_accounts.groupBy(F.col("ad_account_id").alias("ad_account_id_full")) \
        .agg(F.count(F.lit(1)).alias("n"))
    orders = wallet_orders.select("id", full_account_id(F.col("ad_account_id"))
                                  .alias("ad_account_id_full"))
    return (orders.join(counts, "ad_account_id_full", "left")
            .select("id", "ad_account_id_full", F.col("n").isNotNull().alias("matched"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("account_rows")))


def subscriber_counts(subscriptions: DataFrame, business_users: DataFrame,
                      internal_domain: str = INTERNAL_DOMAIN) -> DataFrame:
    """Distinct subscribers per status, the platform's own staff excluded."""
    users = business_users.select(F.col("id").alias("business_user_id"), "email")
    rows = (subscriptions.join(users, "business_user_id", "inner")
            .filter(~F.col("email").contains(internal_domain)))
    status = F.when(F.col("canceled_at").isNotNull(), F.lit("Cancelled")).otherwise(F.lit("Active"))
    return (rows.groupBy(status.alias("status"))
            .agg(F.count_distinct("business_user_id").alias("users")))


def subscription_branch(subscriptions: DataFrame, stripe_only: bool) -> DataFrame:
    rows = subscriptions.filter(F.col("payment_ref").isNotNull())
    if stripe_only:
        rows = rows.filter(F.col("source") == "STRIPE")
    zero = F.lit(0).cast(_MONEY)
    return rows.select(
        F.col("payment_ref").alias("ref"), F.col("business_user_id").cast("string").alias("buid"),
        F.col("business_id").cast("string").alias("bid"), F.lit("Subscription").alias("flag"),
        F.lit("usd").alias("currency"), F.to_date("start_date").alias("start_date"),
        F.to_date("end_date").alias("end_date"), F.col("amount").cast(_MONEY).alias("amount"),
        zero.alias("gateway_charge"), zero.alias("processing_fee"), zero.alias("tax"),
        zero.alias("convenience_fee"))


def adspend_branch(wallet_orders: DataFrame, business_users: DataFrame,
                   ad_accounts: DataFrame) -> DataFrame:
    """Paid top-ups of known users for legacy-store accounts, each order once."""
    users = business_users.select(F.col("id").alias("user_id"))
    legacy = (ad_accounts.filter(F.col("source") == LEGACY)
              .select(F.col("ad_account_id").alias("account_full")).distinct())
    orders = (wallet_orders.filter(F.col("status") == PAID)
              .join(users, "user_id", "left_semi")
              .join(legacy, full_account_id(F.col("ad_account_id")) == F.col("account_full"),
                    "left_semi"))
    placeholder = F.to_date(F.lit(NO_PERIOD))
    return orders.select(
        F.col("payment_id").alias("ref"), F.col("user_id").cast("string").alias("buid"),
        F.col("business_id").cast("string").alias("bid"), F.lit("Adspends").alias("flag"),
        "currency", placeholder.alias("start_date"), placeholder.alias("end_date"),
        F.col("final_adspend_amount").cast(_MONEY).alias("amount"),
        F.col("gateway_processing_fee").cast(_MONEY).alias("gateway_charge"),
        F.col("overage_fee").cast(_MONEY).alias("processing_fee"),
        F.col("tax").cast(_MONEY).alias("tax"), F.lit(0).cast(_MONEY).alias("convenience_fee"))


def build_ledger(subscriptions: DataFrame, wallet_orders: DataFrame, business_users: DataFrame,
                 ad_accounts: DataFrame, stripe_only: bool, with_contacts: bool) -> DataFrame:
    """Subscriptions and ad-spend payments in one shape."""
    ledger = subscription_branch(subscriptions, stripe_only).unionByName(
        adspend_branch(wallet_orders, business_users, ad_accounts))
    if not with_contacts:
        return ledger
    contacts = business_users.select(F.col("id").cast("string").alias("contact_id"),
                                     *CONTACT_COLUMNS)
    return (ledger.join(contacts, F.col("buid") == F.col("contact_id"), "left")
            .select(*LEDGER_COLUMNS, *CONTACT_COLUMNS))


def write_ledger(ledger: DataFrame, table_path: str, csv_path: str | None = None) -> DataFrame:
    """Store the ledger as a Parquet table and optionally export header CSV."""
    sinks.write_table(ledger, table_path)
    stored = ledger.sparkSession.read.parquet(table_path)
    if csv_path:
        sinks.write_csv(stored, csv_path)
    return stored


def amounts_due(ad_accounts: DataFrame) -> DataFrame:
    """Global-store accounts owing money, largest amount first."""
    return (ad_accounts.filter((F.col("source") == GLOBAL) & (F.col("amount_due") > 0))
            .select("name", "ad_account_id", "currency", "amount_due")
            .orderBy(F.col("amount_due").desc(), F.col("ad_account_id").asc()))


def export_amounts_due(ad_accounts: DataFrame, csv_path: str) -> str:
    """One header CSV file of :func:`amounts_due`, in its order."""
    return sinks.write_csv(amounts_due(ad_accounts), csv_path, single_file=True)


# --- jobs over a table folder ------------------------------------------------

def pm_model_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet orders from 2025 on flagged by their user's plan model."""
    cat = Catalog(spark, data_dir)
    return flag_plan_model(cat.wallet_orders, cat.subscriptions)


def overage_fee_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly overage fees per user, plan flag and currency."""
    cat = Catalog(spark, data_dir)
    return monthly_overage(flag_plan_model(cat.wallet_orders, cat.subscriptions))


def payment_fee_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gateway fees per user, each payment counted once."""
    return monthly_gateway_fees(Catalog(spark, data_dir).wallet_orders)


def payments_total_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paid ad-spend per ad account."""
    return paid_per_account(Catalog(spark, data_dir).wallet_orders)


def wallet_order_account_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet orders matched to known ad accounts."""
    cat = Catalog(spark, data_dir)
    return order_account_match(cat.wallet_orders, cat.ad_accounts)


def subscription_status_counts(spark: SparkSession, data_dir: str,
                               internal_domain: str = INTERNAL_DOMAIN) -> DataFrame:
    """Distinct active and cancelled subscribers, staff excluded."""
    cat = Catalog(spark, data_dir)
    return subscriber_counts(cat.subscriptions, cat.business_users, internal_domain)


def payment_ledger_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor-paid subscriptions and paid ad-spend top-ups in one ledger."""
    cat = Catalog(spark, data_dir)
    return build_ledger(cat.subscriptions, cat.wallet_orders, cat.business_users,
                        cat.ad_accounts, stripe_only=True, with_contacts=False)


def payment_ledger_all(spark: SparkSession, data_dir: str, table_path: str | None = None,
                       csv_path: str | None = None) -> DataFrame:
    """All subscription and ad-spend payments with payer contacts, stored as a
    Parquet table and exported as header CSV (by default in a new folder
    under the session's checkpoint folder); returns the stored table."""
    cat = Catalog(spark, data_dir)
    ledger = build_ledger(cat.subscriptions, cat.wallet_orders, cat.business_users,
                          cat.ad_accounts, stripe_only=False, with_contacts=True)
    if table_path is None:
        base = work_folder(spark, "payment_ledger")
        table_path, csv_path = f"{base}/table", csv_path or f"{base}/csv"
    return write_ledger(ledger, table_path, csv_path)


def amount_due_export(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Global-store accounts with an amount due, largest first, written as one
    header CSV file (by default in a new folder under the session's checkpoint
    folder) and returned."""
    cat = Catalog(spark, data_dir)
    export_amounts_due(cat.ad_accounts, csv_path or work_folder(spark, "amount_due_export"))
    return amounts_due(cat.ad_accounts)
