"""Declared schemas of every input table and of the stored spend fact.

Inputs are always read with these schemas so a changed or drifting export
fails loudly at the scan instead of silently changing column types deep in
a report. Timestamps are stored without a zone (UTC as written), so they are
declared as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SPEND_DAILY = _struct(
    ("ad_account_id", _S), ("source", _S), ("date_start", _TS),
    ("spend", MONEY), ("synced_at", _TS),
)

AD_ACCOUNTS = _struct(
    ("ad_account_id", _S), ("source", _S), ("name", _S), ("currency", _S),
    ("app_business_manager_id", _L), ("business_manager_id", _S),
    ("business_manager_name", _S), ("app_business_id", _L),
    ("created_at", _TS), ("amount_due", MONEY),
)

BUSINESS_PROFILES = _struct(
    ("id", _L), ("name", _S), ("brand_name", _S), ("business_user_ids", _S),
    ("created_at", _TS),
)

BUSINESS_USERS = _struct(
    ("id", _L), ("name", _S), ("business_name", _S), ("company_name", _S),
    ("email", _S), ("mobile", _S), ("city", _S), ("state", _S),
    ("country", _S), ("gst_number", _S), ("created_at", _TS),
)

ACCOUNT_STATUS_LOG = _struct(
    ("id", _L), ("ad_account_id", _S), ("account_status", _I),
    ("disable_reason", _I), ("created_at", _TS),
)

AD_REVIEWS = _struct(
    ("ad_id", _S), ("ad_account_id", _S), ("effective_status", _S),
    ("edited_at", _TS), ("created_date", _TS), ("ad_review_feedback", _S),
)

AD_CREATIVES = _struct(
    ("adcreative_id", _S), ("ad_account_id", _S), ("object_story_spec", _S),
    ("asset_feed_spec", _S),
)

AD_OBJECTS = _struct(
    ("object_id", _S), ("level", _S), ("parent_id", _S), ("ad_account_id", _S),
    ("name", _S), ("objective", _S), ("destination_type", _S),
    ("app_campaign_id", _L), ("business_id", _L), ("imported_at", _TS),
    ("created_at", _TS),
)

WALLET_ORDERS = _struct(
    ("id", _L), ("payment_transaction_id", _L), ("payment_id", _S),
    ("business_id", _L), ("user_id", _L), ("ad_account_id", _S),
    ("currency", _S), ("total_amount", MONEY), ("tax", MONEY),
    ("overage_fee", MONEY), ("final_adspend_amount", MONEY),
    ("gateway_processing_fee", MONEY), ("status", _S), ("api_status", _S),
    ("created_at", _TS), ("payment_date", _TS),
)

SUBSCRIPTIONS = _struct(
    ("id", _L), ("business_id", _L), ("business_user_id", _L), ("plan_id", _L),
    ("plan_adspend_limit", MONEY), ("amount", MONEY), ("source", _S),
    ("payment_ref", _S), ("start_date", _TS), ("end_date", _TS),
    ("canceled_at", _TS), ("created_at", _TS),
)

FX_RATES = _struct(("currency", _S), ("units_per_usd", _D))

AD_METRICS = _struct(
    ("ad_id", _S), ("adset_id", _S), ("campaign_id", _S), ("ad_account_id", _S),
    ("account_name", _S), ("currency", _S), ("date_start", _TS), ("age", _S),
    ("gender", _S), ("spend", MONEY), ("impressions", _L),
)

# Exported payment-processor charges (amounts in minor units, times as epoch
# seconds) and their balance transactions (fees).
CHARGES = _struct(
    ("id", _S), ("payment_intent", _S), ("status", _S), ("currency", _S),
    ("description", _S), ("email", _S), ("balance_transaction", _S),
    ("amount", _L), ("created", _L),
)
BALANCE_TRANSACTIONS = _struct(("id", _S), ("fee", _L), ("currency", _S))

# The supplied list of ad accounts, in the order of the sheet.
ACCOUNT_LIST = _struct(("row_id", _L), ("ad_account_id", _S))

# The hand-kept key-customer lists, one per column; a media buyer belongs to the
# list B id beside it.
CUSTOMER_LISTS = _struct(("row_id", _L), ("list_a", _S), ("list_b", _S), ("media_buyer", _S),
                         ("list_c", _S))

# The stored spend fact: one row per ad account and day.
SPEND_FACT = _struct(
    ("ad_account_id", _S), ("dt", T.DateType()), ("spend", MONEY), ("euid", _L),
    ("business_name", _S), ("company_name", _S), ("ad_account_name", _S),
    ("business_manager_name", _S), ("business_manager_id", _S), ("currency_code", _S),
)

TABLES: dict[str, T.StructType] = {
    "spend_daily": SPEND_DAILY,
    "ad_accounts": AD_ACCOUNTS,
    "business_profiles": BUSINESS_PROFILES,
    "business_users": BUSINESS_USERS,
    "account_status_log": ACCOUNT_STATUS_LOG,
    "ad_reviews": AD_REVIEWS,
    "ad_creatives": AD_CREATIVES,
    "ad_objects": AD_OBJECTS,
    "wallet_orders": WALLET_ORDERS,
    "subscriptions": SUBSCRIPTIONS,
    "fx_rates": FX_RATES,
    "ad_metrics": AD_METRICS,
    "charges": CHARGES,
    "balance_transactions": BALANCE_TRANSACTIONS,
    "account_list": ACCOUNT_LIST,
    "customer_lists": CUSTOMER_LISTS,
}
