"""Cross-check SQL (DuckDB dialect) for the payment queries, over views named
like the input tables."""

from spendlens.plans.spend_sql import compose

PM = ["""pm AS (
  SELECT w.id, w.user_id, w.payment_date, w.currency, w.overage_fee,
         CASE WHEN w.user_id IN (SELECT business_user_id FROM subscriptions
                                 WHERE plan_adspend_limit = 0) THEN 'PM Model'
              ELSE 'Normal' END AS flag
  FROM wallet_orders w WHERE w.payment_date >= TIMESTAMP '2025-01-01 00:00:00'
)"""]

PM_MODEL_FLAG_SQL = compose(PM, select="SELECT * FROM pm")

OVERAGE_FEE_MONTHLY_SQL = compose(PM, select="""
SELECT user_id, flag, currency, CAST(date_trunc('month', payment_date) AS DATE) AS month,
       coalesce(sum(CAST(overage_fee AS DOUBLE)), 0) AS overage_fee
FROM pm WHERE user_id IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2, 3, 4""")

PAYMENT_FEE_MONTHLY_SQL = """
SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
       coalesce(sum(gateway_processing_fee), 0) AS fee,
       count(DISTINCT payment_transaction_id) AS payments
FROM (SELECT DISTINCT payment_transaction_id, user_id, currency, gateway_processing_fee, payment_date
      FROM wallet_orders WHERE user_id IS NOT NULL)
GROUP BY 1, 2
"""

PAYMENTS_TOTAL_BY_ACCOUNT_SQL = """
SELECT 'act_' || ad_account_id AS ad_account_id, sum(final_adspend_amount) AS total_paid,
       count(*) AS orders
FROM wallet_orders WHERE status = '1' AND ad_account_id IS NOT NULL GROUP BY 1
"""

WALLET_ORDER_ACCOUNT_MATCH_SQL = """
SELECT w.id, 'act_' || w.ad_account_id AS ad_account_id_full, a.n IS NOT NULL AS matched,
       coalesce(a.n, 0) AS account_rows
FROM wallet_orders w
LEFT JOIN (SELECT ad_account_id, count(*) AS n FROM ad_accounts GROUP BY 1) a
  ON a.ad_account_id = 'act_' || w.ad_account_id
"""

SUBSCRIPTION_STATUS_COUNTS_SQL = """
SELECT CASE WHEN s.canceled_at IS NOT NULL THEN 'Cancelled' ELSE 'Active' END AS status,
       count(DISTINCT s.business_user_id) AS users
FROM subscriptions s JOIN business_users u ON u.id = s.business_user_id
WHERE NOT contains(u.email, 'in-house.test')
GROUP BY 1
"""

_SUBS = """
SELECT payment_ref AS ref, CAST(business_user_id AS VARCHAR) AS buid,
       CAST(business_id AS VARCHAR) AS bid, 'Subscription' AS flag, 'usd' AS currency,
       CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
       amount, 0::DECIMAL(18,2) AS gateway_charge, 0::DECIMAL(18,2) AS processing_fee,
       0::DECIMAL(18,2) AS tax, 0::DECIMAL(18,2) AS convenience_fee
FROM subscriptions WHERE payment_ref IS NOT NULL"""

_ADS = """
SELECT payment_id, CAST(user_id AS VARCHAR), CAST(business_id AS VARCHAR), 'Adspends', currency,
       DATE '2001-01-01', DATE '2001-01-01', final_adspend_amount, gateway_processing_fee,
       overage_fee, tax, 0::DECIMAL(18,2)
FROM wallet_orders
WHERE status = '1' AND user_id IN (SELECT id FROM business_users)
  AND 'act_' || ad_account_id IN (SELECT ad_account_id FROM ad_accounts WHERE source = 'legacy')"""

PAYMENT_LEDGER_US_SQL = _SUBS + " AND source = 'STRIPE'\nUNION ALL" + _ADS

PAYMENT_LEDGER_ALL_SQL = """
SELECT l.*, u.name, u.mobile, u.email, u.city, u.state, u.country, u.gst_number
FROM (""" + _SUBS + "\nUNION ALL" + _ADS + """) l
LEFT JOIN business_users u ON CAST(u.id AS VARCHAR) = l.buid
"""

AMOUNT_DUE_EXPORT_SQL = """
SELECT name, ad_account_id, currency, amount_due FROM ad_accounts
WHERE source = 'global' AND amount_due > 0
ORDER BY amount_due DESC, ad_account_id ASC
"""
