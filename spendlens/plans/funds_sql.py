"""Cross-check SQL (DuckDB dialect) for the funds reports at the default as-of
date 2025-06-20, over views named like the input tables."""

from spendlens.plans.spend_sql import SPEND_FACT, compose

TOP_UPS = ["""top_ups AS (
  SELECT o.user_id, o.ad_account_id, CAST(o.payment_date AS DATE) AS day,
         o.final_adspend_amount / coalesce(nullif(r.units_per_usd, 0), 1.0) AS usd
  FROM wallet_orders o LEFT JOIN fx_rates r ON r.currency = upper(trim(o.currency))
  WHERE o.status = '1'
)"""]

SUBSCRIPTION_UTILISATION_SQL = compose(TOP_UPS, ["""plans AS (
  SELECT business_user_id, id AS subscription_id, plan_id, plan_adspend_limit AS plan_limit,
         CAST(start_date AS DATE) AS s, CAST(CAST(end_date AS DATE) - CAST(start_date AS DATE) AS INTEGER)
           AS total_days, CAST(DATE '2025-06-20' - CAST(start_date AS DATE) AS INTEGER) AS days_done
  FROM subscriptions
  WHERE plan_adspend_limit > 0 AND CAST(start_date AS DATE) <= DATE '2025-06-20'
    AND CAST(end_date AS DATE) >= DATE '2025-06-20'
  QUALIFY row_number() OVER (PARTITION BY business_user_id ORDER BY start_date DESC, id DESC) = 1
)""", """used AS (
  SELECT plans.* EXCLUDE (s),
         coalesce((SELECT sum(usd) FROM top_ups t WHERE t.user_id = plans.business_user_id
                   AND t.day BETWEEN plans.s AND DATE '2025-06-20'), 0) AS topped_up,
         CASE WHEN total_days = 0 THEN 0 ELSE CAST(plan_limit AS DOUBLE) * days_done / total_days END
           AS expected
  FROM plans
)"""], select="""
SELECT *, CASE WHEN expected = 0 THEN 0 ELSE 100 * topped_up / expected END AS to_date_pct,
       100 * topped_up / CAST(plan_limit AS DOUBLE) AS overall_pct
FROM used""")

ACCOUNT_FUNDS_POSITION_SQL = compose(SPEND_FACT, TOP_UPS, ["""paid AS (
  SELECT 'act_' || ad_account_id AS id, sum(usd) AS usd FROM top_ups
  WHERE ad_account_id IS NOT NULL AND day < DATE '2025-06-20' GROUP BY 1
)""", "spent AS (SELECT ad_account_id AS id, sum(usd) AS usd FROM fu GROUP BY 1)"], select="""
SELECT coalesce(paid.id, spent.id) AS ad_account_id, coalesce(paid.usd, 0) AS paid_usd,
       coalesce(spent.usd, 0) AS spent_usd, coalesce(paid.usd, 0) - coalesce(spent.usd, 0) AS balance_usd
FROM paid FULL OUTER JOIN spent ON paid.id = spent.id""")

PLATFORM_SPEND_SHARE_SQL = compose(SPEND_FACT, ["""p AS (
  SELECT ad_account_id, CAST(date_trunc('month', date_start) AS DATE) AS month, sum(coalesce(spend, 0)) AS spend
  FROM (SELECT DISTINCT * FROM ad_metrics) m
  WHERE CAST(date_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-06-19'
    AND campaign_id IN (SELECT object_id FROM ad_objects WHERE level = 'campaign'
                        AND app_campaign_id IS NOT NULL AND imported_at IS NULL)
  GROUP BY 1, 2
)""", """a AS (
  SELECT ad_account_id, CAST(date_trunc('month', dt) AS DATE) AS month, sum(spend) AS spend FROM f GROUP BY 1, 2
)"""], select="""
SELECT coalesce(p.ad_account_id, a.ad_account_id) AS ad_account_id, coalesce(p.month, a.month) AS month,
       coalesce(p.spend, 0) AS platform_spend, coalesce(a.spend, 0) AS total_spend,
       CASE WHEN a.spend <> 0 THEN 100.0 * CAST(coalesce(p.spend, 0) AS DOUBLE) / CAST(a.spend AS DOUBLE) END
         AS share_pct
FROM p FULL OUTER JOIN a ON p.ad_account_id = a.ad_account_id AND p.month = a.month""")
