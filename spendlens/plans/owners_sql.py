"""Cross-check SQL (DuckDB dialect) for the owner reports at the default as-of
date 2025-06-20, over views named like the input tables."""

from spendlens.plans.spend_sql import ACCOUNT_ATTRS, FX, SPEND_FACT, compose

OWNER_RETENTION_MONTHLY_SQL = compose(SPEND_FACT, ["""active AS (
  SELECT euid, CAST(date_trunc('month', dt) AS DATE) AS month, sum(usd) AS usd
  FROM fu WHERE euid IS NOT NULL GROUP BY 1, 2 HAVING max(spend) > 0
)""", "starts AS (SELECT euid, min(month) AS cohort FROM active GROUP BY 1)",
    "sizes AS (SELECT cohort, count(*) AS cohort_owners FROM starts GROUP BY 1)", """grid AS (
  SELECT cohort, cohort_owners, CAST(unnest(range(cohort, DATE '2025-06-20', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes
)"""], select="""
SELECT g.cohort, g.month, date_diff('month', g.cohort, g.month) AS month_no, cohort_owners,
       count(a.euid) AS active_owners, 100.0 * count(a.euid) / cohort_owners AS retention_pct,
       coalesce(sum(a.usd), 0) AS usd_spend
FROM grid g LEFT JOIN (SELECT * FROM active JOIN starts USING (euid)) a
  ON a.cohort = g.cohort AND a.month = g.month
GROUP BY g.cohort, g.month, cohort_owners""")

STATEMENT_CORRECTIONS_SQL = compose(ACCOUNT_ATTRS, FX, ["""days AS (
  SELECT ad_account_id, CAST(date_start AS DATE) AS dt, max(spend) AS spend,
         max(spend) FILTER (WHERE synced_at < date_trunc('month', date_start) + INTERVAL 1 MONTH
                                              + INTERVAL 4 DAY) AS seen
  FROM spend_daily
  WHERE spend IS NOT NULL AND date_start < DATE '2025-06-01' AND regexp_full_match(ad_account_id, 'act_[0-9]+')
  GROUP BY 1, 2
)""", """sums AS (
  SELECT euid, CAST(date_trunc('month', dt) AS DATE) AS month,
         CASE WHEN currency_code = 'INR' THEN 'INR' ELSE 'other' END AS book,
         CAST(round(sum(coalesce(seen, 0) * rate), 6) AS DECIMAL(28, 2)) AS billed,
         CAST(round(sum(spend * rate), 6) AS DECIMAL(28, 2)) AS amount,
         count(*) FILTER (WHERE seen IS DISTINCT FROM spend) AS late_days
  FROM (SELECT days.*, euid, currency_code,
               CASE WHEN currency_code = 'INR' THEN 1.0 ELSE coalesce(factor, 1.0) END::DOUBLE AS rate
        FROM days JOIN acct USING (ad_account_id) LEFT JOIN fx ON fx.currency = currency_code)
  WHERE euid IS NOT NULL GROUP BY 1, 2, 3
)"""], select="SELECT *, amount - billed AS correction FROM sums WHERE amount <> billed")
