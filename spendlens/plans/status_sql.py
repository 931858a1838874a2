"""Cross-check SQL (DuckDB dialect) for the status queries at the default as-of
date 2025-06-20, over views named like the input tables."""

from spendlens.plans.accounts_sql import DIRECTORY
from spendlens.plans.spend_sql import ACCOUNT_ATTRS, SPEND_FACT, compose

# Names of disable reason codes 0..15 as a DuckDB list (1-based lookup).
_REASONS = ("['NONE', 'ADS_INTEGRITY_POLICY', 'ADS_IP_REVIEW', 'RISK_PAYMENT', "
            "'GRAY_ACCOUNT_SHUT_DOWN', 'ADS_AFC_REVIEW', 'BUSINESS_INTEGRITY_RAR', "
            "'PERMANENT_CLOSE', 'UNUSED_RESELLER_ACCOUNT', 'UNUSED_ACCOUNT', "
            "'UMBRELLA_AD_ACCOUNT', 'BUSINESS_MANAGER_INTEGRITY_POLICY', "
            "'MISREPRESENTED_AD_ACCOUNT', 'AOAB_DESHARE_LEGAL_ENTITY', "
            "'CTX_THREAD_REVIEW', 'COMPROMISED_AD_ACCOUNT']")


def _label(code: str) -> str:
    return f"CASE WHEN {code} BETWEEN 0 AND 15 THEN {_REASONS}[{code} + 1] END"


# t: one transition row per account (Disabled / Reactivated).
TRANSITIONS = ACCOUNT_ATTRS + ["""ev AS (
  SELECT *, row_number() OVER (PARTITION BY ad_account_id
                               ORDER BY created_at DESC, id DESC) AS rk
  FROM account_status_log
)""", """st AS (
  SELECT n.ad_account_id, n.created_at AS n_ts, n.account_status AS n_status,
         n.disable_reason AS n_reason, p.created_at AS p_ts, p.account_status AS p_status,
         p.id IS NOT NULL AS has_p
  FROM ev n LEFT JOIN ev p ON p.ad_account_id = n.ad_account_id AND p.rk = 2
  WHERE n.rk = 1
)""", """tr AS (
  SELECT ad_account_id,
         CASE WHEN n_status <> 1 THEN 'Disabled'
              WHEN has_p AND p_status <> 1 THEN 'Reactivated' END AS flag,
         n_ts, p_ts, n_reason
  FROM st
)""", f"""t AS (
  SELECT tr.ad_account_id, tr.flag,
         CASE WHEN flag = 'Disabled' THEN n_ts ELSE p_ts END + INTERVAL 330 MINUTE AS disable_date,
         CASE WHEN flag = 'Reactivated' THEN n_ts + INTERVAL 330 MINUTE END AS reactivation_date,
         {_label('n_reason')} AS disable_reason,
         acct.euid, acct.ad_account_name, acct.currency_code AS currency
  FROM tr LEFT JOIN acct ON acct.ad_account_id = tr.ad_account_id
  WHERE tr.flag IS NOT NULL
)"""]

ACCOUNT_STATUS_TRANSITIONS_SQL = compose(TRANSITIONS, select="SELECT * FROM t")

DISABLE_REASON_LABEL_SQL = f"""
SELECT id, disable_reason, {_label('disable_reason')} AS label FROM account_status_log
"""

LATEST_STATUS_PER_ACCOUNT_SQL = """
SELECT ad_account_id, id, account_status, disable_reason, created_at, event_count
FROM (SELECT *, row_number() OVER (PARTITION BY ad_account_id ORDER BY created_at DESC, id DESC) AS rk,
             count(*) OVER (PARTITION BY ad_account_id) AS event_count
      FROM account_status_log) WHERE rk = 1
"""

STATUS_EVENT_COUNTS_SQL = compose(TRANSITIONS, ["""flags(flag) AS (VALUES ('Disabled'), ('Reactivated'))"""], select="""
SELECT flags.flag,
       count(t.flag) FILTER (WHERE CAST(t.disable_date AS DATE) = DATE '2025-06-20') AS today,
       count(t.flag) FILTER (WHERE CAST(t.disable_date AS DATE) = DATE '2025-06-19') AS yesterday,
       count(t.flag) FILTER (WHERE date_trunc('month', t.disable_date) = DATE '2025-06-01') AS current_month,
       count(t.flag) FILTER (WHERE date_trunc('month', t.disable_date) = DATE '2025-05-01') AS last_month
FROM flags LEFT JOIN t ON t.flag = flags.flag
GROUP BY flags.flag""")

# ana: directory rows with their status (disabled_account_analysis without spend).
ANALYSIS = DIRECTORY + TRANSITIONS + ["""ana AS (
  SELECT d.euid, d.ad_account_id, d.ad_account_name, d.currency, d.business_name,
         d.company_name, d.business_manager_name, d.ad_account_created_at,
         coalesce(t.flag, 'Active') AS flag, t.disable_date, t.reactivation_date,
         t.disable_reason
  FROM directory d LEFT JOIN t ON t.ad_account_id = d.ad_account_id
)"""]

DISABLED_ACCOUNT_ANALYSIS_SQL = compose(SPEND_FACT, ANALYSIS, select="""
SELECT ana.*, coalesce(sp.spend, 0) AS spend
FROM ana LEFT JOIN (SELECT ad_account_id, sum(spend) AS spend FROM f GROUP BY 1) sp
  ON sp.ad_account_id = ana.ad_account_id""")

STATUS_FLAG_MATRIX_SQL = compose(ANALYSIS, select="""
SELECT euid,
       count(*) FILTER (WHERE flag = 'Active') AS active,
       count(*) FILTER (WHERE flag = 'Disabled') AS disabled,
       count(*) FILTER (WHERE flag = 'Reactivated') AS reactivated,
       count(*) AS total
FROM ana WHERE euid IS NOT NULL GROUP BY euid""")

CREATED_ACCOUNTS_MONTHLY_SQL = compose(ANALYSIS, select="""
SELECT CAST(date_trunc('month', ad_account_created_at) AS DATE) AS month,
       count(DISTINCT ad_account_id) FILTER (WHERE flag = 'Active') AS active,
       count(DISTINCT ad_account_id) FILTER (WHERE flag = 'Disabled') AS disabled,
       count(DISTINCT ad_account_id) FILTER (WHERE flag = 'Reactivated') AS reactivated,
       active + disabled + reactivated AS total
FROM ana WHERE ad_account_created_at IS NOT NULL GROUP BY 1""")

USER_ONBOARDING_FLAG_SQL = """
SELECT id, created_at,
       CASE WHEN CAST(created_at AS DATE) >= DATE '2025-05-21' THEN 'Onboarded <30d ago'
            ELSE 'Onboarded >30d ago' END AS user_flag
FROM business_users
"""

ACCOUNT_DOWNTIME_HISTORY_SQL = f"""
WITH e AS (
  SELECT *, lag(account_status) OVER (PARTITION BY ad_account_id ORDER BY created_at, id) AS before,
         min(CASE WHEN account_status = 1 THEN created_at END) OVER (
           PARTITION BY ad_account_id ORDER BY created_at, id
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS up
  FROM account_status_log
)
SELECT id AS event_id, ad_account_id, created_at + INTERVAL 330 MINUTE AS down_from,
       up + INTERVAL 330 MINUTE AS down_to,
       date_diff('microsecond', created_at, up) / 86400000000.0 AS down_days,
       {_label('disable_reason')} AS disable_reason
FROM e WHERE account_status <> 1 AND (before IS NULL OR before = 1)
"""
