"""Cross-check SQL (DuckDB dialect) for the spend-fact queries at the default
as-of date 2025-06-20, over views named like the input tables. The tests run
these against the same tables and compare them with the Spark plans.

Common table expressions are kept as lists of ``name AS (...)`` strings so
queries can share them; :func:`compose` joins them, each once.
"""


def compose(*parts: list[str], select: str) -> str:
    """A WITH-query from lists of CTEs (each kept once, first-seen order)."""
    ctes: list[str] = []
    for part in parts:
        for cte in part:
            if cte not in ctes:
                ctes.append(cte)
    return "WITH " + ",\n".join(ctes) + "\n" + select


# Owner user of each business profile: first array element with role 'owner'.
PROFILE_OWNER = ["""profile_owner AS (
  SELECT id, name, brand_name,
         CASE WHEN json_valid(business_user_ids) THEN
           CASE WHEN json_type(business_user_ids) = 'ARRAY'
                     AND json_extract_string(business_user_ids, '$[0].role') = 'owner'
                THEN TRY_CAST(json_extract_string(business_user_ids, '$[0].business_user_id') AS BIGINT)
           END
         END AS owner,
         CASE WHEN json_valid(business_user_ids) THEN
           json_type(business_user_ids) = 'ARRAY'
           AND json_extract_string(business_user_ids, '$[0].role') = 'owner'
         END AS first_is_owner
  FROM business_profiles
)"""]

# One attribute row per ad account (legacy value first, else global).
ACCOUNT_ATTRS = PROFILE_OWNER + ["""store_rank AS (
  SELECT *, row_number() OVER (
           PARTITION BY ad_account_id, source
           ORDER BY app_business_manager_id DESC NULLS LAST, name ASC NULLS LAST,
                    currency ASC NULLS LAST, business_manager_id ASC NULLS LAST,
                    business_manager_name ASC NULLS LAST, app_business_id ASC NULLS LAST,
                    created_at ASC NULLS LAST) AS rn
  FROM ad_accounts
)""", """l AS (SELECT * FROM store_rank WHERE rn = 1 AND source = 'legacy')""",
    """g AS (SELECT * FROM store_rank WHERE rn = 1 AND source = 'global')""",
    """acct AS (
  SELECT coalesce(l.ad_account_id, g.ad_account_id) AS ad_account_id,
         coalesce(po.owner, l.app_business_id) AS euid,
         coalesce(u.business_name, po.name) AS business_name,
         coalesce(u.company_name, po.brand_name) AS company_name,
         coalesce(l.name, g.name) AS ad_account_name,
         coalesce(l.business_manager_name, g.business_manager_name) AS business_manager_name,
         coalesce(l.business_manager_id, g.business_manager_id) AS business_manager_id,
         upper(trim(coalesce(l.currency, g.currency))) AS currency_code,
         g.app_business_id AS global_profile_id
  FROM l FULL OUTER JOIN g ON l.ad_account_id = g.ad_account_id
  LEFT JOIN profile_owner po ON po.id = g.app_business_id
  LEFT JOIN business_users u ON u.id = l.app_business_id
)"""]

# Dollar factor per currency.
FX = ["""fx AS (
  SELECT currency,
         CASE WHEN currency = 'USD' OR units_per_usd IS NULL OR units_per_usd = 0 THEN 1.0
              ELSE 1.0 / units_per_usd END AS factor
  FROM fx_rates
)"""]

# The spend fact f for as_of 2025-06-20, and fu: f with factor and usd.
SPEND_FACT = ACCOUNT_ATTRS + FX + ["""merged AS (
  SELECT ad_account_id, CAST(date_start AS DATE) AS dt, max(spend) AS spend
  FROM spend_daily
  WHERE spend IS NOT NULL AND CAST(date_start AS DATE) < DATE '2025-06-20'
    AND regexp_full_match(ad_account_id, 'act_[0-9]+')
  GROUP BY 1, 2
)""", """f AS (
  SELECT m.ad_account_id, m.dt, m.spend, a.euid, a.business_name, a.company_name,
         a.ad_account_name, a.business_manager_name, a.business_manager_id, a.currency_code
  FROM merged m LEFT JOIN acct a ON a.ad_account_id = m.ad_account_id
)""", """fu AS (
  SELECT f.*, coalesce(fx.factor, 1.0) AS factor,
         CAST(f.spend AS DOUBLE) * coalesce(fx.factor, 1.0) AS usd
  FROM f LEFT JOIN fx ON fx.currency = f.currency_code
)"""]

SPEND_FACT_BUILD_SQL = compose(SPEND_FACT, select="SELECT * FROM f")

DAILY_SPEND_MERGE_SQL = """
SELECT ad_account_id, CAST(date_start AS DATE) AS dt, max(spend) AS spend,
       CAST(count(DISTINCT source) AS INTEGER) AS n_sources
FROM spend_daily WHERE spend IS NOT NULL
GROUP BY 1, 2
"""

SPEND_FACT_DEDUPE_SQL = """
WITH merged AS (
  SELECT ad_account_id, CAST(date_start AS DATE) AS dt, max(spend) AS spend
  FROM spend_daily WHERE spend IS NOT NULL GROUP BY 1, 2
),
cand AS (
  SELECT m.*, a.source, a.name, a.currency, a.app_business_manager_id,
         row_number() OVER (PARTITION BY m.ad_account_id, m.dt
           ORDER BY m.spend DESC,
                    CASE a.source WHEN 'legacy' THEN 0 WHEN 'global' THEN 1 ELSE 2 END,
                    a.app_business_manager_id DESC NULLS LAST, a.name ASC NULLS LAST,
                    a.currency ASC NULLS LAST) AS rn
  FROM merged m LEFT JOIN ad_accounts a ON a.ad_account_id = m.ad_account_id
)
SELECT ad_account_id, dt, spend, name, currency, app_business_manager_id
FROM cand WHERE rn = 1
"""

FX_RECIPROCAL_SQL = compose(FX, select="SELECT currency, factor FROM fx")

USD_CONVERT_SQL = compose(SPEND_FACT, select="""
SELECT ad_account_id, dt, currency_code, spend, factor, usd FROM fu""")

DISTINCT_CURRENCIES_SQL = compose(SPEND_FACT, select="""
SELECT currency_code,
       EXISTS (SELECT 1 FROM fx_rates r WHERE r.currency = f.currency_code
               AND r.units_per_usd IS NOT NULL AND r.units_per_usd <> 0) AS has_rate,
       count(*) AS rows
FROM f WHERE currency_code IS NOT NULL AND currency_code <> 'USD'
GROUP BY currency_code""")

RAW_SPEND_DUMP_SQL = compose(SPEND_FACT, select="SELECT * FROM f")

SPEND_STREAM_MERGE_SQL = """
SELECT ad_account_id, CAST(date_start AS DATE) AS dt, max(spend) AS spend,
       count(*) AS rows_seen, max(synced_at) AS last_synced_at
FROM spend_daily GROUP BY 1, 2 HAVING max(spend) IS NOT NULL
"""
