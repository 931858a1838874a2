"""Cross-check SQL (DuckDB dialect) for the account-dimension queries, over
views named like the input tables."""

from spendlens.plans.spend_sql import PROFILE_OWNER, compose

# Directory of both stores (legacy rows distinct, global rows as stored).
DIRECTORY = PROFILE_OWNER + ["""directory AS (
  SELECT DISTINCT a.app_business_id AS euid, a.ad_account_id, a.name AS ad_account_name,
         a.business_manager_name, a.business_manager_id, u.business_name, u.company_name,
         a.currency, a.created_at AS ad_account_created_at
  FROM ad_accounts a LEFT JOIN business_users u ON u.id = a.app_business_id
  WHERE a.source = 'legacy'
  UNION ALL
  SELECT po.owner AS euid, a.ad_account_id, a.name, a.business_manager_name,
         a.business_manager_id, po.name, po.brand_name, a.currency, a.created_at
  FROM ad_accounts a LEFT JOIN profile_owner po ON po.id = a.app_business_id
  WHERE a.source = 'global'
)"""]

ACCOUNT_DIRECTORY_SQL = compose(DIRECTORY, select="SELECT * FROM directory")

BUSINESS_OWNER_LOOKUP_SQL = compose(PROFILE_OWNER, select="""
SELECT id AS bid, 'owner' AS role, owner AS buid FROM profile_owner WHERE first_is_owner""")
