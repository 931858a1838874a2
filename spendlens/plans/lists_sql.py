"""Cross-check SQL (DuckDB dialect) for the key-customer list queries at the
default as-of date 2025-06-20, over views named like the input tables."""

from spendlens.plans.spend_sql import SPEND_FACT, compose

KEY_CUSTOMER_MONTHLY_SPEND_SQL = compose(SPEND_FACT, ["""a AS (
  SELECT DISTINCT list_a AS id FROM customer_lists
)""", """b AS (
  SELECT list_b AS id, arg_min(media_buyer, row_id) AS buyer FROM customer_lists
  WHERE list_b IS NOT NULL AND media_buyer IS NOT NULL GROUP BY 1
)""", """c AS (
  SELECT DISTINCT list_c AS id FROM customer_lists
)"""], select="""
SELECT CASE WHEN a.id IS NOT NULL THEN 'list_a'
            WHEN b.id IS NOT NULL AND dt > DATE '2024-09-30' THEN 'list_b'
            WHEN c.id IS NOT NULL THEN 'list_c' ELSE 'Others' END AS customer_list,
       coalesce(b.buyer, 'Null') AS media_buyer, CAST(date_trunc('month', dt) AS DATE) AS month,
       sum(usd) AS usd_spend, count(DISTINCT ad_account_id) AS accounts
FROM fu LEFT JOIN a ON a.id = ad_account_id LEFT JOIN b ON b.id = ad_account_id
LEFT JOIN c ON c.id = ad_account_id
GROUP BY 1, 2, 3""")
