"""Cross-check SQL (DuckDB dialect) for the review queries at the default as-of
date 2025-06-20, over views named like the input tables."""

from spendlens.plans.spend_sql import ACCOUNT_ATTRS, compose

_PARTS = """split_part(replace(replace(g, '{', ''), '}', ''), '=', 1) AS error_type,
       ltrim(split_part(replace(replace(g, '{', ''), '}', ''), '=', 2)) AS error_description"""

REVIEW_ERROR_PARTS_SQL = f"""
SELECT ad_id, edited_at, {_PARTS}
FROM (SELECT *, CASE WHEN json_valid(ad_review_feedback)
                     THEN json_extract_string(ad_review_feedback, '$.global') END AS g
      FROM ad_reviews)
"""

# lr: latest snapshot per ad with status and parsed feedback.
LATEST = [f"""lr AS (
  SELECT ad_id, ad_account_id,
         CASE WHEN effective_status = 'DISAPPROVED' THEN 'DISAPPROVED' ELSE 'APPROVED' END AS ad_status,
         effective_status, CAST(created_date AS DATE) AS created_at,
         CAST(edited_at AS DATE) AS status_change_date, {_PARTS}
  FROM (SELECT *, CASE WHEN json_valid(ad_review_feedback)
                       THEN json_extract_string(ad_review_feedback, '$.global') END AS g,
               row_number() OVER (PARTITION BY ad_id ORDER BY CAST(edited_at AS DATE) DESC NULLS FIRST,
                  edited_at DESC NULLS FIRST, created_date DESC NULLS LAST,
                  effective_status ASC NULLS LAST, ad_review_feedback ASC NULLS LAST,
                  ad_account_id ASC NULLS LAST) AS rk
        FROM ad_reviews)
  WHERE rk = 1
)""", """settled AS (
  SELECT * FROM lr
  WHERE NOT coalesce(status_change_date = DATE '2025-06-20', FALSE)
    AND NOT coalesce(created_at = DATE '2025-06-20', FALSE)
)"""]

REVIEW_LATEST_SQL = compose(LATEST, select="SELECT * FROM lr")

YESTERDAY_REJECTED_ACCOUNTS_SQL = compose(LATEST, select="""
SELECT * FROM settled WHERE ad_account_id IN (
  SELECT ad_account_id FROM settled
  WHERE ad_status = 'DISAPPROVED' AND status_change_date = DATE '2025-06-19')""")

AD_REJECTION_STATS_SQL = compose(LATEST, ACCOUNT_ATTRS, ["""rr AS (
  SELECT * FROM settled
  WHERE ad_account_id IN (SELECT ad_account_id FROM ad_accounts WHERE source = 'global')
)""", """per AS (
  SELECT ad_account_id,
         count(*) FILTER (WHERE created_at >= DATE '2025-06-13') AS p7,
         count(*) FILTER (WHERE created_at >= DATE '2025-06-13' AND ad_status = 'DISAPPROVED') AS r7,
         count(*) FILTER (WHERE created_at >= DATE '2025-05-21') AS p30,
         count(*) FILTER (WHERE created_at >= DATE '2025-05-21' AND ad_status = 'DISAPPROVED') AS r30,
         count(*) AS p_all,
         count(*) FILTER (WHERE ad_status = 'DISAPPROVED') AS r_all
  FROM rr
  WHERE ad_account_id IN (SELECT ad_account_id FROM rr WHERE ad_status = 'DISAPPROVED'
                          AND status_change_date = DATE '2025-06-19')
  GROUP BY 1
)""", """both_rows AS (
  SELECT po.owner AS buid, per.* FROM per
  LEFT JOIN acct ON acct.ad_account_id = per.ad_account_id
  LEFT JOIN profile_owner po ON po.id = acct.global_profile_id
  UNION ALL
  SELECT NULL, 'Total', coalesce(sum(p7), 0), coalesce(sum(r7), 0), coalesce(sum(p30), 0),
         coalesce(sum(r30), 0), coalesce(sum(p_all), 0), coalesce(sum(r_all), 0) FROM per
)"""], select="""
SELECT buid, ad_account_id,
       p7, r7, CASE WHEN p7 > 0 THEN round_even(100.0::DOUBLE * r7 / p7, 0) ELSE 0.0 END AS pct7,
       p30, r30, CASE WHEN p30 > 0 THEN round_even(100.0::DOUBLE * r30 / p30, 0) ELSE 0.0 END AS pct30,
       p_all, r_all,
       CASE WHEN p_all > 0 THEN round_even(100.0::DOUBLE * r_all / p_all, 0) ELSE 0.0 END AS pct_all
FROM both_rows""")

REJECTION_REASONS_MONTHLY_SQL = compose(LATEST, select="""
SELECT CAST(date_trunc('month', status_change_date) AS DATE) AS month, error_type,
       count(*) AS ads, count(DISTINCT ad_account_id) AS accounts
FROM lr WHERE ad_status = 'DISAPPROVED' GROUP BY 1, 2""")
