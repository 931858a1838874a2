"""Cross-check SQL (DuckDB dialect) for the delivery cost reports, over views
named like the input tables."""

from spendlens.plans.review_sql import LATEST
from spendlens.plans.spend_sql import compose

DELIVERY = ["""m AS (
  SELECT d.* EXCLUDE (spend), coalesce(d.spend, 0) AS spend, CAST(d.date_start AS DATE) AS dt,
         coalesce(d.spend, 0) / coalesce(nullif(r.units_per_usd, 0), 1.0) AS usd
  FROM (SELECT DISTINCT * FROM ad_metrics) d LEFT JOIN fx_rates r ON r.currency = upper(trim(d.currency))
)"""]

AUDIENCE_PERFORMANCE_SQL = compose(DELIVERY, ["""g AS (
  SELECT ad_account_id, age, gender, sum(usd) AS usd_spend, coalesce(sum(impressions), 0) AS impressions,
         count(DISTINCT ad_id) AS ads
  FROM m GROUP BY 1, 2, 3
)"""], select="""
SELECT g.*, CASE WHEN impressions <> 0 THEN 1000 * usd_spend / impressions END AS usd_per_1000,
       CASE WHEN t.usd <> 0 THEN 100 * usd_spend / t.usd END AS share_pct
FROM g JOIN (SELECT ad_account_id, sum(usd) AS usd FROM m GROUP BY 1) t USING (ad_account_id)""")

DISAPPROVED_AD_SPEND_SQL = compose(LATEST, DELIVERY, select="""
SELECT lr.ad_id, lr.ad_account_id, error_type, status_change_date, coalesce(sum(usd), 0) AS usd_spend,
       coalesce(sum(usd) FILTER (WHERE dt > status_change_date), 0) AS usd_after,
       max(dt) FILTER (WHERE spend > 0) AS last_day
FROM lr LEFT JOIN m ON m.ad_id = lr.ad_id
WHERE ad_status = 'DISAPPROVED' GROUP BY 1, 2, 3, 4""")
