"""Cross-check SQL (DuckDB dialect) for the ad-delivery queries with exact
answers, over views named like the input tables."""

AD_METRICS_INGEST_SQL = """
SELECT ad_id, adset_id, campaign_id, ad_account_id, account_name, upper(trim(currency)) AS currency,
       CAST(date_start AS DATE) AS dt, age, gender, spend, impressions
FROM (SELECT DISTINCT * FROM ad_metrics)
"""

AD_ACCOUNT_DAILY_FROM_METRICS_SQL = """
SELECT ad_account_id, upper(trim(currency)) AS currency, CAST(date_start AS DATE) AS dt,
       coalesce(sum(spend), 0) AS spend, coalesce(sum(impressions), 0) AS impressions,
       count(DISTINCT ad_id) AS ads
FROM (SELECT DISTINCT * FROM ad_metrics)
GROUP BY 1, 2, 3
"""

# Exact counterpart of the approximate monthly ads count (for tolerance checks).
DISTINCT_ADS_PER_ACCOUNT_EXACT_SQL = """
SELECT ad_account_id, CAST(date_trunc('month', date_start) AS DATE) AS month,
       count(DISTINCT ad_id) AS ads, sum(spend) AS spend
FROM (SELECT DISTINCT * FROM ad_metrics WHERE spend > 0)
GROUP BY 1, 2
"""
