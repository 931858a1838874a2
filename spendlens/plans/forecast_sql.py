"""Cross-check SQL (DuckDB dialect) for the spend forecast at the default as-of
date 2025-06-20, over views named like the input tables."""

from spendlens.plans.spend_sql import SPEND_FACT, compose

ACCOUNT_SPEND_FORECAST_SQL = compose(SPEND_FACT, [
    "starts AS (SELECT DATE '2025-06-20' - CAST(7 * k AS INTEGER) AS week_start FROM range(13) t(k))",
    "firsts AS (SELECT ad_account_id, min(dt) AS first_day FROM fu GROUP BY 1)", """weeks AS (
  SELECT week_start, k.ad_account_id, j, coalesce(sum(usd), 0) AS usd
  FROM starts JOIN firsts k ON first_day < week_start CROSS JOIN range(-1, 8) t(j)
  LEFT JOIN fu ON fu.ad_account_id = k.ad_account_id
    AND dt >= week_start - CAST(7 * (j + 1) AS INTEGER) AND dt < week_start - CAST(7 * j AS INTEGER)
  GROUP BY 1, 2, 3
)"""], select="""
SELECT week_start, ad_account_id,
       0.6 * avg(usd) FILTER (WHERE j >= 0) + 0.4 * median(usd) FILTER (WHERE j >= 0) AS forecast_usd,
       sum(usd) FILTER (WHERE j = 0) AS last_usd,
       CASE WHEN week_start < DATE '2025-06-20' THEN sum(usd) FILTER (WHERE j = -1) END AS actual_usd
FROM weeks GROUP BY 1, 2""")
