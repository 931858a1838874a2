"""Cross-check SQL (DuckDB dialect) for the cost of outages at the default
as-of date 2025-06-20, over views named like the input tables."""

from spendlens.plans.spend_sql import SPEND_FACT, compose
from spendlens.plans.status_sql import ACCOUNT_DOWNTIME_HISTORY_SQL

DOWNTIME_SPEND_LOSS_SQL = compose(SPEND_FACT, [f"history AS ({ACCOUNT_DOWNTIME_HISTORY_SQL})", """outs AS (
  SELECT event_id, ad_account_id, disable_reason, CAST(down_from AS DATE) AS s,
         least(coalesce(CAST(down_to AS DATE), DATE '2025-06-20'), DATE '2025-06-20') AS e
  FROM history WHERE CAST(down_from AS DATE) < DATE '2025-06-20'
)""", """sums AS (
  SELECT event_id, o.ad_account_id, disable_reason, CAST(e - s AS INTEGER) AS days_out,
         coalesce(sum(usd) FILTER (WHERE dt < s AND dt >= s - 30), 0) / 30 AS usual_usd,
         coalesce(sum(usd) FILTER (WHERE dt >= s AND dt < e), 0) AS spent_usd
  FROM outs o LEFT JOIN fu ON fu.ad_account_id = o.ad_account_id GROUP BY ALL
)"""], select="SELECT *, usual_usd * days_out - spent_usd AS lost_usd FROM sums")
