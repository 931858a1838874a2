"""Cross-check SQL (DuckDB dialect) for the platform-campaign reports at the
default as-of date 2025-06-20, over views named like the input tables."""

from spendlens.plans.spend_sql import FX, PROFILE_OWNER, compose

# rep: the campaign report; ru: its rows with a normalised currency and usd.
REPORT = PROFILE_OWNER + FX + ["""camp AS (
  SELECT o.object_id AS campaign_id, o.name AS campaign_name, po.owner AS buid, u.email,
         CASE WHEN CAST(u.created_at AS DATE) >= DATE '2025-05-21' THEN 'Onboarded <30d ago'
              ELSE 'Onboarded >30d ago' END AS user_flag
  FROM ad_objects o
  JOIN profile_owner po ON po.id = o.business_id AND po.owner IS NOT NULL
  JOIN business_users u ON u.id = po.owner
  WHERE o.level = 'campaign' AND o.app_campaign_id IS NOT NULL AND o.imported_at IS NULL
)""", """rep AS (
  SELECT m.ad_account_id, m.currency, CAST(m.date_start AS DATE) AS dt, m.account_name,
         m.campaign_id, c.campaign_name, c.user_flag, c.buid, c.email,
         sum(coalesce(m.spend, 0)) AS spend
  FROM (SELECT DISTINCT * FROM ad_metrics
        WHERE CAST(date_start AS DATE) >= DATE '2024-01-01'
          AND CAST(date_start AS DATE) < DATE '2025-06-20') m
  JOIN camp c ON c.campaign_id = m.campaign_id
  GROUP BY ALL
)""", """ru AS (
  SELECT rep.*, upper(trim(rep.currency)) AS ck,
         CAST(rep.spend AS DOUBLE) * coalesce(fx.factor, 1.0) AS usd
  FROM rep LEFT JOIN fx ON fx.currency = upper(trim(rep.currency))
)"""]

CAMPAIGN_SPEND_REPORT_SQL = compose(REPORT, select="SELECT * FROM rep")

CAMPAIGN_SPEND_KPIS_SQL = compose(REPORT, ["""books(book) AS (VALUES ('all'), ('INR'), ('other'))""",
                                           """kk AS (
  SELECT books.book,
         coalesce(sum(usd) FILTER (WHERE year(dt) = 2025), 0) AS year_spend,
         coalesce(sum(usd) FILTER (WHERE dt = DATE '2025-06-19'), 0) AS yesterday,
         coalesce(sum(usd) FILTER (WHERE dt = DATE '2025-06-18'), 0) AS day_before,
         coalesce(sum(usd) FILTER (WHERE date_trunc('month', dt) = DATE '2025-06-01'), 0) AS current_month,
         coalesce(sum(usd) FILTER (WHERE date_trunc('month', dt) = DATE '2025-05-01'), 0) AS last_month,
         count(DISTINCT ad_account_id) AS active_accounts,
         count(DISTINCT ad_account_id) FILTER (WHERE date_trunc('month', dt) = DATE '2025-06-01') AS am
  FROM books LEFT JOIN ru ON books.book = 'all' OR (books.book = 'INR' AND ru.ck = 'INR')
                          OR (books.book = 'other' AND ru.ck IS DISTINCT FROM 'INR')
  GROUP BY books.book
)"""], select="""
SELECT book, year_spend, yesterday, day_before, current_month, last_month,
       CASE WHEN day_before = 0 THEN 0 ELSE (yesterday - day_before) / day_before * 100 END AS change_day,
       CASE WHEN last_month = 0 THEN NULL ELSE (current_month - last_month) / last_month * 100 END
         AS change_month,
       active_accounts, CASE WHEN am > 0 THEN current_month / am END AS avg_per_account
FROM kk""")

CAMPAIGN_SPEND_BY_BUCKET_SQL = compose(REPORT, select="""
SELECT ad_account_id, CAST(date_trunc('month', dt) AS DATE) AS bucket_start,
       strftime(date_trunc('month', dt), '%b-%y') AS bucket, sum(usd) AS usd_spend
FROM ru GROUP BY 1, 2, 3""")
