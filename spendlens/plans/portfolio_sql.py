"""Cross-check SQL (DuckDB dialect) for the portfolio reports at the default
as-of date 2025-06-20 (yesterday 2025-06-19), over views named like the input
tables."""

from spendlens.plans.spend_sql import SPEND_FACT, compose
from spendlens.plans.status_sql import TRANSITIONS

GRAINS = ("Year", "Quarter", "Month", "Week", "Date")


def _start(grain: str, col: str = "dt") -> str:
    unit = {"Year": "year", "Quarter": "quarter", "Month": "month", "Week": "week"}
    if grain == "Date":
        return f"CAST({col} AS DATE)"
    return f"CAST(date_trunc('{unit[grain]}', {col}) AS DATE)"


def _label(grain: str, s: str) -> str:
    return {
        "Year": f"strftime({s}, '%Y')",
        "Quarter": f"CAST(year({s}) AS VARCHAR) || 'Q' || CAST(quarter({s}) AS VARCHAR)",
        "Month": f"strftime({s}, '%b-%y')",
        "Week": f"CAST(year({s}) AS VARCHAR) || ' - week ' || CAST(weekofyear({s}) AS VARCHAR)",
        "Date": f"strftime({s}, '%Y-%m-%d')",
    }[grain]


SPEND_BUCKET_LABELS_SQL = compose(SPEND_FACT, select="\nUNION ALL\n".join(
    f"""SELECT '{g}' AS grain, {_start(g)} AS bucket_start,
       {_label(g, _start(g))} AS bucket, sum(spend) AS spend
FROM f GROUP BY 2""" for g in GRAINS))

EUID_BUCKET_SPEND_SQL = compose(SPEND_FACT, select=f"""
SELECT euid, {_start('Date')} AS bucket_start, {_label('Date', _start('Date'))} AS bucket,
       sum(spend) AS spend, count(DISTINCT ad_account_id) AS accounts
FROM f WHERE euid IS NOT NULL GROUP BY 1, 2""")

KEY_ACCOUNT_SPEND_MATRIX_SQL = compose(SPEND_FACT, TRANSITIONS, [
    f"""kb AS (
  SELECT euid, ad_account_id, max(ad_account_name) AS ad_account_name,
         {_start('Date')} AS bucket_start, sum(spend) AS spend
  FROM f WHERE euid IS NOT NULL GROUP BY euid, ad_account_id, bucket_start
)""", """kp AS (
  SELECT euid, ad_account_id,
         coalesce(sum(spend) FILTER (WHERE dt = DATE '2025-06-19'), 0) AS spend_yesterday,
         coalesce(sum(spend) FILTER (WHERE date_trunc('month', dt) = DATE '2025-06-01'), 0)
           AS spend_current_month,
         sum(spend) AS spend_total
  FROM f WHERE euid IS NOT NULL GROUP BY 1, 2
)"""], select=f"""
SELECT kb.euid, kb.ad_account_id, kb.ad_account_name, coalesce(t.flag, 'Active') AS status,
       kb.bucket_start, {_label('Date', 'kb.bucket_start')} AS bucket, kb.spend,
       kp.spend_yesterday, kp.spend_current_month, kp.spend_total
FROM kb JOIN kp ON kp.euid = kb.euid AND kp.ad_account_id = kb.ad_account_id
LEFT JOIN t ON t.ad_account_id = kb.ad_account_id""")

TIME_FRAME_BOUNDS_SQL = compose(SPEND_FACT, ["""frames(frame, lo, hi) AS (
  VALUES ('last_7_days', DATE '2025-06-13', DATE '2025-06-19'),
         ('last_30_days', DATE '2025-05-21', DATE '2025-06-19'),
         ('last_60_days', DATE '2025-04-21', DATE '2025-06-19'),
         ('last_90_days', DATE '2025-03-22', DATE '2025-06-19'),
         ('last_month', DATE '2025-05-01', DATE '2025-05-31'),
         ('current_month', DATE '2025-06-01', DATE '2025-06-19')
)"""], select="""
SELECT fr.frame, fr.lo, fr.hi, (SELECT count(*) FROM f WHERE f.dt BETWEEN fr.lo AND fr.hi) AS rows
FROM frames fr
UNION ALL
SELECT 'overall', min(dt), max(dt), count(*) FROM f""")

TOP_ACCOUNTS_IN_TIME_FRAME_SQL = compose(SPEND_FACT, TRANSITIONS, ["""ta AS (
  SELECT ad_account_id, sum(usd) AS usd_spend,
         arg_max(ad_account_name, dt) AS ad_account_name, arg_max(euid, dt) AS euid,
         arg_max(business_name, dt) AS business_name, arg_max(currency_code, dt) AS currency_code
  FROM fu WHERE dt >= DATE '2025-05-21' GROUP BY 1
)"""], select="""
SELECT CAST(row_number() OVER (ORDER BY usd_spend DESC, ta.ad_account_id) AS INTEGER) AS rank,
       ta.ad_account_id, ta.ad_account_name, ta.euid, ta.business_name, ta.currency_code, usd_spend,
       coalesce(t.flag, 'Active') AS status
FROM ta LEFT JOIN t ON t.ad_account_id = ta.ad_account_id
ORDER BY usd_spend DESC, ta.ad_account_id LIMIT 10""")

INR_PORTFOLIO_OVERVIEW_SQL = compose(SPEND_FACT, ["""k AS (
  SELECT coalesce(sum(spend) FILTER (WHERE dt = DATE '2025-06-19'), 0) AS yesterday,
         coalesce(sum(spend) FILTER (WHERE dt = DATE '2025-06-18'), 0) AS day_before,
         coalesce(sum(spend) FILTER (WHERE date_trunc('month', dt) = DATE '2025-06-01'), 0) AS current_month,
         coalesce(sum(spend) FILTER (WHERE date_trunc('month', dt) = DATE '2025-05-01'), 0) AS last_month,
         coalesce(sum(spend), 0) AS total,
         count(DISTINCT ad_account_id) FILTER (WHERE date_trunc('month', dt) = DATE '2025-06-01') AS active_current_month,
         count(DISTINCT ad_account_id) FILTER (WHERE date_trunc('month', dt) = DATE '2025-05-01') AS active_last_month
  FROM f WHERE currency_code = 'INR'
)"""], select="""
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'yesterday' AS metric, CAST(yesterday AS DOUBLE) AS value FROM k
  UNION ALL SELECT 'day_before', day_before FROM k
  UNION ALL SELECT 'current_month', current_month FROM k
  UNION ALL SELECT 'last_month', last_month FROM k
  UNION ALL SELECT 'total', total FROM k
  UNION ALL SELECT 'active_current_month', active_current_month FROM k
  UNION ALL SELECT 'active_last_month', active_last_month FROM k
  UNION ALL SELECT 'change_day', CASE WHEN day_before = 0 THEN 0 ELSE
      round_even((CAST(yesterday AS DOUBLE) - day_before) / day_before * 100, 2) END FROM k
  UNION ALL SELECT 'change_month', CASE WHEN last_month = 0 THEN 0 ELSE
      round_even((CAST(current_month AS DOUBLE) - last_month) / last_month * 100, 2) END FROM k)""")

FOREIGN_PORTFOLIO_OVERVIEW_SQL = compose(SPEND_FACT, ["""fo AS (
  SELECT * FROM fu WHERE currency_code IS DISTINCT FROM 'INR'
)""", """k AS (
  SELECT coalesce(sum(usd) FILTER (WHERE dt = DATE '2025-06-19'), 0) AS yesterday,
         coalesce(sum(usd) FILTER (WHERE dt = DATE '2025-06-18'), 0) AS day_before,
         coalesce(sum(usd) FILTER (WHERE date_trunc('month', dt) = DATE '2025-06-01'), 0) AS current_month,
         coalesce(sum(usd) FILTER (WHERE date_trunc('month', dt) = DATE '2025-05-01'), 0) AS last_month,
         coalesce(sum(usd), 0) AS total,
         count(DISTINCT ad_account_id) FILTER (WHERE date_trunc('month', dt) = DATE '2025-06-01') AS active_current_month
  FROM fo
)""", """lm AS (
  SELECT ad_account_id, sum(usd) AS value FROM fo
  WHERE date_trunc('month', dt) = DATE '2025-05-01' GROUP BY 1
)"""], select="""
SELECT 'kpi' AS section, name, CAST(NULL AS INTEGER) AS rank, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'yesterday' AS name, CAST(yesterday AS DOUBLE) AS value FROM k
  UNION ALL SELECT 'day_before', day_before FROM k
  UNION ALL SELECT 'current_month', current_month FROM k
  UNION ALL SELECT 'last_month', last_month FROM k
  UNION ALL SELECT 'total', total FROM k
  UNION ALL SELECT 'active_current_month', active_current_month FROM k
  UNION ALL SELECT 'change_day', CASE WHEN day_before = 0 THEN 0 ELSE
      round_even((yesterday - day_before) / day_before * 100, 2) END FROM k
  UNION ALL SELECT 'change_month', CASE WHEN last_month = 0 THEN 0 ELSE
      round_even((current_month - last_month) / last_month * 100, 2) END FROM k)
UNION ALL
SELECT * FROM (
  SELECT 'top_last_month', ad_account_id,
         CAST(row_number() OVER (ORDER BY value DESC, ad_account_id) AS INTEGER), value
  FROM lm ORDER BY value DESC, ad_account_id LIMIT 10)""")

_BOOK_AMOUNT = ["""ba AS (
  SELECT fu.*, CASE WHEN currency_code = 'INR' THEN 'INR' ELSE 'other' END AS book,
         CASE WHEN currency_code = 'INR' THEN CAST(spend AS DOUBLE)
              ELSE CAST(trunc(usd) AS DOUBLE) END AS amount
  FROM fu
)"""]

PORTFOLIO_KPIS_SQL = compose(SPEND_FACT, _BOOK_AMOUNT, ["""books(book) AS (VALUES ('INR'), ('other'))""",
                                                        """bk AS (
  SELECT books.book,
         coalesce(sum(amount) FILTER (WHERE dt = DATE '2025-06-19'), 0) AS yesterday,
         coalesce(sum(amount) FILTER (WHERE dt = DATE '2025-06-18'), 0) AS day_before,
         coalesce(sum(amount) FILTER (WHERE dt BETWEEN DATE '2025-06-01' AND DATE '2025-06-19'), 0) AS mtd,
         coalesce(sum(amount) FILTER (WHERE date_trunc('month', dt) = DATE '2025-05-01'), 0) AS last_month
  FROM books LEFT JOIN ba ON ba.book = books.book GROUP BY books.book
)"""], select="""
SELECT book, yesterday, day_before, mtd, last_month, CAST(trunc(mtd / 19) AS BIGINT) AS daily_avg,
       CASE WHEN day_before = 0 THEN 0 ELSE round_even((yesterday - day_before) / day_before * 100, 2) END
         AS change_day,
       CASE WHEN last_month = 0 THEN 0 ELSE round_even((mtd - last_month) / last_month * 100, 2) END
         AS change_month
FROM bk""")

YESTERDAY_TOP_ACCOUNTS_BY_REGION_SQL = compose(SPEND_FACT, _BOOK_AMOUNT, ["""yb AS (
  SELECT *, row_number() OVER (PARTITION BY book ORDER BY amount DESC, ad_account_id) AS rk
  FROM ba WHERE dt = DATE '2025-06-19'
)"""], select="""
SELECT book, CAST(rk AS INTEGER) AS rank, euid, ad_account_id,
       replace(replace(ad_account_name, 'manager Ad Account', ''), 'manager ad account', '') AS clean_name,
       amount
FROM yb WHERE rk <= 10""")

TOP10_ACCOUNTS_LAST_MONTH_SQL = compose(SPEND_FACT, select="""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, ad_account_id) AS INTEGER) AS rank,
       ad_account_id, spend
FROM (SELECT ad_account_id, sum(spend) AS spend FROM f
      WHERE dt BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' GROUP BY 1)
ORDER BY spend DESC, ad_account_id LIMIT 10""")

AVG_SPEND_PER_ACTIVE_ACCOUNT_SQL = compose(SPEND_FACT, ["""mo AS (
  SELECT CAST(date_trunc('month', dt) AS DATE) AS month, sum(usd) AS spend,
         count(DISTINCT ad_account_id) AS active,
         sum(usd) / count(DISTINCT ad_account_id) AS avg_per_account
  FROM fu GROUP BY 1
)"""], select="""
SELECT m.month, m.spend, m.active, m.avg_per_account,
       CASE WHEN p.avg_per_account IS NULL OR p.avg_per_account = 0 THEN NULL
            ELSE (m.avg_per_account - p.avg_per_account) / p.avg_per_account * 100 END AS change_pct
FROM mo m LEFT JOIN mo p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)""")

YTD_CHANGE_SQL = compose(SPEND_FACT, ["""books(book) AS (VALUES ('INR'), ('other'))""", """yb AS (
  SELECT books.book,
         coalesce(sum(usd) FILTER (WHERE year(dt) = 2025), 0) AS ytd,
         coalesce(sum(usd) FILTER (WHERE year(dt) = 2024), 0) AS prev_year
  FROM books LEFT JOIN fu
    ON (CASE WHEN fu.currency_code = 'INR' THEN 'INR' ELSE 'other' END) = books.book
  GROUP BY books.book
)"""], select="""
SELECT book, CAST(ytd AS DOUBLE) AS ytd, CAST(prev_year AS DOUBLE) AS prev_year,
       CASE WHEN prev_year = 0 THEN NULL ELSE (ytd - prev_year) / prev_year * 100 END AS change_pct
FROM yb""")

_PERIODS = {
    "total": "TRUE", "year": "dt >= DATE '2025-01-01'", "quarter": "dt >= DATE '2025-04-01'",
    "month": "dt >= DATE '2025-06-01'",
    "last_month": "dt BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'",
    "yesterday": "dt = DATE '2025-06-19'", "d7": "dt >= DATE '2025-06-13'",
    "d14": "dt >= DATE '2025-06-06'", "d30": "dt >= DATE '2025-05-21'",
}
_SHARES = ("total", "year", "quarter", "month", "last_month", "yesterday")

PERIOD_SPEND_SUMMARY_SQL = compose(SPEND_FACT, ["""ps AS (
  SELECT coalesce(business_name, 'Unknown') AS business_name,
         coalesce(company_name, 'Unknown') AS company_name,
         coalesce(ad_account_name, 'Unknown') AS ad_account_name,
         coalesce(business_manager_name, 'Unknown') AS business_manager_name, ad_account_id,
         currency_code, max(dt) AS latest_dt,
""" + ",\n".join(f"         coalesce(sum(spend) FILTER (WHERE {c}), 0) AS {p}"
                 for p, c in _PERIODS.items()) + """
  FROM f WHERE currency_code = 'INR'
  GROUP BY 1, 2, 3, 4, 5, 6
)""", """gt AS (SELECT """ + ", ".join(f"sum({p}) AS g_{p}" for p in _SHARES) + """ FROM ps)"""],
    select="SELECT ps.*, " + ", ".join(
        f"CASE WHEN total = 0 THEN 0.0 WHEN g_{p} IS NULL OR g_{p} = 0 THEN NULL "
        f"ELSE 100.0 * CAST({p} AS DOUBLE) / CAST(g_{p} AS DOUBLE) END AS share_{p}"
        for p in _SHARES) + "\nFROM ps, gt")

TAIL_MEAN_SPEND_SQL = compose(SPEND_FACT, select="""
SELECT ad_account_id, CAST(count(*) AS INTEGER) AS days, avg(CAST(spend AS DOUBLE)) AS tail_mean
FROM (SELECT *, row_number() OVER (PARTITION BY ad_account_id ORDER BY dt DESC) AS rk FROM f)
WHERE rk <= 30 GROUP BY 1""")

FIRST_LAST_ACTIVE_DAY_SQL = compose(SPEND_FACT, select="""
SELECT euid, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS days,
       count(DISTINCT ad_account_id) AS accounts, sum(spend) AS spend
FROM f WHERE spend > 0 AND euid IS NOT NULL GROUP BY 1""")

# Exact counterpart of the approximate monthly active counts (for tolerance checks).
APPROX_ACTIVE_ACCOUNTS_EXACT_SQL = compose(SPEND_FACT, select="""
SELECT CAST(date_trunc('month', dt) AS DATE) AS month,
       count(DISTINCT ad_account_id) FILTER (WHERE spend > 0) AS accounts,
       count(DISTINCT euid) FILTER (WHERE spend > 0) AS owners
FROM f GROUP BY 1""")

# Month columns of the pivot at as_of 2025-06-20 over the whole history:
# Jun-25 back to Jan-24 (the first month with spend).
_PIVOT_MONTHS = ("2025-06-01", "2025-05-01", "2025-04-01", "2025-03-01", "2025-02-01",
                 "2025-01-01", "2024-12-01", "2024-11-01", "2024-10-01", "2024-09-01",
                 "2024-08-01", "2024-07-01", "2024-06-01", "2024-05-01", "2024-04-01",
                 "2024-03-01", "2024-02-01", "2024-01-01")
_PIVOT_LABELS = ("Jun-25", "May-25", "Apr-25", "Mar-25", "Feb-25", "Jan-25", "Dec-24", "Nov-24",
                 "Oct-24", "Sep-24", "Aug-24", "Jul-24", "Jun-24", "May-24", "Apr-24", "Mar-24",
                 "Feb-24", "Jan-24")

KEY_ACCOUNT_SPEND_PIVOT_SQL = compose(SPEND_FACT, TRANSITIONS, [
    """km AS (
  SELECT f.euid, f.ad_account_id, max(f.ad_account_name) AS ad_account_name,
         coalesce(sum(spend) FILTER (WHERE dt = DATE '2025-06-19'), 0) AS spend_yesterday,
         coalesce(sum(spend) FILTER (WHERE date_trunc('month', dt) = DATE '2025-06-01'), 0)
           AS spend_current_month,
         sum(spend) AS spend_total,
""" + ",\n".join(f"         sum(spend) FILTER (WHERE date_trunc('month', dt) = DATE '{m}') AS \"{lb}\""
                 for m, lb in zip(_PIVOT_MONTHS, _PIVOT_LABELS)) + """
  FROM f WHERE euid IS NOT NULL GROUP BY 1, 2
)"""], select="""
SELECT km.euid, km.ad_account_id, km.ad_account_name, coalesce(t.flag, 'Active') AS status,
       spend_yesterday, spend_current_month, spend_total, """ + ", ".join(
    f'"{lb}"' for lb in _PIVOT_LABELS) + ",\n       " + " + ".join(
    f'coalesce("{lb}", 0)' for lb in _PIVOT_LABELS) + """ AS range_total
FROM km LEFT JOIN t ON t.ad_account_id = km.ad_account_id
WHERE """ + " OR ".join(f'"{lb}" IS NOT NULL' for lb in _PIVOT_LABELS))

OWNER_MONTHLY_STATEMENT_SQL = compose(SPEND_FACT, select="""
SELECT euid, CAST(date_trunc('month', dt) AS DATE) AS month,
       CASE WHEN currency_code = 'INR' THEN 'INR' ELSE 'other' END AS book,
       sum(CASE WHEN currency_code = 'INR' THEN CAST(spend AS DOUBLE) ELSE usd END) AS amount,
       count(DISTINCT ad_account_id) AS accounts, count(DISTINCT dt) AS days
FROM fu WHERE euid IS NOT NULL GROUP BY 1, 2, 3""")

BOOK_SPEND_MATRIX_SQL = compose(SPEND_FACT, select="""
SELECT CASE WHEN currency_code = 'INR' THEN 'INR' ELSE 'other' END AS book, euid, ad_account_id,
       ad_account_name, currency_code, CAST(date_trunc('year', dt) AS DATE) AS bucket_start,
       strftime(date_trunc('year', dt), '%Y') AS bucket, sum(amount) AS spend,
       coalesce(sum(sum(amount) FILTER (WHERE dt >= DATE '2025-06-01'))
                OVER (PARTITION BY ad_account_id), 0) AS current_month
FROM (SELECT *, CASE WHEN currency_code = 'INR' THEN CAST(spend AS DOUBLE) ELSE usd END AS amount
      FROM fu)
GROUP BY 1, 2, 3, 4, 5, 6, 7""")
