import pytest

from spendlens.plans import lists, lists_sql, portfolio, portfolio_sql
from tests.compare import assert_same, duck

CASES = [
    (portfolio.spend_bucket_labels, portfolio_sql.SPEND_BUCKET_LABELS_SQL),
    (portfolio.euid_bucket_spend, portfolio_sql.EUID_BUCKET_SPEND_SQL),
    (portfolio.key_account_spend_matrix, portfolio_sql.KEY_ACCOUNT_SPEND_MATRIX_SQL),
    (portfolio.time_frame_bounds, portfolio_sql.TIME_FRAME_BOUNDS_SQL),
    (portfolio.top_accounts_in_time_frame, portfolio_sql.TOP_ACCOUNTS_IN_TIME_FRAME_SQL),
    (portfolio.inr_portfolio_overview, portfolio_sql.INR_PORTFOLIO_OVERVIEW_SQL),
    (portfolio.foreign_portfolio_overview, portfolio_sql.FOREIGN_PORTFOLIO_OVERVIEW_SQL),
    (portfolio.portfolio_kpis, portfolio_sql.PORTFOLIO_KPIS_SQL),
    (portfolio.yesterday_top_accounts_by_region, portfolio_sql.YESTERDAY_TOP_ACCOUNTS_BY_REGION_SQL),
    (portfolio.top10_accounts_last_month, portfolio_sql.TOP10_ACCOUNTS_LAST_MONTH_SQL),
    (portfolio.avg_spend_per_active_account, portfolio_sql.AVG_SPEND_PER_ACTIVE_ACCOUNT_SQL),
    (portfolio.ytd_change, portfolio_sql.YTD_CHANGE_SQL),
    (portfolio.period_spend_summary, portfolio_sql.PERIOD_SPEND_SUMMARY_SQL),
    (portfolio.tail_mean_spend, portfolio_sql.TAIL_MEAN_SPEND_SQL),
    (portfolio.first_last_active_day, portfolio_sql.FIRST_LAST_ACTIVE_DAY_SQL),
    (portfolio.key_account_spend_pivot, portfolio_sql.KEY_ACCOUNT_SPEND_PIVOT_SQL),
    (portfolio.book_spend_matrix, portfolio_sql.BOOK_SPEND_MATRIX_SQL),
    (lists.key_customer_monthly_spend, lists_sql.KEY_CUSTOMER_MONTHLY_SPEND_SQL),
    (portfolio.owner_monthly_statement, portfolio_sql.OWNER_MONTHLY_STATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    n = assert_same(job(spark, path), sql, duck(path))
    assert n > 0


def test_pivot_cells_sum_to_long_form(spark, sf_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from spendlens.plans.spend import spend_fact_from
    from spendlens.sources.catalog import Catalog

    wide = portfolio.key_account_spend_pivot(spark, sf_dir, grain="Week", months=3)
    cols = [c for c in wide.columns if " - week " in c]
    assert len(cols) == len(set(cols)) > 10
    fact = spend_fact_from(Catalog(spark, sf_dir))
    # buckets start at the Monday of the week holding 2025-04-01 and end yesterday
    in_range = F.col("dt").between(F.lit(dt.date(2025, 3, 31)), F.lit(dt.date(2025, 6, 19)))
    long_total = fact.filter(F.col("euid").isNotNull() & in_range).agg(F.sum("spend")).first()[0]
    cells = wide.select(*[F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in cols]).collect()
    assert wide.agg(F.sum("range_total")).first()[0] == long_total == sum(sum(r) for r in cells)


def test_custom_frame_covering_everything_equals_overall(spark, sf_dir):
    overall = portfolio.top_accounts_in_time_frame(spark, sf_dir, frame="overall", n=25)
    custom = portfolio.top_accounts_in_time_frame(spark, sf_dir, frame="custom", n=25,
                                                  lo="2000-01-01", hi="2030-12-31")
    assert [tuple(r) for r in overall.orderBy("rank").collect()] == \
        [tuple(r) for r in custom.orderBy("rank").collect()]
    month = portfolio.top_accounts_in_time_frame(spark, sf_dir, frame="current_month", n=5)
    assert [r.rank for r in month.orderBy("rank").collect()] == list(range(1, month.count() + 1))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_active_accounts_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r[0]: r for r in duck(path).sql(portfolio_sql.APPROX_ACTIVE_ACCOUNTS_EXACT_SQL)
             .fetchall()}
    got = portfolio.approx_active_accounts_monthly(spark, path).collect()
    assert len(got) == len(exact) > 0
    for r in got:
        _, accounts, owners = exact[r.month]
        assert abs(r.accounts - accounts) <= 0.05 * accounts
        assert abs(r.owners - owners) <= 0.05 * owners
