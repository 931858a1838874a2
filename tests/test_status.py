import datetime as dt

import pytest

from spendlens.plans import accounts, accounts_sql, status, status_sql
from spendlens.sources import schemas
from tests.compare import assert_same, duck
from tests.test_edges import frame

CASES = [
    (accounts.account_directory, accounts_sql.ACCOUNT_DIRECTORY_SQL),
    (accounts.business_owner_lookup, accounts_sql.BUSINESS_OWNER_LOOKUP_SQL),
    (status.account_status_transitions, status_sql.ACCOUNT_STATUS_TRANSITIONS_SQL),
    (status.disable_reason_label, status_sql.DISABLE_REASON_LABEL_SQL),
    (status.latest_status_per_account, status_sql.LATEST_STATUS_PER_ACCOUNT_SQL),
    (status.status_event_counts, status_sql.STATUS_EVENT_COUNTS_SQL),
    (status.disabled_account_analysis, status_sql.DISABLED_ACCOUNT_ANALYSIS_SQL),
    (status.status_flag_matrix, status_sql.STATUS_FLAG_MATRIX_SQL),
    (status.created_accounts_monthly, status_sql.CREATED_ACCOUNTS_MONTHLY_SQL),
    (status.account_downtime_history, status_sql.ACCOUNT_DOWNTIME_HISTORY_SQL),
    (status.user_onboarding_flag, status_sql.USER_ONBOARDING_FLAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    n = assert_same(job(spark, path), sql, duck(path))
    assert n > 0


def test_downtimes_that_span_days_and_share_a_moment(spark):
    # made-up events: (account, status, day of June, hour), in the order of their ids
    events = [("act_1", 2, 1, 5), ("act_1", 3, 1, 9), ("act_1", 7, 2, 1), ("act_1", 1, 4, 3), ("act_1", 1, 5, 0),
              ("act_1", 2, 5, 7), ("act_1", 1, 5, 7), ("act_1", 2, 5, 7), ("act_2", 1, 1, 0), ("act_2", 9, 3, 0),
              ("act_2", 1, 9, 0), ("act_2", 2, 9, 1)]
    rows = frame(spark, schemas.ACCOUNT_STATUS_LOG, [
        {"id": i, "ad_account_id": a, "account_status": s, "disable_reason": 0,
         "created_at": dt.datetime(2025, 6, day, hour)} for i, (a, s, day, hour) in enumerate(events)])
    got = {r.event_id: r.down_days for r in status.downtimes(rows).collect()}
    assert got == {0: 3 - 2 / 24, 5: 0.0, 7: None, 9: 6.0, 11: None}
