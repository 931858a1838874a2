"""Streams and incremental runs: restarts, late rows and reruns give the
same final tables as the batch reports over the whole input."""

import os

import pyarrow.parquet as pq
import pytest

from spendlens.plans import spend, spend_sql, status, status_sql
from spendlens.plans.accounts import account_attributes
from spendlens.sources.catalog import Catalog
from spendlens.streaming import incremental, spend_stream, status_stream
from tests.compare import assert_same, duck


def _land_in_parts(src_file: str, folder: str, order_by: str, parts: int) -> list[str]:
    """Split a table into part files ordered by ``order_by`` (arrival order)."""
    table = pq.read_table(src_file).sort_by(order_by)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _write(part, folder, i):
    pq.write_table(part, os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_spend_stream_restart_gives_batch_result(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    landing = f"{scratch}/in/spend_daily.parquet"
    parts = _land_in_parts(f"{path}/spend_daily.parquet", landing, "synced_at", 4)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i, part in enumerate(parts[:2]):
        _write(part, landing, i)
    spend_stream.start_spend_stream(spark, f"{scratch}/in", out, ckpt,
                                    max_files_per_trigger=1).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        _write(part, landing, i)
    spend_stream.start_spend_stream(spark, f"{scratch}/in", out, ckpt, max_files_per_trigger=1,
                                    compact_every=1).awaitTermination()
    result = spend_stream.read_spend_state(spark, out)
    assert assert_same(result, spend_sql.SPEND_STREAM_MERGE_SQL, duck(path)) > 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_status_stream_in_id_order_with_restart(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    landing = f"{scratch}/in/account_status_log.parquet"
    parts = _land_in_parts(f"{path}/account_status_log.parquet", landing, "id", 5)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i, part in enumerate(parts[:3]):
        _write(part, landing, i)
    status_stream.start_status_stream(spark, f"{scratch}/in", out, ckpt,
                                      max_files_per_trigger=1).awaitTermination()
    for i, part in enumerate(parts[3:], start=3):
        _write(part, landing, i)
    status_stream.start_status_stream(spark, f"{scratch}/in", out, ckpt,
                                      max_files_per_trigger=2).awaitTermination()
    cat = Catalog(spark, path)
    attrs = account_attributes(cat.ad_accounts, cat.business_profiles, cat.business_users)
    result = status_stream.read_transitions(spark, out, attrs)
    assert assert_same(result, status_sql.ACCOUNT_STATUS_TRANSITIONS_SQL, duck(path)) > 0


def test_incremental_runs_rerun_and_interruption(spark, sf_dir, scratch):
    cat = Catalog(spark, sf_dir)
    fact = incremental.IncrementalSpendFact(spark, f"{scratch}/fact")
    inputs = (cat.spend_daily, cat.ad_accounts, cat.business_profiles, cat.business_users)
    lo, hi = cat.spend_daily.selectExpr("min(synced_at)", "max(synced_at)").first()
    cut1, cut2 = lo + (hi - lo) / 3, lo + (hi - lo) * 2 / 3
    fact.run(*inputs, upto=cut1)
    # a run that writes its months but stops before committing
    seen = sorted(map(tuple, fact.read().collect()))
    fact.run(*inputs, upto=cut2, commit=False)
    assert fact.last_commit() <= cut1 and sorted(map(tuple, fact.read().collect())) == seen
    fact.run(*inputs, upto=cut2)
    fact.run(*inputs)
    before = sorted(map(tuple, fact.read().collect()))
    assert fact.run(*inputs)["run"] is None
    assert sorted(map(tuple, fact.read().collect())) == before
    assert assert_same(fact.read(), spend_sql.SPEND_FACT_BUILD_SQL, duck(sf_dir)) > 0


def test_days_after_the_report_date_are_kept_for_later_dates(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from spendlens.sources import schemas

    data = [("act_1", "legacy", dt.datetime(2025, 6, d), Decimal(d), dt.datetime(2025, 6, 20, d % 24))
            for d in (19, 20)]
    empty = [spark.createDataFrame([], s) for s in
             (schemas.AD_ACCOUNTS, schemas.BUSINESS_PROFILES, schemas.BUSINESS_USERS)]
    fact = incremental.IncrementalSpendFact(spark, f"{scratch}/days")
    fact.run(spark.createDataFrame(data, schemas.SPEND_DAILY), *empty)
    assert [r.dt.day for r in fact.read("2025-06-20").collect()] == [19]
    assert sorted(r.dt.day for r in fact.read("2025-06-21").collect()) == [19, 20]


def test_folder_datasets_stream_from_a_uri(spark, sf_dir, scratch):
    table = pq.read_table(f"{sf_dir}/spend_daily.parquet")
    os.makedirs(f"{scratch}/in/spend_daily.parquet")
    _write(table, f"{scratch}/in/spend_daily.parquet", 0)
    out = f"{scratch}/out"
    spend_stream.start_spend_stream(spark, f"file://{scratch}/in", out, f"{scratch}/ckpt").awaitTermination()
    assert assert_same(spend_stream.read_spend_state(spark, out), spend_sql.SPEND_STREAM_MERGE_SQL,
                       duck(sf_dir)) > 0


def test_late_rows_only_raise_the_stored_spend(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from spendlens.sources import schemas

    def rows(*spends):
        data = [("act_1", "legacy", dt.datetime(2025, 1, 5), Decimal(s), dt.datetime(2025, 2, i + 1))
                for i, s in enumerate(spends)]
        return spark.createDataFrame(data, schemas.SPEND_DAILY)

    empty = [spark.createDataFrame([], s) for s in
             (schemas.AD_ACCOUNTS, schemas.BUSINESS_PROFILES, schemas.BUSINESS_USERS)]
    fact = incremental.IncrementalSpendFact(spark, f"{scratch}/late")
    fact.run(rows("10.00"), *empty)
    fact.run(rows("10.00", "5.00"), *empty)
    assert [r.spend for r in fact.read().collect()] == [Decimal("10.00")]
    fact.run(rows("10.00", "5.00", "12.00"), *empty)
    assert [r.spend for r in fact.read().collect()] == [Decimal("12.00")]


def test_a_read_opens_only_current_folders_and_busy_months_are_folded(spark, scratch, monkeypatch):
    import datetime as dt
    from decimal import Decimal

    from spendlens.sources import schemas

    monkeypatch.setattr(incremental, "MOST_PARTS", 2)
    empty = [spark.createDataFrame([], s) for s in
             (schemas.AD_ACCOUNTS, schemas.BUSINESS_PROFILES, schemas.BUSINESS_USERS)]
    fact = incremental.IncrementalSpendFact(spark, f"{scratch}/folded")
    assert fact.read().collect() == [] and fact.last_commit() is None
    rows, want = [], {}
    for i, (month, spend) in enumerate([(1, 5), (2, 1), (1, 7), (1, 6), (1, 9), (7, 3)]):
        rows.append((f"act_{spend % 2}", "legacy", dt.datetime(2025, month, 5), Decimal(spend),
                     dt.datetime(2025, 2, i + 1)))
        fact.run(spark.createDataFrame(rows, schemas.SPEND_DAILY), *empty)
        key = f"act_{spend % 2}", month
        want[key] = max(spend, want.get(key, 0))
    folders = fact.table.last().folders
    assert {m: len(parts) for m, parts in folders.items()} == {"2025-01": 2, "2025-02": 1, "2025-07": 1}
    got = fact.read("2025-06-20")
    del want["act_1", 7]
    assert {(r.ad_account_id, r.dt.month): r.spend for r in got.collect()} == want
    opened = {f.rsplit("/", 1)[0].split("/parts/")[1] for f in got.inputFiles()}
    assert opened == {f"part={p}/month={m}" for m, parts in folders.items() if m < "2025-07" for p in parts}
    assert len(fact.table.superseded()) == 2


def test_combiner_keeps_each_accounts_two_newest_events():
    import random

    import pandas as pd

    rng = random.Random(7)
    # one account holds most of the events, in random order, with tied times
    rows = [("hot" if rng.random() < 0.8 else f"a{rng.randrange(20)}", rng.randrange(50), i,
             rng.choice([1, 2]), rng.choice([None, 3])) for i in range(5000)]
    pdf = pd.DataFrame(rows, columns=["ad_account_id", "ts_us", "id", "account_status",
                                      "disable_reason"])
    chunks = [pdf.iloc[i:i + 700] for i in range(0, len(pdf), 700)]
    got = pd.concat(list(status_stream.newest_two_in_partition(iter(chunks))))
    want = (pdf.sort_values(["ts_us", "id"], ascending=False)
            .groupby("ad_account_id", sort=False).head(2))
    key = ["ad_account_id", "ts_us", "id"]
    assert sorted(map(tuple, got[key].values.tolist())) == \
        sorted(map(tuple, want[key].values.tolist()))


def test_upsert_table_newest_row_wins_and_tombstones_delete(spark, scratch):
    from spendlens.sources.sinks import UpsertTable

    table = UpsertTable(f"{scratch}/upserts", ["k"], tombstone="gone")
    schema = "k string, v int, gone boolean"
    table.write_batch(spark.createDataFrame([("a", 1, False), ("b", 1, False)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2, False), ("c", 1, False)], schema), 1)
    table.write_batch(spark.createDataFrame([("b", 9, True)], schema), 2)
    # a retried batch replaces its own folder only
    table.write_batch(spark.createDataFrame([("b", 9, True)], schema), 2)
    got = sorted((r.k, r.v) for r in table.read(spark).collect())
    assert got == [("a", 2), ("c", 1)]


def test_upsert_table_compaction_keeps_the_same_view(spark, scratch):
    from spendlens.sources.sinks import UpsertTable

    table = UpsertTable(f"{scratch}/compacted", ["k"], tombstone="gone")
    schema = "k string, v int, gone boolean"
    table.write_batch(spark.createDataFrame([("a", 1, False), ("b", 1, False)], schema), 0)
    table.write_batch(spark.createDataFrame([("b", 2, True), ("c", 3, False)], schema), 1)
    table.compact(spark, 1)
    table.write_batch(spark.createDataFrame([("a", 5, False), ("b", 6, False)], schema), 2)
    assert sorted((r.k, r.v) for r in table.read(spark).collect()) == \
        [("a", 5), ("b", 6), ("c", 3)]
    table.compact(spark, 2)
    table.write_batch(spark.createDataFrame([("c", 0, True)], schema), 3)
    assert sorted((r.k, r.v) for r in table.read(spark).collect()) == [("a", 5), ("b", 6)]


class _State:
    """Minimal stand-in for a streaming group state (exists / get / update)."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_stateful_step_keeps_two_newest_across_batches_and_late_events():
    import pandas as pd

    cols = ["ad_account_id", "ts_us", "id", "account_status", "disable_reason"]
    state = _State()
    first = pd.DataFrame([("a", 10, 1, 1, 0), ("a", 30, 2, 2, 5)], columns=cols)
    out = list(status_stream.keep_newest_two(("a",), iter([first]), state))
    assert out[0].iloc[0][["n_us", "n_status", "p_us", "p_status", "p_count"]].tolist() == \
        [30, 2, 10, 1, 1]
    # a late event older than both kept events changes nothing
    late = pd.DataFrame([("a", 5, 3, 2, 1)], columns=cols)
    out = list(status_stream.keep_newest_two(("a",), iter([late]), state))
    assert out[0].iloc[0][["n_us", "p_us"]].tolist() == [30, 10]
    # a newer event and a tie on time broken by id
    newer = pd.DataFrame([("a", 40, 4, 1, 0), ("a", 40, 9, 2, 7)], columns=cols)
    out = list(status_stream.keep_newest_two(("a",), iter([newer]), state))
    row = out[0].iloc[0]
    assert (row.n_us, row.n_status, row.n_reason, row.p_us, row.p_status) == (40, 2, 7, 40, 1)
    assert list(status_stream.keep_newest_two(("b",), iter([]), _State())) == []
