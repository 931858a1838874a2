"""Account disable / reactivation state maintained from the status webhook
read as a stream.

Only the two newest events of an account (by event time, then id) decide
its transition, so the per-account state is just those two events. Each
input partition is first reduced to every account's two newest events (a
map-side combiner), then a grouped stateful operator (``applyInPandasWithState``) merges each
micro-batch's events of an account into its state; an event that arrives
late but is older than both kept events changes nothing, and one that is
newer takes its place, so arrival order never matters and no event is
dropped for lateness. State lives in the checkpoint, so a restarted query
resumes from the last committed micro-batch.

The transition flag, dates and reason label are then computed on the JVM
with the same expressions as the batch report, and each micro-batch upserts
the changed accounts into an output table (a tombstone removes an account
whose newest events no longer make a transition). Account attributes are
attached when the table is read, so they are always current.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendlens.plans.accounts import account_attributes
from spendlens.plans.status import transition_columns, with_account_attributes
from spendlens.session import work_folder
from spendlens.sources.catalog import Catalog
from spendlens.sources.sinks import UpsertTable
from spendlens.streaming.sources import read_stream

STATE_SCHEMA = ("n_us long, n_id long, n_status int, n_reason int, "
                "p_us long, p_id long, p_status int, p_reason int, kept int")
OUTPUT_SCHEMA = ("ad_account_id string, n_us long, n_status int, n_reason int, "
                 "p_us long, p_status int, p_count long")

# Rows that the map-side combiner gathers before it first reduces them.
REDUCE_FROM = 50_000

_EPOCH = "1970-01-01 00:00:00"


def _none(v):
    return None if pd.isna(v) else int(v)


def keep_newest_two(key: tuple, batches: Iterator[pd.DataFrame],
                    state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge an account's new events into its two newest kept events."""
    events: list[tuple] = []
    if state.exists:
        s = state.get
        kept = s[8]
        if kept >= 1:
            events.append((s[0], s[1], s[2], s[3]))
        if kept >= 2:
            events.append((s[4], s[5], s[6], s[7]))
    for pdf in batches:
        if pdf.empty:
            continue
        top = pdf.sort_values(["ts_us", "id"], ascending=False).head(2)
        events += [(int(r.ts_us), int(r.id), _none(r.account_status), _none(r.disable_reason))
                   for r in top.itertuples(index=False)]
        events = sorted(events, key=lambda e: (e[0], e[1]), reverse=True)[:2]
    events = sorted(events, key=lambda e: (e[0], e[1]), reverse=True)[:2]
    if not events:
        return
    n = events[0]
    p = events[1] if len(events) > 1 else (None, None, None, None)
    state.update((n[0], n[1], n[2], n[3], p[0], p[1], p[2], p[3], len(events)))
    yield pd.DataFrame([{
        "ad_account_id": key[0], "n_us": n[0], "n_status": n[2], "n_reason": n[3],
        "p_us": p[0], "p_status": p[2], "p_count": len(events) - 1}])


EVENT_SCHEMA = ("ad_account_id string, ts_us long, id long, account_status int, "
                "disable_reason int")


def newest_two_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map-side combiner: each account's two newest events of one input
    partition. Only these cross the shuffle to the stateful step, so an
    account that floods the webhook does not flood one task. The rows held are
    reduced each time their number has doubled."""
    def newest(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return (pd.concat(parts, ignore_index=True)
                .sort_values(["ts_us", "id"], ascending=False)
                .groupby("ad_account_id", sort=False).head(2))

    parts, held, full = [], 0, REDUCE_FROM
    for pdf in batches:
        parts.append(pdf)
        held += len(pdf)
        if held >= full:
            parts = [newest(parts)]
            held = len(parts[0])
            full = max(REDUCE_FROM, 2 * held)
    if held:
        yield newest(parts)


def _from_micros(c: str):
    return F.timestamp_add("MICROSECOND", F.col(c), F.lit(_EPOCH).cast("timestamp_ntz"))


def newest_two_state(stream: DataFrame) -> DataFrame:
    """Per account, its two newest events so far (updated accounts only)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                             F.col("created_at"))
    events = stream.select("ad_account_id", micros.alias("ts_us"), "id", "account_status",
                           "disable_reason")
    reduced = events.mapInPandas(newest_two_in_partition, EVENT_SCHEMA)
    return reduced.groupBy("ad_account_id").applyInPandasWithState(
        keep_newest_two, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def transitions_of(state_rows: DataFrame) -> DataFrame:
    """Transition columns plus a ``deleted`` flag for accounts without one."""
    state = state_rows.select(
        "ad_account_id", _from_micros("n_us").alias("n_created_at"), "n_status",
        "n_reason", _from_micros("p_us").alias("p_created_at"), "p_status", "p_count")
    return transition_columns(state).withColumn("deleted", F.col("flag").isNull())


def start_status_stream(spark: SparkSession, source_root: str, output_path: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                       compact_every: int | None = 100):
    table = UpsertTable(output_path, ["ad_account_id"], tombstone="deleted")
    stream = read_stream(spark, source_root, "account_status_log", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(transitions_of(batch), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch.sparkSession, batch_id)

    writer = (newest_two_state(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_transitions(spark: SparkSession, output_path: str, attrs: DataFrame) -> DataFrame:
    """Current transitions with the accounts' current attributes."""
    rows = UpsertTable(output_path, ["ad_account_id"], tombstone="deleted").read(spark)
    return with_account_attributes(rows, attrs)


def status_transitions_stream(spark: SparkSession, data_dir: str,
                              work: str | None = None) -> DataFrame:
    """Run the status stream over everything in ``data_dir`` and return the
    maintained transitions."""
    base = work or work_folder(spark, "status_stream")
    query = start_status_stream(spark, data_dir, f"{base}/output", f"{base}/checkpoint")
    query.awaitTermination()
    cat = Catalog(spark, data_dir)
    attrs = account_attributes(cat.ad_accounts, cat.business_profiles, cat.business_users)
    return read_transitions(spark, f"{base}/output", attrs)
