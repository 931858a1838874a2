"""Largest spend per account and day, maintained from the spend feed as a
stream.

The feed is read as an append-only stream. A streaming aggregation keeps,
per (account, day), the largest non-null spend, the number of rows seen and
the newest sync time in the state store (RocksDB, checkpointed), so a
restart resumes exactly where the last committed micro-batch ended. No
watermark is set: rows that arrive months late still update their pair.
Each micro-batch upserts the changed pairs into an output table keyed by
(account, day); a retried micro-batch rewrites only its own batch folder.

State size is one small row per (account, day) ever seen, which is the size
of the output itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import work_folder
from spendlens.sources.sinks import UpsertTable
from spendlens.streaming.sources import read_stream

KEYS = ["ad_account_id", "dt"]
OUTPUT_COLUMNS = ("ad_account_id", "dt", "spend", "rows_seen", "last_synced_at")


def spend_state(stream: DataFrame) -> DataFrame:
    """Running aggregate per (account, day) over an append-only spend stream."""
    return (stream.groupBy("ad_account_id", F.to_date("date_start").alias("dt"))
            .agg(F.max("spend").alias("spend"), F.count(F.lit(1)).alias("rows_seen"),
                 F.max("synced_at").alias("last_synced_at")))


def start_spend_stream(spark: SparkSession, source_root: str, output_path: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       compact_every: int | None = 100):
    """Start the stream; returns the running query.

    ``available_now`` processes everything present and stops (a scheduled
    run); otherwise it keeps running every few seconds.
    """
    table = UpsertTable(output_path, KEYS)
    stream = read_stream(spark, source_root, "spend_daily", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch.sparkSession, batch_id)

    writer = (spend_state(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_spend_state(spark: SparkSession, output_path: str) -> DataFrame:
    """Current per-pair result: pairs with at least one non-null spend."""
    rows = UpsertTable(output_path, KEYS).read(spark)
    return rows.filter(F.col("spend").isNotNull()).select(*OUTPUT_COLUMNS)


def spend_stream_merge(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run the spend stream over everything in ``data_dir`` and return the
    maintained table (state and output under ``work``, by default a new
    folder under the session's checkpoint folder)."""
    base = work or work_folder(spark, "spend_stream")
    query = start_spend_stream(spark, data_dir, f"{base}/output", f"{base}/checkpoint")
    query.awaitTermination()
    return read_spend_state(spark, f"{base}/output")
