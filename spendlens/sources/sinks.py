"""Output writers: CSV exports and partitioned Parquet tables.

Partitioned tables are written with dynamic partition overwrite, so a rebuild
of some months replaces exactly those month folders and leaves the rest of the
table untouched; a rerun of the same input rewrites the same partitions with
the same rows (idempotent).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import work_folder


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as header CSV under ``path`` (overwrite).

    ``single_file`` yields one part file for small, already-ordered exports;
    the input's order is kept because ``coalesce`` concatenates the sorted
    partitions in sequence without another shuffle.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True)
        .option("emptyValue", "").csv(path))
    return path


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> str:
    """Write a Parquet table partitioned by ``partition_cols``.

    Only the partitions present in ``df`` are replaced. Rows are rebalanced
    on the partition columns first: adaptive execution then groups each
    partition value into as few write tasks as its size needs, splitting a
    large value (a busy month) over several tasks and files instead of one,
    and packing small ones together.
    """
    (df.hint("rebalance", *partition_cols).write
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path))
    return path


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet table, replacing what was there."""
    df.write.mode("overwrite").parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back, for
    plans that need the same rows more than once."""
    path = write_table(df, work_folder(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


class UpsertTable:
    """A keyed table maintained by upserts, without a transactional table format.

    Every batch of upserted rows is written to its own folder named by the
    batch id (``batches/batch=N``); rewriting a batch after a failure replaces
    exactly that folder, so a retried batch is idempotent. The current table
    is the newest row per key across batches; rows whose ``tombstone`` column
    is true delete the key. Readers see whole batches only.

    :meth:`compact` writes the current table as a snapshot at the newest
    batch and records it in a small log once the snapshot is complete;
    readers then start from the newest snapshot and only the batches after
    it (older batch folders are skipped by partition pruning), so a long-
    running stream's table does not get slower to read.
    """

    def __init__(self, path: str, keys: list[str], tombstone: str | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.tombstone = tombstone

    @property
    def _batches(self) -> str:
        return f"{self.path}/batches"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self._batches}/batch={int(batch_id):012d}")

    def _last_snapshot(self, spark) -> int | None:
        try:
            log = spark.read.schema("batch long").json(f"{self.path}/snapshot_log")
        except AnalysisException:
            return None
        return log.agg(F.max("batch").alias("b")).first()["b"]

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        return (rows.withColumn("_rank", F.row_number().over(newest))
                .filter(F.col("_rank") == 1).drop("_rank"))

    def _current(self, spark) -> DataFrame:
        """Newest row per key, tombstones included, with its batch id."""
        rows = spark.read.parquet(self._batches)
        snap = self._last_snapshot(spark)
        if snap is not None:
            rows = rows.filter(F.col("batch") > snap).unionByName(
                spark.read.parquet(f"{self.path}/snapshots/batch={snap:012d}")
                .withColumn("batch", F.lit(snap).cast(rows.schema["batch"].dataType)))
        return self._newest(rows)

    def read(self, spark) -> DataFrame:
        current = self._current(spark)
        if self.tombstone:
            current = current.filter(~F.coalesce(F.col(self.tombstone), F.lit(False)))
        drop = ["batch"] + ([self.tombstone] if self.tombstone else [])
        return current.drop(*drop)

    def compact(self, spark, batch_id: int) -> None:
        """Snapshot the table as of ``batch_id`` (the newest written batch)."""
        current = self._current(spark).filter(F.col("batch") <= batch_id)
        if self.tombstone:
            current = current.filter(~F.coalesce(F.col(self.tombstone), F.lit(False)))
        (current.drop("batch").write.mode("overwrite")
         .parquet(f"{self.path}/snapshots/batch={int(batch_id):012d}"))
        (spark.createDataFrame([(int(batch_id),)], "batch long").coalesce(1)
         .write.mode("append").json(f"{self.path}/snapshot_log"))
