"""Spark session settings and the shared work folder.

The settings favour large inputs: adaptive execution re-plans joins and
partition counts from runtime statistics, splits skewed join partitions,
and only broadcasts a join side whose measured size is under the broadcast
threshold (larger sides fall back to a sort-merge join).
"""

from __future__ import annotations

import uuid
from contextvars import ContextVar, Token

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # coalesce shuffle partitions to the advisory size rather than keeping
    # one per core: fewer, fuller tasks on a shared cluster
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "spendlens",
                conf: dict[str, str] | None = None,
                checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` (a shared, durable
    folder) when the deployment does not already name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getCheckpointDir())
    if checkpoint_dir and not configured:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, commit markers and intermediate tables
    under it, so they survive a lost executor or a restarted driver.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for job ``name``.

    ``fresh`` gives a new, unique folder per call (one run); otherwise the
    same folder is returned every time so a job can resume from it. Fresh
    folders made within a :class:`WorkRun` are listed there.
    """
    base = f"{checkpoint_root(spark)}/spendlens/{name}"
    if not fresh:
        return base
    path, made = f"{base}/{uuid.uuid4().hex}", _made.get()
    if made is not None:
        made.append(path)
    return path


_made: ContextVar[list[str] | None] = ContextVar("work folders of the run", default=None)


class WorkRun:
    """The work folders that jobs make within a ``with`` block.

    Jobs keep results that they need more than once in such folders, and plans
    go on reading them. When everything built in the block has been written or
    collected, :meth:`release` removes these folders and no others::

        with WorkRun(spark) as run:
            report = portfolio.period_spend_summary(spark, tables)
        report.write.parquet(out)
        run.release()

    Runs of several threads do not mix. A thread started within the block takes
    part if it runs in a copy of its context.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []
        self._token: Token | None = None

    def __enter__(self) -> WorkRun:
        self._token = _made.set(self.folders)
        return self

    def __exit__(self, *_) -> None:
        _made.reset(self._token)

    def release(self) -> None:
        """Remove the folders made so far; results read from them end with them."""
        settings = self.spark._jsc.hadoopConfiguration()
        while self.folders:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders[-1])
            path.getFileSystem(settings).delete(path, True)
            self.folders.pop()
