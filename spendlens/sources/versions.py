"""Partitioned Parquet tables that change without touching a written file.

Each change writes whole partitions, or rows to add to them, into a new folder.
A commit record then names, for every partition, the folders that now make it
up. Readers open exactly the folders of the newest record, so they never see
half a change, a change that stops before its record is written has no effect,
and a table with a long history is as quick to read as a new one.

Layout under the root: ``parts/part=<number>-<id>/<key>=<value>/*.parquet`` and
``commits/number=<number>/*.json``, all written through Spark, so it works on any
shared file system. Two changes at once cannot both write the same record; the
later one fails and can be run again.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class Commit:
    """The state of a table: its number, the folders of each partition, oldest
    first, and a note of the job that made it."""

    number: int = -1
    note: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A table partitioned by ``key``; ``schema`` lists all columns but the key,
    which is text. Rows read from it also tell their ``part``: of two parts the
    larger name is the newer one."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark, self.key = spark, key
        self.parts, self.commits = f"{root.rstrip('/')}/parts", f"{root.rstrip('/')}/commits"
        self.schema = T.StructType([*schema.fields, T.StructField("part", T.StringType()),
                                    T.StructField(key, T.StringType())])

    def _files(self, path: str) -> list[str]:
        """All files under a folder, by name only."""
        try:
            return self.spark.read.schema("value string").text(path).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def last(self) -> Commit:
        """The newest commit; an empty one before the first."""
        numbers = [int(n) for f in self._files(self.commits) for n in re.findall(r"/number=(\d+)/", f)]
        if not numbers:
            return Commit()
        path = f"{self.commits}/number={max(numbers):09d}"
        return Commit(**json.loads(self.spark.read.text(path).first()["value"]))

    def read(self, folders: dict[str, list[str]]) -> DataFrame:
        """The rows of the given partitions' folders, opening no others."""
        paths = [f"{self.parts}/part={part}/{self.key}={value}"
                 for value, parts in folders.items() for part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.parts).parquet(*paths)

    def write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Store rows in a part of their own, which no reader sees yet; returns
        its name and the partitions it has. How the rows are dealt to tasks
        decides the number of files."""
        part = f"{self.last().number + 1:09d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.parts}/part={part}"
        rows.write.partitionBy(self.key).parquet(path)
        values = {v for f in self._files(path) for v in re.findall(rf"/{self.key}=([^/]+)/", f)}
        return part, sorted(values)

    def commit(self, before: Commit, part: str, values: Iterable[str], replaced: Iterable[str],
               note: str | None = None) -> Commit:
        """Make a written part visible: it takes the place of the partitions in
        ``replaced`` and is added to the others in ``values``."""
        replaced = set(replaced)
        folders = {v: parts for v, parts in before.folders.items() if v not in replaced}
        folders |= {v: [*folders.get(v, []), part] for v in values}
        after = Commit(before.number + 1, note, folders)
        record = self.spark.createDataFrame([(json.dumps(vars(after)),)], "value string")
        record.coalesce(1).write.text(f"{self.commits}/number={after.number:09d}")
        return after

    def superseded(self) -> list[str]:
        """Partition folders that the newest commit does not name. Nothing here
        deletes them; while no change is being written, they can be removed with
        the file system's own tools."""
        current = {f"part={p}/{self.key}={v}" for v, parts in self.last().folders.items() for p in parts}
        found = {re.search(r"part=[^/]+/[^/]+", f)[0] for f in self._files(f"{self.parts}/*/*")}
        return sorted(f"{self.parts}/{f}" for f in found - current)
