"""Table access: every input is a Parquet dataset read with a declared schema.

A :class:`Catalog` points at one folder holding ``<table>.parquet`` datasets
(a single file or a folder of part files). Reads are lazy; Catalyst prunes
columns and pushes filters into the Parquet scan, so a report that touches
two columns of a wide table only reads those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources import schemas


class Catalog:
    """Lazy, schema-checked access to the input tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read ``name`` with its declared schema (one DataFrame per catalog)."""
        if name not in self._cache:
            schema = schemas.TABLES[name]
            self._cache[name] = self.spark.read.schema(schema).parquet(self.path(name))
        return self._cache[name]

    def has(self, name: str) -> bool:
        return os.path.exists(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Catalog(spark, root).table(name)
