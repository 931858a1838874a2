"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import work_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as the empty one.

    Rows without a ``doc_id`` cannot be named in a result and are left out.
    """
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce(F.col("text"), F.lit("")).alias("text"))
            .filter(F.col("doc_id").isNotNull()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's checkpoint folder and read it
    back: later steps start from files that outlive any executor."""
    path = work_folder(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def blocks(texts: list[bytes], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes together, so that work
    arrays stay small whatever the batch size; one longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def text_blocks(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The UTF-8 bytes of a text column without nulls, about ``most`` bytes at a
    time, each block with its first row. Only one block is copied out of the
    column at once; a longer text is a block of its own."""
    ends, start, done = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64), 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield start, as_bytes(column.slice(start, stop - start))
        start, done = stop, ends[stop - 1]


def record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
         for c, f in zip(columns, schema)], schema=schema)
