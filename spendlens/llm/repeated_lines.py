"""Passages of several lines that repeat across a corpus, removed after their
first occurrence.

A hash rolls over each text and stands for every ``WINDOW`` lines in a row. A
window that stands at an earlier place too (in a document with a smaller id, or
further up in the same one) is removed. The windows of a repeated passage
overlap, so it goes as a whole, however long it is and whatever surrounds it.
Hashes are 128-bit cryptographic ones: windows with equal hashes are equal.

Single lines are never removed for themselves, however common, and neither are
runs of fewer than ``LEAST_WORDS`` words, such as blank lines and brackets that
follow each other. Every line stays where it occurs first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import id_and_text, read_documents, record_batch, stored, text_blocks

WINDOW = 2
LEAST_WORDS = 5
_LINE = re.compile(rb"[^\n]*\n|[^\n]+")


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A last line counts as the same line with or without its line break."""
    schema = pa.schema([("hash", pa.binary()), ("doc_id", pa.int64()), ("line", pa.int32())])
    for batch in batches:
        for start, texts in text_blocks(batch.column(1)):
            rows = []
            for doc_id, text in zip(batch.column(0)[start:start + len(texts)].to_pylist(), texts):
                lines = [line.removesuffix(b"\n") for line in _LINE.findall(text)]
                rows += [(blake2b(b"\n".join(lines[i:i + WINDOW]), digest_size=16).digest(), doc_id, i)
                         for i in range(len(lines) - WINDOW + 1)]
            yield record_batch(zip(*rows) if rows else [[]] * 3, schema)


def passages(lines: list[bytes], repeated: list[int]) -> set[int]:
    """The lines to remove, given where repeated windows begin: runs of covered
    lines that have enough words."""
    gone, run = set(), []
    for i in sorted({i + k for i in repeated for k in range(WINDOW)}):
        if run and i > run[-1] + 1:
            run = []
        run.append(i)
        if run[0] in gone:
            gone.add(i)
        elif sum(len(lines[j].split()) for j in run) >= LEAST_WORDS:
            gone.update(run)
    return gone


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the windows that begin at the lines listed beside them."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_lines", pa.int64()),
                        ("n_removed", pa.int64())])
    for batch in batches:
        for start, texts in text_blocks(batch.column(1)):
            rows = []
            ids, starts = (batch.column(i)[start:start + len(texts)].to_pylist() for i in (0, 2))
            for doc_id, text, found in zip(ids, texts, starts):
                lines = _LINE.findall(text)
                gone = passages(lines, found or [])
                kept = b"".join(line for i, line in enumerate(lines) if i not in gone)
                rows.append((doc_id, kept.decode(), len(lines), len(gone)))
            yield record_batch(zip(*rows), schema)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, ``text`` without repeated passages,
    ``n_lines`` (before) and ``n_removed`` (lines).

    A null text is read as empty. Rows that share a doc_id count as one
    document when first occurrences are chosen.
    """
    texts = id_and_text(docs)
    windows = stored(texts.mapInArrow(_window_hashes, "hash binary, doc_id long, line int"), "windows")
    repeated = stored(windows.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"),
                                                  F.count("*").alias("n"))
                      .filter("n > 1").select("hash", "first"), "repeated_windows")
    # The first occurrence itself stays whole where a window repeats at once.
    later = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("line") >= F.col("first.line") + WINDOW)
    gone = windows.join(repeated, "hash").filter(later).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    return texts.join(stored(gone, "repeated_lines"), "doc_id", "left").mapInArrow(
        _without, "doc_id long, text string, n_lines long, n_removed long")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_passages(read_documents(spark, data_dir))
