"""Documents packed into training sequences by best-two-fit.

A sequence is filled greedily with the longest piece that still fits. When
nothing more fits, its smallest piece is exchanged for the two unpacked pieces
that fill the gap it leaves most tightly, if they leave less room.

Pieces of equal length are interchangeable, so the choice depends only on how
many pieces of each length are left. The plan is made from that count, which
has one entry for each possible length however many documents there are, and
each arrangement found is used as often as the count allows. Pieces then take
their places by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.common import id_and_text, read_documents, record_batch, stored, text_blocks
from spendlens.llm.tokens import codec, default_vocabulary, read_vocabulary

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
ROWS_PER_BUCKET = 50_000


def best_pair(left: Counter, lengths: list[int], room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum that ``room`` can hold."""
    best, low, high = None, 0, bisect_right(lengths, room) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room:
            high -= 1
            continue
        if (low < high or left[lengths[low]] > 1) and (best is None or total > sum(best)):
            best = lengths[low], lengths[high]
        low += 1
    return best


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Arrangements of lengths and how many sequences follow each."""
    left, lengths, out = Counter(counts), sorted(counts), []

    def take(length: int) -> None:
        left[length] -= 1
        if not left[length]:
            lengths.remove(length)

    def put_back(length: int) -> None:
        if not left[length]:
            lengths.insert(bisect_right(lengths, length), length)
        left[length] += 1

    while lengths:
        chosen, room = [], capacity
        while fits := bisect_right(lengths, room):
            chosen.append(lengths[fits - 1])
            room -= chosen[-1]
            take(chosen[-1])
        if room and len(chosen) > 1:
            smallest = chosen[-1]
            pair = best_pair(left, lengths, room + smallest)
            if pair and sum(pair) > smallest:
                chosen.pop()
                for length in pair:
                    take(length)
                put_back(smallest)
                chosen += pair
        more = min(left[n] // k for n, k in Counter(chosen).items())
        for length, k in Counter(chosen).items():
            left[length] -= more * k
            if not left[length] and length in lengths:
                lengths.remove(length)
        out.append((chosen, more + 1))
    return out


def slots(arrangements: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: pieces of a
    length take its rows in order, one piece for each sequence of a row."""
    rows, used, sequence = [], Counter(), 0
    for chosen, times in arrangements:
        offset = 0
        for length in chosen:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenized documents in pieces of at most ``capacity`` tokens.

    A document is its ids and an end id. A longer one is cut so that all its
    pieces but the first are full. ``ids_crc32`` is the checksum of a piece's
    ids as little-endian unsigned 32-bit numbers.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = codec(content.value), np.array([END_OF_DOCUMENT], dtype="<u4")
        for batch in batches:
            rows, texts = [], chain.from_iterable(found for _, found in text_blocks(batch.column(1)))
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                ids = np.concatenate([coder.merge(text), end])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, k, i, j - i, zlib.crc32(ids[i:j].tobytes()))
                         for k, (i, j) in enumerate(zip(cuts, cuts[1:]))]
            yield record_batch(zip(*rows) if rows else [[]] * 5, schema)

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` and a ``doc_id``.

    Every piece gets a place of its own, and the pieces of a sequence follow
    each other without gaps. A piece's rank among those of its length is
    counted in buckets, so that a very common length is spread over tasks.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = slots(plan(counts, capacity))
    buckets = max(64, sum(counts.values()) // ROWS_PER_BUCKET)
    rows = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (rows.groupBy("length", "bucket").count()
              .select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0))
                      .alias("before")))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
    ranked = (rows.withColumn("rank", F.row_number().over(within) - 1)
              .join(before, ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("bucket", "before"))
    keys = table[:, 0] * (1 << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd
        at = np.searchsorted(keys, length.to_numpy() * (1 << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1],
                             "offset": table[at, 3]})

    return (ranked.withColumn("place", place("length", "rank"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """All pieces of all documents with their places in training sequences."""
    return pack(stored(cut_pieces(docs, vocabulary, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return pack_documents(read_documents(spark, data_dir),
                          read_vocabulary(path or default_vocabulary()))
