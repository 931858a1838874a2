"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Every document's set of word shingles gets a signature of ``POSITIONS``
MinHash values cut to ``BITS`` bits. Signatures are compared by the number of
positions in which they differ. A position of two sets with similarity s
differs with probability 1 - s, so that sets of similarity 0.75 differ in 16
of 64 positions on average, and in more than ``DISTANCE`` about once in
100,000 pairs.

Signatures within ``DISTANCE`` are found without comparing all pairs: cut into
chunks, two such signatures differ little in at least one chunk (pigeonhole).
Each chunk is entered under one key for every choice of its allowed errors,
with the erring positions left out, and equal keys meet. Every pair within the
distance shares a key, and every link is confirmed on the full shingle sets.

Groups of copies never become all their pairs. Documents with equal sets are
one class. Among classes with a common key, each is first compared with one
partner; only classes that these links leave in different components are then
compared with each other, after a second sketch has ruled out most pairs that
are alike but not alike enough. It holds for each of ``PARITY_BITS`` groups of
shingles whether the set has an odd number of them, so that the bits in which
two sketches differ never outnumber the shingles that only one set has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import (as_bytes, id_and_text, read_documents, record_batch, stored,
                                  text_blocks)
from spendlens.llm.components import connected_components
from spendlens.llm.words import mix, random_values, shingle_sets

POSITIONS = 64
BITS = 14
CHUNK = 4  # positions in a chunk; one 64-bit number holds them, 15 bits each
CHUNKS = POSITIONS // CHUNK
DISTANCE = 31
SIMILARITY_PERCENT = 75
SHINGLE_WORDS = 5
PARITY_BITS = 2048

_LANE = BITS + 1
_SYMBOL = (1 << BITS) - 1
_ONES = sum(_SYMBOL << (_LANE * i) for i in range(CHUNK))
_FLAGS = sum(1 << (_LANE * i + BITS) for i in range(CHUNK))
_MULTIPLIERS = random_values(POSITIONS, 2) | np.uint64(1)
_CHUNK_NAMES = [f"s{i}" for i in range(CHUNKS)]
_PARITY_NAMES = [f"p{i}" for i in range(PARITY_BITS // 64)]
_SKETCH_NAMES = _CHUNK_NAMES + _PARITY_NAMES


def signature(shingles: np.ndarray) -> np.ndarray:
    """The chunks of a shingle set's signature, as 64-bit numbers."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        part = shingles[at:at + (1 << 14)]
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, part).min(axis=1), out=least)
    symbols = (mix(least) & np.uint64(_SYMBOL)).astype(np.int64).reshape(CHUNKS, CHUNK)
    return (symbols << (_LANE * np.arange(CHUNK))).sum(axis=1)


def parities(shingles: np.ndarray) -> np.ndarray:
    """The second sketch of a shingle set, as 64-bit numbers."""
    groups = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(groups, minlength=PARITY_BITS) & 1).astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("h1", pa.int64()),
                        ("h2", pa.int64()), *((c, pa.int64()) for c in _SKETCH_NAMES)])
    for batch in batches:
        rows = np.zeros((len(batch), 3 + len(_SKETCH_NAMES)), dtype=np.int64)
        at = 0
        for _, texts in text_blocks(batch.column(1)):
            for own in shingle_sets(texts, SHINGLE_WORDS):
                rows[at, 0] = len(own)
                rows[at, 1] = own.sum(dtype=np.uint64).astype(np.int64)
                rows[at, 2] = mix(own ^ np.uint64(0x5A)).sum(dtype=np.uint64).astype(np.int64)
                rows[at, 3:3 + CHUNKS] = signature(own)
                rows[at, 3 + CHUNKS:] = parities(own)
                at += 1
        yield record_batch([batch.column(0), *rows.T.copy()], schema)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: size and 128-bit hash of its shingle set, and sketches."""
    schema = "doc_id long, n_shingles long, h1 long, h2 long, " + ", ".join(
        f"{c} long" for c in _SKETCH_NAMES)
    return id_and_text(docs).mapInArrow(_sketch, schema)


def allowed_errors(chunks: int, distance: int) -> list[int]:
    """Errors to allow in each chunk so that no pair within ``distance`` is
    missed: a pair with more errors in every chunk has over ``distance``."""
    each, more = divmod(distance + 1, chunks)
    return [each + (i < more) - 1 for i in range(chunks)]


def index_keys() -> Column:
    """The keys of a signature, over all chunks and choices of erring positions."""
    keys = []
    for i, errors in enumerate(allowed_errors(CHUNKS, DISTANCE)):
        for k, left_out in enumerate(combinations(range(CHUNK), errors) if errors >= 0 else ()):
            mask = sum(_SYMBOL << (_LANE * p) for p in range(CHUNK) if p not in left_out)
            keys.append(F.xxhash64(F.lit(i * 100 + k), F.col(f"s{i}").bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def signature_distance(left: str, right: str) -> Column:
    """Number of positions in which two signatures differ."""
    return reduce(add, (F.bit_count(
        (F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}")) + F.lit(_ONES))
        .bitwiseAND(F.lit(_FLAGS))) for c in _CHUNK_NAMES))


def may_be_similar(left: str, right: str) -> Column:
    """Whether the second sketches allow a similarity of 0.75.

    At that similarity a seventh of both sets' sizes is in one set only. The
    sketches differ in no more bits than that, and in fewer where shingles
    share a group: five standard deviations above the mean are allowed.
    """
    differ = reduce(add, (F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}")))
                          for c in _PARITY_NAMES))
    apart = (F.col(f"{left}.size") + F.col(f"{right}.size")) / 7
    mean = PARITY_BITS / 2 * (1 - F.exp(-2 * apart / PARITY_BITS))
    deviation = F.sqrt(PARITY_BITS / 4 * (1 - F.exp(-4 * apart / PARITY_BITS)))
    return differ <= F.least(apart, mean + 5 * deviation)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    last, other = None, None
    for batch in batches:
        a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        own, partner = batch.column(2), batch.column(3)  # copied one by one
        linked = []
        for i in range(len(a)):
            if b[i] != last:
                last, other = b[i], shingle_sets(as_bytes(partner[i:i + 1]), SHINGLE_WORDS)[0]
            mine = shingle_sets(as_bytes(own[i:i + 1]), SHINGLE_WORDS)[0]
            both = len(np.intersect1d(mine, other, assume_unique=True))
            if 100 * both >= SIMILARITY_PERCENT * (len(mine) + len(other) - both):
                linked.append(i)
        yield record_batch([[a[i] for i in linked], [b[i] for i in linked]], schema)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``-``b`` whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("own"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("partner"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "own", "partner")
            .mapInArrow(_confirm, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents linked by word-shingle similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable by links, itself included) and ``kept`` (true for that one).
    Documents without words have no shingles and no links. Rows that repeat a
    doc_id each return a row with the same component.
    """
    texts = id_and_text(docs)
    rows = stored(sketches(docs), "sketches")
    id_, key = F.col("id"), F.col("key")
    classes = stored(rows.filter("n_shingles > 0").groupBy("h1", "h2").agg(
        F.min("doc_id").alias("id"), F.min("n_shingles").alias("size"), *(F.min(c).alias(c) for c in _SKETCH_NAMES)), "classes")
    entries = classes.select("id", F.explode(index_keys()).alias("key"))
    shared = stored(entries.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").select("key", "first"), "shared_keys")
    entries = stored(entries.join(shared, "key"), "entries")
    involved = stored(entries.select(id_.alias("doc_id")).distinct(), "involved")
    texts = stored(texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    def near(pairs: DataFrame) -> DataFrame:
        left, right = classes.alias("l"), classes.alias("r")
        return (pairs.join(left, F.col("a") == F.col("l.id")).join(right, F.col("b") == F.col("r.id"))
                .filter(signature_distance("l", "r") <= DISTANCE).select("a", "b"))

    partners = (entries.filter("id != first").groupBy("id", "first").count()
                .groupBy("id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("b")))
    links = stored(confirmed(near(partners.select(id_.alias("a"), "b")), texts), "near_links")
    groups = stored(connected_components(links), "groups")

    placed = (entries.select("key", "id").join(groups, "id", "left")
              .select("key", "id", F.coalesce("component_id", "id").alias("part")))
    placed = stored(placed, "placed")
    mixed = stored(placed.groupBy("key").agg(F.min("part").alias("lo"), F.max("part").alias("hi"))
                   .filter("lo < hi").select("key"), "mixed_keys")
    placed = stored(placed.join(mixed, "key").join(classes, "id"), "apart")
    apart = (placed.alias("l").join(placed.alias("r"), (F.col("l.key") == F.col("r.key"))
             & (F.col("l.part") < F.col("r.part")) & (signature_distance("l", "r") <= DISTANCE)
             & may_be_similar("l", "r")).select(F.col("r.id").alias("a"), F.col("l.id").alias("b")).distinct())
    more = stored(confirmed(apart, texts), "near_links")
    groups = stored(connected_components(links.union(more)), "groups")

    found = (classes.select("h1", "h2", "id").join(groups, "id", "left")
             .select("h1", "h2", F.coalesce("component_id", "id").alias("component_id")))
    out = rows.select("doc_id", "n_shingles", "h1", "h2").join(stored(found, "found"), ["h1", "h2"],
                                                               "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      (F.col("doc_id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_documents(spark, data_dir))
