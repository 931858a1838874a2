"""Mixing the sources of a corpus to target weights by repeating documents.

The tokens of each source are summed, the wanted total is shared out by weight,
and a source's share over its size is the rate at which its documents repeat.
Every document is taken ``floor(rate)`` times, and once more with a probability
equal to the rest, decided by a hash of a seed and its id. A rerun thus takes
the same documents, and no source is ever counted or sorted as a whole: only
one row for each source meets the documents again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.common import read_documents, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words to take, relative to those there are
MOST_REPEATS = 2
SEED = 7


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    space = r"\x20\x09-\x0D"
    marks = F.regexp_replace(F.regexp_replace(text, f"[^{space}]++", "w"), f"[{space}]++", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources by code point,
    the null source last.

    The sources are sorted over all tasks; each adds the number of sources in
    the tasks before it to its own count.
    """
    order = F.asc_nulls_last("source")
    placed = stored(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()),
                    "sorted_sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    parts = placed.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1 + F.col("before")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (placed.join(F.broadcast(parts), "part")
            .withColumn("weight", F.get(turn, (rank % len(weights)).cast("int"))).drop("part", "before"))


def targets(sources: DataFrame, share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to sources with a ``source_size`` and a ``weight``.

    The targets are proportional to the weights, but stop at ``most_repeats``
    times the source's size; what is left over goes to the other sources by
    weight, until none is above. With ``share`` over ``most_repeats``, all
    sources stop there. Each round asks for two sums; a source that
    has stopped stays so, and a round that stops none is the last.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, stopped_before = 0.0, -1
    while True:
        stops = F.col("weight") * F.lit(level) >= most
        taken, weight, stopped = sources.agg(
            F.sum(F.when(stops, most)), F.sum(F.when(~stops, F.col("weight"))), F.count_if(stops)).first()
        if stopped == stopped_before or not weight:
            return sources.withColumn("target", F.when(stops, most).otherwise(F.col("weight") * level))
        level, stopped_before = (share * total - (taken or 0.0)) / weight, stopped


def copies(rate: Column, doc_id: Column, seed: int = SEED) -> Column:
    """How often to take a document: the rate's whole part, and once more with a
    probability equal to the rest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    draw = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))
    whole = F.floor(rate)
    return whole + F.when(draw < rate - whole, 1).otherwise(0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_repeats: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """Adds ``source_size``, ``target`` (its source's) and ``copies`` to documents
    with a ``doc_id``, a ``source`` and a ``size``; :func:`repeated` takes them.

    Columns of those names are replaced, all others kept. Rows without a source
    form a source of their own, a null size counts as 0, and sources without
    any size are not taken. Rows that share a doc_id are taken alike; those
    without one all are or are not.
    """
    docs = docs.drop("source_size", "target", "copies", "_source")
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    plan = stored(targets(cycled_weights(stored(sizes, "source_sizes"), weights), share, most_repeats),
                  "source_targets").select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("copies", copies(rate, F.coalesce(F.col("doc_id"), F.lit(-1)), seed)))


def repeated(mixed: DataFrame) -> DataFrame:
    """Every document as many rows as it has ``copies``, numbered from 0 in ``copy``."""
    turns = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies").cast("int") - 1))
    return mixed.withColumn("copy", F.explode(turns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words taken of every document in a mix of all sources."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(stored(docs, "sized_documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
