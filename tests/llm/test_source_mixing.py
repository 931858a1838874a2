import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.llm import source_mixing as mixing
from tests.llm.brute import words


def expected_targets(sizes, share=1.5, most=2.0):
    """Targets by resharing the excess over and over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    fixed, free = {}, set(names)
    while free:
        rest = share * sum(sizes.values()) - sum(fixed.values())
        level = rest / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level >= most * sizes[s]}
        if not above:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= {s: most * sizes[s] for s in above}
        free -= above
    return fixed


def test_whole_table(spark, sf_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    sizes = Counter()
    for r in docs.values():
        sizes[r.source] += len(words(r.text))
    want, taken, spread = expected_targets(sizes), Counter(), Counter()
    rows = mixing.mixed_documents(spark, sf_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len(words(docs[r.doc_id].text)) and r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source])
        rate = want[source] / sizes[source]
        assert r.taken in (r.size * math.floor(rate), r.size * math.ceil(rate))
        taken[source] += r.taken
        spread[source] += r.size ** 2 * (rate % 1) * (1 - rate % 1)
    for source in sizes:  # within four standard deviations
        assert abs(taken[source] - want[source]) <= 4 * math.sqrt(spread[source]) + 1e-6
    assert sorted(rows) == sorted(mixing.mixed_documents(spark, sf_dir).collect())


def test_a_large_source_meets_its_target(spark):
    # made-up rows: one source holds most of them, others are small, empty or null
    rows = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "b").when(F.col("id") % 2 == 0, "é")
        .when(F.col("id") % 9 == 0, None).otherwise("a").alias("source"),
        F.when(F.col("id") % 3 > 0, F.col("id") % 7).otherwise(3).alias("size"), F.lit("x").alias("target"))
    rows = rows.union(spark.createDataFrame([(70_000, "", None, "x")], rows.schema))
    mixed = mixing.mix_sources(rows)
    sums = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"),
                                       F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    want = expected_targets({r.source: r["size"] or 0 for r in sums})
    for r in sums:
        assert r.target == pytest.approx(want[r.source])
        assert (r.taken or 0) == pytest.approx(r.target, rel=0.03)
    assert mixing.repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_word_counts_odd_rows_and_empty_table(spark):
    texts = [None, "", " ", "a", " a\x0bb\n", "é\xa0ß\x85 c", "w " * 300_000, "x" * 500_000, "\x1ca \x00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n for r in rows.select("doc_id", mixing.word_count(F.col("text")).alias("n")).collect()}
    assert got == {i: len(words(t)) for i, t in enumerate(texts)}
    table = spark.createDataFrame([(1, "a", 4), (1, "a", 4), (None, "a", 4)],
                                  "doc_id long, source string, size long")
    taken = {r.doc_id: r.copies for r in mixing.mix_sources(table).collect()}
    assert set(taken.values()) <= {1, 2} and mixing.mix_sources(table).count() == 3
    assert mixing.mix_sources(table.limit(0)).collect() == []
