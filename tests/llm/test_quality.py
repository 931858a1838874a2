import zlib

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.quality import (ACCEPT_FROM, accepted, features, fit, log_count_ratios,
                                   packed, quality_scores, score_column, unpacked)
from tests.llm.brute import documents


def test_held_out_accuracy(spark, sf_dir):
    rows = {r.doc_id: r for r in quality_scores(spark, sf_dir).collect()}
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality is not null").collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    held = [r for r in labels if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all(rows[r.doc_id].held_out for r in held) and len(held) > 40
    right = np.mean([rows[r.doc_id].predicted == r.quality for r in held])
    assert right >= 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= ACCEPT_FROM) for r in rows.values())


def test_odd_texts_get_a_score(spark):
    # made-up texts: plain sentences are good, symbol noise is not
    good, bad = [b"the cat sat on the mat %d" % i for i in range(40)], [b"$$ ## %d !!" % i for i in range(40)]
    model = fit([packed(features(t)) for t in good + bad], [True] * 40 + [False] * 40)
    texts = [None, "", "the mat", "$$ !!", "the cat " * 300_000]
    rows = documents(spark, texts).withColumn("score", score_column(model, F.col("text")))
    scores = {r.doc_id: r.score for r in rows.collect()}
    assert len(scores) == 5 and scores[0] == scores[1]
    assert min(scores[2], scores[4]) > 0.5 > scores[3]
    assert {r.doc_id for r in accepted(documents(spark, texts), model).collect()} >= {2, 4}
    assert accepted(documents(spark, texts).limit(0), model).collect() == []


def test_labels_of_one_kind_or_none():
    assert abs(fit([], []).score(b"any") - 0.5) < 1e-9
    assert fit([packed(features(b"a")), packed(features(b"b"))], [True, True]).score(b"any") == 0.75


def test_features_are_the_distinct_grams():
    assert features(b"").tolist() == [] and len(features(b"aaaa")) == 4
    assert features(b"ab" * 2_000_000).tolist() == features(b"ababab").tolist()
    rows = [packed(features(b"ab")), packed(features(b"ac"))]
    ratios = log_count_ratios(rows, np.array([True, False]))
    assert ratios[features(b"a")[0]] == 0 and ratios.max() > 0 > ratios.min()


def test_packed_features_stay_small():
    draw = np.random.default_rng(1)
    for length in (0, 3, 2_000, 40_000, 3_000_000):
        found = features(draw.integers(0, 256, length, dtype=np.uint8).tobytes())
        assert len(packed(found)) <= 1 << 15 and np.array_equal(unpacked(packed(found)), found)
