import hashlib

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.fingerprints import (document_fingerprints, edited_fingerprints, fingerprint,
                                        following, likeness)
from tests.llm.brute import documents


def check(rows, texts):
    rows, ids = {r.doc_id: r for r in rows}, sorted(texts)
    assert sorted(rows) == ids
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, half = texts[i] or "", len(texts[i] or "") // 2
        edited = text[:len(text) - half] + (texts[after] or "")[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (
            len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= min(rows[i].near_edited, rows[i].near_next)
        assert max(rows[i].near_edited, rows[i].near_next) <= 1
        if text == (texts[after] or ""):
            assert rows[i].near_next == 1 and rows[i].fingerprint == rows[after].fingerprint
        if text == edited:
            assert rows[i].near_edited == 1
    return rows


def test_whole_table(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = check(document_fingerprints(spark, sf_dir).collect(), texts)
    long = [rows[i] for i in texts if len(texts[i] or "") > 1000]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.95


def test_odd_texts(spark):
    texts = [None, "", " \n", "a", "a", "é 😀", "a b c d e f", "x y " * 5000, "x y " * 5000, "same " * 40]
    check(edited_fingerprints(documents(spark, texts)).collect(), dict(enumerate(texts)))
    assert edited_fingerprints(documents(spark, ["a"]).limit(0)).collect() == []
    one = edited_fingerprints(documents(spark, ["only one text"])).collect()
    assert len(one) == 1 and one[0].near_next == 1


def test_order_and_repetition_count(spark):
    words = [f"w{i}" for i in range(400)]
    text, moved = " ".join(words), " ".join(words[200:] + words[:200])
    changed = " ".join(w if i % 40 else "new" for i, w in enumerate(words))
    pairs = [(text, text), (text, changed), (text, moved), (text, text.upper()),
             ("a b c d e " * 4, "a b c d e " * 9)]
    got = spark.createDataFrame(pairs, "a string, b string").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    same, some, order, other, repeats = (r.near for r in got)
    assert same == 1 > some > other == 0 and 0 < order < 0.8 and 0 < repeats < 1


def test_following_ids(spark):
    ids = [5, -3, 900, 7, 10**15, 0]
    rows = following(spark.createDataFrame([(i,) for i in ids], "doc_id long")).collect()
    order = sorted(ids)
    assert {r.doc_id: r.next_id for r in rows} == dict(zip(order, [*order[1:], order[0]]))


def test_order_counts_in_short_texts(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(" ".join(f"{w}x{n}" for w in words), " ".join(f"{w}x{n}" for w in words[30:] + words[:30]))
            for n in range(50)]
    near = spark.createDataFrame(rows, "a string, b string").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"))
    assert 0.25 < near.agg(F.avg("near")).first()[0] < 0.5


def test_repeated_ids_give_a_row_each(spark):
    rows = [(1, "one two three four five six")] * 4 + [(2, "a b c d e f g")] * 3 + [(2, "other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = edited_fingerprints(docs).collect()
    assert sorted(r.doc_id for r in got) == [1] * 4 + [2] * 4
    assert len({r.edited_sha256 for r in got if r.doc_id == 1}) == 1
    edited = {r.edited_sha256 for r in got if r.doc_id == 2}
    assert edited == {hashlib.sha256((t[:len(t) - len(t) // 2] + rows[0][1][:len(t) // 2]).encode()).hexdigest()
                      for t in ("a b c d e f g", "other text")}
