import random

from pyspark.sql import functions as F

import corpus_pipeline
from spendlens.llm import near_duplicates
from spendlens.llm.common import read_documents, stored
from spendlens.llm.packing import SEQUENCE_TOKENS


def test_every_stage_takes_effect_and_keeps_the_columns(spark, sf_dir):
    docs = read_documents(spark, sf_dir)
    columns, sizes = docs.columns, [(docs.count(), docs.agg({"n_chars": "sum"}).first()[0])]
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
        assert docs.columns == columns
        sizes.append((docs.count(), docs.agg({"n_chars": "sum"}).first()[0]))
        if len(sizes) == 2:
            good = labels.filter("quality = 1")
            assert docs.join(good, "doc_id").count() >= 0.97 * good.count()
            assert docs.join(labels.filter("quality = 0"), "doc_id").count() <= 5
        if len(sizes) == 3:
            copies = near_duplicates.near_duplicates(docs).filter("not kept").count()
            assert copies >= 0.9 * near_duplicates.near_duplicates(before).filter("not kept").count() > 0
        before = docs
    assert all(after[1] < before[1] for before, after in zip(sizes, sizes[1:]))
    assert [n for n, _ in sizes[1:3]] == [sizes[1][0]] * 2 and sizes[3][0] < sizes[2][0]
    assert docs.filter("text = ''").count() <= read_documents(spark, sf_dir).filter("coalesce(text, '') = ''").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.filter(f"offset + length > {SEQUENCE_TOKENS}").count() == 0


def test_repeated_rows_and_rows_without_id(spark, sf_dir):
    rng = random.Random(4)

    def text():
        return "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(12))

    # words made up for the test
    twice, nameless, other = text(), text(), text()
    rows = [(7, twice), (7, twice), (7, twice), (None, nameless), (None, other), (None, twice), (9, text()), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    good = corpus_pipeline.keep_good_documents(
        spark, spark.read.parquet(f"{sf_dir}/documents.parquet").select(docs.columns).limit(400).union(docs), sf_dir)
    assert good.columns == docs.columns and good.filter(F.col("text") == twice).count() in (0, 4)
    # whole copies are left to the next stage, or dropped where nothing else is left of them
    found = corpus_pipeline.remove_repeated_passages(spark, docs, sf_dir).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in found) == sorted((str(i), t or "") for i, t in rows)
    found = corpus_pipeline.remove_repeated_substrings(spark, docs, sf_dir).collect()
    assert sorted(str(r.doc_id) for r in found) == ["7", "8", "9", "None", "None"]
    texts = [r.text for r in found]
    assert texts.count(twice) == texts.count(nameless) == texts.count(other) == 1
    quoting = spark.createDataFrame(
        [(1, twice, "en", "made up", 1), (2, twice[:twice.index("\n", 500) + 1] + nameless, "en", "made up", 1)], docs.schema)
    left = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, quoting, sf_dir).collect()}
    assert left == {1: twice, 2: nameless}
    found = stored(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf_dir), "stage")
    assert sorted(str(r.doc_id) for r in found.collect()) == ["7", "8", "9", "None", "None"]
    assert {r.text for r in found.collect()} == {t for _, t in rows}
    packed = corpus_pipeline.pack_sequences(spark, found, sf_dir).collect()
    assert {r.doc_id for r in packed} >= {7, 9, None}
    assert sum(r.doc_id is None for r in packed) == 2
