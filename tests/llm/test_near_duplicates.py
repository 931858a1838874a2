import random

import numpy as np
import pytest

from spendlens.llm.components import connected_components
from spendlens.llm.near_duplicates import (CHUNKS, DISTANCE, allowed_errors, near_duplicate_documents,
                                           near_duplicates)
from spendlens.llm.words import shingle_sets
from tests.llm.brute import component_of, documents, shingle_links


def check(rows, texts):
    sets, links = shingle_links(texts)
    part = component_of(texts, links)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), part[i], part[i] == i) for i in texts}


def test_whole_table_matches_all_pairs(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    check(near_duplicate_documents(spark, sf_dir).collect(), texts)


def test_odd_texts_and_a_large_group_of_near_copies(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(80)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "\x1cone", "é " * 3, "word " * 30_000]
    for _ in range(150):
        own = list(base)
        own[rng.randrange(80)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    texts += texts[-20:]
    check(near_duplicates(documents(spark, texts)).collect(), dict(enumerate(texts)))


def test_repeated_ids_and_empty_table(spark):
    rows = documents(spark, ["a b c", "a b c", "d"])
    twice = near_duplicates(rows.union(rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in twice) == [(0, 0)] * 2 + [(1, 0)] * 2 + [(2, 2)] * 2
    assert near_duplicates(rows.limit(0)).collect() == []


def test_no_pair_within_the_distance_is_missed():
    errors = allowed_errors(CHUNKS, DISTANCE)
    assert sum(e + 1 for e in errors) == DISTANCE + 1


def test_long_texts_are_hashed_like_short_ones():
    text = b" ".join(b"w%d" % (i * i % 9973) for i in range(400_000))
    whole = shingle_sets([text])[0]
    head = shingle_sets([text[:text.index(b" ", 5000)]])[0]
    assert np.isin(head, whole).all() and len(whole) > len(head)


@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(40)], [(0, 0)], [],
                                   [(i, 100) for i in range(50)] + [(200, 201), (201, 5)]])
def test_components(spark, links):
    found = {r.id: r.component_id for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    want = component_of({n for pair in links for n in pair}, links)
    assert found == {n: c for n, c in want.items() if n != c}
