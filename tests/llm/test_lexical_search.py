import math
import random
import re
from collections import Counter

from spendlens.llm import lexical_search
from tests.llm.brute import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def ranked(docs, items, top=10):
    """Every document scored for every item; both are lists of (id, text)."""
    counted = [(i, terms(t)) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(map(bool, sizes)), sum(sizes)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc_id, own), size in zip(counted, sizes):
            score = 0
            for t, times in terms(text).items():
                if t in own:
                    m = 25 + 75 * size * n_docs // n_terms
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                    score += times * w * (10 ** 9 * own[t] // (1000 * own[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_whole_table_matches_scoring_every_document(spark, sf_dir):
    def read(table):
        return [tuple(r) for r in spark.read.parquet(f"{sf_dir}/{table}.parquet")
                .select("doc_id" if table == "documents" else "item_id", "text").collect()]

    assert sorted(map(tuple, lexical_search.ranked_documents(spark, sf_dir).collect())) == \
        ranked(read("documents"), read("benchmark"))


def items_of(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "item_id long, text string, doc_id long")


def test_copies_ties_common_words_and_several_blocks(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary[:rng.choice([5, 50, 300])], k=rng.randrange(1, 60)))
             for _ in range(1500)]
    texts += ["the same w7 w8 text"] * 700 + ["the w1"] * 300
    asked = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 30))) for _ in range(40)]
    asked += ["the", "same w8 w8", "w0 " * 50]
    want = ranked(list(enumerate(texts)), list(enumerate(asked)))
    docs, items = documents(spark, texts), items_of(spark, asked)
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == want
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", 200)
    monkeypatch.setattr(lexical_search, "SLAB_CELLS", 2000)
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == want


def test_odd_texts_repeated_rows_and_empty_tables(spark):
    texts = [None, "", " .,", "Ab-ÄB é9", "ab", "AB", "\x00x\x7fx", "z" * 200_000, "a b " * 100_000]
    asked = [None, "", "...", "ab äb", "x", "z" * 200_000, "nowhere", "b " * 5000]
    docs, items = documents(spark, texts), items_of(spark, asked)
    want = ranked(list(enumerate(texts)), list(enumerate(asked)))
    assert sorted(map(tuple, lexical_search.search(docs, items.union(items)).collect())) == want
    twice = lexical_search.search(docs.union(docs), items.filter("item_id = 3"), top=3).collect()
    assert [r["rank"] for r in sorted(twice)] == [1, 2, 3] and len({r.doc_id for r in twice}) == 2
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
