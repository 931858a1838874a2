import numpy as np

from spendlens.llm import embedding_duplicates as ed
from tests.llm.brute import component_of

SCHEMA = "vec_id long, embedding array<double>, label int, h1 string, block int"


def expected(rows):
    """All pairs, by cosine."""
    usable = {}
    for r in rows:
        v = r["embedding"]
        if r["label"] is None or not v or any(c is None or not np.isfinite(c) for c in v) or not any(v):
            continue
        v = np.array(v, dtype=np.float64)
        usable.setdefault((r["label"], len(v)), []).append((r["vec_id"], v / np.linalg.norm(v)))
    links = []
    for group in usable.values():
        x = np.stack([v for _, v in group])
        links += [(group[i][0], group[j][0]) for i, j in zip(*np.nonzero(np.triu(x @ x.T >= ed.COSINE, 1)))]
    part = component_of([r["vec_id"] for r in rows], links)
    n = {i: 0 for i in part}
    for a, b in links:
        n[a] += 1
        n[b] += 1
    return {i: (n[i], part[i], part[i] == i) for i in part}


def result(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_whole_table(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    assert result(ed.near_duplicate_embeddings(spark, sf_dir)) == expected([r.asDict() for r in rows])


def test_odd_vectors_and_labels_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ed, "BLOCK", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * (0.05 + 0.3 * (i % 5 == 0))).tolist() for i in range(260)]
    vectors += vectors[:20] + [vectors[0]] * 30 + [[2 * c for c in vectors[1]], [-c for c in vectors[1]]]
    odd = [None, [], [0.0] * 8, [None, 1.0], [float("nan")] * 8, [float("inf")] * 8, [1.0], [2.0], [1e200] * 8]
    data = [(i, v, 1 if i % 7 else 2, "x", 0) for i, v in enumerate(vectors + odd)]
    data += [(10_000 + i, vectors[0], None, None, None) for i in range(3)]
    rows = [dict(zip(("vec_id", "embedding", "label"), d)) for d in data]
    rows[-4]["embedding"] = [1.0] * 8  # the same direction, without overflow
    assert result(ed.near_duplicates(spark.createDataFrame(data, SCHEMA))) == expected(rows)


def test_empty_table(spark):
    assert result(ed.near_duplicates(spark.createDataFrame([], SCHEMA))) == {}
