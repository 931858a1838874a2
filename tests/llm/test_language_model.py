import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import language_model as lm
from tests.llm.brute import documents, words


def expected(text: list, seen: Counter, total: int, distinct: int) -> float:
    """Token by token, from plain counts of all n-grams."""
    score = 0.0
    for i in range(len(text)):
        chance = (seen[tuple(text[i:i + 1])] + 1) / (total + distinct + 1)
        for k in range(1, min(i + 1, lm.ORDER)):
            gram = tuple(text[i - k:i + 1])
            chance = (seen[gram] + lm.PRIOR * chance) / (seen[gram[:-1]] + lm.PRIOR)
        score += math.log10(chance)
    return score


def test_scores_of_the_whole_table(spark, sf_dir):
    texts = {r.doc_id: words(r.text) + [b""]
             for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    seen = Counter(w for i, t in texts.items() if i not in held for w in t)
    all_grams = Counter(tuple(t[i:i + k]) for d, t in texts.items() if d not in held
                        for k in range(1, lm.ORDER + 1) for i in range(len(t) - k + 1))
    total = sum(seen.values())
    rows = lm.document_scores(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = texts[r.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id in held, len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(expected(own, all_grams, total, len(seen)), rel=1e-9)
    new = [r for r in rows if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def automaton(texts: list, total: int, distinct: int) -> tuple[dict, dict]:
    """Arcs (state and word to log-probability and next state) and failure arcs
    (state to weight and shorter state) of a model of the given texts."""
    seen = Counter(tuple(t[i:i + k]) for t in texts for k in range(1, lm.ORDER + 1) for i in range(len(t) - k + 1))

    def chance(gram):
        if len(gram) == 1:
            return (seen[gram] + 1) / (total + distinct + 1)
        return (seen[gram] + lm.PRIOR * chance(gram[1:])) / (seen[gram[:-1]] + lm.PRIOR)

    def state(gram):
        gram = gram[-lm.ORDER + 1:]
        while gram and not seen[gram]:
            gram = gram[1:]
        return gram

    arcs = {(g[:-1], g[-1]): (math.log10(chance(g)), state(g)) for g in seen}
    failures = {g: (math.log10(lm.PRIOR / (seen[g] + lm.PRIOR)), g[1:]) for g in seen if len(g) < lm.ORDER}
    return arcs, failures


def test_scores_equal_a_walk_through_the_automaton(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefgh", weights=range(1, 9), k=rng.randrange(12))) for _ in range(80)]
    own = [words(t) + [b""] for t in texts]
    seen = Counter(w for t in own[:50] for w in t)
    total, distinct = sum(seen.values()), len(seen)
    arcs, failures = automaton(own[:50], total, distinct)
    unseen = math.log10(1 / (total + distinct + 1)), ()
    rows = {r.doc_id: r.score for r in lm.score(documents(spark, texts), F.col("doc_id") < 50).collect()}
    for i, text in enumerate(own):
        score, state = 0.0, ()
        for word in text:
            while (state, word) not in arcs and state:
                weight, state = failures[state]
                score += weight
            weight, state = arcs.get((state, word), unseen)
            score += weight
        assert rows[i] == pytest.approx(score, rel=1e-9)


def test_probabilities_sum_to_one_in_every_state():
    texts = [b"a b a b c", b"a b c", b"b c a b", b"a a", b"", b"rare a b words"]
    seen = Counter(lm.grams(texts)[1].ravel().tolist())
    vocabulary = sorted({w for t in texts for w in t.split()})
    total, distinct = sum(len(t.split()) + 1 for t in texts), len(vocabulary) + 1

    def chance(history, word=None):
        """Of a word after the history, or of its end."""
        found = lm.grams([b" ".join([*history, word] if word else history)])[1]
        counts = np.array([[seen[g] if g else 0 for g in row] for row in found.tolist()])
        return 10 ** lm.log_chances(counts, found, total, distinct)[-1][len(history)]

    for history in ([], [b"a"], [b"a", b"b"], [b"c", b"a", b"b"], [b"b", b"c"], [b"rare"], [b"new"]):
        known = sum(chance(history, w) for w in vocabulary) + chance(history)
        assert known + chance(history, b"unseen") == pytest.approx(1)


def test_rare_ngrams_count_in_a_large_corpus(spark):
    texts = ["common words " * 300_000, "seldom heard phrase", "seldom heard phrase", "phrase heard seldom"]
    rows = {r.doc_id: r for r in lm.score(documents(spark, [*texts, texts[1]]), F.col("doc_id") < 3).collect()}
    assert rows[4].base_score == pytest.approx(rows[3].base_score)
    assert rows[4].score > rows[3].score + 5 and rows[4].score > rows[4].base_score + 5


def test_odd_texts_and_no_training_text(spark):
    docs = documents(spark, [None, "", "x", "x " * 200_000])
    rows = {r.doc_id: r for r in lm.score(docs, F.lit(False)).collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == 1 and rows[3].n_tokens == 200_001
    assert all(r.n_known == 0 and r.score == 0 for r in rows.values())
    assert lm.score(docs.limit(0), F.lit(True)).collect() == []
