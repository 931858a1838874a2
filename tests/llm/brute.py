"""Plain-Python helpers that the tests compare operators with."""

from __future__ import annotations

from collections import defaultdict


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of bytes other than ASCII white space."""
    return (text or "").encode().lower().split()


def documents(spark, texts, **extra):
    """A documents table of made-up texts with ids 0, 1, ... and odd columns."""
    rows = [(i, t, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, key string")


def component_of(nodes, links) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingle_links(texts: dict) -> tuple[dict, list]:
    """Shingle sets, and all pairs with a similarity of 0.75 or more."""
    sets, holders = {}, defaultdict(list)
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    shared = defaultdict(int)
    for i, own in sets.items():
        for s in own:
            for other in holders[s]:
                shared[other, i] += 1
            holders[s].append(i)
    return sets, [(a, b) for (a, b), n in shared.items()
                  if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
