import hashlib
import random

from spendlens.llm import repeated_substrings
from spendlens.llm.repeated_substrings import (LENGTH, documents_without_repeated_substrings,
                                               remove_repeated_substrings)
from tests.llm.brute import documents


def expected(texts: dict) -> dict:
    """Document by document in id order, with a set of all earlier strings."""
    seen, out = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone, own = bytearray(len(text)), set()
        for at in range(len(text) - LENGTH + 1):
            part = text[at:at + LENGTH]
            own.add(part)
            if part in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
        seen |= own
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[i] = (len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_whole_table(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = documents_without_repeated_substrings(spark, sf_dir).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    want = expected(texts)
    assert {i: (got.get(i), w) for i, w in want.items() if got.get(i) != w} == {} and len(got) == len(want)


def test_texts_that_differ_within_an_anchor_are_kept(spark):
    # made-up strings with two changed bytes, at places where a sum of eight-byte words can balance them
    texts = ["ieqh524yng5by1a2rogubbb8ayn1b7o259owoo3sb09glshv61", "ieqh524yng5by1a2rogubbb8ayn1b7o259oaoo3sb09glsh461"]
    rng = random.Random(1)
    for _ in range(300):
        text = bytearray(rng.choices(b"abcdefghijklmnop0123456789", k=50))
        texts.append(text.decode())
        place, by = rng.randrange(37), rng.choice([1, -1])
        text[place] += by
        text[place + 12] -= by
        texts.append(text.decode())
    rows = remove_repeated_substrings(documents(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in rows} == dict(enumerate(texts))


def test_hot_anchors_in_small_memory_and_whole_characters(spark, monkeypatch):
    rng = random.Random(5)
    passage = "é" * 7 + "".join(rng.choices("abcdefgh ü", k=90))
    texts = ["".join(rng.choices("xyz ñ", k=rng.randrange(40))) + passage + "".join(rng.choices("xyz ñ", k=40))
             for _ in range(400)]
    want = expected(dict(enumerate(texts)))
    monkeypatch.setattr(repeated_substrings, "_AT_ONCE", 50)
    batches = {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    for name, value in batches.items():
        spark.conf.set(name, value)
    try:
        rows = remove_repeated_substrings(documents(spark, texts)).collect()
        whole = remove_repeated_substrings(documents(spark, texts), as_text=True).collect()
    finally:
        for name in batches:
            spark.conf.unset(name)
    kept = {r.doc_id: bytes(r.kept) for r in rows}
    assert {i: hashlib.sha256(k).hexdigest() for i, k in kept.items()} == {i: w[3] for i, w in want.items()}
    assert {r.doc_id: r.text for r in whole} == {i: k.decode(errors="ignore") for i, k in kept.items()}


def test_odd_texts(spark):
    rng = random.Random(9)

    def text(n, letters="abcdefgh é"):
        return "".join(rng.choices(letters, k=n))

    shared = text(49), text(50), text(51), text(400)
    texts = [None, "", shared[0], shared[1], shared[1], shared[0] + "x", "y" + shared[2] + "z"]
    texts += [text(rng.randrange(60)) + rng.choice(shared) + text(rng.randrange(60)) for _ in range(60)]
    texts += ["ab" * 40, "ba" * 90, "a" * 49, "a" * 49, "a" * 300, text(700_000), shared[3][100:] * 3, text(120, "ab")]
    texts.append(texts[-3][520_000:530_000])
    rows = remove_repeated_substrings(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}
    want = expected(dict(enumerate(texts)))
    assert {i: (got.get(i), w) for i, w in want.items() if got.get(i) != w} == {}
    assert remove_repeated_substrings(documents(spark, ["a"]).limit(0)).collect() == []
