import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm.packing import (END_OF_DOCUMENT, SEQUENCE_TOKENS, pack_documents, packed_documents,
                                   plan, slots)
from spendlens.llm.tokens import (FragmentCodec, default_vocabulary, encode_and_decode,
                                  encoded_documents, read_vocabulary)
from tests.llm.brute import documents

# Made up: white space of all kinds, quotes, digits, special tokens, many scripts.
ODD_TEXTS = [None, "", " ", "  \n\n a", "a  b　\n\tc ", "don't DON'T '' 's", "x\x1c y\x85 z",
             "<|endoftext|> a <|endoftext|>b\n<|endoftext|>", "日本語 テキスト\r\n\r\n  end", "é́ 😀😀 ",
             "1234567 89.10  ", "\n\n\nT", "a" * 5000, "the cat " * 3000, ".\n \n.", "   x"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


def test_fragments_encode_like_the_whole_text(tokenizer):
    coder, rng = FragmentCodec(read_vocabulary(default_vocabulary())), random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "'s", "'", "a", "The", "é", "12", ".", "!?",
             "<|endoftext|>", "\x1c", "\x85", "😀", "ing"]
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(5000)]
    for text, ids in zip(texts, coder.encode([t.encode() for t in texts])):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
        assert coder.decode(ids) == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_encoded_table(spark, sf_dir, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = encoded_documents(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest())


def test_round_trip_of_odd_texts(spark):
    rows = encode_and_decode(documents(spark, ODD_TEXTS), read_vocabulary(default_vocabulary()))
    assert {r.doc_id: r.decoded for r in rows.collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert encode_and_decode(documents(spark, ["a"]).limit(0),
                             read_vocabulary(default_vocabulary())).collect() == []


def check_packing(rows, texts, tokenizer, slack=1.02):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for i, pieces in by_doc.items():
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids + [END_OF_DOCUMENT]
        at = 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            own = np.array(ids[at:at + r.length], "<u4")
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(own.tobytes()))
            assert k == 0 or r.length == SEQUENCE_TOKENS
            at += r.length
        assert at == len(ids) and len(pieces) == -(-len(ids) // SEQUENCE_TOKENS)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= SEQUENCE_TOKENS
    least = sum(r.length for r in rows) / SEQUENCE_TOKENS
    assert len(by_sequence) <= slack * least + 1


def test_packed_table(spark, sf_dir, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    check_packing(packed_documents(spark, sf_dir).collect(), texts, tokenizer)


def test_packing_of_odd_texts(spark, tokenizer):
    texts = [*ODD_TEXTS, *["same text"] * 300, " a" * 1023, " a" * 1024, " a" * 2047]
    rows = pack_documents(documents(spark, texts), read_vocabulary(default_vocabulary())).collect()
    check_packing(rows, {i: t or "" for i, t in enumerate(texts)}, tokenizer)
    assert pack_documents(documents(spark, ["a"]).limit(0),
                          read_vocabulary(default_vocabulary())).collect() == []


def test_plan_uses_every_piece_once_and_exchanges_the_smallest():
    assert plan({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]
    rng = random.Random(1)
    counts = {rng.randrange(1, 1025): rng.randrange(1, 90) for _ in range(300)}
    used = defaultdict(int)
    for chosen, times in plan(counts):
        assert sum(chosen) <= SEQUENCE_TOKENS
        for length in chosen:
            used[length] += times
    assert used == counts
    assert slots([]).shape == (0, 4)
