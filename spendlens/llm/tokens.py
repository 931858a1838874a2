"""Byte-pair encoding of whole documents by forced-boundary splitting.

Some pairs of bytes occur inside no token of a vocabulary. No merge can ever
join the two, so a text may be cut between them and the fragments encoded one
by one; their ids, put one after the other, are those of the whole text.
Natural text repeats its fragments all the time, and a fragment met before
costs one look-up.

Cuts are made before white space only: the split pattern that runs before the
merges looks past a character only to see whether white space follows, so that
such a cut never changes how the text on either side is split.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import as_bytes, blocks, id_and_text, read_documents, record_batch

CACHED_FRAGMENTS = 400_000  # a full cache is emptied; it bounds a worker's memory
_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_WHITE_SPACE = np.frombuffer(_SPACES, np.uint8)
# The split that byte-level vocabularies of this kind are made for.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: the
    visible Latin-1 ones stand for themselves, the rest follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(0x100) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class FragmentCodec:
    """Encodes and decodes texts with the byte-level vocabulary in ``content``.

    Merges run in the order of the ids they make, as these vocabularies are
    numbered, and strings of added tokens in a text give their ids.
    """

    def __init__(self, content: str):
        spec, as_byte = json.loads(content), byte_of_character()
        ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in self.tokens])
        ranks = {token: i for token, i in ranks.items() if i not in added.values()}
        self.merges = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens=added)
        cuts = np.zeros((256, 256), dtype=bool)
        cuts[:, _WHITE_SPACE] = True
        cuts[_WHITE_SPACE] = False
        for token in self.tokens:
            inside = np.frombuffer(token, np.uint8)
            cuts[inside[:-1], inside[1:]] = False
        self.cuts = cuts.ravel()
        self.ends = frozenset(np.flatnonzero(cuts[:, _WHITE_SPACE].all(axis=1)).tolist())
        self.known: dict[bytes, bytes] = {}

    def fragments(self, text: bytes) -> list[bytes]:
        """``text`` in pieces that no token can reach across."""
        row = np.frombuffer(text, np.uint8).astype(np.uint16)
        at = (np.flatnonzero(self.cuts.take((row[:-1] << 8) | row[1:])) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *at], [*at, len(text)])] if text else []

    def merge(self, text: bytes) -> np.ndarray:
        """Token ids of a text taken in one piece."""
        return self.merges.encode_to_numpy(text.decode(), allowed_special="all").astype("<u4")

    def _learn(self, new: set[bytes]) -> None:
        """Encode new fragments, most of them in one text with certain cuts
        between them; token lengths tell where each fragment's ids end."""
        joined = [f for f in new if f[0] in _SPACES and f[-1] in self.ends]
        if joined:
            ids = self.merge(b"".join(joined))
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(f) for f in joined]))
            raw, at = ids.tobytes(), 0
            for fragment, end in zip(joined, ((ends + 1) * 4).tolist()):
                self.known[fragment] = raw[at:end]
                at = end
        for fragment in new.difference(joined):
            self.known[fragment] = self.merge(fragment).tobytes()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > CACHED_FRAGMENTS:
            self.known.clear()
        split = [self.fragments(t) for t in texts]
        self._learn(set().union(*split).difference(self.known))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, fragments)), "<u4") for fragments in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def codec(content: str) -> FragmentCodec:
    """The codec of a vocabulary, made once per Python worker."""
    return FragmentCodec(content)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` (token ids of the whole text) and ``decoded`` (the
    text made from these ids). ``vocabulary`` is the content of a tokenizer
    file. A null text is read as empty and has no ids."""
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())),
                        ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(content.value)
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for start, stop in blocks(texts):
                ids = coder.encode(texts[start:stop])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.array(np.concatenate(ids).astype(np.int32))
                yield record_batch([batch.column(0)[start:stop],
                                    pa.ListArray.from_arrays(pa.array(ends), flat),
                                    [coder.decode(i) for i in ids]], schema)

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    rows = encode_and_decode(read_documents(spark, data_dir),
                             read_vocabulary(path or default_vocabulary()))
    return rows.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
                       .alias("ids_sha256"),
                       F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
