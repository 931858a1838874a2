"""Log-probabilities of texts under an n-gram model learnt from the corpus.

The model is a weighted automaton. Its states are the n-grams seen in training,
its arcs their probabilities, and a failure arc leads from every state to the
one with the first word dropped, at the cost of the probability left for words
not seen there.

Every n-gram of the training texts counts, however rare, so the automaton grows
with the corpus and no task can hold it. Texts are therefore scored in blocks of
bounded size. Each block sends the hashes of its n-grams to the ranges of hashes
they fall in, where the counts of all blocks are added up, and gets back the
totals of just these n-grams: the arcs and failure arcs that its texts can use.

Probabilities are smoothed with those of the shorter n-gram as a prior worth
``PRIOR`` occurrences, down to add-one counts of single words, so that they sum
to one in every state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import as_bytes, id_and_text, read_documents, record_batch, stored
from spendlens.llm.words import mix, random_values, word_hashes

ORDER = 3
PRIOR = 3.0
HASH_BITS = 56  # two of a trillion n-grams are taken for one with a chance of 1 in 70,000
BLOCK_BYTES = 4 << 20  # of text; a longer text is a block of its own
RANGE_TOKENS = 500_000  # for each range of hashes
_END, _FACTOR = random_values(2, 4) | np.uint64(1)  # the end of a text counts as a word
_TEXTS = pa.schema([("doc_id", pa.int64()), ("training", pa.bool_()), ("text", pa.binary())])


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each text, its end included, and for every token the
    hashes of the n-grams that end there, by order. Hashes of single words are
    odd, those of longer n-grams even, and 0 where the text has too few words.
    They have ``HASH_BITS`` bits, since most of what blocks send is hashes."""
    words, lengths = word_hashes(texts)
    words = np.insert(words, np.cumsum(lengths), _END)
    lengths = lengths + 1
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.zeros((ORDER, len(words)), dtype=np.uint64)
    gram, cut = words, np.uint64(64 - HASH_BITS)
    found[0] = (gram >> cut) | np.uint64(1)
    for k in range(1, ORDER):
        gram = np.concatenate([gram[:1], mix(gram[:-1] * _FACTOR + words[1:])])
        found[k] = np.where(place < k, 0, (gram >> cut) & ~np.uint64(1))
    return lengths, found


def log_chances(counts: np.ndarray, found: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """Log10 probability of every token on a walk from left to right, by the
    longest order used, given the training counts of the n-grams that end there.

    An n-gram that was seen has seen beginnings, so the state in which the walk
    reaches a token is known from the counts alone, and the step from it can be
    taken for all tokens at once: the arc of the word if there is one, or else the
    failure arc and whatever the shorter state does.
    """
    step = np.empty(counts.shape)
    step[0] = (counts[0] + 1) / (total + distinct + 1)
    for k in range(1, len(counts)):
        state = np.concatenate([[0], counts[k - 1, :-1]])  # how often it was reached in training
        arc = (counts[k] + PRIOR * step[k - 1]) / (state + PRIOR)
        exists = found[k] != 0  # a text's first words have no longer state to leave
        failure = np.where(exists, PRIOR / (state + PRIOR), 1.0)
        step[k] = np.where(exists & (counts[k] > 0), arc, failure * step[k - 1])
    return np.log10(step)


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, byte by byte of all of them, so that high zeros vanish."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    raw = pa.decompress(data, size * 8, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, size).T).view(np.uint64).ravel()


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block, with its compressed texts."""
    schema = pa.schema([("block", pa.int64()), ("tokens", pa.int64()), ("trained", pa.int64()), ("texts", pa.binary())])
    block, rows, size = TaskContext.get().partitionId() << 33, [], 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _TEXTS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(record_batch(zip(*rows), _TEXTS))
        lengths = word_hashes([text for _, _, text in rows])[1] + 1
        trained = lengths[[training for _, training, _ in rows]].sum()
        return record_batch([[block], [lengths.sum()], [trained], [sink.getvalue().to_pybytes()]], schema)

    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2))):
            if rows and size + len(row[2]) > BLOCK_BYTES:
                yield packed()
                block, rows, size = block + 1, [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield packed()


def _read_block(data: bytes) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's texts, their lengths, their n-grams, and the distinct ones of
    these with the place of each n-gram among them."""
    texts = pa.ipc.open_stream(data).read_all()
    lengths, found = grams(texts["text"].to_pylist())
    return texts, lengths, found, *np.unique(found, return_inverse=True)


def _edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2^``bits`` ranges of hashes begins in sorted ``keys``."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(HASH_BITS - bits)
    return np.append(np.searchsorted(keys, starts), len(keys))


def _count(blocks: DataFrame, bits: int) -> DataFrame:
    """Each block's distinct n-grams and their training counts, by range."""
    schema = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("size", pa.int64()),
                        ("keys", pa.binary()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts, lengths, found, keys, at = _read_block(data.as_py())
                training = np.repeat(texts["training"].to_numpy(), lengths)
                counts = np.bincount(at.reshape(found.shape)[:, training].ravel(), minlength=len(keys))
                edges = _edges(keys, bits).tolist()
                rows = [(i, block, b - a, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b]))
                        for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield record_batch(zip(*rows), schema)

    return blocks.select("block", "texts").mapInArrow(
        run, "range long, block long, size long, keys binary, counts binary")


def _add_up(table: pa.Table) -> pa.Table:
    """For each block the totals of the n-grams it sent to one range, in their
    order. The first row also has the number of different training words."""
    rows = table.to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(r["keys"], r["size"]), dtype=np.uint64) for r in rows])
    counts = np.concatenate([_unpacked(r["counts"], r["size"]) for r in rows]).astype(np.int64)
    distinct, at = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(totals, at, counts)
    words = int(((distinct & np.uint64(1) == 1) & (totals > 0)).sum())
    ends = np.cumsum([r["size"] for r in rows])
    return pa.table({
        "block": table["block"], "range": table["range"], "size": table["size"],
        "totals": pa.array([_packed(part) for part in np.split(totals[at], ends[:-1])], pa.binary()),
        "words": pa.array([words] + [0] * (len(rows) - 1), pa.int64())})


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Per text: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, add-one) and ``score`` (the
    automaton), both log10 probabilities. The model is learnt from the texts for
    which ``training``, a condition on ``doc_id``, holds. A text without words
    has only its end."""
    texts = id_and_text(docs).select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text")
    blocks = stored(texts.mapInArrow(_in_blocks, "block long, tokens long, trained long, texts binary"), "text_blocks")
    tokens, total = (n or 0 for n in blocks.agg(F.sum("tokens"), F.sum("trained")).first())
    bits = max(1, (tokens // RANGE_TOKENS).bit_length())
    totals = stored(_count(blocks, bits).groupBy("range").applyInArrow(
        _add_up, "block long, range long, size long, totals binary, words long"), "gram_totals")
    distinct = totals.agg(F.sum("words")).first()[0] or 0

    def run(block: pa.Table, replies: pa.Table) -> pa.Table:
        texts, lengths, found, _, at = _read_block(block["texts"][0].as_py())
        parts = replies.sort_by("range").select(["totals", "size"]).to_pylist()
        counts = np.concatenate([_unpacked(p["totals"], p["size"]) for p in parts]).astype(np.int64)
        counts = counts[at.reshape(found.shape)]
        logs = log_chances(counts, found, total, distinct)
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(lengths), total, np.int64)),
            "base_score": pa.array(np.add.reduceat(logs[0], starts)),
            "score": pa.array(np.add.reduceat(logs[-1], starts))})

    return blocks.select("block", "texts").groupBy("block").cogroup(totals.drop("words").groupBy("block")).applyInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    """Whether a document is kept out of the training corpus."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability, learnt from those not held out."""
    return score(read_documents(spark, data_dir), ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
