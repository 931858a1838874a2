"""Ranked search: the documents that score highest for each of many texts.

A document's score for an item adds up, over the terms they share, how rare the
term is and how much of the document it makes up. The ranking is exact, though
most scores are never computed:

* Documents are laid out so that similar ones lie together: random hyperplanes
  cut the space of their term weights into cells, and the documents are sorted
  by cell over all tasks. Each term's posting list keeps this order and is cut
  into blocks of neighbours.
* A block stores a summary, for every term the largest weight that any of its
  documents has. A summary's score for an item is an upper bound of its
  documents' scores. A block is skipped only if this bound is lower than a score
  that enough documents are known to reach.
* A document is looked at in the list of the rarest term that it shares with the
  item, so a summary needs only the terms that are at least as common. Rare
  terms come first; they find the best documents, and most blocks of the common
  terms are then skipped.

Only terms of the items are indexed. Many items are searched in blocks, each
with one pass over the documents, so that what a task holds of them stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.common import id_and_text, read_documents, record_batch, stored, text_blocks
from spendlens.llm.words import random_values, word_hashes

TOP = 10
ITEM_TERMS = 1_000_000  # terms of all items that are searched at once
HYPERPLANES = 16
SLAB_DOCUMENTS, SLAB_CELLS = 2048, 8_000_000  # a task's documents at a time; times their terms
BLOCK_DOCUMENTS = 16
STEP = 4096  # summaries hold weights in steps of this size, rounded up

IS_TERM = np.array([chr(b).isalnum() if b < 0x80 else True for b in range(256)])
_VECTOR = "doc_id long, {} long, terms array<int>, {} array<int>"


@dataclass
class Items:
    """The terms of a block of items, numbered from the most common one, and of
    each item the numbers (ascending) and weights of its terms."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every distinct item and how often it has them."""
    schema = pa.schema([("item_id", pa.int64()), ("terms", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                hashes, ends = word_hashes(texts, IS_TERM)
                found = [np.unique(h, return_counts=True)
                         for h in np.split(hashes.view(np.int64), np.cumsum(ends)[:-1])]
                yield record_batch([batch.column(0)[start:start + len(texts)], *zip(*found)], schema)

    rows = id_and_text(items.select(F.col("item_id").alias("doc_id"), "text")).distinct()
    return rows.mapInArrow(run, "item_id long, terms array<long>, counts array<int>")


def _lists(flat: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32)))


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms and, of those in the vocabulary (sorted
    hashes), the places and counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                hashes, n = word_hashes(texts, IS_TERM)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                hit = words[at] == hashes
                pairs, counts = np.unique(np.repeat(np.arange(len(texts)), n)[hit] * len(words) + at[hit],
                                          return_counts=True)
                lengths = np.bincount(pairs // len(words), minlength=len(texts))
                yield record_batch([batch.column(0)[start:start + len(texts)], n,
                                    _lists(pairs % len(words), lengths), _lists(counts, lengths)], schema)

    return id_and_text(docs).mapInArrow(run, _VECTOR.format("n", "counts"))


def rarity(documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def weigh(vectors: DataFrame, numbers: np.ndarray, rarities: np.ndarray, documents: int,
          all_terms: int) -> DataFrame:
    """Counts of terms as weights, and the cell of each document.

    ``numbers`` renames the vocabulary's places, ``rarities`` goes by new names.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((numbers, rarities))
    schema = pa.schema([("doc_id", pa.int64()), ("cell", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("weights", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rare = shared.value
        bits = random_values(len(rare), 3)[:, None] >> np.arange(HYPERPLANES, dtype=np.uint64)
        sides = (bits & np.uint64(1)).astype(np.float32) * 2 - 1
        for batch in batches:
            if not len(batch):
                continue
            lengths = batch.column(2).value_lengths().to_numpy()
            terms, counts = number[_flat(batch.column(2))], _flat(batch.column(3)).astype(np.int64)
            size = 25 + 75 * batch.column(1).to_numpy() * documents // all_terms
            weights = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(size, lengths))
            order = np.lexsort((terms, np.repeat(np.arange(len(lengths)), lengths)))
            terms, weights = terms[order], weights[order]
            pull = (weights * rare[terms]).astype(np.float32)[:, None] * sides[terms]
            above = np.add.reduceat(pull, np.cumsum(lengths) - lengths, axis=0) > 0
            yield record_batch([batch.column(0), above @ (1 << np.arange(HYPERPLANES)[::-1]),
                                _lists(terms, lengths), _lists(weights, lengths)], schema)

    return vectors.filter(F.size("terms") > 0).mapInArrow(run, _VECTOR.format("cell", "weights"))


class Ranking:
    """The best documents met so far for each item."""

    def __init__(self, items: Items, top: int):
        self.items, self.top = items, top
        self.scores = np.zeros((len(items.ids), top), dtype=np.int64)
        self.docs = np.zeros((len(items.ids), top), dtype=np.int64)

    def offer(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Equal scores are ranked by document id."""
        scores, docs = np.append(self.scores[item], scores), np.append(self.docs[item], docs)
        best = np.lexsort((docs, -scores))[:self.top]
        self.scores[item], self.docs[item] = scores[best], docs[best]

    def read(self, docs: np.ndarray, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        """Rank documents, which lie next to similar ones; half of them at a time
        if they have too many different terms."""
        present = np.unique(terms)
        if len(docs) > 1 and (len(docs) > SLAB_DOCUMENTS or len(docs) * len(present) > SLAB_CELLS):
            half = len(docs) // 2
            cut = int(lengths[:half].sum())
            self.read(docs[:half], lengths[:half], terms[:cut], weights[:cut])
            self.read(docs[half:], lengths[half:], terms[cut:], weights[cut:])
            return
        rows, columns = np.repeat(np.arange(len(docs)), lengths), np.searchsorted(present, terms)
        table = np.zeros((len(docs), len(present)), dtype=np.int32)
        table[rows, columns] = weights
        steps = (-(-table // STEP)).astype(np.uint8)
        # the items' terms that these documents have, item by item
        items = self.items
        at = np.minimum(np.searchsorted(present, items.terms), len(present) - 1)
        here = np.flatnonzero(present[at] == items.terms)
        own, at, weight = np.searchsorted(items.starts, here, "right") - 1, at[here], items.weights[here]
        first = np.searchsorted(own, own)
        by_term = np.argsort(at, kind="stable")
        asked = np.searchsorted(at[by_term], np.arange(len(present) + 1))
        postings = rows[np.argsort(columns, kind="stable")]
        ends = np.cumsum(np.bincount(columns, minlength=len(present)))
        for term in range(len(present) - 1, -1, -1):
            entries = by_term[asked[term]:asked[term + 1]]
            if not len(entries):
                continue
            holders = postings[ends[term - 1] if term else 0:ends[term]]
            summaries = np.maximum.reduceat(steps[holders, :term + 1],
                                            np.arange(0, len(holders), BLOCK_DOCUMENTS), axis=0)
            spans = entries - first[entries] + 1
            begins = np.cumsum(spans) - spans
            parts = np.arange(spans.sum()) + np.repeat(first[entries] - begins, spans)
            bounds = np.add.reduceat(summaries[:, at[parts]] * (weight[parts] * STEP), begins, axis=1)
            reached = bounds >= np.maximum(self.scores[own[entries], -1], 1)
            for k in np.flatnonzero(reached.any(axis=0)):
                entry = entries[k]
                until = np.searchsorted(own, own[entry], "right")
                chosen = holders[np.repeat(reached[:, k], BLOCK_DOCUMENTS)[:len(holders)]]
                # documents with a rarer term of the item were looked at there
                rarer = table[chosen[:, None], at[entry + 1:until]].any(axis=1)
                chosen = chosen[~rarer]
                terms_up_to = slice(first[entry], entry + 1)
                scores = table[chosen[:, None], at[terms_up_to]] @ weight[terms_up_to]
                good = scores >= max(self.scores[own[entry], -1], 1)
                if good.any():
                    self.offer(own[entry], scores[good], docs[chosen[good]])


def search_block(docs: DataFrame, rows: list, top: int) -> DataFrame:
    """Each task's best documents for the items in ``rows``."""
    flat = np.concatenate([np.array(r["terms"], dtype=np.int64) for r in rows])
    counts = np.concatenate([np.array(r["counts"], dtype=np.int64) for r in rows])
    vocabulary, places = np.unique(flat, return_inverse=True)
    vectors = stored(count_terms(docs, vocabulary), "term_counts")
    documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r["term"]] = r["count"]
    numbers = np.empty(len(vocabulary), dtype=np.int64)
    numbers[np.argsort(-holders, kind="stable")] = np.arange(len(vocabulary))
    rarities = np.empty(len(vocabulary), dtype=np.int64)
    rarities[numbers] = [rarity(documents, int(n)) for n in holders]
    lengths = np.array([len(r["terms"]) for r in rows])
    terms, order = numbers[places], np.lexsort((numbers[places], np.repeat(np.arange(len(rows)), lengths)))
    items = docs.sparkSession.sparkContext.broadcast(Items(
        np.array([r["item_id"] for r in rows]), np.cumsum(lengths) - lengths, terms[order],
        (counts * rarities[terms])[order]))
    weighed = stored(weigh(vectors, numbers, rarities, documents, all_terms or 1), "term_weights")
    schema = pa.schema([("item", pa.int64()), ("item_id", pa.int64()), ("doc_id", pa.int64()),
                        ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(items.value, top)
        for batch in batches:
            for start in range(0, len(batch), SLAB_DOCUMENTS):
                part = batch.slice(start, SLAB_DOCUMENTS)
                ranking.read(part.column(0).to_numpy(), part.column(2).value_lengths().to_numpy(),
                             _flat(part.column(2)), _flat(part.column(3)))
        item, place = np.nonzero(ranking.scores)
        yield record_batch([item, items.value.ids[item], ranking.docs[item, place],
                            ranking.scores[item, place]], schema)

    return (weighed.repartitionByRange("cell", "doc_id").sortWithinPartitions("cell", "doc_id")
            .mapInArrow(run, "item long, item_id long, doc_id long, score long"))


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item:
    ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Takes documents with ``doc_id`` and ``text``, items with ``item_id`` and
    ``text``. Terms are runs of letters, digits and characters beyond ASCII;
    only A-Z are lower-cased. Null texts have none, and an item without any term
    that a document has returns no rows. Rows without an id are left out. Items
    that are wholly equal count once; different texts that share an item_id
    are ranked one by one, and so are documents that share a doc_id.
    """
    rows = stored(item_terms(items), "item_terms").filter(F.size("terms") > 0)
    size = rows.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = 1 + size // ITEM_TERMS
    block = F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks))
    schema = "item_id long, rank int, doc_id long, score long"
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = []
    for i in range(blocks):
        chosen = rows.filter(block == i).collect()
        if chosen:
            ranked = search_block(docs, chosen, top).withColumn("rank", F.row_number().over(best))
            found.append(ranked.filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found, docs.sparkSession.createDataFrame([], schema))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that rank highest for every benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search(read_documents(spark, data_dir), items)
