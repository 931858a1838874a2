"""Byte strings that repeat across documents, removed after the first document.

Every 50-byte string that also starts in a document with a smaller id is
removed, byte by byte. Repeats are found in three steps:

1. Anchors. The smallest-hashed 20-byte string of every 50-byte string is an
   anchor. Equal 50-byte strings have equal anchors at equal places, so only
   text around anchors that two different texts share can repeat.
2. Columns. The text around shared anchors forms a collection of short strings
   that are lined up at the anchor. Their sorted order is built column by
   column: each round puts one more symbol in front of (or behind) every string
   and updates all ranks from the ranks before. Ranks of the columns are written
   to a file one after the other and read back in reverse. Strings that agree in
   their ranks left and right of the anchor share the whole 50 bytes. Strings
   that are equal as a whole enter once, for the document with the smallest id;
   all others repeat it.
3. Removal. The repeated ranges of a document are merged and cut out.

Copies of a whole text are settled first: all but the one with the smallest id
repeat it entirely.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import id_and_text, read_documents, record_batch, stored, text_blocks
from spendlens.llm.words import mix, random_values

LENGTH = 50
ANCHOR = 20
SIDE = LENGTH - ANCHOR
WIDTH = 2 + 2 * SIDE
_PIECE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_FACTORS = random_values(3, 3) | np.uint64(1)
_AT_ONCE = 200_000  # strings whose columns are ranked together


def anchors(text: bytes) -> np.ndarray:
    """Columns position, hash, and first and last start of the 50-byte strings
    that the anchor stands for, of all anchors of ``text``. Pieces of a long text
    overlap so that every 50-byte string lies within one."""
    rows = [np.zeros((4, 0), np.int64)]
    for at in range(0, len(text) - LENGTH + 1, _PIECE):
        size = min(len(text) - at, _PIECE + LENGTH - 1)
        own = np.zeros(size - ANCHOR + 1, dtype=np.uint64)
        for factor, offset in zip(_FACTORS, (0, 8, ANCHOR - 8)):
            own += np.ndarray(len(own), "<u8", text, at + offset, (1,)) * factor
        own = mix(own)
        # The place in the low bits makes the leftmost of equal strings the smallest.
        least = (own & ~_PLACE) | np.arange(len(own), dtype=np.uint64)
        for step in (1, 2, 4, 8, SIDE - 15):
            least = np.minimum(least[:-step], least[step:])
        found, first, strings = np.unique((least & _PLACE).astype(np.int64), return_index=True,
                                          return_counts=True)
        rows.append(np.stack([found + at, own[found].view(np.int64), first + at, first + at + strings - 1]))
    return np.concatenate(rows, axis=1)


def names(text: bytes, places: np.ndarray) -> np.ndarray:
    """A hash that tells the anchors at ``places`` apart by all their bytes. The one
    that chooses anchors is quicker, but texts with few changes can share it."""
    total = np.zeros(len(places), dtype=np.uint64)
    for offset in (0, 8, ANCHOR - 8) if len(places) else ():
        total = mix(total + np.ndarray(len(text) - ANCHOR + 1, "<u8", text, offset, (1,))[places])
    return total.view(np.int64)


def _short(hashes: np.ndarray) -> np.ndarray:
    """48 bits of an anchor's hash, enough to find which may be shared."""
    return hashes & ((1 << 48) - 1)


def _all_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("anchor", pa.int64()), ("h1", pa.int64())])
    for batch in batches:
        keys = batch.column(1).to_numpy()
        for start, texts in text_blocks(batch.column(0)):
            found = [np.unique(_short(anchors(t)[1])) for t in texts]
            yield record_batch([np.concatenate(found), np.repeat(keys[start:start + len(texts)],
                                                                 list(map(len, found)))], schema)


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of anchors with two or more different texts; input sorted by both."""
    schema = pa.schema([("anchor", pa.int64()), ("h1", pa.int64())])
    anchor, key = (np.zeros(0, np.int64),) * 2

    def shared(anchor: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1])
        anchor, key = anchor[new], key[new]
        same = np.zeros(len(anchor) + 1, dtype=bool)
        same[1:-1] = anchor[1:] == anchor[:-1]
        several = same[1:] | same[:-1]
        return record_batch([anchor[several], key[several]], schema)

    for batch in batches:
        anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
        key = np.concatenate([key, batch.column(1).to_numpy()])
        whole = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0  # the last may go on
        if whole:
            yield shared(anchor[:whole], key[:whole])
            anchor, key = anchor[whole:], key[whole:]
    yield shared(anchor, key)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes on both sides of each text's shared anchors, after two bytes
    that tell how many count before and behind."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("around", pa.binary()),
                        ("places", pa.list_(pa.int64()))])
    columns = np.concatenate([np.arange(SIDE), np.arange(SIDE + ANCHOR, 2 * SIDE + ANCHOR)])
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for i, text in ((s + k, t) for s, texts in text_blocks(batch.column(1)) for k, t in enumerate(texts)):
            found = anchors(text)
            found = found[:, np.isin(_short(found[1]), batch.column(2)[i].values.to_numpy())]
            places, hashes, first, last = found
            sides = np.stack([places - first, last - places + SIDE], axis=1).astype(np.uint8)
            padded = np.frombuffer(bytes(SIDE) + text + bytes(SIDE), np.uint8)
            around = padded[places[:, None] + columns]
            around[:, :SIDE][np.arange(SIDE) < SIDE - sides[:, :1]] = 0
            around[:, SIDE:][np.arange(SIDE) >= sides[:, 1:]] = 0
            # Surroundings that a text repeats are sent once, with all their places.
            hashes = names(text, places)
            around = np.concatenate([sides, around], axis=1)
            rows = np.concatenate([hashes.view(np.uint8).reshape(-1, 8), around], axis=1)
            _, one, same = np.unique(rows.view(f"V{rows.shape[1]}").ravel(), return_index=True,
                                     return_inverse=True)
            ends = np.arange(len(one) + 1, dtype=np.int32) * WIDTH
            counts = np.concatenate([[0], np.cumsum(np.bincount(same, minlength=len(one)))])
            yield record_batch([
                hashes[one], np.full(len(one), ids[i]),
                pa.Array.from_buffers(pa.binary(), len(one), [
                    None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(around[one]))]),
                pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)),
                                         pa.array(places[np.argsort(same, kind="stable")]))], schema)


def _ranks(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes, return_inverse=True)[1]


def repeated_ranges(anchor: np.ndarray, doc: np.ndarray, left: np.ndarray, right: np.ndarray,
                    around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges that repeat text of documents with smaller ids: row, and start and
    end relative to its anchor.

    ``around`` has the ``SIDE`` bytes before and after each anchor, of which the
    nearest ``left`` and ``right`` count.
    """
    start, rows = _ranks(anchor), len(anchor)
    repeats = np.zeros((rows, SIDE + 3), dtype=np.int8)
    with tempfile.TemporaryFile() as columns:
        ranks = start
        for j in range(SIDE + 1):
            columns.write(ranks.astype("<i4").tobytes())
            if j < SIDE:
                ranks = _ranks(ranks * 256 + around[:, SIDE + j])
        ranks = start
        for j in range(SIDE + 1):  # j bytes before the anchor, the rest after it
            columns.seek((SIDE - j) * rows * 4)
            after = np.frombuffer(columns.read(rows * 4), "<i4")
            inside = np.flatnonzero((left >= j) & (right >= SIDE - j))
            same = _ranks(ranks[inside] * rows + after[inside])
            first = np.full(len(inside), np.iinfo(np.int64).max)
            np.minimum.at(first, same, doc[inside])
            repeats[inside, j + 1] = first[same] < doc[inside]
            if j < SIDE:
                ranks = _ranks(ranks * 256 + around[:, SIDE - 1 - j])
    edges = np.diff(repeats, axis=1)
    row, low = np.nonzero(edges == 1)
    high = np.nonzero(edges == -1)[1] - 1
    return row, -high, LENGTH - low


class Surroundings:
    """Strings around anchors, gathered until their columns are ranked."""

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def __init__(self, batch: pa.RecordBatch):
        self.anchor, self.doc = (batch.column(i).to_numpy() for i in (0, 1))
        self.around = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, WIDTH)
        self.places = batch.column(3)

    def take(self, chosen: np.ndarray) -> Surroundings:
        out = object.__new__(Surroundings)
        out.anchor, out.doc, out.around = self.anchor[chosen], self.doc[chosen], self.around[chosen]
        out.places = self.places.take(pa.array(chosen))
        return out

    def ranges(self, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        """Ranges relative to the anchors of ``row``, at all their places."""
        places = self.places.take(pa.array(row))
        each = np.repeat(np.arange(len(row)), places.value_lengths().to_numpy())
        place = places.flatten().to_numpy()
        return record_batch([self.doc[row[each]], place + start[each], place + end[each]], self.schema)

    def repeated(self) -> pa.RecordBatch:
        left, right = self.around[:, 0].astype(int), self.around[:, 1].astype(int)
        return self.ranges(*repeated_ranges(self.anchor, self.doc, left, right, self.around[:, 2:]))


def _joined(parts: list[Surroundings]) -> Surroundings:
    out = object.__new__(Surroundings)
    out.anchor, out.doc, out.around = (np.concatenate([getattr(p, c) for p in parts])
                                       for c in ("anchor", "doc", "around"))
    out.places = pa.concat_arrays([p.places for p in parts])
    return out


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges, from rows sorted by anchor, string and document.

    Of equal strings only the first is kept in memory; the others repeat it from
    end to end. The kept ones are ranked as soon as there are enough of them and
    all of their anchor have come.
    """
    waiting, size = [], 0
    anchor, string, first = None, b"", None  # of the last row
    for batch in (b for b in batches if len(b)):
        rows = Surroundings(batch)
        new = np.ones(len(rows.doc), dtype=bool)
        new[1:] = (rows.anchor[1:] != rows.anchor[:-1]) | (rows.around[1:] != rows.around[:-1]).any(axis=1)
        new[0] = rows.anchor[0] != anchor or rows.around[0].tobytes() != string
        begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        earliest = np.where(begin < 0, -1 if first is None else first, rows.doc[begin])
        anchor, string, first = rows.anchor[-1], rows.around[-1].tobytes(), earliest[-1]
        copies = np.flatnonzero(rows.doc > earliest)
        sides = rows.around[copies, :2].astype(int)
        yield rows.ranges(copies, -sides[:, 0], ANCHOR + sides[:, 1])
        waiting.append(rows.take(np.flatnonzero(rows.doc == earliest)))
        size += len(waiting[-1].doc)
        if size > _AT_ONCE:
            whole = _joined(waiting)
            done = whole.anchor != anchor
            if done.any():
                yield whole.take(np.flatnonzero(done)).repeated()
                whole = whole.take(np.flatnonzero(~done))
            waiting, size = [whole], len(whole.doc)
    if waiting:
        yield _joined(waiting).repeated()


def cut_out(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the union of ``ranges``, and the number of runs cut."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(ranges):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join(kept) + text[at:], runs


def _remove(as_text: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_spans", pa.int64()),
                        ("text", pa.string()) if as_text else ("kept", pa.binary())])
    for batch in batches:
        for start, texts in text_blocks(batch.column(1)):
            rows = []
            ids, copies, found = (batch.column(i)[start:start + len(texts)].to_pylist() for i in (0, 2, 3))
            for doc_id, text, copy, ranges in zip(ids, texts, copies, found):
                spans = [(r["start"], r["end"]) for r in ranges or ()]
                if copy and len(text) >= LENGTH:
                    spans = [(0, len(text))]
                kept, runs = cut_out(text, spans)
                rows.append((doc_id, len(text), runs, kept.decode(errors="ignore") if as_text else kept))
            yield record_batch(zip(*rows), schema)


def remove_repeated_substrings(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_spans`` (runs removed) and ``kept`` (the bytes
    left, which may begin or end within a character) of every document. With
    ``as_text``, ``text`` takes the place of ``kept``: what is left without the
    characters that a cut has made incomplete.

    A null text is read as empty. Rows that share a doc_id do not repeat each
    other, except for whole copies of an earlier document.
    """
    texts = id_and_text(docs)
    hashes = {"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")}
    keyed = stored(texts.withColumns(hashes).select("doc_id", "h1", "h2"), "text_hashes")
    firsts = stored(keyed.groupBy("h1", "h2").agg(F.min("doc_id").alias("first")), "first_texts")
    copies = stored(keyed.join(firsts, ["h1", "h2"]).filter("doc_id > first").select("doc_id").distinct(), "copies")
    found = (texts.select("text", F.xxhash64("text").alias("h1")).mapInArrow(_all_anchors, "anchor long, h1 long")
             .repartition("anchor").sortWithinPartitions("anchor", "h1")
             .mapInArrow(_shared_anchors, "anchor long, h1 long"))
    listed = stored(found.groupBy("h1").agg(F.collect_list("anchor").alias("anchors")).join(firsts, "h1")
                    .select(F.col("first").alias("doc_id"), "anchors"), "shared_anchors")
    around = texts.join(listed, "doc_id").mapInArrow(
        _surroundings, "anchor long, doc_id long, around binary, places array<long>")
    ranges = (around.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id")
              .mapInArrow(_ranges, "doc_id long, start long, end long")
              .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges")))
    marks = ranges.join(copies.withColumn("copy", F.lit(True)), "doc_id", "full")
    return texts.join(marks, "doc_id", "left").select("doc_id", "text", "copy", "ranges").mapInArrow(
        partial(_remove, as_text),
        "doc_id long, n_bytes long, n_spans long, " + ("text string" if as_text else "kept binary"))


def documents_without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    rows = remove_repeated_substrings(read_documents(spark, data_dir))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
