"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut into units (lines or characters) and two cut places are drawn,
which part it into a prefix, a middle and a suffix. The middle goes to the end,
behind markers that name the parts.

Cut places are found without walking through the units. The text's UTF-8 bytes
are viewed as 64-bit words, and a few arithmetic steps on whole words set the
high bit of every byte that ends a unit. Counting these bits for each word and
adding the counts up leads to the word that holds the k-th end, and only that
word is looked at bit by bit.

All draws come from a hash of the seed and the document's id, so that a rerun
gives the same result on any cluster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import id_and_text, read_documents, record_batch, text_blocks

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
SEED = 7
PERCENT = 100  # of the documents that are rearranged
SUFFIX_FIRST_PERCENT = 50  # of these

_HIGH = np.uint64(0x8080808080808080)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_LINE_BREAKS = np.uint64(0x0A0A0A0A0A0A0A0A)


def as_words(text: bytes) -> np.ndarray:
    """The text as 64-bit words, filled up with bytes that neither begin a
    character nor break a line."""
    return np.frombuffer(text + b"\x80" * (-len(text) % 8), "<u8")


def character_starts(words: np.ndarray) -> np.ndarray:
    """Sets the high bit of the first byte of every character: all bytes but
    those of the form 10xxxxxx."""
    return (~words | (words << np.uint64(1))) & _HIGH


def unit_ends(words: np.ndarray, unit: str) -> np.ndarray:
    """Sets the high bit of the last byte of every unit. The text's last unit
    stays unmarked unless a line break ends it."""
    if unit == "line":
        other = words ^ _LINE_BREAKS
        return ~(((other & _LOW) + _LOW) | other | _LOW)
    if unit != "character":
        raise ValueError(f"unit must be 'line' or 'character', got {unit!r}")
    starts = character_starts(words)
    ends = starts >> np.uint64(8)
    ends[:-1] |= starts[1:] << np.uint64(56)
    return ends


class Units:
    """Where the units of a text end. ``count`` is their number."""

    def __init__(self, text: bytes, unit: str = "line"):
        self.length, self.marks = len(text), unit_ends(as_words(text), unit)
        self.up_to = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)
        self.marked = int(self.up_to[-1]) if text else 0
        self.count = self.marked + bool(text and self._end(self.marked) < self.length)

    def _end(self, k: int) -> int:
        """Bytes up to the k-th marked end."""
        if not k:
            return 0
        at = int(np.searchsorted(self.up_to, k))
        word = int(self.marks[at])
        for _ in range(k - (int(self.up_to[at - 1]) if at else 0) - 1):
            word &= word - 1
        return 8 * at + (word & -word).bit_length() // 8

    def end(self, k: int) -> int:
        """Number of bytes of the first ``k`` units."""
        return self._end(k) if k <= self.marked else self.length


def count_characters(text: bytes) -> int:
    return int(np.bitwise_count(character_starts(as_words(text))).sum(dtype=np.int64))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32, from the hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}")
            for i in range(4)]


def rearrange(docs: DataFrame, unit: str = "line", seed: int = SEED, percent: int = PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
              markers: Sequence[str] = MARKERS) -> DataFrame:
    """Every document's ``doc_id``, ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``, the text in its new order.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle)
    or 'plain': unchanged, as are empty and null texts and those that contain a
    marker; they have no counts of characters. Rows that share a doc_id are cut
    by the same draws. A marker must begin and end with characters that stand
    nowhere else in it, so that texts around it cannot form another one.
    """
    for m in markers:
        if len(m) < 2 or m[0] in m[1:] or m[-1] in m[:-1]:
            raise ValueError(f"marker {m!r} repeats its first or last character")
    p, s, m = (x.encode() for x in markers)
    schema = pa.schema([("doc_id", pa.int64()), ("n_units", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                        ("output", pa.string())])

    def one(text: bytes, a: int, b: int, c: int, d: int) -> tuple:
        units = Units(text, unit)
        if not text or c % 100 >= percent or any(x in text for x in (p, s, m)):
            return units.count, "plain", None, None, text.decode()
        first, second = sorted((a % (units.count + 1), b % (units.count + 1)))
        i, j = units.end(first), units.end(second)
        suffix_first = d % 100 < suffix_first_percent
        head = s + text[j:] + p + text[:i] if suffix_first else p + text[:i] + s + text[j:]
        return (units.count, "spm" if suffix_first else "psm", count_characters(text[:i]),
                count_characters(text[i:j]), (head + m + text[i:j]).decode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                drawn = [batch.column(2 + k)[start:start + len(texts)].to_pylist() for k in range(4)]
                rows = [one(*row) for row in zip(texts, *drawn)]
                yield record_batch([batch.column(0)[start:start + len(texts)], *zip(*rows)], schema)

    return (id_and_text(docs).select("doc_id", "text", *draws(F.col("doc_id"), seed))
            .mapInArrow(run, "doc_id long, n_units long, form string, prefix_chars long, "
                             "middle_chars long, output string"))


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every rearranged document and of the text restored from it."""
    rows = rearrange(read_documents(spark, data_dir))
    return rows.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
