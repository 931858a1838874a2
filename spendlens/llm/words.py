"""Hashes of words and word shingles, computed on arrays of bytes.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D); A-Z
count as a-z. Every hash depends on the word alone, so equal words have equal
hashes in any document and on any machine.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_values(count: int, seed: int) -> np.ndarray:
    """``count`` fixed 64-bit values, the same in every process."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(_BASE))


_BYTE = random_values(256, 1)


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.ones((2, length + 1), dtype=np.uint64)
    factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(factors, axis=1))


def _piece_hashes(piece: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of one piece of text."""
    inside = np.zeros(len(piece) + 2, dtype=np.int8)
    inside[1:-1] = is_word[piece]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    power, inverse = _powers(1 << max(20, (len(piece) - 1).bit_length()))
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[piece] * power[:len(piece)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: list[bytes], is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.

    ``is_word`` tells of each of the 256 bytes whether it belongs to words;
    white space never does. Long texts are worked on in pieces cut there.
    """
    joined = b"\n".join(texts).translate(LOWER)
    starts, hashes, at = [], [], 0
    while at < len(joined):
        stop = at + _PIECE
        if stop < len(joined):
            cut = _SPACE.search(joined, stop)
            stop = cut.start() if cut else len(joined)
        else:
            stop = len(joined)
        first, found = _piece_hashes(np.frombuffer(joined, np.uint8, stop - at, at), is_word)
        starts.append(first + at)
        hashes.append(found)
        at = stop
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), begins))


def shingle_sets(texts: list[bytes], words: int = 5) -> list[np.ndarray]:
    """Each text's set of ``words``-word shingles as sorted distinct hashes.

    A text with fewer words has its whole word sequence as the one shingle; a
    text without words has an empty set.
    """
    hashes, counts = word_hashes(texts)
    total = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(min(words, len(hashes))):
        total[:len(hashes) - j] += hashes[j:] * np.uint64(pow(_BASE, j + 1, 1 << 64))
    total = mix(total)
    sets, at = [], 0
    for count in counts.tolist():
        if 0 < count < words:
            weights = np.array([pow(_BASE, j + 1, 1 << 64) for j in range(count)], np.uint64)
            value = (hashes[at:at + count] * weights).sum(dtype=np.uint64)
            sets.append(mix(np.array([value ^ np.uint64(count)], dtype=np.uint64)))
        elif count:
            own = np.sort(total[at:at + count - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(total[:0])
        at += count
    return sets
