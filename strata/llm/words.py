"""Words of a batch of texts as numpy arrays: positions, 64-bit hashes and window hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  A batch of texts is joined into one byte buffer, so every step below is a
few array operations over the whole batch instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
# Byte tables applied to texts before their words are found.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Lower case with every other ASCII character than letters and digits as a gap.
LETTERS = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER], np.uint8)

# Bytes hashed at a time: temporary arrays take about 24 times as much.
SLICE = 1 << 20
# Odd multipliers and their inverses modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C17
WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


@dataclass
class Words:
    """Words of a batch; ``first[i]`` to ``first[i + 1]`` are those of text ``i``, whose bytes begin
    at ``begins[i]`` of ``buffer`` and end one before ``begins[i + 1]``."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    begins: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def find_words(texts: Iterable[bytes | None], fold: np.ndarray | None = None) -> Words:
    """Words of each text, after ``fold`` has replaced its bytes; None counts as an empty text."""
    texts = [t or b"" for t in texts]
    buffer = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    if fold is not None:
        buffer = fold[buffer]
    edge = np.flatnonzero(np.diff(GAP[buffer]))
    starts, ends = edge[0::2] + 1, edge[1::2] + 1
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(buffer, starts, ends, np.searchsorted(starts, begins), begins)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit polynomial hash of every word, from running sums over the bytes."""
    out = np.empty(len(words.starts), np.uint64)
    up = powers(BYTE_BASE, SLICE)
    down = powers(pow(BYTE_BASE, -1, 1 << 64), SLICE)
    i = 0
    while i < len(out):
        base = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.ends, base + SLICE, "right")))
        size = int(words.ends[j - 1] - base)
        if size > len(up):  # one word longer than a slice
            up, down = powers(BYTE_BASE, size), powers(pow(BYTE_BASE, -1, 1 << 64), size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_CODES[words.buffer[base:base + size]] * up[:size], out=sums[1:])
        start, end = words.starts[i:j] - base, words.ends[i:j] - base
        out[i:j] = (sums[end] - sums[start]) * down[start]
        i = j
    return mix(out)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rolling (Rabin-Karp) hash of every ``size`` consecutive words, also across texts."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(WORD_BASE, n), out=sums[1:])
    down = powers(pow(WORD_BASE, -1, 1 << 64), n - size + 1)
    return mix((sums[size:] - sums[:-size]) * down)


def window_starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that lie within one text, and the text of each."""
    room = np.maximum(words.counts() - size + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    within = np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room)
    return words.first[:-1][text] + within, text


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n + size)[:n + size] - np.bincount(starts + size, minlength=n + size)[:n + size]
    return np.cumsum(change)[:n] > 0


def slabs(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Consecutive ranges of rows whose sizes add up to at most ``limit`` (one row at least)."""
    begin, total, i = 0, 0, 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if total or i >= begin:
        yield slice(begin, i + 1)
