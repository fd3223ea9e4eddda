"""Hashes of many words, word runs and byte windows at once.

A byte string hashes to the sum of a random number for each byte value times a
power of an odd base, modulo 2 ** 64, so the hash of any part follows from two
running totals. Results are mixed, so that all their bits vary.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed at once; words are never cut.
SEGMENT = 1 << 20

#: Space and the controls from tab to carriage return end a word.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
#: Letters and digits only; all bytes of non-ASCII characters count as letters.
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])

_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _powers_of(base: bool, n: int) -> np.ndarray:
    """Powers 0 to ``n - 1`` of the base or of its inverse, kept for the next call."""
    if len(_powers[base]) < n:
        factors = np.full(n, BASE if base else INVERSE, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def part_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    totals = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers_of(True, len(data)), out=totals[1:])
    return mix((totals[ends] - totals[starts]) * _powers_of(False, len(data) + 1)[starts])


def word_hashes(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of bytes that ``in_word`` marks."""
    mark = np.concatenate(([0], in_word[data].view(np.int8), [0]))
    edges = np.flatnonzero(np.diff(mark))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT, "right")))
        low, high = starts[at], ends[stop - 1]
        hashes[at:stop] = part_hashes(data[low:high], starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return starts, hashes


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each ``n`` neighbours in ``hashes``, in order."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = mix(total + hashes[k : len(hashes) - n + 1 + k])
    return total


def texts_words(texts: list[str], in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and the index of the first word of each text and of the end."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    starts, hashes = word_hashes(np.frombuffer(b"\n".join(parts), np.uint8), in_word)
    borders = np.cumsum([0] + [len(p) + 1 for p in parts])
    return hashes, np.searchsorted(starts, borders)
