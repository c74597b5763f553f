"""Word and word-window hashes of many texts at once, in numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Every word gets a 64-bit polynomial hash over random byte values, every window of words
a 64-bit hash of its word hashes; equal words and windows have equal hashes on every machine.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.RandomState(20260301)
_BYTE = _RANDOM.randint(0, 1 << 62, 256, dtype=np.uint64) * np.uint64(4) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin (one more than texts)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    begins = np.cumsum(inside)[at] - 1
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = (LOWER[data] if lower else data)[inside]
    lengths = np.diff(np.append(begins, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    values = powers(_BASE, int(lengths.max()))[place]
    del place
    values *= _BYTE[letters]
    return mix(np.add.reduceat(values, begins)), np.searchsorted(at, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i, p in enumerate(powers(_STEP, size)):
        out += words[i : i + n] * p
    return mix(out)
