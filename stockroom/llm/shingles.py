"""Word shingles and MinHash values of many texts at once, in numpy.

A-Z is lower-cased; words are runs of characters other than ASCII white space.
A text's shingles are its runs of k words as 64-bit hashes; a text with fewer
words has one shingle, its whole sequence.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)[_LOWER]


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32)) ^ np.uint64(salt)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: Sequence[bytes], k: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    size = 1 << max(16, int(len(data)).bit_length())
    up, down = _powers(size)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))  # a word's start and end take turns
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * up[:len(data)]))
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    bounds = np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))

    def joined(width: int, at: np.ndarray) -> np.ndarray:
        total = at[:len(at) - width + 1].copy()
        for j in range(1, width):
            total = mixed(total, j) + at[j:len(at) - width + 1 + j]
        return mixed(total, width)

    runs = joined(k, words) if len(words) >= k else np.zeros(0, np.uint64)
    return [np.unique(runs[a:b - k + 1]) if b - a >= k else joined(b - a, words[a:b]) if b > a
            else np.zeros(0, np.uint64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def minhashes(sets: Sequence[np.ndarray], count: int, seed: int = 5) -> np.ndarray:
    """``count`` MinHash values of each non-empty set, one row per set."""
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = draw.integers(0, 2**32, count, np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(factors, offsets, strict=True)], 1)
