"""Hashes of word shingles, computed on the bytes of a text with vector operations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

SIZE = 5
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_EXACT = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]            # A-Z count as a-z
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_POWER = [np.ones(1, np.uint64), np.ones(1, np.uint64)]     # of _BASE and of its inverse, modulo 2**64


def _powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of the base and of its inverse."""
    for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
        while len(_POWER[i]) < n:
            power = np.uint64(pow(base, len(_POWER[i]), 1 << 64))
            _POWER[i] = np.concatenate([_POWER[i], _POWER[i] * power])
    return _POWER


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(_STEP)
    x = (x ^ x >> np.uint64(32)) * np.uint64(_STEP)
    return x ^ x >> np.uint64(32)


def byte_hashes(text: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes from each start to each end, in constant time per string."""
    data = np.frombuffer(text, np.uint8)
    power, inverse = _powers(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_EXACT[data] * power[:len(data)])])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, a run of bytes other than ASCII white space; A-Z count as a-z."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~_WHITE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * power[:len(data)])])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(text: bytes, size: int = SIZE) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words; of all words, if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + words[k:len(words) - size + 1 + k]
    return np.unique(mix(total))
