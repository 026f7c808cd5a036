"""Hashing many byte spans of one text at once.

A text's prefix hashes give the hash of any span in constant time, so all
word windows (or all byte windows) of a text are hashed by a few array
operations.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
# One random 64-bit value per byte.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**64, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        n = max(n, 2 * len(_powers), 1 << 16)
        factors = np.full(n, _BASE, np.uint64)
        inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        factors[0] = inverse[0] = 1
        _powers, _inverse_powers = np.cumprod(factors), np.cumprod(inverse)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(data: bytes) -> np.ndarray:
    """Hashes of all prefixes of ``data``, the empty one first."""
    _grow(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * _powers[: len(data)], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the text that ``prefixes`` belongs to; equal bytes, equal hash."""
    return mixed((prefixes[ends] - prefixes[starts]) * _inverse_powers[starts])


def word_windows(words: list[bytes], size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, in order."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    return span_hashes(prefix_hashes(b" ".join(words)), starts[: len(words) - size + 1], ends[size - 1:])
