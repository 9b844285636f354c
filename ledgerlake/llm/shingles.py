"""Sets of hashed word shingles, vectorised over the bytes of a text."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_MIX = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
                      0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
_BYTE = np.random.default_rng(99).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_reach = 1 << 16
_up, _down = _powers(_BASE, _reach), _powers(pow(_BASE, -1, 1 << 64), _reach)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of bytes other than ASCII white space starts and ends, and a 64-bit hash of it."""
    global _reach, _up, _down
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) >= _reach:
        _reach = 2 * len(data)
        _up, _down = _powers(_BASE, _reach), _powers(pow(_BASE, -1, 1 << 64), _reach)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE[data] * _up[:len(data)], dtype=np.uint64)])
    return starts, ends, mix((sums[ends] - sums[starts]) * _down[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z."""
    return hashed_words(text.encode("utf-8", "surrogatepass").lower())[2]


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` hashed words."""
    count = max(0, len(words) - width + 1)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total = (total ^ (total >> np.uint64(32))) * _WORD_MIX[k % 8] + words[k:k + count]
    return mix(total)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct 63-bit hashes of all runs of ``width`` words; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.full(count, min(len(words), width), dtype=np.uint64)
    for k in range(min(width, len(words))):
        total += words[k:k + count] * _WORD_MIX[k % 8] + np.uint64(k)
        total ^= total >> np.uint64(32)
    return np.unique(mix(total) >> np.uint64(1))
