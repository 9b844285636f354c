"""Hashed n-grams of whole texts, as numpy arrays."""

from __future__ import annotations

import numpy as np

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                         0xFF51AFD7ED558CCD], dtype=np.uint64)


def hashed_ngrams(symbols: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bucket, below ``2 ** bits``, of every run of ``n`` neighbouring symbols (bytes or code points)."""
    count = len(symbols) - n + 1
    if count < 1:
        return np.zeros(0, dtype=np.int64)
    wide = symbols.astype(np.uint64) + np.uint64(1)
    mixed = wide[:count] * _MULTIPLIERS[0]
    for k in range(1, n):
        mixed += wide[k:k + count] * _MULTIPLIERS[k]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MULTIPLIERS[4]
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)
