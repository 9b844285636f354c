"""A compressed index of word sequences: counts and places of a phrase by backward search over a wavelet matrix."""

from __future__ import annotations

import numpy as np


class SymbolCounts:
    """How often a symbol occurs before a position: one bit per symbol and level, and a total for every 64 bits."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for shift in reversed(range(max(1, (kinds - 1).bit_length()))):
            ones = (symbols >> shift & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, dtype=bool)
            padded[:len(ones)] = ones
            bits = np.packbits(padded, bitorder="little").view("<u8")
            totals = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((shift, bits, totals, len(ones) - int(totals[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.origin = self._descend(np.arange(kinds), np.zeros(kinds, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, bits, totals, zeros in self.levels:
            block = ends >> 6
            mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            ones = totals[block] + np.bitwise_count(bits[block] & mask)
            ends = np.where(symbols >> shift & 1, zeros + ones, ends - ones)
        return ends

    def before(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._descend(symbols, ends) - self.origin[symbols]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``depth`` symbols that follow each, read as a ring."""
    rank, length = text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while length < depth:
        step = min(length, depth - length)
        pair = rank << 32 | np.roll(rank, -step)
        order = np.argsort(pair)
        ordered = pair[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        length += step
    return order


class PhraseIndex:
    """Finds phrases of up to ``depth`` symbols in ``text``, an array of codes below ``kinds``."""

    def __init__(self, text: np.ndarray, kinds: int, depth: int):
        self.text, self.depth = text, depth
        self.order = suffix_order(text, depth)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=kinds), dtype=np.int64)])
        self.counts = SymbolCounts(text[self.order - 1], kinds)

    def matching_statistics(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each position, how many symbols up to and with it, ``depth`` at most, also stand somewhere else.

        The second and third array bound the places of that phrase in ``order``.
        """
        symbols = self.text[ends]
        low, high = self.first[symbols], self.first[symbols + 1]
        length = (high - low > 1).astype(np.int64)
        alive = np.flatnonzero(length)
        for back in range(1, self.depth):
            symbols = self.text[ends[alive] - back]
            start = self.first[symbols]
            next_low = start + self.counts.before(symbols, low[alive])
            next_high = start + self.counts.before(symbols, high[alive])
            more = next_high - next_low > 1
            alive = alive[more]
            if not len(alive):
                break
            low[alive], high[alive] = next_low[more], next_high[more]
            length[alive] += 1
        return length, low, high
