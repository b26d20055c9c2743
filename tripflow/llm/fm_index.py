"""A compressed FM-index: finds a pattern in a text by backward search.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix: one plane of packed bits
per bit of a symbol, with running counts per 64 bits.  All searches run side by side in numpy.
"""

from __future__ import annotations

import numpy as np

_DEPTH = 16


class WaveletMatrix:
    """Counts of a symbol (one byte) before any position."""

    def __init__(self, symbols: np.ndarray):
        self.planes = []
        for bit in range(7, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.int32)
            self.planes.append((bit, packed, counts, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        begin = np.zeros(len(at), np.int64)
        for bit, packed, counts, zeros in self.planes:
            one = (symbols >> bit & 1).astype(bool)
            at, begin = (self._move(packed, counts, zeros, one, x) for x in (at, begin))
        return at - begin

    @staticmethod
    def _move(packed, counts, zeros, one, at):
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = counts[word] + np.bitwise_count(packed[word] & below)
        return np.where(one, zeros + ones, at - ones)


class FmIndex:
    """An index over a text of bytes that ends with a zero, for patterns of up to 16 other bytes."""

    def __init__(self, text: np.ndarray):
        # Patterns are short, so suffixes need no order beyond their first 16 symbols.
        padded = np.concatenate([text, np.zeros(_DEPTH, np.uint8)])
        high, low = (np.zeros(len(text), np.uint64) for _ in range(2))
        for k in range(8):
            high = high << np.uint64(8) | padded[k : k + len(text)]
            low = low << np.uint64(8) | padded[k + 8 : k + 8 + len(text)]
        self.suffixes = np.lexsort((low, high))
        self.transform = WaveletMatrix(text[self.suffixes - 1])
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns`` the range of ``suffixes`` that begin with it."""
        first = np.zeros(len(patterns), np.int64)
        last = np.full(len(patterns), len(self.suffixes), np.int64)
        for symbols in patterns.T[::-1]:
            first = self.begins[symbols] + self.transform.rank(symbols, first)
            last = self.begins[symbols] + self.transform.rank(symbols, last)
        return first, last
