"""A compressed full-text index (FM-index) over a sequence of small integers.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix: one bit
vector per bit of the alphabet, with a count of set bits before every 64.
Backward search finds all places of a pattern from its last symbol to its first.
Suffixes are sorted by their first 16 symbols only, which is exact for patterns up
to that length.  All queries run at once, as numpy arrays.
"""

from __future__ import annotations

import numpy as np

DEPTH = 16


class BitVector:
    """Bits with constant-time counts of the set bits before a place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool))), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]))

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes, sorted by their first ``DEPTH`` symbols."""
    rank, span = text.astype(np.int64), 1
    while True:
        later = np.concatenate((rank[span:] + 1, np.zeros(min(span, len(rank)), np.int64)))
        key = rank * (later.max(initial=0) + 1) + later
        order = np.argsort(key, kind="stable")
        span *= 2
        if span >= DEPTH:
            return order
        sorted_ = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(sorted_[1:] != sorted_[:-1]))) if len(order) else order


class FMIndex:
    """``text`` holds symbols from 0 on; ``order`` is the suffix order, for looking up places."""

    def __init__(self, text: np.ndarray) -> None:
        self.order = _suffix_order(text)
        symbols = int(text.max(initial=0)) + 1
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        self.levels: list[tuple[int, int, BitVector]] = []
        row = text[self.order - 1]  # the symbol before each suffix; the first suffix takes the last symbol
        for bit in range(max(1, symbols.bit_length()) - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, int((~ones).sum()), BitVector(ones)))
            row = np.concatenate((row[~ones], row[ones]))
        every = np.arange(symbols)
        self.bases = self._descend(every, np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, zeros, vector in self.levels:
            ones = vector.ones(place)
            place = np.where(symbol >> bit & 1, zeros + ones, place - ones)
        return place

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a symbol before each pattern: from its range in the suffix order to that of the longer pattern."""
        both = self._descend(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        base = self.starts[symbol] - self.bases[symbol]
        return base + both[:len(low)], base + both[len(low):]

    def search(self, text: np.ndarray, places: np.ndarray, length: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns of ``length`` symbols at ``places`` of ``text``.

        A pattern is given up, with an empty range, when fewer than ``least`` places are left.
        """
        if not 1 <= length <= DEPTH:
            raise ValueError(f"patterns must have 1 to {DEPTH} symbols")
        low, high = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        live = np.arange(len(places))
        last = text[places + length - 1]
        a, b = self.starts[last], self.starts[last + 1]
        for back in range(length - 2, -2, -1):
            keep = b - a >= least
            live, a, b = live[keep], a[keep], b[keep]
            if back >= 0:
                a, b = self.step(text[places[live] + back], a, b)
        low[live], high[live] = a, b
        return low, high
