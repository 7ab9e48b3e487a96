"""FM-index over a sequence of integer symbols, on NumPy arrays.

Holds the Burrows-Wheeler transform as a wavelet matrix with constant-time
ranks, and every ``SAMPLE``-th text position. Many phrases are searched at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class _Bits:
    """Bit array with a count of ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def at(self, place: np.ndarray) -> np.ndarray:
        return ((self.words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)


class FMIndex:
    """Index of ``text``: non-negative integer symbols below ``n_symbols``."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        symbols = np.append(text.astype(np.int64) + 1, 0)  # 0 ends the text
        order = suffix_array(symbols)
        last = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=n_symbols + 1))])
        self.levels: list[_Bits] = []
        begin, codes, current = np.zeros(n_symbols + 1, np.int64), np.arange(n_symbols + 1), last
        self.depths = list(range(max(1, int(n_symbols).bit_length()) - 1, -1, -1))
        for depth in self.depths:
            bits = (current >> depth) & 1
            level = _Bits(bits)
            self.levels.append(level)
            current = np.concatenate([current[bits == 0], current[bits == 1]])
            ones = level.ones(begin)
            begin = np.where((codes >> depth) & 1, level.zeros + ones, begin - ones)
        self.begin = begin  # where each symbol's rows start below the last level
        sampled = order % SAMPLE == 0
        self.sampled, self.samples = _Bits(sampled), order[sampled]

    def _extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Row of the first suffix that starts with ``symbol`` and goes on at or after row ``place``."""
        at = place
        for depth, level in zip(self.depths, self.levels):
            ones = level.ones(at)
            at = np.where((symbol >> depth) & 1, level.zeros + ones, at - ones)
        return self.first[symbol] + at - self.begin[symbol]

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """Row of the suffix one position earlier."""
        symbol, at = np.zeros(len(row), np.int64), row
        for depth, level in zip(self.depths, self.levels):
            bit, ones = level.at(at), level.ones(at)
            symbol |= bit.astype(np.int64) << depth
            at = np.where(bit, level.zeros + ones, at - ones)
        return self.first[symbol] + at - self.begin[symbol]

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [lo, hi) of the suffixes that start with each phrase, by backward search.

        ``phrases`` has a row for each phrase, padded on the right.
        """
        lo = np.zeros(len(phrases), np.int64)
        hi = np.full(len(phrases), self.first[-1])
        for step in range(1, phrases.shape[1] + 1):
            open_ = np.flatnonzero((lengths >= step) & (lo < hi))
            symbol = phrases[open_, lengths[open_] - step] + 1
            lo[open_], hi[open_] = self._extend(symbol, lo[open_]), self._extend(symbol, hi[open_])
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: walk back to a sampled one and add the steps."""
        found, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        waiting, rows = np.arange(len(rows)), rows.copy()
        while len(waiting):
            done = self.sampled.at(rows)
            found[waiting[done]] = self.samples[self.sampled.ones(rows[done])] + steps[waiting[done]]
            waiting, rows = waiting[~done], rows[~done]
            steps[waiting] += 1
            rows = self._previous(rows)
        return found
