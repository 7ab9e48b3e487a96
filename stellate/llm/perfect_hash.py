"""A minimal perfect hash: n distinct integers to the places 0 to n - 1."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values of integer ``keys``, different for each seed."""
    x = (keys.astype(np.uint64) + np.uint64(seed + 1)) * _ODD
    x ^= x >> np.uint64(32)
    x *= _ODD
    x ^= x >> np.uint64(29)
    return x * _ODD ^ x >> np.uint64(31)


class PerfectHash:
    """Places of distinct keys, found in a cascade of bit maps of some 5 bits a key.

    A key takes the first level where no other key shares its slot. Its place is
    the number of taken slots before it. A key that was not in the set gets some
    place too, so callers compare the key stored there.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken = 0
        while len(keys):
            words = len(keys) * 3 // 128 + 1
            slot = self._slots(keys, len(self.levels), words)
            alone = np.bincount(slot, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            before = taken + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((words, bits, before.astype(np.uint32)))
            taken += int(alone.sum())
            keys = keys[~alone[slot]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mixed(keys, level) % np.uint64(64 * words)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        places = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level, (words, bits, before) in enumerate(self.levels):
            slot = self._slots(keys[left], level, words)
            word, bit = bits[slot >> 6], (slot & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            places[left[found]] = (before[slot >> 6] + np.bitwise_count(lower))[found]
            left = left[~found]
        return places
