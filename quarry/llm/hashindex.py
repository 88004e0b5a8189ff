"""A minimal perfect hash index: n distinct integer keys to the slots 0 to n - 1.

Each level hashes the keys that are still left into a bit array; a key alone in
its place sets the bit and is done, the others go on to the next level.  A key's
slot is the number of bits set before its own.  The index keeps no keys, only a
32-bit fingerprint per slot that tells strangers apart (one in four billion
passes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quarry.llm.words import mix

ROOM = 2.0


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ np.uint64((level * 0x9E3779B97F4A7C15) % 2**64)) % np.uint64(size)).astype(np.int64)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class HashIndex:
    sizes: np.ndarray  # bits of each level, a multiple of 64
    bits: np.ndarray  # all levels as 64-bit words
    ranks: np.ndarray  # bits set before each word
    prints: np.ndarray  # fingerprint by slot

    @classmethod
    def build(cls, keys: np.ndarray) -> HashIndex:
        """Index distinct keys; equal keys would never part and are refused."""
        keys = keys.astype(np.int64).view(np.uint64)
        if len(np.unique(keys)) != len(keys):
            raise ValueError("the keys of a hash index must be distinct")
        left, sizes, levels = keys, [], []
        while len(left):
            size = -(-max(64, int(ROOM * len(left))) // 64) * 64
            place = _place(left, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[place]]
        bits = np.concatenate([*levels, np.zeros(1, np.uint64)])
        ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]))
        index = cls(np.array(sizes, np.int64), bits, ranks, np.zeros(len(keys), np.uint32))
        index.prints[index._slots(keys)] = _prints(keys)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = _place(keys[left], level, size) + base
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[found]] = (self.ranks[place >> 6] + below)[found]
            left, base = left[~found], base + size
        return slots

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that were not indexed."""
        keys = keys.astype(np.int64).view(np.uint64)
        if not len(self.prints):
            return np.full(len(keys), -1, np.int64)
        slots = self._slots(keys)
        return np.where((slots >= 0) & (self.prints[slots] == _prints(keys)), slots, -1)
