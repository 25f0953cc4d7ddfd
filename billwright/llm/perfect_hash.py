"""A minimal perfect hash that maps n 64-bit keys to slots 0 to n - 1.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for
massive key sets" (2017). Keys are hashed into a bit array. Keys without a collision set their bit,
and colliding keys are rehashed at the next level. A key's slot is the rank of its bit, that is, the
number of set bits before it.
"""

from typing import Self

import numpy as np

# Bits allocated per remaining key at each level. All levels together use about 3.3 bits per key.
_BITS_PER_KEY = 2
# SplitMix64 constants: the increment and the (shift, multiplier) mixing steps.
_INCREMENT = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class PerfectHash:
    """A minimal perfect hash backed by one bit array per level.

    ``levels`` holds each level's size in bits, and ``bits`` packs all levels into 64-bit words.
    ``keys`` are stored in slot order so that lookups can detect keys outside the set.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray, keys: np.ndarray):
        self.levels = levels
        self.bits = bits
        self.keys = keys
        popcounts = np.bitwise_count(bits.view(np.uint64)).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a hash of the given integer keys, ignoring order and duplicates."""
        keys = remaining = np.unique(keys)
        bitmaps = [np.zeros(0, bool)]
        while len(remaining):
            size = -(-_BITS_PER_KEY * len(remaining) // 64) * 64
            positions = _hash_positions(remaining, len(bitmaps), size)
            bitmaps.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~bitmaps[-1][positions]]
        levels = np.array([len(bitmap) for bitmap in bitmaps[1:]], np.int64)
        bits = np.packbits(np.concatenate(bitmaps), bitorder="little").view("<i8")
        return cls(
            levels, bits, keys[np.argsort(cls(levels, bits, keys)._unverified(keys))]
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 if it is not in the set."""
        slots = self._unverified(keys)
        candidates = np.flatnonzero(slots >= 0)
        slots[candidates[self.keys[slots[candidates]] != keys[candidates]]] = -1
        return slots

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.levels.tolist(), start=1):
            word, bit = np.divmod(
                level_offset + _hash_positions(keys[remaining], level, size), 64
            )
            prefix_bits = self.bits.view(np.uint64)[word] << (63 - bit).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            rank = self._ones_before[word] + np.bitwise_count(prefix_bits) - 1
            slots[remaining[is_set]] = rank[is_set]
            remaining = remaining[~is_set]
            level_offset = level_offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = keys.view(np.uint64) + level * _INCREMENT % 2**64
    for shift, multiplier in _MIX_STEPS:
        hashes = (hashes ^ hashes >> shift) * multiplier
    return (hashes % size).astype(np.int64)
