"""A minimal perfect hash of 64-bit keys (Limasset, Rizk, Chikhi and Peterlongo 2017).

Each level is a bit array. A key that hashes to a bit without a collision sets it, and colliding
keys move on to the next level. A key's slot is its rank: the number of set bits before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidecast.llm.hashing import mix64

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Maps ``n`` keys one-to-one to the slots ``0`` to ``n - 1``.

    ``bits`` holds all levels as 64-bit words, ``widths`` holds the number of words per level, and
    ``keys`` lists the keys by slot, so that lookups can reject false positives.
    """

    bits: np.ndarray
    widths: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash of the distinct ``keys``; the result does not depend on their order."""
        pending = np.unique(keys)
        empty = np.empty(0, np.int64)
        levels, level_keys = [], []
        while len(pending):
            width = -(-_BITS_PER_KEY * len(pending) // 64)
            position = _position(pending, len(levels), width)
            is_set = np.bincount(position, minlength=64 * width) == 1
            is_collision_free = is_set[position]
            levels.append(np.packbits(is_set, bitorder="little").view("<i8"))
            level_keys.append(
                pending[is_collision_free][np.argsort(position[is_collision_free])]
            )
            pending = pending[~is_collision_free]
        widths = np.array([len(level) for level in levels], np.int64)
        return cls(
            np.concatenate([empty, *levels]),
            widths,
            np.concatenate([empty, *level_keys]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 for unknown keys."""
        words = self.bits.view(np.uint64)
        popcounts = np.bitwise_count(words).astype(np.int64)
        rank_offsets = popcounts.cumsum() - popcounts
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (width, end) in enumerate(zip(self.widths, self.widths.cumsum())):
            position = _position(keys[pending], level, width)
            word = end - width + (position >> 6)
            bit = 1 << (position & 63).astype(np.uint64)
            is_set = words[word] & bit != 0
            rank = rank_offsets[word] + np.bitwise_count(
                words[word] & (bit - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        candidates = np.flatnonzero(slots >= 0)
        slots[candidates[self.keys[slots[candidates]] != keys[candidates]]] = -1
        return slots


def _position(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    hashed = mix64(mix64(keys.view(np.uint64)) + np.uint64(level))
    return (hashed % np.uint64(64 * width)).astype(np.int64)
