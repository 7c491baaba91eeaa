"""BBHash: a minimal perfect hash function built from multi-level bit arrays (Limasset et al., SEA 2017)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelmart.llm.arrays import RankBitVector

BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 128-bit keys to slots 0 to n - 1 using about 3.3 bits per key, without storing the keys.

    A key sets a bit on the first level where it has no collision, and its slot is the rank of that bit. Each key is a
    row of two 64-bit integers.
    """

    level_sizes: Sequence[int]
    bits: RankBitVector

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function. The keys must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            RankBitVector.of(np.concatenate([np.zeros(0, bool), *levels])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set gets either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending_indices = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + _hash_positions(
                keys[pending_indices], level, size
            )
            is_set = self.bits.at(positions)
            slots[pending_indices[is_set]] = self.bits.rank(positions[is_set])
            pending_indices = pending_indices[~is_set]
            level_start = level_start + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    high, low = keys.astype(np.uint64).T
    return (
        _splitmix64(high ^ _splitmix64(low + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
