"""Array building blocks that the operators use inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, and after those where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For every element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def build_list_array(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """`count` lists, with each value in the list of its owner. The owners must ascend."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class RankBitVector:
    """A packed bit vector that counts the ones before any position in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._ones_before = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, bits: np.ndarray) -> RankBitVector:
        """Pack booleans, with room to ask for the rank at their end."""
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, 8 - len(packed) % 8)).view(np.uint64))

    @property
    def ones(self) -> int:
        return int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Whether the bit at each position is set."""
        return (self.words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """The number of ones before each position."""
        word = positions >> 6
        return self._ones_before[word] + np.bitwise_count(
            self.words[word] & (self._bit(positions) - np.uint64(1))
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)
