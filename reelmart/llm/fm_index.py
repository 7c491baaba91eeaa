"""Word-level FM-index for a single shard, with batched phrase search and locate queries."""

from __future__ import annotations

import numpy as np

from reelmart.llm.arrays import RankBitVector, sizes_to_offsets, is_run_start

# Suffix array sampling interval, in text positions. Other entries are recovered by LF-mapping back to a sample.
SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the sorted prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    unresolved = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while len(unresolved):
        sort_order = np.argsort(keys)
        suffix_array[unresolved] = suffixes = suffix_array[unresolved][sort_order]
        is_group_start = is_run_start(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(unresolved * is_group_start)
        ties = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unresolved = unresolved[ties]
        suffixes = suffixes[ties]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with each level's left children before its right children."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._size = len(symbols)
        self._levels: list[RankBitVector] = []
        for level in range((alphabet_size - 1).bit_length()):
            goes_right = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector.of(goes_right))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        leaf_offsets = np.flatnonzero(is_run_start(symbols))
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Absent symbols return an arbitrary constant."""
        for level, bits in enumerate(self._levels):
            positions = self._descend(bits, positions, (symbols & (1 << level)) != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            goes_right = bits.at(positions)
            symbols += goes_right * (1 << level)
            positions = self._descend(bits, positions, goes_right)
        return symbols, positions - self._leaf_start[symbols]

    def _descend(
        self, bits: RankBitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        ones = bits.rank(positions)
        return np.where(goes_right, self._size - bits.ones + ones, positions - ones)


class FmIndex:
    """An index over a text's Burrows-Wheeler transform. Symbols must be below `alphabet_size`, and the last unique."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1], alphabet_size)
        self._first_row = sizes_to_offsets(
            np.bincount(symbols, minlength=alphabet_size)
        )
        self._is_sampled = RankBitVector.of(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each phrase `symbols[end - length:end]` and return its first row and match count."""
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._size)
        active, matched_length = np.arange(len(ends)), 0
        while len(active):
            matched_length += 1
            symbol = symbols[ends[active] - matched_length]
            for bound in (low, high):
                bound[active] = self._first_row[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (lengths[active] > matched_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position at which each row's suffix starts."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._is_sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbol, rank = self._preceding.symbol_and_rank(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._first_row[symbol] + rank
            steps = steps + 1
        return positions
