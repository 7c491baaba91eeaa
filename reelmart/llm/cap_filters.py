"""Locality-sensitive filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction that matches the unit vectors in the spherical cap around it. Filters far outnumber vectors, so
unrelated vectors rarely collide, while similar vectors share many filters. The directions are all concatenations of one
codeword per coordinate block, so list decoding finds a vector's filters without an exhaustive search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Per code: the approximate number of filters per indexed vector, and the average number that a vector matches.
# Matches within one code mostly share codewords, so their misses are correlated. Many sparse codes with a few large
# blocks therefore find a pair with the fewest filters.
FILTERS_PER_VECTOR = 300
MATCHES_PER_CODE = 1
MAX_CODEWORDS = 2048

# Shorter vectors are padded: in low dimensions, small caps are narrower than the angle between near duplicates.
_MIN_DIMENSIONS = 64
_CALIBRATION_PAIRS = 8000
_MAX_CODES = 1000
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class CapFilters:
    """Product codes sharing one random `rotation`. Each assigns coordinates to blocks by a permutation in `orders`.

    `codewords` is indexed by block, coordinate and codeword. A vector matches a filter if their inner product is at
    least `height`.
    """

    rotation: np.ndarray
    orders: np.ndarray
    codewords: np.ndarray
    height: float

    @classmethod
    def design(
        cls,
        dimensions: int,
        vectors: int,
        min_cosine: float,
        miss_rate: float,
        seed: int = 0,
    ) -> CapFilters:
        """Build enough codes to give pairs at exactly `min_cosine` a false negative rate of about `miss_rate`.

        The rotation randomizes every pair, so per-code recall measured on synthetic pairs holds for any dataset.
        """
        rng = np.random.default_rng(seed)
        num_filters = FILTERS_PER_VECTOR * vectors
        num_blocks = max(2, math.ceil(math.log(num_filters, MAX_CODEWORDS)))
        num_codewords = math.ceil(num_filters ** (1 / num_blocks))
        block_dim = math.ceil(max(dimensions, _MIN_DIMENSIONS) / num_blocks)
        padded_dim = num_blocks * block_dim
        rotation = np.linalg.qr(rng.standard_normal((padded_dim, padded_dim)))[
            0
        ].astype(np.float32)
        codewords = _normalize(
            rng.standard_normal((num_blocks, block_dim, num_codewords), np.float32),
            axis=1,
        ) / math.sqrt(num_blocks)
        threshold = _cap_threshold(
            padded_dim, MATCHES_PER_CODE / num_codewords**num_blocks
        )

        def build_filters(num_codes: int) -> CapFilters:
            return cls(
                rotation,
                rng.permuted(np.tile(np.arange(padded_dim), (num_codes, 1)), axis=1),
                codewords,
                threshold,
            )

        calibration_filters = build_filters(1)
        matches = (
            calibration_filters.decode(side)
            for side in _sample_pairs_at_cosine(min_cosine, padded_dim, rng)
        )
        collisions = set.intersection(
            *(
                set(zip(rows.tolist(), filter_ids.tolist()))
                for rows, filter_ids in matches
            )
        )
        recall = (len({row for row, _ in collisions}) + 1) / (_CALIBRATION_PAIRS + 2)
        num_codes = math.ceil(math.log(miss_rate) / math.log1p(-recall))
        if num_codes > _MAX_CODES:
            raise ValueError(
                f"Vectors with a cosine of {min_cosine} are too far apart for these filters."
            )
        return replace(build_filters(num_codes), rotation=rotation[:dimensions])

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter IDs of all matches for the given unit vectors, sorted by row."""
        rotated = vectors.astype(np.float32) @ self.rotation
        rows = [np.zeros(0, np.int64)]
        filter_ids = [np.zeros(0, np.int64)]
        for start in range(0, len(rotated), _DECODE_BATCH_SIZE):
            for code in range(len(self.orders)):
                batch_rows, batch_filter_ids = self._list_decode(
                    code, rotated[start : start + _DECODE_BATCH_SIZE]
                )
                rows.append(start + batch_rows)
                filter_ids.append(batch_filter_ids)
        sort_indices = np.argsort(np.concatenate(rows), kind="stable")
        return (
            np.concatenate(rows)[sort_indices],
            np.concatenate(filter_ids)[sort_indices],
        )

    def _list_decode(
        self, code: int, rotated: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate codewords block by block, pruning prefixes that can no longer reach the threshold."""
        num_blocks, block_dim, num_codewords = self.codewords.shape
        subvectors = (
            rotated[:, self.orders[code]]
            .reshape(-1, num_blocks, block_dim)
            .swapaxes(0, 1)
        )
        scores = np.ascontiguousarray(subvectors) @ self.codewords
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(slack >= 0)
        filter_ids = np.full(len(rows), code)
        slack = slack[rows]
        for block in range(num_blocks):
            remaining_slack = (
                scores[block, rows] + (slack - max_scores[block, rows])[:, None]
            )
            prefix_idx, codeword_idx = np.divmod(
                np.flatnonzero(remaining_slack >= 0), num_codewords
            )
            rows = rows[prefix_idx]
            filter_ids = filter_ids[prefix_idx] * num_codewords + codeword_idx
            slack = remaining_slack[prefix_idx, codeword_idx]
        return rows, filter_ids


def _normalize(vectors: np.ndarray, axis: int) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=axis, keepdims=True)


def _cap_threshold(dimensions: int, fraction: float) -> float:
    """Return the inner product threshold of a spherical cap covering `fraction` of the unit sphere."""
    thresholds = np.linspace(1, -1, 200_001)
    tail_mass = np.cumsum((1 - thresholds**2) ** ((dimensions - 3) / 2))
    return float(thresholds[np.searchsorted(tail_mass, fraction * tail_mass[-1])])


def _sample_pairs_at_cosine(
    cosine: float, dimensions: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, directions = _normalize(
        rng.standard_normal((2, _CALIBRATION_PAIRS, dimensions)), axis=2
    )
    orthogonal = _normalize(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True), axis=1
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
