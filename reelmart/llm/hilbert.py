"""Map rows onto a Hilbert curve over several columns, so that nearby rows have similar values in all of them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.running_totals import compute_prefix_sums


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of points with `bits` bits per coordinate (Skilling, AIP Conf. Proc. 707, 2004)."""
    axes = [coordinates.astype(np.int64) for coordinates in cells]
    # From the most significant bit down, invert the first axis's lower bits or swap them with the current axis's.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - is_bit_set))
            axes[0] ^= swap_mask | (low_mask * is_bit_set)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


@dataclass(frozen=True)
class Axis:
    """Bin boundaries for one dimension: values in `[lows[i], lows[i + 1])` map to `cells[i]`, and nulls to cell 0."""

    lows: np.ndarray
    cells: np.ndarray

    def quantise(self, values: pa.Array) -> np.ndarray:
        """Map each value to its grid cell."""
        bin_indices = np.searchsorted(
            self.lows, values.drop_null().to_numpy(zero_copy_only=False), side="right"
        )
        cells = np.zeros(len(values), np.int64)
        cells[values.is_valid().to_numpy(zero_copy_only=False)] = np.append(
            0, self.cells
        )[bin_indices]
        return cells


@dataclass(frozen=True)
class Grid:
    """An order-preserving grid with approximately equal-frequency bins in each dimension, regardless of skew."""

    axes: Sequence[Axis]
    bits: int

    def curve(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return the Hilbert index of each row, given one column of values per dimension."""
        return hilbert_index(
            [axis.quantise(values) for axis, values in zip(self.axes, columns)],
            self.bits,
        )


def fit_grid(df: DataFrame, dimensions: Sequence[str], bits: int) -> Grid:
    """Fit a grid to numeric, temporal or string columns using exact global ranks. Collects one row per bin."""
    if not 0 < len(dimensions) * bits < 64:
        raise ValueError("The dimensions must have between 1 and 63 bits together.")
    value_cols = [f"value{i}" for i in range(len(dimensions))]

    def build_axis_struct(axis: int) -> Column:
        values = (
            F.when(F.lit(i == axis), F.col(column))
            for i, column in enumerate(dimensions)
        )
        return F.struct(
            F.lit(axis).alias("axis"), *map(Column.alias, values, value_cols)
        )

    counts = (
        df.select(F.inline(F.array(*map(build_axis_struct, range(len(value_cols))))))
        .groupBy("axis", *value_cols)
        .count()
    )
    ranked = compute_prefix_sums(counts, ["axis", *value_cols], ["count"])
    row_count = max(df.count(), 1)
    cell = F.floor(
        (F.col("count_before") % row_count + F.col("count") / 2) / row_count * 2**bits
    ).alias("cell")
    lower_bounds = (
        ranked.groupBy("axis", cell)
        .agg(*(F.min(c).alias(c) for c in value_cols))
        .toArrow()
        .sort_by("cell")
    )
    axis_bounds = (lower_bounds.select([c, "cell"]).drop_null() for c in value_cols)
    return Grid(
        [
            Axis(*(column.to_numpy() for column in table.columns))
            for table in axis_bounds
        ],
        bits,
    )
