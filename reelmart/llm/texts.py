"""Vectorized processing of text columns in slices of a few megabytes, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import sizes_to_offsets

# Task memory scales with this limit or the longest text, whichever is larger, because texts are never split.
SLICE_BYTES = 4 * 2**20


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


LETTERS_AND_DIGITS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
NON_WHITESPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def map_texts(
    func: Callable[..., pa.Array], return_type: str, text: Column, *other_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to row slices of the text column and any other columns.

    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_batch_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    text_udf = F.arrow_udf(apply_to_slices, return_type).asNondeterministic()
    return text_udf(F.make_valid_utf8(F.coalesce(text, F.lit(""))), *other_cols)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most `SLICE_BYTES`. A text over the limit gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right"))
            - 1,
        )
        yield slice(start, stop)
        # Workers are reused across tasks, so release Arrow's freed memory for the next operator's NumPy arrays.
        pa.default_memory_pool().release_unused()
        start = stop


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order and ASCII-lowercased.

    `data` holds the concatenated text bytes. `text_offsets` locates each text in it, and `starts` and `ends` locate
    each word. Text i contains the words from `offsets[i]` (inclusive) to `offsets[i + 1]` (exclusive).
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_class_table: bytes) -> TokenizedTexts:
        """Split texts into maximal runs of the bytes selected by a `build_byte_class_table` table."""
        lowercased = pa.concat_arrays([pc.ascii_lower(texts)])
        text_offsets = sizes_to_offsets(pc.binary_length(lowercased).to_numpy())
        content = bytes(lowercased.buffers()[2] or b"")[: text_offsets[-1]]
        is_word_byte = np.frombuffer(content.translate(byte_class_table), bool)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        runs = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        word_indices = np.flatnonzero(is_word_byte[boundaries[:-1]])
        starts = boundaries[word_indices]
        ends = boundaries[word_indices + 1]
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            runs.take(word_indices),
            offsets,
            starts,
            ends,
            np.frombuffer(content, np.uint8),
            text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def code_points_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets within their respective texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.text_offsets[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )
