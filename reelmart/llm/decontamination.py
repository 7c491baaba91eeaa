"""Detect benchmark passages in training documents to prevent test set leakage.

Each task splits its documents into shards of a few megabytes, builds a word-level FM-index per shard, and searches it
for all benchmark windows (word n-grams). The search is partition-local: the benchmark is sent to the tasks in bounded
blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    build_list_array,
    sizes_to_offsets,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
    build_struct_array,
)
from reelmart.llm.fm_index import FmIndex
from reelmart.llm.texts import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    map_texts,
    unique_column_name,
)
from reelmart.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / CONTAMINATION_DENOMINATOR of its words overlap the benchmark.
CONTAMINATION_DENOMINATOR = 20
# Approximate size of the benchmark text sent to tasks at once. Each extra block costs a pass over the documents.
BLOCK_BYTES = 8 * 2**20

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_OVERLAP_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    output: str = "overlap",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Add a struct column describing the overlap of each document's `text` with benchmark items (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. The struct has `n_words`, `n_hit` (words covered
    by a matching window), the sorted `item_ids` of matching items, and the merged `spans` to remove, given as
    zero-based, end-exclusive word and code point offsets.

    Null and empty texts have no words, and an empty benchmark matches nothing. Texts are never truncated. Duplicate
    documents get the same result, and duplicate items count once. Items with a null ID contribute matches but are
    omitted from `item_ids`. An existing `output` column is replaced; all other columns are preserved.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)

    def compute_block_overlap(block: int, known_spans: Column) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        windows = BenchmarkWindows.of(block_items.toArrow(), window_words)
        return map_texts(
            partial(shard_overlap, windows), _OVERLAP_SCHEMA, F.col("text"), known_spans
        )

    null_spans = F.lit(None).cast(_SPANS_SCHEMA)
    if num_blocks == 1:
        return documents.withColumn(output, compute_block_overlap(0, null_spans))

    # Materialize only the matches for blocks 1 and up; the final pass merges them with those of block 0.
    join_key = unique_column_name(documents, f"{output}_key")
    prior_hits_col = unique_column_name(documents, f"{output}_known")
    keyed = documents.withColumn(
        join_key,
        F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")),
    )
    block_results = (
        keyed.select(join_key, compute_block_overlap(block, null_spans).alias("found"))
        for block in range(1, num_blocks)
    )
    hits = reduce(
        DataFrame.union,
        (materialize(df.filter(F.col("found.n_hit") > 0)) for df in block_results),
    )
    agg_exprs = [
        F.flatten(F.collect_set(f"found.{name}")).alias(name)
        for name in ("spans", "item_ids")
    ]
    joined = keyed.join(
        hits.groupBy(join_key).agg(F.struct(*agg_exprs).alias(prior_hits_col)),
        join_key,
        "left",
    )
    annotated = joined.withColumn(
        output, compute_block_overlap(0, F.col(prior_hits_col)["spans"])
    )
    block_item_ids = F.col(output)["item_ids"]
    item_ids = F.sort_array(
        F.coalesce(
            F.array_union(block_item_ids, F.col(prior_hits_col)["item_ids"]),
            block_item_ids,
        )
    )
    return annotated.withColumn(
        output, F.col(output).withField("item_ids", item_ids)
    ).drop(join_key, prior_hits_col)


def is_contaminated(overlap: Column) -> Column:
    """Return whether at least 5% of a document's words, and at least one word, overlap the benchmark."""
    return (overlap["n_hit"] > 0) & (
        overlap["n_hit"] * CONTAMINATION_DENOMINATOR >= overlap["n_words"]
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated documents, leaving the rest unchanged."""
    overlap_col = unique_column_name(documents, "overlap")
    return (
        with_benchmark_overlap(documents, benchmark, overlap_col)
        .filter(~is_contaminated(F.col(overlap_col)))
        .drop(overlap_col)
    )


def remove_contaminated_spans(text: Column, overlap: Column) -> Column:
    """Remove benchmark passages from the text, as an alternative to dropping the whole document."""
    starts = F.array_prepend(overlap["spans"]["end"], F.lit(0).cast("long"))
    ends = F.array_append(overlap["spans"]["start"], F.length(text).cast("long"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(clean_segments, ""))


@dataclass(frozen=True)
class BenchmarkWindows:
    """Windows of a benchmark block: slices of `words`, each with an index into `item_ids` (-1 for a null ID)."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> BenchmarkWindows:
        """Tokenize benchmark items and build their sliding windows."""
        items = items.sort_by("item_id")
        words = TokenizedTexts.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        lengths = np.minimum(words.counts, window_words)
        window_counts = (words.counts - lengths + 1) * (lengths > 0)
        encoded_words = words.values.dictionary_encode()
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        ends = concat_ranges(words.offsets[:-1] + lengths, window_counts).astype(
            np.int32
        )
        lengths, item_indices = np.repeat(
            [lengths, encoded_ids.indices.fill_null(-1)], window_counts, axis=1
        ).astype(np.int32)
        return cls(
            encoded_words.dictionary,
            encoded_words.indices.to_numpy(),
            ends,
            lengths,
            item_indices,
            encoded_ids.dictionary,
        )


def shard_overlap(
    windows: BenchmarkWindows, texts: pa.Array, known_spans: pa.ListArray
) -> pa.StructArray:
    """Index one shard, locate all window matches, and merge them with `known_spans`."""
    words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS)
    # Each indexed text ends with a unique sentinel, so matches cannot cross text boundaries.
    text_starts = sizes_to_offsets(words.counts + 1)
    starts, lengths, phrase_ids, items_by_phrase = _find_occurrences(windows, words)
    hit_text_indices = np.searchsorted(text_starts, starts, side="right") - 1

    prior_spans = known_spans.flatten()
    prior_offsets = text_starts[
        sizes_to_segment_ids(known_spans.value_lengths().fill_null(0))
    ]
    span_starts, span_ends = merge_spans(
        np.concatenate(
            [starts, prior_offsets + prior_spans.field("first_word").to_numpy()]
        ),
        np.concatenate(
            [starts + lengths, prior_offsets + prior_spans.field("end_word").to_numpy()]
        ),
    )
    text_indices = np.searchsorted(text_starts, span_starts, side="right") - 1
    spans = build_struct_array(
        first_word=span_starts - text_starts[text_indices],
        end_word=span_ends - text_starts[text_indices],
        start=words.code_points_before(
            words.starts[span_starts - text_indices], text_indices
        ),
        end=words.code_points_before(
            words.ends[span_ends - text_indices - 1], text_indices
        ),
    )
    return build_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(text_indices, span_ends - span_starts, len(texts)).astype(
            np.int64
        ),
        item_ids=_group_items_by_text(
            windows, len(texts), hit_text_indices, phrase_ids, items_by_phrase
        ),
        spans=build_list_array(spans, text_indices, len(texts)),
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _find_occurrences(
    windows: BenchmarkWindows, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each match's start, length and phrase ID, plus the items per phrase. Identical windows share an ID."""
    encoded_words = words.values.dictionary_encode()
    unknown_symbol = len(encoded_words.dictionary)
    sentinels = unknown_symbol + 1 + np.arange(len(words.counts))
    index = FmIndex(
        np.insert(encoded_words.indices.to_numpy(), words.offsets[1:], sentinels),
        int(sentinels[-1]) + 1,
    )
    symbols = (
        pc.index_in(windows.vocabulary, encoded_words.dictionary)
        .fill_null(unknown_symbol)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[windows.words], windows.ends, windows.lengths
    )

    matched_windows = np.flatnonzero(counts)
    matched_windows = matched_windows[
        np.lexsort((windows.lengths[matched_windows], first_rows[matched_windows]))
    ]
    run_starts = np.flatnonzero(
        is_run_start(first_rows[matched_windows], windows.lengths[matched_windows])
    )
    unique_windows = matched_windows[run_starts]
    starts = index.locate(
        concat_ranges(first_rows[unique_windows], counts[unique_windows])
    )
    phrase_ids = sizes_to_segment_ids(counts[unique_windows])
    return (
        starts,
        windows.lengths[unique_windows][phrase_ids],
        phrase_ids,
        np.split(windows.items[matched_windows], run_starts[1:]),
    )


def _group_items_by_text(
    windows: BenchmarkWindows,
    count: int,
    texts: np.ndarray,
    phrase_ids: np.ndarray,
    items_by_phrase: list[np.ndarray],
) -> pa.ListArray:
    items_by_text: list[set[int]] = [set() for _ in range(count)]
    for pair in np.unique(texts * len(items_by_phrase) + phrase_ids):
        text_idx, phrase_id = divmod(int(pair), len(items_by_phrase))
        items_by_text[text_idx].update(items_by_phrase[phrase_id].tolist())
    item_lists = pa.array(
        [sorted(item_indices - {-1}) for item_indices in items_by_text],
        pa.list_(pa.int32()),
    )
    return pa.ListArray.from_arrays(
        item_lists.offsets, windows.item_ids.take(item_lists.values)
    )
