"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Uses best-fit decreasing (Ding et al., ICML 2024) with two conflict constraints: a sequence never holds two chunks from
the same source or the same duplicate cluster, so that a model can't copy one part of its context from another.

Chunks are hash-partitioned into groups of a fixed target size and packed independently. Each group is a uniform sample
of the corpus, so a hot source or cluster is spread evenly, and small groups pack almost as well as one global pass.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.tokens import token_count
from reelmart.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 4096


class Bin(NamedTuple):
    """A partially filled sequence with bitmasks of its sources and clusters. Bins sort by remaining capacity."""

    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    sizes: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Assign each chunk, in order, to the best-fitting bin with no mask conflict. Yield its bin number and offset."""
    bins: list[Bin] = []
    num_bins = 0
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        candidates = range(bisect_left(bins, (size,)), len(bins))
        compatible = (
            i
            for i in candidates
            if not (bins[i].sources & source_mask or bins[i].clusters & cluster_mask)
        )
        best_index = next(compatible, None)
        best_bin = (
            Bin(capacity, num_bins) if best_index is None else bins.pop(best_index)
        )
        num_bins += best_index is None
        yield best_bin.number, capacity - best_bin.residual
        if best_bin.residual > size:
            insort(
                bins,
                Bin(
                    best_bin.residual - size,
                    best_bin.number,
                    best_bin.sources | source_mask,
                    best_bin.clusters | cluster_mask,
                ),
            )


def pack_lengths(doc_lengths: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Build a packing plan from each document's `doc_id`, `n_tokens`, `source` and `cluster`.

    Only documents longer than `capacity` are split, into full chunks and a remainder. Returns one row per chunk: those
    four columns with the chunk's own `n_tokens`, plus its `token_start` in the document, `bin_id` and `bin_offset`.

    A null source or cluster never conflicts. A document with a null length or no tokens yields one empty chunk.
    Rows are deduplicated on all four columns. Ties between chunks are broken by id, so the plan doesn't depend on the
    input partitioning. Other columns are ignored, and empty input gives an empty plan.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    documents = doc_lengths.select("doc_id", "source", "cluster", length).distinct()
    chunk_starts = F.sequence(
        F.lit(0),
        F.greatest(F.col("length") - 1, F.lit(0)),
        F.lit(capacity).cast("long"),
    )
    chunk_size = F.least(F.col("length") - F.col("token_start"), F.lit(capacity))
    exploded = documents.withColumn("token_start", F.explode(chunk_starts)).withColumn(
        "n_tokens", chunk_size
    )
    chunks = materialize(exploded.drop("length"))
    num_groups = math.ceil(max(chunks.count(), 1) / PIECES_PER_GROUP)

    def pack_group(group: pa.Table) -> pa.Table:
        plan = _choose_best_packing(group, capacity)
        bin_ids = plan["bin"].to_numpy() * num_groups + plan["group"].to_numpy()
        return plan.drop_columns(["bin", "group"]).append_column("bin_id", [bin_ids])

    schema = chunks.withColumns(
        {name: F.lit(None).cast("long") for name in ("bin_id", "bin_offset")}
    ).schema
    bucketed = chunks.withColumn(
        "group", F.pmod(F.xxhash64(*chunks.columns), F.lit(num_groups))
    )
    return bucketed.groupBy("group").applyInArrow(pack_group, schema)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Count the tokens in `text` and build a plan with `pack_lengths`, treating identical texts as one cluster.

    Each count includes an EOS token, so null and empty texts have length 1.
    """
    text = F.col("text")
    derived_cols = (
        token_count(text, tokenizer_path).alias("n_tokens"),
        F.xxhash64(text).alias("cluster"),
    )
    return pack_lengths(documents.select("doc_id", "source", *derived_cols), capacity)


def assemble_sequences(plan: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join a plan to token `ids` on `doc_id` and return the `ids`, `doc_ids` and `offsets` for each `bin_id`."""
    chunks_by_doc = plan.groupBy("doc_id").agg(
        F.collect_list(F.struct(*plan.columns)).alias("pieces")
    )
    chunks_with_ids = F.transform(
        "pieces",
        lambda chunk: chunk.withField(
            "ids", F.slice("ids", chunk["token_start"] + 1, chunk["n_tokens"])
        ),
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "ids"))
    ).alias("parts")
    bins = (
        tokens.select("doc_id", "ids")
        .join(chunks_by_doc, "doc_id")
        .select(F.inline(chunks_with_ids))
        .groupBy("bin_id")
        .agg(sorted_chunks)
    )
    return bins.select(
        "bin_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.bin_offset").alias("offsets"),
    )


def _choose_best_packing(chunks: pa.Table, capacity: int) -> pa.Table:
    """Pack once by descending length and once with high-conflict chunks prioritized; return the plan with fewer bins.

    By length alone, a hot source's short chunks come last, conflict with every open bin, and each need a new one.
    """
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "token_start", "cluster", "source")]
    )

    def pack_by_priority(priority: np.ndarray) -> pa.Table:
        sorted_chunks = chunks.take(np.argsort(-priority, kind="stable"))
        source_masks = _build_conflict_masks(sorted_chunks["source"])
        cluster_masks = _build_conflict_masks(sorted_chunks["cluster"])
        bins, offsets = zip(
            *pack_best_fit(
                sorted_chunks["n_tokens"].to_pylist(),
                source_masks,
                cluster_masks,
                capacity,
            )
        )
        return sorted_chunks.append_column("bin", [bins]).append_column(
            "bin_offset", [offsets]
        )

    relative_lengths = chunks["n_tokens"].to_numpy() / capacity
    conflict_scores = _relative_frequencies(chunks["source"]) + _relative_frequencies(
        chunks["cluster"]
    )
    return min(
        pack_by_priority(relative_lengths),
        pack_by_priority(relative_lengths + conflict_scores),
        key=lambda plan: plan["bin"].to_numpy().max(),
    )


def _relative_frequencies(values: pa.ChunkedArray) -> np.ndarray:
    counts = Counter(values.drop_null().to_pylist())
    return np.array([counts[value] for value in values.to_pylist()]) / len(values)


def _build_conflict_masks(values: pa.ChunkedArray) -> list[int]:
    """Return a bitmask per element: a distinct bit for each repeated value, and 0 for unique values and nulls."""
    value_list = values.to_pylist()
    repeated_values = [
        value
        for value, count in Counter(value_list).items()
        if count > 1 and value is not None
    ]
    mask_by_value = {value: 1 << i for i, value in enumerate(repeated_values)}
    return [mask_by_value.get(value, 0) for value in value_list]
