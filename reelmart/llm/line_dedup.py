"""Remove boilerplate by deduplicating long lines across documents, keeping each in only one document.

Line text is never shuffled or joined. The first pass computes the document frequency of each line hash and stores the
repeated hashes in a sharded `line_index`. In the second pass, each document probes the index for its own lines.

The most frequent keys are broadcast, up to a fixed limit. Any remaining keys stay distributed across the cluster, and
probes that miss the broadcast index are shuffled to those shards. Hot keys are all broadcast, so they cause no skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelmart.llm.arrays import (
    build_list_array,
    is_run_start,
    sizes_to_segment_ids,
    build_struct_array,
)
from reelmart.llm.line_index import (
    build_shards,
    extract_keys,
    probe_index,
    shard_number,
)
from reelmart.llm.texts import map_texts, unique_column_name
from reelmart.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Maximum number of keys to broadcast (about 40 MB).
RESIDENT_KEYS = 2_000_000
# Approximate upper bound on the number of keys, and of probes, per shard.
SHARD_SIZE = 250_000

_KEYS_SCHEMA = "array<struct<hash: long, fingerprint: long>>"


def with_lines_deduplicated(
    documents: DataFrame,
    output: str = "deduplicated",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Add a struct column with each document's deduplicated `text`, original `n_lines` and `n_dropped`.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least `min_chars`
    code points found in at least `min_documents` documents is dropped from all but the one with the largest `doc_id`.

    Null or empty text counts as one empty line, and long texts are not truncated. Every row counts as a document, and
    rows tied for the largest id all keep the line. Null ids sort first. Empty input gives empty output. An existing
    `output` column is replaced; all other columns are preserved.
    """
    line_keys = documents.select(
        _doc_id(),
        F.inline(
            map_texts(
                partial(_get_distinct_line_keys, min_chars), _KEYS_SCHEMA, F.col("text")
            )
        ),
    )
    key_counts = line_keys.groupBy("hash", "fingerprint").agg(
        F.count("*").alias("documents"), F.max("id").alias("owner")
    )
    repeated_keys = materialize(key_counts.filter(F.col("documents") > 1))
    num_keys, total_frequency = repeated_keys.select(
        F.count("*"), F.sum("documents")
    ).first()

    # Fewer than RESIDENT_KEYS keys can have a document frequency above this cutoff, which bounds the broadcast size.
    broadcast_cutoff = (
        0 if num_keys <= RESIDENT_KEYS else total_frequency // RESIDENT_KEYS
    )
    num_shards = math.ceil(max(min(num_keys, RESIDENT_KEYS), 1) / SHARD_SIZE)
    frequent_shards = (
        build_shards(
            repeated_keys.filter(F.col("documents") > broadcast_cutoff), num_shards
        )
        .toArrow()
        .to_pylist()
    )
    index = documents.sparkSession.sparkContext.broadcast(
        {shard["shard"]: shard for shard in frequent_shards}
    )
    remover = _DuplicateLineRemover(index, num_shards, min_chars, min_documents)

    def deduplicate_lines(extra_duplicates: Column) -> Column:
        result_schema = "text string, n_lines long, n_dropped long"
        return map_texts(
            remover.clean, result_schema, F.col("text"), _doc_id(), extra_duplicates
        )

    if broadcast_cutoff < min_documents:
        return documents.withColumn(
            output, deduplicate_lines(F.lit(None).cast("array<long>"))
        )
    row_key_col = unique_column_name(documents, f"{output}_row")
    duplicates_col = unique_column_name(documents, f"{output}_lost")
    duplicates = _probe_distributed_shards(
        documents,
        repeated_keys.filter(
            F.col("documents").between(min_documents, broadcast_cutoff)
        ),
        remover,
    )
    joined = documents.withColumn(row_key_col, _row_key()).join(
        duplicates.toDF(row_key_col, duplicates_col), row_key_col, "left"
    )
    return joined.withColumn(output, deduplicate_lines(F.col(duplicates_col))).drop(
        row_key_col, duplicates_col
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop duplicate lines from `text`, keeping all rows and columns. Update `n_chars`, if present, in changed rows."""
    result_col = unique_column_name(documents, "deduplicated")
    text = F.col(result_col)["text"]
    is_changed = F.col(result_col)["n_dropped"] > 0
    updates = {"text": F.when(is_changed, text).otherwise(F.col("text"))}
    if n_chars_type := dict(documents.dtypes).get("n_chars"):
        updates["n_chars"] = F.when(
            is_changed, F.length(text).cast(n_chars_type)
        ).otherwise(F.col("n_chars"))
    return (
        with_lines_deduplicated(documents, result_col, min_chars, min_documents)
        .withColumns(updates)
        .drop(result_col)
    )


def _doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def _probe_distributed_shards(
    documents: DataFrame, key_counts: DataFrame, remover: _DuplicateLineRemover
) -> DataFrame:
    """Probe a distributed index of `key_counts` and return the line fingerprints to drop from each affected row."""
    unmatched_keys = F.inline(
        map_texts(remover.unanswered_keys, _KEYS_SCHEMA, F.col("text"))
    )
    probes = materialize(
        documents.select(_row_key(), _doc_id(), "text").select(
            "row", "id", unmatched_keys
        )
    )
    num_shards = math.ceil(max(probes.count(), 1) / SHARD_SIZE)
    min_documents = remover.min_documents

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        doc_counts, owners = probe_index(
            {row["shard"]: row for row in shard.to_pylist()},
            num_shards,
            extract_keys(shard_probes),
        )
        is_duplicate = (doc_counts >= min_documents) & (
            owners != shard_probes["id"].to_numpy()
        )
        return shard_probes.select(["row", "fingerprint"]).filter(is_duplicate)

    probes_by_shard = probes.withColumn("shard", shard_number(num_shards)).groupBy(
        "shard"
    )
    cogrouped = probes_by_shard.cogroup(
        build_shards(key_counts, num_shards).groupBy("shard")
    )
    return (
        cogrouped.applyInArrow(probe_shard, "row long, fingerprint long")
        .groupBy("row")
        .agg(F.collect_set("fingerprint"))
    )


class _LineBatch:
    """The flattened lines of a batch of texts, their source `rows`, and the hash `keys` of those `long` enough."""

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self.values = line_lists.flatten()
        self.counts = line_lists.value_lengths().to_numpy().astype(np.int64)
        self.rows = sizes_to_segment_ids(self.counts)
        trimmed = pc.ascii_trim_whitespace(self.values)
        self.long = np.flatnonzero(pc.utf8_length(trimmed).to_numpy() >= min_chars)
        normalized = (
            pc.ascii_lower(trimmed.take(self.long))
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        self.keys = np.frombuffer(
            b"".join(map(xxh3_128_digest, normalized)), np.int64
        ).reshape(-1, 2)

    def distinct_keys(self, selection: np.ndarray | slice) -> pa.ListArray:
        """Return each text's distinct keys among the selected long lines."""
        row_indices = self.rows[self.long][selection]
        keys = self.keys[selection]
        order = np.lexsort((*keys.T, row_indices))
        first_indices = order[is_run_start(row_indices[order], *keys[order].T)]
        return build_list_array(
            build_struct_array(
                hash=keys[first_indices, 0], fingerprint=keys[first_indices, 1]
            ),
            row_indices[first_indices],
            len(self.counts),
        )


def _get_distinct_line_keys(min_chars: int, texts: pa.Array) -> pa.ListArray:
    return _LineBatch(texts, min_chars).distinct_keys(slice(None))


@dataclass(frozen=True)
class _DuplicateLineRemover:
    """Executor-side lookup and removal of duplicate lines using the broadcast part of the index."""

    index: Broadcast
    shards: int
    min_chars: int
    min_documents: int

    def unanswered_keys(self, texts: pa.Array) -> pa.ListArray:
        lines = _LineBatch(texts, self.min_chars)
        doc_counts, _ = probe_index(self.index.value, self.shards, lines.keys)
        return lines.distinct_keys(doc_counts == 0)

    def clean(
        self, texts: pa.Array, ids: pa.Array, extra_duplicates: pa.ListArray
    ) -> pa.StructArray:
        lines = _LineBatch(texts, self.min_chars)
        row_indices = lines.rows[lines.long]
        doc_counts, owners = probe_index(self.index.value, self.shards, lines.keys)
        is_duplicate = (doc_counts >= self.min_documents) & (
            owners != ids.to_numpy()[row_indices]
        )
        # Add the row index to each fingerprint so that it only matches the line in that row.
        row_fingerprints = extra_duplicates.flatten().to_numpy() + sizes_to_segment_ids(
            extra_duplicates.value_lengths().fill_null(0)
        )
        is_duplicate |= np.isin(lines.keys[:, 1] + row_indices, row_fingerprints)

        retained_indices = np.delete(
            np.arange(len(lines.values)), lines.long[is_duplicate]
        )
        retained_lines = build_list_array(
            lines.values.take(retained_indices),
            lines.rows[retained_indices],
            len(texts),
        )
        return build_struct_array(
            text=pc.binary_join(retained_lines, pa.scalar("\n", texts.type)),
            n_lines=lines.counts,
            n_dropped=np.bincount(row_indices[is_duplicate], minlength=len(texts)),
        )
