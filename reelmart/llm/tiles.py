"""Compare vectors that pass the same filter in bounded-size tiles, without materializing candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from reelmart.operators.components import label_components
from reelmart.operators.lookups import join_narrow_lookup
from reelmart.scratch import materialize

# Each filter's vectors are hash-partitioned into blocks of about this size. A tile holds one or two blocks.
BLOCK_VECTORS = 512


def normalize_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalize non-zero vectors and return them as the rows of a zero-padded float64 matrix."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[sizes_to_segment_ids(sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def count_links(members: DataFrame, dimensions: int, min_cosine: float) -> DataFrame:
    """Return per-tile rows of a vector's `id`, its partial `links` count and its connected component's `root`.

    `members` has one row per vector with `id`, `vector`, `copies`, `kind`, `filters` and `clique`. Only vectors of the
    same kind are linked. Each pair is counted in its first shared filter, weighted by the other vector's `copies`.
    Pairs within a clique are skipped, so a filter's largest clique is compared only with the filter's other vectors.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _verify_tiles(batch, dimensions, min_cosine)

    return _build_tiles(members).mapInArrow(
        verify_batches, "id long, links long, root long"
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    exploded = members.withColumn("filter", F.explode("filters"))
    largest_clique = F.max(F.struct("count", "clique"))
    cliques_by_filter = exploded.groupBy("filter", "clique").count().groupBy("filter")
    layouts = cliques_by_filter.agg(
        largest_clique["clique"].alias("core"),
        F.ceil(largest_clique["count"] / BLOCK_VECTORS).alias("core_blocks"),
        F.ceil((F.sum("count") - largest_clique["count"]) / BLOCK_VECTORS).alias(
            "outer_blocks"
        ),
    )
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    in_core = F.col("clique") == F.col("core")
    joined = join_narrow_lookup(
        exploded, materialize(layouts.filter(n_outer > 0)), "filter", row_id="id"
    ).filter(n_outer > 0)

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n_blocks)

    # Outer blocks come first. Each pairs with every later block, and is compared with itself when paired with the next.
    block, partner = F.col("block"), F.col("partner")
    blocked = joined.withColumn(
        "block",
        F.when(in_core, n_outer + hash_to_block(n_core)).otherwise(
            hash_to_block(n_outer)
        ),
    )
    partners = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    paired = blocked.withColumn("partner", F.explode(partners)).filter(block != partner)
    member = F.struct(
        "id",
        "vector",
        "copies",
        "kind",
        "filters",
        "clique",
        (block < partner).alias("is_low"),
    )
    tiles = paired.groupBy(
        "filter",
        F.least(block, partner).alias("low"),
        F.greatest(block, partner).alias("high"),
    )
    return tiles.agg(F.collect_list(member).alias("members"))


def _verify_tiles(
    tiles: pa.RecordBatch, dimensions: int, min_cosine: float
) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    ids, copies, kinds, cliques, is_low = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("id", "copies", "kind", "clique", "is_low")
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    offsets = sizes_to_offsets(tiles["members"].value_lengths())
    tile_keys = (tiles[name].to_numpy() for name in ("filter", "low", "high"))
    for tile, filter_id, low_block, high_block in zip(
        map(slice, offsets, offsets[1:]), *tile_keys
    ):
        vectors = normalize_vectors(members.field("vector")[tile], dimensions)
        prior_filters = _build_prior_filter_matrix(
            members.field("filters")[tile], filter_id
        )
        low = np.flatnonzero(is_low[tile])
        is_candidate = ~is_low[tile] | (
            (high_block == low_block + 1) & (low[:, None] < np.arange(len(vectors)))
        )
        is_candidate &= (kinds[tile][low, None] == kinds[tile]) & (
            cliques[tile][low, None] != cliques[tile]
        )
        rows, dst = np.nonzero(
            is_candidate
            & (vectors[low] @ vectors.T >= min_cosine)
            & (prior_filters[low] @ prior_filters.T == 0)
        )
        src = low[rows]
        link_counts[tile] = np.bincount(
            np.append(src, dst), copies[tile][np.append(dst, src)], len(vectors)
        )
        roots[tile] = ids[tile][label_components(src, dst, len(vectors))]
    return pa.record_batch({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _build_prior_filter_matrix(filters: pa.ListArray, filter_id: int) -> np.ndarray:
    """Build an indicator matrix of which vectors (rows) pass which filters before `filter_id` (columns)."""
    passed_ids = filters.flatten().to_numpy()
    rows = sizes_to_segment_ids(filters.value_lengths())
    prior_ids, columns = np.unique(
        passed_ids[passed_ids < filter_id], return_inverse=True
    )
    matrix = np.zeros((len(filters), len(prior_ids)), np.float32)
    matrix[rows[passed_ids < filter_id], columns] = 1
    return matrix
