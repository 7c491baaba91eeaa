"""Connected components of a graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookups import join_salted_lookup
from reelmart.scratch import materialize

# Contract the graph until at most this many edges remain, few enough for a single task to process.
EDGES_IN_LAST_PASS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`), with the smallest node connected to it as `component`.

    Each pass contracts nodes into local roots and keeps only the edges between different roots. Roots are chosen by a
    hash that is reseeded on every pass, so even a long chain shrinks by a constant fraction each time and the number
    of passes is logarithmic in the graph size.

    Root mappings are never broadcast: they grow with the graph and are many times larger in memory than on disk.
    """
    root_mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while edges.count() > EDGES_IN_LAST_PASS:
        roots = materialize(_find_local_roots(edges, seed=len(root_mappings)))
        root_mappings.append(roots)
        relabeled = _relabel_nodes(
            materialize(_relabel_nodes(edges, "a", roots)), "b", roots
        ).filter(F.col("a") != F.col("b"))
        edges = materialize(
            relabeled.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    final_roots = materialize(
        edges.coalesce(1).mapInArrow(
            _assign_min_roots, edges.toDF("node", "leader").schema
        )
    )
    if not root_mappings:
        return final_roots.toDF("node", "component")
    for mapping in reversed(root_mappings):
        final_roots = materialize(_relabel_nodes(mapping, "leader", final_roots))
    component_ids = final_roots.groupBy("leader").agg(F.min("node").alias("component"))
    return join_salted_lookup(
        final_roots, component_ids, "leader", row_id="node", may_broadcast=False
    ).select("node", "component")


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-based node index with the lowest index in its component, given edges from `a` to `b`."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _relabel_nodes(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` of a two-column DataFrame with its root, if it has one."""
    (other_column,) = set(rows.columns) - {column}
    lookup = roots.select("node", "leader").toDF(column, "_leader")
    joined = join_salted_lookup(
        rows, lookup, column, row_id=other_column, may_broadcast=False
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(rows.columns)


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its local root: the node with the lowest hash connected to it within any single Arrow batch."""

    def assign_batch_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = np.concatenate(
                [batch["rank_a"].to_numpy(), batch["rank_b"].to_numpy()]
            )
            yield _assign_roots(
                pa.concat_arrays([batch["a"], batch["b"]]), np.argsort(ranks)
            )

    def hash_rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    sorted_edges = edges.repartitionByRange("a", "b").sortWithinPartitions("a")
    ranked = sorted_edges.withColumns(
        {"rank_a": hash_rank("a"), "rank_b": hash_rank("b")}
    )
    candidate_roots = ranked.mapInArrow(
        assign_batch_roots, edges.toDF("node", "leader").schema
    )
    return candidate_roots.groupBy("node").agg(
        F.min_by("leader", hash_rank("leader")).alias("leader")
    )


def _assign_min_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in edge_batches]
        )
        yield _assign_roots(endpoints, pc.sort_indices(endpoints).to_numpy())


def _assign_roots(endpoints: pa.Array, sort_indices: np.ndarray) -> pa.RecordBatch:
    """Map each node to the first node of its component in sort order. `endpoints` lists all sources, then all targets."""
    encoded = endpoints.take(sort_indices).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[sort_indices] = encoded.indices.to_numpy()
    root_indices = label_components(*np.split(node_indices, 2), len(encoded.dictionary))
    return pa.record_batch(
        {"node": encoded.dictionary, "leader": encoded.dictionary.take(root_indices)}
    )
