"""Weighted PageRank on an undirected bipartite graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookups import join_salted_lookup
from reelmart.scratch import materialize

# Nodes with a higher degree than this are sharded so that multiple tasks can process their links.
LINKS_PER_SHARD = 20_000
LINKS_PER_PARTITION = 2_000_000
CHECKPOINT_INTERVAL = 7


def bipartite_pagerank(
    links: DataFrame, left: str, right: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's PageRank `score`, with its source column name as `kind` and its value as `node`.

    `links` has one row per (`left`, `right`) node pair, with a positive `weight`. Scores are initialized uniformly and
    always sum to 1.

    Each side's scores depend only on the other side's, so a step propagates two consecutive iterations in one
    direction. Each link is therefore read once per iteration instead of once in each direction.
    """
    links = materialize(links.select(left, right, "weight"))
    all_nodes = _build_nodes(links, left).union(_build_nodes(links, right))
    nodes = materialize(all_nodes.withColumn("id", F.monotonically_increasing_id()))
    initial_score = F.lit(1 / max(nodes.count(), 1))
    edges = materialize(_build_edges(links, nodes, left, right))
    # Shuffle and cache the edges once per direction, so each step shuffles only scores. Lost partitions are
    # recomputed from the materialized edges.
    edges_by_direction = [
        _build_directed_edges(edges, "left", "right").persist(),
        _build_directed_edges(edges, "right", "left").persist(),
    ]
    try:
        for directed_edges in edges_by_direction:
            directed_edges.count()
        right_scores = nodes.filter(F.col("kind") == right).select(
            "id", "shards", initial_score.alias("before"), initial_score.alias("score")
        )
        final_scores = materialize(
            _run_iterations(
                right_scores, edges_by_direction, iterations, initial_score, damping
            )
        )
    finally:
        for directed_edges in edges_by_direction:
            directed_edges.unpersist()
    return nodes.join(final_scores, "id").select("kind", "node", "score")


def _run_iterations(
    scores: DataFrame,
    edges_by_direction: list[DataFrame],
    iterations: int,
    start: Column,
    damping: float,
) -> DataFrame:
    """Propagate scores in alternating directions. Each step yields the target side's current and previous scores."""
    for step in range(1, iterations + 1):
        scores = _propagate_scores(
            scores, edges_by_direction[step % 2], start * (1 - damping), damping
        )
        if step == 1:
            scores = scores.withColumn("before", start)
        if step % CHECKPOINT_INTERVAL == 0 or step == iterations:
            scores = materialize(scores)
    other_side_scores = _propagate_scores(
        scores, edges_by_direction[(iterations + 1) % 2], start * (1 - damping), damping
    )
    return scores.select("id", "score").union(
        other_side_scores.select("id", "before" if iterations else start)
    )


def _build_nodes(links: DataFrame, kind: str) -> DataFrame:
    return links.groupBy(F.lit(kind).alias("kind"), F.col(kind).alias("node")).agg(
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / LINKS_PER_SHARD).cast("int").alias("shards"),
    )


def _build_edges(
    links: DataFrame, nodes: DataFrame, left: str, right: str
) -> DataFrame:
    """Encode links as numeric edges: `weight`, plus `left` and `right` structs of node id, shard count and strength."""
    for endpoint_column, kind, other_kind in (
        ("_left", left, right),
        ("_right", right, left),
    ):
        node_lookup = nodes.filter(F.col("kind") == kind).select(
            "node", F.struct("id", "shards", "strength")
        )
        links = join_salted_lookup(
            links, node_lookup.toDF(kind, endpoint_column), kind, row_id=other_kind
        )
    return links.select(
        F.col("_left").alias("left"), F.col("_right").alias("right"), "weight"
    )


def _build_directed_edges(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Build directed edges partitioned by source node and shard, with each transition probability in `share`."""
    source_node = F.col(source)
    target_node = F.col(target)
    directed_edges = edges.select(
        source_node["id"].alias("source"),
        F.pmod(F.hash(target_node["id"]), source_node["shards"]).alias("shard"),
        (F.col("weight") / source_node["strength"]).alias("share"),
        target_node["id"].alias("id"),
        target_node["shards"].alias("shards"),
    )
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // LINKS_PER_PARTITION,
    )
    return directed_edges.repartition(
        num_partitions, "source", "shard"
    ).sortWithinPartitions("source", "shard")


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, teleport_score: Column, damping: float
) -> DataFrame:
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    source_scores = scores.select(
        F.col("id").alias("source"), shard_ids.alias("shard"), "before", "score"
    )
    updated_scores = (
        (teleport_score + damping * F.sum(F.col(name) * F.col("share"))).alias(name)
        for name in ("before", "score")
    )
    return (
        edges.join(source_scores, ["source", "shard"])
        .groupBy("id", "shards")
        .agg(*updated_scores)
    )
