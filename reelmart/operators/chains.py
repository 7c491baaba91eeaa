"""Traverse chains of links that are too large to collect to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.scratch import materialize


def reachable_links(
    links: DataFrame,
    keys: Sequence[str],
    node_col: str,
    successor_col: str,
    start: str,
    length: int,
) -> DataFrame:
    """Return each key's rows reachable from `start`: all of the first `length`, and fewer than `2 * length` in total.

    `links` must have one row per key and node. Pointer jumping doubles the jump distance on each iteration, so a
    chain of 50 takes six iterations instead of 50. Chains may contain cycles.
    """
    join_keys = [*keys, node_col]
    visited = links.filter(F.col(node_col) == start).select(join_keys)
    jumps = links.select(*join_keys, F.col(successor_col).alias("_target")).dropna(
        subset="_target"
    )
    distance = 1
    while distance < length:
        next_nodes = jumps.join(visited, join_keys, "left_semi").select(
            *keys, F.col("_target").alias(node_col)
        )
        visited = materialize(visited.union(next_nodes).distinct())
        distance *= 2
        if distance < length:
            first_hop = jumps.withColumnRenamed("_target", "_via")
            second_hop = jumps.withColumnRenamed(node_col, "_via")
            jumps = materialize(
                first_hop.join(second_hop, [*keys, "_via"]).drop("_via")
            )
    return links.join(visited, join_keys, "left_semi")
