"""Tree aggregation to avoid a single-task bottleneck when merging large partial aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roughly the square root of the number of tasks in a 100 TB scan.
NUM_MERGE_TASKS = 1000


def tree_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    /,
    **aggregates: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate by `keys` in two stages. Each named aggregate is a (partial aggregate, merge function) pair.

    Use this when partial results are large, such as sketches. Otherwise one task would merge a group's partials from
    every scan task, close to a million at 100 TB. Here it merges at most `NUM_MERGE_TASKS` intermediate results.
    """
    bucket = F.pmod(F.spark_partition_id(), F.lit(NUM_MERGE_TASKS)).alias("_share")
    partials = rows.groupBy(*keys, bucket).agg(
        *(partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items())
    )
    return partials.groupBy(*keys).agg(
        *(merge(name).alias(name) for name, (_, merge) in aggregates.items())
    )
