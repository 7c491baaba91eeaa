"""As-of (point-in-time) join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sequences import Timeline


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before `left_time`. Unmatched rows get nulls.

    `right_df` must have at most one row per key and `right_time_col`. Both sides are unioned into one timeline and
    right values are forward-filled, so the cost is a sort rather than a Cartesian product, even for hot keys.
    """
    value_cols = [
        name for name in right_df.columns if name not in (*keys, right_time_col)
    ]
    right_events = right_df.dropna(subset=[*keys, right_time_col]).select(
        *keys,
        F.col(right_time_col).alias("_at"),
        F.struct(right_time_col, *value_cols).alias("_fact"),
    )
    # Salting lets left rows with the same timestamp be split across tasks. Right rows have a null salt, so they sort first.
    left_events = left_df.withColumns(
        {"_at": left_time, "_salt": F.xxhash64(*left_df.columns)}
    )
    timeline = Timeline.of(
        left_events.unionByName(right_events, allowMissingColumns=True),
        keys,
        ["_at", "_salt"],
    )
    filled_df = timeline.with_max_before("_latest", F.col("_fact")).rows
    return filled_df.filter(F.col("_salt").isNotNull()).select(
        *left_df.columns, "_latest.*"
    )
