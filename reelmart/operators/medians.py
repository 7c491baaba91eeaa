"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.fan_in import tree_aggregate
from reelmart.scratch import materialize

# The standard error of the sketch's normalized ranks is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Distance from the median rank to the lower and upper bounds, in standard errors.
BRACKET_ERRORS = 12


def aggregate_with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    /,
    **aggregates: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Group by non-null keys and return the exact median of `value` as `name`, plus `aggregates` (see `tree_aggregate`).

    Spark's `median` collects a group's distinct values in one task's memory. Here the first pass bounds the median
    with a quantile sketch. The second pass only counts the values outside the bounds and sorts those within them:
    about 1 in 400 for a large group. The job fails if the median falls outside the bounds.
    """
    numeric_value = F.col(value).cast("double")
    margin = min(BRACKET_ERRORS / SKETCH_ACCURACY, 0.5)
    sketch = (
        F.kll_sketch_agg_double(numeric_value, SKETCH_ACCURACY),
        partial(F.kll_merge_agg_double, k=SKETCH_ACCURACY),
    )
    summaries = tree_aggregate(
        rows, keys, **aggregates, _values=(F.count(value), F.sum), _sketch=sketch
    )
    quantiles = (
        F.kll_sketch_get_quantile_double("_sketch", F.lit(rank))
        for rank in (0.5 - margin, 0.5 + margin)
    )
    # Leave small groups unbounded, since the margin may not cover both of their middle values.
    bounds = F.when(F.col("_values") >= SKETCH_ACCURACY, F.array(*quantiles)).alias(
        "_bracket"
    )
    groups = materialize(summaries.select(*keys, *aggregates, bounds))

    bucket = (
        F.when(numeric_value < F.col("_bracket")[0], -1)
        .when(numeric_value > F.col("_bracket")[1], 1)
        .otherwise(0)
    )
    histogram = (
        rows.filter(numeric_value.isNotNull())
        .join(groups.select(*keys, "_bracket"), list(keys))
        .groupBy(
            *keys,
            bucket.alias("_side"),
            F.when(bucket == 0, numeric_value).alias("_value"),
        )
        .agg(F.count("*").alias("_rows"))
    )
    window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "_through": F.sum("_rows").over(window.orderBy("_side", "_value")),
            "_size": F.sum("_rows").over(window),
        }
    )
    cumulative_count = F.col("_through")
    group_size = F.col("_size")
    median_rows = ranked.filter(
        (2 * cumulative_count >= group_size)
        & (2 * (cumulative_count - F.col("_rows")) <= group_size)
    )
    checked_value = F.coalesce(
        "_value",
        F.raise_error("A sketch missed the median. Run the job again.").cast("double"),
    )
    medians = median_rows.groupBy(*keys).agg(F.avg(checked_value).alias(name))
    return groups.drop("_bracket").join(medians, list(keys), "left")
