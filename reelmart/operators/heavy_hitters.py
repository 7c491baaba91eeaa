"""Find the most frequent values of a long-tailed column using bounded summaries (Misra and Gries, 1982)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.scratch import materialize


def heavy_hitters(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Return strings that make up at least `share` of non-null values: `value`, its `estimate` and the exact `total`.

    Estimates never overcount, and undercount by at most error * total. There are no false negatives, and no value
    with a frequency below share - error is returned. Each task keeps 1 / error counters, so the tail is never shuffled.
    """
    max_counters = math.ceil(1 / error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"value": pa.string(), "count": pa.int64()})
        summary, row_count = schema.empty_table(), 0
        for batch in batches:
            row_count += batch.num_rows
            combined = pa.concat_tables(
                [
                    summary,
                    pa.table(batch.column(0).value_counts().flatten(), schema=schema),
                ]
            )
            sums = combined.group_by("value", use_threads=False).aggregate(
                [("count", "sum")]
            )
            counts = sums["count_sum"].to_numpy()
            if len(counts) > max_counters:
                counts = (
                    counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
                )
            summary = pa.table([sums["value"], counts], schema=schema).filter(
                counts > 0
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    summaries = (
        df.select(column)
        .dropna()
        .mapInArrow(summarise_partition, "value string, count bigint")
    )
    merged = materialize(
        summaries.groupBy("value").agg(F.sum("count").alias("estimate"))
    )
    total = merged.filter(F.col("value").isNull()).select(F.sum("estimate")).scalar()
    candidates = merged.filter(F.col("value").isNotNull()).withColumn("total", total)
    return candidates.filter(F.col("estimate") >= (share - error) * F.col("total"))
