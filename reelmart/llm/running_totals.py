"""Compute global running totals in one shuffle, avoiding the single task of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.scratch import materialize


def compute_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Sum each integer value column per distinct sort key, and add its exclusive prefix sum as `<column>_before`.

    Prefix sums are computed within each range partition, then offset by the totals of the preceding partitions. Rows
    are materialized in between, so a task retry can't change the partition boundaries. Keys must not be skewed.
    """
    prefix_cols = {f"{name}_before": name for name in value_cols}

    def add_local_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(value_cols, 0)
        for batch in batches:
            for prefix_col, name in prefix_cols.items():
                prefix_sums = np.cumsum(
                    np.append(running_totals[name], batch[name].to_numpy())
                )
                batch, running_totals[name] = (
                    batch.append_column(prefix_col, pa.array(prefix_sums[:-1])),
                    prefix_sums[-1],
                )
            yield batch

    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    key_totals = (
        df.repartitionByRange(*order_cols)
        .groupBy(*order_cols)
        .agg(*sum_exprs)
        .sortWithinPartitions(*order_cols)
    )
    local_sums = key_totals.mapInArrow(
        add_local_prefix_sums,
        key_totals.withColumns(
            {prefix_col: F.col(name) for prefix_col, name in prefix_cols.items()}
        ).schema,
    )
    partitioned = materialize(local_sums.withColumn("_range", F.spark_partition_id()))

    # This unpartitioned window only processes one row per shuffle partition.
    preceding_totals = F.array(
        *(
            F.sum(name).over(Window.orderBy("_range")) - F.col(name)
            for name in value_cols
        )
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*sum_exprs)
        .select("_range", preceding_totals.alias("_shifts"))
    )
    global_sums = {
        prefix_col: F.col(prefix_col) + F.col("_shifts")[i]
        for i, prefix_col in enumerate(prefix_cols)
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(global_sums)
        .select(local_sums.columns)
    )
