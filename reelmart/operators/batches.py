"""Split sequentially numbered ids into request batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_number(position: Column, batch_size: int) -> Column:
    """Return the 1-based batch number for a 1-based position."""
    return F.call_function("div", position - 1, F.lit(batch_size)) + 1


def batch_ids(numbered_df: DataFrame, id_column: str, batch_size: int) -> DataFrame:
    """Return one row per `batch_size` consecutive positions: batch_no, id_count and an ordered, comma-separated id_list."""
    sorted_ids = F.sort_array(F.collect_list(F.struct("position", id_column)))[
        id_column
    ]
    return numbered_df.groupBy(
        batch_number(F.col("position"), batch_size).alias("batch_no")
    ).agg(
        F.count("*").cast("int").alias("id_count"),
        F.array_join(sorted_ids, ",").alias("id_list"),
    )
