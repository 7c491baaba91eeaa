"""Physical table layout: partitioning, row distribution and sort order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Partitioning(NamedTuple):
    """A partition spec, e.g. ym=202604: `folder` is the column name and `number` its non-null SQL expression."""

    folder: str
    number: str


def by_month(column: str) -> Partitioning:
    """Partition by the month of a date or timestamp column. Nulls go to partition 0."""
    return Partitioning(
        "ym", f"zeroifnull(year(date({column})) * 100 + month(date({column})))"
    )


def by_day(column: str) -> Partitioning:
    """Partition by the day of a date or timestamp column, e.g. ymd=20260421."""
    return Partitioning(
        "ymd", f"{by_month(column).number} * 100 + zeroifnull(day(date({column})))"
    )


def by_hash(key: str, num_buckets: int) -> Partitioning:
    """Hash-partition on `key`, distributing keys evenly across `num_buckets` buckets."""
    return Partitioning("bucket", f"pmod(xxhash64({key}), {num_buckets})")


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout and metadata. `sort_by` should end in a key so that a skewed value can span files."""

    description: str = ""
    comments: Mapping[str, str] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition to balance rows across write tasks and limit the number of files per task."""
        if self.sort_by:
            return df.repartitionByRange(*self.sort_by)
        if self.partitioning:
            partition_col, partition_expr = self.partitioning
            return (
                df.withColumn(partition_col, F.expr(partition_expr))
                .hint("rebalance", partition_col)
                .drop(partition_col)
            )
        return df

    def described(self, df: DataFrame) -> DataFrame:
        """Attach the column comments as schema metadata."""
        metadata = {
            name: {"comment": self.comments[name]}
            for name in df.columns
            if name in self.comments
        }
        return df.select(
            *(
                F.col(c).alias(c, metadata=metadata[c]) if c in metadata else c
                for c in df.columns
            )
        )

    def write(self, df: DataFrame, folder: str) -> None:
        """Write a DataFrame as Parquet. It should already be repartitioned; see `spread`."""
        partition_cols = (
            {self.partitioning.folder: F.expr(self.partitioning.number)}
            if self.partitioning
            else {}
        )
        df = df.withColumns(partition_cols)
        sort_cols = [*partition_cols, *self.sort_by]
        (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.parquet(
            folder, partitionBy=list(partition_cols)
        )
