"""Row numbers, lag/lead and running aggregates over groups of any size.

A window sends a whole group to one task, and a global row number does the same with the whole table. These operators
use range partitioning instead to spread a hot key across tasks, then process the sorted rows in small blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.operators.lookups import join_narrow_lookup
from reelmart.scratch import materialize

BLOCK_ROWS = 20_000

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def with_position(
    rows: DataFrame, order_by: Sequence[str | Column], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number. Ties stay in one partition, so `order_by` should end with a unique key."""
    return _assign_row_numbers(
        rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        F.lit(""),
        name,
    )


def with_position_in_files(rows: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number to a file scan, in file name order. The file format must be non-splittable."""
    return _assign_row_numbers(rows, F.col("_metadata.file_name"), name)


def _assign_row_numbers(rows: DataFrame, file: Column, name: str) -> DataFrame:
    """Number rows within each (file, partition) segment, then offset them by the row count of preceding segments.

    The rows are materialized in between so that a task retry can't renumber them.
    """
    segment = F.struct(file.alias("file"), F.spark_partition_id().alias("task"))
    indexed = materialize(
        rows.withColumns(
            {"_stretch": segment, "_place": F.monotonically_increasing_id()}
        )
    )
    # One row per partition or file, regardless of its size.
    segment_stats = indexed.groupBy("_stretch").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last")
    )
    offset = F.sum("_size").over(Window.orderBy("_stretch")) - F.col("_last")
    offsets = materialize(segment_stats.select("_stretch", offset.alias("_shift")))
    joined = join_narrow_lookup(indexed, offsets, "_stretch", row_id="_place")
    return joined.withColumn(name, F.col("_place") + F.col("_shift")).drop(
        "_stretch", "_place", "_shift"
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with window partitions limited to `BLOCK_ROWS` rows plus any lag/lead overlap.

    Keys within that limit use a regular window. Only larger keys are range-partitioned and split into blocks.
    """

    parts: Sequence[_SingleWindowTimeline | _BlockedTimeline]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
    ) -> Timeline:
        """Build a timeline ordered within each key. With no keys, all rows form a single sequence."""
        rows, key_hash = materialize(rows), F.xxhash64(F.lit(0), *keys).alias("_key")
        key_counts = rows.groupBy(key_hash).agg(F.count("*").alias("_size"))
        hot_keys = materialize(key_counts.filter(F.col("_size") > BLOCK_ROWS))
        window = Window.partitionBy(*keys).orderBy(*order_by)
        if hot_keys.isEmpty():
            return cls([_SingleWindowTimeline(rows, window)])
        keyed = rows.select("*", key_hash, F.xxhash64(*rows.columns).alias("_row"))
        joined = join_narrow_lookup(keyed, hot_keys, "_key", row_id="_row")
        is_cold_key = F.isnull("_size")
        cold_rows, hot_rows = (
            joined.filter(condition).select(rows.columns)
            for condition in (is_cold_key, ~is_cold_key)
        )
        blocked_timeline = _BlockedTimeline(
            with_position(hot_rows, [*keys, *order_by], "_position"), keys, BLOCK_ROWS
        )
        return cls([_SingleWindowTimeline(cold_rows, window), blocked_timeline])

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return reduce(DataFrame.union, (part.rows for part in self.parts))

    def with_neighbours(
        self, build_columns: WindowColumns, before: int = 0, after: int = 0
    ) -> Timeline:
        """Add window columns that read at most `before` preceding and `after` following rows within the key."""
        return Timeline(
            [part.with_neighbours(build_columns, before, after) for part in self.parts]
        )

    def with_max_before(self, name: str, value: Column) -> Timeline:
        """Add the running maximum over the key's preceding rows, or null if there are no preceding values."""
        return Timeline([part.with_max_before(name, value) for part in self.parts])

    def with_sum_before(self, name: str, value: Column) -> Timeline:
        """Add the running sum over the key's preceding rows, or 0 if there are no preceding values."""
        return Timeline([part.with_sum_before(name, value) for part in self.parts])


@dataclass(frozen=True)
class _SingleWindowTimeline:
    rows: DataFrame
    window: WindowSpec

    def with_neighbours(
        self, build_columns: WindowColumns, _before: int, _after: int
    ) -> _SingleWindowTimeline:
        return replace(
            self, rows=self.rows.withColumns(dict(build_columns(self.window)))
        )

    def with_max_before(self, name: str, value: Column) -> _SingleWindowTimeline:
        return replace(
            self,
            rows=self.rows.withColumn(
                name, F.max(value).over(_preceding_rows(self.window))
            ),
        )

    def with_sum_before(self, name: str, value: Column) -> _SingleWindowTimeline:
        return replace(
            self,
            rows=self.rows.withColumn(
                name, F.zeroifnull(F.sum(value).over(_preceding_rows(self.window)))
            ),
        )


@dataclass(frozen=True)
class _BlockedTimeline:
    positioned: DataFrame
    keys: Sequence[str]
    block_rows: int

    @property
    def rows(self) -> DataFrame:
        return self.positioned.drop("_position")

    def with_neighbours(
        self, build_columns: WindowColumns, before: int, after: int
    ) -> _BlockedTimeline:
        """Replicate boundary rows into adjacent blocks, compute the window columns, then drop the replicas."""
        block_ids = F.explode(F.sequence(self._block(-after), self._block(before)))
        windowed = self.positioned.withColumn("_block", block_ids).withColumns(
            dict(build_columns(self._in_block()))
        )
        return replace(
            self,
            positioned=windowed.filter(F.col("_block") == self._block()).drop("_block"),
        )

    def with_max_before(self, name: str, value: Column) -> _BlockedTimeline:
        with_prefix_max = self._with_carried(
            self._blocks().withColumn("_total", value), F.max
        )
        return self._adding(
            with_prefix_max,
            name,
            F.greatest(
                F.max(value).over(_preceding_rows(self._in_block())), "_carried"
            ),
        )

    def with_sum_before(self, name: str, value: Column) -> _BlockedTimeline:
        block_sums = (
            self._blocks()
            .groupBy("_block", *self.keys)
            .agg(F.sum(value).alias("_total"))
        )
        local_prefix_sum = F.sum(value).over(_preceding_rows(self._in_block()))
        return self._adding(
            self._with_carried(block_sums, F.sum),
            name,
            F.zeroifnull(local_prefix_sum) + F.zeroifnull("_carried"),
        )

    def _with_carried(
        self, totals: DataFrame, aggregate: Callable[[str], Column]
    ) -> DataFrame:
        """Add `_carried` to each row: the aggregate of its key's totals over all preceding blocks.

        Only a block's last (greatest) key can continue into the next block, so each block carries one row forward.
        """
        key = F.struct(F.lit(0).alias("_any"), *self.keys)
        last_key_totals = totals.groupBy("_block").agg(
            F.max(F.struct(key.alias("_key"), "_total")).alias("end")
        )
        running_total = aggregate("_total").over(
            Window.partitionBy("_key").orderBy("_block")
        )
        prefix_totals = last_key_totals.select(
            (F.col("_block") + 1).alias("_block"), "end.*"
        ).withColumn("_total", running_total)
        joined = self._blocks().join(prefix_totals, "_block", "left")
        return joined.withColumn(
            "_carried", F.when(F.col("_key") == key, F.col("_total"))
        )

    def _adding(self, rows: DataFrame, name: str, column: Column) -> _BlockedTimeline:
        return replace(
            self, positioned=rows.select(*self.positioned.columns, column.alias(name))
        )

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy("_block", *self.keys).orderBy("_position")

    def _blocks(self) -> DataFrame:
        return self.positioned.withColumn("_block", self._block())

    def _block(self, offset: int = 0) -> Column:
        return F.call_function(
            "div", F.col("_position") + offset, F.lit(self.block_rows)
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
