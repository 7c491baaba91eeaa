"""Idempotent writes to a `Table`: retries and replayed batches have no additional effect."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.merges import (
    first_per_key,
    find_matching_rows,
    summing_merge,
    find_new_rows,
)
from reelmart.scratch import materialize, scratch_scope
from reelmart.sources.tables import Partitions, Table


def insert_if_absent(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str] | None = None,
) -> int:
    """Append the first row for each key not already in the table, and return the number of rows inserted.

    `arrival_cols` order the rows within a key and are stored only if the table has those columns. Omit them when all
    rows for a key are exact duplicates.
    """
    order_by = arrival_cols or keys
    if not table.exists:
        return table.append(first_per_key(df, keys, order_by))
    existing_df = table.read()
    return table.append(
        find_new_rows(existing_df, df, keys, order_by).select(existing_df.columns)
    )


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> int:
    """Upsert `df`, which must have one row per key, and return the number of new keys.

    A key must always map to the same partition. Only partitions in which an existing row changes are rewritten.
    """
    if not table.exists:
        return table.append(df)
    with scratch_scope(table.spark):
        df = materialize(df)
        matched_df = materialize(
            find_matching_rows(table.read(table.partitions_of(df)), df, keys).select(
                df.columns
            )
        )
        if not (matched_count := matched_df.count()):
            return table.append(df)
        _replace_rows(
            table,
            df.subtract(matched_df),
            keys,
            table.partitions_of(matched_df.subtract(df)),
        )
        return df.count() - matched_count


def delete_by_keys(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Delete rows whose keys appear in `df`. Only partitions containing a match are rewritten."""
    if table.exists and (
        affected_partitions := table.partitions_of(
            table.read().join(df, list(keys), "left_semi")
        )
    ):
        table.replace_partitions(
            table.read(affected_partitions).join(df, list(keys), "left_anti"),
            affected_partitions,
        )


def upsert_earliest(
    table: Table, df: DataFrame, keys: Sequence[str], arrival_col: str
) -> None:
    """Keep the row with the lowest `arrival_col` for each key, even if batches arrive out of order.

    If the table is hash-partitioned on a key, only the batch's buckets are scanned. Rows are usually just appended,
    and a bucket is rewritten only if one of its rows is superseded by an earlier one. Existing rows with a null
    `arrival_col`, and rows written before the table was bucketed, are never replaced.
    """
    earliest_df = first_per_key(df, keys, [arrival_col])
    if not table.exists:
        table.append(earliest_df)
        return
    with scratch_scope(table.spark):
        earliest_df = materialize(earliest_df)
        buckets = table.partitions_of(earliest_df)
        unbucketed_df = table.read({None} - buckets).withColumn(
            arrival_col, F.lit(None)
        )
        matched_df = materialize(
            find_matching_rows(
                table.read(buckets).union(unbucketed_df), earliest_df, keys
            ).select(*keys, arrival_col)
        )
        joined_df = earliest_df.join(
            matched_df.select(*keys, F.struct(arrival_col).alias("_stored")),
            list(keys),
            "left",
        )
        is_earlier = F.col(arrival_col) < F.col("_stored")[arrival_col]
        upserts_df = joined_df.filter(F.col("_stored").isNull() | is_earlier).select(
            df.columns
        )
        _replace_rows(
            table, upserts_df, keys, table.partitions_of(joined_df.filter(is_earlier))
        )


def _replace_rows(
    table: Table, df: DataFrame, keys: Sequence[str], stale_partitions: Partitions
) -> None:
    """Append `df` and rewrite `stale_partitions` without the existing rows that match its keys."""
    retained_df = table.read(stale_partitions).join(df, list(keys), "left_anti")
    table.append(df.unionByName(retained_df), replacing=stale_partitions)


@dataclass(frozen=True)
class IncrementalAggregate:
    """Sums over a source table, maintained incrementally in a partitioned summary table.

    `totals` aggregates any subset of the source rows by `keys` into additive measures, and `row_count` names the
    measure that counts rows. `derive` then adds non-additive measures, such as rates.
    """

    keys: Sequence[str]
    totals: Callable[[DataFrame], DataFrame]
    row_count: str
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    def catch_up(self, summary: Table, source: Table) -> None:
        """Apply the source's inserts and deletes since the last processed version to the summary.

        The source version is committed atomically with the sums, so each change is applied exactly once. Only changed
        rows are read, and only the affected partitions are rewritten.
        """
        processed_version = summary.notes.get("source_version", 0)
        if processed_version == source.version:
            return
        metadata = {"source_version": source.version}
        added_df, removed_df = map(self.totals, source.changes_since(processed_version))
        if not summary.exists:
            summary.replace(
                self.derive(added_df.filter(F.col(self.row_count) > 0)), metadata
            )
            return
        measures = [name for name in added_df.columns if name not in self.keys]
        with scratch_scope(summary.spark):
            delta_df = materialize(
                added_df.unionByName(
                    removed_df.withColumns({name: -F.col(name) for name in measures})
                )
            )
            partitions = summary.partitions_of(delta_df)
            existing_df = summary.read(partitions).select(delta_df.columns)
            merged_df = summing_merge(
                existing_df.unionByName(delta_df), self.keys, measures
            ).filter(F.col(self.row_count) > 0)
            summary.replace_partitions(self.derive(merged_df), partitions, metadata)
