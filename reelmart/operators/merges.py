"""Merge strategies: deduplication, insert-if-absent, upsert, replacing and summing merges, and union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.times import EPOCH, timestamp_literal

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first `limit` rows per key in sort order, numbered from 1.

    For limits up to 1000, Spark applies the limit within each task before the shuffle, so a hot key shuffles at most
    that many rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Values from different rows are never mixed."""
    return top_per_key(df, keys, order_by, 1, "_first").drop("_first")


def find_matching_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose keys appear in `incoming`.

    An anti or outer join can't broadcast its preserved side, so a small batch would shuffle the whole existing table.
    This semi join can broadcast a batch under Spark's broadcast threshold, so the table is only scanned.
    """
    return existing.join(incoming.select(*keys).distinct(), list(keys), "left_semi")


def find_new_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    arrival_order: Sequence[str],
) -> DataFrame:
    """Return the first incoming row for each new key (insert-if-absent). The incoming keys are read twice."""
    matched = find_matching_rows(existing, incoming, keys)
    return (
        first_per_key(incoming, keys, arrival_order)
        .join(matched, list(keys), "left_anti")
        .select(incoming.columns)
    )


def upsert_if_newer(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    changed_at: str,
    arrival_order: Sequence[str],
    write_once: Sequence[str] = (),
) -> DataFrame:
    """Return the existing table with the incoming rows upserted in arrival order.

    New keys are inserted. An existing row is updated only by a strictly later `changed_at` timestamp, and keeps its
    `write_once` columns. The result depends only on the first and the latest incoming row per key, so the incoming
    rows are reduced to those two before the shuffle.
    """
    mutable_columns = [
        name for name in existing.columns if name not in (*keys, *write_once)
    ]
    age = (timestamp_literal(EPOCH) - F.col(changed_at)).alias("age")
    updates = incoming.groupBy(*keys).agg(
        F.min_by(F.struct(*mutable_columns), F.struct(age, *arrival_order)).alias(
            "newest"
        ),
        F.min_by(F.struct(changed_at, *write_once), F.struct(*arrival_order)).alias(
            "first"
        ),
    )
    current = existing.select(
        *keys, F.struct(*mutable_columns, *write_once).alias("stored")
    )
    old = F.col("stored")
    latest = F.col("newest")
    first = F.col("first")
    is_new = old.isNull()
    is_newer = latest[changed_at] > old[changed_at]
    merged_columns = {
        **{name: F.col(name) for name in keys},
        **{
            name: F.when(is_new | is_newer, latest[name]).otherwise(old[name])
            for name in mutable_columns
        },
        **{
            name: F.when(is_new, first[name]).otherwise(old[name])
            for name in write_once
        },
    }
    return current.join(updates, list(keys), "full").select(
        *(merged_columns[name].alias(name) for name in existing.columns)
    )


def with_upsert_action(
    before: DataFrame, after: DataFrame, keys: Sequence[str], changed_at: str
) -> DataFrame:
    """Add an `action` column (inserted, updated or kept) to the result of `upsert_if_newer`."""
    previous = F.col("_was")
    action = (
        F.when(previous.isNull(), INSERTED)
        .when(F.col(changed_at) > previous[changed_at], UPDATED)
        .otherwise(KEPT)
    )
    joined = after.join(
        before.select(*keys, F.struct(changed_at).alias("_was")), list(keys), "left"
    )
    return joined.select(*after.columns, action.alias("action"))


def replacing_merge(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep the highest-version row per key (nulls sort lowest), with the key's original row count in `versions`."""
    value_columns = [name for name in df.columns if name not in keys]
    merged = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias("_latest"),
        F.count("*").alias("versions"),
    )
    return merged.select(*keys, "_latest.*", "versions")


def summing_merge(
    df: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    smallest: Sequence[str] = (),
    drop_zero: bool = False,
) -> DataFrame:
    """Aggregate to one row per key, summing `sum_columns` and taking the minimum of the `smallest` columns.

    `drop_zero` drops keys whose sums are all zero.
    """
    merged = df.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in smallest),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return (
        merged.filter(reduce(or_, (F.col(name) != 0 for name in sum_columns)))
        if drop_zero
        else merged
    )


def union_with_source(
    sources: Mapping[str, DataFrame], source_column: str = "source"
) -> DataFrame:
    """Union all sources by column name, prepending a column that identifies each row's source."""
    labelled = (
        df.select(F.lit(name).alias(source_column), "*") for name, df in sources.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
