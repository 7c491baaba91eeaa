"""Skew-aware joins to lookup tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.scratch import materialize

# Small shards balance the tasks while replicating at most one lookup row per this many input rows.
ROWS_PER_SHARD = 100
# Limits on the number of salted keys and shards per key. Any key past the limit has under 1 in 1000 rows.
SPLIT_KEYS = 1000
MAX_SHARDS = 10_000
# Broadcast row limit for narrow rows (a few numeric columns).
BROADCAST_ROWS = 200_000
# Broadcast row limit for wide rows (a few hundred bytes each).
WIDE_BROADCAST_ROWS = 50_000


def join_narrow_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join to a materialized lookup of fixed-width columns: broadcast if its row count is small, else salted."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, "left")
    # Disable auto-broadcast: Spark estimates from file size and would still broadcast a million rows.
    return join_salted_lookup(rows, lookup, key, row_id, may_broadcast=False)


def join_wide_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, rows_per_key: int = 1
) -> DataFrame:
    """Left-join to a materialized lookup with up to `rows_per_key` rows per key, each a few hundred bytes.

    Lookup rows for the most frequent keys are broadcast, so matching input rows can be joined and aggregated map-side.
    Only the remaining rows are shuffled. Their lookup is never broadcast: it may be far larger in memory than on disk.
    """
    key_counts = rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("_rows"))
    hot_keys = materialize(
        key_counts.orderBy(F.desc("_rows"), key)
        .limit(WIDE_BROADCAST_ROWS // rows_per_key)
        .select(key)
    )
    hot_lookup = lookup.join(F.broadcast(hot_keys), key, "left_semi")
    hot_rows, cold_rows = (
        rows.join(F.broadcast(hot_keys), key, how) for how in ("left_semi", "left_anti")
    )
    cold_joined = join_salted_lookup(
        cold_rows, lookup, key, row_id, may_broadcast=False
    )
    return hot_rows.join(F.broadcast(hot_lookup), key, "left").unionByName(cold_joined)


def join_salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    may_broadcast: bool = True,
) -> DataFrame:
    """Left-join to a lookup with one or a few rows per key, salting hot keys.

    Rows with a hot key, including null, are sharded by a hash of `row_id`, and the matching lookup rows are replicated
    to each shard. All other keys join as usual. Detecting hot keys takes one pass over the key column.
    """

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df if may_broadcast else df.hint("merge")

    num_shards = F.least(
        F.ceil(F.count("*") / ROWS_PER_SHARD), F.lit(MAX_SHARDS)
    ).alias("_shards")
    key_counts = rows.groupBy(F.col(key).alias("_hot_key")).agg(
        num_shards, F.count("*").alias("_rows")
    )
    hot_keys = materialize(
        key_counts.filter(F.col("_shards") > 1)
        .orderBy(F.desc("_rows"))
        .limit(SPLIT_KEYS)
    )
    if hot_keys.isEmpty():
        return rows.join(apply_join_hint(lookup), key, "left")

    def with_shard_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        ).fillna({"_shards": 1})

    salted_rows = with_shard_count(rows).select(
        *rows.columns, F.pmod(F.xxhash64(row_id), F.col("_shards")).alias("_shard")
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("_shard")
    replicated_lookup = with_shard_count(lookup).select(*lookup.columns, shard_ids)
    return salted_rows.join(
        apply_join_hint(replicated_lookup), [key, "_shard"], "left"
    ).drop("_shard")
