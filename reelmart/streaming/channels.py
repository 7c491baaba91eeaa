"""Streaming job that maintains the latest state of each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart import schemas
from reelmart.ingest.channels import get_accepted_channels
from reelmart.ingest.quarantine import Quarantine
from reelmart.operators.merges import find_matching_rows
from reelmart.session import run_concurrently
from reelmart.sources.layout import TableLayout, by_hash
from reelmart.sources.sinks import upsert
from reelmart.sources.tables import Table
from reelmart.streaming.runner import StreamConfig

_MUTABLE_COLUMNS = [
    name
    for name in schemas.CHANNEL_FETCHES.names
    if name not in ("channel_id", "published_at")
]


def upsert_channels(
    spark: SparkSession,
    channel_fetches: str,
    channel_table: str,
    quarantine: str,
    feed: StreamConfig,
) -> StreamingQuery:
    """Upsert each channel's latest valid row, keeping published_at from its first, and quarantine invalid rows.

    The table has one row per channel after every batch, and only buckets with changes are rewritten. This job owns the
    table, since each row also stores the IDs of the two fetches it was derived from.
    """
    layout = TableLayout(
        "The newest state of every channel.",
        partitioning=by_hash("channel_id", feed.buckets),
    )

    def merge_batch(batch_df: DataFrame) -> None:
        session = batch_df.sparkSession
        run_concurrently(
            session,
            lambda: Quarantine(session, quarantine).add_rejected_channel_rows(batch_df),
            lambda: _merge_into(
                Table(session, channel_table, layout), get_accepted_channels(batch_df)
            ),
        )

    return feed.start(
        spark, {"fetches": channel_fetches}, schemas.CHANNEL_FETCHES, merge_batch
    )


def read_current_channels(spark: SparkSession, channel_table: str) -> DataFrame:
    """Read the table maintained by `upsert_channels`, excluding its fetch ID columns."""
    return Table(spark, channel_table).read().select(schemas.CHANNELS.names)


def _merge_into(table: Table, accepted_df: DataFrame) -> None:
    states_df = accepted_df.withColumn("first_fetch_id", F.col("fetch_id"))
    if table.exists:
        states_df = states_df.unionByName(
            find_matching_rows(
                table.read(table.partitions_of(states_df)), states_df, ["channel_id"]
            )
        )
    upsert(table, _merge_channel_states(states_df), ["channel_id"])


def _merge_channel_states(states_df: DataFrame) -> DataFrame:
    """Reduce fetches and previously merged states to one row per channel, regardless of arrival order."""
    recency_key = F.struct("load_ts", F.bitwise_not("fetch_id"))
    merged_df = states_df.groupBy("channel_id").agg(
        F.max_by(F.struct(*_MUTABLE_COLUMNS), recency_key).alias("newest"),
        F.min(F.struct("first_fetch_id", "published_at")).alias("first"),
    )
    flattened_df = merged_df.select("channel_id", "newest.*", "first.*")
    return flattened_df.select(*schemas.CHANNELS.names, "fetch_id", "first_fetch_id")
