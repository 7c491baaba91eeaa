"""Retention, export and monitoring of the channel table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.ingest.channels import RETENTION_DAYS, find_expired_channels
from reelmart.plans.channel_refresh import CHANNEL_LAYOUT
from reelmart.quality.monitors import channel_monitor
from reelmart.scratch import materialize, scratch_scope
from reelmart.sources.csv_files import export_csv
from reelmart.sources.readers import read_rows
from reelmart.sources.tables import Table


def clean_up_channels(
    spark: SparkSession,
    channel_table: str,
    video_table: str,
    as_of: datetime,
    days: int = RETENTION_DAYS,
) -> int:
    """Delete channels with no refresh and no video in the `days` before `as_of`, and return the number deleted."""
    table = Table(spark, channel_table, CHANNEL_LAYOUT)
    videos = read_rows(spark, video_table, schemas.VIDEOS)
    with scratch_scope(spark):
        expired_ids = materialize(
            find_expired_channels(table.read(), videos, as_of, days).select(
                "channel_id"
            )
        )
        if deleted_count := expired_ids.count():
            table.replace(table.read().join(expired_ids, "channel_id", "left_anti"))
    return deleted_count


def export_channels(spark: SparkSession, channel_table: str, export_folder: str) -> str:
    """Export channels as CSV sorted by name, overwriting any previous export, and return the output directory."""
    return export_csv(
        read_rows(spark, channel_table, schemas.CHANNELS),
        export_folder,
        ["channel_name", "channel_id"],
    )


def monitor_channels(spark: SparkSession, channel_table: str) -> DataFrame:
    """Return counts of channels, countries and unnamed channels, the latest refresh time and mean subscribers."""
    return channel_monitor(read_rows(spark, channel_table, schemas.CHANNELS))
