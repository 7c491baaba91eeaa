"""Data quality audit and monitoring queries over a snapshot directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import marts
from reelmart.models.videos import clean_videos
from reelmart.quality import audits, monitors
from reelmart.scratch import scratch_folder
from reelmart.sources.snapshot import DEFAULT_AS_OF, Snapshot
from reelmart.sources.tables import Table


def source_constraint_report(
    spark: SparkSession, data_dir: str, violations_table: str | None = None
) -> DataFrame:
    """Check required-column and non-negative count constraints on the stored and staged video rows.

    Violating rows are written to `violations_table`, or to a scratch directory if it is not set.
    """
    snapshot = Snapshot(spark, data_dir)
    sources = {
        name: snapshot[name].drop("raw_payload")
        for name in ("raw_videos", "video_fetches")
    }
    return audits.check_sources(
        sources, Table(spark, violations_table or scratch_folder(spark, "violations"))
    )


def duplicate_video_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the staged video rows and whether they are redeliveries or conflicting records."""
    return audits.duplicate_video_keys(Snapshot(spark, data_dir)["video_fetches"])


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel and category ids referenced by videos but missing from the channel table or category lookup."""
    snapshot = Snapshot(spark, data_dir)
    return audits.orphan_references(
        snapshot["raw_videos"], snapshot["raw_channels"], snapshot["video_categories"]
    )


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between stored video columns and their raw payload."""
    return audits.payload_audit(Snapshot(spark, data_dir)["raw_videos"])


def channel_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitoring metrics for the stored channel table."""
    return monitors.channel_monitor(Snapshot(spark, data_dir)["raw_channels"])


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each source table's latest load or fetch time and whether it is stale relative to its schedule."""
    snapshot = Snapshot(spark, data_dir)
    return monitors.source_freshness(
        {name: snapshot[name] for name in monitors.SOURCE_JOBS}, as_of
    )


def load_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between video publication and load, per load date."""
    return monitors.load_lag_daily(Snapshot(spark, data_dir)["raw_videos"])


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which item fields were observed in the three response feeds and when, to detect schema drift."""
    snapshot = Snapshot(spark, data_dir)
    return monitors.field_inventory(
        {feed: snapshot[f"{feed}_pages"] for feed in ("search", "detail", "channel")}
    )
