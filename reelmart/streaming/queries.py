"""One-off runs of the streaming jobs. Each processes a snapshot directory into scratch tables and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.incremental import read_mart
from reelmart.scratch import scratch_folder
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Table
from reelmart.streaming.channels import read_current_channels, upsert_channels
from reelmart.streaming.responses import enrich_search_results, watch_response_health
from reelmart.streaming.runner import StreamConfig
from reelmart.streaming.videos import (
    ingest_videos,
    maintain_category_mart,
    raise_tier_alerts,
)


def stream_video_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending fetches into a fork of the video table, deduplicating by video, and return its rows."""
    snapshot, output_dir, config = _set_up_stream(spark, data_dir)
    table = snapshot.fork("raw_videos", f"{output_dir}/videos")
    ingest_videos(
        spark, snapshot.path("video_fetches"), table.location, config
    ).awaitTermination()
    return table.reopened().read()


def stream_channel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream channel fetches into an empty table and return the latest state of each channel."""
    snapshot, output_dir, config = _set_up_stream(spark, data_dir)
    fetches_path = snapshot.path("channel_fetches")
    upsert_channels(
        spark,
        fetches_path,
        f"{output_dir}/channels",
        f"{output_dir}/quarantine",
        config,
    ).awaitTermination()
    return read_current_channels(spark, f"{output_dir}/channels")


def stream_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily category mart from streamed video fetches, counting each video once."""
    snapshot, output_dir, config = _set_up_stream(spark, data_dir)
    fetches_path = snapshot.path("video_fetches")
    lookup_path = snapshot.path("video_categories")
    maintain_category_mart(
        spark,
        fetches_path,
        f"{output_dir}/mart",
        f"{output_dir}/seen",
        config,
        lookup_path,
    ).awaitTermination()
    return read_mart(Table(spark, f"{output_dir}/mart"))


def stream_tier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream video fetches and return one alert per video and popularity tier reached."""
    snapshot, output_dir, config = _set_up_stream(spark, data_dir)
    raise_tier_alerts(
        spark, snapshot.path("video_fetches"), f"{output_dir}/alerts", config
    ).awaitTermination()
    return Table(spark, f"{output_dir}/alerts").read()


def stream_search_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed search items enriched with their details, or with defaults if none followed within an hour."""
    snapshot, output_dir, config = _set_up_stream(spark, data_dir)
    search_path = snapshot.path("search_pages")
    detail_path = snapshot.path("detail_pages")
    enrich_search_results(
        spark,
        search_path,
        detail_path,
        f"{output_dir}/enriched",
        f"{output_dir}/details",
        config,
    ).awaitTermination()
    return Table(spark, f"{output_dir}/enriched").read().drop("fetched_at")


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly health metrics for the three response feeds."""
    snapshot, output_dir, config = _set_up_stream(spark, data_dir)
    source_dirs = map(snapshot.path, ["search_pages", "detail_pages", "channel_pages"])
    watch_response_health(
        spark, *source_dirs, f"{output_dir}/health", f"{output_dir}/outcomes", config
    ).awaitTermination()
    return Table(spark, f"{output_dir}/health").read()


def _set_up_stream(
    spark: SparkSession, data_dir: str
) -> tuple[Snapshot, str, StreamConfig]:
    output_dir = scratch_folder(spark, "stream")
    return (
        Snapshot(spark, data_dir),
        output_dir,
        StreamConfig(checkpoint=f"{output_dir}/checkpoint"),
    )
