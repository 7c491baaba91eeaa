"""Build worklists of batched requests for the fetcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.text import is_blank
from reelmart.operators.batches import batch_number, batch_ids
from reelmart.operators.sequences import with_position

IDS_PER_REQUEST = 50
CHANNELS_PER_REFRESH = 300

_REFRESH_ORDER = ["last_refreshed", "channel_id"]


def count_videos_by_channel(videos: DataFrame) -> DataFrame:
    """Count `videos` per non-blank channel ID."""
    return (
        videos.filter(~is_blank(F.col("channel_id")))
        .groupBy("channel_id")
        .agg(F.count("*").alias("videos"))
    )


def build_channel_worklist(
    videos: DataFrame, quota: int = CHANNELS_PER_REFRESH
) -> DataFrame:
    """Build request batches for a weekly refresh from the first `quota` channels in ID order."""
    return _batch_within_quota(count_videos_by_channel(videos), ["channel_id"], quota)


def build_stale_channel_worklist(
    videos: DataFrame, channels: DataFrame, quota: int = CHANNELS_PER_REFRESH
) -> DataFrame:
    """Batch the first `quota` channels of `build_refresh_queue`. Unlike ID order, this eventually covers them all."""
    return _batch_within_quota(
        _with_last_refresh(videos, channels), _REFRESH_ORDER, quota
    )


def build_refresh_queue(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Queue every channel in `videos` for refresh: never-fetched channels first, then least recently refreshed."""
    queue = with_position(_with_last_refresh(videos, channels), _REFRESH_ORDER)
    return queue.withColumn(
        "batch_no", batch_number(F.col("position"), IDS_PER_REQUEST)
    )


def video_id_batches(videos: DataFrame) -> DataFrame:
    """Batch all video IDs into detail requests, in ID order."""
    ids = videos.select("video_id").filter(F.col("video_id") != "")
    return batch_ids(with_position(ids, ["video_id"]), "video_id", IDS_PER_REQUEST)


def build_detail_retry_batches(enriched: DataFrame, existing: DataFrame) -> DataFrame:
    """Build detail requests to recover videos that are not stored and were quarantined by every run that found them."""
    quarantine_status = enriched.groupBy("video_id").agg(
        F.bool_and(F.col("held_reason").isNotNull()).alias("held")
    )
    return video_id_batches(
        quarantine_status.filter("held").join(existing, "video_id", "left_anti")
    )


def _with_last_refresh(videos: DataFrame, channels: DataFrame) -> DataFrame:
    refresh_times = channels.select(
        "channel_id", F.col("load_ts").alias("last_refreshed")
    )
    channel_stats = count_videos_by_channel(videos).join(
        refresh_times, "channel_id", "left"
    )
    return channel_stats.select("channel_id", "last_refreshed", "videos")


def _batch_within_quota(
    channels: DataFrame, order_by: list[str], quota: int
) -> DataFrame:
    ranked = (
        channels.orderBy(order_by)
        .limit(quota)
        .withColumn("position", F.row_number().over(Window.orderBy(order_by)))
    )
    return batch_ids(ranked, "channel_id", IDS_PER_REQUEST).withColumn(
        "batch_no", F.col("batch_no").cast("int")
    )
