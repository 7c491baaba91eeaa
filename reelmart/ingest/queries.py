"""Run the video and channel load steps and reports on a snapshot folder. All writes go to a scratch folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.ingest import channels, reports, search, videos, worklists
from reelmart.ingest.quarantine import Quarantine
from reelmart.scratch import scratch_folder
from reelmart.sources import responses
from reelmart.sources.snapshot import DEFAULT_AS_OF, Snapshot

FIRST_LOAD_DAY = date(2025, 12, 1)


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video in the landed search responses. Unusable responses are quarantined."""
    pages = Snapshot(spark, data_dir)["search_pages"]
    Quarantine(spark, scratch_folder(spark, "quarantine")).add_unusable_responses(
        {"search": responses.classify_responses(pages)}
    )
    return videos.search_hits(pages)


def video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse statistics, duration, caption, category and topics per run and video, quarantining unusable responses."""
    pages = Snapshot(spark, data_dir)["detail_pages"]
    Quarantine(spark, scratch_folder(spark, "quarantine")).add_unusable_responses(
        {"detail": responses.classify_responses(pages)}
    )
    return videos.get_latest_video_details(pages)


def channel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per item in the landed channel responses, with its validation result in `verdict`."""
    return channels.channel_records(
        responses.deduplicate_responses(Snapshot(spark, data_dir)["channel_pages"])
    ).drop("run_id")


def run_search_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily run's lower bound on publication time, and the number of stored videos in its window."""
    snapshot = Snapshot(spark, data_dir)
    return search.run_search_bounds(snapshot["load_runs"], snapshot["raw_videos"])


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos whose title contains any of the search terms."""
    return search.keyword_search(Snapshot(spark, data_dir)["raw_videos"])


def latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2000 videos, the limit for one daily run."""
    return search.latest_videos(Snapshot(spark, data_dir)["raw_videos"])


def search_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each run's search pagination ended, and how many videos it returned."""
    return search.follow_pagination(Snapshot(spark, data_dir)["search_pages"])


def video_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all stored video ids into request batches of 50."""
    return worklists.video_id_batches(Snapshot(spark, data_dir)["raw_videos"])


def discover_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-blank channel id referenced by a video, with its video count."""
    return worklists.count_videos_by_channel(Snapshot(spark, data_dir)["raw_videos"])


def channel_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 300 channel ids seen in videos, in request batches of 50."""
    return worklists.build_channel_worklist(Snapshot(spark, data_dir)["raw_videos"])


def stale_channel_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue every channel seen in videos for refresh, prioritizing never-fetched channels and then the stalest."""
    snapshot = Snapshot(spark, data_dir)
    return worklists.build_refresh_queue(
        snapshot["raw_videos"], snapshot["raw_channels"]
    )


def detail_retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retry batches for the videos in search results that no run could store."""
    snapshot = Snapshot(spark, data_dir)
    return worklists.build_detail_retry_batches(
        _found(snapshot), snapshot["raw_videos"]
    )


def missing_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel ids that a refresh run requested but didn't receive."""
    return reports.missing_channel_ids(Snapshot(spark, data_dir)["channel_pages"])


def failed_channel_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channel refresh batches that returned no data, with the failure reason."""
    return reports.failed_channel_batches(
        responses.classify_responses(Snapshot(spark, data_dir)["channel_pages"])
    )


def channel_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary report for each channel refresh run."""
    snapshot = Snapshot(spark, data_dir)
    runs = snapshot["load_runs"].filter(F.col("job") == "channels")
    pages = snapshot["channel_pages"]
    outcomes = reports.compute_channel_outcomes(
        channels.channel_records(pages), snapshot["raw_channels"]
    )
    return reports.refresh_report(runs, pages, outcomes)


def detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each video run's search results with its detail responses."""
    return reports.detail_coverage(_found(Snapshot(spark, data_dir)))


def held_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's quarantined videos, with the reason and the source search item."""
    return videos.held_videos(_found(Snapshot(spark, data_dir)))


def catch_up_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LOAD_DAY,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return every scheduled date of the daily video load, with the furthest state its runs reached."""
    snapshot = Snapshot(spark, data_dir)
    return reports.catch_up_calendar(
        snapshot["load_runs"], snapshot["search_pages"], first_day, as_of
    )


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily counts of the staged rows that the video and channel loads insert, update, skip and reject."""
    snapshot = Snapshot(spark, data_dir)
    video_counts = reports.video_action_counts(
        snapshot["video_fetches"], snapshot["raw_videos"]
    )
    channel_counts = reports.channel_action_counts(
        snapshot["channel_fetches"], snapshot["raw_channels"]
    )
    return video_counts.select(F.lit("videos").alias("target"), "*").union(
        channel_counts.select(F.lit("channels"), "*")
    )


def latest_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each video, with current counts. The load itself keeps only the first version."""
    snapshot = Snapshot(spark, data_dir)
    return videos.get_latest_versions(snapshot["raw_videos"], snapshot["video_fetches"])


def channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each channel's name and country."""
    return channels.channel_history(Snapshot(spark, data_dir)["channel_fetches"])


def _found(snapshot: Snapshot) -> DataFrame:
    search_responses = videos.parse_search_responses(
        snapshot["search_pages"], with_payload=False
    )
    return videos.enrich_search_results(
        search_responses, videos.parse_detail_responses(snapshot["detail_pages"])
    )
