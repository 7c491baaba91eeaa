"""Analytics queries that run against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import categories, channels, estimates, growth, topics, videos
from reelmart.models.categories import get_latest_categories
from reelmart.models.videos import clean_videos
from reelmart.scratch import scratch_folder
from reelmart.sources.layout import TableLayout
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Table


def duration_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's duration in every supported format."""
    return videos.duration_formats(Snapshot(spark, data_dir)["raw_videos"])


def duration_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and engagement by duration band and subtitle availability."""
    return videos.duration_band_report(_get_clean_videos(Snapshot(spark, data_dir)))


def popularity_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of videos across the four popularity tiers per category."""
    return videos.popularity_tier_report(_get_clean_videos(Snapshot(spark, data_dir)))


def top_videos_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed videos per category and week."""
    return videos.top_videos_weekly(_get_clean_videos(Snapshot(spark, data_dir)))


def publish_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median views and the share of viral videos by publication weekday and hour."""
    return videos.publish_time_profile(_get_clean_videos(Snapshot(spark, data_dir)))


def keyword_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos, channels and views by search term and week."""
    return videos.keyword_weekly_trend(Snapshot(spark, data_dir)["raw_videos"])


def breakout_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that far outperform their channel's recent uploads, regardless of channel size."""
    return videos.breakout_videos(_get_clean_videos(Snapshot(spark, data_dir)))


def category_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weekly view share and week-over-week change in views."""
    snapshot = Snapshot(spark, data_dir)
    return categories.category_weekly_share(
        _get_clean_videos(snapshot), get_latest_categories(snapshot["video_categories"])
    )


def country_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos, channels and views by channel country and category group, with subtotals and a grand total."""
    snapshot = Snapshot(spark, data_dir)
    category_lookup = get_latest_categories(snapshot["video_categories"])
    return categories.country_category_rollup(
        _get_clean_videos(snapshot), snapshot["raw_channels"], category_lookup
    )


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored channel with its profile, clean video totals and most viewed clean video."""
    snapshot = Snapshot(spark, data_dir)
    return channels.channel_scorecard(
        snapshot["raw_channels"], _get_clean_videos(snapshot)
    )


def channel_rolling_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day, rolling 28-day and cumulative views per channel."""
    return channels.channel_rolling_views(_get_clean_videos(Snapshot(spark, data_dir)))


def upload_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's longest daily upload streak and longest gap between uploads."""
    return channels.upload_streaks(Snapshot(spark, data_dir)["raw_videos"])


def channel_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention of publishing channels by first-upload cohort."""
    return channels.channel_cohorts(Snapshot(spark, data_dir)["raw_videos"])


def first_day_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's views 24 hours after publication from its fetch history."""
    return growth.first_day_growth(Snapshot(spark, data_dir)["video_fetches"])


def subscriber_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in subscribers per channel."""
    return growth.subscriber_growth(Snapshot(spark, data_dir)["channel_fetches"])


def subscribers_at_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each video to its channel's last known subscriber count as of publication time."""
    snapshot = Snapshot(spark, data_dir)
    return growth.subscribers_at_publish(
        snapshot["raw_videos"], snapshot["channel_fetches"]
    )


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos, channels and views by topic URL."""
    return topics.topic_report(Snapshot(spark, data_dir)["raw_videos"])


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of topics that co-occur on videos, with their lift."""
    return topics.topic_pairs(Snapshot(spark, data_dir)["raw_videos"])


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics into connected components of the topic co-occurrence graph."""
    return topics.topic_families(Snapshot(spark, data_dir)["raw_videos"])


def channel_topic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels and topics by PageRank on the bipartite channel-topic graph."""
    return topics.channel_topic_rank(Snapshot(spark, data_dir)["raw_videos"])


def approx_active_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct publishing channels per category and month."""
    return estimates.estimate_active_channels(Snapshot(spark, data_dir)["raw_videos"])


def approx_rolling_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 28-day active channels from materialized daily sketches."""
    sketches = Table(
        spark,
        scratch_folder(spark, "sketches"),
        TableLayout("A sketch of each day's publishing channels."),
    )
    sketches.replace(
        estimates.build_daily_channel_sketches(Snapshot(spark, data_dir)["raw_videos"])
    )
    return estimates.estimate_rolling_channels(sketches.read())


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of views per category."""
    return estimates.estimate_view_quantiles(Snapshot(spark, data_dir)["raw_videos"])


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in the long-tailed topic distribution, with approximate counts."""
    return estimates.estimate_frequent_topics(Snapshot(spark, data_dir)["raw_videos"])


def _get_clean_videos(snapshot: Snapshot) -> DataFrame:
    return clean_videos(snapshot["raw_videos"])
