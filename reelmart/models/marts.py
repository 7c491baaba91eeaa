"""The three marts built from clean videos, plus their rollups and rankings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.metrics import VIRAL_LIKE_THRESHOLD, percent, popularity_tier
from reelmart.functions.times import day_of, timestamp_literal
from reelmart.models.categories import with_category
from reelmart.operators.merges import summing_merge
from reelmart.operators.sequences import with_position

RISING_WINDOW = timedelta(days=2)
CATEGORY_DAY_KEYS = ("category_name", "category_group", "published_date")

_ADDITIVE_MEASURES = (
    "videos",
    "total_views",
    "total_likes",
    "total_comments",
    "total_seconds",
    "videos_with_subtitles",
)
# The two daily marts use different column names for video count and engagement rate.
_CHANNEL_METRIC_NAMES = ("videos_count", "engagement_rate_percentage")
_CATEGORY_METRIC_NAMES = ("video_count", "engagement_rate_percent")


def published_date() -> Column:
    """Return the date part of published_at."""
    return day_of(F.col("published_at")).alias("published_date")


def engagement_rate() -> Column:
    """Return total_likes as a percentage of total_views, or null if views are zero or likes are null."""
    return percent(F.col("total_likes"), F.col("total_views"))


def rising_videos(
    clean_df: DataFrame,
    categories: DataFrame,
    as_of: datetime,
    window: timedelta = RISING_WINDOW,
    min_likes: int = VIRAL_LIKE_THRESHOLD,
    unmatched: str | None = None,
) -> DataFrame:
    """Return videos published at or after `as_of - window` with at least `min_likes` likes.

    The day_1 suffix means that a metric was captured when the video was first loaded.
    """
    rising_df = clean_df.filter(
        (F.col("published_at") >= timestamp_literal(as_of - window))
        & (F.col("like_count") >= min_likes)
    )
    # The filter is selective. Rebalancing lets a downstream sort sample its output instead of rescanning all videos.
    return with_category(rising_df.hint("rebalance"), categories, unmatched).select(
        "video_id",
        "channel_id",
        "title",
        published_date(),
        "published_at",
        "category_id",
        "category_name",
        F.col("view_count").alias("views_day_1"),
        F.col("like_count").alias("likes_day_1"),
        F.col("comment_count").alias("comments_day_1"),
        F.col("dislike_count").alias("dislikes_day_1"),
        "duration_seconds",
        "has_subtitles",
        "topic_domains",
        "load_ts",
        F.col("like_ratio").alias("like_ratio_day_1"),
        F.col("dislike_ratio").alias("dislike_ratio_day_1"),
        popularity_tier(F.col("like_count")).alias("popularity_tier_day_1"),
    )


def channel_daily(clean_df: DataFrame) -> DataFrame:
    """Aggregate video count, totals, average duration and engagement rate by channel, title and publication date."""
    return _finalize_metrics(
        _aggregate_daily(clean_df, "channel_id", "title"), *_CHANNEL_METRIC_NAMES
    )


def category_daily(
    clean_df: DataFrame, categories: DataFrame, unmatched: str | None = None
) -> DataFrame:
    """Aggregate video count, totals, average duration and engagement rate by category name, group and publication date.

    Videos are pre-aggregated by category id and date so that a large category can't skew the join. Ids that share a
    name and group are then merged.
    """
    totals_by_id = _aggregate_daily(
        clean_df.filter(F.col("category_id").isNotNull()), "category_id"
    )
    totals_by_name = summing_merge(
        with_category(totals_by_id, categories, unmatched),
        CATEGORY_DAY_KEYS,
        _ADDITIVE_MEASURES,
    )
    return _finalize_metrics(totals_by_name, *_CATEGORY_METRIC_NAMES)


def collapse_channel_daily(mart: DataFrame) -> DataFrame:
    """Roll up by channel and date, keeping the minimum title. Sums are preserved; averages and rates are recomputed."""
    return _collapse_mart(mart, "channel_id", "title", *_CHANNEL_METRIC_NAMES)


def collapse_category_daily(mart: DataFrame) -> DataFrame:
    """Roll up by category name and date, keeping the minimum group. Sums are preserved as in the channel mart."""
    return _collapse_mart(
        mart, "category_name", "category_group", *_CATEGORY_METRIC_NAMES
    )


def rank_category_days(mart: DataFrame) -> DataFrame:
    """Rank all rows of the category mart by total views, descending."""
    columns = [*CATEGORY_DAY_KEYS, "video_count", "total_views"]
    order_by = [
        F.desc("total_views"),
        F.asc("published_date"),
        F.asc_nulls_last("category_name"),
        F.asc_nulls_last("category_group"),
    ]
    return with_position(mart.select(columns), order_by).select("position", *columns)


def _aggregate_daily(clean_df: DataFrame, *keys: str) -> DataFrame:
    return clean_df.groupBy(*keys, published_date()).agg(
        F.count("*").alias("videos"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        F.sum(F.col("duration_seconds").cast("double")).alias("total_seconds"),
        F.sum("has_subtitles").alias("videos_with_subtitles"),
    )


def _finalize_metrics(totals: DataFrame, count_col: str, rate_col: str) -> DataFrame:
    return totals.select(
        *(name for name in totals.columns if name not in _ADDITIVE_MEASURES),
        F.col("videos").alias(count_col),
        "total_views",
        "total_likes",
        "total_comments",
        (F.col("total_seconds") / F.col("videos")).alias("avg_duration_seconds"),
        "videos_with_subtitles",
        engagement_rate().alias(rate_col),
    )


def _collapse_mart(
    mart: DataFrame, key: str, dropped_key: str, count_col: str, rate_col: str
) -> DataFrame:
    video_count = F.col(count_col)
    additive_df = mart.withColumns(
        {
            "videos": video_count,
            "total_seconds": F.rint(F.col("avg_duration_seconds") * video_count),
            "merged_rows": F.lit(1),
        }
    )
    merged_df = summing_merge(
        additive_df,
        [key, "published_date"],
        [*_ADDITIVE_MEASURES, "merged_rows"],
        smallest=[dropped_key],
    )
    return _finalize_metrics(merged_df, count_col, rate_col).select(
        *mart.columns, "merged_rows"
    )
