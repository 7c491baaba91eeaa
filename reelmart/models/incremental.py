"""Incremental daily marts that support adding new videos and retracting replaced ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.models.marts import engagement_rate, published_date
from reelmart.models.videos import is_clean
from reelmart.sources.layout import TableLayout, by_day
from reelmart.sources.sinks import IncrementalAggregate
from reelmart.sources.tables import Table

CHANNEL_DAY_KEYS = ("channel_id", "published_date")
CHANNEL_DAYS_LAYOUT = TableLayout(
    "Videos and their counts per channel and publication day, kept current as videos are loaded.",
    partitioning=by_day("published_date"),
)

# A sum of only nulls is null. Tracking non-null counts lets a sum revert to null when all its values are retracted.
_NON_NULL_COUNT_COLUMNS = {
    "total_likes": "videos_with_likes",
    "total_comments": "videos_with_comments",
}


def aggregate_video_totals(
    videos: DataFrame, keys: Sequence[str | Column], count_col: str
) -> DataFrame:
    """Aggregate the additive video measures by `keys`."""
    return videos.groupBy(*keys).agg(
        F.count("*").alias(count_col),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        F.count("like_count").alias("videos_with_likes"),
        F.count("comment_count").alias("videos_with_comments"),
    )


def with_engagement_rate(totals: DataFrame, rate_col: str) -> DataFrame:
    """Add the engagement rate to merged `aggregate_video_totals` output, nulling sums that have no non-null inputs."""
    sums = {
        sum_col: F.when(F.col(count_col) > 0, F.col(sum_col))
        for sum_col, count_col in _NON_NULL_COUNT_COLUMNS.items()
    }
    return totals.withColumns(sums).withColumn(rate_col, engagement_rate())


def read_mart(mart: Table) -> DataFrame:
    """Read an incremental mart without its internal bookkeeping columns."""
    return mart.read().drop(*_NON_NULL_COUNT_COLUMNS.values())


def update_channel_days(mart: Table, videos: Table) -> None:
    """Build the channel-day mart from the video table, or merge in the videos loaded since its last update.

    The new_videos column counts videos loaded after the initial build.
    """
    is_first_build = not mart.exists

    def aggregate_channel_days(df: DataFrame) -> DataFrame:
        totals = aggregate_video_totals(
            df.filter(is_clean()), ["channel_id", published_date()], "videos_count"
        )
        new_videos = F.lit(0).cast("long") if is_first_build else F.col("videos_count")
        leading_cols = [*CHANNEL_DAY_KEYS, "videos_count"]
        return totals.select(
            *leading_cols,
            new_videos.alias("new_videos"),
            *totals.drop(*leading_cols).columns,
        )

    aggregate = IncrementalAggregate(
        CHANNEL_DAY_KEYS,
        aggregate_channel_days,
        "videos_count",
        derive=lambda df: with_engagement_rate(df, "engagement_rate_percentage"),
    )
    aggregate.catch_up(mart, videos)
