"""Channel reports.

Videos are pre-aggregated to one row per channel and day or month. This bounds each channel's window partition by the
number of calendar days, regardless of upload volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.metrics import ratio
from reelmart.functions.times import month_start
from reelmart.models.marts import engagement_rate, published_date


def channel_scorecard(channels: DataFrame, clean_videos: DataFrame) -> DataFrame:
    """Return one row per channel with its profile, video totals and most viewed video."""
    channel_stats = clean_videos.groupBy("channel_id").agg(
        F.count("*").alias("video_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.min_by("video_id", F.struct(-F.col("view_count"), "video_id")).alias(
            "top_video_id"
        ),
        F.max("published_at").alias("last_published_at"),
    )
    profile = channels.select(
        "channel_id", "channel_name", "country", "subscriber_count"
    )
    total_cols = ["video_count", "total_views", "total_likes"]
    scorecard = profile.join(channel_stats, "channel_id", "left").fillna(0, total_cols)
    return scorecard.select(
        *profile.columns,
        *total_cols,
        engagement_rate().alias("engagement_rate_percent"),
        ratio(F.col("total_views"), F.col("subscriber_count")).alias(
            "views_per_subscriber"
        ),
        "top_video_id",
        "last_published_at",
    )


def channel_rolling_views(clean_videos: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, rolling 28-day and cumulative views per channel and publication date."""
    daily_totals = clean_videos.groupBy("channel_id", published_date()).agg(
        F.sum("view_count").alias("day_views"), F.count("*").alias("day_videos")
    )
    channel_window = Window.partitionBy("channel_id").orderBy("day_number")

    def rolling_sum(col_name: str, days: int) -> Column:
        return F.sum(col_name).over(channel_window.rangeBetween(1 - days, 0))

    return daily_totals.withColumn("day_number", F.unix_date("published_date")).select(
        "channel_id",
        "published_date",
        "day_views",
        rolling_sum("day_views", 7).alias("views_7d"),
        rolling_sum("day_views", 28).alias("views_28d"),
        rolling_sum("day_videos", 28).alias("videos_28d"),
        F.sum("day_views").over(channel_window).alias("cumulative_views"),
    )


def upload_streaks(videos: DataFrame) -> DataFrame:
    """Compute each channel's active days, number of consecutive-day streaks, longest streak and longest gap."""
    day = F.col("published_date")
    channel_window = Window.partitionBy("channel_id").orderBy(day)
    active_days = (
        filter_attributed_videos(videos)
        .select("channel_id", published_date())
        .distinct()
    )
    gaps = active_days.withColumn(
        "pause", F.datediff(day, F.lag(day).over(channel_window)) - 1
    )
    is_streak_start = ~F.col("pause").eqNullSafe(0)
    islands = gaps.withColumn(
        "streak_start", F.max(F.when(is_streak_start, day)).over(channel_window)
    )
    streaks = islands.groupBy("channel_id", "streak_start").agg(
        F.count("*").alias("days"), F.max("pause").alias("pause")
    )
    return streaks.groupBy("channel_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_streak_days"),
        F.min_by("streak_start", F.struct(-F.col("days"), "streak_start")).alias(
            "longest_streak_start"
        ),
        F.zeroifnull(F.max("pause")).cast("long").alias("longest_pause_days"),
    )


def channel_cohorts(videos: DataFrame) -> DataFrame:
    """Compute monthly retention of publishing channels, with cohorts defined by the month of the first known upload."""
    active_months = F.collect_set(month_start(F.col("published_at"))).alias("months")
    channel_months = (
        filter_attributed_videos(videos).groupBy("channel_id").agg(active_months)
    )
    activity = channel_months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )

    def month_index(col_name: str) -> Column:
        return F.year(col_name) * 12 + F.month(col_name)

    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    counts = activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_channels")
    )
    active_count = F.col("active_channels")
    size = F.max("active_channels").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        active_count,
        (active_count / size).alias("retention"),
    )


def filter_attributed_videos(videos: DataFrame) -> DataFrame:
    """Keep videos with a non-null `channel_id` and `published_at`."""
    return videos.filter(
        F.col("channel_id").isNotNull() & F.col("published_at").isNotNull()
    )
