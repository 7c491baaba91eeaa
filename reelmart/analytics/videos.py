"""Video reports: duration, popularity, rankings and publication time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions.durations import (
    duration_band,
    duration_seconds,
    format_duration,
)
from reelmart.functions.metrics import (
    VIRAL_LIKE_THRESHOLD,
    popularity_tier,
    sum_non_negative,
)
from reelmart.functions.text import mentioned_terms
from reelmart.functions.times import day_of, week_start
from reelmart.models.marts import engagement_rate
from reelmart.operators.medians import aggregate_with_median
from reelmart.operators.merges import top_per_key
from reelmart.operators.sequences import Timeline

HOURS_PER_DAY, HOURS_PER_WEEK = 24, 168


def duration_formats(videos: DataFrame) -> DataFrame:
    """Return each video's duration in seconds and in every other supported format."""
    formats = {
        "minutes": "minutes",
        "hours": "hours",
        "hours_short": "hours_minutes",
        "human": "human",
        "human_short": "human_short",
    }
    durations = videos.select(
        "video_id", duration_seconds(F.col("duration_raw")).alias("seconds")
    )
    return durations.withColumns(
        {name: format_duration(F.col("seconds"), fmt) for name, fmt in formats.items()}
    )


def duration_band_report(clean_videos: DataFrame) -> DataFrame:
    """Aggregate videos, views, likes and engagement by duration band and subtitle availability."""
    totals = clean_videos.groupBy(
        duration_band(F.col("duration_seconds")).alias("band"), "has_subtitles"
    ).agg(
        F.count("*").alias("video_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
    )
    return totals.withColumn("engagement_rate_percent", engagement_rate())


def popularity_tier_report(clean_videos: DataFrame) -> DataFrame:
    """Compute each category's video distribution across popularity tiers, with mean like and dislike ratios."""
    tier_stats = clean_videos.groupBy(
        "category_id", popularity_tier(F.col("like_count")).alias("tier")
    ).agg(
        F.count("*").alias("video_count"),
        F.avg("like_ratio").alias("avg_like_ratio"),
        F.avg("dislike_ratio").alias("avg_dislike_ratio"),
    )
    share = (
        F.col("video_count")
        / F.sum("video_count").over(Window.partitionBy("category_id"))
    ).alias("share")
    return tier_stats.select(
        "category_id",
        "tier",
        "video_count",
        share,
        "avg_like_ratio",
        "avg_dislike_ratio",
    )


def top_videos_weekly(clean_videos: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most viewed videos per category and publication week."""
    eligible = clean_videos.filter(F.col("category_id").isNotNull()).withColumn(
        "week_start", week_start(F.col("published_at"))
    )
    top_videos = top_per_key(
        eligible,
        ["category_id", "week_start"],
        [F.desc("view_count"), "video_id"],
        top_n,
    )
    return top_videos.select(
        "category_id",
        "week_start",
        "position",
        "video_id",
        "channel_id",
        "title",
        "view_count",
    )


def publish_time_profile(clean_videos: DataFrame) -> DataFrame:
    """Compute the video count, exact median views and viral share for each of the 168 hours of the week.

    Weekday 1 is Monday.
    """
    published_at = F.col("published_at")
    hour_of_week = F.weekday(day_of(published_at)) * HOURS_PER_DAY + F.extract(
        F.lit("HOUR"), published_at
    )
    hourly_stats = aggregate_with_median(
        clean_videos.withColumn("slot", hour_of_week),
        ["slot"],
        "view_count",
        "median_views",
        video_count=(F.count("*"), F.sum),
        viral=(F.count_if(F.col("like_count") >= VIRAL_LIKE_THRESHOLD), F.sum),
    )
    hours = clean_videos.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        F.col("id").cast("int").alias("slot")
    )
    return hours.join(hourly_stats, "slot", "left").select(
        (F.floor(F.col("slot") / HOURS_PER_DAY) + 1).cast("int").alias("weekday"),
        (F.col("slot") % HOURS_PER_DAY).alias("hour"),
        F.zeroifnull("video_count").alias("video_count"),
        "median_views",
        (F.col("viral") / F.col("video_count")).alias("viral_share"),
    )


def keyword_weekly_trend(videos: DataFrame) -> DataFrame:
    """Aggregate videos, channels and views by search term and publication week."""
    published_videos = videos.filter(F.col("published_at").isNotNull())
    mentions = published_videos.withColumn(
        "term", F.explode(mentioned_terms(F.col("title")))
    )
    return aggregate_reach(
        mentions, "term", week_start(F.col("published_at")).alias("week_start")
    )


def aggregate_reach(videos: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute `video_count`, `channel_count` and `total_views` per group, excluding negative views from the sum."""
    return videos.groupBy(*group_cols).agg(
        F.count("*").alias("video_count"),
        F.count_distinct("channel_id").alias("channel_count"),
        sum_non_negative(F.col("view_count")).alias("total_views"),
    )


def breakout_videos(
    clean_videos: DataFrame,
    lookback: int = 20,
    min_history: int = 5,
    factor: float = 10,
) -> DataFrame:
    """Find videos with at least `factor` times the median views of their channel's preceding videos.

    The median uses up to `lookback` preceding videos and requires at least `min_history`.
    """

    def collect_prior_views(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": F.collect_list("view_count").over(
                window.rowsBetween(-lookback, -1)
            )
        }

    columns = ["video_id", "channel_id", "published_at", "view_count"]
    timeline = Timeline.of(
        clean_videos.select(columns), ["channel_id"], ["published_at", "video_id"]
    )
    eligible = timeline.with_neighbours(
        collect_prior_views, before=lookback
    ).rows.filter(F.size("earlier") >= min_history)

    sorted_views = F.sort_array("earlier")
    size = F.size("earlier")
    lower, upper = (
        F.get(sorted_views, F.shiftright(n, 1)).cast("double") for n in (size - 1, size)
    )
    views = F.col("view_count")
    baseline = F.col("baseline_views")
    return (
        eligible.select(*columns, ((lower + upper) / 2).alias("baseline_views"))
        .filter((baseline > 0) & (views >= factor * baseline))
        .withColumn("multiple", views / baseline)
    )
