"""Growth reports built from fetch history, which the stored tables do not retain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.analytics.channels import filter_attributed_videos
from reelmart.functions.metrics import percent, ratio
from reelmart.functions.text import is_channel_id
from reelmart.functions.times import SUNDAY, micros_between, week_start
from reelmart.operators.asof import as_of_join
from reelmart.operators.merges import first_per_key
from reelmart.operators.sequences import Timeline

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def first_day_growth(video_fetches: DataFrame) -> DataFrame:
    """Compute each video's views 24 hours after publication (interpolated between fetches) and peak views per hour."""
    age, views = F.col("age"), F.col("views")
    snapshots = (
        video_fetches.filter(
            (F.col("view_count") >= 0) & (F.col("load_ts") >= F.col("published_at"))
        )
        .groupBy(
            "video_id",
            micros_between(F.col("published_at"), F.col("load_ts")).alias("age"),
        )
        .agg(F.min_by("view_count", "fetch_id").alias("views"))
    )

    def compute_deltas(window: WindowSpec) -> dict[str, Column]:
        return {
            "elapsed": age - F.lag(age).over(window),
            "gained": views - F.lag(views).over(window),
        }

    deltas = (
        Timeline.of(snapshots, ["video_id"], ["age"])
        .with_neighbours(compute_deltas, before=1)
        .rows
    )
    elapsed = F.col("elapsed")
    views_gained = F.col("gained")
    micros_until_24h = MICROS_PER_DAY - (age - elapsed)
    views_at_24h = F.when(age == MICROS_PER_DAY, views.cast("double")).when(
        (age > MICROS_PER_DAY) & (micros_until_24h > 0),
        views - views_gained + views_gained * (micros_until_24h / elapsed),
    )
    return deltas.groupBy("video_id").agg(
        F.count("*").alias("snapshots"),
        F.min_by(views, age).alias("first_views"),
        F.max_by(views, age).alias("last_views"),
        F.max(views_at_24h).alias("views_at_24h"),
        F.max(views_gained / (elapsed / MICROS_PER_HOUR)).alias("peak_views_per_hour"),
    )


def subscriber_growth(channel_fetches: DataFrame) -> DataFrame:
    """Return each channel's latest subscriber count per week and the change since its previous week with data.

    Weeks start on Sunday.
    """
    valid_fetches = channel_fetches.filter(
        is_channel_id(F.col("channel_id")) & F.col("subscriber_count").isNotNull()
    )
    latest_per_week = first_per_key(
        valid_fetches.withColumn("week_start", week_start(F.col("load_ts"), SUNDAY)),
        ["channel_id", "week_start"],
        [F.desc("load_ts"), "fetch_id"],
    )
    channel_window = Window.partitionBy("channel_id").orderBy("week_start")
    subscribers = F.col("subscriber_count")
    prev_subscribers = F.lag("subscriber_count").over(channel_window)
    return latest_per_week.select(
        "channel_id",
        "week_start",
        subscribers.alias("subscribers"),
        (F.datediff("week_start", F.lag("week_start").over(channel_window)) / 7)
        .cast("int")
        .alias("weeks_since"),
        (subscribers - prev_subscribers).alias("change"),
        percent(subscribers - prev_subscribers, prev_subscribers).alias(
            "change_percent"
        ),
    )


def subscribers_at_publish(videos: DataFrame, channel_fetches: DataFrame) -> DataFrame:
    """Join each video to its channel's last known subscriber count as of publication time."""
    subscriber_counts = (
        channel_fetches.filter(F.col("subscriber_count").isNotNull())
        .groupBy("channel_id", F.col("load_ts").alias("known_at"))
        .agg(F.min_by("subscriber_count", "fetch_id").alias("subscribers"))
    )
    published_videos = filter_attributed_videos(videos).select(
        "video_id", "channel_id", "published_at", "view_count"
    )
    views = F.when(F.col("view_count") >= 0, F.col("view_count"))
    return as_of_join(
        published_videos,
        subscriber_counts,
        ["channel_id"],
        F.col("published_at"),
        "known_at",
    ).select(
        "video_id",
        "channel_id",
        "published_at",
        "subscribers",
        "known_at",
        ratio(views, F.col("subscribers")).alias("views_per_subscriber"),
    )
