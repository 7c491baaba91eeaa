"""Approximate aggregations using bounded-size sketches that are built per task and merged losslessly."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.channels import filter_attributed_videos
from reelmart.analytics.topics import topic_mentions
from reelmart.functions.times import month_start
from reelmart.models.marts import published_date
from reelmart.operators.fan_in import tree_aggregate
from reelmart.operators.heavy_hitters import heavy_hitters

# 2^14 entries or registers give distinct counts a standard error of 0.8 percent.
SKETCH_LG_K = 14
# Quantiles are exact for up to this many values; beyond that, rank error is below 0.05 percent.
QUANTILE_SKETCH_SIZE = 8192
TRAILING_DAYS = (1, 7, 28)


def estimate_active_channels(videos: DataFrame) -> DataFrame:
    """Compute the video count and approximate distinct channel count per category and month.

    A theta sketch depends only on the set of channels, not on the order or the number of their videos.
    """
    monthly = filter_attributed_videos(videos).withColumn(
        "month_start", month_start(F.col("published_at"))
    )
    sketch = (
        F.theta_sketch_agg(_channel_hash(), SKETCH_LG_K),
        partial(F.theta_union_agg, lgNomEntries=SKETCH_LG_K),
    )
    summaries = tree_aggregate(
        monthly,
        ["category_id", "month_start"],
        video_count=(F.count("*"), F.sum),
        sketch=sketch,
    )
    return summaries.withColumn(
        "approx_channels", F.theta_sketch_estimate("sketch")
    ).drop("sketch")


def build_daily_channel_sketches(videos: DataFrame) -> DataFrame:
    """Compute the video count and a HyperLogLog sketch of channels (at most about 16 KB) per publication date."""
    sketch = (F.hll_sketch_agg(_channel_hash(), SKETCH_LG_K), F.hll_union_agg)
    daily = filter_attributed_videos(videos).select("channel_id", published_date())
    return tree_aggregate(
        daily, ["published_date"], video_count=(F.count("*"), F.sum), sketch=sketch
    )


def estimate_rolling_channels(sketches: DataFrame) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active channels using only the output of `build_daily_channel_sketches`.

    A date may have multiple sketches, so sketches for late-arriving videos can simply be appended.
    """
    days_ago = F.col("days_ago")
    exploded = sketches.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS) - 1)))
    )
    rolling_counts = exploded.groupBy(
        F.date_add("published_date", days_ago).alias("published_date")
    ).agg(
        F.sum(F.when(days_ago == 0, F.col("video_count"))).alias("video_count"),
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(days_ago < days, F.col("sketch")))
            ).alias(f"channels_{days}d")
            for days in TRAILING_DAYS
        ),
    )
    return rolling_counts.filter(F.col("video_count").isNotNull())


def estimate_view_quantiles(videos: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate p50, p90 and p99 of video views per category."""
    merge_sketches = partial(F.kll_merge_agg_bigint, k=QUANTILE_SKETCH_SIZE)
    summaries = tree_aggregate(
        videos.filter(F.col("view_count") >= 0),
        ["category_id"],
        video_count=(F.count("*"), F.sum),
        min_views=(F.min("view_count"), F.min),
        max_views=(F.max("view_count"), F.max),
        sketch=(
            F.kll_sketch_agg_bigint("view_count", QUANTILE_SKETCH_SIZE),
            merge_sketches,
        ),
    )
    quantiles = {
        f"p{p}_views": F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
        for p in (50, 90, 99)
    }
    return summaries.withColumns(quantiles).drop("sketch")


def estimate_frequent_topics(
    videos: DataFrame, min_share: float = 0.005, max_error: float = 0.00025
) -> DataFrame:
    """Return topics that account for at least `min_share` of all mentions, with approximate video counts."""
    frequent_topics = heavy_hitters(
        topic_mentions(videos), "topic", min_share, max_error
    )
    return frequent_topics.toDF("topic", "approx_videos", "total_mentions")


def _channel_hash() -> Column:
    # Hash the ID because sketches ignore empty strings, which count as regular channel IDs here.
    return F.xxhash64("channel_id")
