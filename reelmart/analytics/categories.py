"""Category reports. Videos are aggregated before joining to avoid skew from large categories or channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.metrics import percent, ratio
from reelmart.functions.times import week_start
from reelmart.models.categories import with_category

UNKNOWN_LABEL = "unknown"


def category_weekly_share(clean_videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute weekly views, view share and week-over-week change for each named category."""
    totals = clean_videos.groupBy(
        "category_id", week_start(F.col("published_at")).alias("week_start")
    ).agg(F.sum("view_count").alias("views"))
    categorized = with_category(totals, categories).filter(
        F.col("category_name").isNotNull()
    )
    weekly_views = categorized.groupBy("category_name", "week_start").agg(
        F.sum("views").alias("total_views")
    )

    views = F.col("total_views")
    prev_views = F.col("previous_views")
    prev_week_window = (
        Window.partitionBy("category_name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_metrics = weekly_views.withColumns(
        {
            "view_share": ratio(
                views, F.sum(views).over(Window.partitionBy("week_start"))
            ),
            "previous_views": F.zeroifnull(F.sum(views).over(prev_week_window)),
        }
    )
    return weekly_metrics.withColumn(
        "change_percent", percent(views - prev_views, prev_views)
    )


def country_category_rollup(
    clean_videos: DataFrame, channels: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate videos, channels and views by channel country and category group, with subtotals and a grand total."""
    totals = clean_videos.groupBy("channel_id", "category_id").agg(
        F.count("*").alias("videos"), F.sum("view_count").alias("views")
    )
    countries = channels.filter(F.col("country") != "").select("channel_id", "country")
    totals_with_country = totals.join(countries, "channel_id", "left").fillna(
        {"country": UNKNOWN_LABEL}
    )

    all_countries = F.grouping("country") == 1
    all_groups = F.grouping("category_group") == 1
    grouping_level = (
        F.when(all_countries & all_groups, "total")
        .when(all_groups, "country")
        .when(all_countries, "group")
        .otherwise("both")
    )
    cube_totals = (
        with_category(totals_with_country, categories, unmatched=UNKNOWN_LABEL)
        .cube("country", "category_group")
        .agg(
            grouping_level.alias("level"),
            F.sum("videos").alias("video_count"),
            F.count_distinct("channel_id").alias("channel_count"),
            F.sum("views").alias("total_views"),
        )
    )
    return cube_totals.select(
        "level",
        "country",
        "category_group",
        "video_count",
        "channel_count",
        "total_views",
    )
