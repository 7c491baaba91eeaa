"""Reconcile daily video and view counts between the source and the models to detect data loss or double counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.models.marts import published_date
from reelmart.models.videos import is_clean
from reelmart.models.warehouse import Warehouse
from reelmart.operators.merges import union_with_source

_MEASURE_COLUMNS = ("videos", "views")


def reconcile(videos: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return video and view totals per publication date for the source and three models, with a `balanced` flag.

    The clean model and the channel mart must equal the source minus rejected videos. The category mart also excludes
    uncategorised videos. Each of the four tables is scanned once, with no joins.
    """
    views = F.col("view_count").alias("views")
    source = F.col("source")
    video_columns = (published_date(), F.lit(1).alias("videos"), views)

    def read_mart(name: str, count_col: str) -> DataFrame:
        return (
            warehouse.read(name)
            .select("published_date", count_col, "total_views")
            .toDF("published_date", *_MEASURE_COLUMNS)
        )

    measures_by_source = {
        "raw": videos.select(
            *video_columns,
            is_clean().alias("is_clean"),
            F.isnull("category_id").alias("no_category"),
        ),
        "clean": warehouse.read("clean_videos").select(*video_columns),
        "channel": read_mart("channel_daily", "videos_count"),
        "category": read_mart("category_daily", "video_count"),
    }
    conditions = {
        "raw": source == "raw",
        "rejected": ~F.col("is_clean"),
        "uncategorised": F.col("is_clean") & F.col("no_category"),
        **{name: source == name for name in ("clean", "channel", "category")},
    }
    aggregations = (
        F.zeroifnull(F.sum(F.when(condition, F.col(measure)))).alias(
            f"{name}_{measure}"
        )
        for name, condition in conditions.items()
        for measure in _MEASURE_COLUMNS
    )

    def is_balanced(measure: str) -> Column:
        raw, rejected, uncategorised, clean, channel, category = (
            F.col(f"{name}_{measure}") for name in conditions
        )
        return (
            (clean == raw - rejected)
            & (channel == clean)
            & (category == clean - uncategorised)
        )

    daily_totals = (
        union_with_source(measures_by_source)
        .groupBy("published_date")
        .agg(*aggregations)
    )
    return daily_totals.withColumn(
        "balanced", is_balanced("videos") & is_balanced("views")
    )
