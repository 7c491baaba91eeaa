"""Model queries over a snapshot directory. Materialized models are written to a scratch directory and read back."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions.times import year_month
from reelmart.models import incremental, marts, videos
from reelmart.models.categories import build_category_dimension, get_latest_categories
from reelmart.models.warehouse import Warehouse
from reelmart.operators.merges import find_new_rows
from reelmart.scratch import scratch_folder
from reelmart.sources.layout import TableLayout
from reelmart.sources.readers import read_rows
from reelmart.sources.snapshot import DEFAULT_AS_OF, Snapshot
from reelmart.sources.tables import Table

RELOADED_MONTH = date(2026, 4, 1)


def staging_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed staging table from the raw videos."""
    source_df = read_rows(
        spark, Snapshot(spark, data_dir).path("raw_videos"), schemas.VIDEOS
    )
    return _scratch_warehouse(spark).write(
        "staging_videos", videos.stage_videos(source_df)
    )


def clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of valid videos with duration, ratios, subtitle flag and topic hosts, partitioned by month."""
    return _scratch_warehouse(spark).build_clean_videos(
        Snapshot(spark, data_dir)["raw_videos"]
    )


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of the videos that fail validation, with all rejection reasons."""
    quarantine = Table(
        spark,
        scratch_folder(spark, "clean-rejects"),
        TableLayout("Videos that the clean model drops."),
    )
    return quarantine.replace(
        videos.rejected_videos(Snapshot(spark, data_dir)["raw_videos"])
    ).read()


def dim_categories(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the category dimension. For a CSV lookup, pass `read_category_file` output to `build_category_dimension`."""
    lookup = Snapshot(spark, data_dir)["video_categories"]
    return _scratch_warehouse(spark).write(
        "dim_categories", build_category_dimension(lookup, as_of)
    )


def rising_videos(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the mart of videos published in the last two days with at least 1000 likes."""
    snapshot = Snapshot(spark, data_dir)
    mart = marts.rising_videos(
        _load_clean_videos(snapshot),
        get_latest_categories(snapshot["video_categories"]),
        as_of,
    )
    return _scratch_warehouse(spark).write("rising_videos", mart)


def channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily channel mart."""
    return _scratch_warehouse(spark).write(
        "channel_daily",
        marts.channel_daily(_load_clean_videos(Snapshot(spark, data_dir))),
    )


def category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily category mart."""
    return _scratch_warehouse(spark).write(
        "category_daily", _build_category_mart(Snapshot(spark, data_dir))
    )


def channel_daily_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the channel mart by channel and date."""
    return marts.collapse_channel_daily(
        marts.channel_daily(_load_clean_videos(Snapshot(spark, data_dir)))
    )


def category_daily_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the category mart by category name and date."""
    return marts.collapse_category_daily(
        _build_category_mart(Snapshot(spark, data_dir))
    )


def category_days_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rows of the daily category mart by views."""
    return marts.rank_category_days(_build_category_mart(Snapshot(spark, data_dir)))


def month_partition_reload(
    spark: SparkSession, data_dir: str, month: date = RELOADED_MONTH
) -> DataFrame:
    """Write clean videos partitioned by month, reload one partition with newly fetched videos, and summarize each month."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _scratch_warehouse(spark)
    existing_df = snapshot["raw_videos"]
    initial_df = warehouse.build_clean_videos(existing_df)
    warehouse.reload_month(
        existing_df.unionByName(_find_new_videos(existing_df, snapshot)), month
    )

    ym = year_month(F.col("published_at")).alias("ym")
    monthly_totals = (
        warehouse.read("clean_videos")
        .groupBy(ym)
        .agg(
            F.count("*").alias("video_count"),
            F.sum("view_count").alias("total_views"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
    )
    added_count = (F.col("video_count") - F.zeroifnull("count")).alias("added_videos")
    return monthly_totals.join(initial_df.groupBy(ym).count(), "ym", "left").select(
        "ym",
        "video_count",
        added_count,
        "total_views",
        "first_published",
        "last_published",
    )


def incremental_channel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel-day mart, append newly fetched videos, and incrementally merge their totals into the mart."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "channel-days")
    video_table = snapshot.fork("raw_videos", f"{output_dir}/videos")
    mart = Table(spark, f"{output_dir}/channel_days", incremental.CHANNEL_DAYS_LAYOUT)
    incremental.update_channel_days(mart, video_table)
    video_table.append(_find_new_videos(video_table.read(), snapshot))
    incremental.update_channel_days(mart, video_table)
    return incremental.read_mart(mart)


def _scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def _load_clean_videos(snapshot: Snapshot) -> DataFrame:
    return videos.clean_videos(snapshot["raw_videos"])


def _build_category_mart(snapshot: Snapshot) -> DataFrame:
    return marts.category_daily(
        _load_clean_videos(snapshot),
        get_latest_categories(snapshot["video_categories"]),
    )


def _find_new_videos(existing_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    return find_new_rows(
        existing_df, snapshot["video_fetches"], ["video_id"], ["fetch_id"]
    ).drop("fetch_id")
