"""Monitoring metrics for channel table health, data freshness and response schema drift."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions.text import is_empty
from reelmart.functions.times import day_of, micros_between, timestamp_literal
from reelmart.models.marts import RISING_WINDOW
from reelmart.operators.medians import aggregate_with_median
from reelmart.operators.merges import union_with_source
from reelmart.scratch import materialize
from reelmart.sources import responses

# The schedule interval of each job, and the job that populates each table.
JOB_PERIODS = {"videos": timedelta(days=1), "channels": timedelta(weeks=1)}
SOURCE_JOBS = {
    **dict.fromkeys(
        ["raw_videos", "video_fetches", "search_pages", "detail_pages"], "videos"
    ),
    **dict.fromkeys(["raw_channels", "channel_fetches", "channel_pages"], "channels"),
}


def channel_monitor(channels: DataFrame) -> DataFrame:
    """Return one row with channel, country and unnamed channel counts, the latest refresh and mean subscribers."""
    return channels.agg(
        F.count("*").alias("total_channels"),
        F.count_distinct("country").alias("unique_countries"),
        F.count_if(is_empty(F.col("channel_name"))).alias("channels_without_name"),
        F.max("load_ts").alias("last_updated"),
        F.zeroifnull(F.avg("subscriber_count")).alias("avg_subscribers"),
    )


def source_freshness(sources: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return each `SOURCE_JOBS` table's latest load or fetch time, flagged stale if older than its job's interval."""

    def get_latest_timestamp(name: str, df: DataFrame) -> DataFrame:
        job = SOURCE_JOBS[name]
        ts_column = "fetched_at" if "fetched_at" in df.columns else "load_ts"
        max_age = (
            F.lit(JOB_PERIODS[job].total_seconds())
            .cast("long")
            .alias("max_age_seconds")
        )
        return df.agg(
            F.lit(job).alias("job"), F.max(ts_column).alias("latest_ts"), max_age
        )

    age = (micros_between(F.col("latest_ts"), timestamp_literal(as_of)) / 1e6).alias(
        "age_seconds"
    )
    is_stale = F.coalesce(age > F.col("max_age_seconds"), F.lit(True)).alias("stale")
    latest_timestamps = union_with_source(
        {name: get_latest_timestamp(name, df) for name, df in sources.items()}
    )
    return latest_timestamps.select(
        "source", "job", "latest_ts", age, "max_age_seconds", is_stale
    )


def load_lag_daily(videos: DataFrame) -> DataFrame:
    """Summarize publish-to-load lag per load date. `late` counts videos that miss the rising mart's window."""
    lag = F.col("lag")
    lags = videos.select(
        day_of(F.col("load_ts")).alias("load_date"),
        (micros_between(F.col("published_at"), F.col("load_ts")) / 1e6).alias("lag"),
    )
    metrics = aggregate_with_median(
        lags,
        ["load_date"],
        "lag",
        "median_lag_seconds",
        videos=(F.count("*"), F.sum),
        unknown_lag=(F.count_if(lag.isNull()), F.sum),
        early=(F.count_if(lag < 0), F.sum),
        late=(F.count_if(lag > RISING_WINDOW.total_seconds()), F.sum),
        max_lag_seconds=(F.max(lag), F.max),
    )
    return metrics.select(*metrics.drop("max_lag_seconds").columns, "max_lag_seconds")


def field_inventory(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the JSON field paths in each source's items, two levels deep: frequency, first seen and last seen.

    A path that appears or disappears indicates that the API has drifted from the declared schemas.
    """
    per_source = {
        name: _item_paths(pages.select(schemas.RESPONSES.names))
        for name, pages in sources.items()
    }
    items = union_with_source(per_source).withColumns(
        {
            "item_count": F.lit(1),
            "first_seen": F.col("fetched_at"),
            "last_seen": F.col("fetched_at"),
        }
    )
    agg_exprs = [
        F.sum("item_count").alias("item_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # Items have few distinct schemas, so pre-aggregate by the full array of paths before exploding it.
    schema_stats = materialize(items.groupBy("source", "paths").agg(*agg_exprs))
    path_stats = (
        schema_stats.withColumn("path", F.explode("paths"))
        .groupBy("source", "path")
        .agg(*agg_exprs)
    )
    totals = schema_stats.groupBy("source").agg(F.sum("item_count").alias("all_items"))
    share = (F.col("item_count") / F.col("all_items")).alias("share")
    # Broadcast the totals, which have only one row per source.
    with_totals = path_stats.join(F.broadcast(totals), "source")
    return with_totals.select(
        "source", "path", "item_count", share, "first_seen", "last_seen"
    )


def _item_paths(pages: DataFrame) -> DataFrame:
    def extract_paths(entry: Column) -> Column:
        nested_paths = F.transform(
            F.map_keys(entry["value"]),
            lambda key: F.concat(entry["key"], F.lit("."), key),
        )
        return F.coalesce(nested_paths, F.array(entry["key"]))

    items = responses.items(
        responses.deduplicate_responses(pages), "map<string, map<string, variant>>"
    )
    paths = F.array_distinct(
        F.flatten(F.transform(F.map_entries("item"), extract_paths))
    )
    return items.select("fetched_at", paths.alias("paths"))
