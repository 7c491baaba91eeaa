"""Build the channel table from channel responses and staged rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions.json_values import parse_count
from reelmart.functions.text import is_channel_id, is_empty, strip_white_space
from reelmart.functions.times import parse_time, timestamp_literal
from reelmart.operators.constraints import conform
from reelmart.operators.merges import first_per_key, upsert_if_newer
from reelmart.operators.sequences import Timeline
from reelmart.sources import responses

MAX_DESCRIPTION_LENGTH = 1000
RETENTION_DAYS = 90
VERDICT_OK = "ok"
# The order in which a run's records are applied.
RECORD_ORDER = ("load_ts", "response_id", "item_no")

# Maps each count column to its source field in `statistics`.
COUNT_FIELDS = {
    "view_count": "viewCount",
    "subscriber_count": "subscriberCount",
    "video_count": "videoCount",
}
DEFAULTS = {"description": "", **dict.fromkeys(COUNT_FIELDS, 0)}


def channel_records(channel_pages: DataFrame) -> DataFrame:
    """Return one typed row per channel item, with a `verdict` of ok or the first validation failure.

    Duplicate responses produce duplicate rows.
    """
    return items_to_channel_records(
        responses.items(channel_pages, responses.CHANNEL_ITEM_SCHEMA)
    )


def items_to_channel_records(items: DataFrame) -> DataFrame:
    """Convert already parsed response items to channel records. See `channel_records`."""
    snippet = F.col("item.snippet")
    statistics = F.col("item.statistics")
    records = items.dropna(subset="item_no").select(
        "run_id",
        "response_id",
        "item_no",
        F.col("item.id").alias("channel_id"),
        F.coalesce(strip_white_space(snippet["title"]), F.lit("")).alias(
            "channel_name"
        ),
        F.coalesce(
            F.substring(snippet["description"], 1, MAX_DESCRIPTION_LENGTH), F.lit("")
        ).alias("description"),
        parse_time(snippet["publishedAt"]).alias("published_at"),
        snippet["country"].alias("country"),
        *(
            parse_count(statistics[field]).alias(name)
            for name, field in COUNT_FIELDS.items()
        ),
        F.col("fetched_at").alias("load_ts"),
    )
    verdict = (
        F.when(is_empty(F.col("channel_id")), "no_id")
        .when(F.greatest(*map(F.isnull, COUNT_FIELDS)), "bad_count")
        .when(F.col("channel_name") == "", "no_name")
        .when(~is_channel_id(F.col("channel_id")), "bad_id")
        .otherwise(VERDICT_OK)
    )
    return records.withColumn("verdict", verdict)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep the rows from `channel_records` that passed validation."""
    return records.filter(F.col("verdict") == VERDICT_OK)


def conform_channels(df: DataFrame) -> DataFrame:
    """Apply the channel table's constraints: fill defaults, and add `violations` and `accepted`."""
    channel_id = F.col("channel_id")
    violation_conditions = {
        "id_missing": is_empty(channel_id),
        "id_format": (channel_id != "") & ~is_channel_id(channel_id),
        "name_missing": is_empty(F.col("channel_name")),
    }
    return conform(df, DEFAULTS, violation_conditions)


def get_accepted_channels(df: DataFrame) -> DataFrame:
    """Return the channel rows that satisfy the table's constraints, with defaults filled."""
    return conform_channels(df).filter("accepted").select(df.columns)


def get_rejected_channels(df: DataFrame) -> DataFrame:
    """Return the channel rows that fail the table's constraints, with their `violations`."""
    return conform_channels(df).filter("NOT accepted").drop("accepted")


def merge_channels(
    existing: DataFrame, updates: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Upsert channels, replacing a row only if the update is newer. `published_at` is never overwritten."""
    return upsert_if_newer(
        existing,
        updates,
        ["channel_id"],
        "load_ts",
        arrival_order,
        write_once=["published_at"],
    )


def find_expired_channels(
    channels: DataFrame, videos: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the channels with neither a refresh nor a new video in the `days` before `as_of`."""
    cutoff = timestamp_literal(as_of - timedelta(days=days))
    active_channel_ids = (
        videos.filter(F.col("published_at") > cutoff).select("channel_id").distinct()
    )
    return channels.filter(F.col("load_ts") < cutoff).join(
        active_channel_ids, "channel_id", "left_anti"
    )


def channel_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each channel's name and country, which the upsert overwrites."""
    observations = first_per_key(
        get_accepted_channels(fetches), ["channel_id", "load_ts"], ["fetch_id"]
    )
    tracked_attributes = F.struct("channel_name", "country")

    def detect_changes(window: WindowSpec) -> dict[str, Column]:
        is_change = ~tracked_attributes.eqNullSafe(
            F.lag(tracked_attributes).over(window)
        )
        return {
            "starts": is_change.cast("int"),
            "next_seen": F.lead("load_ts").over(window),
        }

    timeline = (
        Timeline.of(
            observations.select("channel_id", "load_ts", "channel_name", "country"),
            ["channel_id"],
            ["load_ts"],
        )
        .with_neighbours(detect_changes, before=1, after=1)
        .with_sum_before("earlier_periods", F.col("starts"))
    )
    version = (F.col("earlier_periods") + F.col("starts")).cast("int").alias("version")
    is_current = F.bool_or(F.col("next_seen").isNull())
    return timeline.rows.groupBy("channel_id", version, "channel_name", "country").agg(
        F.min("load_ts").alias("valid_from"),
        F.when(~is_current, F.max("next_seen")).alias("valid_to"),
        is_current.alias("is_current"),
        F.count("*").alias("observations"),
    )
