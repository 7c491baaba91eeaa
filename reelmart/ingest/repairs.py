"""Repair stored videos that were first loaded with missing fields or details. Regular loads never overwrite them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json_values import evaluate_once, only_string, parse_json_strict
from reelmart.functions.text import get_matching_labels
from reelmart.functions.times import parse_time
from reelmart.ingest.videos import COUNT_FIELDS, DEFAULT_DURATION
from reelmart.operators.merges import first_per_key

REPAIR_TYPES = ("channel_id", "published_at", "title", "details")

_DETAIL_COLUMNS = (
    *COUNT_FIELDS,
    "duration_raw",
    "has_caption",
    "topic_categories",
    "category_id",
    "load_ts",
)
_PAYLOAD_SCHEMA = (
    "struct<snippet: struct<channelId: variant, publishedAt: string, title: variant>>"
)


def is_placeholder() -> Column:
    """Check whether a row has the defaults that the load assigns to a video without details. Never null."""
    has_defaults = F.col("view_count").eqNullSafe(0) & F.col("duration_raw").eqNullSafe(
        DEFAULT_DURATION
    )
    return has_defaults & F.col("category_id").isNull()


def repaired_videos(existing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return only the repairable stored videos, with the fixes applied and listed in `repairs`.

    A null channel id, publication time or title is recovered from the raw payload. Placeholders are backfilled from the
    video's first fetch with valid details. Complete rows are filtered out before any parsing or shuffling.
    """
    snippet = F.col("payload.snippet")
    payload_values = {
        "channel_id": only_string(snippet["channelId"]),
        "published_at": parse_time(snippet["publishedAt"]),
        "title": only_string(snippet["title"]),
    }
    incomplete = existing.filter(
        F.greatest(is_placeholder(), *map(F.isnull, payload_values))
    )
    parsed = incomplete.withColumn(
        "payload",
        evaluate_once(
            parse_json_strict(F.col("raw_payload")).try_cast(_PAYLOAD_SCHEMA)
        ),
    )
    first_valid_fetches = first_per_key(
        fetches.filter((F.col("view_count") >= 0) & ~is_placeholder()),
        ["video_id"],
        ["fetch_id"],
    )
    joined = parsed.join(
        first_valid_fetches.select(
            "video_id", F.struct(*_DETAIL_COLUMNS).alias("fetched")
        ),
        "video_id",
        "left",
    )

    can_repair_details = is_placeholder() & F.col("fetched").isNotNull()
    repair_conditions = {
        name: F.col(name).isNull() & value.isNotNull()
        for name, value in payload_values.items()
    }
    repaired_columns = {
        **{name: F.coalesce(name, value) for name, value in payload_values.items()},
        **{
            name: F.when(can_repair_details, F.col("fetched")[name]).otherwise(
                F.col(name)
            )
            for name in _DETAIL_COLUMNS
        },
        "repairs": get_matching_labels(
            {**repair_conditions, "details": can_repair_details}
        ),
    }
    return (
        joined.withColumns(repaired_columns)
        .filter(F.size("repairs") > 0)
        .select(*existing.columns, "repairs")
    )
