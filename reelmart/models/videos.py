"""The staging model and the clean video model."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions.durations import duration_seconds
from reelmart.functions.metrics import ratio_or_zero
from reelmart.functions.text import (
    first_foreign_code_point,
    has_disallowed_character,
    is_blank,
    get_matching_labels,
)
from reelmart.functions.topics import extract_hosts, topic_links
from reelmart.sources.readers import require_columns


def stage_videos(source_df: DataFrame) -> DataFrame:
    """Select and cast columns to match the video schema, without filtering, trimming or filling nulls."""
    require_columns(source_df, schemas.VIDEOS, "The video source")
    return source_df.select(
        *(
            F.col(c.name).cast(c.dataType).alias(c.name, metadata=c.metadata)
            for c in schemas.VIDEOS
        )
    )


def is_clean() -> Column:
    """Return whether a staged video passes all validation rules. Never null."""
    return ~reduce(or_, _rejection_conditions().values())


def clean_videos(staged_df: DataFrame, payload_topics: str | None = None) -> DataFrame:
    """Return valid videos with trimmed titles, durations in seconds, ratios, a subtitle flag and topic hosts.

    Topics are read from topic_categories. If a source stores them in raw_payload instead, pass their JSON path as
    `payload_topics`.
    """
    views = F.col("view_count")
    likes = F.col("like_count")
    links = topic_links(
        F.col("raw_payload" if payload_topics else "topic_categories"), payload_topics
    )
    valid_df = staged_df.filter(is_clean()).withColumn("topic_categories_raw", links)
    return valid_df.select(
        "video_id",
        "channel_id",
        "published_at",
        F.trim("title").alias("title"),
        "view_count",
        "like_count",
        "comment_count",
        "dislike_count",
        "favorite_count",
        duration_seconds(F.col("duration_raw")).alias("duration_seconds"),
        F.col("duration_raw").alias("duration_original"),
        F.col("has_caption").eqNullSafe(True).cast("int").alias("has_subtitles"),
        ratio_or_zero(likes, views).alias("like_ratio"),
        ratio_or_zero(F.col("dislike_count"), likes).alias("dislike_ratio"),
        extract_hosts(F.col("topic_categories_raw")).alias("topic_domains"),
        "category_id",
        "topic_categories_raw",
        "load_ts",
    )


def rejected_videos(staged_df: DataFrame) -> DataFrame:
    """Return videos that fail validation, with all rejection reasons and the title's first disallowed code point."""
    return staged_df.filter(~is_clean()).select(
        "video_id",
        get_matching_labels(_rejection_conditions()).alias("reasons"),
        first_foreign_code_point(F.col("title")).alias("first_bad_code_point"),
    )


def _rejection_conditions() -> dict[str, Column]:
    views, title = F.col("view_count"), F.col("title")
    return {
        "no_video_id": F.col("video_id").isNull(),
        "no_channel": F.col("channel_id").isNull(),
        "no_published_at": F.col("published_at").isNull(),
        "bad_views": views.isNull() | (views < 0),
        "no_title": is_blank(title),
        "title_characters": has_disallowed_character(title),
    }
