"""Partitioning, sort order, and table and column comments for each model."""

from __future__ import annotations

from reelmart import schemas
from reelmart.sources.layout import TableLayout, by_month

_VIDEO_COLUMNS = {
    **{field.name: field.metadata["comment"] for field in schemas.VIDEOS},
    "title": "The title without outer spaces.",
    "published_date": "The day of publication.",
    "duration_seconds": "Length in seconds; 0 if it is unknown.",
    "duration_original": "Length as it was delivered.",
    "has_subtitles": "1 if the video has subtitles, else 0.",
    "like_ratio": "Likes per view; 0 without views.",
    "dislike_ratio": "Dislikes per like; 0 without likes.",
    "topic_domains": "The distinct hosts of the topic links.",
    "topic_categories_raw": "The topic links as they were delivered.",
}

_CATEGORY_COLUMNS = {
    **{field.name: field.metadata["comment"] for field in schemas.CATEGORY_LINES},
    "is_active_flag": "1 while the category is in use, else 0.",
    "display_priority": "Place of the category in displays.",
    "group_priority": "Rank of the group from 1 to 5; 6 for any other.",
    "is_mainstream_flag": "1 for the two highest groups, else 0.",
    "is_top_category_flag": "1 for the five top categories, else 0.",
    "short_name": "The fixed name of a top category, else the category's name.",
    "primary_topic": "The name up to its first slash.",
    "is_short_name": "Whether the name has fewer than 20 bytes.",
    "updated_at": "The as-of time of the build.",
}

_FIRST_LOAD_COLUMNS = {
    "views_day_1": "Views when the video was first loaded.",
    "likes_day_1": "Likes when the video was first loaded.",
    "comments_day_1": "Comments when the video was first loaded.",
    "dislikes_day_1": "Dislikes when the video was first loaded.",
    "like_ratio_day_1": "Likes per view at the first load; 0 without views.",
    "dislike_ratio_day_1": "Dislikes per like at the first load.",
    "popularity_tier_day_1": "The tier that the likes reached at the first load.",
}

_DAILY_COLUMNS = {
    "videos_count": "Number of videos.",
    "video_count": "Number of videos.",
    "total_views": "Their views.",
    "total_likes": "Their likes; null if none are known.",
    "total_comments": "Their comments; null if none are known.",
    "avg_duration_seconds": "Their mean length in seconds.",
    "videos_with_subtitles": "How many of them have subtitles.",
    "engagement_rate_percentage": "Likes per hundred views; null without views.",
    "engagement_rate_percent": "Likes per hundred views; null without views.",
}

MODEL_LAYOUTS = {
    "staging_videos": TableLayout(
        "The stored videos with their declared types, unfiltered."
    ),
    "dim_categories": TableLayout(
        "One row per category id, with priorities, flags and short names.",
        _CATEGORY_COLUMNS,
        sort_by=("category_id",),
    ),
    "clean_videos": TableLayout(
        "The usable videos, with durations, ratios and topic hosts.",
        _VIDEO_COLUMNS,
        partitioning=by_month("published_at"),
        sort_by=("published_at", "channel_id", "video_id"),
    ),
    "rising_videos": TableLayout(
        "Videos of the last two days that already have 1000 likes.",
        _VIDEO_COLUMNS | _CATEGORY_COLUMNS | _FIRST_LOAD_COLUMNS,
        sort_by=("published_date", "video_id"),
    ),
    "channel_daily": TableLayout(
        "Clean videos summed by channel, title and day of publication.",
        _VIDEO_COLUMNS | _DAILY_COLUMNS,
        sort_by=("channel_id", "published_date", "title"),
    ),
    "category_daily": TableLayout(
        "Clean videos summed by category and day of publication.",
        _VIDEO_COLUMNS | _CATEGORY_COLUMNS | _DAILY_COLUMNS,
        sort_by=("category_name", "published_date", "category_group"),
    ),
}
