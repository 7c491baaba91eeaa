"""Declared schemas of the input tables. All timestamps are in UTC, stored without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _column(name: str, data_type: DataType, description: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": description})


VIDEOS = StructType(
    [
        _column("video_id", _TEXT, "Case-sensitive id of the video."),
        _column("channel_id", _TEXT, "Id of the channel that published it."),
        _column("published_at", _TIME, "When it was published."),
        _column("title", _TEXT, "Its title."),
        _column("view_count", _LONG, "Views at load time."),
        _column("like_count", _LONG, "Likes at load time."),
        _column("comment_count", _LONG, "Comments at load time."),
        _column("dislike_count", _LONG, "Dislikes at load time."),
        _column("favorite_count", _LONG, "Favourites at load time."),
        _column("duration_raw", _TEXT, "Its length as ISO 8601 text, like PT4M13S."),
        _column("has_caption", BooleanType(), "Whether it has subtitles."),
        _column("topic_categories", _TEXT, "JSON array of its topic links."),
        _column("category_id", _TEXT, "Id of its category in the lookup."),
        _column("load_ts", _TIME, "When the row was fetched."),
        _column("raw_payload", _TEXT, "The JSON search item behind the row."),
    ]
)

CHANNELS = StructType(
    [
        _column("channel_id", _TEXT, "Case-sensitive id of the channel."),
        _column("channel_name", _TEXT, "Its display name."),
        _column("description", _TEXT, "What it says about itself."),
        _column("published_at", _TIME, "When it was opened."),
        _column("country", _TEXT, "Its two-letter country code."),
        _column("view_count", _LONG, "Views of all its videos."),
        _column("subscriber_count", _LONG, "Its subscribers."),
        _column("video_count", _LONG, "Videos it has published."),
        _column("load_ts", _TIME, "When the row was last refreshed."),
    ]
)

CATEGORY_LINES = StructType(
    [
        _column(
            "line_no",
            _LONG,
            "Place in the lookup file; a later line replaces earlier ones of its id.",
        ),
        _column("category_id", _TEXT, "Id of the category, compared as text."),
        _column(
            "category_name", _TEXT, "Name of the category; several ids may share one."
        ),
        _column(
            "category_group", _TEXT, "The wider group that the category belongs to."
        ),
        _column("is_active", _TEXT, "TRUE while the category is in use."),
        _column("priority", _INT, "Place of the category in displays."),
    ]
)

LOAD_RUNS = StructType(
    [
        _column("run_id", _LONG, "Id of the run."),
        _column("job", _TEXT, "Which load ran: videos or channels."),
        _column("logical_ts", _TIME, "The time that the run stands for."),
        _column("started_at", _TIME, "When it started; null while it is queued."),
    ]
)

FETCH_ID = _column(
    "fetch_id", _LONG, "Order of arrival; rows that share it are copies."
)
VIDEO_FETCHES = StructType([FETCH_ID, *VIDEOS])
CHANNEL_FETCHES = StructType([FETCH_ID, *CHANNELS])

RESPONSES = StructType(
    [
        _column(
            "response_id", _LONG, "Id of the response; rows that share it are copies."
        ),
        _column("run_id", _LONG, "The run that sent the request."),
        _column("fetched_at", _TIME, "When the response came."),
        _column("http_status", _INT, "Its status; null if no answer came."),
        _column("body", _TEXT, "Its JSON text."),
    ]
)
_REQUESTED_IDS = _column("requested_ids", _TEXT, "The ids asked for, joined by commas.")
SEARCH_PAGES = StructType(
    [
        *RESPONSES,
        _column("page_token", _TEXT, "The token sent; null for a run's first page."),
    ]
)
DETAIL_PAGES = StructType([*RESPONSES, _REQUESTED_IDS])
CHANNEL_PAGES = StructType(
    [
        *RESPONSES,
        _REQUESTED_IDS,
        _column(
            "batch_no", _INT, "Number of the request in its run, shared by retries."
        ),
    ]
)
