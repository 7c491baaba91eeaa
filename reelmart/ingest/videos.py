"""Transform search and detail responses into enriched video rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json_values import (
    only_string,
    parse_count,
    parse_json_strict,
    extract_string_array,
)
from reelmart.functions.text import get_matching_labels
from reelmart.functions.times import parse_time
from reelmart.operators.constraints import conform
from reelmart.operators.lookups import join_salted_lookup
from reelmart.operators.merges import first_per_key, replacing_merge, find_new_rows
from reelmart.sources import responses
from reelmart.sources.responses import ITEM_ORDER
from reelmart.sources.tables import Table

RUN_VIDEO_KEY = ["run_id", "video_id"]
DEFAULT_DURATION = "PT0S"

# Maps each count column to its source field in `statistics`.
COUNT_FIELDS = {
    "view_count": "viewCount",
    "like_count": "likeCount",
    "comment_count": "commentCount",
    "dislike_count": "dislikeCount",
    "favorite_count": "favoriteCount",
}


def extract_search_items(
    search_pages: DataFrame, with_payload: bool = False
) -> DataFrame:
    """Return one row per search item with a video ID. Duplicate responses produce duplicate rows."""
    return _filter_items_with_id(
        _with_search_fields(
            responses.items(search_pages, responses.SEARCH_ITEM_SCHEMA, with_payload)
        )
    )


def parse_search_responses(
    search_pages: DataFrame, with_payload: bool = True
) -> DataFrame:
    """Parse search responses with `responses.parse_responses` and add typed item columns."""
    return _with_search_fields(
        responses.parse_responses(
            search_pages, responses.SEARCH_ITEM_SCHEMA, with_payload
        )
    )


def search_hits(search_pages: DataFrame) -> DataFrame:
    """Deduplicate responses and return one row per video hit, with the full item as the payload."""
    return extract_search_items(
        responses.deduplicate_responses(search_pages), with_payload=True
    ).select(
        "response_id",
        "item_no",
        "run_id",
        "video_id",
        "channel_id",
        "published_at",
        "title",
        F.col("fetched_at").alias("load_ts"),
        "raw_payload",
    )


def extract_detail_items(detail_pages: DataFrame) -> DataFrame:
    """Return one typed row per detail item with an ID. Missing values get defaults; malformed counts become null."""
    return _filter_items_with_id(
        _with_detail_fields(responses.items(detail_pages, responses.DETAIL_ITEM_SCHEMA))
    )


def parse_detail_responses(detail_pages: DataFrame) -> DataFrame:
    """Parse detail responses with `responses.parse_responses` and add typed item columns."""
    return _with_detail_fields(
        responses.parse_responses(detail_pages, responses.DETAIL_ITEM_SCHEMA)
    ).drop("topics")


def get_latest_video_details(detail_pages: DataFrame) -> DataFrame:
    """Return the latest details per run and video, flagging rows with an invalid count as `malformed`."""
    return _deduplicate_details(extract_detail_items(detail_pages)).drop("topics_json")


def enrich_search_results(searches: DataFrame, details: DataFrame) -> DataFrame:
    """Return the first search item per run and video, enriched with that run's latest details.

    `answered` means a detail request for the video got a usable response; `has_details` means a response included the
    video. Answered videos without details get defaults. Stored rows are never corrected, so `held_reason` (no_answer
    or bad_count) marks videos to quarantine instead of storing.

    Inputs come from `parse_search_responses` and `parse_detail_responses`. Hits, requests and details are each
    deduplicated by run and video, then joined on the same partitioning.
    """
    hits = first_per_key(_filter_items_with_id(searches), RUN_VIDEO_KEY, ITEM_ORDER)
    requested_ids = responses.requested_ids(
        responses.extract_attempts(details).filter("usable"), "video_id"
    )
    answered_keys = (
        requested_ids.select(RUN_VIDEO_KEY)
        .distinct()
        .withColumn("answered", F.lit(True))
    )
    details = _deduplicate_details(_filter_items_with_id(details)).withColumn(
        "has_details", F.lit(True)
    )
    defaults = {
        **dict.fromkeys(COUNT_FIELDS, 0),
        **dict.fromkeys(["answered", "has_details", "has_caption", "malformed"], False),
        "duration_raw": DEFAULT_DURATION,
    }
    enriched = (
        hits.join(answered_keys, RUN_VIDEO_KEY, "left")
        .join(details, RUN_VIDEO_KEY, "left")
        .fillna(defaults)
    )
    derived_columns = {
        "topic_categories": F.when(
            F.col("topics_json") != "null", F.col("topics_json")
        ).otherwise("[]"),
        "load_ts": F.col("fetched_at"),
        "held_reason": F.when(~F.col("answered"), "no_answer").when(
            F.col("malformed"), "bad_count"
        ),
    }
    return enriched.withColumns(derived_columns).drop("topics_json", "malformed")


def select_new_videos(
    enriched: DataFrame, existing: DataFrame, order_by: Sequence[str] = ITEM_ORDER
) -> DataFrame:
    """Return each new video's first non-quarantined row from `enrich_search_results`, ranked by `order_by`."""
    return find_new_rows(
        existing, enriched.filter(F.col("held_reason").isNull()), ["video_id"], order_by
    )


def held_videos(enriched: DataFrame) -> DataFrame:
    """Return quarantined rows from `enrich_search_results`, with the reason and a reference to the search item."""
    quarantined = enriched.filter(F.col("held_reason").isNotNull())
    return quarantined.select(
        *RUN_VIDEO_KEY, F.col("held_reason").alias("reason"), *ITEM_ORDER
    )


def conform_videos(videos: DataFrame, check_json: bool = False) -> DataFrame:
    """Validate required columns, and optionally JSON columns, adding `violations` and `accepted`."""
    violation_conditions = {
        "id_missing": F.isnull("video_id"),
        "load_ts_missing": F.isnull("load_ts"),
    }
    if check_json:
        for rule, name in (
            ("topics_not_json", "topic_categories"),
            ("payload_not_json", "raw_payload"),
        ):
            violation_conditions[rule] = (
                F.isnotnull(name) & parse_json_strict(F.col(name)).isNull()
            )
    return conform(videos, {}, violation_conditions)


def with_key_violations(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Append key_stored, or key_repeated after an accepted fetch, to `violations`. Fetches must be distinct."""
    is_valid = F.size("violations") == 0
    valid_keys = validated.filter(is_valid).select("video_id", "fetch_id")
    grouped_keys = valid_keys.unionByName(
        existing.select("video_id"), allowMissingColumns=True
    ).groupBy("video_id")
    key_lookup = grouped_keys.agg(
        F.bool_or(F.isnull("fetch_id")).alias("is_stored"),
        F.min("fetch_id").alias("first_sound"),
    )
    is_duplicate = ~F.col("is_stored") & (F.col("first_sound") < F.col("fetch_id"))
    key_violations = get_matching_labels(
        {"key_stored": F.col("is_stored"), "key_repeated": is_duplicate}
    )
    joined = join_salted_lookup(validated, key_lookup, "video_id", row_id="fetch_id")
    return joined.withColumn(
        "violations", F.concat("violations", key_violations)
    ).select(validated.columns)


def get_latest_versions(existing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest version of each video across existing rows and fetches, with current counts.

    Ties on `load_ts` are last-write-wins: the highest `fetch_id` wins, and any fetch overrides the existing row.
    """
    columns = [
        "video_id",
        "channel_id",
        "title",
        "view_count",
        "like_count",
        "comment_count",
        "load_ts",
    ]
    unique_fetches = first_per_key(
        fetches.select(*columns, "fetch_id"), ["fetch_id"], ["load_ts"]
    )
    versions = unique_fetches.unionByName(
        existing.select(columns), allowMissingColumns=True
    )
    return replacing_merge(versions, ["video_id"], ["load_ts", "fetch_id"])


def align_to_table_schema(videos: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, filling missing ones such as `fetch_id` with null."""
    empty = table.read(partitions=[])
    return empty.unionByName(videos, allowMissingColumns=True).select(empty.columns)


def _with_search_fields(items: DataFrame) -> DataFrame:
    snippet = F.col("item.snippet")
    fields = {
        "video_id": only_string(F.col("item.id.videoId")),
        "channel_id": snippet["channelId"],
        "published_at": parse_time(snippet["publishedAt"]),
        "title": snippet["title"],
    }
    return items.withColumns(fields).drop("item")


def _with_detail_fields(items: DataFrame) -> DataFrame:
    item = F.col("item")
    topics = item["topicDetails"]["topicCategories"]
    fields = {
        "video_id": item["id"],
        **{
            name: parse_count(item["statistics"][field])
            for name, field in COUNT_FIELDS.items()
        },
        "duration_raw": F.coalesce(
            item["contentDetails"]["duration"], F.lit(DEFAULT_DURATION)
        ),
        "has_caption": F.lower(item["contentDetails"]["caption"]).eqNullSafe("true"),
        "category_id": item["snippet"]["categoryId"],
        "topics": extract_string_array(topics),
        "topics_json": F.to_json(topics),
    }
    return items.withColumns(fields).drop("item")


def _filter_items_with_id(items: DataFrame) -> DataFrame:
    return items.filter(F.col("video_id") != "").drop("attempt")


def _deduplicate_details(items: DataFrame) -> DataFrame:
    latest = first_per_key(items, RUN_VIDEO_KEY, [F.desc(name) for name in ITEM_ORDER])
    return latest.drop(*ITEM_ORDER).withColumn(
        "malformed", F.greatest(*map(F.isnull, COUNT_FIELDS))
    )
