"""Streaming jobs over raw API responses: search result enrichment and feed health monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart import schemas
from reelmart.functions.times import hour_start
from reelmart.ingest.videos import (
    RUN_VIDEO_KEY,
    extract_detail_items,
    extract_search_items,
)
from reelmart.operators.asof import as_of_join
from reelmart.operators.merges import first_per_key
from reelmart.scratch import materialize
from reelmart.sources import responses
from reelmart.sources.layout import TableLayout, by_day, by_month
from reelmart.sources.sinks import IncrementalAggregate, upsert
from reelmart.sources.tables import Table
from reelmart.streaming.runner import StreamConfig

MAX_DETAIL_DELAY = timedelta(hours=1)

ENRICHED_LAYOUT = TableLayout(
    "Search items with the details that followed in time.",
    partitioning=by_day("fetched_at"),
)
DETAILS_LAYOUT = TableLayout(
    "Detail items, kept for search items that land late.",
    partitioning=by_day("fetched_at"),
)
OUTCOMES_LAYOUT = TableLayout(
    "What became of each response.", partitioning=by_day("fetched_at")
)
HEALTH_LAYOUT = TableLayout(
    "Responses, failures and items per feed and hour.",
    partitioning=by_month("hour_start"),
)

_HIT_KEY = ["response_id", "item_no"]
_HIT_COLUMNS = [*_HIT_KEY, *RUN_VIDEO_KEY, "fetched_at"]
_DETAIL_VALUE_COLUMNS = ["view_count", "like_count", "category_id"]


def enrich_search_results(
    spark: SparkSession,
    search_pages: str,
    detail_pages: str,
    enriched_table: str,
    details_table: str,
    feed: StreamConfig,
) -> StreamingQuery:
    """Enrich each search item with the latest details for its run and video fetched within the following hour.

    Items are written immediately, with defaults if needed, and updated when their details arrive, rewriting only that
    day's partition. A stream-stream outer join would delay them until the watermark passed and drop any later data.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        enriched = Table(batch_df.sparkSession, enriched_table, ENRICHED_LAYOUT)
        details = Table(batch_df.sparkSession, details_table, DETAILS_LAYOUT)
        new_details_df = materialize(
            extract_detail_items(_filter_by_source(batch_df, "detail")).select(
                *_HIT_COLUMNS, *_DETAIL_VALUE_COLUMNS
            )
        )
        details.append(_deduplicate_against_table(new_details_df, details, _HIT_KEY))

        hits_df = extract_search_items(_filter_by_source(batch_df, "search")).select(
            _HIT_COLUMNS
        )
        if enriched.exists:
            affected_df = _read_nearby_partitions(enriched, new_details_df).join(
                new_details_df.select(RUN_VIDEO_KEY).distinct(),
                RUN_VIDEO_KEY,
                "left_semi",
            )
            hits_df = hits_df.unionByName(affected_df.select(_HIT_COLUMNS))
        hits_df = materialize(hits_df.distinct())
        upsert(
            enriched,
            _join_details(hits_df, _read_nearby_partitions(details, hits_df)),
            _HIT_KEY,
        )

    source_dirs = {"search": search_pages, "detail": detail_pages}
    return feed.start(
        spark, source_dirs, schemas.RESPONSES, merge_batch, prepare=lambda df: df
    )


def watch_response_health(
    spark: SparkSession,
    search_pages: str,
    detail_pages: str,
    channel_pages: str,
    health_table: str,
    outcomes_table: str,
    feed: StreamConfig,
) -> StreamingQuery:
    """Maintain hourly counts of responses, failures, unparseable and empty bodies, and items for each feed.

    `outcomes_table` stores one narrow row per response and is used for deduplication.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        outcomes = Table(batch_df.sparkSession, outcomes_table, OUTCOMES_LAYOUT)
        incoming_df = materialize(batch_df) if outcomes.exists else batch_df
        outcomes.append(
            _deduplicate_against_table(incoming_df, outcomes, ["source", "response_id"])
        )
        hourly_aggregate = IncrementalAggregate(
            ["source", "hour_start"], _hourly_counts, row_count="responses"
        )
        hourly_aggregate.catch_up(
            Table(batch_df.sparkSession, health_table, HEALTH_LAYOUT), outcomes
        )

    def extract_outcomes(df: DataFrame) -> DataFrame:
        return responses.with_outcome(df).select(
            "source", "response_id", "fetched_at", "outcome", "item_count"
        )

    source_dirs = {
        "search": search_pages,
        "detail": detail_pages,
        "channel": channel_pages,
    }
    return feed.start(
        spark, source_dirs, schemas.RESPONSES, merge_batch, extract_outcomes
    )


def _filter_by_source(batch_df: DataFrame, source: str) -> DataFrame:
    return batch_df.filter(F.col("source") == source)


def _read_nearby_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Read the daily partitions within `MAX_DETAIL_DELAY` before or after any fetched_at in `df`."""
    fetched_at = F.col("fetched_at")
    bounds_df = df.select(
        F.explode(
            F.array(fetched_at - MAX_DETAIL_DELAY, fetched_at + MAX_DETAIL_DELAY)
        ).alias("fetched_at")
    )
    return table.read(table.partitions_of(bounds_df))


def _deduplicate_against_table(
    df: DataFrame, table: Table, keys: list[str]
) -> DataFrame:
    """Return distinct rows not yet in the table. Duplicates share a fetched_at, so only nearby partitions are read."""
    return (
        df.distinct().join(_read_nearby_partitions(table, df), keys, "left_anti")
        if table.exists
        else df.distinct()
    )


def _join_details(hits_df: DataFrame, details_df: DataFrame) -> DataFrame:
    deduplicated_df = first_per_key(
        details_df, [*RUN_VIDEO_KEY, "fetched_at"], [F.desc(name) for name in _HIT_KEY]
    )
    detail_values_df = deduplicated_df.select(
        *RUN_VIDEO_KEY, F.col("fetched_at").alias("answered_at"), *_DETAIL_VALUE_COLUMNS
    )
    joined_df = as_of_join(
        hits_df,
        detail_values_df,
        RUN_VIDEO_KEY,
        F.col("fetched_at") + MAX_DETAIL_DELAY,
        "answered_at",
    )
    is_matched = (F.col("answered_at") >= F.col("fetched_at")).eqNullSafe(True)
    return joined_df.select(
        *_HIT_COLUMNS,
        is_matched.alias("matched"),
        F.when(is_matched, F.col("view_count")).otherwise(0).alias("view_count"),
        F.when(is_matched, F.col("like_count")).otherwise(0).alias("like_count"),
        F.when(is_matched, F.col("category_id")).alias("category_id"),
    )


def _hourly_counts(outcomes: DataFrame) -> DataFrame:
    def count_outcome(outcome: str) -> Column:
        return F.count_if(F.col("outcome") == outcome)

    return outcomes.groupBy(
        "source", hour_start(F.col("fetched_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("responses"),
        count_outcome(responses.REQUEST_FAILED).alias("failed"),
        count_outcome(responses.BAD_BODY).alias("unreadable"),
        count_outcome(responses.EMPTY).alias("empty"),
        F.sum("item_count").alias("item_count"),
    )
