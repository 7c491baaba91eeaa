"""Reports on the requests, responses and merge actions of the video and channel loads."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.metrics import percent
from reelmart.functions.text import split_ids
from reelmart.functions.times import to_naive_utc, day_of
from reelmart.ingest.channels import conform_channels, filter_valid_records
from reelmart.operators.merges import INSERTED, UPDATED
from reelmart.operators.sequences import Timeline
from reelmart.sources import responses

LOW_SUCCESS_PERCENT = 80
SKIPPED, REJECTED = "skipped", "rejected"
RUN_CHANNEL_KEY = ["run_id", "channel_id"]


def missing_channel_ids(channel_pages: DataFrame) -> DataFrame:
    """Find ids that a run requested but didn't receive: not_returned if a response was usable, else request_failed."""
    pages = responses.with_page(
        channel_pages, "struct<items: array<struct<id: string>>>"
    )
    requested_ids = split_ids(F.col("requested_ids"))
    returned_ids = F.coalesce("page.items.id", F.array())
    # Explode both arrays in a single pass; an id's index shows whether it was requested or returned.
    exploded_ids = pages.withColumn("asked_for", F.size(requested_ids)).select(
        "run_id",
        "batch_no",
        "usable",
        "asked_for",
        F.posexplode(F.concat(requested_ids, returned_ids)).alias("index", "id"),
    )
    is_request = F.col("index") < F.col("asked_for")
    reason = F.when(F.bool_or("usable"), "not_returned").otherwise(
        responses.REQUEST_FAILED
    )
    id_statuses = exploded_ids.groupBy("run_id", F.col("id").alias("channel_id")).agg(
        F.min("batch_no").alias("batch_no"),
        reason.alias("reason"),
        F.bool_and(is_request).alias("missing"),
    )
    return id_statuses.filter("missing").drop("missing")


def failed_channel_batches(classified_responses: DataFrame) -> DataFrame:
    """Find batches with no data in any `responses.classify_responses` attempt, and report the last outcome."""
    attempts = classified_responses.select(
        "run_id",
        "batch_no",
        "fetched_at",
        "response_id",
        "http_status",
        F.size(split_ids(F.col("requested_ids"))).alias("requested"),
        F.col("outcome").alias("reason"),
    )
    batches = (
        attempts.distinct()
        .groupBy("run_id", "batch_no")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("reason") == responses.DELIVERED).alias("succeeded"),
            F.max_by(
                F.struct("http_status", "requested", "reason"),
                F.struct("fetched_at", "response_id"),
            ).alias("last"),
        )
    )
    return batches.filter(~F.col("succeeded")).select(
        "run_id", "batch_no", "attempts", "last.*"
    )


def compute_channel_outcomes(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each run's accepted channels, flagged as `processed` if they would insert or update an `existing` row."""
    latest_fetches = (
        filter_valid_records(records)
        .groupBy(RUN_CHANNEL_KEY)
        .agg(F.max("load_ts").alias("fetched_at"))
    )
    is_processed = F.col("load_ts").isNull() | (F.col("fetched_at") > F.col("load_ts"))
    joined = latest_fetches.join(
        existing.select("channel_id", "load_ts"), "channel_id", "left"
    )
    return joined.select(*RUN_CHANNEL_KEY, is_processed.alias("processed"))


def build_outcomes_from_processed(
    records: DataFrame, processed_keys: DataFrame
) -> DataFrame:
    """Build the `compute_channel_outcomes` result from the distinct (run, channel) pairs known to be processed."""
    processed_flags = processed_keys.select(
        *RUN_CHANNEL_KEY, F.lit(True).alias("processed")
    )
    return (
        filter_valid_records(records)
        .select(RUN_CHANNEL_KEY)
        .distinct()
        .join(processed_flags, RUN_CHANNEL_KEY, "left")
        .fillna(False)
    )


def refresh_report(
    runs: DataFrame, channel_pages: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Report each run's requested, accepted and processed channel counts, success rate and two alert flags."""
    requested_ids = responses.requested_ids(channel_pages, "channel_id")
    requested_counts = requested_ids.groupBy("run_id").agg(
        F.count_distinct("channel_id").alias("requested")
    )
    outcome_counts = outcomes.groupBy("run_id").agg(
        F.count("*").alias("accepted"), F.count_if("processed").alias("processed")
    )
    counts = (
        runs.select("run_id")
        .join(requested_counts, "run_id", "left")
        .join(outcome_counts, "run_id", "left")
        .fillna(0)
    )
    report = counts.withColumn(
        "success_rate", F.zeroifnull(percent(F.col("processed"), F.col("requested")))
    )
    return report.withColumns(
        {
            "low_success": F.col("success_rate") < LOW_SUCCESS_PERCENT,
            "none_processed": F.col("processed") == 0,
        }
    )


def detail_coverage(search_results: DataFrame) -> DataFrame:
    """Count each video run's search results that have details, would default to zeros, or got no detail response."""
    has_details = F.col("has_details")
    has_response = F.col("answered")
    counts = search_results.groupBy("run_id").agg(
        F.count("*").alias("found"),
        F.count_if(has_details).alias("with_details"),
        F.count_if(~has_details & has_response).alias("defaulted"),
        F.count_if(~has_details & ~has_response).alias("unanswered"),
    )
    return counts.withColumn(
        "coverage_percent", percent(F.col("with_details"), F.col("found"))
    )


def catch_up_calendar(
    runs: DataFrame, search_pages: DataFrame, first_day: date, as_of: datetime
) -> DataFrame:
    """Return every scheduled date of the video load, from `first_day` to the last complete day before `as_of`.

    A day's `state` is the furthest that any of its runs reached: no_run, queued, no_results (started, but no usable
    search response landed) or fetched. Every state except fetched needs a backfill.
    """
    runs_with_responses = (
        search_pages.filter(responses.is_usable())
        .select("run_id", F.lit(True).alias("answered"))
        .distinct()
    )
    daily_counts = (
        runs.filter(F.col("job") == "videos")
        .join(runs_with_responses, "run_id", "left")
        .groupBy(day_of(F.col("logical_ts")).alias("logical_date"))
        .agg(
            F.count("*").alias("runs"),
            F.count("started_at").alias("started"),
            F.count("answered").alias("fetched"),
        )
    )
    day_offsets = runs.sparkSession.range(
        (to_naive_utc(as_of).date() - first_day).days, numPartitions=1
    )
    scheduled_dates = day_offsets.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("logical_date")
    )
    state = (
        F.when(F.col("fetched") > 0, "fetched")
        .when(F.col("started") > 0, "no_results")
        .when(F.col("runs") > 0, "queued")
        .otherwise("no_run")
    )
    return (
        scheduled_dates.join(daily_counts, "logical_date", "left")
        .fillna(0)
        .withColumn("state", state)
    )


def video_action_counts(fetches: DataFrame, existing: DataFrame) -> DataFrame:
    """Count the distinct fetches that the video load inserts and skips, per load date."""
    incoming = fetches.select("fetch_id", "video_id", _load_date())
    daily_counts = incoming.groupBy("load_date").agg(
        F.count_distinct("fetch_id").alias("fetches")
    )
    first_fetches = incoming.groupBy("video_id").agg(
        F.min_by("load_date", "fetch_id").alias("load_date")
    )
    insert_counts = (
        first_fetches.join(existing, "video_id", "left_anti")
        .groupBy("load_date")
        .agg(F.count("*").alias(INSERTED))
    )
    action_counts = daily_counts.join(insert_counts, "load_date", "left").withColumn(
        SKIPPED, F.col("fetches") - F.zeroifnull(INSERTED)
    )
    return action_counts.unpivot(
        "load_date", [INSERTED, SKIPPED], "action", "row_count"
    ).filter(F.col("row_count") > 0)


def channel_action_counts(fetches: DataFrame, existing: DataFrame) -> DataFrame:
    """Count distinct channel fetches by load date and upsert action, as if they were applied sequentially."""
    incoming = conform_channels(fetches).select(
        "channel_id", "load_ts", "fetch_id", "accepted"
    )
    rejected = (
        incoming.filter("NOT accepted")
        .distinct()
        .select(_load_date(), F.lit(REJECTED).alias("action"))
    )

    # The existing row has a null fetch_id, so it sorts before all of the channel's fetches.
    accepted = incoming.filter("accepted").drop("accepted").distinct()
    writes = accepted.unionByName(
        existing.select("channel_id", "load_ts"), allowMissingColumns=True
    )
    replayed = (
        Timeline.of(writes, ["channel_id"], ["fetch_id"])
        .with_max_before("current_ts", F.col("load_ts"))
        .rows
    )
    current_ts = F.col("current_ts")
    action = (
        F.when(current_ts.isNull(), INSERTED)
        .when(F.col("load_ts") > current_ts, UPDATED)
        .otherwise(SKIPPED)
    )
    merge_actions = replayed.filter(F.col("fetch_id").isNotNull()).select(
        _load_date(), action.alias("action")
    )
    return (
        merge_actions.union(rejected)
        .groupBy("load_date", "action")
        .agg(F.count("*").alias("row_count"))
    )


def _load_date() -> Column:
    return day_of(F.col("load_ts")).alias("load_date")
