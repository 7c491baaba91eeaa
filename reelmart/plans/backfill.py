"""Resumable backfill of daily video runs in logical order.

Runs are not replayed individually. Run order alone determines which run inserts a video, so any number of runs can be
processed in a single set of joins, called a step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions.times import day_of
from reelmart.ingest import videos
from reelmart.ingest.quarantine import Quarantine
from reelmart.operators.merges import union_with_source
from reelmart.operators.sequences import Timeline
from reelmart.plans.runs import RUN_ORDER, VIDEO_JOB, RunSelection, join_runs
from reelmart.plans.video_load import open_video_table, process_video_responses
from reelmart.scratch import materialize, scratch_scope
from reelmart.sources.commits import new_folder_name
from reelmart.sources.readers import read_rows
from reelmart.sources.responses import ITEM_ORDER
from reelmart.sources.tables import Table

_RUN_RECORD_SCHEMA = """run_id bigint, logical_ts timestamp_ntz, videos_found bigint, videos_held bigint, videos_inserted bigint,
    videos_skipped bigint, table_rows bigint, responses_checksum bigint"""
# Table metadata key that lists each completed step's run record folder, last day and committed version.
_STEPS_KEY = "backfill_steps"


def backfill_videos(
    spark: SparkSession,
    load_runs: str,
    search_pages: str,
    detail_pages: str,
    video_table: str,
    first_day: date = date.min,
    last_day: date = date.max,
    days_per_step: int | None = None,
    file_format: str = "parquet",
    quarantine: str | None = None,
) -> DataFrame:
    """Process the pending video runs in a logical date range and return the records of all completed runs.

    A run is pending if it is new or has late-arriving responses. All steps from its day onward are then rolled back
    and reprocessed in one commit, so the table ends up as if all the data had arrived on time. After an interruption,
    the same call resumes from the first incomplete step. `days_per_step` limits the reprocessing caused by an
    interruption or late response. Videos rewritten by a compaction or repair can't be rolled back and count as existing.

    Held videos and invalid responses are written to the quarantine, located next to the table by default.
    """
    searches = read_rows(spark, search_pages, schemas.SEARCH_PAGES, file_format)
    details = read_rows(spark, detail_pages, schemas.DETAIL_PAGES, file_format)
    table, quarantine_sink = open_video_table(spark, video_table), Quarantine.at(
        spark, quarantine, beside=video_table
    )
    logical_day = day_of(F.col("logical_ts")).cast("string")

    with scratch_scope(spark):
        completed_runs = _read_run_records(table, table.notes.get(_STEPS_KEY, []))
        requested_runs = RunSelection(
            load_runs, first_day=first_day, last_day=last_day
        ).listed(spark, VIDEO_JOB)
        runs = materialize(
            _with_checksums(
                requested_runs.union(completed_runs.select(*RUN_ORDER)).distinct(),
                searches,
                details,
            )
        )
        pending_runs = runs.join(requested_runs, "run_id", "left_semi").join(
            completed_runs, ["run_id", "responses_checksum"], "left_anti"
        )
        (first_pending_day,) = pending_runs.select(F.min(logical_day)).first()
        if first_pending_day is None:
            return read_completed_runs(table)

        steps = [
            step
            for step in table.notes.get(_STEPS_KEY, [])
            if step["last_day"] < first_pending_day
        ]
        rolled_back_steps = table.notes.get(_STEPS_KEY, [])[len(steps) :]
        table = table.without_appends(step["version"] for step in rolled_back_steps)
        pending_days = sorted(
            day
            for (day,) in runs.filter(logical_day > _last_completed_day(steps))
            .select(logical_day)
            .distinct()
            .collect()
        )
        while pending_days:
            step_size = max(
                days_per_step or len(pending_days),
                sum(
                    day <= _last_completed_day(rolled_back_steps)
                    for day in pending_days
                ),
            )
            step_days, pending_days = pending_days[:step_size], pending_days[step_size:]
            step_runs = runs.filter(logical_day.between(step_days[0], step_days[-1]))
            with scratch_scope(spark):
                step_pages = (
                    join_runs(pages, step_runs).select(pages.columns)
                    for pages in (searches, details)
                )
                (new_videos, run_records), *_ = process_video_responses(
                    *step_pages,
                    quarantine_sink,
                    step_runs,
                    partial(_compute_run_results, step_runs, table),
                )
                # Run records become visible only once the commit that appends the videos references their folder.
                folder = f"{_STEPS_KEY}/{new_folder_name(table.version + 1)}"
                run_records.write.parquet(f"{table.location}/{folder}")
                steps = [
                    *steps,
                    {
                        "folder": folder,
                        "last_day": step_days[-1],
                        "version": table.version + 1,
                    },
                ]
                table.append(
                    videos.align_to_table_schema(new_videos, table),
                    notes={_STEPS_KEY: steps},
                )
    return read_completed_runs(table)


def read_completed_runs(video_table: Table) -> DataFrame:
    """Return each backfilled run's found, held, inserted and skipped video counts, and the resulting table row count."""
    return _read_run_records(video_table, video_table.notes.get(_STEPS_KEY, [])).drop(
        "responses_checksum"
    )


def _read_run_records(table: Table, steps: Sequence[dict]) -> DataFrame:
    return table.spark.read.schema(_RUN_RECORD_SCHEMA).parquet(
        *(f"{table.location}/{step['folder']}" for step in steps)
    )


def _last_completed_day(steps: Sequence[dict]) -> str:
    return steps[-1]["last_day"] if steps else ""


def _with_checksums(
    runs: DataFrame, searches: DataFrame, details: DataFrame
) -> DataFrame:
    """Add a checksum of each run's distinct response IDs, without reading response bodies."""
    responses = union_with_source({"search": searches, "detail": details}).select(
        "source", "run_id", "response_id"
    )
    checksum = F.bit_xor(F.xxhash64("source", "response_id")).alias(
        "responses_checksum"
    )
    return runs.join(
        responses.distinct().groupBy("run_id").agg(checksum), "run_id", "left"
    ).fillna(0)


def _compute_run_results(
    runs: DataFrame, table: Table, found: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new videos to insert and a summary record for each run."""
    new_videos = materialize(
        videos.select_new_videos(
            join_runs(found, runs, "video_id"), table.read(), [*RUN_ORDER, *ITEM_ORDER]
        )
    )
    found_counts = found.groupBy("run_id").agg(
        F.count("*").alias("videos_found"), F.count("held_reason").alias("videos_held")
    )
    insert_counts = new_videos.groupBy("run_id").agg(
        F.count("*").alias("videos_inserted")
    )
    counts = (
        runs.join(found_counts, "run_id", "left")
        .join(insert_counts, "run_id", "left")
        .fillna(0)
    )
    inserted = F.col("videos_inserted")
    cumulative_counts = (
        Timeline.of(counts, [], RUN_ORDER)
        .with_sum_before("inserted_before", inserted)
        .rows
    )
    return new_videos, cumulative_counts.select(
        *counts.columns,
        (F.col("videos_found") - F.col("videos_held") - inserted).alias(
            "videos_skipped"
        ),
        (table.read().count() + F.col("inserted_before") + inserted).alias(
            "table_rows"
        ),
    )
