"""Daily video load. The load is insert-only: each video is stored as first seen and never updated."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.ingest import repairs, videos
from reelmart.ingest.quarantine import Quarantine
from reelmart.plans.runs import RunSelection
from reelmart.scratch import materialize, scratch_scope
from reelmart.session import run_concurrently
from reelmart.sources.layout import TableLayout
from reelmart.sources.readers import read_rows
from reelmart.sources.responses import extract_attempts
from reelmart.sources.sinks import insert_if_absent, upsert
from reelmart.sources.tables import Table

VIDEO_LAYOUT = TableLayout("Every video as it was first loaded.")
REPAIR_LOG_LAYOUT = TableLayout("What was last mended in each repaired video.")

Result = TypeVar("Result")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VideoLoadResult:
    """Row counts for one load: inserted videos, and newly quarantined videos and responses."""

    inserted: int
    held: int
    unusable_responses: int


def open_video_table(spark: SparkSession, location: str) -> Table:
    """Open the video table, creating an empty one if it doesn't exist."""
    return Table(spark, location, VIDEO_LAYOUT).create(schemas.VIDEOS)


def load_videos(
    spark: SparkSession,
    search_pages: str,
    detail_pages: str,
    video_table: str,
    quarantine: str,
    file_format: str = "parquet",
    runs: RunSelection = RunSelection(),
) -> VideoLoadResult:
    """Enrich the videos in the selected runs' landed responses, and append those not already in the table.

    Unusable responses and videos that can't be loaded are quarantined with a reason. The load is idempotent.
    """
    searches = runs.own(
        read_rows(spark, search_pages, schemas.SEARCH_PAGES, file_format)
    )
    details = runs.own(
        read_rows(spark, detail_pages, schemas.DETAIL_PAGES, file_format)
    )
    table = open_video_table(spark, video_table)

    def append_new_videos(enriched: DataFrame) -> int:
        return table.append(
            videos.align_to_table_schema(
                videos.select_new_videos(enriched, table.read()), table
            )
        )

    with scratch_scope(spark):
        result = VideoLoadResult(
            *process_video_responses(
                searches,
                details,
                Quarantine(spark, quarantine),
                runs.times(spark),
                append_new_videos,
            )
        )
    _log.info(
        "Inserted %d videos; quarantined %d videos and %d responses.", *astuple(result)
    )
    return result


def process_video_responses(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    quarantine: Quarantine,
    runs: DataFrame | None,
    handler: Callable[[DataFrame], Result],
) -> tuple[Result, int, int]:
    """Parse responses once, then call `handler` on the `enrich_search_results` output while quarantining invalid data.

    Returns the handler's result and the counts of newly quarantined videos and responses.
    """
    spark = search_pages.sparkSession
    parsed = (
        videos.parse_search_responses(search_pages),
        videos.parse_detail_responses(detail_pages),
    )
    searches, details = run_concurrently(
        spark, *(partial(materialize, df) for df in parsed)
    )

    def enrich_and_route_videos() -> list:
        enriched = materialize(videos.enrich_search_results(searches, details))
        return run_concurrently(
            spark,
            lambda: handler(enriched),
            lambda: quarantine.add_held_videos(enriched),
        )

    attempts = {
        "search": extract_attempts(searches),
        "detail": extract_attempts(details),
    }
    video_results, unusable_count = run_concurrently(
        spark,
        enrich_and_route_videos,
        lambda: quarantine.add_unusable_responses(attempts, runs),
    )
    return *video_results, unusable_count


def store_waiting_videos(
    spark: SparkSession,
    video_fetches: str,
    video_table: str,
    quarantine: str | None = None,
    check_json: bool = False,
) -> int:
    """Append the earliest pending row for each new video, and return the number inserted.

    Rows missing video_id or load_ts are quarantined (by default next to the table) and don't block later rows. With
    `check_json`, the same applies to rows whose topics or payload are not valid JSON.
    """
    table = open_video_table(spark, video_table)
    quarantine_store = Quarantine.at(spark, quarantine, beside=video_table)
    validated = videos.conform_videos(
        read_rows(spark, video_fetches, schemas.VIDEO_FETCHES), check_json
    )
    with scratch_scope(spark):
        validated = materialize(validated) if check_json else validated
        inserted_count, _ = run_concurrently(
            spark,
            lambda: insert_if_absent(
                table, validated.filter("accepted"), ["video_id"], ["fetch_id"]
            ),
            lambda: quarantine_store.add_rejected_video_rows(validated),
        )
    return inserted_count


def repair_videos(
    spark: SparkSession, video_fetches: str, video_table: str, repair_log: str
) -> DataFrame:
    """Atomically restore missing fields and replace placeholder details, and return counts by repair type.

    The `repair_log` table records the latest repairs to each video. The operation is idempotent.
    """
    table = open_video_table(spark, video_table)
    log_table = Table(spark, repair_log, REPAIR_LOG_LAYOUT)
    fetches = read_rows(spark, video_fetches, schemas.VIDEO_FETCHES)
    repaired = materialize(repairs.repaired_videos(table.read(), fetches))
    upsert(log_table, repaired.select("video_id", "repairs"), ["video_id"])
    if not repaired.isEmpty():
        table.replace(
            table.read()
            .join(repaired, "video_id", "left_anti")
            .unionByName(repaired.drop("repairs"))
        )
    return repaired.select(
        *(
            F.count_if(F.array_contains("repairs", repair_type)).alias(repair_type)
            for repair_type in repairs.REPAIR_TYPES
        )
    )
