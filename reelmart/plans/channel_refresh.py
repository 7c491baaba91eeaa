"""Weekly channel refresh. Newer records overwrite a channel's row but preserve its creation date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.ingest import channels, reports, worklists
from reelmart.ingest.quarantine import Quarantine
from reelmart.plans.runs import RunSelection
from reelmart.scratch import materialize, scratch_scope
from reelmart.session import run_concurrently
from reelmart.sources import responses
from reelmart.sources.layout import TableLayout
from reelmart.sources.readers import read_rows
from reelmart.sources.sinks import insert_if_absent, upsert
from reelmart.sources.tables import Table

CHANNEL_LAYOUT = TableLayout("Every channel as it was last refreshed.")
PROCESSED_LAYOUT = TableLayout(
    "Each run with the channels that it inserted or updated."
)
REPORT_LAYOUT = TableLayout(
    "The closing report of each channel run, as of its last responses."
)

Result = TypeVar("Result")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChannelRefreshResult:
    """Outputs of a refresh other than the channel table."""

    worklist: DataFrame
    failed_batches: DataFrame
    report: DataFrame


def open_channel_table(spark: SparkSession, location: str) -> Table:
    """Open the channel table, creating an empty one if it doesn't exist."""
    return Table(spark, location, CHANNEL_LAYOUT).create(schemas.CHANNELS)


def refresh_channels(
    spark: SparkSession,
    channel_pages: str,
    video_table: str,
    channel_table: str,
    quarantine: str,
    report_folder: str,
    file_format: str = "parquet",
    stalest_first: bool = False,
    runs: RunSelection = RunSelection(),
) -> ChannelRefreshResult:
    """Merge the selected runs' channel responses into the table, and write run reports and the next worklist.

    Failed batches are reported and invalid items quarantined; neither fails the job. The table update is atomic, and
    rerunning is a no-op unless new data has landed. The worklist contains the first 300 channels by id or, with
    `stalest_first`, the least recently refreshed ones after this merge.
    """
    pages = runs.own(
        read_rows(spark, channel_pages, schemas.CHANNEL_PAGES, file_format)
    )
    videos = read_rows(spark, video_table, schemas.VIDEOS)
    table = open_channel_table(spark, channel_table)

    def publish(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{report_folder}/{name}").replace(df).read()

    def merge_and_publish_worklist(records: DataFrame) -> DataFrame:
        merge_records(table, channels.filter_valid_records(records))
        worklist = (
            worklists.build_stale_channel_worklist(videos, table.read())
            if stalest_first
            else worklists.build_channel_worklist(videos)
        )
        return publish("channel_worklist", worklist)

    def refresh(attempts: DataFrame, records: DataFrame) -> ChannelRefreshResult:
        # Persist which channels each run changes first, since this can't be determined after the merge.
        processed_table = Table(
            spark, f"{report_folder}/processed_channels", PROCESSED_LAYOUT
        )
        changed_keys = (
            reports.compute_channel_outcomes(records, table.read())
            .filter("processed")
            .select(reports.RUN_CHANNEL_KEY)
        )
        insert_if_absent(processed_table, changed_keys, reports.RUN_CHANNEL_KEY)
        outcomes = reports.build_outcomes_from_processed(
            records, processed_table.read()
        )
        report = reports.refresh_report(
            attempts.select("run_id").distinct(), attempts, outcomes
        )
        outputs = run_concurrently(
            spark,
            lambda: merge_and_publish_worklist(records),
            lambda: publish("failed_batches", reports.failed_channel_batches(attempts)),
            lambda: write_run_reports(report, report_folder).join(
                pages.select("run_id").distinct(), "run_id", "left_semi"
            ),
        )
        return ChannelRefreshResult(*outputs)

    with scratch_scope(spark):
        return process_channel_responses(
            pages, Quarantine(spark, quarantine), runs.times(spark), refresh
        )


def process_channel_responses(
    pages: DataFrame,
    quarantine: Quarantine,
    runs: DataFrame | None,
    handler: Callable[[DataFrame, DataFrame], Result],
) -> Result:
    """Parse responses once, then call `handler` on the attempts and records while quarantining invalid data."""
    parsed = materialize(
        responses.parse_responses(pages, responses.CHANNEL_ITEM_SCHEMA)
    )
    attempts = responses.extract_attempts(parsed)
    records = channels.items_to_channel_records(parsed)
    result, *_ = run_concurrently(
        pages.sparkSession,
        lambda: handler(attempts, records),
        lambda: quarantine.add_rejected_channel_items(records),
        lambda: quarantine.add_unusable_responses({"channel": attempts}, runs),
    )
    return result


def merge_records(
    table: Table, valid_records: DataFrame, run_order: Sequence[str] = ()
) -> None:
    """Upsert valid records into the channel table, skipping the write if there are no inserts or updates."""
    if (
        not reports.compute_channel_outcomes(valid_records, table.read())
        .filter("processed")
        .isEmpty()
    ):
        table.replace(
            channels.merge_channels(
                table.read(), valid_records, [*run_order, *channels.RECORD_ORDER]
            )
        )


def write_run_reports(report: DataFrame, report_folder: str) -> DataFrame:
    """Upsert run summary reports by run_id, log any alerts, and return the full report table."""
    report, table = materialize(report), Table(
        report.sparkSession, f"{report_folder}/refresh_report", REPORT_LAYOUT
    )
    upsert(table, report, ["run_id"])
    totals = report.agg(
        F.sum("requested"),
        F.sum("processed"),
        F.count_if("low_success"),
        F.count_if("none_processed"),
    )
    requested, processed, low_success_runs, none_processed_runs = totals.first()
    if requested:
        _log.info(
            "Requested %d channels and processed %d: %.1f%%.",
            requested,
            processed,
            100 * processed / requested,
        )
    if low_success_runs:
        _log.warning(
            "%d runs processed under %d%% of their channels.",
            low_success_runs,
            reports.LOW_SUCCESS_PERCENT,
        )
    if none_processed_runs:
        _log.error("%d runs processed no channel at all.", none_processed_runs)
    return table.read()


def store_waiting_channels(
    spark: SparkSession, channel_fetches: str, channel_table: str, quarantine: str
) -> None:
    """Atomically upsert pending channel rows into the table, and quarantine those that violate a constraint."""
    fetches = read_rows(spark, channel_fetches, schemas.CHANNEL_FETCHES)
    table = open_channel_table(spark, channel_table)
    run_concurrently(
        spark,
        lambda: table.replace(
            channels.merge_channels(
                table.read(), channels.get_accepted_channels(fetches), ["fetch_id"]
            )
        ),
        lambda: Quarantine(spark, quarantine).add_rejected_channel_rows(fetches),
    )


def validate_pending_channels(
    spark: SparkSession, channel_fetches: str, accepted_table: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Route pending channel rows to the accepted table or the quarantine, without merging them.

    Returns the accepted and the rejected rows.
    """
    fetches = read_rows(spark, channel_fetches, schemas.CHANNEL_FETCHES)
    accepted = Table(spark, accepted_table)
    quarantine_store = Quarantine(spark, quarantine)
    run_concurrently(
        spark,
        lambda: insert_if_absent(
            accepted, channels.get_accepted_channels(fetches), ["fetch_id"]
        ),
        lambda: quarantine_store.add_rejected_channel_rows(fetches),
    )
    return accepted.read(), quarantine_store.table("rejected_channel_rows").read()
