"""Scheduled video and channel loads. Each run uses its own responses, and a journal records the rows it wrote."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.ingest import channels, journal, reports, videos
from reelmart.ingest.quarantine import Quarantine
from reelmart.plans.channel_refresh import (
    merge_records,
    open_channel_table,
    write_run_reports,
    process_channel_responses,
)
from reelmart.plans.runs import (
    CHANNEL_JOB,
    RUN_ORDER,
    VIDEO_JOB,
    RunSelection,
    join_runs,
)
from reelmart.plans.video_load import open_video_table, process_video_responses
from reelmart.scratch import materialize, scratch_scope
from reelmart.session import run_concurrently
from reelmart.sources import responses
from reelmart.sources.layout import TableLayout, by_month
from reelmart.sources.readers import read_rows
from reelmart.sources.sinks import upsert
from reelmart.sources.tables import Table

JOURNAL_LAYOUT = TableLayout(
    "Each row that a run wrote, as that run left it.",
    partitioning=by_month("logical_ts"),
)


def load_scheduled_runs(
    spark: SparkSession,
    runs: RunSelection,
    search_pages: str,
    detail_pages: str,
    channel_pages: str,
    video_table: str,
    channel_table: str,
    quarantine: str,
    report_folder: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the selected video and channel runs in logical order, and return the full journal.

    Loading runs individually, by day or in one batch gives the same tables and journal, provided order is preserved.
    A rerun picks up late-arriving data. The journal is written ahead of the table updates, so a retry after a failure
    produces the same entries.
    """
    quarantine_store = Quarantine(spark, quarantine)
    journal_table = Table(spark, f"{report_folder}/journal", JOURNAL_LAYOUT)

    def read_responses(
        location: str, schema: StructType, selected_runs: DataFrame
    ) -> DataFrame:
        return join_runs(
            read_rows(spark, location, schema, file_format), selected_runs
        ).select(schema.names)

    with scratch_scope(spark):
        selected_runs = runs.listed(spark, VIDEO_JOB)
        pages = read_responses(
            search_pages, schemas.SEARCH_PAGES, selected_runs
        ), read_responses(detail_pages, schemas.DETAIL_PAGES, selected_runs)
        handler = partial(
            _store_videos,
            selected_runs,
            open_video_table(spark, video_table),
            journal_table,
        )
        process_video_responses(*pages, quarantine_store, selected_runs, handler)

    with scratch_scope(spark):
        selected_runs = runs.listed(spark, CHANNEL_JOB)
        handler = partial(
            _store_channels,
            selected_runs,
            open_channel_table(spark, channel_table),
            journal_table,
            report_folder,
        )
        process_channel_responses(
            read_responses(channel_pages, schemas.CHANNEL_PAGES, selected_runs),
            quarantine_store,
            selected_runs,
            handler,
        )
    return journal_table.read()


def quarantine_responses(
    spark: SparkSession,
    search_pages: str,
    detail_pages: str,
    channel_pages: str,
    quarantine: str,
    runs: RunSelection = RunSelection(),
    file_format: str = "parquet",
) -> DataFrame:
    """Quarantine the selected runs' unusable responses without running a load, and return the quarantine table."""
    pages_by_source = {
        "search": read_rows(spark, search_pages, schemas.SEARCH_PAGES, file_format),
        "detail": read_rows(spark, detail_pages, schemas.DETAIL_PAGES, file_format),
        "channel": read_rows(spark, channel_pages, schemas.CHANNEL_PAGES, file_format),
    }
    quarantine_store = Quarantine(spark, quarantine)
    attempts = {
        source: responses.classify_responses(runs.own(pages))
        for source, pages in pages_by_source.items()
    }
    quarantine_store.add_unusable_responses(attempts, runs.times(spark))
    return quarantine_store.table("unusable_responses").read()


def _store_videos(
    runs: DataFrame, table: Table, entries: Table, found: DataFrame
) -> None:
    run_videos = join_runs(found, runs, "video_id")
    new_videos = materialize(
        videos.select_new_videos(
            run_videos, table.read(), [*RUN_ORDER, *responses.ITEM_ORDER]
        )
    )
    upsert(
        entries, journal.build_video_entries(new_videos, VIDEO_JOB), journal.KEY_COLUMNS
    )
    table.append(videos.align_to_table_schema(new_videos, table))


def _store_channels(
    runs: DataFrame,
    table: Table,
    entries: Table,
    report_folder: str,
    attempts: DataFrame,
    records: DataFrame,
) -> None:
    valid_records = join_runs(channels.filter_valid_records(records), runs)
    partitions = entries.partitions_of(runs)
    new_entries = journal.build_channel_entries(
        valid_records, table.read(), RUN_ORDER, CHANNEL_JOB
    )
    upsert(
        entries,
        journal.preserve_original_actions(new_entries, entries.read(partitions)),
        journal.KEY_COLUMNS,
    )
    processed = entries.read(partitions).select(
        "run_id", F.col("row_id").alias("channel_id")
    )
    report = reports.refresh_report(
        runs, attempts, reports.build_outcomes_from_processed(records, processed)
    )
    run_concurrently(
        table.spark,
        lambda: write_run_reports(report, report_folder),
        lambda: merge_records(table, valid_records, RUN_ORDER),
    )
