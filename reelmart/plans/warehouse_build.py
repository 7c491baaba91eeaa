"""Build and test the warehouse models, standalone or after the load in the daily cycle."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.models import incremental
from reelmart.models.warehouse import Warehouse
from reelmart.plans.runs import RunSelection
from reelmart.plans.video_load import VideoLoadResult, load_videos
from reelmart.quality.data_tests import run_data_tests
from reelmart.quality.reconciliation import reconcile
from reelmart.scratch import materialize
from reelmart.sources import files
from reelmart.sources.jdbc import read_database_table
from reelmart.sources.readers import read_lookup, read_rows
from reelmart.sources.tables import Table


class DataTestsFailed(Exception):
    """Raised when at least one data test finds violating rows."""


@dataclass(frozen=True)
class DailyCycleResult:
    """Load counts and data test results for one daily cycle."""

    load: VideoLoadResult
    test_results: DataFrame


def build_warehouse(
    spark: SparkSession,
    video_table: str,
    warehouse: str,
    as_of: datetime,
    lookup: str | None = None,
) -> DataFrame:
    """Rebuild all six models under `warehouse`, and return the row and view counts of each.

    `lookup` is the path to a category lookup CSV file or table. If omitted, the standard categories are used.
    """
    models = Warehouse(spark, warehouse)
    models.build(
        read_rows(spark, video_table, schemas.VIDEOS), read_lookup(spark, lookup), as_of
    )
    return models.summary()


def build_warehouse_from_database(
    spark: SparkSession,
    url: str,
    source_table: str,
    warehouse: str,
    as_of: datetime,
    lookup: str | None = None,
    key: str = "video_id",
    connections: int = 16,
    properties_file: str | None = None,
) -> DataFrame:
    """Rebuild all six models from a video table in a relational database, using a single parallel JDBC read.

    `properties_file` holds one NAME=VALUE connection property per line, which keeps passwords off the command line.
    """
    lines = (
        files.read_text(spark, properties_file).splitlines() if properties_file else []
    )
    properties = dict(
        map(str.strip, line.split("=", 1))
        for line in lines
        if "=" in line and not line.startswith("#")
    )
    videos = read_database_table(spark, url, source_table, key, connections, properties)
    models = Warehouse(spark, warehouse)
    models.build(videos, read_lookup(spark, lookup), as_of)
    return models.summary()


def reload_month(
    spark: SparkSession, video_table: str, warehouse: str, month: date
) -> None:
    """Rebuild only the clean videos for the month containing the given date."""
    Warehouse(spark, warehouse).reload_month(
        read_rows(spark, video_table, schemas.VIDEOS), month
    )


def update_channel_days(spark: SparkSession, video_table: str, mart_table: str) -> None:
    """Incrementally update the channel-day mart with newly loaded videos, building it if it doesn't exist."""
    mart = Table(spark, mart_table, incremental.CHANNEL_DAYS_LAYOUT)
    incremental.update_channel_days(mart, Table(spark, video_table))


def check_warehouse(
    spark: SparkSession, warehouse: str, warn_only: bool = False
) -> DataFrame:
    """Run all data tests, then persist and return the results. Raises on any failure unless `warn_only` is set."""
    results = run_data_tests(Warehouse(spark, warehouse))
    if not warn_only and (failed := results.filter("NOT passed").collect()):
        raise DataTestsFailed(
            "; ".join(
                f"{t.model}.{t.column_name} {t.rule}: {t.failures}"
                for t in sorted(failed)
            )
        )
    return results


def reconcile_warehouse(
    spark: SparkSession, video_table: str, warehouse: str, warn_only: bool = False
) -> DataFrame:
    """Reconcile the built models with the video table by day. Raises on any mismatch unless `warn_only` is set."""
    daily_results = materialize(
        reconcile(
            read_rows(spark, video_table, schemas.VIDEOS), Warehouse(spark, warehouse)
        )
    )
    if not warn_only:
        mismatch_count, first_date = (
            daily_results.filter("NOT balanced")
            .agg(F.count("*"), F.min("published_date"))
            .first()
        )
        if mismatch_count:
            raise DataTestsFailed(
                f"The models don't add up to the video table on {mismatch_count} days, from {first_date}."
            )
    return daily_results


def run_daily_cycle(
    spark: SparkSession,
    search_pages: str,
    detail_pages: str,
    video_table: str,
    quarantine: str,
    warehouse: str,
    as_of: datetime,
    lookup: str | None = None,
    file_format: str = "parquet",
    warn_only: bool = False,
    runs: RunSelection = RunSelection(),
) -> DailyCycleResult:
    """Load the selected runs' responses, rebuild all models from the video table and run the data tests.

    Each stage is idempotent, so the cycle can be rerun from the start after a failure at any point.
    """
    load_result = load_videos(
        spark, search_pages, detail_pages, video_table, quarantine, file_format, runs
    )
    build_warehouse(spark, video_table, warehouse, as_of, lookup)
    return DailyCycleResult(load_result, check_warehouse(spark, warehouse, warn_only))
