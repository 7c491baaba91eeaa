"""Dry runs of the batch jobs against a snapshot directory.

Each runs on a fork of the stored table in a scratch directory and returns the job's output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.ingest.quarantine import Quarantine
from reelmart.ingest.videos import with_key_violations
from reelmart.models import marts
from reelmart.models.categories import get_latest_categories
from reelmart.models.videos import clean_videos
from reelmart.models.warehouse import Warehouse
from reelmart.operators.merges import with_upsert_action
from reelmart.plans.backfill import backfill_videos
from reelmart.plans.channel_refresh import (
    refresh_channels,
    validate_pending_channels,
    store_waiting_channels,
)
from reelmart.plans.channel_upkeep import clean_up_channels, export_channels
from reelmart.plans.runs import RunSelection
from reelmart.plans.scheduled_load import load_scheduled_runs, quarantine_responses
from reelmart.plans.video_load import load_videos, repair_videos, store_waiting_videos
from reelmart.plans.warehouse_build import (
    build_warehouse,
    check_warehouse,
    reconcile_warehouse,
    run_daily_cycle,
)
from reelmart.scratch import materialize, scratch_folder
from reelmart.sources.csv_files import read_export
from reelmart.sources.snapshot import DEFAULT_AS_OF, Snapshot
from reelmart.sources.tables import Table

_RESPONSE_TABLES = ("search_pages", "detail_pages", "channel_pages")


def daily_video_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses and return the video table, with is_new flagging inserted rows."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "video-load")
    before = data.fork("raw_videos", f"{output_dir}/videos")
    load_videos(
        spark,
        data.path("search_pages"),
        data.path("detail_pages"),
        before.location,
        f"{output_dir}/quarantine",
    )
    return (
        before.read()
        .withColumn("is_new", F.lit(False))
        .union(_read_added_rows(before).withColumn("is_new", F.lit(True)))
    )


def insert_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earliest pending row for each new video id, and return the inserted rows."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "waiting-videos")
    before = Table(spark, f"{output_dir}/videos").create(
        schemas.VIDEO_FETCHES, data.path("raw_videos")
    )
    store_waiting_videos(spark, data.path("video_fetches"), before.location)
    return _read_added_rows(before)


def conform_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid pending video rows, and return every pending row with its constraint violations."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "conform")
    before = data.fork("raw_videos", f"{output_dir}/videos")
    quarantine = f"{output_dir}/quarantine"
    store_waiting_videos(
        spark, data.path("video_fetches"), before.location, quarantine, check_json=True
    )
    rejected = (
        Quarantine(spark, quarantine)
        .table("rejected_video_rows")
        .read()
        .select("fetch_id", "violations")
    )
    pending = data["video_fetches"].select("fetch_id", "video_id", "load_ts").distinct()
    validated = pending.join(rejected, "fetch_id", "left").withColumn(
        "violations", F.coalesce("violations", F.array())
    )
    return with_key_violations(materialize(validated), before.read()).withColumn(
        "accepted", F.size("violations") == 0
    )


def repair_stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing fields, replace placeholders, and return the video table with each row's repairs."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "repair")
    table = data.fork("raw_videos", f"{output_dir}/videos")
    repair_videos(
        spark, data.path("video_fetches"), table.location, f"{output_dir}/log"
    )
    with_repairs = (
        table.reopened()
        .read()
        .join(Table(spark, f"{output_dir}/log").read(), "video_id", "left")
    )
    return with_repairs.withColumn("repairs", F.coalesce("repairs", F.array()))


def video_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily video runs in logical order, and report what each run inserted."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "backfill")
    table = data.fork("raw_videos", f"{output_dir}/videos")
    return backfill_videos(
        spark,
        *map(data.path, ["load_runs", "search_pages", "detail_pages"]),
        table.location,
    )


def run_by_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the video and channel loads in schedule order, and return the journal of rows written by each run."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "scheduled-load")
    table_paths = [
        data.fork(f"raw_{name}", f"{output_dir}/{name}").location
        for name in ("videos", "channels")
    ]
    runs = RunSelection(data.path("load_runs"))
    response_paths = map(data.path, _RESPONSE_TABLES)
    return load_scheduled_runs(
        spark,
        runs,
        *response_paths,
        *table_paths,
        f"{output_dir}/quarantine",
        f"{output_dir}/reports",
    )


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quarantined response with its failure reason and whether a retry succeeded."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "quarantine")
    return quarantine_responses(
        spark,
        *map(data.path, _RESPONSE_TABLES),
        output_dir,
        RunSelection(data.path("load_runs")),
    )


def weekly_channel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed responses and return the channel table with each row's upsert action."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "channel-refresh")
    before = data.fork("raw_channels", f"{output_dir}/channels")
    pages_path = data.path("channel_pages")
    videos_path = data.path("raw_videos")
    refresh_channels(
        spark,
        pages_path,
        videos_path,
        before.location,
        f"{output_dir}/quarantine",
        f"{output_dir}/reports",
    )
    return _channels_with_actions(before)


def upsert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending rows, keeping the latest per channel, and return the table with each row's upsert action."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "channel-upsert")
    before = data.fork("raw_channels", f"{output_dir}/channels")
    store_waiting_channels(
        spark, data.path("channel_fetches"), before.location, f"{output_dir}/quarantine"
    )
    return _channels_with_actions(before)


def conform_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pending channel row with defaults applied, its constraint violations and an accepted flag."""
    fetches_path = Snapshot(spark, data_dir).path("channel_fetches")
    output_dir = scratch_folder(spark, "conform")
    accepted, rejected = validate_pending_channels(
        spark, fetches_path, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    validated = rejected.unionByName(accepted.withColumn("violations", F.array()))
    return validated.withColumn("accepted", F.size("violations") == 0)


def channel_cleanup(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every stored channel, flagging those that the retention job deleted."""
    data = Snapshot(spark, data_dir)
    before = data.fork("raw_channels", scratch_folder(spark, "channels"))
    clean_up_channels(spark, before.location, data.path("raw_videos"), as_of)
    retained = (
        before.reopened().read().select("channel_id", F.lit(False).alias("expired"))
    )
    channels = before.read().select("channel_id", "channel_name", "load_ts")
    return channels.join(retained, "channel_id", "left").fillna({"expired": True})


def channel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export channels to sorted CSV and read them back with each row's position in the export."""
    output_dir = scratch_folder(spark, "export")
    export_channels(spark, Snapshot(spark, data_dir).path("raw_channels"), output_dir)
    return read_export(spark, output_dir, schemas.CHANNELS)


def warehouse_build(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build all six models and return row and view counts computed from the written tables."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "warehouse")
    return build_warehouse(
        spark, data.path("raw_videos"), output_dir, as_of, data.path("video_categories")
    )


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the thirteen data tests on freshly built models and return the failure count of each."""
    return check_warehouse(
        spark, _build_checked_models(spark, Snapshot(spark, data_dir)), warn_only=True
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily video and view counts between the video table and freshly built models."""
    data = Snapshot(spark, data_dir)
    return reconcile_warehouse(
        spark,
        data.path("raw_videos"),
        _build_checked_models(spark, data),
        warn_only=True,
    )


def landing_to_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run a full daily cycle and return the category mart, with new_videos counting the inserted videos."""
    data = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "daily-cycle")
    before = data.fork("raw_videos", f"{output_dir}/videos")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    run_daily_cycle(
        spark,
        data.path("search_pages"),
        data.path("detail_pages"),
        before.location,
        f"{output_dir}/quarantine",
        warehouse.location,
        as_of,
        lookup=data.path("video_categories"),
        warn_only=True,
    )
    join_key = F.struct(*marts.CATEGORY_DAY_KEYS).alias("key")
    new_video_stats = marts.category_daily(
        clean_videos(_read_added_rows(before)), warehouse.read("dim_categories")
    )
    new_counts = new_video_stats.select(
        join_key, F.col("video_count").alias("new_videos")
    )
    mart = warehouse.read("category_daily").select("*", join_key)
    return mart.join(new_counts, "key", "left").drop("key").fillna({"new_videos": 0})


def _build_checked_models(spark: SparkSession, data: Snapshot) -> str:
    """Build the three models used by the data tests and reconciliation, and return the warehouse location."""
    models = Warehouse(spark, scratch_folder(spark, "warehouse"))
    models.build_daily_marts(
        models.build_clean_videos(data["raw_videos"]),
        get_latest_categories(data["video_categories"]),
    )
    return models.location


def _read_added_rows(before: Table) -> DataFrame:
    added, _ = before.reopened().changes_since(before.version)
    return added


def _channels_with_actions(before: Table) -> DataFrame:
    return with_upsert_action(
        before.read(), before.reopened().read(), ["channel_id"], "load_ts"
    )
