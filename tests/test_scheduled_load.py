"""Tests for loading the video and channel feeds run by run, using synthetic responses."""

from datetime import date

import pytest

from reelmart.expected_sql import load_expected_sql
from reelmart.plans.runs import RunSelection
from reelmart.plans.scheduled_load import load_scheduled_runs
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Table
from tests.building import NOON, at, response, write_snapshot
from tests.comparing import assert_same_table, collect_sorted, run_sql
from tests.stopping import run_with_interruptions


def load(spark, data_dir, folder, **run_filters):
    data = Snapshot(spark, data_dir)
    table_paths = [
        data.fork(f"raw_{name}", f"{folder}/{name}").location
        for name in ("videos", "channels")
    ]
    landing_paths = map(data.path, ["search_pages", "detail_pages", "channel_pages"])
    runs = RunSelection(data.path("load_runs"), **run_filters)
    return load_scheduled_runs(
        spark,
        runs,
        *landing_paths,
        *table_paths,
        f"{folder}/quarantine",
        f"{folder}/reports",
    )


def test_incremental_load_with_interruptions_matches_full_load(
    spark, messy_dir, tmp_path
):
    load(spark, messy_dir, tmp_path / "at once")
    load(spark, messy_dir, tmp_path / "staged", last_day=date(2026, 3, 20))
    assert (
        run_with_interruptions(lambda: load(spark, messy_dir, tmp_path / "staged")) >= 2
    )
    journal = Table(spark, f"{tmp_path}/staged/reports/journal").read()
    assert_same_table(journal, run_sql(load_expected_sql("run_by_run_load"), messy_dir))
    for name in (
        "videos",
        "channels",
        "reports/refresh_report",
        "quarantine/unusable_responses",
    ):
        incremental_df, full_df = (
            Table(spark, f"{tmp_path}/{mode}/{name}").read()
            for mode in ("staged", "at once")
        )
        assert collect_sorted(incremental_df) == collect_sorted(full_df)


def test_rerun_loads_late_arriving_responses(spark, tmp_path, caplog):
    runs = [
        {"run_id": run_id, "job": "channels", "logical_ts": NOON} for run_id in (1, 2)
    ]
    items = [
        [{"id": "UCa", "snippet": {"title": title}}] for title in ("First", "Second")
    ]
    pages = [
        response(hours, items[hours], fetched_at=at(hours=hours), requested_ids="UCa")
        for hours in (0, 1)
    ]
    for page_count, expected in [(1, ("First", NOON)), (2, ("Second", at(hours=1)))]:
        data_dir = write_snapshot(
            tmp_path / "landed", load_runs=runs, channel_pages=pages[:page_count]
        )
        journal = load(spark, data_dir, tmp_path, run_id=1)
        assert collect_sorted(
            journal, "run_id", "row_id", "action", "name", "load_ts"
        ) == [(1, "UCa", "inserted", *expected)]
    assert "no channel" not in caplog.text
    load(spark, data_dir, tmp_path, run_id=2)
    assert "1 runs processed no channel" in caplog.text


def test_date_filter_requires_load_runs_table(spark, messy_dir):
    with pytest.raises(ValueError, match="table of load runs"):
        RunSelection(first_day=date(2026, 4, 1)).own(
            Snapshot(spark, messy_dir)["search_pages"]
        )
