"""Tests for the CLI, run against the test SparkSession."""

import pytest

from reelmart.catalog import QUERIES
from reelmart.cli import COMMANDS, main
from reelmart.sources.tables import Table
from tests.building import video, write_rows
from tests.comparing import collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


def run(command, *args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *args, *flags])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"usage: reelmart {command}" in capsys.readouterr().out


def test_lists_and_runs_queries(spark, test_data, tmp_path, capsys):
    assert run("list-queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        run(
            "query",
            "channel_monitor",
            data_dir=test_data / "sf0.001",
            output_table=tmp_path,
        )
        == 0
    )
    assert "total_channels" in capsys.readouterr().out
    assert Table(spark, str(tmp_path)).read().count() == 1


@pytest.mark.parametrize("likes, status", [(5, 0), (None, 1)])
def test_exit_code_reflects_data_test_failures(tmp_path, likes, status):
    videos_path = write_rows(
        tmp_path / "videos.parquet", "raw_videos", [video("a", like_count=likes)]
    )
    assert (
        run(
            "build-warehouse",
            video_table=videos_path,
            warehouse=tmp_path / "out",
            as_of="2026-05-01",
        )
        == 0
    )
    assert run("check-warehouse", warehouse=tmp_path / "out") == status
    assert run("check-warehouse", "--warn-only", warehouse=tmp_path / "out") == 0


def test_empty_landing_directory_loads_no_rows(tmp_path, capsys):
    (tmp_path / "landed").mkdir()
    input_paths = dict.fromkeys(["search_pages", "detail_pages"], tmp_path / "landed")
    assert (
        run(
            "load-videos",
            **input_paths,
            video_table=tmp_path / "videos",
            quarantine=tmp_path / "quarantine",
        )
        == 0
    )
    assert "inserted: 0" in capsys.readouterr().out


def test_missing_table_reports_error_without_traceback(tmp_path, capsys):
    assert run("check-warehouse", warehouse=tmp_path / "typo") == 2
    assert "There is no table at" in capsys.readouterr().err


def test_streaming_command_exits_after_processing_available_data(spark, tmp_path):
    write_rows(
        tmp_path / "landed" / "0.parquet",
        "video_fetches",
        [video("a", fetch_id=1, like_count=500)],
    )
    paths = {"video_fetches": tmp_path / "landed", "alert_table": tmp_path / "alerts"}
    assert (
        run(
            "stream-tier-alerts",
            **paths,
            checkpoint=tmp_path / "checkpoint",
            files_per_batch=1,
        )
        == 0
    )
    assert collect_sorted(Table(spark, str(tmp_path / "alerts")).read(), "tier") == [
        ("good_start",),
        ("popular",),
    ]
