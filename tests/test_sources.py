"""Tests for readers, CSV files and scratch storage."""

import csv
import json
import sqlite3
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from reelmart import schemas
from reelmart.models.categories import build_category_dimension
from reelmart.plans.channel_upkeep import export_channels
from reelmart.scratch import materialize, scratch_folder, scratch_scope
from reelmart.session import run_concurrently
from reelmart.sources.csv_files import read_export
from reelmart.sources.readers import MissingColumnError, read_lookup, read_rows
from tests.building import (
    NOON,
    arrow_table,
    at,
    channel,
    make_df,
    response,
    video,
    write_rows,
)
from tests.comparing import collect_sorted
from tests.stopping import Stopped, stop_after

LOOKUP_HEADER = "category_id,category_name,category_group,is_active,priority"


def test_missing_column_error_names_the_column(spark, tmp_path):
    make_df(spark, "raw_videos", [video("a")]).drop("title").write.parquet(
        str(tmp_path / "videos")
    )
    with pytest.raises(MissingColumnError, match="title"):
        read_rows(spark, str(tmp_path / "videos"), schemas.VIDEOS)


def test_raises_when_column_is_missing_from_one_file(spark, tmp_path):
    folder = tmp_path / "mixed files"
    for name in "ac":
        write_rows(folder / f"{name}.parquet", "raw_videos", [video(name)])
    assert read_rows(spark, str(folder), schemas.VIDEOS).count() == 2
    pq.write_table(
        arrow_table("raw_videos", [video("b")]).drop_columns("view_count"),
        folder / "b[1].parquet",
    )
    with pytest.raises(
        MissingColumnError,
        match=r"b\[1].parquet lacks the declared columns: view_count",
    ):
        read_rows(spark, str(folder), schemas.VIDEOS)


def test_reads_partition_column_from_directory_names(spark, tmp_path):
    pages = make_df(spark, "search_pages", [response(1), response(2, run_id=2)])
    pages.write.partitionBy("run_id").parquet(str(tmp_path / "landed"))
    assert collect_sorted(
        read_rows(spark, str(tmp_path / "landed"), schemas.SEARCH_PAGES)
    ) == collect_sorted(pages)


def test_reads_responses_from_json_lines(foreign_spark, tmp_path):
    record = {
        "response_id": 1,
        "run_id": 2,
        "fetched_at": "2026-04-20T12:00:00.000001",
        "body": "{}",
        "more": 1,
    }
    (tmp_path / "1.json").write_text(json.dumps(record))
    df = read_rows(foreign_spark, str(tmp_path), schemas.RESPONSES, "json")
    assert collect_sorted(df) == [(1, 2, at(microseconds=1), None, "{}")]


def test_export_is_globally_sorted_and_round_trips(foreign_spark, tmp_path):
    # Synthetic edge-case strings that CSV writers often corrupt.
    texts = [
        "",
        " ",
        'a"b',
        '"',
        ",",
        "\\",
        "a\\",
        "\n",
        "\r",
        "a\r\nb",
        "\ta ",
        "#x",
        "😀",
        "null",
        "\\N",
        "\0",
    ]
    rows = [
        channel(f"UC{n}", channel_name=text, description=text, country=text)
        for n, text in enumerate(texts)
    ]
    rows += [channel("UCnull", load_ts=at(microseconds=1))]
    source = write_rows(tmp_path / "channels.parquet", "raw_channels", rows)
    sorted_ids = [
        row["channel_id"]
        for row in sorted(
            rows, key=lambda row: (row["channel_name"], row["channel_id"])
        )
    ]

    part_files = sorted(
        Path(export_channels(foreign_spark, source, str(tmp_path / "export"))).glob(
            "*.csv"
        )
    )
    records = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert len(part_files) > 1
    assert [record["channel_id"] for record in records] == sorted_ids
    assert sorted(record["channel_name"] for record in records) == sorted(
        [*texts, "A name"]
    )

    exported_df = read_export(foreign_spark, str(tmp_path / "export"), schemas.CHANNELS)
    assert collect_sorted(exported_df, *schemas.CHANNELS.names) == collect_sorted(
        make_df(foreign_spark, "raw_channels", rows)
    )
    assert collect_sorted(exported_df, "export_position", "channel_id") == list(
        enumerate(sorted_ids, 1)
    )


def test_export_replaces_previous_export_only_when_complete(spark, tmp_path):
    old_path, new_path = (
        write_rows(tmp_path / name, "raw_channels", [channel(name)])
        for name in ("UCold", "UCnew")
    )
    folder = str(tmp_path / "export")
    export_channels(spark, old_path, folder)
    with stop_after(0), pytest.raises(Stopped):
        export_channels(spark, new_path, folder)
    assert collect_sorted(
        read_export(spark, folder, schemas.CHANNELS), "channel_id"
    ) == [("UCold",)]
    export_channels(spark, new_path, folder)
    assert collect_sorted(
        read_export(spark, folder, schemas.CHANNELS), "channel_id"
    ) == [("UCnew",)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_category_dimension_keeps_last_lookup_row_per_id(spark, tmp_path, line_end):
    lines = [
        LOOKUP_HEADER,
        "10,Old,Lifestyle,TRUE,1",
        '010,"One, ""two""",,true,',
        "10,New/Name,Entertainment,TRUE,2",
    ]
    (tmp_path / "lookup.csv").write_bytes(line_end.join(lines).encode())
    dimension = build_category_dimension(
        read_lookup(spark, str(tmp_path / "lookup.csv")), NOON
    )
    assert collect_sorted(dimension) == [
        (
            "010",
            'One, "two"',
            None,
            0,
            None,
            6,
            0,
            0,
            'One, "two"',
            'One, "two"',
            True,
            NOON,
        ),
        ("10", "New/Name", "Entertainment", 1, 2, 1, 1, 1, "Music", "New", True, NOON),
    ]


def test_read_lookup_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "lookup.csv").write_text(
        "category_name,category_id,category_group,is_active,priority\nA,1,B,TRUE,1"
    )
    with pytest.raises(Exception, match="header"):
        read_lookup(spark, str(tmp_path / "lookup.csv")).collect()


def test_lookup_defaults_to_standard_categories(spark):
    dimension = build_category_dimension(read_lookup(spark, None), NOON)
    assert dimension.count() == 32
    assert collect_sorted(
        dimension.filter("category_name = 'Comedy'"), "category_id"
    ) == [("23",), ("34",)]
    assert collect_sorted(dimension.filter("NOT is_short_name"), "category_id") == [
        ("28",),
        ("29",),
    ]


def test_scratch_results_stay_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        results = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: materialize(spark.range(4)),
        )
        assert [df.count() for df in results] == [3, 4]
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_spark, "step")
