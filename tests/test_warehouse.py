"""Test warehouse model storage, rebuilds, reloads and data quality checks."""

from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from reelmart.expected_sql import load_expected_sql
from reelmart.models import incremental, marts
from reelmart.models.layouts import MODEL_LAYOUTS
from reelmart.models.videos import clean_videos
from reelmart.models.warehouse import Warehouse
from reelmart.plans.video_load import store_waiting_videos
from reelmart.plans.warehouse_build import (
    DataTestsFailed,
    build_warehouse,
    check_warehouse,
    reconcile_warehouse,
    reload_month,
    run_daily_cycle,
    update_channel_days,
)
from reelmart.sources.readers import read_lookup
from reelmart.sources.snapshot import DEFAULT_AS_OF, Snapshot
from reelmart.sources.tables import Table
from tests.building import NOON, at, make_df, video, write_rows
from tests.comparing import assert_same_table, collect_sorted, run_sql
from tests.stopping import run_with_interruptions


@pytest.fixture(scope="module")
def built(foreign_spark, messy_dir, tmp_path_factory):
    snapshot = Snapshot(foreign_spark, messy_dir)
    location = str(tmp_path_factory.mktemp("warehouse"))
    for _ in range(2):
        build_warehouse(
            foreign_spark,
            snapshot.path("raw_videos"),
            location,
            DEFAULT_AS_OF,
            snapshot.path("video_categories"),
        )
    return Warehouse(foreign_spark, location)


@pytest.mark.parametrize(
    "model", [name for name, layout in MODEL_LAYOUTS.items() if layout.sort_by]
)
def test_tables_are_sorted_within_and_across_files(built, model):
    sort_keys = list(MODEL_LAYOUTS[model].sort_by)
    stored_rows = [
        tuple(row.values())
        for file in sorted(built.read(model).inputFiles())
        for row in pq.ParquetFile(urlparse(file).path)
        .read(sort_keys)
        .select(sort_keys)
        .to_pylist()
    ]
    assert stored_rows == collect_sorted(built.read(model), *sort_keys)


@pytest.mark.parametrize("model", MODEL_LAYOUTS)
def test_every_table_and_column_has_description(built, model):
    built.create_views()
    assert Table(built.spark, f"{built.location}/{model}").description
    assert all(
        column["comment"] for column in built.spark.sql(f"DESCRIBE {model}").collect()
    )


def test_time_range_read_prunes_month_partitions(built):
    df = built.read_clean_videos(datetime(2026, 2, 2), datetime(2026, 4, 1))
    assert {file.split("/")[-2] for file in df.inputFiles()} == {
        "ym=202602",
        "ym=202603",
    }
    range_filter = "published_at >= TIMESTAMP_NTZ '2026-02-02' AND published_at < TIMESTAMP_NTZ '2026-04-01'"
    assert collect_sorted(df, "video_id") == collect_sorted(
        built.read("clean_videos").filter(range_filter), "video_id"
    )


def test_reload_month_leaves_other_partitions_unchanged(spark, tmp_path):
    march = datetime(2026, 3, 31, 23, 59)
    april = datetime(2026, 4, 1)
    existing_rows = [video("a", published_at=march), video("b", published_at=april)]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.build_clean_videos(make_df(spark, "raw_videos", existing_rows))
    march_files = warehouse.read_clean_videos(march, april).inputFiles()

    new_rows = [
        video("c", published_at=march),
        video("d"),
        video("e", published_at=datetime(2026, 5, 1)),
    ]
    source_path = write_rows(
        tmp_path / "videos.parquet", "raw_videos", existing_rows + new_rows
    )
    for _ in range(2):
        reload_month(spark, source_path, warehouse.location, date(2026, 4, 15))
        assert collect_sorted(warehouse.read("clean_videos"), "video_id") == [
            ("a",),
            ("b",),
            ("d",),
        ]
    assert warehouse.read_clean_videos(march, april).inputFiles() == march_files


def test_incremental_mart_matches_full_rebuild_after_replays_and_interruptions(
    spark, messy, messy_dir, tmp_path
):
    videos_path = (
        Snapshot(spark, messy_dir).fork("raw_videos", str(tmp_path / "videos")).location
    )
    mart_path = str(tmp_path / "mart")
    update_channel_days(spark, videos_path, mart_path)
    pending = sorted(messy["video_fetches"], key=lambda row: row["fetch_id"])
    for i, batch in enumerate(
        [pending[:30], pending[:30], pending[20:90], pending[90:]]
    ):
        store_waiting_videos(
            spark,
            write_rows(tmp_path / f"{i}.parquet", "video_fetches", batch),
            videos_path,
        )
        run_with_interruptions(
            lambda: update_channel_days(spark, videos_path, mart_path), iter([0, 1])
        )
    expected = run_sql(load_expected_sql("incremental_channel_mart"), messy_dir)
    assert_same_table(incremental.read_mart(Table(spark, mart_path)), expected)


def test_late_video_rewrites_only_its_date_partition_in_incremental_mart(
    spark, tmp_path
):
    videos_table = Table(spark, str(tmp_path / "videos"))
    mart_path = str(tmp_path / "mart")
    for batch in [
        [video(str(day), published_at=at(days=day)) for day in range(5)],
        [video("late")],
    ]:
        videos_table.append(make_df(spark, "raw_videos", batch))
        update_channel_days(spark, videos_table.location, mart_path)
    added, removed = (
        collect_sorted(df, "published_date", "videos_count")
        for df in Table(spark, mart_path).changes_since(1)
    )
    assert (added, removed) == ([(NOON.date(), 2)], [(NOON.date(), 1)])


def test_duplicate_model_row_fails_reconciliation_for_its_date(spark, tmp_path):
    videos_path = write_rows(
        tmp_path / "videos.parquet",
        "raw_videos",
        [video("a"), video("b", published_at=at(days=1))],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    build_warehouse(spark, videos_path, warehouse.location, NOON)
    assert collect_sorted(
        reconcile_warehouse(spark, videos_path, warehouse.location), "balanced"
    ) == [(True,), (True,)]
    warehouse.table("channel_daily").append(
        warehouse.read("channel_daily").filter("published_date = '2026-04-21'")
    )
    with pytest.raises(DataTestsFailed, match="on 1 days, from 2026-04-21"):
        reconcile_warehouse(spark, videos_path, warehouse.location)


def test_model_options(spark):
    payload = '{"topicCategories": ["https://h.example/a"]}'
    raw_df = make_df(
        spark,
        "raw_videos",
        [video("a", category_id="0", like_count=500, raw_payload=payload)],
    )
    clean_df = clean_videos(raw_df, payload_topics="$.topicCategories")
    categories_df = read_lookup(spark, None)
    rising_df = marts.rising_videos(
        clean_df, categories_df, NOON, min_likes=100, unmatched=""
    )
    assert collect_sorted(clean_df, "topic_domains") == [(["h.example"],)]
    assert collect_sorted(rising_df, "category_name", "popularity_tier_day_1") == [
        ("", "popular")
    ]
    assert collect_sorted(
        marts.category_daily(clean_df, categories_df, unmatched=""), "category_name"
    ) == [("",)]
