"""Test that table writes are atomic and rewrite only the affected files."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.plans.housekeeping import adopt_files, compact_table, list_unused_folders
from reelmart.sources.commits import CommitLog, ConcurrentWriteError
from reelmart.sources.layout import TableLayout, by_hash, by_month
from reelmart.sources.sinks import (
    IncrementalAggregate,
    insert_if_absent,
    upsert_earliest,
    upsert,
)
from reelmart.sources.tables import Table
from tests.building import make_df, video, write_rows
from tests.comparing import collect_sorted
from tests.stopping import Stopped, stop_after

MARCH = datetime(2026, 3, 31, 23, 59)
MONTHLY_LAYOUT = TableLayout(partitioning=by_month("published_at"))
BUCKETED_LAYOUT = TableLayout(partitioning=by_hash("video_id", 10))


@pytest.fixture
def videos(spark):
    return lambda *rows: make_df(spark, "raw_videos", list(rows))


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "a table")


def ids(df):
    return [video_id for (video_id,) in collect_sorted(df, "video_id")]


def test_interrupted_write_leaves_table_unchanged(spark, videos, location):
    table = Table(spark, location).replace(videos(video("old")))
    with stop_after(0), pytest.raises(Stopped):
        table.replace(videos(video("new")))
    assert ids(table.reopened().read()) == ["old"]
    assert ids(table.reopened().replace(videos(video("new"))).read()) == ["new"]
    assert len(list_unused_folders(spark, location)) == 2


def test_second_concurrent_writer_is_rejected(spark, videos, location):
    first_writer = Table(spark, location).create(schemas.VIDEOS)
    second_writer = first_writer.reopened()
    assert insert_if_absent(first_writer, videos(video("a")), ["video_id"]) == 1
    with pytest.raises(ConcurrentWriteError):
        insert_if_absent(second_writer, videos(video("a")), ["video_id"])
    assert (
        insert_if_absent(second_writer.reopened(), videos(video("a")), ["video_id"])
        == 0
    )


def test_empty_append_is_noop(spark, videos, location):
    table = Table(spark, location).replace(videos(video("a")))
    assert table.append(videos()) == 0
    assert (table.reopened().version, table.unused_folders()) == (1, [])


def test_append_rejects_schema_mismatch(spark, videos, location):
    with pytest.raises(ValueError, match="has the columns"):
        Table(spark, location).create(schemas.VIDEOS).append(
            videos(video("a")).drop("title")
        )


def test_missing_table_and_non_table_directory_raise_clear_errors(
    spark, tmp_path, location
):
    with pytest.raises(FileNotFoundError):
        Table(spark, location).read()
    write_rows(tmp_path / "plain" / "part.parquet", "raw_videos", [video("a")])
    with pytest.raises(ValueError, match="no table"):
        Table(spark, str(tmp_path / "plain"))


def test_replace_partitions_overwrites_only_target_partitions(spark, videos, location):
    table = Table(spark, location, MONTHLY_LAYOUT).replace(
        videos(video("march", published_at=MARCH), video("april"))
    )
    march_files = table.read([202603]).inputFiles()
    table.replace_partitions(videos(video("later")), [202604])
    assert ids(table.read()) == ["later", "march"]
    assert table.read([202603]).inputFiles() == march_files
    with pytest.raises(ValueError, match="202603"):
        table.replace_partitions(videos(video("stray", published_at=MARCH)), [202604])
    Table(spark, location).append(videos(video("without layout")))
    assert ids(table.reopened().read([202604])) == ["later", "without layout"]


@pytest.mark.parametrize("layout", [BUCKETED_LAYOUT, MONTHLY_LAYOUT])
def test_upsert_rewrites_only_changed_partitions(spark, videos, location, layout):
    unchanged_row = video("untouched", published_at=MARCH)
    table = Table(spark, location, layout).replace(videos(unchanged_row))
    unchanged_files = set(table.read().inputFiles())
    table.append(videos(video("changed"), video("beside")))
    updates_df = videos(
        unchanged_row, video("changed", view_count=1), video("added", view_count=2)
    )
    assert [upsert(table, updates_df, ["video_id"]) for _ in range(2)] == [1, 0]
    stored_rows = collect_sorted(table.read(), "video_id", "view_count")
    assert stored_rows == [
        ("added", 2),
        ("beside", 100),
        ("changed", 1),
        ("untouched", 100),
    ]
    assert unchanged_files < set(table.read().inputFiles())
    assert table.version == 3


def test_imported_files_are_read_in_place_and_never_modified(
    spark, videos, tmp_path, location
):
    source_path = write_rows(
        tmp_path / "source.parquet", "raw_videos", [video("a"), video("b")]
    )
    adopt_files(spark, source_path, location)
    table = Table(spark, location)
    upsert(table, videos(video("a", view_count=1)), ["video_id"])
    assert collect_sorted(table.read(), "video_id", "view_count") == [
        ("a", 1),
        ("b", 100),
    ]
    assert collect_sorted(
        spark.read.parquet(source_path), "video_id", "view_count"
    ) == [("a", 100), ("b", 100)]
    with pytest.raises(FileExistsError):
        adopt_files(spark, source_path, location)


def test_upsert_earliest_is_append_only_for_in_order_batches(spark, location):
    table = Table(spark, location)
    for batch in [
        [video("a", fetch_id=1)],
        [video("a", fetch_id=2), video("b", fetch_id=3)],
    ]:
        upsert_earliest(
            table, make_df(spark, "video_fetches", batch), ["video_id"], "fetch_id"
        )
    added_df, removed_df = table.changes_since(1)
    assert (ids(added_df), ids(removed_df)) == (["b"], [])


def test_out_of_order_row_rewrites_only_its_bucket(spark, location):
    table = Table(spark, location, BUCKETED_LAYOUT)
    for batch in [
        [video(str(i), fetch_id=i) for i in range(500)],
        [video("7", fetch_id=-1)],
    ]:
        upsert_earliest(
            table, make_df(spark, "video_fetches", batch), ["video_id"], "fetch_id"
        )
    added_df, removed_df = table.changes_since(1)
    assert ids(added_df) == ids(removed_df) and len(ids(added_df)) < 80
    assert (
        table.read().count(),
        collect_sorted(added_df.filter("video_id = '7'"), "fetch_id"),
    ) == (500, [(-1,)])


def test_incremental_aggregate_handles_appends_upserts_and_compaction(
    spark, videos, tmp_path, location
):
    source = Table(spark, location)
    summary = Table(spark, str(tmp_path / "summary"), MONTHLY_LAYOUT)
    aggregate = IncrementalAggregate(
        ["published_at"],
        lambda df: df.groupBy("published_at").count(),
        row_count="count",
    )

    def refresh_and_collect():
        aggregate.catch_up(summary, source.reopened())
        return collect_sorted(
            summary.read().select(F.month(F.to_date("published_at")), "count")
        )

    source.append(videos(video("a", published_at=MARCH), video("b")))
    assert refresh_and_collect() == [(3, 1), (4, 1)]
    source.append(videos(video("c")))
    upsert(source, videos(video("a")), ["video_id"])
    assert refresh_and_collect() == refresh_and_collect() == [(4, 3)]
    compact_table(spark, location)
    source.reopened().append(videos(video("d")).coalesce(1))
    assert len(source.reopened().read().inputFiles()) == 2
    assert refresh_and_collect() == [(4, 4)]


def test_commit_log_returns_latest_version(spark, location):
    log = CommitLog(spark, location)
    for version in range(10):
        assert log.latest_version() == version
        log.add(version + 1, {})


def test_only_one_concurrent_commit_succeeds_per_version(spark, location):
    log = CommitLog(spark, location)
    for version in range(1, 11):
        with ThreadPoolExecutor(8) as pool:
            futures = [
                pool.submit(log.add, version, {"writer": writer}) for writer in range(8)
            ]
        successful_commits = [
            {"writer": writer}
            for writer, future in enumerate(futures)
            if not future.exception()
        ]
        assert successful_commits == [log.read(version)]
