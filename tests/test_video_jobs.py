"""Test the daily video load and backfill jobs."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from reelmart.ingest import search
from reelmart.ingest.quarantine import Quarantine
from reelmart.plans.backfill import backfill_videos, read_completed_runs
from reelmart.plans.runs import RunSelection
from reelmart.plans.video_load import (
    VideoLoadResult,
    load_videos,
    repair_videos,
    store_waiting_videos,
)
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Table
from tests.building import (
    NOON,
    at,
    detail_item,
    make_df,
    response,
    search_item,
    video,
    write_rows,
    write_snapshot,
)
from tests.comparing import collect_sorted
from tests.stopping import Stopped, run_with_interruptions, stop_after

# Synthetic responses; the truncated body and the count containing a comma are intentionally malformed.
SEARCH_RESPONSES = [
    response(
        1,
        [
            search_item(video_id)
            for video_id in ["full", "bare", "bad", "unasked", None]
        ],
    ),
    response(
        2,
        [search_item("full", title="Seen again"), search_item("bad")],
        run_id=2,
        fetched_at=at(days=1),
    ),
    response(3, body='{"items": [{"id'),
]
DETAIL_RESPONSES = [
    response(
        1,
        [detail_item("full", viewCount="1"), detail_item("bad", likeCount="1,204")],
        requested_ids="full,bad",
    ),
    response(2, [detail_item("full", viewCount="7")], requested_ids="full,bare"),
    response(
        3, [detail_item("bad", viewCount="9")], requested_ids="full,bad", run_id=2
    ),
    response(4, [detail_item("unasked")], requested_ids="unasked", http_status=500),
]
EXPECTED_LOADED_ROWS = [
    ("bad", 9, "10", at(days=1)),
    ("bare", 0, None, NOON),
    ("full", 7, "10", NOON),
]


@pytest.fixture
def load(spark, tmp_path):
    def run_load(searches=SEARCH_RESPONSES, details=DETAIL_RESPONSES, **options):
        snapshot = Snapshot(
            spark,
            write_snapshot(
                tmp_path / "landed", search_pages=searches, detail_pages=details
            ),
        )
        input_paths = map(snapshot.path, ["search_pages", "detail_pages"])
        return load_videos(
            spark,
            *input_paths,
            str(tmp_path / "videos"),
            str(tmp_path / "quarantine"),
            **options,
        )

    return run_load


def assert_loaded(spark, root):
    videos_df = Table(spark, str(root / "videos")).read()
    quarantine = Quarantine(spark, str(root / "quarantine"))
    assert (
        collect_sorted(videos_df, "video_id", "view_count", "category_id", "load_ts")
        == EXPECTED_LOADED_ROWS
    )
    quarantined_rows = collect_sorted(
        quarantine.table("held_videos").read(), "run_id", "video_id", "reason"
    )
    assert quarantined_rows == [(1, "bad", "bad_count"), (1, "unasked", "no_answer")]
    unusable_rows = collect_sorted(
        quarantine.table("unusable_responses").read(), "source", "response_id", "reason"
    )
    assert unusable_rows == [("detail", 4, "http_error"), ("search", 3, "bad_body")]


def test_load_creates_table_and_is_idempotent(spark, tmp_path, load):
    assert load() == VideoLoadResult(inserted=3, held=2, unusable_responses=2)
    version = Table(spark, str(tmp_path / "videos")).version
    assert load() == load([], []) == VideoLoadResult(0, 0, 0)
    assert Table(spark, str(tmp_path / "videos")).version == version
    assert_loaded(spark, tmp_path)


def test_load_recovers_from_interruption_at_every_commit(spark, tmp_path, load):
    assert run_with_interruptions(load) >= 3
    assert_loaded(spark, tmp_path)


def test_pending_videos_are_deduplicated_by_earliest_fetch(spark, tmp_path):
    pending = [
        video("a", fetch_id=2, load_ts=at(days=-1)),
        *[video("a", fetch_id=1, view_count=None)] * 2,
    ]
    source = write_rows(tmp_path / "fetches.parquet", "video_fetches", pending)
    target = str(tmp_path / "videos")
    assert [store_waiting_videos(spark, source, target) for _ in range(2)] == [1, 0]
    assert collect_sorted(Table(spark, target).read(), "video_id", "view_count") == [
        ("a", None)
    ]


def test_constraint_violations_are_quarantined_once_without_blocking_valid_rows(
    spark, tmp_path
):
    pending = [
        video(None, fetch_id=1),
        video("a", fetch_id=2, raw_payload="{"),
        video("a", fetch_id=3),
    ]
    source = write_rows(tmp_path / "fetches.parquet", "video_fetches", pending * 2)
    target = str(tmp_path / "videos")
    assert [
        store_waiting_videos(spark, source, target, check_json=True) for _ in range(2)
    ] == [1, 0]
    assert collect_sorted(Table(spark, target).read(), "video_id", "raw_payload") == [
        ("a", None)
    ]
    rejected_df = (
        Quarantine(spark, f"{target}_quarantine").table("rejected_video_rows").read()
    )
    assert collect_sorted(rejected_df, "fetch_id", "violations") == [
        (1, ["id_missing"]),
        (2, ["payload_not_json"]),
    ]


def test_load_processes_only_selected_run(spark, tmp_path, load):
    assert load(runs=RunSelection(run_id=2)) == VideoLoadResult(
        inserted=2, held=0, unusable_responses=0
    )
    stored_rows = collect_sorted(
        Table(spark, str(tmp_path / "videos")).read(), "video_id", "title"
    )
    assert stored_rows == [("bad", "A title"), ("full", "Seen again")]


def test_date_range_selection_pushes_down_run_id_filter(spark, tmp_path, capsys):
    runs = [
        {"run_id": run_id, "job": "videos", "logical_ts": at(days=run_id % 2)}
        for run_id in range(1, 7)
    ]
    pages = [response(run_id, run_id=run_id) for run_id in range(1, 7)]
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, load_runs=runs, search_pages=pages)
    )
    selected_df = RunSelection(
        snapshot.path("load_runs"), first_day=date(2026, 4, 21)
    ).own(snapshot["search_pages"])
    assert collect_sorted(selected_df, "run_id") == [(1,), (3,), (5,)]
    selected_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(run_id,1), LessThanOrEqual(run_id,5)"
        in capsys.readouterr().out
    )


def test_late_retry_updates_quarantine_record(spark, tmp_path, load):
    load()
    retry = response(5, requested_ids="unasked", fetched_at=at(hours=2))
    assert load(details=[*DETAIL_RESPONSES, retry]) == VideoLoadResult(
        inserted=1, held=0, unusable_responses=0
    )
    df = (
        Quarantine(spark, str(tmp_path / "quarantine"))
        .table("unusable_responses")
        .read()
    )
    assert collect_sorted(df, "source", "attempts", "answered_at") == [
        ("detail", 2, at(hours=2)),
        ("search", 2, NOON),
    ]


def test_repair_reports_counts_and_is_idempotent(spark, tmp_path):
    payload = json.dumps(
        search_item("a", title=" Kept ", publishedAt="2026-02-30T00:00:00Z")
    )
    placeholder = {"view_count": 0, "duration_raw": "PT0S", "category_id": None}
    existing = [
        video("a", title=None, published_at=None, raw_payload=payload),
        video("b", **placeholder),
        video("c"),
    ]
    candidates = [
        placeholder,
        {"view_count": -1},
        {"view_count": 7, "title": "Other"},
        {"view_count": 8},
    ]
    fetches = [
        video(video_id, fetch_id=i, **fields)
        for video_id in "bc"
        for i, fields in enumerate(candidates)
    ]
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, raw_videos=existing, video_fetches=fetches)
    )
    table = snapshot.fork("raw_videos", str(tmp_path / "videos"))

    def run_repair():
        return collect_sorted(
            repair_videos(
                spark,
                snapshot.path("video_fetches"),
                table.location,
                str(tmp_path / "log"),
            )
        )

    with stop_after(1), pytest.raises(Stopped):
        run_repair()
    assert table.reopened().version == table.version
    assert [run_repair(), run_repair()] == [[(0, 0, 1, 1)], [(0, 0, 0, 0)]]
    repaired_rows = collect_sorted(
        table.reopened().read(), "video_id", "title", "published_at", "view_count"
    )
    assert repaired_rows == [
        ("a", " Kept ", None, 100),
        ("b", "A title", NOON, 7),
        ("c", "A title", NOON, 100),
    ]


@pytest.mark.parametrize("landed_first", [[], [1]])
def test_reprocessing_queued_or_partially_landed_run_matches_fresh_backfill(
    spark, tmp_path, landed_first
):
    runs = [
        {"run_id": run_id, "job": "videos", "logical_ts": at(days=run_id)}
        for run_id in (0, 1, 2)
    ]

    def run_backfill(searches, details):
        landing_dir = write_snapshot(
            tmp_path / "landed",
            load_runs=runs,
            search_pages=searches,
            detail_pages=details,
        )
        inputs = map(
            Snapshot(spark, landing_dir).path,
            ["load_runs", "search_pages", "detail_pages"],
        )
        options = {"days_per_step": 1, "quarantine": str(tmp_path / "quarantine")}
        return collect_sorted(
            backfill_videos(spark, *inputs, str(tmp_path / "videos"), **options).drop(
                "logical_ts"
            )
        )

    def filter_initial_pages(pages):
        return [
            page
            for page in pages
            if page["run_id"] == 2 or page["response_id"] in landed_first
        ]

    run_backfill(
        filter_initial_pages(SEARCH_RESPONSES), filter_initial_pages(DETAIL_RESPONSES)
    )
    assert run_backfill(SEARCH_RESPONSES, DETAIL_RESPONSES) == [
        (0, 0, 0, 0, 0, 0),
        (1, 4, 2, 2, 0, 2),
        (2, 2, 0, 1, 1, 3),
    ]
    assert_loaded(spark, tmp_path)


def replay_runs(snapshot):
    """Replay video runs in order in plain Python, returning row counts per run and each video's stored view count."""

    def iter_valid_responses(name, run_id):
        rows = pq.read_table(
            snapshot.path(name),
            filters=[("run_id", "=", run_id), ("http_status", "=", 200)],
        ).to_pylist()
        for row in sorted(
            rows, key=lambda row: (row["fetched_at"], row["response_id"])
        ):
            try:
                yield row, json.loads(row["body"] or "").get("items", [])
            except ValueError:
                continue

    runs = pq.read_table(
        snapshot.path("load_runs"), filters=[("job", "=", "videos")]
    ).to_pylist()
    run_counts, view_counts = [], {}
    for _, run_id in sorted((run["logical_ts"], run["run_id"]) for run in runs):
        detail_responses = list(iter_valid_responses("detail_pages", run_id))
        requested_ids = {
            video_id
            for row, _ in detail_responses
            for video_id in row["requested_ids"].split(",")
        }
        stats_by_id = {
            item["id"]: item.get("statistics", {})
            for _, items in detail_responses
            for item in items
        }
        found_ids = {
            item["id"].get("videoId")
            for _, items in iter_valid_responses("search_pages", run_id)
            for item in items
        }
        previous_row_count = len(view_counts)
        for video_id in found_ids & requested_ids:
            if all(
                value.isdigit() and int(value) < 2**63
                for value in stats_by_id.get(video_id, {}).values()
            ):
                view_counts.setdefault(
                    video_id, int(stats_by_id.get(video_id, {}).get("viewCount", 0))
                )
        run_counts.append(
            (run_id, len(view_counts) - previous_row_count, len(view_counts))
        )
    return sorted(run_counts), sorted(view_counts.items())


def test_repeatedly_interrupted_backfill_matches_sequential_replay(
    spark, sample_dir, tmp_path
):
    snapshot = Snapshot(spark, sample_dir)
    location = str(tmp_path / "videos")

    def run_backfill(**options):
        inputs = map(snapshot.path, ["load_runs", "search_pages", "detail_pages"])
        return backfill_videos(spark, *inputs, location, **options)

    initial_runs_df = run_backfill(last_day=date(2026, 4, 18))
    assert max(row["logical_ts"] for row in initial_runs_df.collect()).date() == date(
        2026, 4, 18
    )
    assert run_with_interruptions(lambda: run_backfill(days_per_step=5)) >= 1

    expected_run_counts, expected_view_counts = replay_runs(snapshot)
    table = Table(spark, location)
    assert (
        collect_sorted(
            read_completed_runs(table), "run_id", "videos_inserted", "table_rows"
        )
        == expected_run_counts
    )
    assert (
        collect_sorted(table.read(), "video_id", "view_count") == expected_view_counts
    )
    assert collect_sorted(run_backfill()) == collect_sorted(read_completed_runs(table))
    assert table.reopened().version == table.version


def test_search_window_of_future_dated_run_begins_day_before_start_time(spark):
    videos_df = make_df(
        spark,
        "raw_videos",
        [video(str(day), published_at=at(days=day, hours=-12)) for day in range(-2, 2)],
    )
    assert collect_sorted(
        search.filter_search_window(videos_df, NOON, started_at=NOON), "video_id"
    ) == [("0",), ("1",)]
    future_run_df = search.filter_search_window(
        videos_df, at(days=5), started_at=NOON, before=at(hours=12)
    )
    assert collect_sorted(future_run_df, "video_id") == [("-1",), ("0",)]


@pytest.mark.parametrize("pages_per_row", [0, 1000])
def test_pagination_results_match_with_and_without_pruning(spark, pages_per_row):
    def make_page(run_id, token, next_token, num_videos):
        body = json.dumps(
            {"items": [search_item("a")] * num_videos, "nextPageToken": next_token}
        )
        return {"run_id": run_id, "page_token": token, "body": body}

    pages = [
        *(make_page(1, f"p{i}" if i else None, f"p{i + 1}", 1) for i in range(200)),
        *(make_page(2, token, "again", 50) for token in [None, "again"]),
        *(
            make_page(3, None, "last", 2),
            make_page(3, "last", "", 1),
            make_page(3, "astray", None, 9),
        ),
        *(make_page(4, None, "last", 2), make_page(4, "last", None, 0)),
        make_page(5, None, "never sent", 2),
        make_page(6, "no first page", None, 2),
    ]
    pages_df = make_df(
        spark, "search_pages", [response(i, **fields) for i, fields in enumerate(pages)]
    )
    assert collect_sorted(search.follow_pagination(pages_df, pages_per_row)) == [
        (1, "capped", 50, 50, 50),
        (2, "capped", 40, 2000, 2000),
        (3, "complete", 2, 3, 3),
        (4, "empty", 2, 2, 0),
        (5, "broken", 1, 2, 0),
        (6, "broken", 0, 0, 0),
    ]
