"""Tests for the weekly channel refresh, the upsert of pending rows and the retention job."""

import pytest

from reelmart.ingest.quarantine import Quarantine
from reelmart.plans.channel_refresh import refresh_channels, store_waiting_channels
from reelmart.plans.channel_upkeep import clean_up_channels, monitor_channels
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Table
from tests.building import NOON, at, channel, response, video, write_snapshot
from tests.comparing import collect_sorted
from tests.stopping import Stopped, run_with_interruptions, stop_after


def make_channel_item(channel_id, title):
    return {"id": channel_id, "snippet": {"title": title}}


def test_refresh_creates_table_and_reports_failures(spark, tmp_path, caplog):
    pages = [
        response(
            1,
            [
                make_channel_item("UCa", " First "),
                make_channel_item("UCb", " "),
                make_channel_item("UCa", "Tied"),
            ],
            requested_ids="UCa,UCb,UCc",
        ),
        response(2, requested_ids="UCd", batch_no=2, http_status=503),
    ]
    videos = [video(str(i), channel_id=f"UC{i:03d}") for i in range(320)] + [
        video("x", channel_id=" ")
    ]
    snapshot = Snapshot(
        spark,
        write_snapshot(tmp_path / "landed", channel_pages=pages, raw_videos=videos),
    )
    table_path, quarantine_path, reports_path = (
        str(tmp_path / name) for name in ("channels", "quarantine", "reports")
    )

    def refresh():
        return refresh_channels(
            spark,
            snapshot.path("channel_pages"),
            snapshot.path("raw_videos"),
            table_path,
            quarantine_path,
            reports_path,
        )

    with stop_after(3), pytest.raises(Stopped):
        refresh()
    result = refresh()
    assert collect_sorted(result.worklist, "batch_no", "id_count") == [
        (batch_no, 50) for batch_no in range(1, 7)
    ]
    assert collect_sorted(result.failed_batches) == [
        (1, 2, 1, 503, 1, "request_failed")
    ]
    assert collect_sorted(result.report) == [(1, 4, 1, 1, 25.0, True, False)]
    assert "under 80%" in caplog.text

    assert collect_sorted(refresh().report) == collect_sorted(result.report)
    assert collect_sorted(Table(spark, table_path).read()) == [
        ("UCa", "First", "", None, None, 0, 0, 0, NOON)
    ]
    rejected_df = (
        Quarantine(spark, quarantine_path).table("rejected_channel_items").read()
    )
    assert collect_sorted(rejected_df, "channel_id", "verdict") == [("UCb", "no_name")]


def test_late_retry_clears_run_alerts(spark, tmp_path, caplog):
    pages = [
        response(1, requested_ids="UCa", http_status=503),
        response(2, [make_channel_item("UCa", "A")], requested_ids="UCa"),
    ]

    def refresh(landed_pages):
        snapshot = Snapshot(
            spark, write_snapshot(tmp_path / "landed", channel_pages=landed_pages)
        )
        output_paths = [
            str(tmp_path / name) for name in ("channels", "quarantine", "reports")
        ]
        report_df = refresh_channels(
            spark,
            snapshot.path("channel_pages"),
            snapshot.path("raw_videos"),
            *output_paths,
        ).report
        return collect_sorted(report_df), Table(spark, output_paths[0]).version

    assert refresh(pages[:1]) == ([(1, 1, 0, 0, 0.0, True, True)], 1)
    assert "processed no channel" in caplog.text
    assert refresh(pages) == refresh(pages) == ([(1, 1, 1, 1, 100.0, False, False)], 2)


def test_stalest_first_worklist_orders_refreshed_channels_last(spark, tmp_path):
    existing_channels = [
        channel("UCa", load_ts=at(days=-9)),
        channel("UCb", load_ts=at(days=-1)),
    ]
    videos = [
        video(channel_id, channel_id=channel_id) for channel_id in ("UCa", "UCb", "UCc")
    ]
    pages = [response(1, [make_channel_item("UCa", "Fresh")], requested_ids="UCa")]
    snapshot = Snapshot(
        spark,
        write_snapshot(
            tmp_path,
            channel_pages=pages,
            raw_videos=videos,
            raw_channels=existing_channels,
        ),
    )
    output_paths = [
        snapshot.fork("raw_channels", f"{tmp_path}/channels").location,
        f"{tmp_path}/held",
        f"{tmp_path}/reports",
    ]
    result = refresh_channels(
        spark,
        snapshot.path("channel_pages"),
        snapshot.path("raw_videos"),
        *output_paths,
        stalest_first=True,
    )
    assert collect_sorted(result.worklist) == [(1, 3, "UCc,UCb,UCa")]
    assert collect_sorted(monitor_channels(spark, output_paths[0])) == [
        (2, 0, 0, NOON, 0.0)
    ]


def test_upsert_is_idempotent_across_interruptions_and_reruns(
    spark, messy_dir, tmp_path
):
    snapshot = Snapshot(spark, messy_dir)

    def upsert(name):
        table = snapshot.fork("raw_channels", str(tmp_path / name))
        quarantine_path = str(tmp_path / f"{name}-quarantine")
        store_waiting_channels(
            spark, snapshot.path("channel_fetches"), table.location, quarantine_path
        )
        rejected_table = Quarantine(spark, quarantine_path).table(
            "rejected_channel_rows"
        )
        return collect_sorted(table.reopened().read()), collect_sorted(
            rejected_table.read()
        )

    assert run_with_interruptions(lambda: upsert("stopped"), iter([1, 1, 2])) == 2
    assert upsert("stopped") == upsert("smooth")


def test_cleanup_deletes_exactly_the_expired_channels(spark, tmp_path):
    cutoff = at(days=-30)
    before_cutoff = at(days=-30, microseconds=-1)
    stale_channels = [
        channel(channel_id, load_ts=before_cutoff)
        for channel_id in ("UCidle", "UCold", "UCfuture", "UCundated")
    ]
    videos = [
        video("a", channel_id="UCold", published_at=cutoff),
        video("b", channel_id="UCfuture", published_at=at(days=9)),
        video("c", channel_id="UCundated", published_at=None),
        video("d", channel_id=None),
    ]
    channels = [*stale_channels, channel("UCfresh", load_ts=cutoff)]
    snapshot = Snapshot(
        spark,
        write_snapshot(tmp_path / "stored", raw_channels=channels, raw_videos=videos),
    )
    table = snapshot.fork("raw_channels", str(tmp_path / "channels"))

    def clean_up():
        return clean_up_channels(
            spark, table.location, snapshot.path("raw_videos"), as_of=NOON, days=30
        )

    with stop_after(0), pytest.raises(Stopped):
        clean_up()
    assert table.reopened().read().count() == 5
    assert [clean_up(), clean_up()] == [3, 0]
    assert collect_sorted(table.reopened().read()) == collect_sorted(
        table.read().filter("channel_id IN ('UCfresh', 'UCfuture')")
    )
