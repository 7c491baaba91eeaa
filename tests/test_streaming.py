"""Test that each streaming job's final output matches a batch SQL query over the full input.

Input rows arrive out of order, across several files and with duplicates. The job is restarted for every file and is
also interrupted after each commit, so that partially processed micro-batches are replayed.
"""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.expected_sql import load_expected_sql
from reelmart.ingest.quarantine import Quarantine
from reelmart.models.incremental import read_mart
from reelmart.plans.channel_upkeep import monitor_channels
from reelmart.plans.video_load import load_videos
from reelmart.sources.snapshot import Snapshot
from reelmart.sources.tables import Table
from reelmart.streaming import channels
from reelmart.streaming.responses import enrich_search_results, watch_response_health
from reelmart.streaming.runner import StreamConfig
from reelmart.streaming.videos import (
    ingest_videos,
    maintain_category_mart,
    raise_tier_alerts,
)
from tests.building import (
    at,
    channel,
    detail_item,
    make_df,
    response,
    search_item,
    video,
    write_rows,
)
from tests.comparing import assert_same_table, collect_sorted, run_sql
from tests.stopping import run_with_interruptions

NUM_DELIVERIES = 3


class StreamingTestEnv:
    """Manage the landing directories and tables under a test's temporary directory."""

    def __init__(self, spark, folder, messy, messy_dir):
        self.spark = spark
        self.folder = folder
        self.messy = messy
        self.messy_dir = messy_dir
        self.feed = StreamConfig(checkpoint=self["checkpoint"], buckets=8)

    def __getitem__(self, name):
        return str(self.folder / name)

    def land(self, name, file_index, rows):
        temp_path = self.folder / name / f"_{file_index}.parquet"
        write_rows(temp_path, name, rows)
        temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))

    def deliver(self, source_names, start_query):
        for file_index in range(NUM_DELIVERIES):
            for name in source_names:
                self.land(
                    name, file_index, self.messy[name][file_index::NUM_DELIVERIES]
                )
            run_with_interruptions(lambda: start_query().awaitTermination())

    def table(self, name):
        return Table(self.spark, self[name])

    def assert_like_sql(self, actual_df, query_name):
        assert_same_table(
            actual_df, run_sql(load_expected_sql(query_name), self.messy_dir)
        )


@pytest.fixture
def site(spark, tmp_path, messy, messy_dir):
    return StreamingTestEnv(spark, tmp_path, messy, messy_dir)


def test_video_ingest(spark, site, messy_dir):
    Snapshot(spark, messy_dir).fork("raw_videos", site["videos"])
    site.deliver(
        ["video_fetches"],
        lambda: ingest_videos(spark, site["video_fetches"], site["videos"], site.feed),
    )
    site.assert_like_sql(site.table("videos").read(), "stream_video_ingest")


def test_daily_load_and_stream_can_share_a_table(spark, site):
    site.land("video_fetches", 0, [video("streamed", fetch_id=1)])
    site.land(
        "search_pages",
        0,
        [response(1, [search_item("streamed"), search_item("loaded")])],
    )
    site.land("detail_pages", 0, [response(1, requested_ids="streamed,loaded")])
    ingest_videos(
        spark, site["video_fetches"], site["videos"], site.feed
    ).awaitTermination()
    load_videos(
        spark,
        site["search_pages"],
        site["detail_pages"],
        site["videos"],
        site["quarantine"],
    )
    assert collect_sorted(site.table("videos").read(), "video_id", "fetch_id") == [
        ("loaded", None),
        ("streamed", 1),
    ]


def test_channel_upsert(spark, site, messy_dir):
    def start_query():
        return channels.upsert_channels(
            spark,
            site["channel_fetches"],
            site["channels"],
            site["quarantine"],
            site.feed,
        )

    site.deliver(["channel_fetches"], start_query)
    site.assert_like_sql(
        channels.read_current_channels(spark, site["channels"]), "stream_channel_upsert"
    )
    rejected_sql = f"SELECT * EXCLUDE (accepted) FROM ({load_expected_sql('conform_channels')}) WHERE NOT accepted"
    quarantined_df = (
        Quarantine(spark, site["quarantine"]).table("rejected_channel_rows").read()
    )
    assert_same_table(quarantined_df, run_sql(rejected_sql, messy_dir))


def test_small_upsert_keeps_one_row_per_channel_and_rewrites_few_buckets(spark, site):
    initial_rows = [channel(f"UC{i}", fetch_id=i) for i in range(100)]
    for file_index, rows in enumerate(
        [initial_rows, [channel("UC7", fetch_id=100, load_ts=at(days=1))]]
    ):
        site.land("channel_fetches", file_index, rows)
        locations = [
            site[name] for name in ("channel_fetches", "channels", "quarantine")
        ]
        channels.upsert_channels(spark, *locations, site.feed).awaitTermination()
    assert collect_sorted(
        monitor_channels(spark, site["channels"]), "total_channels", "last_updated"
    ) == [(100, at(days=1))]
    assert site.table("channels").changes_since(1)[1].count() < 25


def test_videos_missing_id_or_load_timestamp_are_quarantined(spark, site):
    rows = [
        video(None, fetch_id=1),
        video("a", fetch_id=2, load_ts=None),
        video("a", fetch_id=3),
    ]
    site.land("video_fetches", 0, rows)
    ingest_videos(
        spark, site["video_fetches"], site["videos"], site.feed, site["quarantine"]
    ).awaitTermination()
    assert collect_sorted(site.table("videos").read(), "video_id", "fetch_id") == [
        ("a", 3)
    ]
    rejected_df = (
        Quarantine(spark, site["quarantine"]).table("rejected_video_rows").read()
    )
    assert collect_sorted(rejected_df, "fetch_id", "violations") == [
        (1, ["id_missing"]),
        (2, ["load_ts_missing"]),
    ]


def test_stream_fails_with_error_naming_missing_column(spark, site):
    site.land("video_fetches", 0, [video("a", fetch_id=1)])
    ingest_videos(
        spark, site["video_fetches"], site["videos"], site.feed
    ).awaitTermination()
    missing_column_df = make_df(spark, "video_fetches", [video("b", fetch_id=2)]).drop(
        "view_count"
    )
    missing_column_df.write.parquet(site["video_fetches"], mode="append")
    with pytest.raises(
        StreamingQueryException, match="lacks the declared columns: view_count"
    ):
        ingest_videos(
            spark, site["video_fetches"], site["videos"], site.feed
        ).awaitTermination()
    assert collect_sorted(site.table("videos").read(), "video_id") == [("a",)]


def test_lookup_update_renames_category_of_existing_videos(spark, site):
    for i, category_name in enumerate(["Old", "New"]):
        site.land(
            "video_categories",
            i,
            [{"line_no": i, "category_id": "10", "category_name": category_name}],
        )
        site.land("video_fetches", i, [video(category_name, fetch_id=i)])
        locations = [site[name] for name in ("video_fetches", "mart", "state")]
        maintain_category_mart(
            spark, *locations, site.feed, site["video_categories"]
        ).awaitTermination()
    assert collect_sorted(
        read_mart(site.table("mart")), "category_name", "video_count"
    ) == [("New", 2)]


def test_category_mart_matches_sql_before_and_after_checkpoint_loss(
    spark, site, messy_dir
):
    def start_query(config):
        lookup_path = Snapshot(spark, messy_dir).path("video_categories")
        return maintain_category_mart(
            spark,
            site["video_fetches"],
            site["mart"],
            site["state"],
            config,
            lookup_path,
        )

    site.deliver(["video_fetches"], lambda: start_query(site.feed))
    site.assert_like_sql(read_mart(site.table("mart")), "stream_category_daily")
    start_query(
        StreamConfig(site["another checkpoint"], files_per_batch=2)
    ).awaitTermination()
    site.assert_like_sql(read_mart(site.table("mart")), "stream_category_daily")


def test_out_of_order_fetch_retracts_later_fetch_from_aggregates(spark, site):
    site.land(
        "video_fetches",
        0,
        [video("a", fetch_id=9), video("b", fetch_id=8, published_at=at(days=-40))],
    )
    config = StreamConfig(site["checkpoint"], interval="100 milliseconds")
    query = maintain_category_mart(
        spark, site["video_fetches"], site["mart"], site["state"], config
    )
    try:
        query.processAllAvailable()
        site.land(
            "video_fetches",
            1,
            [video("a", fetch_id=1, like_count=None), video("b", fetch_id=2, title="")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    row_without_likes = (
        "Music",
        "Entertainment",
        date(2026, 4, 20),
        1,
        100,
        None,
        None,
        None,
    )
    assert collect_sorted(read_mart(site.table("mart"))) == [row_without_likes]


def test_tier_alerts(spark, site):
    site.deliver(
        ["video_fetches"],
        lambda: raise_tier_alerts(
            spark, site["video_fetches"], site["alerts"], site.feed
        ),
    )
    site.assert_like_sql(site.table("alerts").read(), "stream_tier_alerts")


def test_search_enrichment(spark, site):
    source_names = ["search_pages", "detail_pages"]
    locations = [site[name] for name in [*source_names, "enriched", "details"]]
    site.deliver(
        source_names, lambda: enrich_search_results(spark, *locations, site.feed)
    )
    site.assert_like_sql(
        site.table("enriched").read().drop("fetched_at"), "stream_search_enrich"
    )


def test_late_details_fetched_before_search_do_not_overwrite_newer_match(spark, site):
    locations = [
        site[name] for name in ["search_pages", "detail_pages", "enriched", "details"]
    ]
    site.land(
        "search_pages", 0, [response(1, [search_item("a")], fetched_at=at(minutes=50))]
    )
    for i, minutes in enumerate([90, 0]):
        detail_response = response(
            i,
            [detail_item("a", viewCount=str(minutes))],
            fetched_at=at(minutes=minutes),
        )
        site.land("detail_pages", i, [detail_response])
        enrich_search_results(spark, *locations, site.feed).awaitTermination()
        assert collect_sorted(
            site.table("enriched").read(), "matched", "view_count"
        ) == [(True, 90)]


def test_late_detail_rewrites_only_its_date_partition(spark, site):
    locations = [
        site[name] for name in ["search_pages", "detail_pages", "enriched", "details"]
    ]
    site.land(
        "search_pages",
        0,
        [
            response(day, [search_item("a")] * 3, fetched_at=at(days=day))
            for day in range(5)
        ],
    )
    for file_index, detail_responses in enumerate(
        [[], [response(1, [detail_item("a")], fetched_at=at(days=2))]]
    ):
        site.land("detail_pages", file_index, detail_responses)
        enrich_search_results(spark, *locations, site.feed).awaitTermination()
    added_df, removed_df = site.table("enriched").changes_since(1)
    assert collect_sorted(added_df, "response_id", "matched") == [(2, True)] * 3
    assert collect_sorted(removed_df, "response_id", "matched") == [(2, False)] * 3


def test_response_health(spark, site):
    source_names = ["search_pages", "detail_pages", "channel_pages"]
    locations = [site[name] for name in [*source_names, "health", "outcomes"]]
    site.deliver(
        source_names, lambda: watch_response_health(spark, *locations, site.feed)
    )
    site.assert_like_sql(site.table("health").read(), "stream_response_health")
