"""Test reports on small synthetic datasets against hand-calculated results, covering ties, nulls and boundary values.

By default, a video is from channel UCa, in category 10, has 100 views and 10 likes, and was published at
noon on Monday 2026-04-20.
"""

import json
from datetime import date, timedelta

import pytest

from reelmart.catalog import QUERIES
from tests.building import (
    NOON,
    at,
    channel,
    detail_item,
    response,
    search_item,
    video,
    write_snapshot,
)
from tests.comparing import collect_sorted

MONDAY = NOON.date()


def get_date_at_offset(offset):
    return MONDAY + timedelta(offset)


def make_video_rows(*overrides):
    return [video(f"v{index:02}", **values) for index, values in enumerate(overrides)]


def make_fetch_rows(rows):
    return [{"fetch_id": fetch_id, **row} for fetch_id, row in enumerate(rows)]


def make_lookup_rows(*rows):
    columns = ("category_id", "category_name", "category_group")
    return [
        {"line_no": line_no, **dict(zip(columns, row))}
        for line_no, row in enumerate(rows)
    ]


def topics(*names):
    return {"topic_categories": json.dumps(names)}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted(
        QUERIES[query](spark, write_snapshot(tmp_path, **tables))
    )


def test_duration_formats(run):
    durations = [None, "PT18S", "P1M", "PT3M", "PT1H2M3S", "PT1M2147483648S"]
    assert run(
        "duration_formats",
        raw_videos=make_video_rows(*({"duration_raw": text} for text in durations)),
    ) == [
        ("v00", 0, 0.0, 0.0, 0.0, "0:00", "0s"),
        ("v01", 18, 0.3, 0.01, 0.0, "0:18", "18s"),
        ("v02", 60, 1.0, 0.02, 0.0, "1:00", "1m 0s"),
        ("v03", 180, 3.0, 0.05, 0.1, "3:00", "3m 0s"),
        ("v04", 3723, 62.05, 1.03, 1.0, "1:02:03", "1h 2m"),
        ("v05", 60, 1.0, 0.02, 0.0, "1:00", "1m 0s"),
    ]


def test_duration_band_report(run):
    rows = make_video_rows(
        {"duration_raw": "PT59S"},
        {"like_count": None},
        {"duration_raw": "PT1M", "has_caption": True, "view_count": 0},
        {"duration_raw": "PT30M", "like_count": None},
        {"view_count": -1},
    )
    assert run("duration_band_report", raw_videos=rows) == [
        (None, 0, 1, 100, None, None),
        ("Clips (1-5 мин)", 1, 1, 0, 10, None),
        ("Shorts (<1 мин)", 0, 2, 200, 10, 5.0),
    ]


def test_popularity_tier_report(run):
    rows = make_video_rows(
        {"like_count": None},
        {"like_count": 99, "dislike_count": 99},
        {"like_count": 100},
        {"like_count": 999, "view_count": 0},
        {"like_count": 1000, "category_id": None},
    )
    assert run("popularity_tier_report", raw_videos=rows) == [
        (None, "viral", 1, 1.0, 10.0, None),
        ("10", "good_start", 1, 0.25, 1.0, None),
        ("10", "normal", 2, 0.5, 0.99, 0.5),
        ("10", "popular", 1, 0.25, 0.0, None),
    ]


def test_top_videos_weekly(run):
    sunday = {"published_at": at(hours=-12, microseconds=-1)}
    rows = make_video_rows(
        *[{}] * 10, {"view_count": 101, "title": " Top "}, sunday, {"category_id": None}
    )
    assert run("top_videos_weekly", raw_videos=rows) == [
        ("10", get_date_at_offset(-7), 1, "v11", "UCa", "A title", 100),
        ("10", MONDAY, 1, "v10", "UCa", "Top", 101),
        *(
            ("10", MONDAY, index + 2, f"v0{index}", "UCa", "A title", 100)
            for index in range(9)
        ),
    ]


def test_publish_time_profile(run):
    rows = make_video_rows(
        {"view_count": 1, "like_count": 1000},
        {"like_count": None},
        {"published_at": at(hours=-13)},
    )
    profile = run("publish_time_profile", raw_videos=rows)
    assert len(profile) == 168
    assert [row for row in profile if row[2:] != (0, None, None)] == [
        (1, 12, 2, 50.5, 0.5),
        (7, 23, 1, 100.0, 0.0),
    ]


def test_keyword_weekly_trend(run):
    rows = make_video_rows(
        {"title": "NEWS, news & vlog", "view_count": -5, "channel_id": None},
        {"title": "news-room"},
        {"title": "news2 énews news_"},
        {"title": "news", "published_at": None},
    )
    assert run("keyword_weekly_trend", raw_videos=rows) == [
        ("news", MONDAY, 2, 1, 100),
        ("vlog", MONDAY, 1, 0, 0),
    ]


def test_breakout_videos(run):
    views = {
        "UCa": [1, 2, 3, 4, 900, 29, 35],
        "UCb": [0, 0, 0, 0, 0, 50],
        "UCc": [90] * 11 + [10] * 10 + [500],
    }
    rows = make_video_rows(
        *(
            {"channel_id": channel_id, "view_count": count}
            for channel_id in views
            for count in views[channel_id]
        )
    )
    expected = [
        ("v06", "UCa", NOON, 35, 3.5, 10.0),
        ("v34", "UCc", NOON, 500, 50.0, 10.0),
    ]
    assert run("breakout_videos", raw_videos=rows) == expected


def test_category_weekly_share(run):
    later_videos = [
        {"published_at": at(weeks=1), "view_count": 50},
        {"published_at": at(weeks=3), "view_count": 0},
    ]
    rows = make_video_rows(
        {},
        {"category_id": "11"},
        {"category_id": "12", "view_count": 600},
        {"category_id": "99"},
        *later_videos,
    )
    categories = make_lookup_rows(("10", "Old"), ("10", "A"), ("11", "A"), ("12", "B"))
    assert run(
        "category_weekly_share", raw_videos=rows, video_categories=categories
    ) == [
        ("A", MONDAY, 200, 0.25, 0, None),
        ("A", get_date_at_offset(7), 50, 1.0, 200, -75.0),
        ("A", get_date_at_offset(21), 0, None, 0, None),
        ("B", MONDAY, 600, 0.75, 0, None),
    ]


def test_country_category_rollup(run):
    rows = make_video_rows(
        {}, {"category_id": "99"}, {"channel_id": "UCb"}, {"channel_id": "UCgone"}
    )
    dimension_tables = {
        "raw_channels": [channel("UCa", country="de"), channel("UCb", country="")]
    }
    assert run(
        "country_category_rollup",
        raw_videos=rows,
        video_categories=make_lookup_rows(("10", "A", "G")),
        **dimension_tables,
    ) == [
        ("both", "de", "G", 1, 1, 100),
        ("both", "de", "unknown", 1, 1, 100),
        ("both", "unknown", "G", 2, 2, 200),
        ("country", "de", None, 2, 1, 200),
        ("country", "unknown", None, 2, 2, 200),
        ("group", None, "G", 3, 3, 300),
        ("group", None, "unknown", 1, 1, 100),
        ("total", None, None, 4, 3, 400),
    ]


def test_channel_scorecard(run):
    rows = make_video_rows(
        {"like_count": None},
        {"published_at": at(days=1)},
        {"title": "", "view_count": 999},
    )
    channels = [channel("UCa", subscriber_count=8), channel("UCb", subscriber_count=0)]
    assert run("channel_scorecard", raw_videos=rows, raw_channels=channels) == [
        ("UCa", "A name", None, 8, 2, 200, 10, 5.0, 25.0, "v00", at(days=1)),
        ("UCb", "A name", None, 0, 0, 0, 0, None, None, None, None),
    ]


def test_channel_rolling_views(run):
    rows = make_video_rows(
        *(
            {"published_at": at(days=days), "view_count": 10**n}
            for n, days in enumerate([0, 6, 7, 27, 28])
        )
    )
    assert run("channel_rolling_views", raw_videos=rows) == [
        ("UCa", get_date_at_offset(0), 1, 1, 1, 1, 1),
        ("UCa", get_date_at_offset(6), 10, 11, 11, 2, 11),
        ("UCa", get_date_at_offset(7), 100, 110, 111, 3, 111),
        ("UCa", get_date_at_offset(27), 1000, 1000, 1111, 4, 1111),
        ("UCa", get_date_at_offset(28), 10_000, 11_000, 11_110, 4, 11_111),
    ]


def test_upload_streaks(run):
    rows = make_video_rows(
        *({"published_at": at(days=days)} for days in [0, 2, 3, 3, 7, 8]),
        {"channel_id": "uca"},
    )
    assert run("upload_streaks", raw_videos=rows) == [
        ("UCa", 5, 3, 2, get_date_at_offset(2), 3),
        ("uca", 1, 1, 1, MONDAY, 0),
    ]


def test_channel_cohorts(run):
    rows = make_video_rows(
        {},
        {},
        {"published_at": at(days=42)},
        {"channel_id": "UCb"},
        {"channel_id": None},
    )
    april = date(2026, 4, 1)
    assert run("channel_cohorts", raw_videos=rows) == [
        (april, 0, 2, 2, 1.0),
        (april, 2, 2, 1, 0.5),
    ]


def test_first_day_growth(run):
    observations = [
        ("a", 20, 100),
        ("a", 20, 7),
        ("a", 28, 500),
        ("a", -1, 9),
        ("b", 24, 60),
        ("b", 26, 50),
        ("c", 0, 5),
    ]
    rows = make_fetch_rows(
        video(video_id, load_ts=at(hours=age), view_count=views)
        for video_id, age, views in observations
    )
    expected = [
        ("a", 2, 100, 500, 300.0, 50.0),
        ("b", 2, 60, 50, 60.0, -5.0),
        ("c", 1, 5, 5, None, None),
    ]
    assert run("first_day_growth", video_fetches=rows) == expected


def test_subscriber_growth(run):
    observations = [(13, 50), (-1, 7), (5, 40), (5, 8), (-2, 0), (14, None)]
    rows = make_fetch_rows(
        channel("UCa", load_ts=at(days=days), subscriber_count=count)
        for days, count in observations
    )
    assert run("subscriber_growth", channel_fetches=rows) == [
        ("UCa", get_date_at_offset(-8), 0, None, None, None),
        ("UCa", get_date_at_offset(-1), 40, 1, 40, None),
        ("UCa", get_date_at_offset(13), 50, 2, 10, 25.0),
    ]


def test_subscribers_at_publish(run):
    observations = [(0, 50), (0, 9), (1, None), (2, 0)]
    fetches = make_fetch_rows(
        channel("UCa", load_ts=at(days=days), subscriber_count=count)
        for days, count in observations
    )
    rows = make_video_rows(
        *({"published_at": at(days=days)} for days in (-1, 0, 1, 2)),
        {"channel_id": None},
    )
    assert run("subscribers_at_publish", raw_videos=rows, channel_fetches=fetches) == [
        ("v00", "UCa", at(days=-1), None, None, None),
        ("v01", "UCa", NOON, 50, NOON, 2.0),
        ("v02", "UCa", at(days=1), 50, NOON, 2.0),
        ("v03", "UCa", at(days=2), 0, at(days=2), None),
    ]


def test_topic_report(run):
    url = "https://me@Wiki.example:80/a"
    rows = make_video_rows(
        topics(url, url, "", None),
        {**topics(url, "plain"), "view_count": -1, "channel_id": None},
    )
    assert run("topic_report", raw_videos=rows) == [
        (url, "Wiki.example", 2, 1, 100),
        ("plain", "", 1, 0, 0),
    ]


def test_topic_pairs_and_components(run):
    rows = make_video_rows(
        *(topics(*letters) for letters in ["ab", "bab", "bc", "cbd", "d", ""])
    )
    assert run("topic_pairs", raw_videos=rows) == [
        ("a", "b", 2, 2, 4, 1.25),
        ("b", "c", 2, 4, 2, 1.25),
    ]
    assert run("topic_families", raw_videos=rows) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
    ]


def test_channel_topic_pagerank(run):
    # Each iteration updates the channel's score c to 0.05 + 0.85 * (1 - c), which oscillates and converges to 0.9 / 1.85.
    previous_score, final_score = (
        0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * (-0.85) ** iterations
        for iterations in (19, 20)
    )
    assert run(
        "channel_topic_rank",
        raw_videos=make_video_rows(topics("a", "b"), topics("a"), topics("a")),
    ) == [
        ("channel", "UCa", pytest.approx(final_score)),
        ("topic", "a", pytest.approx(0.05 + 0.85 * previous_score * 3 / 4)),
        ("topic", "b", pytest.approx(0.05 + 0.85 * previous_score / 4)),
    ]


def test_source_constraint_report(run):
    stored_videos = make_video_rows(
        {"title": "", "like_count": None}, {"like_count": None}, {"comment_count": 0}
    )
    staged_videos = [video("a", fetch_id=1, view_count=-1)] * 2
    report = run(
        "source_constraint_report",
        raw_videos=stored_videos,
        video_fetches=staged_videos,
    )
    assert len(report) == 22
    assert [row for row in report if row[4:] != (0, None)] == [
        ("raw_videos", "like_count", "not_null", 3, 2, "v00"),
        ("video_fetches", "view_count", "non_negative", 2, 2, "a"),
    ]


def test_duplicate_video_keys(run):
    rows = make_fetch_rows(
        [
            video("a"),
            video("a", view_count=1, load_ts=NOON),
            video("b"),
            video("b", title=None),
            video("A"),
        ]
    )
    expected = [
        ("a", 3, 2, 1, NOON, at(hours=1), False),
        ("b", 2, 2, 0, at(hours=1), at(hours=1), True),
    ]
    assert run("duplicate_video_keys", video_fetches=[*rows, rows[0]]) == expected


def test_orphan_references(run):
    rows = make_video_rows(
        {"channel_id": "UCa "},
        {"channel_id": None, "category_id": "010"},
        {"category_id": "010"},
    )
    dimension_tables = {
        "raw_channels": [channel("UCa")],
        "video_categories": make_lookup_rows(("10",), (None,)),
    }
    expected = [
        ("category", "010", 2, at(hours=1)),
        ("channel", "UCa ", 1, at(hours=1)),
    ]
    assert run("orphan_references", raw_videos=rows, **dimension_tables) == expected


def test_payload_audit(run):
    matching_payload = json.dumps(
        search_item("v00", publishedAt="2026-04-20T14:00+02:00")
    )
    rows = make_video_rows(
        {"raw_payload": matching_payload, "title": None},
        {
            "raw_payload": json.dumps(
                search_item("v01", publishedAt="soon", channelId="uca", title=None)
            )
        },
        {"raw_payload": f'{matching_payload},"x":1'},
        {"raw_payload": '{"etag": 1, "etag": 2, "id": {"videoId": "other"}}'},
    )
    assert run("payload_audit", raw_videos=rows) == [
        ("v00", "title", "missing", "A title"),
        ("v01", "channel_id", "different", "uca"),
        ("v03", "video_id", "different", "other"),
    ]


def test_load_lag_daily(run):
    lags = (
        {"published_at": at(seconds=-lag), "load_ts": NOON}
        for lag in (-1, 0, 172_800, 172_800.5)
    )
    rows = make_video_rows(*lags, {"published_at": None, "load_ts": at(days=1)})
    expected = [
        (MONDAY, 4, 0, 1, 1, 86_400.0, 172_800.5),
        (get_date_at_offset(1), 1, 1, 0, 0, None, None),
    ]
    assert run("load_lag_daily", raw_videos=rows) == expected


def test_source_freshness(run):
    one_day_old = at(days=9, hours=12)
    stale_pages = [
        response(1, fetched_at=one_day_old - timedelta.resolution, http_status=500)
    ]
    report = run(
        "source_freshness",
        raw_videos=make_video_rows({"load_ts": one_day_old}, {}),
        search_pages=stale_pages,
    )
    assert report[3:6] == [
        ("raw_channels", "channels", None, None, 604_800, True),
        ("raw_videos", "videos", one_day_old, 86_400.0, 86_400, False),
        (
            "search_pages",
            "videos",
            stale_pages[0]["fetched_at"],
            86_400.000001,
            86_400,
            True,
        ),
    ]


def test_response_field_drift(run):
    later_page = response(2, [{"id": None, "Id": {}}], fetched_at=at(days=1))
    pages = [
        response(1, [{"id": 1, "a": {"b": {"c": 1}}}]),
        later_page,
        later_page,
        response(3, [{"z": 1}], http_status=500),
    ]
    expected = [
        ("detail", "a.b", 1, 0.5, NOON, NOON),
        ("detail", "id", 2, 1.0, NOON, at(days=1)),
    ]
    assert run("response_field_drift", detail_pages=pages) == expected


def test_build_channel_history(run):
    observations = [
        (3, "A", None),
        (0, "A", None),
        (1, "A", None),
        (1, "Tied", None),
        (2, "A", "DE"),
        (4, "", "FR"),
    ]
    rows = make_fetch_rows(
        channel("UCa", load_ts=at(days=days), channel_name=name, country=code)
        for days, name, code in observations
    )
    assert run("channel_history", channel_fetches=rows) == [
        ("UCa", 1, "A", None, NOON, at(days=2), False, 2),
        ("UCa", 2, "A", "DE", at(days=2), at(days=3), False, 1),
        ("UCa", 3, "A", None, at(days=3), None, True, 1),
    ]


def test_merge_action_counts(run):
    observations = [("UCa", 0), ("UCa", 2), ("UCa", 1), ("UCb", 0), ("bad", 0)]
    staging_tables = {
        "video_fetches": make_fetch_rows([video("v00"), video("new"), video("new")])
        * 2,
        "channel_fetches": make_fetch_rows(
            channel(channel_id, load_ts=at(hours=hours))
            for channel_id, hours in observations
        ),
    }
    assert run(
        "merge_action_counts",
        raw_videos=make_video_rows({}),
        raw_channels=[channel("UCa")],
        **staging_tables,
    ) == [
        ("channels", MONDAY, "inserted", 1),
        ("channels", MONDAY, "rejected", 1),
        ("channels", MONDAY, "skipped", 2),
        ("channels", MONDAY, "updated", 1),
        ("videos", MONDAY, "inserted", 1),
        ("videos", MONDAY, "skipped", 2),
    ]


def test_find_missing_channel_ids(run):
    pages = [
        response(1, [{"id": "UCc"}], requested_ids="UCb,,UCc", http_status=503),
        response(
            2, [{"id": "UCa"}, {"id": "ucb"}], requested_ids="UCa,UCb", batch_no=2
        ),
    ]
    expected = [(1, "UCb", 1, "not_returned"), (1, "UCc", 1, "request_failed")]
    assert run("missing_channel_ids", channel_pages=pages * 2) == expected


def test_detail_coverage_and_retry_worklist(run):
    searches = [
        response(
            1, [search_item(video_id) for video_id in ["a", "a", "b", "c", "d", ""]]
        )
    ]
    details = [
        response(1, [detail_item("a", viewCount="n/a")], requested_ids="a,b"),
        response(2, [detail_item("c")], requested_ids="c", run_id=2),
    ]
    tables = {
        "search_pages": searches,
        "detail_pages": details,
        "raw_videos": [video("d")],
    }
    assert run("detail_coverage", **tables) == [(1, 4, 1, 1, 2, 25.0)]
    assert run("detail_retry_worklist", **tables) == [(1, 2, "a,c")]


def test_backfill_calendar(run):
    scheduled_runs = [
        ("videos", 0, NOON),
        ("videos", 0, None),
        ("videos", 1, NOON),
        ("videos", 2, None),
        ("other", 3, NOON),
    ]
    runs = [
        {
            "run_id": run_id,
            "job": job,
            "logical_ts": at(days=days),
            "started_at": started_at,
        }
        for run_id, (job, days, started_at) in enumerate(scheduled_runs, 1)
    ]
    calendar = run(
        "catch_up_calendar",
        load_runs=runs,
        search_pages=[response(1), response(2, run_id=3, body="{")],
    )
    assert (calendar[0][0], calendar[-1][0]) == (date(2025, 12, 1), date(2026, 4, 30))
    expected = [
        (MONDAY, 2, 1, 1, "fetched"),
        (get_date_at_offset(1), 1, 1, 0, "no_results"),
        (get_date_at_offset(2), 1, 0, 0, "queued"),
    ]
    assert [row for row in calendar if row[1:] != (0, 0, 0, "no_run")] == expected


def test_collapsed_marts(run):
    rows = make_video_rows(
        {"title": " b ", "duration_raw": "PT1M", "has_caption": True},
        {"title": "b", "duration_raw": "PT2M", "like_count": None},
        {"title": "B", "view_count": 200, "category_id": "11"},
    )
    tables = {
        "raw_videos": rows,
        "video_categories": make_lookup_rows(("10", "Same", "Z"), ("11", "Same", "Y")),
    }
    expected_aggregates = (MONDAY, 3, 400, 20, None, 60.0, 1, 5.0, 2)
    assert run("channel_daily_collapsed", **tables) == [
        ("UCa", "B", *expected_aggregates)
    ]
    assert run("category_daily_collapsed", **tables) == [
        ("Same", "Y", *expected_aggregates)
    ]
