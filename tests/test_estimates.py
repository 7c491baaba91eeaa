"""Tests that approximate aggregates match the exact results within their error bounds."""

import bisect
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from reelmart.analytics import estimates, queries
from reelmart.expected_sql import load_expected_sql
from tests.building import at, make_df, video
from tests.comparing import collect_sorted, run_sql

ATTRIBUTED_VIDEOS_SQL = (
    "(FROM raw_videos WHERE channel_id IS NOT NULL AND published_at IS NOT NULL)"
)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, test_data, messy_dir):
    return str(test_data / "sf0.1") if request.param == "sample" else messy_dir


def query_exact_results(sql, data_dir, keys):
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:keys]: row[keys:] for row in rows}


def index_by_key(df, keys):
    return {row[:keys]: row[keys:] for row in collect_sorted(df)}


def close(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2)


@pytest.fixture
def many_videos(spark):
    """Return videos whose channel and view count cardinalities far exceed sketch capacity.

    Each publish date has 100,000 channels, half of them new.
    """
    row_id = F.col("id")
    day = F.floor(F.col("id") / 100_000).cast("int")
    return spark.range(600_000).select(
        F.lit("10").alias("category_id"),
        (row_id - day * 50_000).cast("string").alias("channel_id"),
        F.date_add(F.lit(date(2026, 4, 1)), day * 2)
        .cast("timestamp_ntz")
        .alias("published_at"),
        (row_id + 2**60).alias("view_count"),
    )


def test_active_channels(spark, data_dir):
    select_exprs = (
        "date_trunc('month', published_at)::DATE, count(*), count(DISTINCT channel_id)"
    )
    exact = query_exact_results(
        f"SELECT category_id, {select_exprs} FROM {ATTRIBUTED_VIDEOS_SQL} GROUP BY ALL",
        data_dir,
        keys=2,
    )
    expected = {
        key: (video_count, close(channel_count))
        for key, (video_count, channel_count) in exact.items()
    }
    estimated = index_by_key(queries.approx_active_channels(spark, data_dir), keys=2)
    assert estimated == expected
    assert min(channel_count for _, channel_count in estimated.values()) >= 1


def test_duplicate_videos_do_not_change_channel_estimate(many_videos):
    baseline = estimates.estimate_active_channels(many_videos).first()[
        "approx_channels"
    ]
    with_duplicates = estimates.estimate_active_channels(
        many_videos.union(many_videos).repartition(3)
    ).first()["approx_channels"]
    assert baseline == with_duplicates == close(350_000)


def test_rolling_channels(spark, data_dir):
    rolling_exprs = ", ".join(
        f"count(DISTINCT channel_id) FILTER (today - published_at::DATE < {n})"
        for n in (1, 7, 28)
    )
    sql = f"""
        SELECT today, count(*) FILTER (published_at::DATE = today), {rolling_exprs}
        FROM (SELECT DISTINCT published_at::DATE AS today FROM {ATTRIBUTED_VIDEOS_SQL})
        JOIN {ATTRIBUTED_VIDEOS_SQL} ON published_at::DATE BETWEEN today - 27 AND today
        GROUP BY today"""
    expected = {
        day: (video_count, *map(close, channel_counts))
        for day, (video_count, *channel_counts) in query_exact_results(
            sql, data_dir, 1
        ).items()
    }
    assert (
        index_by_key(queries.approx_rolling_channels(spark, data_dir), keys=1)
        == expected
    )


def test_daily_sketches_have_bounded_size_and_merge_accurately(many_videos):
    sketches_df = estimates.build_daily_channel_sketches(many_videos)
    max_sketch_bytes = (
        2**estimates.SKETCH_LG_K + 64
    )  # One byte per register, plus a header.
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] <= max_sketch_bytes
    latest_row = collect_sorted(estimates.estimate_rolling_channels(sketches_df))[-1]
    assert latest_row == (
        date(2026, 4, 11),
        100_000,
        close(100_000),
        close(250_000),
        close(350_000),
    )


def test_sketches_of_late_arriving_videos_can_be_appended(spark):
    initial_rows = [video("a"), video("b", channel_id="", published_at=at(days=-7))]
    late_rows = [video("c"), video("d", channel_id="UCb")]
    initial_df, late_df = (
        estimates.build_daily_channel_sketches(make_df(spark, "raw_videos", rows))
        for rows in (initial_rows, late_rows)
    )
    today = date(2026, 4, 20)
    assert collect_sorted(
        estimates.estimate_rolling_channels(initial_df.union(late_df))
    ) == [
        (today - timedelta(7), 1, 1, 1, 1),
        (today, 3, 2, 2, 3),
    ]


def test_view_quantiles(spark, data_dir):
    sql = "SELECT category_id, list_sort(list(view_count)) FROM raw_videos WHERE view_count >= 0 GROUP BY ALL"
    exact = query_exact_results(sql, data_dir, keys=1)
    estimated = index_by_key(queries.approx_view_quantiles(spark, data_dir), keys=1)
    assert estimated.keys() == exact.keys()
    for category, (views,) in exact.items():
        video_count, min_views, max_views, *quantiles = estimated[category]
        assert (video_count, min_views, max_views, quantiles) == (
            len(views),
            views[0],
            views[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect.bisect_left(views, value) + 1,
                bisect.bisect_right(views, value) + 1,
            )
            assert (
                min(abs(rank - probability * video_count) for rank in ranks)
                <= 0.005 * video_count + 1
            )


def test_view_quantiles_of_a_large_category(many_videos):
    ranks = [
        views - 2**60
        for views in estimates.estimate_view_quantiles(many_videos).first()[-3:]
    ]
    assert ranks == pytest.approx([300_000, 540_000, 594_000], abs=3000)


def test_heavy_topics(spark, data_dir):
    exact = query_exact_results(
        f"SELECT topic, count(*) FROM ({load_expected_sql('topic_mentions')}) GROUP BY ALL",
        data_dir,
        keys=1,
    )
    total = sum(video_count for (video_count,) in exact.values())
    estimated = index_by_key(queries.approx_heavy_topics(spark, data_dir), keys=1)
    assert estimated and estimated.keys() <= exact.keys()
    for topic, (video_count,) in exact.items():
        if topic in estimated:
            assert video_count >= 0.004 * total
            assert estimated[topic] == (
                pytest.approx(video_count, abs=0.001 * total),
                total,
            )
        else:
            assert video_count < 0.005 * total
