"""Tests for the Spark query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from reelmart.catalog import QUERIES
from reelmart.ingest.channels import find_expired_channels
from reelmart.models import marts
from reelmart.models.videos import clean_videos
from reelmart.operators import lookups, pagerank, sequences
from reelmart.operators.merges import first_per_key, find_new_rows
from reelmart.scratch import materialize
from reelmart.sources.snapshot import DEFAULT_AS_OF, Snapshot
from tests.building import video, write_snapshot
from tests.comparing import collect_sorted


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, sample_dir):
    return Snapshot(spark, sample_dir)


@pytest.fixture
def one_hot_key(foreign_spark):
    return foreign_spark.range(3000).withColumn(
        "key", F.greatest(F.col("id") - 2700, F.lit(0))
    )


def get_max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count("value"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_mart_prunes_unused_columns(data, plan_of):
    read_schema = re.search(
        r"ReadSchema: (.*)",
        plan_of(marts.channel_daily(clean_videos(data["raw_videos"]))),
    )[1]
    assert "view_count" in read_schema
    assert "raw_payload" not in read_schema and "topic_categories" not in read_schema


def test_timestamp_and_like_count_filters_are_pushed_down(data, plan_of):
    rising_df = marts.rising_videos(
        clean_videos(data["raw_videos"]), data["video_categories"], DEFAULT_AS_OF
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", plan_of(rising_df))[1]
    assert (
        "GreaterThanOrEqual(published_at," in pushed_filters
        and "GreaterThanOrEqual(like_count,1000)" in pushed_filters
    )
    expiry_plan = plan_of(
        find_expired_channels(data["raw_channels"], data["raw_videos"], DEFAULT_AS_OF)
    )
    assert (
        "LessThan(load_ts," in expiry_plan
        and "GreaterThan(published_at," in expiry_plan
    )


@pytest.mark.parametrize(
    "name", ["top_videos_weekly", "search_hits", "held_videos", "subscriber_growth"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample_dir))
    )


def test_duplicates_are_dropped_before_shuffle(data, plan_of):
    assert "1, Partial" in plan_of(
        first_per_key(data["channel_fetches"], ["fetch_id"], ["fetch_id"])
    )


@pytest.mark.parametrize(
    "name",
    ["search_hits", "channel_records", "missing_channel_ids", "failed_channel_batches"],
)
def test_response_body_is_validated_once(spark, sample_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("parseJson") == 1


def test_small_batch_does_not_shuffle_target_table(spark, plan_of):
    target_df = spark.range(10**12)
    batch_df = spark.range(2000).withColumn("arrival", F.col("id"))
    plan = plan_of(find_new_rows(target_df, batch_df, ["id"], ["arrival"]))
    assert re.search(r"BroadcastHashJoin LeftSemi BuildRight.*\n\W*Range", plan)


@pytest.mark.usefixtures("small_blocks")
def test_timeline_spreads_hot_key_across_partitions(one_hot_key):
    timeline = sequences.Timeline.of(one_hot_key, ["key"], ["id"])
    lagged = timeline.with_neighbours(
        lambda window: {"value": F.lag("id").over(window)}, before=1
    )
    assert get_max_partition_fraction(lagged.rows) < 0.3
    assert (
        get_max_partition_fraction(timeline.with_sum_before("value", F.col("id")).rows)
        < 0.3
    )


@pytest.mark.usefixtures("small_blocks")
def test_salted_lookup_spreads_hot_key_across_partitions(foreign_spark, one_hot_key):
    lookup = foreign_spark.range(300).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert (
        get_max_partition_fraction(
            lookups.join_salted_lookup(one_hot_key, lookup, "key", row_id="id")
        )
        < 0.3
    )


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("rows_per_key", [1, 20])
@pytest.mark.parametrize(
    ("keys", "method"), [(3, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_narrow_lookup_is_broadcast_only_when_row_count_is_small(
    spark, capsys, keys, method, rows_per_key
):
    df = spark.range(keys * rows_per_key).withColumn("key", F.col("id") % keys)
    lookup = materialize(
        spark.range(keys).select(F.col("id").alias("key"), F.col("id").alias("value"))
    )
    joined = lookups.join_narrow_lookup(df, lookup, "key", row_id="id").select(
        "id", "value"
    )
    assert sorted(joined.collect()) == [
        (row_id, row_id % keys) for row_id in range(keys * rows_per_key)
    ]
    joined.explain()
    assert set(re.findall(r"(\w+Join) \[key#", capsys.readouterr().out)) == {method}


@pytest.mark.parametrize(
    "name", ["latest_videos", "approx_active_channels", "approx_view_quantiles"]
)
def test_fan_in_limit_preserves_scan_parallelism_and_column_pruning(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert (
        "Coalesce" not in plan
        and "PushedFilters: [IsNotNull" in plan
        and "raw_payload" not in plan
    )
    assert (
        "GreaterThanOrEqual(published_at"
        if name == "latest_videos"
        else "SPARK_PARTITION_ID"
    ) in plan


@pytest.mark.usefixtures("small_blocks")
def test_hot_topic_pairs_are_spread_across_partitions(foreign_spark, tmp_path, plan_of):
    videos = [
        video(str(i), topic_categories=f'["hub", "t{i // 2}"]') for i in range(600)
    ]
    pairs = QUERIES["topic_pairs"](
        foreign_spark, write_snapshot(tmp_path, raw_videos=videos)
    )
    assert get_max_partition_fraction(pairs.withColumn("value", F.col("lift"))) < 0.3
    assert re.search(r"hashpartitioning\(topic_a#\d+, _shard", plan_of(pairs))


def test_pagerank_iteration_does_not_shuffle_edges(foreign_spark, monkeypatch, plan_of):
    shuffled_keys = []

    def materialize_spy(df):
        plan = plan_of(df)
        shuffled_keys.extend(
            re.findall(
                r"hashpartitioning\((source|id)#\d+L, shards?#\d+, \d+\), ENSURE", plan
            )
        )
        return materialize(df)

    monkeypatch.setattr(pagerank, "materialize", materialize_spy)
    edges = foreign_spark.range(50).selectExpr(
        "id % 7 AS a", "id % 11 AS b", "1 AS weight"
    )
    pagerank.bipartite_pagerank(edges, "a", "b", iterations=9)
    assert shuffled_keys.count("source") == shuffled_keys.count("id") == 10


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    "name", ["video_id_batches", "channel_history", "subscribers_at_publish"]
)
def test_results_are_deterministic_when_lost_shuffle_output_is_recomputed(
    foreign_spark, messy_dir, name
):
    df = QUERIES[name](foreign_spark, messy_dir)
    expected = collect_sorted(df)
    spark_env = foreign_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted(df) == expected
