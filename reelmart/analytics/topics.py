"""Reports on topics, the topic co-occurrence graph and the channel-topic graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.videos import aggregate_reach
from reelmart.functions.json_values import evaluate_once
from reelmart.functions.topics import parse_distinct_topics, url_host
from reelmart.operators.components import connected_components
from reelmart.operators.cooccurrence import (
    find_connecting_pairs,
    count_cooccurring_pairs,
)
from reelmart.operators.lookups import join_salted_lookup
from reelmart.operators.pagerank import bipartite_pagerank
from reelmart.scratch import materialize


def topic_mentions(videos: DataFrame) -> DataFrame:
    """Return one row per video and distinct `topic`."""
    return videos.withColumn(
        "topic", F.explode(parse_distinct_topics(F.col("topic_categories")))
    )


def topic_report(videos: DataFrame) -> DataFrame:
    """Return the host, video count, channel count and total views for each topic URL."""
    return aggregate_reach(topic_mentions(videos), "topic").select(
        "topic",
        url_host(F.col("topic")).alias("host"),
        "video_count",
        "channel_count",
        "total_views",
    )


def topic_pairs(videos: DataFrame) -> DataFrame:
    """Return topic pairs that co-occur on at least two videos.

    `lift` is the observed co-occurrence count divided by the count expected if the topics were independent.
    """
    topic_sets = _count_topic_sets(videos)
    mentions = topic_sets.select(F.explode("items").alias("topic"), "copies")
    counts = materialize(mentions.groupBy("topic").agg(F.sum("copies").alias("videos")))
    pairs = materialize(
        count_cooccurring_pairs(topic_sets).toDF("topic_a", "topic_b", "videos_both")
    )
    for side, other in ("ab", "ba"):
        pairs = join_salted_lookup(
            pairs,
            counts.toDF(f"topic_{side}", f"videos_{side}"),
            f"topic_{side}",
            f"topic_{other}",
        )
    marginal_product = F.col("videos_a").cast("double") * F.col("videos_b")
    lift = (
        F.col("videos_both").cast("double")
        * topic_sets.select(F.sum("copies")).scalar()
        / marginal_product
    )
    return pairs.select(
        "topic_a", "topic_b", "videos_both", "videos_a", "videos_b", lift.alias("lift")
    )


def topic_families(videos: DataFrame) -> DataFrame:
    """Assign each topic to its connected component in the `topic_pairs` graph.

    `family` identifies the component by its lexicographically smallest topic.
    """
    topic_sets = _count_topic_sets(videos)
    labels = connected_components(find_connecting_pairs(topic_sets)).toDF(
        "topic", "family"
    )
    components = join_salted_lookup(
        labels,
        labels.groupBy("family").agg(F.count("*").alias("size")),
        "family",
        "topic",
    )
    topics = topic_sets.select(F.explode("items").alias("topic")).distinct()
    return topics.join(components, "topic", "left").select(
        "topic",
        F.coalesce("family", "topic").alias("family"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )


def channel_topic_rank(videos: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on the channel-topic graph, weighting each edge by the channel's video count for the topic."""
    mentions = topic_mentions(videos.filter(F.col("channel_id").isNotNull()))
    edges = mentions.groupBy(F.col("channel_id").alias("channel"), "topic").agg(
        F.count("*").alias("weight")
    )
    return bipartite_pagerank(edges, "channel", "topic", iterations)


def _count_topic_sets(videos: DataFrame) -> DataFrame:
    """Count videos per sorted, non-empty topic set. The result is materialized to avoid reparsing on each pass."""
    topics = evaluate_once(
        F.sort_array(parse_distinct_topics(F.col("topic_categories")))
    )
    topic_sets = videos.select(topics.alias("items")).filter(F.size("items") > 0)
    return materialize(topic_sets.groupBy("items").agg(F.count("*").alias("copies")))
