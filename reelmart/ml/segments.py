"""Cluster channels into size segments with k-means.

Centroids are initialized from subscriber-count quantile buckets rather than at random. Each iteration can only
improve on that baseline segmentation, and the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sequences import with_position

# Maps each centroid coordinate to the count column that is log-transformed to produce it.
COORDINATES = {
    "centre_subscribers": "subscriber_count",
    "centre_views": "view_count",
    "centre_videos": "video_count",
}
# Convergence threshold: stop when an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 0.005

Point = tuple[float, ...]


def channel_segments(channels: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return the segment and centroid of each channel with three valid counts. Segment 1 has the fewest subscribers."""
    count_cols = [F.col(name) for name in COORDINATES.values()]
    valid_df = channels.dropna(subset=list(COORDINATES.values())).filter(
        F.least(*count_cols) >= 0
    )
    features_df = valid_df.select(
        "channel_id",
        "subscriber_count",
        F.array(*map(F.log1p, count_cols)).alias("point"),
    )
    points = with_position(features_df, ["subscriber_count", "channel_id"])

    centroids = _fit_centroids(points, num_segments)
    assigned_df = points.select(
        "channel_id", _nearest_centroid(centroids)["segment"].alias("segment")
    )
    centroid = F.element_at(_centroids_literal(centroids), F.col("segment"))
    enriched_df = assigned_df.withColumns(
        {name: centroid[axis] for axis, name in enumerate(COORDINATES)}
    )
    return enriched_df.select(
        "channel_id", "segment", "centre_views", "centre_subscribers", "centre_videos"
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Point]:
    """Fit centroids with Lloyd's algorithm. Each iteration is one aggregation that returns a row per segment."""
    num_points = points.count()
    if not num_points:
        return [(0.0,) * len(COORDINATES)]
    centroids, cost = _compute_centroids(
        points, F.floor((F.col("position") - 1) * num_segments / num_points)
    )
    while True:
        previous_cost = cost
        centroids, cost = _compute_centroids(
            points, _nearest_centroid(centroids)["segment"]
        )
        if len(centroids) < num_segments and (
            farthest_point := _farthest_point(points, centroids)
        ):
            centroids = sorted([*centroids, farthest_point])
        elif cost >= previous_cost * (1 - TOLERANCE):
            return centroids


def _compute_centroids(
    points: DataFrame, cluster_id: Column
) -> tuple[list[Point], float]:
    """Return the cluster means in ascending order and the within-cluster sum of squared distances."""
    coordinates = [F.col("point")[axis] for axis in range(len(COORDINATES))]
    cost = F.count("*") * sum(F.var_pop(coordinate) for coordinate in coordinates)
    clusters = (
        points.groupBy(cluster_id)
        .agg(F.array(*map(F.avg, coordinates)).alias("mean"), cost.alias("cost"))
        .collect()
    )
    return sorted(tuple(row["mean"]) for row in clusters), sum(
        row["cost"] for row in clusters
    )


def _farthest_point(points: DataFrame, centroids: list[Point]) -> Point | None:
    """Return the point farthest from its nearest centroid, or None if all distances are zero within rounding error."""
    distance, point = points.agg(
        F.max(F.struct(_nearest_centroid(centroids)["distance"], "point"))
    ).first()[0]
    return tuple(point) if distance > 1e-20 else None


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and `segment`. Ties go to the lowest segment."""
    centroids_col = _centroids_literal(centroids)
    point = F.col("point")

    def build_candidate(index: int) -> Column:
        deltas = [
            point[axis] - centroids_col[index][axis] for axis in range(len(COORDINATES))
        ]
        return F.struct(
            sum(delta * delta for delta in deltas).alias("distance"),
            F.lit(index + 1).alias("segment"),
        )

    return F.array_min(F.array(*map(build_candidate, range(len(centroids)))))


def _centroids_literal(centroids: list[Point]) -> Column:
    return F.lit([list(centroid) for centroid in centroids])
