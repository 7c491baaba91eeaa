"""Cluster near-duplicate embeddings, such as those of paraphrased or lightly edited texts, by cosine similarity.

Each vector is list-decoded to its matching `cap_filters`, vectors that share a filter are joined as candidates, and
their similarity is verified in `tiles`. Three optimizations keep this cheap: exact duplicates are decoded once; vector
data is only joined to filters that match several vectors; and tight clusters are counted as cliques without pairwise
comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.cap_filters import CapFilters
from reelmart.llm.tiles import count_links, normalize_vectors
from reelmart.operators.components import connected_components
from reelmart.operators.lookups import join_narrow_lookup, join_salted_lookup
from reelmart.scratch import materialize

MIN_COSINE = 0.98
# Allowed false-negative rate (no shared filter) for pairs at the threshold. It is far lower for more similar pairs.
MISS_RATE = 1e-4


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Return each `vec_id` with its link count `n_links` and `component_id`, the smallest id in its connected component.

    Two rows are linked if they have the same `label` and the cosine similarity of their `embedding`, in double
    precision, is at least `min_cosine`. Pairs below the threshold are never linked.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Vectors of different lengths are never linked. Identical vectors and duplicate rows link to each
    other, and links are combined for distinct vectors with the same id. Other columns are ignored, and empty input
    returns an empty result.
    """
    label, vector = F.col("label"), F.col("embedding")
    rows = embeddings.select(F.col("vec_id").cast("long"), label, vector)
    digest = F.struct(
        F.xxhash64(label, vector).alias("one"), F.xxhash64(vector, label).alias("other")
    ).alias("digest")
    grouped = rows.filter(_is_valid_embedding()).groupBy(label, vector)
    deduplicated = grouped.agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    blocking_key = F.xxhash64(label, F.size(vector)).alias("kind")
    points = materialize(
        deduplicated.select(
            "id", "copies", blocking_key, digest, vector.alias("vector")
        )
    )
    block_sizes = points.groupBy("kind", F.size("vector").alias("dimensions")).count()
    dimensions, max_block_size = block_sizes.select(
        F.max("dimensions"), F.max("count")
    ).first()

    filters = CapFilters.design(
        dimensions or 1, max_block_size or 1, min_cosine, miss_rate
    )
    members = materialize(
        _with_cliques(points, _find_shared_filters(points, filters), min_cosine)
    )
    links = materialize(
        count_links(members, dimensions, min_cosine).union(_count_clique_links(members))
    )
    edges = links.select(F.col("root").alias("a"), F.col("id").alias("b")).filter(
        F.col("a") != F.col("b")
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(edges).toDF("id", "component")
    enriched = points.join(link_counts, "id", "left").join(components, "id", "left")

    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    lookup = enriched.select(
        "digest", n_links, F.coalesce("component", "id").alias("component")
    )
    keyed = rows.select("vec_id", F.when(_is_valid_embedding(), digest).alias("digest"))
    return join_narrow_lookup(
        keyed,
        materialize(lookup.filter(F.col("n_links") > 0)),
        "digest",
        row_id="vec_id",
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (
        has_id_and_label & is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _find_shared_filters(points: DataFrame, filters: CapFilters) -> DataFrame:
    """Return the shared `filters` of each vector that has any, plus a `pivot` vector id from the largest of them.

    Filters that match exactly the same set of vectors are deduplicated.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, filter_ids = filters.decode(
                normalize_vectors(batch["vector"], len(filters.rotation))
            )
            yield pa.record_batch(
                {
                    "filter": batch["kind"].to_numpy()[rows] ^ filter_ids,
                    "id": batch["id"].take(rows),
                }
            )

    matches = materialize(
        points.select("id", "kind", "vector").mapInArrow(
            decode_batches, "filter long, id long"
        )
    )
    signature = (
        F.count("*").alias("size"),
        F.min("id").alias("pivot"),
        F.bit_xor(F.hash("id")).alias("checksum"),
    )
    shared = matches.groupBy("filter").agg(*signature).filter(F.col("size") > 1)
    distinct_filters = materialize(
        shared.groupBy("size", "pivot", "checksum").agg(F.min("filter").alias("filter"))
    )
    joined = join_narrow_lookup(
        matches, distinct_filters, "filter", row_id="id"
    ).dropna(subset="size")
    largest_filter = F.max(F.struct("size", "pivot"))
    return joined.groupBy("id").agg(
        F.collect_set("filter").alias("filters"), largest_filter["pivot"].alias("pivot")
    )


def _with_cliques(
    points: DataFrame, shared_filters: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign the same `clique` to vectors within half the threshold angle of the same pivot.

    Such vectors are guaranteed to be pairwise linked. Every other vector gets a singleton clique.
    """
    members = materialize(shared_filters.join(points, "id"))
    pivots = members.groupBy(F.col("id").alias("pivot")).agg(
        F.min(F.struct("kind", "vector")).alias("centre")
    )
    with_pivots = join_salted_lookup(members, pivots, "pivot", row_id="id")
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    is_close = (F.col("kind") == F.col("centre.kind")) & (
        _cosine_similarity("vector", "centre.vector") >= half_angle_cosine
    )
    clique = F.when(is_close, F.xxhash64("pivot", F.lit(True))).otherwise(
        F.xxhash64("id", F.lit(False))
    )
    return with_pivots.select(
        "id", "vector", "copies", "kind", "filters", clique.alias("clique")
    )


def _count_clique_links(members: DataFrame) -> DataFrame:
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("id").alias("root")
    )
    joined = join_narrow_lookup(
        members.select("clique", "id", "copies"),
        materialize(cliques),
        "clique",
        row_id="id",
    )
    return joined.select(
        "id", (F.col("rows") - F.col("copies")).alias("links"), "root"
    ).filter(F.col("links") > 0)


def _cosine_similarity(col_a: str, col_b: str) -> Column:
    def dot(left: str, right: str) -> Column:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.nanvl(
        F.try_divide(dot(col_a, col_b), F.sqrt(dot(col_a, col_a) * dot(col_b, col_b))),
        F.lit(0.0),
    )
