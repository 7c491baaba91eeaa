"""Find item pairs that co-occur in more than one set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookups import join_salted_lookup
from reelmart.scratch import materialize

# Maximum fan-out of a single row when generating pairs.
PARTNERS_PER_ROW = 64


def count_cooccurring_pairs(
    itemsets: DataFrame, max_fanout: int = PARTNERS_PER_ROW
) -> DataFrame:
    """Return the pairs a < b that co-occur in at least two sets, with their exact count in `together`.

    `itemsets` has one row per distinct set, with a sorted `items` array and its frequency in `copies`. It is read
    more than once. Pairs from small sets are generated and counted map-side, before the shuffle. Wide sets avoid a
    full pairwise expansion but are still counted exactly: see `_count_pairs_with_wide_sets`.
    """
    is_wide = F.size("items") > max_fanout
    small_set_items = itemsets.filter(~is_wide).select(
        "items", "copies", F.posexplode("items").alias("index", "a")
    )
    later_items = F.slice("items", F.col("index") + 2, max_fanout)
    pairs = small_set_items.select("a", F.explode(later_items).alias("b"), "copies")
    wide_sets = itemsets.filter(is_wide)
    counts = (
        _count_pairs(pairs)
        if wide_sets.isEmpty()
        else _count_pairs_with_wide_sets(pairs, wide_sets, max_fanout)
    )
    return counts.filter(F.col("together") > 1)


def find_connecting_pairs(
    itemsets: DataFrame, max_fanout: int = PARTNERS_PER_ROW
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as `count_cooccurring_pairs`, but far fewer for wide sets.

    A repeated set connects all of its items, so a star can replace the full clique. The same applies to equivalent
    items, which belong to exactly the same two or more sets: only one representative needs to be paired with others.
    """
    repeated_sets = itemsets.filter(F.col("copies") > 1)
    unique_sets = itemsets.filter(F.col("copies") == 1)
    star_edges = repeated_sets.select(F.col("items")[0].alias("a"), "items").select(
        "a", F.explode("items").alias("b")
    )
    if not unique_sets.filter(F.size("items") > max_fanout).isEmpty():
        equivalence_edges, unique_sets = _collapse_equivalent_items(unique_sets)
        star_edges = star_edges.union(equivalence_edges)
    return star_edges.filter(F.col("a") != F.col("b")).union(
        count_cooccurring_pairs(unique_sets, max_fanout).select("a", "b")
    )


def _collapse_equivalent_items(itemsets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (representative, item) edges for items in multiple sets, and the sets reduced to those representatives."""
    sets_with_id = itemsets.select(
        F.monotonically_increasing_id().alias("set_id"), "items"
    )
    members = materialize(
        sets_with_id.select("set_id", F.explode("items").alias("item"))
    )
    checksums = (
        F.bit_xor(F.xxhash64(F.lit(name), "set_id")).alias(name)
        for name in ("one", "other")
    )
    signatures = members.groupBy("item").agg(
        F.struct(F.count("*").alias("size"), *checksums).alias("sets")
    )
    shared_items = materialize(signatures.filter(F.col("sets.size") > 1))
    representatives = materialize(
        shared_items.groupBy("sets").agg(F.min("item").alias("first"))
    )
    equivalence_edges = join_salted_lookup(
        shared_items, representatives, "sets", row_id="item"
    ).select("first", "item")
    representative_members = join_salted_lookup(
        members, representatives.toDF("sets", "item"), "item", row_id="set_id"
    ).dropna(subset="sets")
    reduced_sets = representative_members.groupBy("set_id").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return equivalence_edges, materialize(
        reduced_sets.groupBy("items").agg(F.count("*").alias("copies"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("copies").alias("together"))


def _count_pairs_with_wide_sets(
    pairs: DataFrame, wide_sets: DataFrame, chunk_size: int
) -> DataFrame:
    """Count pairs across both small and wide sets.

    A qualifying pair occurs in at least two sets, so each item can skip pair generation in its widest non-repeated
    set. Candidate pairs from the other sets are then looked up in the skipped set. The remaining wide sets are split
    into chunks to distribute the work across the cluster.
    """
    sets_with_id = materialize(
        wide_sets.withColumns(
            {"set_id": F.monotonically_increasing_id(), "size": F.size("items")}
        )
    )
    exploded = sets_with_id.select(
        "set_id", "size", "copies", F.posexplode("items").alias("index", "a")
    )
    members = materialize(exploded.hint("rebalance"))

    def get_chunk_id(index: Column) -> Column:
        return F.floor(index / chunk_size)

    widest_set_id = F.max_by("set_id", F.struct("size", "set_id")).alias("set_id")
    skipped_sets = materialize(
        members.filter(F.col("copies") == 1).groupBy("a").agg(widest_set_id)
    )
    chunks = members.groupBy("set_id", get_chunk_id(F.col("index")).alias("chunk")).agg(
        F.collect_list("a").alias("items")
    )
    remaining_chunk_ids = F.sequence(
        get_chunk_id(F.col("index")), get_chunk_id(F.col("size") - 1)
    )
    wide_pairs = (
        members.join(skipped_sets, ["a", "set_id"], "left_anti")
        .withColumn("chunk", F.explode(remaining_chunk_ids))
        .repartition("set_id", "chunk")
        .join(chunks, ["set_id", "chunk"])
        .select("a", F.explode("items").alias("b"), "copies")
        .filter(F.col("a") < F.col("b"))
    )

    membership_lookup = members.select(
        "set_id", F.col("a").alias("b"), F.lit(1).alias("looked_up")
    )
    candidates = join_salted_lookup(
        materialize(_count_pairs(pairs.union(wide_pairs))),
        skipped_sets,
        "a",
        row_id="b",
    )
    join_key = F.struct("set_id", "b").alias("place")
    counts = join_salted_lookup(
        candidates.select("*", join_key),
        membership_lookup.select(join_key, "looked_up"),
        "place",
        row_id="a",
    )
    return counts.select(
        "a", "b", (F.col("together") + F.zeroifnull("looked_up")).alias("together")
    )
