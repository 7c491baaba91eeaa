"""Link 64-bit fingerprints by Hamming distance using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

If two fingerprints differ in at most d bits, one of their halves differs in at most d // 2 bits. Each half is therefore
used as a hash table key, and a fingerprint probes both tables with every value in that small Hamming ball around its
own half. Candidates are then verified on all 64 bits.

Near-duplicates cause bucket skew. Oversized buckets are not scanned: their remaining free bits are split in half and
indexed recursively until every bucket is small. This does not lose any links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.components import label_components
from reelmart.operators.lookups import join_narrow_lookup
from reelmart.scratch import materialize

# Maximum number of fingerprints compared with a single probe.
BUCKET_SIZE = 256

_SEGMENT_BITS = (32, 16, 8, 4, 2, 1)


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges `a`, `b` that span the connected components formed by linking fingerprints within `max_distance`.

    `fingerprints` must have one row per distinct `fingerprint`, with an `id`. Each task reduces its links to a spanning
    forest before emitting them, so a cluster of near-duplicates doesn't produce a quadratic number of edges.
    """
    entries = probes = fingerprints.select(
        "id", "fingerprint", F.col("fingerprint").alias("value"), F.lit(0).alias("free")
    )
    match_dfs = []
    for bits in _SEGMENT_BITS:
        entries, probes = _bucket_by_segment(entries, bits, 0), _bucket_by_segment(
            probes, bits, max_distance
        )
        oversized = materialize(
            entries.groupBy("bucket").count().filter(F.col("count") > BUCKET_SIZE)
        )
        if bits == _SEGMENT_BITS[-1] or oversized.isEmpty():
            match_dfs.append(_verify_candidates(probes, entries, max_distance))
            break
        entries, probes = (
            join_narrow_lookup(df, oversized, "bucket", row_id="id")
            for df in (entries, probes)
        )
        is_small = F.col("count").isNull()
        match_dfs.append(
            _verify_candidates(
                probes.filter(is_small), entries.filter(is_small), max_distance
            )
        )
        entries, probes = (
            materialize(df.filter(~is_small).hint("rebalance"))
            for df in (entries, probes)
        )
    return reduce(DataFrame.union, match_dfs).mapInArrow(
        _build_spanning_forests, "a long, b long"
    )


def _bucket_by_segment(rows: DataFrame, bits: int, max_distance: int) -> DataFrame:
    """Explode each row into one `bucket` per half of its free bits and per value in that half's Hamming ball.

    The free bits are the `2 * bits` bits starting at offset `free`. All other bits of `value` are already part of the
    bucket key, and any that were flipped at earlier levels count towards `max_distance`.
    """
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for radius in range(max_distance // 2 + 1)
        for flipped_bits in combinations(range(bits), radius)
    ]
    segment_mask = F.lit(2**bits - 1).cast("long")
    value = F.col("value")
    flip = F.col("flip")
    half = F.col("half")
    fixed_offset = F.col("free") + half * bits
    free_offset = F.col("free") + (1 - half) * bits
    should_probe = 2 * F.bit_count(flip) <= max_distance - F.bit_count(
        value.bitwiseXOR(F.col("fingerprint"))
    )
    if bits == _SEGMENT_BITS[0]:
        # Links are symmetric, so only the fingerprint with the larger segment needs to probe for the other.
        segment = F.call_function("shiftright", value, fixed_offset).bitwiseAND(
            segment_mask
        )
        should_probe &= segment.bitwiseXOR(flip) <= segment
    halves = rows.withColumn("half", F.explode(F.lit([0, 1])))
    flips = halves.withColumn(
        "flip", F.explode(F.lit(np.array(flip_masks, np.int64)))
    ).filter(should_probe)
    probe = value.bitwiseXOR(F.call_function("shiftleft", flip, fixed_offset))
    bucket = F.xxhash64(
        free_offset,
        probe.bitwiseOR(F.call_function("shiftleft", segment_mask, free_offset)),
    )
    return flips.select(
        "id",
        "fingerprint",
        probe.alias("value"),
        free_offset.alias("free"),
        bucket.alias("bucket"),
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    buckets = entries.groupBy("bucket").agg(
        F.collect_list(F.struct("id", "fingerprint")).alias("entries")
    )
    query = F.col("fingerprint")
    neighbors = F.filter(
        "entries",
        lambda x: F.bit_count(x["fingerprint"].bitwiseXOR(query)).between(
            1, max_distance
        ),
    )
    # Force a sort-merge join: Spark uses the pre-explode size estimates and would broadcast millions of probes.
    matches = probes.join(buckets.hint("merge"), "bucket").select(
        "id", neighbors["id"].alias("near")
    )
    return matches.filter(F.size("near") > 0)


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_ids = np.repeat(batch["id"].to_numpy(), batch["near"].value_lengths())
        ids, endpoints = np.unique(
            np.concatenate([probe_ids, batch["near"].flatten().to_numpy()]),
            return_inverse=True,
        )
        roots = ids[label_components(*np.split(endpoints, 2), len(ids))]
        yield pa.record_batch({"a": roots, "b": ids}).filter(roots != ids)
