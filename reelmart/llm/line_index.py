"""A sharded index of per-line document frequencies, stored as arrays addressed by a minimal perfect hash function.

A line's key is two 64-bit hashes. `hash` selects the shard. `fingerprint` is stored in the key's slot to reject false
matches from unindexed lines. Including its document count and owner id, a key takes a little over 20 bytes.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import RankBitVector
from reelmart.llm.perfect_hash import PerfectHash

Shard = Mapping[str, Any]

_ARRAY_DTYPES = {"fingerprint": np.int64, "documents": np.uint32, "owner": np.int64}
_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, fingerprint binary, documents binary, owner binary"


def shard_number(num_shards: int) -> Column:
    """Return the shard id for a row's key."""
    return F.pmod("hash", F.lit(num_shards))


def extract_keys(table: pa.Table) -> np.ndarray:
    """Return the `hash` and `fingerprint` columns as an (n, 2) array."""
    return np.column_stack([table["hash"].to_numpy(), table["fingerprint"].to_numpy()])


def build_shards(key_counts: DataFrame, num_shards: int) -> DataFrame:
    """Build one row per non-empty shard from distinct keys with their `documents` count and `owner`."""

    def build_shard(table: pa.Table) -> pa.Table:
        keys = extract_keys(table)
        perfect_hash = PerfectHash.of(keys)
        sorted_by_slot = table.take(np.argsort(perfect_hash.slots(keys)))
        header = {
            "shard": table["shard"][0].as_py(),
            "level_sizes": perfect_hash.level_sizes,
        }
        arrays = {
            name: sorted_by_slot[name].to_numpy().astype(dtype).tobytes()
            for name, dtype in _ARRAY_DTYPES.items()
        }
        return pa.Table.from_pylist(
            [{**header, "bits": perfect_hash.bits.words.tobytes(), **arrays}]
        )

    capped_count = F.least("documents", F.lit(2**32 - 1))
    sharded = key_counts.withColumns(
        {"shard": shard_number(num_shards), "documents": capped_count}
    )
    return sharded.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)


def probe_index(
    index: Mapping[int, Shard], num_shards: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each key's document count and owner in the given shards. Missing keys get a count of 0."""
    doc_counts = np.zeros(len(keys), np.int64)
    owners = np.zeros(len(keys), np.int64)
    shard_ids = keys[:, 0] % num_shards
    for shard_id, shard in index.items():
        arrays = {
            name: np.frombuffer(shard[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        perfect_hash = PerfectHash(
            shard["level_sizes"], RankBitVector(np.frombuffer(shard["bits"], np.uint64))
        )
        probe_indices = np.flatnonzero(shard_ids == shard_id)
        slots = perfect_hash.slots(keys[probe_indices])
        is_present = (slots >= 0) & (
            arrays["fingerprint"][slots] == keys[probe_indices, 1]
        )
        matched_indices = probe_indices[is_present]
        slots = slots[is_present]
        doc_counts[matched_indices], owners[matched_indices] = (
            arrays["documents"][slots],
            arrays["owner"][slots],
        )
    return doc_counts, owners
