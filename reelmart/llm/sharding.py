"""Partition a corpus into balanced shards along a Hilbert curve, so a filter on any dimension can skip most files.

Boundaries are computed from a narrow projection of the data. The full rows are then shuffled once, directly to the
tasks that write them. Hot values are split like any other range of the curve, even if all dimensions are skewed.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.llm.arrays import is_run_start, build_struct_array
from reelmart.llm.hilbert import fit_grid
from reelmart.llm.running_totals import compute_prefix_sums
from reelmart.llm.texts import unique_column_name
from reelmart.scratch import materialize
from reelmart.sources import files
from reelmart.sources.commits import current_folder, publish_folder

BITS_PER_DIMENSION = 8
# Every task receives each run's first key. Capping both shards and additional runs at this value limits that to 16 MB.
MAX_RUNS = 2**18


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    by_bytes: bool = False,
) -> DataFrame:
    """Add each row's `shard`, zero-based `slot` in that shard, and `run` (the range of the shard written to one file).

    Shard row counts differ by at most one; with `by_bytes`, shards are roughly equal in size instead. A row's size is
    the byte length of its `text` plus 8, and a run is about the size of one Spark input partition. Rows with the same
    Hilbert index are ordered by a hash of their key.

    Nulls sort first in each dimension, and null, empty and long texts pass through unchanged. Rows with the same key
    and Hilbert index get distinct slots in the same shard, which may exceed its target size by those rows.
    Existing `shard`, `slot` and `run` columns are replaced, and empty input gives empty output.
    """
    if not 1 <= num_shards <= MAX_RUNS:
        raise ValueError(f"The number of shards must lie between 1 and {MAX_RUNS}.")
    grid = fit_grid(rows, dimensions, BITS_PER_DIMENSION)
    tiebreaker = F.xxhash64(key)

    @F.arrow_udf("long")
    def compute_hilbert_index(*values: pa.Array) -> pa.Array:
        return pa.array(grid.curve(values))

    row_bytes = F.zeroifnull(F.octet_length("text")) + 8
    sort_keys = materialize(
        rows.select(
            compute_hilbert_index(*dimensions), tiebreaker, F.lit(1), row_bytes
        ).toDF("curve", "tie", "rows", "bytes")
    )
    boundaries = _compute_run_boundaries(
        sort_keys, num_shards, "bytes" if by_bytes else "rows"
    )
    hilbert_indices, tiebreakers, row_offsets, shard_ids = (
        boundaries[name].to_numpy() for name in ("curve", "tie", "rows_before", "shard")
    )
    first_keys = np.rec.fromarrays([hilbert_indices, tiebreakers])
    first_slots = row_offsets - np.maximum.accumulate(
        row_offsets * is_run_start(shard_ids)
    )

    @F.arrow_udf("curve long, shard int, run int, first_slot long")
    def find_placement(key_hashes: pa.Array, *values: pa.Array) -> pa.Array:
        hilbert_index = grid.curve(values)
        run = (
            np.searchsorted(
                first_keys,
                np.rec.fromarrays([hilbert_index, key_hashes.to_numpy()]),
                side="right",
            )
            - 1
        )
        return build_struct_array(
            curve=hilbert_index,
            shard=shard_ids[run],
            run=run.astype(np.int32),
            first_slot=first_slots[run],
        )

    placement = F.col(name := unique_column_name(rows, "place"))
    assigned = rows.withColumn(
        name, find_placement(tiebreaker, *dimensions)
    ).withColumns({field: placement[field] for field in ("shard", "run")})
    row_number_in_run = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy(placement["curve"], tiebreaker)
    )
    repartitioned = assigned.repartitionById(max(len(boundaries), 1), "run")
    return repartitioned.withColumn(
        "slot", placement["first_slot"] + row_number_in_run - 1
    ).drop(name)


def write_shards(
    rows: DataFrame,
    location: str,
    dimensions: Sequence[str],
    num_shards: int,
    **options: Any,
) -> str:
    """Publish the output of `assign_shards` as one Parquet file per run, with a manifest of min/max statistics."""
    spark = rows.sparkSession
    assigned = assign_shards(rows, dimensions, num_shards, **options)

    def write_dataset(folder: str) -> None:
        assigned.write.partitionBy("shard", "run").parquet(f"{folder}/rows")
        files.write_text_atomically(
            spark, f"{folder}/schema.json", assigned.schema.json()
        )
        min_values, max_values = (
            F.struct(*(agg_fn(name).alias(name) for name in dimensions))
            for agg_fn in (F.min, F.max)
        )
        runs = _read_shard_rows(spark, folder).groupBy("shard", "run")
        runs.agg(
            F.count("*").alias("rows"),
            min_values.alias("low"),
            max_values.alias("high"),
        ).write.parquet(f"{folder}/manifest")

    return publish_folder(spark, location, write_dataset)


def read_shards(
    spark: SparkSession,
    location: str,
    bounds: Mapping[str, tuple[Any, Any]] | None = None,
) -> DataFrame:
    """Read rows whose dimensions fall within the inclusive `bounds`, using the manifest to prune files."""
    folder = current_folder(spark, location)
    rows = _read_shard_rows(spark, folder)
    if not bounds:
        return rows
    manifest = spark.read.parquet(f"{folder}/manifest")
    for name, (low, high) in bounds.items():
        manifest = manifest.filter(
            (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
        )
        rows = rows.filter(F.col(name).between(low, high))
    return rows.filter(
        F.col("run").isin([run for (run,) in manifest.select("run").collect()])
    )


def _read_shard_rows(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{folder}/schema.json"))
    )
    return spark.read.schema(schema).parquet(f"{folder}/rows")


def _compute_run_boundaries(
    sort_keys: DataFrame, num_shards: int, weight_col: str
) -> pa.Table:
    """Return each run's shard, first sort key and global row offset, in run order."""
    prefix_sums = compute_prefix_sums(sort_keys, ["curve", "tie"], ["rows", "bytes"])
    total_weight, total_bytes = prefix_sums.select(
        F.sum(weight_col), F.sum("bytes")
    ).first()
    run_bytes = max(
        _bytes_per_task(sort_keys.sparkSession),
        math.ceil((total_bytes or 0) / MAX_RUNS),
    )
    shard = F.expr(
        f"int(cast({weight_col}_before AS decimal(20)) * {num_shards} div {total_weight or 1})"
    ).alias("shard")
    runs = prefix_sums.groupBy(shard, F.expr(f"bytes_before div {run_bytes}"))
    run_starts = runs.agg(F.min(F.struct("rows_before", "curve", "tie")).alias("first"))
    return run_starts.select("shard", "first.*").toArrow().sort_by("rows_before")


def _bytes_per_task(spark: SparkSession) -> int:
    number, unit = re.match(
        r"(\d+)([kmg]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g"].index(unit)
