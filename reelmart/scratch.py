"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage, deleted when the enclosing scope or the application exits."""
    folder = f"{_get_scratch_root(spark)}/reelmart-{purpose}-{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    scope = _scope.get()
    if scope is None:
        files.remove_on_exit(spark, folder)
    else:
        scope.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage. Downstream joins are planned using its actual size."""
    spark = rows.sparkSession
    folder = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in long-running jobs."""
    created_folders: list[str] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            files.remove_folder(spark, folder)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()
