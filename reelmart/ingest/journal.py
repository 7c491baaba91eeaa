"""Audit journal of the videos and channels each run wrote, with each row's state after the write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.ingest.channels import RECORD_ORDER
from reelmart.operators.merges import INSERTED, UPDATED
from reelmart.operators.sequences import Timeline

KEY_COLUMNS = ["run_id", "row_id"]


def build_video_entries(new_videos: DataFrame, job: str) -> DataFrame:
    """Build a journal entry for each new video, attributed to the run that inserts it."""
    return _build_entries(new_videos, job, "video_id", F.lit(INSERTED), "title")


def build_channel_entries(
    valid_records: DataFrame, existing: DataFrame, run_order: Sequence[str], job: str
) -> DataFrame:
    """Build a journal entry for each channel that a run inserts, or updates with a strictly newer record."""
    recency_key = F.struct(
        "load_ts", F.bitwise_not("response_id"), F.bitwise_not("item_no")
    )
    latest_per_run = valid_records.groupBy("channel_id", *run_order).agg(
        F.max_by(F.struct("channel_name", "view_count", "load_ts"), recency_key).alias(
            "newest"
        ),
        F.min_by("published_at", F.struct(*RECORD_ORDER)).alias("published_at"),
    )
    # The existing row has null run columns, so it sorts before all of the channel's candidate rows.
    candidates = latest_per_run.select(
        "channel_id", *run_order, "newest.*", "published_at"
    )
    writes = candidates.unionByName(
        existing.select("channel_id", "load_ts", "published_at"),
        allowMissingColumns=True,
    )
    current_ts = F.col("current_ts")
    initial_values = F.when(current_ts.isNull(), F.struct("published_at"))
    timeline = Timeline.of(writes, ["channel_id"], run_order).with_max_before(
        "current_ts", F.col("load_ts")
    )
    replayed = timeline.with_max_before("opened", initial_values).rows
    applied = replayed.filter(
        F.col("run_id").isNotNull()
        & (current_ts.isNull() | (F.col("load_ts") > current_ts))
    )
    post_write_rows = applied.withColumn(
        "published_at", F.coalesce("opened", initial_values)["published_at"]
    )
    return _build_entries(
        post_write_rows,
        job,
        "channel_id",
        F.when(current_ts.isNull(), INSERTED).otherwise(UPDATED),
        "channel_name",
    )


def preserve_original_actions(
    entries: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Keep each entry's original action, so a rerun that updates a row it inserted is still logged as an insert."""
    joined = entries.join(
        existing_entries.select(*KEY_COLUMNS, F.col("action").alias("first_action")),
        KEY_COLUMNS,
        "left",
    )
    return joined.withColumn("action", F.coalesce("first_action", "action")).select(
        entries.columns
    )


def _build_entries(
    df: DataFrame, job: str, id_column: str, action: Column, name_column: str
) -> DataFrame:
    entries = df.withColumns(
        {
            "job": F.lit(job),
            "row_id": F.col(id_column),
            "action": action,
            "name": F.col(name_column),
        }
    )
    return entries.select(
        "run_id",
        "job",
        "logical_ts",
        "row_id",
        "action",
        "name",
        "published_at",
        "view_count",
        "load_ts",
    )
