"""Builders for small input rows and tables. All data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.sources.snapshot import TABLES

NOON = datetime(2026, 4, 20, 12)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(**offset)


def video(video_id: str, **overrides: Any) -> dict[str, Any]:
    """Build a clean video row."""
    defaults = {
        "channel_id": "UCa",
        "published_at": NOON,
        "title": "A title",
        "view_count": 100,
        "like_count": 10,
    }
    return {
        "video_id": video_id,
        "category_id": "10",
        "load_ts": at(hours=1),
        **defaults,
        **overrides,
    }


def channel(channel_id: str | None, **overrides: Any) -> dict[str, Any]:
    """Build a valid channel row."""
    return {
        "channel_id": channel_id,
        "channel_name": "A name",
        "load_ts": NOON,
        **overrides,
    }


def response(
    response_id: int, items: list | None = None, **overrides: Any
) -> dict[str, Any]:
    """Build a successful response row for run 1 containing `items`."""
    defaults = {
        "run_id": 1,
        "fetched_at": NOON,
        "http_status": 200,
        "requested_ids": "",
        "batch_no": 1,
    }
    return {
        "response_id": response_id,
        "body": json.dumps({"items": items or []}),
        **defaults,
        **overrides,
    }


def search_item(video_id: Any, **snippet: Any) -> dict[str, Any]:
    """Build a search response item."""
    defaults = {
        "channelId": "UCa",
        "publishedAt": "2026-04-20T10:00:00Z",
        "title": "A title",
    }
    return {"id": {"videoId": video_id}, "snippet": {**defaults, **snippet}}


def detail_item(video_id: str, **statistics: Any) -> dict[str, Any]:
    """Build a detail response item."""
    return {"id": video_id, "snippet": {"categoryId": "10"}, "statistics": statistics}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name])


def write_rows(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write the rows to a single Parquet file with the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path)
    return str(path)


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a snapshot directory. Omitted tables are written empty."""
    for table_name in TABLES:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
