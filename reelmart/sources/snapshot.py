"""The snapshot directory read by the built-in queries, with each input table stored as NAME.parquet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.functions.json_values import allow_duplicate_json_keys
from reelmart.sources.tables import Table

# Default reference time ("now") for the built-in queries.
DEFAULT_AS_OF = datetime(2026, 5, 1)

TABLES = {
    "raw_videos": schemas.VIDEOS,
    "raw_channels": schemas.CHANNELS,
    "video_categories": schemas.CATEGORY_LINES,
    "video_fetches": schemas.VIDEO_FETCHES,
    "channel_fetches": schemas.CHANNEL_FETCHES,
    "load_runs": schemas.LOAD_RUNS,
    "search_pages": schemas.SEARCH_PAGES,
    "detail_pages": schemas.DETAIL_PAGES,
    "channel_pages": schemas.CHANNEL_PAGES,
}


class Snapshot:
    """Read-only access to the input tables in a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        allow_duplicate_json_keys(spark)
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._spark.read.schema(TABLES[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self._folder}/{name}.parquet"

    def fork(self, name: str, location: str) -> Table:
        """Create a writable shallow clone of a table at `location`, without copying its data."""
        return Table(self._spark, location).create(TABLES[name], adopt=self.path(name))
