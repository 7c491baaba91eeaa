"""Read input tables with their declared schemas, as batches or as streams."""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.functions.json_values import allow_duplicate_json_keys
from reelmart.sources import files
from reelmart.sources.commits import LOG_FOLDER
from reelmart.sources.csv_files import read_category_file, read_standard_categories
from reelmart.sources.tables import Table

_FOOTERS_PER_TASK = 200
_PATTERN_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class MissingColumnError(ValueError):
    """A source is missing a column from its declared schema."""


def require_columns(df: DataFrame, schema: StructType, source: str) -> None:
    """Raise MissingColumnError if the DataFrame is missing any column in `schema`."""
    if missing := [name for name in schema.names if name not in df.columns]:
        raise MissingColumnError(
            f"{source} lacks the declared columns: {', '.join(missing)}"
        )


def require_file_columns(
    spark: SparkSession, paths: Collection[str], schema: StructType
) -> None:
    """Validate that each Parquet file, given by URI, has every column in `schema`. Footers are read on executors."""

    def find_unverified_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [
                    not _footer_has_columns(path, schema.names)
                    for path in batch["path"].to_pylist()
                ]
            )

    # Skip partition columns, which are encoded in directory names such as run_id=7.
    schema = StructType(
        [
            column
            for column in schema
            if not all(f"/{column.name}=" in path for path in paths)
        ]
    )
    if len(paths) > 1:
        paths_df = spark.createDataFrame(pa.table({"path": list(paths)}))
        repartitioned_df = paths_df.repartition(
            math.ceil(len(paths) / _FOOTERS_PER_TASK)
        )
        paths = [
            path
            for (path,) in repartitioned_df.mapInArrow(
                find_unverified_paths, paths_df.schema
            ).collect()
        ]
    for path in map(unquote, sorted(paths)):
        require_columns(
            spark.read.parquet(_PATTERN_CHARACTER.sub(r"\\\g<0>", path)), schema, path
        )


def _footer_has_columns(path: str, columns: list[str]) -> bool:
    """Check the footer for `columns`. Arrow is fast but supports fewer file systems, so Spark rechecks failures."""
    try:
        return set(columns) <= set(pq.read_schema(re.sub("^s3a:", "s3:", path)).names)
    except (OSError, pa.ArrowException):
        return False


def read_rows(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the declared columns from a `Table`, Parquet files or, if `file_format` is json, JSON Lines files.

    Fails on a column missing from any Parquet file or on a malformed JSON line, both of which Spark would otherwise
    read as nulls. An empty directory yields an empty DataFrame.
    """
    allow_duplicate_json_keys(spark)
    if files.exists(spark, f"{location}/{LOG_FOLDER}"):
        df = Table(spark, location).read()
        require_columns(df, schema, location)
        return df.select(schema.names)
    df = spark.read.load(location, file_format, schema, mode="FAILFAST")
    if file_format == "parquet":
        require_file_columns(spark, df.inputFiles(), schema)
    return df.select(schema.names)


def stream_rows(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files that arrive in a directory as a stream."""
    allow_duplicate_json_keys(spark)
    if files.is_file(spark, location):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        folder, _, name = files.qualify_path(spark, location).rpartition("/")
        location = f"{folder}/{{{name}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(
        location, file_format, schema, mode="FAILFAST", **options
    )


def read_lookup(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the category lookup from a CSV file or a table, or the bundled lookup if `location` is None."""
    if location is None:
        return read_standard_categories(spark)
    if location.lower().endswith(".csv"):
        return read_category_file(spark, location)
    return read_rows(spark, location, schemas.CATEGORY_LINES)
