"""CSV I/O for the manually maintained category lookup and for lossless sorted exports."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.operators.sequences import with_position_in_files
from reelmart.scratch import scratch_folder
from reelmart.sources import files
from reelmart.sources.commits import current_folder, publish_folder

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and '' as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark reads both quoted and unquoted empty fields as null unless nullValue is set to a non-empty sentinel.
_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "\0no value\0",
}


def export_csv(df: DataFrame, location: str, order_by: Sequence[str]) -> str:
    """Write the DataFrame as sorted CSV files, each with a header, and return the output directory.

    File names follow the sort order. The export replaces any previous one at `location` only once it is complete.
    """
    writer = df.orderBy(*order_by).write.options(**_CSV_OPTIONS, lineSep="\n")
    return publish_folder(df.sparkSession, location, writer.csv)


def read_export(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the current export, adding the 1-based row number `export_position`."""
    return _read_with_position(
        spark, current_folder(spark, location), schema, "export_position", lineSep="\n"
    )


def read_category_file(spark: SparkSession, location: str) -> DataFrame:
    """Read a category lookup CSV, numbering rows in file order. Fails if the header doesn't match the schema."""
    csv_schema = StructType(
        [column for column in schemas.CATEGORY_LINES if column.name != "line_no"]
    )
    return _read_with_position(spark, location, csv_schema, "line_no").select(
        schemas.CATEGORY_LINES.names
    )


def read_standard_categories(spark: SparkSession) -> DataFrame:
    """Read the bundled lookup of the video service's 32 standard categories."""
    text = (
        resources.files(__package__)
        .joinpath("standard_categories.csv")
        .read_text(encoding="utf-8")
    )
    shared_path = f"{scratch_folder(spark, 'lookup')}/categories.csv"
    files.write_text_atomically(spark, shared_path, text)
    return read_category_file(spark, shared_path)


def _read_with_position(
    spark: SparkSession,
    location: str,
    schema: StructType,
    position_col: str,
    **options: str,
) -> DataFrame:
    # Multiline CSV files are not splittable, so each is read sequentially by a single task.
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_READ_OPTIONS, **options)
        .csv(location)
    )
    return with_position_in_files(df, position_col)
