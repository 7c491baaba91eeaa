"""Table maintenance: register existing files, compact small files and list unreferenced directories."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelmart.sources.readers import require_file_columns
from reelmart.sources.tables import Table


def adopt_files(spark: SparkSession, parquet_files: str, table: str) -> None:
    """Create a table from unpartitioned Parquet files. The files aren't copied, so they must remain in place."""
    target = Table(spark, table)
    if target.exists:
        raise FileExistsError(f"There is a table at {table} already.")
    df = spark.read.parquet(parquet_files)
    require_file_columns(spark, df.inputFiles(), df.schema)
    target.create(df.schema, adopt=parquet_files)


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the small files left by repeated appends. Adopted files are rewritten into the table's partitions."""
    target = Table(spark, table)
    target.replace(
        target.read() if target.layout.partitioning else target.read().hint("rebalance")
    )


def list_unused_folders(spark: SparkSession, table: str) -> list[str]:
    """List the directories that the current table version doesn't reference.

    They are safe to delete once no job is using the table and every downstream incremental mart has caught up.
    """
    return Table(spark, table).unused_folders()
