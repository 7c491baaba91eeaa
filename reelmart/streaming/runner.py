"""Run a micro-batch merge over files as they arrive in landing directories."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmart.operators.merges import union_with_source
from reelmart.scratch import scratch_scope
from reelmart.sources.readers import require_file_columns, stream_rows


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a file-based streaming job.

    `checkpoint` is where Spark tracks processed files. Without a trigger `interval`, such as "5 minutes", the job
    processes the available files and stops. Keyed jobs hash-partition new tables into `buckets` buckets and rewrite only
    those that a batch changes. Use about one bucket per gigabyte of expected table size.
    """

    checkpoint: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None
    buckets: int = 32

    def start(
        self,
        spark: SparkSession,
        source_dirs: Mapping[str, str],
        schema: StructType,
        merge_batch: Callable[[DataFrame], None],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df.drop("source"),
    ) -> StreamingQuery:
        """Start a query that checks new Parquet files for missing columns, then calls `merge_batch` on each micro-batch.

        `prepare` receives all input rows, with their `source_dirs` key in a `source` column. Unused columns are pruned.
        """
        validated_files: set[str] = set()

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            session = batch_df.sparkSession
            for path in source_dirs.values() if self.file_format == "parquet" else ():
                input_files = set(
                    session.read.schema(schema).parquet(path).inputFiles()
                )
                require_file_columns(session, input_files - validated_files, schema)
                validated_files.update(input_files)
            with scratch_scope(session):
                merge_batch(batch_df)

        def read_stream(path: str) -> DataFrame:
            return stream_rows(
                spark, path, schema, self.file_format, self.files_per_batch
            )

        stream_df = prepare(
            union_with_source(
                {name: read_stream(path) for name, path in source_dirs.items()}
            )
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self.checkpoint)
        )
