"""Quarantine tables that keep unusable records available for inspection without blocking the loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.ingest.channels import VERDICT_OK, get_rejected_channels
from reelmart.ingest.videos import RUN_VIDEO_KEY, held_videos
from reelmart.operators.lookups import join_narrow_lookup, join_salted_lookup
from reelmart.operators.merges import first_per_key, union_with_source
from reelmart.scratch import materialize, scratch_scope
from reelmart.sources.layout import TableLayout, by_month
from reelmart.sources.sinks import insert_if_absent, delete_by_keys, upsert
from reelmart.sources.tables import Table

_LAYOUTS = {
    "unusable_responses": TableLayout(
        "Responses that failed or hold no JSON object.",
        partitioning=by_month("fetched_at"),
    ),
    "held_videos": TableLayout(
        "Videos that a run found and could not store.",
        partitioning=by_month("fetched_at"),
    ),
    "rejected_video_rows": TableLayout(
        "Waiting video rows that break the table's constraints."
    ),
    "rejected_channel_items": TableLayout(
        "Items of channel responses that can't be stored."
    ),
    "rejected_channel_rows": TableLayout(
        "Waiting channel rows that break the table's constraints."
    ),
}
# The column that identifies a request within a run, by source. Retries share the same value.
_REQUEST_COLUMNS = {
    "search": "page_token",
    "detail": "requested_ids",
    "channel": "batch_no",
}


class Quarantine:
    """Five quarantine tables under one location. Each `add_*` method is idempotent and returns the new row count."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location

    @classmethod
    def at(cls, spark: SparkSession, location: str | None, beside: str) -> Quarantine:
        """Return the quarantine at `location`, defaulting to a sibling of the table path `beside`."""
        return cls(spark, location or f"{beside.rstrip('/')}_quarantine")

    def table(self, name: str) -> Table:
        """unusable_responses, held_videos, rejected_video_rows, rejected_channel_items or rejected_channel_rows."""
        return Table(self._spark, f"{self._location}/{name}", _LAYOUTS[name])

    def add_unusable_responses(
        self,
        responses_by_source: Mapping[str, DataFrame],
        runs: DataFrame | None = None,
    ) -> int:
        """Quarantine unusable responses, given each source's full `responses.classify_responses` output for the runs.

        Each record includes its run's `logical_ts` from `runs`, the request's number of `attempts`, and `answered_at`,
        the time of the first valid response. The last two are updated if a retry has landed since the previous call.
        """
        keys = ["source", "response_id"]
        attempts_by_source = {
            source: _with_request(attempts, source)
            for source, attempts in responses_by_source.items()
        }
        with scratch_scope(self._spark):
            attempts = materialize(
                first_per_key(union_with_source(attempts_by_source), keys, keys)
            )
            answered_at = F.min(F.when(F.isnull("reason"), F.col("fetched_at"))).alias(
                "answered_at"
            )
            request_stats = attempts.groupBy("request").agg(
                F.count("*").alias("attempts"), answered_at
            )
            unusable = join_salted_lookup(
                attempts.dropna(subset="reason"),
                request_stats,
                "request",
                row_id="response_id",
            )
            if runs is None:
                with_logical_ts = unusable.withColumn(
                    "logical_ts", F.lit(None).cast("timestamp_ntz")
                )
            else:
                with_logical_ts = join_narrow_lookup(
                    unusable,
                    runs.select("run_id", "logical_ts"),
                    "run_id",
                    row_id="response_id",
                )
            columns = [
                "run_id",
                "logical_ts",
                "fetched_at",
                "http_status",
                "body",
                "reason",
                "attempts",
                "answered_at",
            ]
            return upsert(
                self.table("unusable_responses"),
                with_logical_ts.select(*keys, *columns),
                keys,
            )

    def add_rejected_video_rows(self, conformed_videos: DataFrame) -> int:
        """Quarantine the rows that `conform_videos` rejected."""
        return self._add(
            "rejected_video_rows",
            conformed_videos.filter("NOT accepted").drop("accepted"),
            ["fetch_id"],
        )

    def add_held_videos(self, search_results: DataFrame) -> int:
        """Quarantine `enrich_search_results` rows with a `held_reason`, and release those that no longer have one."""
        delete_by_keys(
            self.table("held_videos"),
            search_results.filter(F.isnull("held_reason")),
            RUN_VIDEO_KEY,
        )
        return self._add("held_videos", held_videos(search_results), RUN_VIDEO_KEY)

    def add_rejected_channel_items(self, records: DataFrame) -> int:
        """Quarantine the rows from `channel_records` that failed validation."""
        rejected = records.filter(F.col("verdict") != VERDICT_OK)
        return self._add("rejected_channel_items", rejected, ["response_id", "item_no"])

    def add_rejected_channel_rows(self, fetches: DataFrame) -> int:
        """Quarantine the staged channel rows that violate the table's constraints."""
        return self._add(
            "rejected_channel_rows", get_rejected_channels(fetches), ["fetch_id"]
        )

    def _add(self, name: str, df: DataFrame, keys: list[str]) -> int:
        table = self.table(name)
        with scratch_scope(self._spark):
            # Materialize the input: it is small but expensive to compute, and the existence check reads it twice.
            return insert_if_absent(
                table, materialize(df) if table.exists else df, keys
            )


def _with_request(attempts: DataFrame, source: str) -> DataFrame:
    request_param = F.col(_REQUEST_COLUMNS[source]).cast("string").alias("asked")
    request_key = F.struct(
        F.lit(source).alias("source"), "run_id", request_param
    ).alias("request")
    return attempts.select(
        *schemas.RESPONSES.names, F.col("fault").alias("reason"), request_key
    )
