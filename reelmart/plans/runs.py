"""Select the runs to load, so that cost scales with the selection rather than the full landing history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions.times import day_of
from reelmart.operators.lookups import join_narrow_lookup
from reelmart.sources.readers import read_rows

VIDEO_JOB, CHANNEL_JOB = "videos", "channels"
# Sort key that defines the order in which runs are applied.
RUN_ORDER = ("logical_ts", "run_id")


@dataclass(frozen=True)
class RunSelection:
    """Selects one run, a logical date range, or all runs (the default). Dates come from the `load_runs` table."""

    load_runs: str | None = None
    run_id: int | None = None
    first_day: date = date.min
    last_day: date = date.max

    def listed(self, spark: SparkSession, job: str | None = None) -> DataFrame:
        """Read the `RUN_ORDER` columns of the selected runs from `load_runs`, optionally filtered by job."""
        if self.load_runs is None:
            raise ValueError(
                "Name the table of load runs to choose runs by their job or day."
            )
        runs = read_rows(spark, self.load_runs, schemas.LOAD_RUNS)
        in_range = runs.filter(
            day_of(F.col("logical_ts")).between(str(self.first_day), str(self.last_day))
        )
        return self._with_id(
            in_range.filter(F.col("job") == job) if job else in_range
        ).select(*RUN_ORDER)

    def times(self, spark: SparkSession) -> DataFrame | None:
        """Return the selected runs of all jobs with their logical timestamps, or None if `load_runs` is unset."""
        return self.listed(spark) if self.load_runs else None

    def own(self, pages: DataFrame) -> DataFrame:
        """Filter responses to the selected runs."""
        if (self.first_day, self.last_day) == (date.min, date.max):
            return self._with_id(pages)
        return join_runs(pages, self.listed(pages.sparkSession)).select(pages.columns)

    def _with_id(self, df: DataFrame) -> DataFrame:
        return df if self.run_id is None else df.filter(F.col("run_id") == self.run_id)


def join_runs(
    df: DataFrame, runs: DataFrame, id_column: str = "response_id"
) -> DataFrame:
    """Filter rows to the given runs and add logical_ts. The run_id range predicate is pushed down to the scan."""
    min_run_id, max_run_id = runs.select(F.min("run_id"), F.max("run_id")).first()
    in_range = df.filter(F.col("run_id").between(F.lit(min_run_id), F.lit(max_run_id)))
    return join_narrow_lookup(
        in_range, runs.select(*RUN_ORDER), "run_id", id_column
    ).dropna(subset="logical_ts")
