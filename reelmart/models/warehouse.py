"""Materialize the models as tables under a warehouse location."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.times import to_naive_utc, in_period, date_to_year_month
from reelmart.models import marts
from reelmart.models.categories import build_category_dimension
from reelmart.models.layouts import MODEL_LAYOUTS
from reelmart.models.videos import clean_videos, stage_videos
from reelmart.session import run_concurrently
from reelmart.sources.tables import Table

_VIEW_COLUMNS = ("view_count", "views_day_1", "total_views")


class Warehouse:
    """Builds and reads the six models. Each build fully overwrites its table, so an interrupted one is safe to rerun."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, model: str) -> Table:
        """Return the table for a model."""
        return Table(self.spark, f"{self.location}/{model}", MODEL_LAYOUTS[model])

    def read(self, model: str) -> DataFrame:
        """Read the latest build of a model."""
        return self.table(model).read()

    def read_clean_videos(
        self, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read clean videos published in [start, end), pruning month partitions outside that range."""
        table = self.table("clean_videos")
        inclusive_end = (
            to_naive_utc(end) - timedelta.resolution if end else datetime.max
        )
        months = [
            month
            for month in table.partitions
            if date_to_year_month(to_naive_utc(start))
            <= month
            <= date_to_year_month(inclusive_end)
        ]
        return table.read(months).filter(in_period(F.col("published_at"), start, end))

    def build(self, videos: DataFrame, lookup: DataFrame, as_of: datetime) -> None:
        """Build every model from its materialized upstream tables."""

        def build_video_models() -> DataFrame:
            return self.build_clean_videos(
                self.write("staging_videos", stage_videos(videos))
            )

        clean_df, categories = run_concurrently(
            self.spark,
            build_video_models,
            lambda: self.write(
                "dim_categories", build_category_dimension(lookup, as_of)
            ),
        )
        recent_df = self.read_clean_videos(as_of - marts.RISING_WINDOW)
        run_concurrently(
            self.spark,
            lambda: self.write(
                "rising_videos", marts.rising_videos(recent_df, categories, as_of)
            ),
            lambda: self.build_daily_marts(clean_df, categories),
        )

    def build_daily_marts(self, clean_df: DataFrame, categories: DataFrame) -> None:
        """Rebuild the daily channel and category marts."""
        run_concurrently(
            self.spark,
            lambda: self.write("channel_daily", marts.channel_daily(clean_df)),
            lambda: self.write(
                "category_daily", marts.category_daily(clean_df, categories)
            ),
        )

    def write(self, model: str, df: DataFrame) -> DataFrame:
        """Overwrite a model's table with `df` and read it back."""
        return self.table(model).replace(df).read()

    def build_clean_videos(self, staged_df: DataFrame) -> DataFrame:
        """Rebuild the clean video table and read it back."""
        table = self.table("clean_videos")
        # Range partitioning samples its input, so repartition first to avoid computing the derived columns twice.
        return table.replace(
            clean_videos(table.layout.spread(staged_df)), already_spread=True
        ).read()

    def reload_month(self, staged_df: DataFrame, month: date) -> None:
        """Rebuild the clean video partition containing the given date, leaving other partitions' files untouched."""
        start = datetime(month.year, month.month, 1)
        end = (start + timedelta(days=31)).replace(day=1)
        table = self.table("clean_videos")
        clean_df = clean_videos(
            table.layout.spread(
                staged_df.filter(in_period(F.col("published_at"), start, end))
            )
        )
        table.replace_partitions(
            clean_df, [date_to_year_month(month)], already_spread=True
        )

    def summary(self) -> DataFrame:
        """Return row_count and total_views for each materialized model. total_views is null for the dimension."""

        def summarize_model(model: str) -> DataFrame:
            df = self.read(model)
            total_views = next(
                (
                    F.zeroifnull(F.sum(name))
                    for name in _VIEW_COLUMNS
                    if name in df.columns
                ),
                F.lit(None),
            )
            return df.agg(
                F.lit(model).alias("model"),
                F.count("*").alias("row_count"),
                total_views.cast("long").alias("total_views"),
            )

        return reduce(DataFrame.union, map(summarize_model, MODEL_LAYOUTS))

    def create_views(self) -> None:
        """Register each built model as a Spark SQL temp view of the same name. DESCRIBE shows its column comments."""
        for model in MODEL_LAYOUTS:
            if (table := self.table(model)).exists:
                table.read().createOrReplaceTempView(model)
