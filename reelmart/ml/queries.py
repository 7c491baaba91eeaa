"""ML queries over a snapshot directory. Trained models and evaluation reports are written to a scratch directory."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart.ml import forecast, segments
from reelmart.ml.categories import classify_categories
from reelmart.ml.viral import classify_viral
from reelmart.scratch import scratch_folder
from reelmart.sources.snapshot import Snapshot

TRAIN_BEFORE = datetime(2026, 4, 1)
FORECAST_FROM = date(2026, 4, 13)

_log = logging.getLogger(__name__)


def category_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the category of every video that is recent or has no known category."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "category-model")
    result = classify_categories(
        snapshot["raw_videos"], snapshot["video_categories"], train_before, output_dir
    )
    _log.info("Category classifier: %s", result.report.first().asDict())
    return result.predictions.drop("category_id")


def viral_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return each recent video's predicted probability of reaching the viral tier, with its actual label."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_folder(spark, "viral-model")
    result = classify_viral(
        snapshot["raw_videos"], snapshot["raw_channels"], train_before, output_dir
    )
    _log.info("Viral classifier: %s", result.report.first().asDict())
    return result.predictions


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into four size segments by view, subscriber and video counts."""
    return segments.channel_segments(Snapshot(spark, data_dir)["raw_channels"])


def upload_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Return a two-week forecast of daily uploads per category, with actual counts and a baseline."""
    return forecast.upload_forecast(Snapshot(spark, data_dir)["raw_videos"], first_day)
