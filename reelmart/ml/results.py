"""Persist classifier predictions and evaluation reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmart.sources.layout import TableLayout
from reelmart.sources.tables import Table


@dataclass(frozen=True)
class ClassificationResult:
    """Persisted predictions and their single-row evaluation report."""

    predictions: DataFrame
    report: DataFrame


def save_results(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], location: str
) -> ClassificationResult:
    """Write the predictions and their evaluation report as two tables under `location`."""
    spark = predictions.sparkSession
    saved_df = (
        Table(spark, f"{location}/predictions", TableLayout("The model's predictions."))
        .replace(predictions)
        .read()
    )
    report = Table(
        spark, f"{location}/report", TableLayout("How good the predictions are.")
    ).replace(evaluate(saved_df))
    return ClassificationResult(saved_df, report.read())
