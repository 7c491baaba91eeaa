"""Forecast daily uploads per category, to plan load volume and request quota.

The weekly total across categories follows a damped trend. It is allocated to categories by recency-weighted volume,
then to days by each category's day-of-week seasonality, which is shrunk toward the global pattern for small categories.
"""

from __future__ import annotations

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import day_of
from reelmart.scratch import materialize

DAYS_PER_WEEK = 7
# Exponential decay factor per week of history, and trend damping factor per forecast week.
WEEKLY_DECAY = 0.7
TREND_DAMPING = 0.8
# Strength of the global day-of-week prior, as a pseudocount of videos per category.
SEASONALITY_PRIOR_VIDEOS = 200

_log = logging.getLogger(__name__)


def upload_forecast(videos: DataFrame, start_date: date, weeks: int = 2) -> DataFrame:
    """Return `forecast_videos` per category and day from `start_date`, fitted on all earlier days.

    `actual_videos` is the observed count, and `baseline_videos` is the seasonal naive forecast: the count on the same
    weekday in the last week of history. The model is first backtested on the weeks before `start_date`, and the
    forecast falls back to the baseline unless the model beats it.
    """
    horizon = weeks * DAYS_PER_WEEK
    counts = materialize(_daily_counts(videos, start_date, horizon))
    # Safe to collect: one row per calendar day.
    daily_totals = dict(
        counts.filter(F.col("day") < 0).groupBy("day").agg(F.sum("videos")).collect()
    )

    def sum_abs_error(column: str) -> Column:
        return F.sum(F.abs(F.col(column) - F.col("actual_videos")))

    backtest = _forecast(counts, daily_totals, origin=-horizon, horizon=horizon)
    beats_baseline = backtest.agg(
        sum_abs_error("modelled") < sum_abs_error("baseline_videos")
    ).first()[0]
    if not beats_baseline:
        _log.warning(
            "Forecasting by the baseline, as the model did no better on the last %d days.",
            horizon,
        )
    return _forecast(counts, daily_totals, origin=0, horizon=horizon).select(
        "category_id",
        F.date_add(F.lit(start_date), F.col("ahead")).alias("forecast_date"),
        "actual_videos",
        "baseline_videos",
        F.col("modelled" if beats_baseline else "baseline_videos")
        .cast("double")
        .alias("forecast_videos"),
    )


def _daily_counts(videos: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Count videos per category and day offset from `start_date`."""
    day = F.datediff(day_of(F.col("published_at")), F.lit(start_date))
    eligible = videos.filter(F.col("category_id").isNotNull() & (day < horizon))
    return eligible.groupBy("category_id", day.alias("day")).agg(
        F.count("*").alias("videos")
    )


def _forecast(
    counts: DataFrame, daily_totals: dict[int, int], origin: int, horizon: int
) -> DataFrame:
    """Return actual, baseline and modelled counts for each category seen before `origin` and each day `ahead` of it."""
    day = F.col("day") - origin
    days_ahead = F.col("ahead")
    n_videos = F.col("videos")
    weekday = days_ahead % DAYS_PER_WEEK
    weight = F.when(day < 0, F.pow(WEEKLY_DECAY, F.floor((-1 - day) / DAYS_PER_WEEK)))

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    grid = (
        counts.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .groupBy("category_id", "ahead")
        .agg(
            sum_if(n_videos, day == days_ahead).alias("actual_videos"),
            sum_if(n_videos, day == weekday - DAYS_PER_WEEK).alias("baseline_videos"),
            sum_if(n_videos * weight, day < 0).alias("recent"),
            sum_if(
                n_videos * weight, F.pmod(day, F.lit(DAYS_PER_WEEK)) == weekday
            ).alias("recent_on_weekday"),
            F.bool_or(day < 0).alias("seen_before"),
        )
    )
    global_seasonality, trend_factors = _fit_global_seasonality_and_trend(
        daily_totals, origin, horizon // DAYS_PER_WEEK
    )
    pseudocount = SEASONALITY_PRIOR_VIDEOS * F.get(F.lit(global_seasonality), weekday)
    weekday_share = (F.col("recent_on_weekday") + pseudocount) / (
        F.col("recent") + SEASONALITY_PRIOR_VIDEOS
    )
    week_total = F.col("recent") * F.get(
        F.lit(trend_factors), F.floor(days_ahead / DAYS_PER_WEEK).cast("int")
    )
    return grid.filter("seen_before").withColumn("modelled", week_total * weekday_share)


def _fit_global_seasonality_and_trend(
    daily_totals: dict[int, int], origin: int, weeks: int
) -> tuple[list[float], list[float]]:
    """Return the global weekday shares and each forecast week's total relative to the weighted historical total."""
    past_weeks = max(
        2, (origin - 1 - min(daily_totals, default=origin)) // DAYS_PER_WEEK + 1
    )
    days = range(origin - past_weeks * DAYS_PER_WEEK, origin)
    history = np.array([daily_totals.get(day, 0) for day in days], dtype=float).reshape(
        past_weeks, DAYS_PER_WEEK
    )
    week_offsets = np.arange(1 - past_weeks, 1)
    weights = WEEKLY_DECAY**-week_offsets
    weekday_totals = weights @ history
    if not weekday_totals.any():
        return [1 / DAYS_PER_WEEK] * DAYS_PER_WEEK, [0.0] * weeks
    slope, level = np.polyfit(
        week_offsets, history.sum(axis=1), deg=1, w=np.sqrt(weights)
    )
    weekly_forecast = np.maximum(
        level + slope * np.cumsum(TREND_DAMPING ** np.arange(1, weeks + 1)), 0
    )
    return (weekday_totals / weekday_totals.sum()).tolist(), (
        weekly_forecast / weekday_totals.sum()
    ).tolist()
