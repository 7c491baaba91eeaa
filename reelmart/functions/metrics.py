"""Ratios, rates and popularity tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum like count for each popularity tier.
TIER_LIKE_THRESHOLDS = {"viral": 1000, "popular": 500, "good_start": 100}
LOWEST_TIER = "normal"
VIRAL_LIKE_THRESHOLD = TIER_LIKE_THRESHOLDS["viral"]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator if the denominator is positive, otherwise 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator if the denominator is positive, otherwise null."""
    return ratio(numerator * 100.0, denominator)


def sum_non_negative(count: Column) -> Column:
    """Sum the non-negative counts in a group, returning 0 if there are none."""
    return F.sum(F.greatest(count, F.lit(0)))


def popularity_tier(likes: Column) -> Column:
    """Return the highest tier whose threshold the like count meets. Null counts get the lowest tier."""
    return F.coalesce(
        *(
            F.when(likes >= threshold, tier)
            for tier, threshold in TIER_LIKE_THRESHOLDS.items()
        ),
        F.lit(LOWEST_TIER),
    )
