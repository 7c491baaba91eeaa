"""The category dimension."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import timestamp_literal
from reelmart.operators.merges import first_per_key

# Category group priorities, mainstream groups, and short names of the top categories by id.
GROUP_PRIORITIES = {
    "Entertainment": 1,
    "Sports & Gaming": 2,
    "Education & News": 3,
    "Lifestyle": 4,
    "Content Creation": 5,
}
OTHER_GROUP_PRIORITY = 6
MAINSTREAM_GROUPS = ("Entertainment", "Sports & Gaming")
TOP_CATEGORIES = {
    "10": "Music",
    "20": "Gaming",
    "17": "Sports",
    "23": "Comedy",
    "24": "Entertainment",
}
SHORT_NAME_BYTES = 20


def get_latest_categories(lookup: DataFrame) -> DataFrame:
    """Deduplicate the lookup by category id, keeping the row with the highest line number."""
    return first_per_key(lookup, ["category_id"], [F.desc("line_no")])


def build_category_dimension(lookup: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per category id, with priorities, flags and short names."""
    category_id = F.col("category_id")
    name = F.col("category_name")
    group = F.col("category_group")
    return get_latest_categories(lookup).select(
        category_id,
        name,
        group,
        _flag(F.col("is_active") == "TRUE").alias("is_active_flag"),
        F.col("priority").alias("display_priority"),
        _map_values(group, GROUP_PRIORITIES, F.lit(OTHER_GROUP_PRIORITY)).alias(
            "group_priority"
        ),
        _flag(group.isin(*MAINSTREAM_GROUPS)).alias("is_mainstream_flag"),
        _flag(category_id.isin(*TOP_CATEGORIES)).alias("is_top_category_flag"),
        _map_values(category_id, TOP_CATEGORIES, name).alias("short_name"),
        F.substring_index(name, "/", 1).alias("primary_topic"),
        (F.octet_length(name) < SHORT_NAME_BYTES).alias("is_short_name"),
        timestamp_literal(as_of).alias("updated_at"),
    )


def with_category(
    df: DataFrame, categories: DataFrame, unmatched: str | None = None
) -> DataFrame:
    """Add category_name and category_group with a left join, filling nulls with `unmatched` if provided.

    `categories` must have one row per id. Spark broadcasts it if it is small enough, and uses a shuffle join otherwise.
    """
    label_cols = ["category_name", "category_group"]
    joined_df = df.join(
        categories.select("category_id", *label_cols), "category_id", "left"
    )
    return joined_df if unmatched is None else joined_df.fillna(unmatched, label_cols)


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _map_values(
    column: Column, mapping: Mapping[str, str | int], default: Column
) -> Column:
    return F.coalesce(
        *(F.when(column == key, value) for key, value in mapping.items()), default
    )
