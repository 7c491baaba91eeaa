"""Video features used by the classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.durations import duration_seconds
from reelmart.functions.topics import parse_distinct_topics


def title_words() -> Column:
    """Return the distinct lowercase words in the full title."""
    title = F.lower(F.coalesce("title", F.lit("")))
    return F.array_distinct(F.regexp_extract_all(title, F.lit(r"[\p{L}\p{Nd}]+"), 0))


def duration_bucket() -> Column:
    """Return the log2 bucket of the duration, or 0 if it is unknown."""
    return F.floor(F.log2(duration_seconds(F.col("duration_raw")) + 1))


def content_tokens() -> Column:
    """Return title words, topics, duration bucket and caption flag as a string array. Inputs may be null or invalid."""
    topics = F.transform(
        parse_distinct_topics(F.col("topic_categories")),
        lambda topic: F.concat(F.lit("topic="), topic),
    )
    metadata_tokens = F.array(
        F.concat_ws("=", F.lit("duration"), duration_bucket()),
        F.concat_ws("=", F.lit("has caption"), "has_caption"),
    )
    return F.concat(title_words(), topics, metadata_tokens)
