"""Parse JSON strictly, without failing a row on a single malformed value."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Generated randomly at import time, so it won't collide with input data.
_SENTINEL = uuid.uuid4().hex


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys, which are valid JSON. The last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless the entire text is exactly one valid JSON value."""
    allow_duplicate_json_keys(SparkSession.active())

    def unwrap_value(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == _SENTINEL,
            F.variant_get(pair, "$[0]", "variant"),
        )

    # Spark ignores content after the first value. The sentinel is at index 1 only if the text is exactly one value.
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))
    return F.transform(F.array(F.try_parse_json(wrapped_json)), unwrap_value)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark doesn't inline it into every filter on the column."""
    return F.explode(F.array(value))


def only_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_string_array(value: Column) -> Column:
    """Return the string elements of a variant array in order, or an empty array if the value is not an array."""
    strings = F.array_compact(
        F.transform(value.try_cast("array<variant>"), only_string)
    )
    return F.coalesce(strings, F.array().cast("array<string>"))


def parse_count(text: Column) -> Column:
    """Parse a count string, returning 0 if it is missing and null if it is not a decimal 64-bit integer."""
    return F.when(text.isNull(), 0).when(
        text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long")
    )
