"""Row-level data quality rules and violation reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import get_matching_labels


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule for one column. A row fails if `broken` is true, and passes if it is false or null."""

    column: str
    name: str
    broken: Column

    @property
    def label(self) -> str:
        return f"{self.column}.{self.name}"


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(column, "not_null", F.col(column).isNull())


def non_negative(column: str) -> Rule:
    """Require the column to be non-negative."""
    return Rule(column, "non_negative", F.col(column) < 0)


def in_range(column: str, low: float, high: float) -> Rule:
    """Require the column to be between `low` and `high`, inclusive."""
    return Rule(column, f"range_{low}_{high}", ~F.col(column).between(low, high))


def matches(column: str, pattern: str) -> Rule:
    """Require the column to fully match the regular expression."""
    return Rule(column, "format", ~F.col(column).rlike(rf"\A(?:{pattern})\z"))


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule in a single pass, with the labels of all failed rules in `violations`."""
    has_violation = F.greatest(F.lit(False), *(rule.broken for rule in rules))
    return df.filter(has_violation).withColumn(
        "violations", get_matching_labels({r.label: r.broken for r in rules})
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Rows with a null in any key column are ignored."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 1)


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], example_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one report row per rule in a single pass: `column_name`, `rule`, `rows_checked` and `violations`.

    For each of the `example_columns`, `first_<name>` holds its minimum value among the violating rows.
    """
    rule_summaries = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(rule.broken).alias("violations"),
            *(
                F.min(F.when(rule.broken, F.col(name))).alias(f"first_{name}")
                for name in example_columns
            ),
        )
        for rule in rules
    ]
    return df.agg(F.array(*rule_summaries).alias("lines")).select(F.inline("lines"))


def conform(
    df: DataFrame,
    defaults: Mapping[str, Any],
    violation_conditions: Mapping[str, Column],
) -> DataFrame:
    """Fill nulls with the table's defaults, then add a `violations` array and an `accepted` flag to each row."""
    filled = df.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )
    return filled.withColumn(
        "violations", get_matching_labels(violation_conditions)
    ).withColumn("accepted", F.size("violations") == 0)
