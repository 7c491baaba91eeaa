"""Data quality audits on raw rows, before downstream filters can hide problems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json_values import parse_json_strict
from reelmart.functions.times import parse_time
from reelmart.ingest.videos import COUNT_FIELDS
from reelmart.operators.constraints import (
    Rule,
    non_negative,
    not_null,
    build_rule_report,
    find_violations,
)
from reelmart.operators.merges import union_with_source
from reelmart.sources.tables import Table

REQUIRED_VIDEO_COLUMNS = (
    "video_id",
    "channel_id",
    "published_at",
    "title",
    "view_count",
    "like_count",
)

_PAYLOAD_SCHEMA = "id struct<videoId: string>, snippet struct<channelId: string, publishedAt: string, title: string>"


def source_rules() -> list[Rule]:
    """Return the validation rules for raw video rows: non-null required columns and non-negative counts."""
    return [*map(not_null, REQUIRED_VIDEO_COLUMNS), *map(non_negative, COUNT_FIELDS)]


def check_sources(
    sources: Mapping[str, DataFrame], violations_table: Table
) -> DataFrame:
    """Return the violation count and smallest violating video id for each source and rule.

    The sources are scanned once for violating rows, which overwrite `violations_table`.
    """
    rules = source_rules()
    violations_table.replace(
        union_with_source(
            {name: find_violations(df, rules) for name, df in sources.items()}
        )
    )

    def build_source_report(name: str) -> DataFrame:
        report = build_rule_report(
            violations_table.read().filter(F.col("source") == name), rules, ["video_id"]
        )
        return report.withColumn(
            "rows_checked", sources[name].select(F.count("*")).scalar()
        )

    return union_with_source({name: build_source_report(name) for name in sources})


def duplicate_video_keys(fetches: DataFrame) -> DataFrame:
    """Find duplicate video ids in the pending rows, with a redelivery count and a flag for conflicting values."""
    compared_fields = F.struct("channel_id", "published_at", "title")
    delivery_counts = fetches.groupBy(
        "fetch_id", "video_id", "load_ts", "channel_id", "published_at", "title"
    ).count()
    row_count = F.sum("count")
    fetch_count = F.count("*")
    per_video = delivery_counts.groupBy("video_id").agg(
        row_count.alias("row_count"),
        fetch_count.alias("fetch_count"),
        (row_count - fetch_count).alias("redelivered"),
        F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"),
        (F.min(compared_fields) != F.max(compared_fields)).alias("conflicting"),
    )
    return per_video.filter(F.col("row_count") > 1)


def orphan_references(
    videos: DataFrame, channels: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Find channel and category foreign keys with no parent row. Videos are aggregated before the join."""

    def find_orphans(foreign_key: str, parent_df: DataFrame) -> DataFrame:
        grouped = videos.filter(F.col(foreign_key).isNotNull()).groupBy(foreign_key)
        references = grouped.agg(
            F.count("*").alias("videos"), F.max("load_ts").alias("last_load_ts")
        )
        return references.join(parent_df, foreign_key, "left_anti").withColumnRenamed(
            foreign_key, "missing_id"
        )

    orphans = {
        "channel": find_orphans("channel_id", channels),
        "category": find_orphans("category_id", lookup),
    }
    return union_with_source(orphans, "relation")


def payload_audit(videos: DataFrame) -> DataFrame:
    """Return one row per video and column that is `missing` or `different` compared to a non-null payload value."""
    payload = F.col("raw_payload")
    snippet = F.col("item.snippet")
    raw_values = {
        "video_id": F.col("item.id.videoId"),
        "channel_id": snippet["channelId"],
        "title": snippet["title"],
        "published_at": snippet["publishedAt"],
    }
    expected_values = {
        **raw_values,
        "published_at": parse_time(raw_values["published_at"]),
    }
    mismatches = {
        name: ~F.col(name).eqNullSafe(F.coalesce(value, name))
        for name, value in expected_values.items()
    }

    def build_finding(name: str) -> Column:
        finding_type = F.when(
            mismatches[name],
            F.when(F.col(name).isNull(), "missing").otherwise("different"),
        )
        return F.struct(
            F.lit(name).alias("field"),
            finding_type.alias("finding"),
            raw_values[name].alias("payload_value"),
        )

    # from_json is fast but permissive, so the few mismatched payloads are also validated with a strict parser.
    is_confirmed = F.when(
        F.greatest(*mismatches.values()), parse_json_strict(payload)
    ).isNotNull()
    findings = F.inline(F.when(is_confirmed, F.array(*map(build_finding, raw_values))))
    parsed = videos.withColumn("item", F.from_json(payload, _PAYLOAD_SCHEMA))
    return parsed.select("video_id", findings).filter(F.col("finding").isNotNull())
