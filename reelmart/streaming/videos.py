"""Streaming jobs that maintain the video table, category mart and popularity alerts from incoming video fetches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart import schemas
from reelmart.functions.metrics import TIER_LIKE_THRESHOLDS
from reelmart.ingest.quarantine import Quarantine
from reelmart.ingest.videos import conform_videos
from reelmart.models.categories import get_latest_categories, with_category
from reelmart.models.incremental import aggregate_video_totals, with_engagement_rate
from reelmart.models.marts import CATEGORY_DAY_KEYS, published_date
from reelmart.models.videos import is_clean
from reelmart.operators.merges import first_per_key, find_matching_rows, summing_merge
from reelmart.plans.video_load import VIDEO_LAYOUT
from reelmart.scratch import materialize
from reelmart.session import run_concurrently
from reelmart.sources.layout import TableLayout, by_hash, by_month
from reelmart.sources.readers import read_lookup
from reelmart.sources.sinks import IncrementalAggregate, upsert_earliest
from reelmart.sources.tables import Table
from reelmart.streaming.runner import StreamConfig

ALERTS_LAYOUT = TableLayout(
    "The fetch at which each video was first seen to reach each popularity tier."
)
LEDGER_LAYOUT = TableLayout(
    "What each video adds to the category mart, and with the sign -1 what was taken back."
)
TOTALS_LAYOUT = TableLayout(
    "The ledger summed by category id and day.", partitioning=by_month("published_date")
)
CATEGORY_MART_LAYOUT = TableLayout(
    "Arrived videos summed by category and day of publication."
)

_CATEGORY_DAY_KEYS = ("category_id", "published_date")


def ingest_videos(
    spark: SparkSession,
    video_fetches: str,
    video_table: str,
    feed: StreamConfig,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Ingest videos into the table, deduplicating by video_id and keeping the row with the lowest fetch_id.

    Adds a fetch_id column to the table. Videos loaded by other jobs have a null fetch_id and are left unchanged. Rows
    missing video_id or load_ts are quarantined, by default in a location next to the table.
    """
    layout = _with_hash_partitioning(VIDEO_LAYOUT, feed)
    Table(spark, video_table, layout).create(schemas.VIDEOS).add_column(
        schemas.FETCH_ID
    )

    def merge_batch(batch_df: DataFrame) -> None:
        session = batch_df.sparkSession
        conformed_df = conform_videos(batch_df)
        accepted_df = conformed_df.filter("accepted").select(batch_df.columns)
        run_concurrently(
            session,
            lambda: Quarantine.at(
                session, quarantine, beside=video_table
            ).add_rejected_video_rows(conformed_df),
            lambda: upsert_earliest(
                Table(session, video_table, layout),
                accepted_df,
                ["video_id"],
                "fetch_id",
            ),
        )

    return feed.start(
        spark, {"fetches": video_fetches}, schemas.VIDEO_FETCHES, merge_batch
    )


def maintain_category_mart(
    spark: SparkSession,
    video_fetches: str,
    mart_table: str,
    state_folder: str,
    feed: StreamConfig,
    lookup: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily category mart, counting each video once using its lowest fetch_id.

    `state_folder` holds an append-only ledger with one narrow row per video, plus its totals by category ID and day.
    Category names are joined to the totals after every batch, so lookup changes apply to all videos.
    """

    def extract_contributions(fetches_df: DataFrame) -> DataFrame:
        is_counted = (is_clean() & F.col("category_id").isNotNull()).alias("counts")
        measures = ["view_count", "like_count", "comment_count"]
        return _filter_valid_fetches(fetches_df).select(
            "video_id",
            "fetch_id",
            is_counted,
            "category_id",
            published_date(),
            *measures,
        )

    def merge_batch(batch_df: DataFrame) -> None:
        session = batch_df.sparkSession
        ledger = Table(
            session,
            f"{state_folder}/ledger",
            _with_hash_partitioning(LEDGER_LAYOUT, feed),
        )
        totals = Table(session, f"{state_folder}/totals", TOTALS_LAYOUT)
        ledger.append(_build_ledger_entries(ledger, batch_df))
        IncrementalAggregate(
            _CATEGORY_DAY_KEYS, _signed_totals, row_count="video_count"
        ).catch_up(totals, ledger)

        enriched_df = with_category(
            totals.read(), get_latest_categories(read_lookup(session, lookup))
        )
        mart_df = summing_merge(
            enriched_df,
            CATEGORY_DAY_KEYS,
            totals.read().drop(*_CATEGORY_DAY_KEYS).columns,
        )
        Table(session, mart_table, CATEGORY_MART_LAYOUT).replace(
            with_engagement_rate(mart_df, "engagement_rate_percent")
        )

    return feed.start(
        spark,
        {"fetches": video_fetches},
        schemas.VIDEO_FETCHES,
        merge_batch,
        extract_contributions,
    )


def raise_tier_alerts(
    spark: SparkSession, video_fetches: str, alert_table: str, feed: StreamConfig
) -> StreamingQuery:
    """Write one alert per video and popularity tier, from the lowest fetch_id that reaches the tier."""

    def explode_reached_tiers(fetches_df: DataFrame) -> DataFrame:
        reached_tiers = F.array(
            *(
                F.when(F.col("like_count") >= threshold, tier)
                for tier, threshold in TIER_LIKE_THRESHOLDS.items()
            )
        )
        tiers_df = (
            _filter_valid_fetches(fetches_df)
            .withColumn("tier", F.explode(reached_tiers))
            .dropna(subset="tier")
        )
        return tiers_df.select("video_id", "tier", "fetch_id", "like_count", "load_ts")

    def merge_batch(batch_df: DataFrame) -> None:
        alerts = Table(
            batch_df.sparkSession,
            alert_table,
            _with_hash_partitioning(ALERTS_LAYOUT, feed),
        )
        upsert_earliest(alerts, batch_df, ["video_id", "tier"], "fetch_id")

    return feed.start(
        spark,
        {"fetches": video_fetches},
        schemas.VIDEO_FETCHES,
        merge_batch,
        explode_reached_tiers,
    )


def _with_hash_partitioning(layout: TableLayout, feed: StreamConfig) -> TableLayout:
    return replace(layout, partitioning=by_hash("video_id", feed.buckets))


def _filter_valid_fetches(fetches_df: DataFrame) -> DataFrame:
    return fetches_df.dropna(subset=["video_id", "load_ts"])


def _build_ledger_entries(ledger: Table, batch_df: DataFrame) -> DataFrame:
    """Return batch rows that are their video's earliest fetch so far, plus retractions (sign -1) of superseded rows."""
    earliest_df = first_per_key(batch_df, ["video_id"], ["fetch_id"]).withColumn(
        "sign", F.lit(1)
    )
    if not ledger.exists:
        return earliest_df
    earliest_df = materialize(earliest_df)
    existing_df = find_matching_rows(
        ledger.read(ledger.partitions_of(earliest_df)), earliest_df, ["video_id"]
    )
    retractions_df = first_per_key(existing_df, ["video_id"], ["fetch_id"]).withColumn(
        "sign", F.lit(-1)
    )
    first_sign = F.first("sign").over(
        Window.partitionBy("video_id").orderBy("fetch_id", "sign")
    )
    return (
        earliest_df.unionByName(retractions_df)
        .withColumn("leading", first_sign)
        .filter("leading = 1")
        .drop("leading")
    )


def _signed_totals(entries: DataFrame) -> DataFrame:
    totals_df = aggregate_video_totals(
        entries.filter("counts"), [*_CATEGORY_DAY_KEYS, "sign"], "video_count"
    )
    measures = totals_df.drop(*_CATEGORY_DAY_KEYS, "sign").columns
    return summing_merge(
        totals_df.withColumns({name: F.col(name) * F.col("sign") for name in measures}),
        _CATEGORY_DAY_KEYS,
        measures,
    )
