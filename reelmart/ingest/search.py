"""Daily video search: time window, keyword filter, volume limits and pagination."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.json_values import only_string
from reelmart.functions.text import SEARCH_TERMS, mentioned_terms, contains_any_term
from reelmart.functions.times import day_of, hour_start, timestamp_literal
from reelmart.operators.chains import reachable_links
from reelmart.operators.merges import first_per_key
from reelmart.scratch import materialize
from reelmart.sources import responses

# A run stops paginating when it reaches either limit.
MAX_VIDEOS_PER_RUN = 2000
MAX_PAGES_PER_RUN = 50

# Maximum number of page summaries collected into a single row per run.
PAGES_PER_ROW = 1000

_PAGE_SCHEMA = (
    "struct<nextPageToken: string, items: array<struct<id: struct<videoId: variant>>>>"
)
_FIRST_PAGE_TOKEN = "first"


def search_start_date(logical_ts: Column, started_at: Column) -> Column:
    """Return the run's logical date, or the day before `started_at` if the logical date had not yet begun."""
    logical_date = day_of(logical_ts)
    has_begun = logical_date.cast("timestamp_ntz") < started_at
    return F.when(has_begun, logical_date).otherwise(F.date_sub(day_of(started_at), 1))


def filter_search_window(
    videos: DataFrame,
    logical_ts: datetime,
    started_at: datetime,
    before: datetime | None = None,
) -> DataFrame:
    """Filter videos to a run's search window. Without `before` there is no upper bound, so runs overlap."""
    lower_bound = search_start_date(
        timestamp_literal(logical_ts), timestamp_literal(started_at)
    ).cast("timestamp_ntz")
    filtered = videos.filter(F.col("published_at") >= lower_bound)
    return (
        filtered.filter(F.col("published_at") < timestamp_literal(before))
        if before
        else filtered
    )


def run_search_bounds(runs: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the search window's lower bound and video count for each started video run.

    Windows overlap, so counts come from a cumulative daily sum, which avoids a range join between runs and videos.
    """
    started_runs = runs.filter(
        (F.col("job") == "videos") & F.col("started_at").isNotNull()
    )
    bounds = started_runs.withColumn(
        "day", search_start_date(F.col("logical_ts"), F.col("started_at"))
    )
    publish_dates = videos.select(
        day_of(F.col("published_at")).alias("day"), F.lit(1).alias("videos")
    ).dropna()
    daily_counts = (
        publish_dates.union(bounds.select("day", F.lit(0)))
        .groupBy("day")
        .agg(F.sum("videos").alias("videos_on_day"))
    )
    # The unpartitioned window is safe: there is one row per calendar day regardless of input size.
    cumulative_counts = daily_counts.withColumn(
        "videos_in_slice", F.sum("videos_on_day").over(Window.orderBy(F.desc("day")))
    )
    day = F.col("day")
    return bounds.join(cumulative_counts, "day").select(
        "run_id",
        day.cast("timestamp_ntz").alias("day_start"),
        F.concat(day.cast("string"), F.lit("T00:00:00Z")).alias("published_after"),
        (day != day_of(F.col("logical_ts"))).alias("fell_back"),
        "videos_in_slice",
        "videos_on_day",
    )


def keyword_search(videos: DataFrame, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """Return videos whose title contains any of `terms` as a whole word, along with the matched terms."""
    title = F.col("title")
    matching = videos.filter(contains_any_term(title, terms))
    return matching.select(
        "video_id", title, "published_at", mentioned_terms(title, terms).alias("terms")
    )


def latest_videos(videos: DataFrame, limit: int = MAX_VIDEOS_PER_RUN) -> DataFrame:
    """Return the `limit` most recently published videos with a 1-based `position`.

    Hourly counts, which scan only one column, determine a cutoff time. Only videos from the cutoff onward are read in
    full and shuffled, so the final top-N task merges results from few partitions.
    """
    order_by = [F.desc("published_at"), F.asc("video_id")]
    dated_videos = videos.dropna(subset="published_at")
    hourly_counts = (
        dated_videos.groupBy(hour_start(F.col("published_at")).alias("hour"))
        .count()
        .orderBy(F.desc("hour"))
        .take(limit)
    )
    running_totals = accumulate(count for _, count in hourly_counts)
    cutoff = next(
        (
            hour
            for (hour, _), total in zip(hourly_counts, running_totals)
            if total >= limit
        ),
        None,
    )
    candidates = (
        dated_videos.filter(F.col("published_at") >= timestamp_literal(cutoff))
        if cutoff
        else dated_videos
    )
    latest = candidates.hint("rebalance").orderBy(*order_by).limit(limit)
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return latest.select(position, "video_id", "channel_id", "title", "published_at")


def follow_pagination(
    search_pages: DataFrame, pages_per_row: int = PAGES_PER_ROW
) -> DataFrame:
    """Follow each run's page tokens from the first page and return its outcome, page count and video counts.

    The outcome is complete, capped, empty (a page had no items) or broken (a page is missing). Empty and broken runs
    keep no videos. Each run's page summaries are collected into one row for traversal; runs with more than
    `pages_per_row` pages are first pruned to their reachable pages using joins.
    """
    pages = materialize(_summarize_pages(search_pages))
    oversized_runs = (
        pages.groupBy("run_id")
        .count()
        .filter(F.col("count") > pages_per_row)
        .select("run_id")
    )
    if not oversized_runs.isEmpty():
        pages = _drop_unreachable_pages(pages, materialize(oversized_runs))

    usable_page = F.when(
        F.col("usable"),
        F.struct("token", F.struct("has_items", "videos", "next_token")),
    )
    runs = pages.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(usable_page)).alias("by_token")
    )
    initial_state = _build_pagination_state(
        F.lit(None).cast("string"),
        F.lit(0),
        F.lit(0).cast("long"),
        F.lit(_FIRST_PAGE_TOKEN),
    )
    final_state = F.aggregate(
        F.array_repeat(F.lit(0), MAX_PAGES_PER_RUN),
        initial_state,
        lambda state, _: _advance_pagination(state),
    )
    outcomes = runs.select("run_id", final_state.alias("end")).select(
        "run_id", "end.outcome", "end.pages", "end.videos_seen"
    )
    videos_kept = F.when(
        F.col("outcome").isin("complete", "capped"), F.col("videos_seen")
    ).otherwise(0)
    return outcomes.withColumn("videos_kept", videos_kept)


def _summarize_pages(search_pages: DataFrame) -> DataFrame:
    """Summarize the latest usable response per run and page token, falling back to an unusable one."""

    def prefix_token(token: Column) -> Column:
        return F.concat(F.lit("token "), token)

    items = F.col("page.items")
    next_token = F.col("page.nextPageToken")
    summaries = responses.with_page(search_pages, _PAGE_SCHEMA).withColumns(
        {
            "token": F.coalesce(
                prefix_token(F.col("page_token")), F.lit(_FIRST_PAGE_TOKEN)
            ),
            "next_token": F.when(next_token != "", prefix_token(next_token)),
            "has_items": F.zeroifnull(F.array_size(items)) > 0,
            "videos": F.zeroifnull(
                F.array_size(
                    F.filter(items, lambda item: only_string(item.id.videoId) != "")
                )
            ),
        }
    )
    latest = first_per_key(
        summaries,
        ["run_id", "token"],
        list(map(F.desc, ["usable", "fetched_at", "response_id"])),
    )
    return latest.select(
        "run_id", "token", "next_token", "usable", "has_items", "videos"
    )


def _drop_unreachable_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Drop pages of `runs` that are unreachable from the first page. Placeholder rows preserve runs left with none."""
    links = pages.join(runs, "run_id", "left_semi")
    reachable = reachable_links(
        links, ["run_id"], "token", "next_token", _FIRST_PAGE_TOKEN, MAX_PAGES_PER_RUN
    )
    return (
        pages.join(runs, "run_id", "left_anti")
        .unionByName(reachable)
        .unionByName(runs, allowMissingColumns=True)
    )


def _build_pagination_state(
    outcome: Column, page_count: Column, videos_seen: Column, token: Column
) -> Column:
    return F.struct(
        outcome.alias("outcome"),
        page_count.alias("pages"),
        videos_seen.alias("videos_seen"),
        token.alias("token"),
    )


def _advance_pagination(state: Column) -> Column:
    page = F.try_element_at("by_token", state["token"])
    page_count = state["pages"] + 1
    videos_seen = state["videos_seen"] + page["videos"]
    outcome = (
        F.when(~page["has_items"], "empty")
        .when(page["next_token"].isNull(), "complete")
        .when(
            (videos_seen >= MAX_VIDEOS_PER_RUN) | (page_count >= MAX_PAGES_PER_RUN),
            "capped",
        )
    )
    return (
        F.when(state["outcome"].isNotNull(), state)
        .when(page.isNull(), state.withField("outcome", F.lit("broken")))
        .otherwise(
            _build_pagination_state(
                outcome,
                page_count,
                videos_seen,
                F.coalesce(page["next_token"], state["token"]),
            )
        )
    )
