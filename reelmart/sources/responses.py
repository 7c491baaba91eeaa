"""Parse raw API responses. A response is usable if its status is 200 and its body is valid JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json_values import evaluate_once, parse_json_strict
from reelmart.functions.text import split_ids
from reelmart.operators.merges import first_per_key

# Item fields used by the load jobs. Missing fields and fields of an incompatible type are read as null.
SEARCH_ITEM_SCHEMA = """struct<
    id: struct<videoId: variant>,
    snippet: struct<channelId: string, publishedAt: string, title: string>>"""
DETAIL_ITEM_SCHEMA = """struct<
    id: string,
    snippet: struct<categoryId: string>,
    contentDetails: struct<duration: string, caption: string>,
    topicDetails: struct<topicCategories: variant>,
    statistics: struct<
        viewCount: string, likeCount: string, commentCount: string, dislikeCount: string, favoriteCount: string>>"""
CHANNEL_ITEM_SCHEMA = """struct<
    id: string,
    snippet: struct<title: string, description: string, publishedAt: string, country: string>,
    statistics: struct<viewCount: string, subscriberCount: string, videoCount: string>>"""

# The order in which items are applied.
ITEM_ORDER = ("fetched_at", "response_id", "item_no")

REQUEST_FAILED = "request_failed"
BAD_BODY = "bad_body"
EMPTY = "empty"
DELIVERED = "delivered"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`, keeping the earliest."""
    return first_per_key(responses, ["response_id"], ["fetched_at"])


def is_usable() -> Column:
    """Return whether a response has status 200 and a valid JSON body."""
    return _parse_body().isNotNull()


def with_page(responses: DataFrame, page_schema: str) -> DataFrame:
    """Add a `usable` flag and `page`: the body parsed as `page_schema`, or null unless it is a usable JSON object."""
    parsed = responses.withColumn("_document", evaluate_once(_parse_body()))
    document = F.col("_document")
    return parsed.withColumns(
        {"usable": document.isNotNull(), "page": document.try_cast(page_schema)}
    ).drop(document)


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add `item_count` and `outcome`: request_failed, bad_body, empty or delivered."""
    return _with_classification(responses, "variant").select(
        *responses.columns, "item_count", "outcome"
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one classified attempt record per response, retaining the body only if `fault` is set.

    `fault` is the first match among no_answer, http_error, no_body and bad_body (anything but a single JSON object).
    """
    return (
        _with_classification(responses, "variant")
        .select(_attempt_struct(responses))
        .select("attempt.*")
    )


def parse_responses(
    responses: DataFrame, item_schema: str, with_payload: bool = False
) -> DataFrame:
    """Extract items and attempts in one pass: the rows of `items`, plus a null-item row per response without items.

    The `attempt` column of each response's first row holds its `classify_responses` record.
    """
    pages = _with_classification(responses, item_schema)
    entries = F.posexplode_outer(_zip_page_items(F.col("page"), with_payload)).alias(
        "index", "entry"
    )
    exploded = pages.select("*", _attempt_struct(responses)).select(
        "run_id", "fetched_at", "response_id", "attempt", entries
    )
    return _select_numbered_items(
        exploded, F.when(F.zeroifnull("index") == 0, F.col("attempt")).alias("attempt")
    )


def extract_attempts(parsed_responses: DataFrame) -> DataFrame:
    """Extract the classified attempt records from the output of `parse_responses`."""
    return parsed_responses.filter(F.col("attempt").isNotNull()).select("attempt.*")


def items(
    responses: DataFrame, item_schema: str, with_payload: bool = False
) -> DataFrame:
    """Explode usable responses to one row per item: run_id, `ITEM_ORDER` and `item`, parsed with `item_schema`.

    `with_payload` adds the full item as a JSON string, at the cost of parsing each body a second time.
    """
    page = _parse_body().try_cast(f"struct<items: array<{item_schema}>>")
    entries = F.posexplode(_zip_page_items(page, with_payload)).alias("index", "entry")
    ok_responses = responses.filter(F.col("http_status") == 200)
    return _select_numbered_items(
        ok_responses.select("run_id", "fetched_at", "response_id", entries)
    )


def requested_ids(responses: DataFrame, id_col: str) -> DataFrame:
    """Explode each response to one row per requested id, stored in `id_col`."""
    return responses.withColumn(id_col, F.explode(split_ids(F.col("requested_ids"))))


def _with_classification(responses: DataFrame, item_schema: str) -> DataFrame:
    item_count = F.coalesce(F.array_size("page.items"), F.lit(0))
    is_unparseable = F.col("page").isNull()
    outcome = (
        F.when(~_is_http_ok(), REQUEST_FAILED)
        .when(is_unparseable, BAD_BODY)
        .when(item_count == 0, EMPTY)
    )
    fault = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(~_is_http_ok(), "http_error")
        .when(F.isnull("body"), "no_body")
        .when(is_unparseable, BAD_BODY)
    )
    pages = with_page(responses, f"struct<items: array<{item_schema}>>")
    return pages.withColumns(
        {
            "item_count": item_count,
            "outcome": outcome.otherwise(DELIVERED),
            "fault": fault,
        }
    )


def _attempt_struct(responses: DataFrame) -> Column:
    body = F.when(F.col("fault").isNotNull(), F.col("body")).alias("body")
    return F.struct(
        *responses.drop("body").columns,
        body,
        "usable",
        "item_count",
        "outcome",
        "fault",
    ).alias("attempt")


def _zip_page_items(page: Column, with_payload: bool) -> Column:
    payloads = (
        [F.from_json("body", "items array<string>")["items"].alias("raw_payload")]
        if with_payload
        else []
    )
    return F.arrays_zip(page["items"].alias("item"), *payloads)


def _select_numbered_items(entries: DataFrame, *extra_cols: Column) -> DataFrame:
    item_no = (F.col("index") + 1).alias("item_no")
    return entries.select(
        "run_id", "fetched_at", "response_id", item_no, "entry.*", *extra_cols
    )


def _is_http_ok() -> Column:
    return F.col("http_status").eqNullSafe(200)


def _parse_body() -> Column:
    return F.when(_is_http_ok(), parse_json_strict(F.col("body")))
