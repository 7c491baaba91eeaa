"""Reconstruct chat conversations from mailing list and forum messages, stripping quoted text.

Messages have a `conv_id` (the list, topic or chat), a sequence number `turn` within it, a `role` and a `text`. Reply
links are resolved from passage hashes alone, and text is shuffled once, after quotes are stripped. Everything runs in
the JVM, and no step requires an entire `conv_id` to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json_values import evaluate_once
from reelmart.llm.quotes import hash_passages, parse_quote_levels, strip_quotes
from reelmart.operators.lookups import join_salted_lookup
from reelmart.scratch import materialize

# Conversations spanning more turn numbers than this are split into parts.
TURNS_PER_PART = 256

# Sentinel quote level for the fallback link to the previous turn, deeper than any real quote.
_BY_POSITION = 2**31 - 1


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each reply `message` to its `parent`, with `by_quote` marking links derived from a quote.

    The source of a quoted passage is the earliest message in the `conv_id` that contains it unquoted. The parent is the
    earlier source of the least deeply quoted passage; ties go to the longest passage, then to the latest source.
    A message without such a quote is linked to the immediately preceding turn, if there is one.
    """
    turn = F.col("message.turn")

    def build_turn_marker(level: int, turn_number: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            F.xxhash64(turn_number).alias("hash"),
            F.lit(0).alias("size"),
        )

    parsed = (
        _with_message_key(messages)
        .filter(turn.isNotNull())
        .withColumn("lines", evaluate_once(parse_quote_levels(F.col("text"))))
    )
    turn_markers = F.array(
        build_turn_marker(0, turn),
        build_turn_marker(_BY_POSITION, F.try_subtract(turn, F.lit(1))),
    )
    exploded = parsed.select(
        "message", F.inline(F.concat(hash_passages(F.col("lines")), turn_markers))
    )
    passages = materialize(
        exploded.select(
            "message", "level", "size", F.struct("message.conv_id", "hash").alias("key")
        )
    )

    sources = (
        passages.filter(F.col("level") == 0)
        .groupBy("key")
        .agg(F.min("message").alias("parent"))
    )
    quotes = join_salted_lookup(
        passages.filter(F.col("level") > 0), sources, "key", row_id="message"
    )
    best_match = F.max(F.struct((-F.col("level")).alias("nearness"), "size", "parent"))
    candidates = quotes.filter(F.col("parent.turn") < turn).groupBy("message")
    return candidates.agg(
        best_match["parent"].alias("parent"),
        (best_match["nearness"] > -_BY_POSITION).alias("by_quote"),
    )


def build_conversations(
    messages: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group messages into linear reply threads. Every message belongs to exactly one thread.

    A message's first reply continues its thread, and each later reply starts a new one. Each row is one `part` of the
    thread `thread_id`, which starts at `first_turn` of its `conv_id`. `messages` holds the `turn`, `role` and `content`
    with quotes stripped, `replies_to` is the first message's parent turn, and `n_quoting` counts quote-based links.

    Null text is treated as empty, and long text is not truncated. Null roles are preserved, a null `conv_id` is a
    regular grouping key, and a message with a null turn forms its own thread. Duplicate rows are deduplicated. Distinct
    messages with the same turn are ordered by hash and never linked to each other. Other columns are ignored, and empty
    input produces empty output.
    """
    links = materialize(link_replies(messages))
    bodies = _with_message_key(messages).select(
        "message", "role", strip_quotes(F.col("text")).alias("content")
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (bodies, links, _find_thread_roots(links)),
    )

    # Both aggregations below reuse the (conv_id, block) partitioning, so the text is shuffled only once.
    block = F.coalesce(
        F.call_function("div", F.col("message.turn"), F.lit(turns_per_part)),
        "message.digest",
    )
    partitioned = combined.withColumns(
        {"conv_id": F.col("message.conv_id"), "block": block}
    ).repartition("conv_id", "block")
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("role", "content", "parent", "by_quote", "head")
    )
    merged = partitioned.groupBy("conv_id", "block", "message").agg(*agg_exprs)
    threads = merged.groupBy(
        "conv_id", "block", F.coalesce("head", "message").alias("head")
    ).agg(
        F.min_by("parent.turn", "message").alias("replies_to"),
        F.count_if("by_quote").alias("n_quoting"),
        F.sort_array(F.collect_list(F.struct("message.turn", "role", "content"))).alias(
            "messages"
        ),
    )
    return threads.select(
        "conv_id",
        F.xxhash64("head").alias("thread_id"),
        F.when(F.col("head.turn").isNotNull(), F.col("block"))
        .otherwise(0)
        .alias("part"),
        F.col("head.turn").alias("first_turn"),
        "replies_to",
        "n_quoting",
        "messages",
    )


def render_chat(
    messages: Column, template: str = "<|im_start|>%s\n%s<|im_end|>\n"
) -> Column:
    """Apply the chat template to each role and content to produce training text. Null roles render as `unknown`."""

    def render_message(message: Column) -> Column:
        return F.format_string(
            template, F.coalesce(message["role"], F.lit("unknown")), message["content"]
        )

    return F.array_join(F.transform(messages, render_message), "")


def _with_message_key(messages: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    digest = F.xxhash64(F.col("role").isNull(), "role", text).alias("digest")
    message_key = F.struct("conv_id", F.col("turn").cast("long").alias("turn"), digest)
    return messages.select(message_key.alias("message"), "role", text.alias("text"))


def _find_thread_roots(links: DataFrame) -> DataFrame:
    """Return the thread root (`head`) of each non-root `message`.

    Pointer jumping doubles the distance covered on each iteration. Messages that have reached their root drop out, and
    the rest all point to distinct ancestors, so the join has no hot keys regardless of thread length.
    """
    first_replies = links.groupBy(F.col("parent").alias("head")).agg(
        F.min("message").alias("message")
    )
    pending = materialize(
        first_replies.select("message", "head", F.lit(False).alias("arrived"))
    )
    resolved = pending.limit(0)
    while not pending.isEmpty():
        pointers = pending.union(resolved).toDF("head", "further", "is_final")
        next_ancestor = F.coalesce("further", "head")
        is_final = F.coalesce("is_final", F.lit(True))
        updated = pending.join(pointers, "head", "left").select(
            "message", next_ancestor.alias("head"), is_final.alias("arrived")
        )
        updated = materialize(updated)
        pending = updated.filter(~F.col("arrived"))
        resolved = resolved.union(updated.filter("arrived"))
    return resolved.drop("arrived")
