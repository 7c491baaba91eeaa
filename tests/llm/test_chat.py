"""Tests for linking replies to their parent messages by quoted text. All messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from reelmart.llm.chat import build_conversations, link_replies, render_chat
from reelmart.llm.corpus import read_table
from reelmart.llm.quotes import strip_quotes
from tests.comparing import collect_sorted
from tests.llm.corpora import random_text, read_rows, table, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def create_topic_df(spark, texts, step=10):
    """Create one topic with non-consecutive turn numbers, so that only quotes can link its messages."""
    return table(
        spark,
        [(1, step * i, "user", text) for i, text in enumerate(texts)],
        MESSAGE_SCHEMA,
    )


def test_strip_quotes_removes_quotes_and_attributions(spark):
    cases = {
        "On Monday, Kim wrote:\n> Lee wrote:\n> > a\n> b\n\nMine.": "Mine.",
        "One.\n\n  >> q\r\n\nTwo.\n> r": "One.\n\nTwo.",
        "Try:\n```\n>>> 1 > 0\n```\n> q\nDone.": "Try:\n```\n>>> 1 > 0\n```\nDone.",
        "\nKim wrote:\nno quote, 2 > 1 \n": "\nKim wrote:\nno quote, 2 > 1 \n",
        "> nothing else": "",
    }
    stripped_df = create_topic_df(spark, cases).select(
        "text", strip_quotes(F.col("text"))
    )
    assert dict(stripped_df.collect()) == cases


def test_shallowest_longest_quote_determines_parent(spark):
    texts = [
        "How do I sort a very\nlong list of names?\n\nThanks.",
        "> HOW do I sort\n> a very long list of names\nUse merge sort.\nIt is stable.",
        "> > How do I sort a very\n> > long list of names?\n> It is stable.\nGood.",
        "> Thanks.\n\n> Use merge sort.\nOr timsort.",
        "> a lost message\n>> Or timsort.\nThanks.",
        "> Thanks.\nWelcome.",
        "> Said only later.\nOdd.",
        "Said only later.",
    ]
    links = collect_sorted(
        link_replies(create_topic_df(spark, texts)), "message.turn", "parent.turn"
    )
    assert links == [(10, 0), (20, 10), (30, 10), (40, 30), (50, 0)]


@pytest.mark.usefixtures("small_blocks")
def test_reconstructs_reply_tree_from_quotes(foreign_spark, dice):
    bodies = [f"{random_text(dice, 9)}\n{random_text(dice, 5)}" for _ in range(300)]
    parents = [
        None,
        *(
            dice.choice([0, n - 1, dice.randrange(n)]) if n < 230 else n - 1
            for n in range(1, 300)
        ),
    ]
    texts, expected_threads, thread_ids = [], {}, {}
    for i, (body, parent) in enumerate(zip(bodies, parents)):
        quoted_lines = (
            []
            if parent is None
            else [f"> {line}" for line in texts[parent].split("\n")[:6]]
        )
        texts.append("\n".join([body, *quoted_lines]))
        thread_ids[i] = (
            thread_ids[parent]
            if parent is not None and parents.index(parent) == i
            else i
        )
        expected_threads.setdefault((10 * thread_ids[i], i // 100), []).append(
            (10 * i, "user", body)
        )
    rows = build_conversations(
        create_topic_df(foreign_spark, texts), turns_per_part=1000
    ).collect()
    assert {
        (row.first_turn, row.part): list(map(tuple, row.messages)) for row in rows
    } == expected_threads
    assert all(
        row.replies_to == 10 * parents[row.messages[0].turn // 10]
        for row in rows
        if row.messages[0].turn
    )
    assert sum(row.n_quoting for row in rows) == 299


def test_handles_edge_case_rows(spark):
    long_text = "line of text\n" * 30_000 + "end"
    rows = [
        (1, 0, "user", "Hi"),
        (1, 0, "user", "Hi"),
        (1, 1, None, None),
        (1, None, "user", "> Hi\nlost"),
    ]
    rows += [
        (None, 0, "user", "x"),
        (None, 5, "bot", "> x\ny"),
        (2, 4, "a", "> Hi\nelsewhere"),
        (2, 4, "b", "tie"),
    ]
    rows += [
        (3, -(2**63), "a", long_text),
        (3, 9, "b", "> " + long_text.replace("\n", "\n> ") + "\nok"),
    ]
    input_df = with_conflicting_columns(table(spark, rows, MESSAGE_SCHEMA))
    rendered_df = build_conversations(input_df).select(
        "conv_id", render_chat(F.col("messages"), "%s:%s|")
    )
    expected = [
        (None, "user:x|bot:y|"),
        (1, "user:Hi|unknown:|"),
        (1, "user:lost|"),
        (2, "a:elsewhere|"),
    ]
    assert collect_sorted(rendered_df) == [
        *expected,
        (2, "b:tie|"),
        (3, f"a:{long_text}|"),
        (3, "b:ok|"),
    ]
    assert build_conversations(input_df.limit(0)).collect() == []


def test_chats_without_quotes_preserve_order_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir, capsys
):
    expected = {}
    for row in sorted(
        read_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append(
            (row["turn"], row["role"], row["text"])
        )
    conversations_df = build_conversations(
        read_table(spark, sample_dir, "conversations")
    )
    conversations_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert {
        row.conv_id: list(map(tuple, row.messages))
        for row in conversations_df.collect()
    } == expected
