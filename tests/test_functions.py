"""Edge case tests for the column expressions. The unusual input strings are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.functions import durations, json_values, metrics, text, times, topics
from reelmart.sources.responses import is_usable
from reelmart.sources.snapshot import Snapshot
from tests.building import response, write_snapshot


@pytest.fixture
def check(foreign_spark):
    def check_cases(column_fn, cases, data_type=pa.string()):
        input_df = foreign_spark.createDataFrame(
            pa.table({"value": pa.array(list(cases), data_type)})
        )
        results = (
            input_df.select(column_fn(F.col("value")).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return check_cases


def test_duration_seconds(check):
    cases = {
        "PT59S": 59,
        "PT15M33S": 933,
        "P1DT2H3M4S": 93784,
        "P1M": 60,
        "P2M3DT4M": 259320,
        "PT1.5S": 5,
        "P2147483647D": 2147483647 * 86400,
        "PT1M2147483648S": 60,
        **dict.fromkeys([None, "", "P0D", "P1W", "pt5m", "12:30", "garbage"], 0),
    }
    check(durations.duration_seconds, cases)


@pytest.mark.parametrize(
    "style, cases",
    [
        ("seconds", {61: 61}),
        ("no such style", {61: 61}),
        ("minutes", {0: 0.0, 1: 0.02, 90: 1.5, 100: 1.67}),
        ("hours", {17: 0.0, 18: 0.01, 3618: 1.01}),
        ("hours_minutes", {179: 0.0, 180: 0.1, 4140: 1.2}),
        (
            "human",
            {
                0: "0:00",
                59: "0:59",
                3599: "59:59",
                3723: "1:02:03",
                360000: "100:00:00",
            },
        ),
        (
            "human_short",
            {0: "0s", 59: "59s", 60: "1m 0s", 3599: "59m 59s", 3723: "1h 2m"},
        ),
        (
            "category",
            {
                59: "Shorts (<1 мин)",
                60: "Clips (1-5 мин)",
                1799: "Longs (10-30 мин)",
                1800: None,
            },
        ),
    ],
)
def test_duration_styles(check, style, cases):
    check(
        lambda seconds: durations.format_duration(seconds, style),
        {**cases, None: None},
        pa.int64(),
    )


def test_duration_band_accepts_label_for_long_durations(check):
    cases = {300: "Standarts (5-10 мин)", 1800: "Films", None: None}
    check(
        lambda seconds: durations.duration_band(seconds, longer="Films"),
        cases,
        pa.int64(),
    )


def test_parse_and_format_duration(check):
    check(
        lambda value: durations.parse_and_format_duration(value, "human"),
        {"PT1H2M3S": "1:02:03", None: "0:00"},
    )


def test_popularity_tiers(check):
    cases = {
        None: "normal",
        99: "normal",
        100: "good_start",
        499: "good_start",
        500: "popular",
        1000: "viral",
    }
    check(metrics.popularity_tier, cases, pa.int64())


def test_invalid_denominator_returns_zero_ratio_and_null_percent(check):
    check(
        lambda denominator: metrics.ratio_or_zero(F.lit(5), denominator),
        {10: 0.5, 0: 0.0, -1: 0.0, None: 0.0},
        pa.int64(),
    )
    check(
        lambda numerator: metrics.ratio_or_zero(numerator, F.lit(10)),
        {None: None},
        pa.int64(),
    )
    check(
        lambda denominator: metrics.percent(F.lit(2**62), denominator),
        {2**62: 100.0, 0: None, None: None},
        pa.int64(),
    )


def test_first_foreign_code_point(check):
    allowed = dict.fromkeys(["Hello, world!", "Привет мир", "a\tb\r\n", "", None])
    check(
        text.first_foreign_code_point,
        {**allowed, "Ёлка": 0x401, "café": 0xE9, "a 😀é": 0x1F600, "a\x85": 0x85},
    )


def test_terms_match_whole_words_with_ascii_only_case_folding(check):
    cases = {
        "VLOG: news,music news": ["music", "news", "vlog"],
        "😀news": ["news"],
        **dict.fromkeys(
            [
                "newsy",
                "my_news",
                "news2",
                "énews",
                "\U0001d400news",
                "coo\N{KELVIN SIGN}ing",
            ],
            [],
        ),
        None: None,
    }
    check(text.mentioned_terms, cases)


def test_channel_id_requires_full_match(check):
    check(
        text.is_channel_id,
        {
            "UCa-_9": True,
            "UC": False,
            "uca": False,
            "UCa\n": False,
            " UCa": False,
            None: None,
        },
    )


def test_strip_white_space(check):
    padded = "\N{IDEOGRAPHIC SPACE}\t a b\N{NO-BREAK SPACE}\n"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    check(text.strip_white_space, {padded: "a b", zero_width: zero_width, " ": ""})


def test_parse_count_accepts_only_plain_64_bit_integers(check):
    malformed = dict.fromkeys(
        ["", "1,204", "12.5", "+5", " 5", "5\n", "1e3", "9223372036854775808"]
    )
    check(
        json_values.parse_count,
        {None: 0, "007": 7, "-9223372036854775808": -(2**63), **malformed},
    )


def test_only_valid_json_is_parsed(check):
    valid = dict.fromkeys(["{}", " [1] ", "null", '{"a": 1, "a": 2}'], True)
    invalid = dict.fromkeys(
        [None, "", '{"a": 1', "{} x", "{}{}", "{}}", "{},{}", "{'a': 1}", '{"a": NaN}'],
        False,
    )
    check(
        lambda value: json_values.parse_json_strict(value).isNotNull(), valid | invalid
    )


def test_fuzzed_bodies_are_validated_as_strict_json_in_new_session(spark, tmp_path):
    def is_valid_json(candidate):
        try:
            json.loads(candidate, parse_constant=int)
        except ValueError:
            return False
        return True

    # Deliberately corrupt a synthetic response body.
    rng = random.Random(3)
    body = '{"etag": "a", "items": [{"id": 1, "id": [2.5e3, "\\u00e9"]}], "etag": null}'
    fragments = [
        "",
        ',"x":1',
        "}]] junk",
        "]",
        ",1",
        '"',
        " ",
        "\n",
        "\x0b",
        "\x00",
        "}",
        "0",
        "NaN",
        ",",
        "\\",
        "//",
    ]
    offsets = [len(body), 0, *(rng.randrange(len(body)) for _ in range(150))]
    fuzzed_bodies = [
        body[:i] + fragment + suffix
        for i in offsets
        for fragment in fragments
        for suffix in ("", body[i:], body[i + 1 :])
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        search_pages=[response(1, body=candidate) for candidate in fuzzed_bodies],
    )
    result_df = Snapshot(spark.newSession(), snapshot_dir)["search_pages"].select(
        "body", is_usable()
    )
    assert dict(result_df.collect()) == {
        candidate: is_valid_json(candidate) for candidate in fuzzed_bodies
    }


def test_topic_links(check):
    cases = {
        '["b", "a","b", ""]': ["b", "a", "b", ""],
        '["a", null, 1, ["x"], {"y": "z"}]': ["a"],
        r'["a\/b", "q\"", "\\", ", "]': ["a/b", 'q"', "\\", ", "],
        '[",",","]': [",", ","],
        "[" + ", ".join(['"a"'] * 50_000) + "]": ["a"] * 50_000,
        **dict.fromkeys(
            [
                None,
                "",
                "[]",
                "null",
                "{}",
                '"a"',
                '["a"',
                '["a",]',
                '["http://a/b"],"x":1',
            ],
            [],
        ),
    }
    check(topics.topic_links, cases)
    check(
        lambda value: topics.topic_links(value, "$.topicCategories"),
        {'{"topicCategories": ["a"]}': ["a"], "{}": []},
    )


def test_url_host(check):
    cases = {
        "https://En.example.org/wiki/Music": "En.example.org",
        "http://u:p@h.example:80/q": "h.example",
        "//h.example?x=a@b": "h.example",
        "http://a_b.example#top": "a_b.example",
        **dict.fromkeys(["example.com/p", "no link", "", "see http://h.example"], ""),
    }
    check(topics.url_host, cases)


def test_parse_time(check):
    cases = {
        "2026-04-21T17:00:00Z": datetime(2026, 4, 21, 17),
        "2026-04-21T17:00:00.25Z": datetime(2026, 4, 21, 17, 0, 0, 250_000),
        "2026-04-21T01:00:00+02:30": datetime(2026, 4, 20, 22, 30),
        "2026-04-21T17:00Z": datetime(2026, 4, 21, 17),
        "2026-04-21T17:00-01": datetime(2026, 4, 21, 18),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            [
                None,
                "",
                "now",
                "2026",
                "2026-02-30T00:00:00Z",
                "2026-04-21T17:00:00+25:00",
            ]
        ),
    }
    check(times.parse_time, cases)


def test_date_arithmetic_ignores_session_time_zone(foreign_spark):
    dst_gap_ts = times.timestamp_literal(
        datetime(2026, 3, 8, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    )
    result_df = foreign_spark.range(1).select(
        times.hour_start(dst_gap_ts),
        times.week_start(dst_gap_ts),
        times.week_start(dst_gap_ts, times.SUNDAY),
        times.year_month(dst_gap_ts),
        times.micros_between(
            times.timestamp_literal(datetime(2026, 3, 8, 1, 29, 59, 999_999)),
            dst_gap_ts,
        ),
    )
    assert tuple(result_df.first()) == (
        datetime(2026, 3, 8, 2),
        date(2026, 3, 2),
        date(2026, 3, 8),
        202603,
        3_600_000_001,
    )
