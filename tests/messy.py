"""Generate small random input tables with far more data quality issues than production data.

All values are synthetic, and much of the text and JSON is deliberately malformed. Values are drawn from short
lists, so ties, duplicates and boundary cases are common. Keys are skewed: one channel and one video account for a
third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from typing import Any

CHANNELS = [
    f"UC{name}" for name in ("a", "A", "b_", "c-1", "d", "e", "f", "g", "h", "i")
]
EDGE_CASE_CHANNELS = [
    None,
    "",
    "  ",
    "UC",
    "uca",
    "UCa ",
    "UCa\n",
    "UCé",
    "\t",
    "UC😀",
    "UC\uffee",
]
TITLES = [
    *(
        "Plain",
        " Plain ",
        "Daily NEWS, news & Vlog",
        "music_box gaming2",
        "Привет music",
        "tab\tand\nbreak\r",
    ),
    *("x" * 1200 + " travel", "~!cooking?", "anime-sports"),
]
EDGE_CASE_TITLES = [
    *(None, "", "   ", "Ёлка", "café news", "😀news"),
    *("\U0001d400news", "coo\u212aing", "a\x85", "\x00", "news\u0663"),
]
NAMES = [
    *("Alpha", "alpha", "Beta", " padded ", 'say "hi", \\ bye\\'),
    *("two\r\nlines\n", "lone\r", "😀", "\uffee", "#1", " "),
]
DURATIONS = [
    *(
        None,
        "",
        "PT59S",
        "PT1M",
        "PT4M59S",
        "PT5M",
        "PT10M",
        "PT30M",
        "PT1H2M3S",
        "P1DT2H",
        "P1M",
        "P1W",
        "PT1.5S",
    ),
    *("12:30", "pt5m", "PT18S", "PT3M"),
    *("PT2147483647S", "PT2147483648S", "P2147483647D", "PT000000000007S", "PT\u0663S"),
]
TOPICS = [
    f"https://{host}/wiki/{name}"
    for host in ("en.example", "Kb.example:80")
    for name in "ABCDEFG"
]
EDGE_CASE_TOPICS = [
    None,
    "",
    "no link",
    "//h.example/x",
    "http://u:p@h.example?q",
    "http://u@/x",
    "é",
    'q"\\',
    7,
    {"a": "b"},
]
EDGE_CASE_TOPIC_STRINGS = [
    None,
    "null",
    "{}",
    '"text"',
    '["cut',
    '["a"] x',
    "['a']",
    '{"a": ["b"]}',
    '[ "a" ,\n"b" ]',
    "",
]
CATEGORY_IDS = ["10", "20", "23", "24", "3", "5", "7"]
COUNTS = [0, 0, 1, 99, 100, 499, 500, 999, 1000, 2000, 50_000, 3_000_000_000]
EDGE_CASE_COUNT_STRINGS = [
    None,
    "",
    "1,204",
    "n/a",
    "12.5",
    "+5",
    " 5",
    "5\n",
    "-3",
    "007",
    str(2**63),
    "\u0663",
    12,
    True,
]
TIMESTAMP_STRINGS = [
    "2026-04-29T00:00:00Z",
    "2026-03-08T02:30:00Z",
    "2026-04-21T17:00:00.123456Z",
    "2026-04-30T01:00:00+02:00",
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    "unknown",
    "2026-02-30T10:00:00Z",
    "2026-04-21T25:00:00Z",
    "2026",
    "12:30",
]
EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"items":null}',
    '{"items":{}}',
    '{"items":[]}',
    '{"items":[]} x',
    "<p>",
]
# Midnight cutoffs used by the jobs, plus a time in the New York daylight saving gap.
BOUNDARY_TIMESTAMPS = [
    datetime(2026, 1, 31),
    datetime(2026, 4, 1),
    datetime(2026, 4, 29),
    datetime(2026, 3, 8, 2, 30),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables. Only the constraints on keys, duplicates and required columns are guaranteed."""
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        pending_ids = [f"v{i}" for i in range(380, 440)]
        search_pages, detail_pages = self.video_responses(pending_ids)
        return {
            "raw_videos": [
                self.video(video_id)
                for video_id in ["", "😀", "\uffee", *map("v{}".format, range(400))]
            ],
            "raw_channels": [
                {**self.channel(channel_id), "channel_name": self.choice([*NAMES, ""])}
                for channel_id in [*CHANNELS[:7], *map("UCidle{}".format, range(25))]
            ],
            "video_categories": [
                self.lookup_line(line_no) for line_no in self.sample(range(1, 99), 16)
            ],
            "video_fetches": self.delivered(
                [self.video(self.skewed(pending_ids[::-1])) for _ in range(300)],
                "fetch_id",
            ),
            "channel_fetches": self.delivered(
                [self.channel(self.channel_id()) for _ in range(250)], "fetch_id"
            ),
            "load_runs": [self.run(run_id) for run_id in range(2, 20)],
            "search_pages": self.delivered(search_pages, "response_id"),
            "detail_pages": self.delivered(detail_pages, "response_id"),
            "channel_pages": self.delivered(
                [self.channel_response() for _ in range(50)], "response_id"
            ),
        }

    def mostly(
        self, default: Any, edge_cases: list, edge_case_rate: float = 0.12
    ) -> Any:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def skewed(self, values: list) -> Any:
        return self.mostly(self.choice(values), values[:1], 1 / 3)

    def channel_id(self) -> str | None:
        return self.mostly(self.skewed(CHANNELS), EDGE_CASE_CHANNELS)

    def count(self) -> int | None:
        return self.mostly(self.choice(COUNTS), [None, -1])

    def moment(self) -> datetime:
        days = self.choice([0, 0, 0, 1, 1, -1, 2, 7, -27, -28, 30])
        return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            days, microseconds=self.choice([0, 0, 0, 1, -1, 5 * 10**10])
        )

    def topics(self) -> list:
        extra_tags = [f"tag{i}" for i in self.sample(range(400), 90)]
        base_topics = [
            self.mostly(self.skewed(TOPICS), EDGE_CASE_TOPICS)
            for _ in range(self.randrange(4))
        ]
        return self.mostly(base_topics, [extra_tags + base_topics], 0.02)

    def video(self, video_id: str) -> dict:
        return {
            "video_id": video_id,
            "channel_id": self.channel_id(),
            "published_at": self.mostly(self.moment(), [None], 0.05),
            "title": self.mostly(self.choice(TITLES), EDGE_CASE_TITLES),
            **{
                f"{metric}_count": self.count()
                for metric in ("view", "like", "comment", "dislike", "favorite")
            },
            "duration_raw": self.choice(DURATIONS),
            "has_caption": self.choice([True, False, None]),
            "topic_categories": self.mostly(
                self.as_json(self.topics()), EDGE_CASE_TOPIC_STRINGS
            ),
            "category_id": self.mostly(
                self.skewed(CATEGORY_IDS), [None, "", "010", "99"], 0.2
            ),
            "load_ts": self.moment(),
            "raw_payload": self.body(
                self.search_item(self.mostly(video_id, ["other"]))
            ),
        }

    def channel(self, channel_id: str | None) -> dict:
        return {
            "channel_id": channel_id,
            "channel_name": self.mostly("Alpha", [*NAMES, None, ""], 0.35),
            "description": self.choice([*NAMES, None, "", "null", "\\N", '""', "\x00"]),
            "published_at": self.mostly(self.moment(), [None], 0.3),
            "country": self.mostly("DE", [None, "", "de", "unknown"], 0.35),
            **{
                f"{metric}_count": self.count()
                for metric in ("view", "subscriber", "video")
            },
            "load_ts": self.moment(),
        }

    def lookup_line(self, line_no: int) -> dict:
        return {
            "line_no": line_no,
            "category_id": self.choice([*CATEGORY_IDS, "17", None]),
            "category_name": self.choice(
                ["Same", "Same", "One / Two/Three", "/", "Десять букв", "x" * 19, None]
            ),
            "category_group": self.choice(
                ["Entertainment", "Sports & Gaming", "Content Creation", "Other", None]
            ),
            "is_active": self.choice(["TRUE", "true", "FALSE", None]),
            "priority": self.choice([1, 2, None]),
        }

    def run(self, run_id: int) -> dict:
        job = "videos" if run_id % 4 else "channels"
        logical_ts = self.moment()
        started_at = self.mostly(self.moment(), [None])
        return {
            "run_id": run_id,
            "job": job,
            "logical_ts": logical_ts,
            "started_at": started_at,
        }

    def delivered(self, rows: list[dict], id_column: str) -> list[dict]:
        with_ids = [
            {**row, id_column: row_id}
            for row, row_id in zip(rows, self.sample(range(-50, 9999), len(rows)))
        ]
        with_duplicates = with_ids + self.choices(with_ids, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def sparse(self, **fields: Any) -> Any:
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() > 0.05
        }
        return self.mostly(sampled_fields, [None, 5, []], 0.02)

    def as_json(self, value: Any) -> str:
        return json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, [1])
        )

    def body(self, value: Any) -> str | None:
        text = self.as_json(value)
        return self.mostly(
            text,
            [
                *EDGE_CASE_RESPONSE_BODIES,
                text[:-1],
                text + text,
                text.replace('"', "'"),
            ],
        )

    def time_text(self) -> str | None:
        return self.mostly(self.choice(TIMESTAMP_STRINGS), EDGE_CASE_TIMESTAMP_STRINGS)

    def statistics(self, *metrics: str) -> Any:
        return self.sparse(
            **{
                f"{m}Count": self.mostly(
                    str(self.choice(COUNTS)), EDGE_CASE_COUNT_STRINGS, 0.06
                )
                for m in metrics
            }
        )

    def response(self, run_id: int, page: dict, **columns: Any) -> dict:
        fetch_delay = timedelta(
            minutes=self.choice([0, 0, 30, 60, 60, 120]),
            microseconds=self.mostly(0, [1]),
        )
        return {
            "run_id": run_id,
            "fetched_at": BOUNDARY_TIMESTAMPS[run_id % 4]
            - timedelta(minutes=30)
            + fetch_delay,
            "http_status": self.mostly(200, [None, 500, 204]),
            "body": self.body(page),
            **columns,
        }

    def search_item(self, video_id: str) -> Any:
        title = self.mostly(self.choice(TITLES), EDGE_CASE_TITLES)
        snippet = self.sparse(
            channelId=self.channel_id(),
            publishedAt=self.time_text(),
            title=title,
            deep={"er": 1},
        )
        return self.sparse(
            id=self.sparse(videoId=self.mostly(video_id, [None, "", 17], 0.05)),
            snippet=snippet,
            Id={},
        )

    def detail_item(self, video_id: str) -> Any:
        return self.sparse(
            id=self.mostly(video_id, [None, ""], 0.03),
            snippet=self.sparse(categoryId=self.choice([*CATEGORY_IDS, None])),
            contentDetails=self.sparse(
                duration=self.choice(DURATIONS),
                caption=self.choice(["True", "false", None]),
            ),
            topicDetails=self.sparse(
                topicCategories=self.mostly(self.topics()[:4], [None, "text"])
            ),
            statistics=self.statistics(
                "view", "like", "comment", "dislike", "favorite"
            ),
        )

    def video_responses(self, video_ids: list[str]) -> tuple[list[dict], list[dict]]:
        search_pages, detail_pages = [], []
        for run_id in range(1, 15):
            result_ids = [video_ids[-1], *self.sample(video_ids, 9)]
            for token in [None, *self.choices([None, "p1", "p2", "first", ""], k=4)]:
                items = [
                    self.search_item(self.skewed(result_ids))
                    for _ in range(self.choice([0, 3, 3, 5, 8, 60]))
                ]
                page = {
                    "items": items,
                    "nextPageToken": self.choice(
                        ["p1", "p1", "p2", "p2", "first", "", None]
                    ),
                }
                search_pages.append(self.response(run_id, page, page_token=token))
            for _ in range(self.randrange(5)):
                requested_ids = self.sample([*result_ids, ""], 6)
                items = [
                    self.detail_item(
                        self.mostly(self.choice(requested_ids), result_ids)
                    )
                    for _ in range(6)
                ]
                detail_pages.append(
                    self.response(
                        run_id, {"items": items}, requested_ids=",".join(requested_ids)
                    )
                )
        return search_pages, detail_pages

    def channel_response(self) -> dict:
        requested_ids = [self.channel_id() or "" for _ in range(self.randrange(6))]
        titles = [*NAMES, "\u3000\u00a0wide\u2003\n", "\u2028", "\u200bkept", None]
        items = [
            self.sparse(
                id=self.mostly(channel_id, [None, "UCunasked"]),
                snippet=self.sparse(
                    title=self.choice(titles),
                    description=self.choice([None, "short", "😀" * 1001]),
                    publishedAt=self.time_text(),
                    country=self.choice(["FR", "", None]),
                ),
                statistics=self.statistics("view", "subscriber", "video"),
            )
            for channel_id in requested_ids
            if self.random() < 0.85
        ]
        run_id = self.choice([4, 8, 12, 13, 22])
        return self.response(
            run_id,
            {"items": items},
            requested_ids=",".join(requested_ids),
            batch_no=self.randrange(1, 7),
        )
