"""Parse quoted text in messages: lines prefixed with one `>` per nesting level.

Such lines are not quotes inside a fenced code block. An attribution like "On Monday, Kim wrote:" is part of its quote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The d flag (UNIX_LINES) makes \n the only line terminator.
_QUOTE_LINE = r"(?md)^[ \t]*+>.*+\n?(?:[ \t\r]*+\n)?"
_ATTRIBUTION = r"(?imd)^.*\b(?:wrote|writes|said|schrieb[^:\n]{0,80}|a écrit|escribió) ?:[ \t\r]*+\n\s*+(?=>)"
_QUOTE_PREFIX = r"^[ \t>]*+"
_CODE_FENCE_BOUNDARY = r"\n(?=```)"


def strip_quotes(text: Column) -> Column:
    """Remove quoted text from a message. Messages without quotes are returned unchanged."""
    segments = _transform_outside_code(
        text,
        lambda prose: F.regexp_replace(_strip_attributions(prose), _QUOTE_LINE, ""),
    )
    stripped = F.array_join(segments, "\n")
    return F.when(text.rlike(_QUOTE_LINE), F.btrim(stripped, F.lit("\r\n"))).otherwise(
        text
    )


def parse_quote_levels(text: Column) -> Column:
    """Return each line's quote `level` and normalized text (`normal`): lowercased, with only letters and digits."""
    segments = _transform_outside_code(text, _strip_attributions)

    def parse_segment(segment: Column, index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            num_markers = F.regexp_count(
                F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">")
            )
            normalized = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")
            return F.struct(
                F.when(index % 2 == 0, num_markers).otherwise(0).alias("level"),
                normalized.alias("normal"),
            )

        return F.transform(F.split(segment, "\n"), parse_line)

    return F.flatten(F.transform(segments, parse_segment))


def hash_passages(lines: Column) -> Column:
    """Return the `level`, `hash` and `size` of each line and paragraph in the output of `parse_quote_levels`.

    Line hashes match quoted excerpts. Paragraph hashes match rewrapped quotes, because normalized text contains no
    whitespace.
    """

    def is_paragraph_start(index: Column) -> Column:
        previous_line = F.get(lines, index - 1)
        line = F.get(lines, index)
        return ~previous_line["level"].eqNullSafe(line["level"]) | (
            previous_line["normal"] == ""
        )

    def build_paragraph(start: Column, end: Column) -> Column:
        normalized = F.array_join(F.slice(lines, start + 1, end - start)["normal"], "")
        return F.struct(
            F.get(lines, start)["level"].alias("level"), normalized.alias("normal")
        )

    def hash_passage(passage: Column) -> Column:
        level = passage["level"]
        normalized = passage["normal"]
        return F.struct(
            level.alias("level"),
            F.xxhash64(normalized).alias("hash"),
            F.length(normalized).alias("size"),
        )

    boundaries = F.filter(F.sequence(F.lit(0), F.size(lines)), is_paragraph_start)
    paragraphs = F.zip_with(
        boundaries, F.slice(boundaries, 2, F.size(lines)), build_paragraph
    )
    return F.transform(
        F.filter(F.concat(lines, paragraphs), lambda passage: passage["normal"] != ""),
        hash_passage,
    )


def _transform_outside_code(
    text: Column, transform_fn: Callable[[Column], Column]
) -> Column:
    """Split the text before each fence into alternating prose and code segments, and transform only the prose."""
    segments = F.split(F.concat(F.lit("\n"), text), _CODE_FENCE_BOUNDARY)
    return F.transform(
        segments,
        lambda segment, index: F.when(index % 2 == 0, transform_fn(segment)).otherwise(
            segment
        ),
    )


def _strip_attributions(prose: Column) -> Column:
    return F.when(
        prose.contains(":"), F.regexp_replace(prose, _ATTRIBUTION, "")
    ).otherwise(prose)
