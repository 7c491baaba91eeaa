"""Extract video topic URLs and their hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.json_values import parse_json_strict, extract_string_array

_HOST_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:(?>[^/?#@]*)@)?([^/?#:]*)"
_PLAIN_STRING_PATTERN = r'"([#-~]*)"'
_PLAIN_ARRAY_PATTERN = (
    rf"\A\[(?:{_PLAIN_STRING_PATTERN}(?:, ?{_PLAIN_STRING_PATTERN})*+)?\]\z"
)


def topic_links(json_text: Column, path: str | None = None) -> Column:
    """The strings of a JSON array, in order. `path`, like $.topicCategories, finds the array in a larger document."""
    document = parse_json_strict(json_text)
    if path:
        return extract_string_array(F.try_variant_get(document, path, "variant"))
    # Fast path: nearly all arrays contain only unescaped ASCII strings, where a regex takes a third of the parse time.
    is_plain = ~json_text.contains("\\") & json_text.rlike(_PLAIN_ARRAY_PATTERN)
    return F.when(
        is_plain, F.regexp_extract_all(json_text, F.lit(_PLAIN_STRING_PATTERN), 1)
    ).otherwise(extract_string_array(document))


def parse_distinct_topics(json_text: Column) -> Column:
    """Return the distinct non-empty strings in a video's JSON topic array."""
    return F.array_distinct(F.array_remove(topic_links(json_text), ""))


def url_host(url: Column) -> Column:
    """Return the URL's host without user info or port, or '' if the text is not a URL."""
    return F.regexp_extract(url, _HOST_PATTERN, 1)


def extract_hosts(urls: Column) -> Column:
    """Return the distinct hosts in an array of URLs, in order of first occurrence."""
    return F.array_distinct(F.transform(urls, url_host))
