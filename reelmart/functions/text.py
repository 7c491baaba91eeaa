"""Validation and string helpers for titles, ids and names."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query terms for the daily video search.
SEARCH_TERMS = (
    "news",
    "health",
    "technology",
    "music",
    "movies",
    "anime",
    "sports",
    "education",
    "cosmetics",
    "travel",
    "cooking",
    "fitness",
    "vlog",
    "gaming",
)

# Titles may contain ASCII whitespace, printable ASCII and basic Cyrillic letters.
ALLOWED_TITLE_CHARACTERS = r"\x09-\x0D\x20-\x7E\u0410-\u044F"

CHANNEL_ID_PATTERN = r"\AUC[A-Za-z0-9_-]+\z"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_CHARACTERS = r"\p{L}\p{Nd}_"


def is_empty(text: Column) -> Column:
    """Check whether the text is null or empty."""
    return text.isNull() | (text == "")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_channel_id(text: Column) -> Column:
    """Check whether the entire text matches the channel id format."""
    return text.rlike(CHANNEL_ID_PATTERN)


def has_disallowed_character(title: Column) -> Column:
    """Check whether the title contains a character that the clean model doesn't allow."""
    # One anchored scan is several times faster than searching from every position for a character outside the class.
    return ~title.rlike(rf"\A[{ALLOWED_TITLE_CHARACTERS}]*\z")


def first_foreign_code_point(title: Column) -> Column:
    """Return the code point of the title's first disallowed character, or null if there is none."""
    first_disallowed = F.regexp_extract(
        title, rf"(?s)\A[{ALLOWED_TITLE_CHARACTERS}]*(.?)", 1
    )
    return F.ascii(F.nullif(first_disallowed, F.lit("")))


def contains_any_term(text: Column, terms: Sequence[str] = SEARCH_TERMS) -> Column:
    """Check whether the text contains any of the terms as a whole word, ignoring ASCII case."""
    return text.rlike(_whole_word_pattern(terms))


def mentioned_terms(text: Column, terms: Sequence[str] = SEARCH_TERMS) -> Column:
    """Return the terms that occur as whole words in the text, lowercased, deduplicated and sorted."""
    matches = F.regexp_extract_all(text, F.lit(_whole_word_pattern(terms)), 1)
    return F.sort_array(
        F.array_distinct(F.transform(matches, lambda term: F.lower(term)))
    )


def split_ids(ids_csv: Column) -> Column:
    """Split a comma-separated list, dropping empty values and keeping duplicates."""
    return F.array_remove(F.split(ids_csv, ","), "")


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in the order given."""
    labels = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*labels), "")


def _whole_word_pattern(terms: Sequence[str]) -> str:
    # Consume the preceding character, as Java's lookbehind sees only half of a surrogate pair (letters above U+FFFF).
    alternation = "|".join(map(re.escape, terms))
    return f"(?:^|[^{_WORD_CHARACTERS}])((?i:{alternation}))(?![{_WORD_CHARACTERS}])"
