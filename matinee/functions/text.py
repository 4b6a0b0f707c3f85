"""Text helpers for tokenization, blank checks and film title parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rtrim,
    substring_index,
    try_element_at,
)

from matinee.functions import ColumnOrName, as_column

WORD_PATTERN = r"[\p{L}\p{N}]+"
HYPHENATED_WORD_PATTERN = r"[\p{L}\p{N}-]+"
NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"
QUOTED_TITLE_PATTERN = r"(?:^| )'([^']+)'"
ARTICLE_PATTERN = r"(?<![^ ])(?:the|a|an)(?: |$)"


def words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize case, whitespace and punctuation by joining the lowercase words with single spaces."""
    return array_join(words(text), " ")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null or would be empty after Python's `str.strip`."""
    return ~coalesce(as_column(text).rlike(NON_WHITESPACE_PATTERN), lit(False))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def extract_quoted_title(question: ColumnOrName) -> Column:
    """Extract the first single-quoted substring, or an empty string. A mid-word apostrophe does not open a quote."""
    return regexp_extract(question, QUOTED_TITLE_PATTERN, 1)


def title_key(title: ColumnOrName) -> Column:
    """A title without brackets and articles: `Orbit, The (2010)` and `the orbit` both give `orbit`."""
    return rtrim(
        regexp_replace(
            normalize_text(substring_index(title, "(", 1)), ARTICLE_PATTERN, ""
        )
    )


def extract_title_year(title: ColumnOrName) -> Column:
    """Extract the last four-digit number in parentheses."""
    years = regexp_extract_all(title, lit(r"\(([0-9]{4})\)"), 1)
    return try_element_at(years, lit(-1)).cast("int")


def extract_first_year(text: ColumnOrName) -> Column:
    """Extract the first four consecutive digits as a year, regardless of date format."""
    return regexp_substr(text, lit("[0-9]{4}")).cast("int")
