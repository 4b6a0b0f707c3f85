"""Redact PII and internal fields from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, regexp_count, regexp_replace, when

from matinee.functions import ColumnOrName

EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
# Only attempt a match at the start of a run of local-part characters, so long runs take linear time.
EMAIL_PATTERN = rf"(?:\G|(?<!{EMAIL_LOCAL_CHARS})){EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PHONE_PATTERN = r"(?:\+[0-9]{1,3}[ -])?[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}"
LEAK_LINE_PATTERN = (
    r'(?idm)^.*?(?:movie_id|imdb_id|genome_tags|relevance[ :="]*[0-9]).*'
)


def mask_contacts(text: ColumnOrName) -> Column:
    """Replace email addresses with `[email]`, then phone numbers with `[phone]`."""
    return regexp_replace(_mask_emails(text), PHONE_PATTERN, "[phone]")


def count_contacts(text: ColumnOrName) -> Column:
    """Count the replacements that `mask_contacts` would make. Returns 0 for null."""
    match_count = regexp_count(text, lit(EMAIL_PATTERN)) + regexp_count(
        _mask_emails(text), lit(PHONE_PATTERN)
    )
    return when(isnotnull(text), match_count).otherwise(0)


def remove_leaks(answer: ColumnOrName) -> Column:
    """Replace each line that exposes an internal id, the tag list or a tag score with `[removed]`."""
    return regexp_replace(answer, LEAK_LINE_PATTERN, "[removed]")


def count_leaks(answer: ColumnOrName) -> Column:
    """Count the lines that `remove_leaks` would replace."""
    return regexp_count(answer, lit(LEAK_LINE_PATTERN))


def _mask_emails(text: ColumnOrName) -> Column:
    return regexp_replace(text, EMAIL_PATTERN, "[email]")
