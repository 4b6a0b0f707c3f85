"""Parsers for catalog source fields: scores, genre lists, page URLs, dates and ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    nanvl,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    to_json,
    trim,
    try_element_at,
)

from matinee.functions import ColumnOrName, as_column
from matinee.functions.text import empty_to_null

TAG_LIST_SCHEMA = "array<struct<tag: string, relevance: string>>"
OMIT_NULLS = {"ignoreNullFields": "true"}


def parse_relevance(relevance: ColumnOrName) -> Column:
    """Cast a score to double, or null if invalid. In single precision, 0.4 would incorrectly pass `> 0.4`."""
    return as_column(relevance).try_cast("double")


def tags_to_json(tags: ColumnOrName) -> Column:
    """Serialize an array of tags and their relevance strings to compact JSON."""
    return to_json(tags, OMIT_NULLS)


def tags_from_json(tags_json: ColumnOrName) -> Column:
    return from_json(tags_json, TAG_LIST_SCHEMA)


def split_genres(genres: ColumnOrName) -> Column:
    """Split on `|`, preserving empty strings, whitespace, case and duplicates."""
    return split(genres, r"\|")


def array_or_empty(items: ColumnOrName) -> Column:
    return coalesce(items, array())


def merge_genres(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Concatenate and deduplicate two genre arrays, preserving first-occurrence order. Never returns null."""
    return array_distinct(concat(array_or_empty(left), array_or_empty(right)))


def normalize_genre(genre: ColumnOrName) -> Column:
    """Trim and lowercase a genre."""
    return lower(trim(genre))


def extract_url_segment(url: ColumnOrName) -> Column:
    """Extract the second-to-last URL segment. This is the page id only if a slash follows the id."""
    return try_element_at(split(url, "/"), lit(-2))


def strip_id_prefix(segment: ColumnOrName) -> Column:
    """Strip all leading `t` characters."""
    return regexp_replace(segment, "^t+", "")


def extract_page_id_strict(url: ColumnOrName) -> Column:
    """Extract the page id used as the catalog join key: `/title/tt07/` gives `07`, but `/title/tt07` gives `itle`."""
    return strip_id_prefix(extract_url_segment(url))


def extract_page_id_lenient(url: ColumnOrName) -> Column:
    """Extract the numeric page id from anywhere in the URL, preserving leading zeros."""
    return empty_to_null(regexp_extract(url, "/t+([0-9]+)", 1))


def normalize_page_id(page_id: ColumnOrName) -> Column:
    """Strip the prefix and zero padding from a page id so that `tt007` matches `7`."""
    return regexp_replace(page_id, "^[t0]+", "")


def extract_release_date(release: ColumnOrName) -> Column:
    """Extract the date as an unvalidated string, e.g. `7/16/2010` from `7/16/2010 (Country)`."""
    return substring_index(release, " ", 1)


def extract_release_year(release: ColumnOrName) -> Column:
    """Extract the year as an unvalidated string, e.g. `2010` from `7/16/2010 (Country)`."""
    return substring_index(extract_release_date(release), "/", -1)


def nan_to_null(rating: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every valid rating."""
    return nanvl(rating, lit(None).cast("double"))
