"""Licence scanning: find notice phrases and SPDX tags in one Aho-Corasick pass, then evaluate the tag expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matinee.llm.batches import map_texts
from matinee.llm.licence_expressions import (
    LICENCE_FAMILIES,
    LICENCE_CATEGORIES,
    evaluate,
)
from matinee.llm.tables import unique_column_name

# Maps each notice phrase to its licence family and the confidence that it indicates a licence notice.
NOTICES = {
    "gnu general public license": ("gpl", 0.9),
    "gnu lesser general public license": ("lgpl", 0.9),
    "gnu affero general public license": ("agpl", 0.9),
    "gnu free documentation license": ("gfdl", 0.9),
    "gnu gpl": ("gpl", 0.7),
    "apache license": ("apache", 0.9),
    "apache org licenses": ("apache", 0.9),
    "mit license": ("mit", 0.9),
    "mit licence": ("mit", 0.9),
    "permission is hereby granted free of charge": ("mit", 0.8),
    "bsd license": ("bsd", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.8),
    "isc license": ("isc", 0.9),
    "mozilla public license": ("mpl", 0.9),
    "eclipse public license": ("epl", 0.9),
    "cc by": ("cc-by", 0.6),
    "cc by sa": ("cc-by-sa", 0.9),
    "cc by nc": ("cc-by-nc", 0.9),
    "cc by nd": ("cc-by-nd", 0.9),
    "creative commons attribution": ("cc-by", 0.9),
    "attribution sharealike": ("cc-by-sa", 0.9),
    "attribution noncommercial": ("cc-by-nc", 0.9),
    "attribution noderivatives": ("cc-by-nd", 0.9),
    "cc0 1 0": ("cc0", 0.9),
    "released into the public domain": ("public-domain", 0.8),
    "all rights reserved": ("proprietary", 0.6),
}
SPDX_TAG = "spdx license identifier"

# Words consist of ASCII letters, digits and non-ASCII characters. This maps every other byte to a space.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()
TAG_VALUE_PATTERN = re.compile(rb"""[:="' \t]*([^\r\n]*)""")

SCAN_RESULT_FIELDS = {
    "n_words": "bigint",
    "notices": "array<struct<word: bigint, phrase: string, label: string>>",
    "tags": "array<struct<word: bigint, postfix: array<string>, terms: string>>",
    "labels": "array<string>",
    "terms": "string",
    "score": "double",
}


def scan_licences(
    documents_df: DataFrame,
    text_col: str = "text",
    notices: Mapping[str, tuple[str, float]] = NOTICES,
) -> DataFrame:
    """Scan each text for licence information and add these columns, without a shuffle.

    - `n_words`: the word count. Phrase matching ignores case and punctuation between words.
    - `notices`: every phrase match, including overlapping ones, with the zero-based index of its first word.
    - `tags`: every SPDX tag with its expression and licence category, both null if the expression is malformed.
    - `labels`: the sorted licence families from both notices and tags.
    - `terms`: the most restrictive category among the tags, falling back to the notices, then to null. "All rights
      reserved" counts only if no licence is granted, since many licence headers begin with it.
    - `score`: the confidence that the text contains a licence statement, from 0 to 1.

    Null texts are treated as empty, and texts are never truncated. All rows are preserved, including duplicates,
    and existing columns with these names are replaced.
    """
    schema = ", ".join(
        f"{field} {dtype}" for field, dtype in SCAN_RESULT_FIELDS.items()
    )
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def create_batch_scanner():
        scanner = LicenceScanner(notices)
        return lambda texts: pa.array(map(scanner.scan, texts.to_pylist()), arrow_type)

    temp_col = unique_column_name(documents_df, "findings")
    scanned_df = documents_df.withColumn(
        temp_col, map_texts(text_col, create_batch_scanner, schema)
    )
    return scanned_df.withColumns(
        {field: col(temp_col)[field] for field in SCAN_RESULT_FIELDS}
    ).drop(temp_col)


class LicenceScanner:
    """Aho-Corasick matcher for all notice phrases and the SPDX tag, built once per task."""

    def __init__(self, notices: Mapping[str, tuple[str, float]]):
        self._notices = notices
        self._automaton = ahocorasick.Automaton()
        for phrase in [*notices, SPDX_TAG]:
            normalized = _normalize_words(phrase.encode())[0]
            self._automaton.add_word(normalized, (len(normalized), phrase))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        """Scan one text and return its values for `SCAN_RESULT_FIELDS`."""
        normalized, keep_mask = _normalize_words(text)
        matches = list(self._find(normalized))
        notices = [
            (word_idx, phrase, self._notices[phrase][0])
            for word_idx, _, phrase in matches
            if phrase != SPDX_TAG
        ]
        tag_matches = [
            (word_idx, start)
            for word_idx, start, phrase in matches
            if phrase == SPDX_TAG
        ]
        expressions = (
            list(
                map(
                    evaluate,
                    _extract_tag_values(
                        text, keep_mask, [start for _, start in tag_matches]
                    ),
                )
            )
            if tag_matches
            else []
        )
        tags = [
            (word_idx, expr.postfix, expr.terms) if expr else (word_idx, None, None)
            for (word_idx, _), expr in zip(tag_matches, expressions)
        ]
        valid_exprs = list(filter(None, expressions))
        notice_labels = {label for _, _, label in notices}
        effective_labels = notice_labels - {"proprietary"} or notice_labels
        categories = [expr.terms for expr in valid_exprs] or [
            LICENCE_FAMILIES.get(label, "unknown") for label in effective_labels
        ]
        no_notice_prob = math.prod(
            1 - self._notices[phrase][1]
            for phrase in sorted({phrase for _, phrase, _ in notices})
        )
        labels = sorted(notice_labels.union(*(expr.labels for expr in valid_exprs)))
        strictest = max(categories, key=LICENCE_CATEGORIES.index, default=None)
        return (
            normalized.count(" ") - 1,
            notices,
            tags,
            labels,
            strictest,
            1.0 if valid_exprs else 1.0 - no_notice_prob,
        )

    def _find(self, normalized: str) -> Iterator[tuple[int, int, str]]:
        """Yield (word index, offset in `normalized`, phrase) for every match, ordered by offset."""
        word_idx = prev_start = 0
        for start, phrase in sorted(
            (end + 1 - size, phrase)
            for end, (size, phrase) in self._automaton.iter(normalized)
        ):
            word_idx = word_idx + normalized.count(" ", prev_start, start)
            prev_start = start
            yield word_idx, start, phrase


def _normalize_words(text: bytes) -> tuple[str, np.ndarray]:
    """Normalize text to lower-case words, separated and surrounded by single spaces.

    Return the normalized string, with one character per byte, and a mask of the bytes kept from the padded text.
    """
    padded = np.frombuffer(b" %b " % text.translate(BYTE_NORMALIZATION_TABLE), np.uint8)
    keep_mask = padded != 32
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    return padded[keep_mask].tobytes().decode("latin-1"), keep_mask


def _extract_tag_values(
    text: bytes, keep_mask: np.ndarray, starts: list[int]
) -> Iterator[str]:
    """Yield the original text after each SPDX tag, up to the end of the line or the next tag."""
    source_offsets = np.flatnonzero(keep_mask) - 1
    ends = [*(source_offsets[start + 1] for start in starts[1:]), len(text)]
    for start, end in zip(starts, ends):
        yield TAG_VALUE_PATTERN.match(
            text, source_offsets[start + len(SPDX_TAG) + 1], end
        )[1].decode("latin-1")
