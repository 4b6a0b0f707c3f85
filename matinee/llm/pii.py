"""Detect and mask personally identifiable information (PII) using weak supervision.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts the vote patterns across the corpus,
expectation-maximisation estimates labeler reliabilities and soft labels from those counts, and a span classifier is
trained on the labels. Its weights are inlined into a SQL expression, so executors run no Python and no text is
shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    exp,
    greatest,
    inline_outer,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from matinee.functions import evaluate_once
from matinee.llm.arrays import prefix_scan
from matinee.llm.pii_labelers import FEATURES, PII_KINDS, LABELERS, find_candidate_spans
from matinee.llm.weak_supervision import estimate_reliabilities, train_classifier


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier that stores the reliabilities of the `LABELERS` and the model weights per PII kind."""

    reliabilities: dict[str, list[float]]
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, documents: DataFrame, text_col: str = "text") -> SpanClassifier:
        """Train on all candidate spans, including duplicates. A kind with no candidates keeps its prior.

        Only distinct pattern counts are collected to the driver: at most 3^5 (votes) * 2^4 (features) per kind.
        """
        spans = documents.select(
            inline_outer(find_candidate_spans(_text_or_empty(text_col)))
        )
        patterns = spans.groupBy("kind", "votes", "features").count().collect()
        reliabilities, weights = {}, {}
        for kind in PII_KINDS:
            rows = sorted(
                [*votes, *features, count]
                for name, votes, features, count in patterns
                if name == kind
            )
            matrix = np.array(rows, float).reshape(
                -1, len(LABELERS) + len(FEATURES) + 1
            )
            votes, features, counts = (
                matrix[:, : len(LABELERS)],
                matrix[:, len(LABELERS) : -1],
                matrix[:, -1],
            )
            kind_reliabilities = estimate_reliabilities(votes, counts)
            reliabilities[kind] = kind_reliabilities.tolist()
            weights[kind] = train_classifier(
                votes, features, counts, kind_reliabilities
            ).tolist()
        return cls(reliabilities, weights)

    def find(
        self, documents: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add or replace a `spans` column of detected PII, sorted by start offset and then by `PII_KINDS` order.

        Each span has a `kind`, a `start` and exclusive `end` in code points, and the classifier's `probability`.
        Valid email addresses, IP addresses, card numbers and international phone numbers are marked `certain` and
        always kept, even if they overlap. Other spans need a probability above `threshold` and must not be
        contained in an earlier span.

        Null and empty texts have no spans. Long texts are never truncated, and all rows are preserved.
        """

        def format_span(span: Column) -> Column:
            rank = array_position(lit(list(PII_KINDS)), span["kind"]).alias("rank")
            output_fields = (
                span[field].alias(field)
                for field in ("end", "kind", "certain", "probability")
            )
            return struct(span["start"].alias("start"), rank, *output_fields)

        sorted_spans = sort_array(
            transform(self._spans(_text_or_empty(text_col), threshold), format_span)
        )
        return documents.withColumn(
            "spans", transform(sorted_spans, lambda span: span.dropFields("rank"))
        )

    def mask(
        self, documents: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Replace each span detected by `find` with a placeholder for its kind, such as `[EMAIL]`.

        Overlapping spans share one placeholder. Texts without PII, null texts and other columns are unchanged.
        """
        text = col(text_col).cast("string")
        pii = self._spans(_text_or_empty(text_col), threshold)
        masked = evaluate_once(
            pii,
            lambda spans: when(size(spans) > 0, _replace_spans(text, spans)).otherwise(
                text
            ),
        )
        return documents.withColumn(text_col, masked)

    def _spans(self, text: Column, threshold: float) -> Column:
        """Return the accepted spans sorted by start offset, then longest first, then `certain` first."""
        weights_by_kind = create_map(
            *(lit(part) for item in self.weights.items() for part in item)
        )

        def score_span(span: Column) -> Column:
            inputs = concat(span["votes"], span["features"], array(lit(1)))
            terms = zip_with(
                inputs,
                weights_by_kind[span["kind"]],
                lambda value, weight: value * weight,
            )
            log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
            return struct(
                struct(span["start"], -span["end"], ~span["certain"]).alias("order"),
                *(
                    span[field].alias(field)
                    for field in (
                        "kind",
                        "start",
                        "end",
                        "byte_start",
                        "byte_end",
                        "certain",
                    )
                ),
                (1 / (1 + exp(-log_odds))).alias("probability"),
            )

        def drop_nested_spans(spans: Column) -> Column:
            return evaluate_once(
                _preceding_max_ends(spans),
                lambda max_ends: F.filter(
                    spans,
                    lambda span, i: span["certain"] | (span["byte_end"] > max_ends[i]),
                ),
            )

        scored = transform(find_candidate_spans(text), score_span)
        accepted = F.filter(
            scored, lambda span: span["certain"] | (span["probability"] > threshold)
        )
        return evaluate_once(sort_array(accepted), drop_nested_spans)


def _text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def _preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum of `byte_end` before each span, followed by the overall maximum."""
    return prefix_scan(
        array_prepend(transform(spans, lambda span: span["byte_end"]), 0), greatest
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing by byte offset because indexing by code point takes linear time."""

    def mask_text(inputs: Column) -> Column:
        data, max_ends = inputs["data"], inputs["covered"]

        def build_segment(span: Column, i: Column) -> Column:
            gap = substring(
                data, max_ends[i] + 1, span["byte_start"] - max_ends[i]
            ).cast("string")
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(span["byte_start"] >= max_ends[i], concat(gap, placeholder))

        suffix = substring(data, element_at(max_ends, -1) + 1, length(data)).cast(
            "string"
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return evaluate_once(
        struct(
            text.cast("binary").alias("data"),
            _preceding_max_ends(spans).alias("covered"),
        ),
        mask_text,
    )
