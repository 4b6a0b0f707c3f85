"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from matinee.llm.pii import SpanClassifier
from matinee.llm.queries import personal_data
from matinee.llm.weak_supervision import estimate_reliabilities, train_classifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    open_corpus_duckdb,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, data_dir, get_executed_plan


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    candidates = [
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in candidates
            if RULES[kind][1](match[0])
        ),
        key=lambda span: span[1],
    )


def certain(row):
    return [(span.kind, span.start, span.end) for span in row.spans if span.certain]


@pytest.fixture(scope="module")
def untrained(spark):
    return SpanClassifier.fit(create_documents_df(spark, []))


def test_report_includes_reference_spans_and_does_not_flag_clean_documents(spark):
    texts_by_id = dict(
        open_corpus_duckdb(data_dir("sf0.01"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    report_df = personal_data(spark, data_dir("sf0.01"))
    rows = report_df.collect()
    assert len(rows) == len(texts_by_id) and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(report_df)
    )
    for row in rows:
        text, spans = texts_by_id[row.doc_id], reference_pii_spans(
            texts_by_id[row.doc_id]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        card_like_spans = [
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b[0-9]{16}\b", text)
        ]
        assert {*serialized_spans, *card_like_spans} <= set(row.spans.split(","))
        assert re.search("[0-9]{3}|@|([0-9]+[.]){3}|token", text) or not row.spans


def test_rule_based_spans_match_reference_regexes_on_random_text(spark, untrained):
    parts = [
        *"a.@-+ ()19é😀\n",
        "0255",
        "256",
        "1.2.3.4",
        "a@b.c",
        "+1 555 010 9999",
        "4111 1111 1111 1111",
        "0" * 14,
    ]
    texts = [
        "".join(random.Random(seed).choices(parts, k=25)) for seed in range(1500)
    ] + EDGE_CASE_TEXTS
    for row in untrained.find(
        with_conflicting_columns(create_documents_df(spark, texts), "spans", "kind")
    ).collect():
        assert certain(row) == reference_pii_spans(row.text), row.text
        assert [span.start for span in row.spans] == sorted(
            span.start for span in row.spans
        )


def test_weak_supervision_adds_spans_and_context_suppresses_false_positives(spark):
    expected = {
        "Write to jo.doe [at] example [dot] com today": "Write to [EMAIL] today",
        "Call me on (555) 010-2299, é😀 or +1 (555) 010-2298.": "Call me on [PHONE], é😀 or [PHONE].",
        "card: 4111 1111 1111 1112": "card: [CARD]",
        "two 9111111111111112 9111111111111113 cards": "two [CARD] [CARD] cards",
        "SSN 123-45-6789": "SSN [SSN]",
        'token = "0a1b2c3d4e5f0a1b2c3d4e5f"': 'token = "[SECRET]"',
        "Dear Maria Example, greet Dr. Zork Quux": "Dear [NAME], greet Dr. [NAME]",
        "from 10.0.0.1@example.org, overlapping": "from [EMAIL], overlapping",
        "commit 0a1b2c3d4e5f0a1b2c3d4e5f": None,
        "order number 9111111111111112": None,
        "at 999.1.2.3, pi is 3.1415926535897932": None,
        "The General Public License of George Street": None,
        generate_text(50, 0): None,
    }
    documents_df = create_documents_df(spark, expected)
    masked_df = SpanClassifier.fit(documents_df).mask(documents_df).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [
        masked or original for original, masked in expected.items()
    ]


def test_handles_long_texts_and_repeated_patterns(spark, untrained):
    dense_pii_text = "é a@b.cd " * 20_000
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "x" * 200_000,
        "a@b" + ".c" * 100_000,
        "Aa " * 20_000,
        "+1" + "(" * 200_000,
    ]
    documents_df = create_documents_df(spark, [dense_pii_text, *repetitive_texts])
    rows = untrained.find(documents_df).orderBy("doc_id").collect()
    assert [certain(row) for row in rows] == [
        reference_pii_spans(dense_pii_text),
        [],
        [],
        [],
        [("email", 0, 200_003)],
        [],
        [],
    ]
    assert (
        untrained.mask(documents_df).where("doc_id = 0").first().text
        == "é [EMAIL] " * 20_000
    )


def test_masking_preserves_all_rows_and_columns(spark, untrained):
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
            [None, 1] * len(EDGE_CASE_TEXTS),
        ),
        "spans",
    )
    assert bag(untrained.mask(documents_df)) == bag(documents_df)
    assert untrained.mask(create_documents_df(spark, [])).collect() == []


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.65, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 5)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    noisy_feature = (true_labels > 0) ^ (rng.random((50_000, 1)) < 0.1)
    patterns, counts = np.unique(
        np.hstack([votes, noisy_feature]), axis=0, return_counts=True
    )
    estimates = estimate_reliabilities(patterns[:, :5], counts)
    assert estimates == pytest.approx(reliabilities, abs=0.02)

    weights = train_classifier(patterns[:, :5], patterns[:, 5:], counts, estimates)
    predictions = (
        np.hstack([votes, noisy_feature, np.ones_like(true_labels)]) @ weights > 0
    )
    assert (predictions == (true_labels[:, 0] > 0)).mean() > (
        (votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)
    ).mean() + 0.02
