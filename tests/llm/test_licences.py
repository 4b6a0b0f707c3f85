from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm.licence_expressions import LICENCE_CATEGORIES, evaluate
from matinee.llm.licences import scan_licences
from matinee.llm.queries import document_licences
from matinee.statements import load_statement
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    open_corpus_duckdb,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, bag, data_dir

LICENCE_RANKS = {
    "CC0-1.0": 0,
    "MIT": 1,
    "MPL-2.0": 2,
    "GPL-2.0+": 3,
    "CC-BY-NC-SA-4.0": 4,
    "LicenseRef-x": 5,
}


def joined(parts):
    (left, left_rank), operator, (right, right_rank) = parts
    return f"({left} {operator} {right})", (
        max(left_rank, right_rank) if operator == "AND" else min(left_rank, right_rank)
    )


def check_base_columns(spark, corpus_dir):
    report_df = document_licences(spark, corpus_dir)
    assert_same_rows(
        report_df.drop("labels", "score", "terms"),
        open_corpus_duckdb(corpus_dir),
        load_statement("base_licence_notices"),
    )
    for row in report_df.collect():
        assert (
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            and 0 <= row.score <= 1
        )


def test_report_matches_reference_sql(spark):
    check_base_columns(spark, data_dir("sf0.01"))


def test_edge_case_random_and_long_texts_match_reference_sql(spark, tmp_path):
    parts = [
        "CC",
        "by",
        "MIT",
        "license",
        "apache",
        "GNU General\nPublic",
        "é",
        "1",
        *" -_\n.  ",
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=60)) for seed in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(200_000, 0)} MIT License",
        "cc by " * 30_000,
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    check_base_columns(spark, str(tmp_path))


@given(
    st.recursive(
        st.sampled_from(list(LICENCE_RANKS.items())),
        lambda operand: st.tuples(operand, st.sampled_from(["AND", "OR"]), operand).map(
            joined
        ),
    )
)
def test_nested_expressions_evaluate_to_expected_category(case):
    assert evaluate(case[0]).terms == LICENCE_CATEGORIES[case[1]]


@given(
    st.lists(
        st.sampled_from(["MIT", "GPL-3.0", "(", ")", "AND", "OR", "WITH", "*/"]),
        max_size=9,
    )
)
def test_arbitrary_token_sequences_do_not_raise(tokens):
    evaluate(" ".join(tokens))


@pytest.mark.parametrize(
    ("line", "postfix", "terms"),
    [
        ("MIT OR GPL-3.0 AND MPL-2.0", "mit gpl-3.0 mpl-2.0 and or", "permissive"),
        (
            "(MIT OR GPL-3.0) AND MPL-2.0 */",
            "mit gpl-3.0 or mpl-2.0 and",
            "weak-copyleft",
        ),
        (
            "MIT and GPL-2.0 with GCC-exception-2.0",
            "mit gpl-2.0 gcc-exception-2.0 with and",
            "weak-copyleft",
        ),
        (
            "GPL-2.0 WITH Font-exception-2.0",
            "gpl-2.0 font-exception-2.0 with",
            "copyleft",
        ),
        ("MIT. See the file", "mit", "permissive"),
        ("(" * 5000 + "ISC" + ")" * 5000, "isc", "permissive"),
    ],
    ids=range(6),
)
def test_operator_precedence_and_licence_exceptions(line, postfix, terms):
    assert (" ".join(evaluate(line).postfix), evaluate(line).terms) == (postfix, terms)


@pytest.mark.parametrize(
    "line", ["", "MIT OR", "(MIT", "AND MIT", "()", "(MIT) WITH x", "MIT WITH x WITH y"]
)
def test_malformed_expressions(line):
    assert evaluate(line) is None


def test_spdx_tags_and_notices_determine_licence_category(spark):
    expected = {
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */": (
            ["gpl", "mit"],
            "permissive",
            1.0,
            ["permissive"],
        ),
        "spdx-license-identifier: ISC SPDX-License-Identifier: LGPL-2.1\nAND GPL-3.0": (
            ["isc", "lgpl"],
            "weak-copyleft",
            1.0,
            ["permissive", "weak-copyleft"],
        ),
        "SPDX-License-Identifier": ([], None, 0.0, [None]),
        "All rights reserved. MIT License.": (
            ["mit", "proprietary"],
            "permissive",
            0.96,
            [],
        ),
        "All rights reserved.": (["proprietary"], "proprietary", 0.6, []),
        "CC BY-NC 4.0": (["cc-by", "cc-by-nc"], "restricted", 0.96, []),
        "Submit license forms to the ACC by noon": ([], None, 0.0, []),
    }
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*expected] * 2, [None] * 14),
        "findings",
        "labels",
        "score",
    )
    scanned_df = scan_licences(documents_df).select(
        "findings", "labels", "terms", "score", "tags.terms"
    )
    assert bag(scanned_df) == bag([("clash", *row) for row in expected.values()] * 2)


def test_empty_table(spark):
    assert scan_licences(create_documents_df(spark, [])).collect() == []
