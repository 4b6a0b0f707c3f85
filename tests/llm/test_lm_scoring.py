from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matinee.llm.lattice import END_TOKEN, Lattice, PieceVocabulary
from matinee.llm.lm_scoring import score_documents
from matinee.llm.queries import PIECE_FILE, document_likelihoods
from matinee.llm.tables import is_held_out, read_table, get_tokenizer_path
from matinee.statements import load_statement
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    open_corpus_duckdb,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir

SCORES = {
    b" ": -2.0,
    b" th": -2.5,
    b"th": -3.0,
    b"he": -3.0,
    b"the": -4.0,
    b"in": -3.0,
    b"ing": -3.5,
    b"e": -9.0,
}
VOCABULARY = PieceVocabulary.from_scores(SCORES)


def enumerate_segmentations(text_bytes, vocabulary=VOCABULARY):
    """Yield (piece IDs, probability) for every segmentation of `text_bytes`."""
    if not text_bytes:
        yield [], 1.0
    for piece_id, piece in enumerate(vocabulary.pieces):
        if text_bytes.startswith(piece):
            for suffix_ids, probability in enumerate_segmentations(
                text_bytes[len(piece) :], vocabulary
            ):
                yield [piece_id, *suffix_ids], probability * math.exp(
                    vocabulary.log_probabilities[piece_id]
                )


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_adaptation(token_counts):
    expected_counts = np.zeros(len(VOCABULARY.pieces))
    for token, count in token_counts.items():
        segmentations = list(enumerate_segmentations(b" " + token))
        for piece_ids, probability in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                count
                * probability
                / sum(segmentation[1] for segmentation in segmentations),
            )
    return VOCABULARY.adapted(expected_counts)


@pytest.mark.parametrize(("passes", "max_common_tokens"), [(1, 3), (1, 1000), (0, 0)])
def test_scores_match_sum_over_all_segmentations(spark, passes, max_common_tokens):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(15, seed) for seed in range(8)),
        "The THING",
        "The THING",
        "the end",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, doc_ids),
        "id",
        "row",
        "token",
        "score",
        "held_out",
    )
    options = {"adaptation_passes": passes, "max_common_tokens": max_common_tokens}
    rows = score_documents(
        documents_df, VOCABULARY, col("doc_id") % 4 == 0, **options
    ).collect()

    held_out_mask = [doc_id is not None and doc_id % 4 == 0 for doc_id in doc_ids]
    train_counts = Counter(
        token
        for text, held_out in zip(texts, held_out_mask)
        if not held_out
        for token in tokenize(text)
    )
    vocabulary = reference_adaptation(train_counts) if passes else VOCABULARY
    for row, text, held_out in zip(
        sorted(rows, key=lambda row: doc_ids.index(row.doc_id)),
        texts,
        held_out_mask,
        strict=True,
    ):
        tokens = tokenize(text)
        base_score = sum(
            math.log10(
                (train_counts[token] + 0.1)
                / (train_counts.total() + 0.1 * (len(train_counts) + 1))
            )
            for token in tokens
        )
        score = sum(
            math.log10(
                sum(
                    segmentation[1]
                    for segmentation in enumerate_segmentations(
                        b" " + token, vocabulary
                    )
                )
            )
            for token in tokens
        )
        assert row[1:5] == (
            held_out,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


def test_report_matches_reference_sql_and_adaptation_improves_held_out_likelihood(
    spark,
):
    corpus_dir = data_dir("sf0.01")
    rows = sorted(document_likelihoods(spark, corpus_dir).collect())
    expected = sorted(
        open_corpus_duckdb(corpus_dir)
        .sql(load_statement("word_count_likelihoods"))
        .fetchall()
    )
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected]
    )

    vocabulary = PieceVocabulary.read(get_tokenizer_path(PIECE_FILE))
    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    unadapted_df = score_documents(
        read_table(spark, corpus_dir, "documents"),
        vocabulary,
        is_held_out(10),
        adaptation_passes=0,
    )
    assert unadapted_df.filter("held_out").agg(F.sum("score")).first()[0] < sum(
        row.score for row in rows if row.held_out
    )


def test_scores_long_texts_and_words_without_training_data(spark):
    documents_df = create_documents_df(spark, ["thing " * 300_000, "z" * 50_000])
    long_text_row, long_word_row = sorted(
        score_documents(documents_df, VOCABULARY, lit(True)).collect()
    )
    lattice = Lattice(pa.array([b"thing", b"z", b"zz", END_TOKEN]), *VOCABULARY.trie())
    logp_thing, logp_z, logp_zz, logp_end = lattice.log_marginals(
        VOCABULARY.log_probabilities
    ) / math.log(10)
    assert (
        long_text_row.n_tokens,
        long_text_row.n_known,
        long_text_row.train_tokens,
        long_text_row.base_score,
    ) == (300_001, 0, 0, 0.0)
    assert (long_text_row.score, long_word_row.score) == pytest.approx(
        (
            300_000 * logp_thing + logp_end,
            logp_z + 49_999 * (logp_zz - logp_z) + logp_end,
        )
    )


def test_empty_table(spark):
    assert (
        score_documents(
            create_documents_df(spark, []), VOCABULARY, lit(False)
        ).collect()
        == []
    )
