from __future__ import annotations

import re

import corpus_pipeline
from matinee.llm.bpe import BytePairVocabulary
from matinee.llm.queries import RANK_FILE
from matinee.llm.tables import DOCUMENT_COLUMNS, read_table, get_tokenizer_path
from matinee.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, data_dir


def decoded(rows):
    tokens = BytePairVocabulary.read(get_tokenizer_path(RANK_FILE)).tokens
    return [
        (row.doc_id, b"".join(tokens[i] for i in row.token_ids).decode())
        for row in rows
    ]


def test_each_stage_produces_expected_output(spark):
    clean_rows = [
        (i, generate_text(300, i, lang), lang, f"source {i % 2}", 0)
        for i, lang in enumerate(["en", "de"] * 15)
    ]
    # The email address is synthetic.
    pii_row = (30, f"{generate_text(300, 30)} mail ann@example.org", None, None, None)
    duplicate_rows = [
        (40, *clean_rows[0][1:]),
        (41, clean_rows[2][1].upper(), *clean_rows[2][2:]),
        clean_rows[1],
    ]
    invalid_rows = [(50, None, "en", "web", 0), (51, "12345 !!!", "en", "web", 9)]
    documents_df = spark.createDataFrame(
        [*clean_rows, pii_row, *duplicate_rows, *invalid_rows], DOCUMENT_SCHEMA
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, "unused"))
        stage_outputs.append(documents_df.collect())

    language_filtered, deduplicated, masked, mixed, encoded = stage_outputs
    assert bag(language_filtered) == bag(
        [*clean_rows, *duplicate_rows, (*pii_row[:2], "en", None, None)]
    )
    assert sorted(row.doc_id for row in deduplicated) == list(range(31))
    expected_texts = {
        row[0]: row[1].replace("ann@example.org", "[EMAIL]")
        for row in [*clean_rows, pii_row]
    }
    assert bag((row.doc_id, row.text, row.n_chars) for row in masked) == bag(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert set(mixed) < set(masked) and len(set(mixed)) < len(mixed)
    assert bag(decoded(encoded)) == bag(row[:2] for row in mixed) and all(
        row.lossless for row in encoded
    )


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None,) * 5,
        (1, "", "en", "a", 0),
        (2, generate_text(100_000, 0), "en", None, None),
    ]
    rows += [(3, "Hi", None, "a", 2)] * 2
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "score",
        "lang_pred",
        "fingerprint",
        "copy",
        "n_tokens",
    )
    stage_outputs = [
        stage(spark, documents_df, "unused") for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.columns == DOCUMENT_COLUMNS for df in stage_outputs[:-1])
    ids_by_stage = [[row.doc_id for row in df.collect()] for df in stage_outputs]
    assert (
        sorted(ids_by_stage[0]) == [2, 3, 3]
        and sorted(ids_by_stage[1]) == [1, 2, 3]
        and ids_by_stage[2] == ids_by_stage[4] == [None, 1, 2, 3, 3]
    )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    documents_df = spark.createDataFrame(
        [(1, "words", None, "a", 5), (2, "42", None, "a", 2)], DOCUMENT_SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, documents_df, "unused"
        ).collect()
    ] == [1]


def test_end_to_end_run_deduplicates_and_masks_pii(spark):
    texts_by_id = dict(
        decoded(corpus_pipeline.run(spark, data_dir("sf0.01")).collect())
    )
    assert (
        len(set(texts_by_id.values()))
        == len(texts_by_id)
        > read_table(spark, data_dir("sf0.01"), "documents").count() / 2
    )
    assert not any(
        re.search(r"@|[0-9]{16}|\+1 \(", text) for text in texts_by_id.values()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
