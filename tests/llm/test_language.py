from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, when

from matinee.llm import language
from matinee.llm.language import LanguageIdentifier, NgramHasher
from matinee.llm.queries import document_languages
from matinee.llm.tables import is_held_out, read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, data_dir, get_executed_plan

EXAMPLES = [
    (generate_text(40, seed, lang), lang)
    for seed, lang in enumerate([*SYLLABLES, *SYLLABLES, "en"])
]


def labelled(spark, examples):
    return spark.createDataFrame(
        [(None, text, lang, None, None) for text, lang in examples], DOCUMENT_SCHEMA
    )


def count_ngram_buckets(text):
    return Counter(
        np.concatenate(
            [buckets for _, _, buckets in NgramHasher().sparse_rows([text])]
        ).tolist()
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier.fit(
        labelled(spark, [*EXAMPLES, (None, "xx"), ("123", "yy"), ("unlabelled", None)])
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    documents_df = read_table(spark, data_dir("sf0.01"), "documents")
    predictions_df = document_languages(spark, data_dir("sf0.01"))
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    n_held_out, accuracy = (
        predictions_df.filter("held_out")
        .join(documents_df, "doc_id")
        .agg(count("*"), avg(is_correct))
        .first()
    )
    assert n_held_out > 150 and accuracy > 0.97
    mislabelled_df = documents_df.withColumn(
        "lang", when(is_held_out(5), "zz").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert bag(document_languages(spark, str(tmp_path))) == bag(predictions_df)


def test_posteriors_follow_bayes_rule(spark, model):
    counts_by_lang = {
        lang: sum(
            (count_ngram_buckets(text) for text, label in EXAMPLES if label == lang),
            Counter(),
        )
        for lang in SYLLABLES
    }
    training_buckets = set().union(*counts_by_lang.values())
    for row in model.predict(
        create_documents_df(spark, ["in", "ein", "Ver", "q"])
    ).collect():
        unnormalized_posteriors = {}
        for lang, counts in counts_by_lang.items():
            known_buckets = (
                bucket
                for bucket in count_ngram_buckets(row.text).elements()
                if bucket in training_buckets
            )
            likelihood = math.prod(
                (counts[bucket] + 0.1) / (counts.total() + 0.1 * 2**16)
                for bucket in known_buckets
            )
            unnormalized_posteriors[lang] = likelihood * sum(
                label == lang for _, label in EXAMPLES
            )
        assert row.lang_pred == max(
            unnormalized_posteriors, key=unnormalized_posteriors.get
        )
        assert row.score == pytest.approx(
            unnormalized_posteriors[row.lang_pred]
            / sum(unnormalized_posteriors.values())
        )


def test_windows_count_every_ngram_once(monkeypatch):
    single_window_counts = count_ngram_buckets(generate_text(200, 1, "ru"))
    monkeypatch.setattr(language, "WINDOW_CHARS", 7)
    assert count_ngram_buckets(generate_text(200, 1, "ru")) == single_window_counts
    assert single_window_counts.total() == 3 * (len(generate_text(200, 1, "ru")) + 1)


def test_handles_edge_case_long_and_duplicate_texts_with_conflicting_columns(
    spark, model
):
    mostly_german_text = f"{generate_text(20_000, 1)} {generate_text(100_000, 2, 'de')}"
    texts = [
        None,
        "",
        "12 !? 😀",
        mostly_german_text,
        generate_text(9, 9, "ru"),
        generate_text(9, 9, "ru"),
    ]
    predictions_df = model.predict(
        with_conflicting_columns(
            create_documents_df(spark, texts, [0, 1, 2, 3, None, None]),
            "verdict",
            "score",
        )
    )
    expected = [("und", 0.0)] * 3 + [("de", 1.0)] + [("ru", 1.0)] * 2
    assert bag(predictions_df.select("verdict", "lang_pred", "score")) == bag(
        ("clash", *row) for row in expected
    )
    assert model.languages == [
        "de",
        "en",
        "ru",
    ] and "Exchange" not in get_executed_plan(predictions_df)


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageIdentifier.fit(
        labelled(spark, [("same text", "b"), ("same text", "a")])
    )
    assert bag(
        tied_model.predict(create_documents_df(spark, ["same"])).select(
            "lang_pred", "score"
        )
    ) == bag([("a", 0.5)])


def test_empty_tables(spark, model):
    empty_model = LanguageIdentifier.fit(labelled(spark, []))
    assert bag(
        empty_model.predict(create_documents_df(spark, ["words"])).select(
            "lang_pred", "score"
        )
    ) == bag([("und", 0.0)])
    assert model.predict(create_documents_df(spark, [])).collect() == []


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2 << 16)
    with pytest.raises(ValueError, match="More than 2 languages"):
        LanguageIdentifier.fit(labelled(spark, EXAMPLES))
