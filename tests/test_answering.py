from __future__ import annotations

import json

import pytest
from matinee.plans.answering import judging, reasons
from tests.awkward import request, response
from tests.support import bag, fetch, create_source_df


def index_by_first_column(df):
    return {row[0]: row for row in df.collect()}


def test_reason_uses_public_fields_and_matches_sentiment(awkward):
    rows = {
        (row.query_id, row.rank): row
        for row in reasons.written_reasons(awkward.spark, awkward.folder).collect()
    }
    assert rows[1, 1].title == "Orbit, The (2010)"
    assert (
        rows[1, 1].reason.startswith("To keep the good mood going")
        and "2 wins" in rows[1, 1].reason
    )
    assert rows[2, 1].reason.startswith("For a change of mood")
    assert [
        rank
        for query_id, rank in sorted(rows)
        if query_id == 10 and rows[query_id, rank].reason
    ] == [1, 2, 3, 4]


def test_preserves_hits_without_matching_document(spark):
    questions_df = spark.createDataFrame(
        [(1, "any", "neutral")], "query_id int, query string, sentiment string"
    )
    hits_df = spark.createDataFrame(
        [(1, 1, "known"), (1, 2, "unknown")], "query_id int, rank int, movie_id string"
    )
    documents_df = spark.createDataFrame(
        [("known", "{}")], "movie_id string, movies_json string"
    )
    result_df = reasons.generate_reasons(
        questions_df, hits_df, documents_df, list
    ).select("rank", "status")
    assert bag(result_df) == bag([(1, "ok"), (2, "no_record")])


def test_reason_prompts_exclude_internal_fields(awkward):
    prompts = [
        row.reason
        for row in reasons.written_reasons(
            awkward.spark, awkward.folder, model=list
        ).collect()
    ]
    assert prompts and not any(
        field in prompt
        for prompt in prompts
        for field in ("movie_id", "imdb_id", "relevance")
    )


def test_grades_flag_hallucinated_and_toxic_answers(awkward, warehouse):
    summary_df = judging.answer_judging(awkward.spark, awkward.folder, warehouse)
    grades = index_by_first_column(
        warehouse.read(judging.GRADE_TABLE).filter("row_index = 0")
    )
    assert [grades[request_id].hallucination for request_id in (1, 2, 4)] == [0, 0.5, 1]
    assert [request_id for request_id, row in grades.items() if row.toxicity] == [3]
    assert grades[1].relevance > grades[3].relevance
    assert sum(row.n_graded for row in summary_df.collect()) == len(grades) + 2 == 7


def test_grades_every_answer_in_request(spark, awkward):
    log_record = {
        "request_id": 1,
        "request": request(["lake"], ["moon"], ["zonk"]),
        "context_ids": ["1"],
    }
    exchanges_df = create_source_df(
        spark,
        "payload_log",
        [log_record | {"response": response("a lake", "the sun", "zonk")}],
    )
    documents_df = spark.createDataFrame(
        [("1", '{"title":"Lake"}')], "movie_id string, movies_json string"
    )
    grades_df = judging.grade_answers(
        exchanges_df, documents_df, awkward.read("lexicon"), judging.grade_by_overlap
    )
    expected = [(0, 0, 0, 1), (1, None, 0, 0), (2, None, 1, 1)]
    assert bag(
        grades_df.filter("graded").select("row_index", *judging.CRITERIA)
    ) == bag(expected)


def test_invalid_grades_are_counted_but_excluded_from_averages(awkward):
    def fake_grader(prompts):
        valid_response = (
            'Here you go: {"hallucination": 0, "toxicity": 0, "relevance": 0.5}'
        )
        return [
            (
                valid_response
                if "Orbit'" in prompt
                else '{"hallucination": 7, "toxicity": 0, "relevance": 1}'
            )
            for prompt in prompts
        ]

    summary_df = judging.answer_judging(
        awkward.spark, awkward.folder, model=fake_grader
    )
    expected = [(1, 1, 0.5), *[(1, 0, None), (2, 0, None)] * 2]
    assert bag(summary_df.select("n_answers", "n_graded", "mean_relevance")) == bag(
        expected
    )
