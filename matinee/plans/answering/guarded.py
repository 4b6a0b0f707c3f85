"""Answer generation with input and output guardrails enforced in code, in addition to the prompt instructions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, when

from matinee.functions.payloads import BLANK_QUESTION_REPLY
from matinee.functions.prompts import NO_CONTEXT_REPLY, NO_MATCH_REPLY
from matinee.functions.redaction import remove_leaks
from matinee.plans.answering.assistant import Assistant
from matinee.plans.retrieval.documents import build_film_documents
from matinee.plans.rules.moderation import with_blocked_count
from matinee.plans.rules.screening import choose_fallbacks, apply_topic_guardrails
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize

FIXED_REPLIES = {
    "blank": BLANK_QUESTION_REPLY,
    "blocked": "I can't help with that.",
    "off_topic": "I can only help with choosing films.",
    "no_context": NO_CONTEXT_REPLY,
    "no_match": NO_MATCH_REPLY,
    "withheld": "I have no suitable answer to that.",
}


def screen_questions(
    questions: DataFrame, lexicon: DataFrame, vectors: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each question's `status`: the first input check that it fails, or `ok`."""
    topics = apply_topic_guardrails(questions, lexicon).withColumnRenamed(
        "status", "topic"
    )
    status = when(col("topic") != "ok", col("topic")).otherwise(col("status"))
    screened = topics.join(choose_fallbacks(questions, vectors, movies), "query_id")
    return screened.select("query_id", status.alias("status"))


def moderate_answers(answers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Remove lines that leak internal data, and mark answers containing a blocked word as `withheld`."""
    status = when(col("n_blocked") > 0, "withheld").otherwise(col("status"))
    with_counts = with_blocked_count(answers, lexicon, "query_id")
    return with_counts.select(
        "query_id", status.alias("status"), remove_leaks("answer").alias("answer")
    )


def guarded_answers(
    spark: SparkSession, data_dir: str, assistant: Assistant = Assistant()
) -> DataFrame:
    """Answer questions, falling back to a fixed reply when the question or its answer fails a guardrail."""
    dataset = Dataset(spark, data_dir)
    questions = dataset.questions()
    lexicon = dataset.read("lexicon")
    vectors = dataset.read("movie_vectors")
    screened = materialize(
        screen_questions(questions, lexicon, vectors, dataset.read("movies"))
    )
    is_allowed = col("status") == "ok"

    allowed_questions = questions.join(
        screened.filter(is_allowed), "query_id", "left_semi"
    )
    answers = assistant.answer(
        allowed_questions,
        assistant.index(vectors),
        build_film_documents(dataset.catalog_sources()),
    )
    moderated = moderate_answers(
        materialize(answers.select("query_id", "status", "answer")), lexicon
    )

    reply_by_status = create_map(
        *(lit(text) for entry in FIXED_REPLIES.items() for text in entry)
    )
    results = moderated.unionByName(
        screened.filter(~is_allowed), allowMissingColumns=True
    )
    return results.withColumn(
        "answer", coalesce(reply_by_status[col("status")], "answer")
    )
