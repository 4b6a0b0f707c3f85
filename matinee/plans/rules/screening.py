"""Question validation and screening, applied before any model call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnull,
    size,
    sort_array,
    when,
)

from matinee.functions.catalog import array_or_empty
from matinee.functions.payloads import BLANK_QUESTION_REPLY
from matinee.functions.prompts import NO_CONTEXT_REPLY, NO_MATCH_REPLY
from matinee.functions.text import is_blank, extract_quoted_title, title_key
from matinee.functions.vectors import is_valid_vector
from matinee.operators.joins import flag_matches
from matinee.plans.rules.lexicon import listed_words
from matinee.sources.dataset import Dataset


def reject_blank(questions: DataFrame) -> DataFrame:
    """Flag blank questions and attach the standard rejection message. The question text is never trimmed."""
    is_blank_query = is_blank("query")
    status = when(is_blank_query, "blank").otherwise("ok")
    message = when(is_blank_query, BLANK_QUESTION_REPLY)
    return questions.select(
        "query_id", "query", status.alias("status"), message.alias("message")
    )


def score_sentiment(questions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sum the weights of the sentiment words in each question. Negation is not considered."""
    weights = (
        lexicon.filter(col("kind") == "sentiment")
        .groupBy("term")
        .agg(F.max("weight").alias("weight"))
    )
    totals = (
        listed_words(questions, "query_id", "query", weights.dropna())
        .groupBy("query_id")
        .agg(count("*").alias("n_hits"), F.sum("weight").alias("score"))
    )
    sentiment = (
        when(col("score") > 0, "positive")
        .when(col("score") < 0, "negative")
        .otherwise("neutral")
    )
    scored = (
        questions.select("query_id")
        .join(totals, "query_id", "left")
        .fillna({"n_hits": 0, "score": 0})
    )
    return scored.withColumn("sentiment", sentiment)


def apply_topic_guardrails(questions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Flag questions that are blank, contain a blocklisted word, or are off-topic (no film or mood term)."""
    guardrail_terms = (
        lexicon.filter(col("kind").isin("block", "topic", "mood"))
        .select("term", "kind")
        .distinct()
    )
    is_blocked = col("kind") == "block"
    term_matches = (
        listed_words(questions, "query_id", "query", guardrail_terms)
        .groupBy("query_id")
        .agg(
            sort_array(collect_set(when(is_blocked, col("term")))).alias(
                "blocked_terms"
            )
        )
    )
    status = (
        when(is_blank("query"), "blank")
        .when(isnull("blocked_terms"), "off_topic")
        .when(size("blocked_terms") > 0, "blocked")
        .otherwise("ok")
    )
    return questions.join(term_matches, "query_id", "left").select(
        "query_id",
        status.alias("status"),
        array_or_empty("blocked_terms").alias("blocked_terms"),
    )


def choose_fallbacks(
    questions: DataFrame, vectors: DataFrame, movies: DataFrame
) -> DataFrame:
    """Assign a fallback reply to questions that have no retrievable context or quote an unknown title."""
    flagged = questions.select(
        "query_id",
        "embedder_id",
        is_valid_vector("embedding").alias("usable"),
        title_key(extract_quoted_title("query")).alias("key"),
    )
    flagged = flag_matches(
        flagged,
        vectors.filter(is_valid_vector("embedding")),
        "embedder_id",
        "has_films",
    )
    flagged = flag_matches(
        flagged, movies.select(title_key("title").alias("key")), "key", "known_title"
    )
    no_context = ~(col("usable") & col("has_films"))
    no_match = (col("key") != "") & ~col("known_title")
    return flagged.select(
        "query_id",
        when(no_context, "no_context")
        .when(no_match, "no_match")
        .otherwise("ok")
        .alias("status"),
        when(no_context, NO_CONTEXT_REPLY)
        .when(no_match, NO_MATCH_REPLY)
        .alias("reply"),
    )


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject blank questions with the standard message and pass the rest through unchanged."""
    return reject_blank(Dataset(spark, data_dir).questions())


def score_question_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each question's sentiment using the lexicon."""
    dataset = Dataset(spark, data_dir)
    return score_sentiment(dataset.questions(), dataset.read("lexicon"))


def screen_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag harmful or off-topic questions that should not be sent to a model."""
    dataset = Dataset(spark, data_dir)
    return apply_topic_guardrails(dataset.questions(), dataset.read("lexicon"))


def build_fallback_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fallback replies for questions that have no context or ask for a title missing from the catalog."""
    dataset = Dataset(spark, data_dir)
    return choose_fallbacks(
        dataset.questions(), dataset.read("movie_vectors"), dataset.read("movies")
    )
