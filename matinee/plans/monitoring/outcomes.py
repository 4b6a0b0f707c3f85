"""Quality metrics for served recommendations: citation grounding, exposure and user feedback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    when,
)

from matinee.functions.catalog import normalize_page_id
from matinee.operators.joins import flag_matches, lookup_join
from matinee.operators.ranking import get_latest_records
from matinee.plans.catalog.films import get_film_id_pairs
from matinee.plans.monitoring.log import shown_answers
from matinee.sources.dataset import Dataset

CITATION_PATTERN = "/title/tt([0-9]+)"


def get_latest_votes(votes: DataFrame, voter_col: str = "user_id") -> DataFrame:
    """Return the latest vote per `voter_col` and film. Duplicate input rows do not affect the result."""
    return get_latest_records(
        votes.filter(isnotnull(voter_col)),
        [voter_col, "movie_id"],
        ["voted_at", "feedback_id"],
    )


def position_in_context() -> Column:
    """Return the first 1-based position of `movie_id` in `context_ids`, or null if it is absent."""
    return nullif(array_position("context_ids", col("movie_id")), lit(0)).cast("int")


def check_citations(answers: DataFrame, film_id_pairs: DataFrame) -> DataFrame:
    """Classify each page cited in an answer as grounded, outside the context, or not in the catalog.

    The join key includes the answer's context films, so a page shared by many films does not cause fan-out.
    """
    page_to_film = film_id_pairs.select(
        normalize_page_id("imdb_id").alias("number"), "movie_id"
    )
    citations = (
        answers.withColumn(
            "page_id", explode(regexp_extract_all("answer", lit(CITATION_PATTERN)))
        )
        .groupBy("request_id", "context_ids", "page_id")
        .agg(count("*").cast("int").alias("n_mentions"))
        .withColumn("number", normalize_page_id("page_id"))
        .withColumn("movie_id", explode_outer("context_ids"))
    )
    flagged = (
        flag_matches(citations, page_to_film, ["number", "movie_id"], "owns")
        .groupBy("request_id", "page_id", "n_mentions", "number")
        .agg(bool_or("owns").alias("grounded"))
    )
    verdict = (
        when(col("grounded"), "grounded")
        .when(col("known"), "outside_context")
        .otherwise("not_in_catalog")
    )
    flagged = flag_matches(flagged, page_to_film, "number", "known")
    return flagged.select(
        "request_id", "page_id", "n_mentions", verdict.alias("verdict")
    )


def measure_exposure(
    movies: DataFrame, exchanges: DataFrame, votes: DataFrame
) -> DataFrame:
    """Count impressions, distinct users and current likes and dislikes for each catalog film."""
    context_films = posexplode(array_distinct("context_ids")).alias("place", "movie_id")
    impressions = (
        exchanges.select("user_id", "request_ts", context_films)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_requests"),
            count_if(col("place") == 0).alias("n_first"),
            count_distinct("user_id").alias("n_users"),
            F.max("request_ts").alias("last_seen"),
        )
    )
    vote_counts = (
        get_latest_votes(votes)
        .groupBy("movie_id")
        .agg(
            count_if("liked").alias("n_likes"),
            count_if(~col("liked")).alias("n_dislikes"),
        )
    )
    film_ids = movies.select(col("movieid").alias("movie_id")).dropna().distinct()
    return (
        film_ids.join(impressions, "movie_id", "left")
        .join(vote_counts, "movie_id", "left")
        .fillna(0)
    )


def score_retrieval(exchanges: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute top-1 hit rate and mean reciprocal rank (MRR) per model version, treating liked films as relevant."""
    likes = (
        get_latest_votes(votes, "request_id")
        .filter("liked")
        .select("request_id", "movie_id")
    )
    return (
        lookup_join(likes, exchanges, "request_id")
        .groupBy("request_id", "model_name", "model_version")
        .agg(F.min(position_in_context()).alias("place"))
        .groupBy("model_name", "model_version")
        .agg(
            count("*").alias("n_judged"),
            (count_if(col("place") == 1) / count("*")).alias("top1_rate"),
            avg(coalesce(1 / col("place"), lit(0.0))).alias("mrr"),
        )
    )


def report_answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hallucinated recommendations by checking each cited page against the context and the catalog."""
    dataset = Dataset(spark, data_dir)
    return check_citations(
        shown_answers(dataset.exchanges()),
        get_film_id_pairs(dataset.read("movies"), dataset.read("links")),
    )


def report_recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retrieval and vote counts per film, including films that were never retrieved."""
    dataset = Dataset(spark, data_dir)
    return measure_exposure(
        dataset.read("movies"), dataset.exchanges(), dataset.read("feedback")
    )


def report_retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions by how highly they ranked the films that users later liked."""
    dataset = Dataset(spark, data_dir)
    return score_retrieval(dataset.exchanges(), dataset.read("feedback"))
