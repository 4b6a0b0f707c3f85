"""User demand reports: missing titles and frequently asked questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from matinee.functions.text import normalize_text, extract_quoted_title, title_key
from matinee.operators.joins import flag_matches
from matinee.plans.monitoring.log import unpack_requests
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize

MIN_QUESTION_SHARE = 0.002


def find_missing_titles(
    questions: DataFrame, movies: DataFrame, pages: DataFrame
) -> DataFrame:
    """Aggregate demand for quoted titles missing from the catalog, and flag those that match a crawled page."""
    demand = (
        questions.groupBy(title_key(extract_quoted_title("query")).alias("title_key"))
        .agg(
            count("*").alias("n_questions"),
            count_distinct("user_id").alias("n_users"),
            F.max("request_ts").alias("last_asked"),
        )
        .filter(col("title_key") != "")
    )
    join_key = title_key("title").alias("title_key")
    flagged = flag_matches(demand, movies.select(join_key), "title_key", "has_film")
    return flag_matches(
        flagged.filter(~col("has_film")).drop("has_film"),
        pages.select(join_key),
        "title_key",
        "has_page",
    )


def find_frequent_questions(
    questions: DataFrame, min_share: float = MIN_QUESTION_SHARE
) -> DataFrame:
    """Return exact counts for normalized questions that make up at least `min_share` of all non-empty questions."""
    counts = questions.groupBy(normalize_text("query").alias("question")).agg(
        count("*").alias("n_asked")
    )
    counts = materialize(counts).filter(col("question") != "")
    return counts.filter(
        col("n_asked") / counts.agg(F.sum("n_asked")).scalar() >= min_share
    )


def report_missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested titles that are missing from the catalog."""
    dataset = Dataset(spark, data_dir)
    return find_missing_titles(
        unpack_requests(dataset.exchanges()),
        dataset.read("movies"),
        dataset.read("title_pages"),
    )


def report_frequent_questions(
    spark: SparkSession, data_dir: str, min_share: float = MIN_QUESTION_SHARE
) -> DataFrame:
    """Report the most frequent logged questions as candidates for precomputed answers."""
    return find_frequent_questions(
        unpack_requests(Dataset(spark, data_dir).exchanges()), min_share
    )
