"""Build tag profiles: the tags above the relevance threshold for each film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
)

from matinee.functions.catalog import parse_relevance, tags_to_json
from matinee.functions.text import empty_to_null
from matinee.operators.joins import lookup_join
from matinee.operators.ranking import with_global_row_number
from matinee.sources.dataset import Dataset
from matinee.sources.files import read_csv
from matinee.sources.warehouse import Warehouse

RELEVANCE_THRESHOLD = 0.4
SCORE_COLUMNS = ("movieid", "tagid", "relevance")
TAG_COLUMNS = ("tagid", "tag")
PROFILE_TABLE = "bronze.genome_tags"
SWEEP_PERCENTAGES = range(0, 100, 10)


def is_relevant(threshold: float = RELEVANCE_THRESHOLD) -> Column:
    """Check whether a score is strictly above the threshold. Unparseable values fail and NaN passes."""
    return parse_relevance("relevance") > threshold


def rename_score_columns(scores: DataFrame) -> DataFrame:
    """Rename score columns to match the catalog schema. Relevance stays a string to preserve its exact digits."""
    id_cols = [
        empty_to_null("movieid").alias("movie_id"),
        empty_to_null("tagid").alias("tag_id"),
    ]
    return scores.select(*id_cols, "relevance")


def get_relevant_tags(
    scores: DataFrame, tags: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Join relevant scores to their tag names. Unknown tags are dropped and duplicate keys fan out."""
    tag_names = tags.select(
        col("tagid").alias("tag_id"), empty_to_null("tag").alias("tag")
    )
    relevant_scores = rename_score_columns(scores).filter(is_relevant(threshold))
    return relevant_scores.join(tag_names, "tag_id").select(
        "movie_id", "tag_id", "tag", "relevance"
    )


def aggregate_tags(tag_scores: DataFrame) -> DataFrame:
    """Collect a sorted `tags` array per film. Duplicates are shuffled as counts and expanded at the end."""
    pair_counts = tag_scores.groupBy("movie_id", "tag", "relevance").count()
    runs = sort_array(
        collect_list(struct(struct("tag", "relevance").alias("pair"), "count"))
    )
    expanded = transform(
        runs, lambda run: array_repeat(run["pair"], run["count"].cast("int"))
    )
    return pair_counts.groupBy("movie_id").agg(flatten(expanded).alias("tags"))


def build_tag_profiles(
    scores: DataFrame, tags: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Build a `genome_tags` JSON array for each film with at least one relevant tag."""
    film_tags = aggregate_tags(get_relevant_tags(scores, tags, threshold))
    return film_tags.select("movie_id", tags_to_json("tags").alias("genome_tags"))


def load_tag_profiles(
    warehouse: Warehouse,
    scores_path: str,
    tags_path: str,
    threshold: float = RELEVANCE_THRESHOLD,
    table: str = PROFILE_TABLE,
    multi_line: bool = False,
) -> DataFrame:
    """Build the profiles from CSV files and overwrite the table, rejecting schema changes."""
    scores = read_csv(warehouse.spark, scores_path, SCORE_COLUMNS, multi_line)
    tags = read_csv(warehouse.spark, tags_path, TAG_COLUMNS, multi_line)
    return warehouse.overwrite(
        table, build_tag_profiles(scores, tags, threshold), keep_schema=True
    )


def compute_tag_weights(
    scores: DataFrame, tags: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Return one numeric weight per film and known tag: the maximum valid score above the threshold."""
    valid_scores = scores.filter(
        is_relevant(threshold)
        & (parse_relevance("relevance") <= 1)
        & isnotnull("movieid")
    )
    return (
        lookup_join(valid_scores, tags.select("tagid").distinct(), "tagid", "left_semi")
        .groupBy(col("movieid").alias("movie_id"), col("tagid").alias("tag_id"))
        .agg(F.max(parse_relevance("relevance")).alias("weight"))
    )


def count_tags(tag_scores: DataFrame) -> DataFrame:
    """Count each film's relevant tags, including duplicates."""
    return tag_scores.groupBy("movie_id").agg(count("*").alias("n_tags"))


def sweep_thresholds(
    scores: DataFrame, tags: DataFrame, percentages: range = SWEEP_PERCENTAGES
) -> DataFrame:
    """Compute coverage and profile sizes at each threshold in a single pass over the scores."""
    counts_per_film = (
        get_relevant_tags(scores, tags, min(percentages) / 100)
        .groupBy("movie_id")
        .agg(
            *(
                count_if(is_relevant(percent / 100)).alias(f"above_{percent}")
                for percent in percentages
            )
        )
    )
    summaries = [
        struct(
            lit(percent).alias("threshold_pct"),
            count_if(col(f"above_{percent}") > 0).alias("n_movies"),
            coalesce(F.sum(f"above_{percent}"), lit(0)).alias("n_pairs"),
            coalesce(F.max(f"above_{percent}"), lit(0)).alias("max_tags"),
        )
        for percent in percentages
    ]
    return counts_per_film.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def filtered_count(
    spark: SparkSession, data_dir: str, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Count all tag scores and those above the threshold."""
    scores = Dataset(spark, data_dir).read("genome_scores")
    return scores.agg(
        count("*").alias("n_rows"), count_if(is_relevant(threshold)).alias("n_kept")
    )


def count_tags_per_movie(
    spark: SparkSession, data_dir: str, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Count the relevant, known tags per film, omitting films that have none."""
    return count_tags(
        get_relevant_tags(*Dataset(spark, data_dir).tag_tables(), threshold)
    )


def rank_movies_by_tag_count(
    spark: SparkSession, data_dir: str, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Rank all tagged films by descending tag count."""
    return with_global_row_number(
        count_tags_per_movie(spark, data_dir, threshold),
        [desc("n_tags"), asc_nulls_last("movie_id")],
    )


def run_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between film coverage and profile size across relevance thresholds."""
    return sweep_thresholds(*Dataset(spark, data_dir).tag_tables())
