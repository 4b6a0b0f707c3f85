"""Personalised reranking of retrieved films based on each user's vote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    desc,
    posexplode,
    row_number,
    when,
)

from matinee.operators.joins import lookup_join
from matinee.operators.timelines import with_total_before
from matinee.plans.catalog.films import explode_genres
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize


def rerank_by_genre_affinity(
    exchanges: DataFrame, votes: DataFrame, movies: DataFrame
) -> DataFrame:
    """Rank each request's films by `affinity`: the user's likes minus dislikes, summed over the film's genres.

    The result is point-in-time correct: only votes cast before a request count, so later votes never change it.
    """
    genres = explode_genres(movies).distinct()
    context_films = posexplode(array_distinct(array_compact("context_ids"))).alias(
        "place", "movie_id"
    )
    impressions = exchanges.select(
        "request_id", "user_id", col("request_ts").alias("moment"), context_films
    )
    affinity_deltas = lookup_join(votes, genres, "movie_id").select(
        "user_id",
        "genre",
        col("voted_at").alias("moment"),
        when(col("liked"), 1).otherwise(-1).alias("amount"),
    )
    affinities = with_total_before(
        materialize(lookup_join(impressions, genres, "movie_id", "left")),
        affinity_deltas,
        ["user_id", "genre"],
    )
    rank = row_number().over(
        Window.partitionBy("request_id").orderBy(desc("affinity"), "place")
    )
    return (
        affinities.groupBy("request_id", "place", "movie_id")
        .agg(F.sum("total").alias("affinity"))
        .select("request_id", "movie_id", "affinity", rank.alias("rank"))
    )


def run_personalized_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each logged request's films by the user's genre affinity as of the request time."""
    dataset = Dataset(spark, data_dir)
    return rerank_by_genre_affinity(
        dataset.exchanges(), dataset.votes(), dataset.read("movies")
    )
