"""Exact retrieval by cosine similarity between precomputed question and film embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from matinee.functions.catalog import normalize_genre
from matinee.functions.text import (
    HYPHENATED_WORD_PATTERN,
    extract_quoted_title,
    title_key,
    words,
)
from matinee.functions.vectors import SCORE_DECIMALS, SERVICE_DIMENSION, is_valid_vector
from matinee.operators.joins import lookup_join
from matinee.operators.matrices import to_matrix, normalize_rows
from matinee.operators.ranking import top_k
from matinee.operators.vector_index import find_nearest, find_nearest_excluding_self
from matinee.plans.catalog.films import explode_genres
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize

FILMS_PER_QUESTION = 4
CANDIDATE_POOL_SIZE = 20
# Approximate searches are tuned to find this fraction of the true nearest neighbours.
TARGET_RECALL = 0.97


def to_index_items(vectors: DataFrame, dimension: int = SERVICE_DIMENSION) -> DataFrame:
    """Convert valid film vectors to the vector index item schema, with one vector space per embedder."""
    valid_vectors = vectors.filter(
        is_valid_vector("embedding", dimension) & isnotnull("embedder_id")
    )
    return valid_vectors.select(
        col("embedder_id").alias("space"), col("movie_id").alias("item_id"), "embedding"
    )


def to_index_queries(
    questions: DataFrame, dimension: int = SERVICE_DIMENSION
) -> DataFrame:
    """Convert valid question vectors to the vector index query schema."""
    valid_questions = questions.filter(
        is_valid_vector("embedding", dimension) & isnotnull("embedder_id")
    )
    return valid_questions.select(
        col("embedder_id").alias("space"), "query_id", "embedding"
    )


def to_film_hits(hits: DataFrame) -> DataFrame:
    """Return search results as `query_id`, `rank`, `movie_id` and `score`."""
    return hits.select("query_id", "rank", col("item_id").alias("movie_id"), "score")


def find_nearest_films(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = FILMS_PER_QUESTION,
    recall: float = 1.0,
) -> DataFrame:
    """Return the `k` films nearest to each question among those from the same embedder."""
    return to_film_hits(
        find_nearest(
            to_index_queries(questions),
            to_index_items(vectors),
            k,
            SERVICE_DIMENSION,
            recall,
        )
    )


def find_nearest_in_named_genres(
    questions: DataFrame,
    vectors: DataFrame,
    movies: DataFrame,
    k: int = FILMS_PER_QUESTION,
) -> DataFrame:
    """Return the `k` nearest films that have a genre mentioned in the question.

    Each genre is searched as a separate vector space, so the filter applies before top-k selection.
    """
    genres = materialize(
        explode_genres(movies)
        .select("movie_id", normalize_genre("genre").alias("genre"))
        .distinct()
    )
    question_genres = questions.withColumn(
        "genre", explode(array_distinct(words("query", HYPHENATED_WORD_PATTERN)))
    )
    question_genres = lookup_join(
        question_genres, genres.select("genre").distinct(), "genre", "left_semi"
    )
    space_key = when(isnotnull("embedder_id"), to_json(array("embedder_id", "genre")))
    queries = materialize(
        to_index_queries(question_genres.withColumn("embedder_id", space_key))
    )
    items = to_index_items(
        vectors.join(genres, "movie_id").withColumn("embedder_id", space_key)
    )
    genre_hits = find_nearest(
        queries.withColumn("query_id", struct("query_id", "space")),
        items,
        k,
        SERVICE_DIMENSION,
    )
    candidates = genre_hits.select("query_id.query_id", "item_id", "score").distinct()
    return to_film_hits(top_k(candidates, ["query_id"], [desc("score"), "item_id"], k))


def find_nearest_to_quoted_title(
    questions: DataFrame,
    vectors: DataFrame,
    movies: DataFrame,
    k: int = FILMS_PER_QUESTION,
) -> DataFrame:
    """Return the `k` films nearest to the seed film quoted in each question. Each seed is searched only once."""
    items = to_index_items(vectors)
    seeds = (
        movies.select(col("movieid").alias("item_id"), "title")
        .join(items, "item_id", "left_semi")
        .groupBy(title_key("title").alias("key"))
        .agg(F.min("item_id").alias("seed_id"))
    )
    quoted_titles = questions.select(
        "query_id", title_key(extract_quoted_title("query")).alias("key")
    ).filter(col("key") != "")
    question_seeds = materialize(lookup_join(quoted_titles, seeds, "key").drop("key"))
    queries = items.join(
        question_seeds.select(col("seed_id").alias("item_id")).distinct(),
        "item_id",
        "left_semi",
    )
    hits = find_nearest_excluding_self(
        queries.withColumnRenamed("item_id", "query_id"), items, k, SERVICE_DIMENSION
    )
    similar_films = to_film_hits(hits).withColumnRenamed("query_id", "seed_id")
    return lookup_join(question_seeds, similar_films, "seed_id").select(
        "query_id", "rank", "seed_id", "movie_id", "score"
    )


def rerank_by_mmr(
    hits: DataFrame, vectors: DataFrame, k: int = FILMS_PER_QUESTION
) -> DataFrame:
    """Select `k` hits per question by maximal marginal relevance (Carbonell and Goldstein, 1998).

    Each step selects the hit with the highest score minus its maximum cosine similarity to those already selected.
    """

    @arrow_udf("array<int>")
    def select_indices(scores: pa.Array, embeddings: pa.Array) -> pa.Array:
        return _select_mmr_indices(scores, embeddings, k)

    candidate_pools = (
        hits.join(vectors.select("movie_id", "embedding"), "movie_id")
        .groupBy("query_id")
        .agg(
            sort_array(collect_list(struct("movie_id", "score", "embedding"))).alias(
                "pool"
            )
        )
        .withColumn("picks", select_indices("pool.score", "pool.embedding"))
    )
    selected_films = posexplode(transform("picks", lambda i: get("pool", i))).alias(
        "place", "film"
    )
    rank = (col("place") + 1).alias("rank")
    return candidate_pools.select("query_id", selected_films).select(
        "query_id", rank, "film.movie_id", "film.score"
    )


def search_exact_topk(
    spark: SparkSession, data_dir: str, k: int = FILMS_PER_QUESTION
) -> DataFrame:
    """The films nearest to every question, found exactly."""
    dataset = Dataset(spark, data_dir)
    return find_nearest_films(dataset.questions(), dataset.read("movie_vectors"), k)


def search_filtered_topk(
    spark: SparkSession, data_dir: str, k: int = FILMS_PER_QUESTION
) -> DataFrame:
    """Return the `k` nearest films within the genres mentioned in each question."""
    dataset = Dataset(spark, data_dir)
    return find_nearest_in_named_genres(
        dataset.questions(), dataset.read("movie_vectors"), dataset.read("movies"), k
    )


def search_similar_by_title(
    spark: SparkSession, data_dir: str, k: int = FILMS_PER_QUESTION
) -> DataFrame:
    """Return the `k` films most similar to the film whose title is quoted in each question."""
    dataset = Dataset(spark, data_dir)
    return find_nearest_to_quoted_title(
        dataset.questions(), dataset.read("movie_vectors"), dataset.read("movies"), k
    )


def search_diverse_topk(
    spark: SparkSession,
    data_dir: str,
    k: int = FILMS_PER_QUESTION,
    pool_size: int = CANDIDATE_POOL_SIZE,
) -> DataFrame:
    """Return relevant but diverse films for each question, so that one series does not dominate the context."""
    dataset = Dataset(spark, data_dir)
    vectors = dataset.read("movie_vectors")
    return rerank_by_mmr(
        find_nearest_films(dataset.questions(), vectors, pool_size), vectors, k
    )


def _select_mmr_indices(scores: pa.Array, embeddings: pa.Array, k: int) -> pa.Array:
    """Return the indices selected by MMR from each candidate pool.

    Pools are padded to equal length, and scores are scaled to integer millionths.
    """
    pool_sizes = pc.list_value_length(scores).to_numpy()
    scale = 10**SCORE_DECIMALS
    valid_mask = np.arange(pool_sizes.max()) < pool_sizes[:, None]
    flat_embeddings = pc.list_flatten(embeddings)
    vectors = np.zeros((*valid_mask.shape, len(flat_embeddings[0])))
    vectors[valid_mask] = normalize_rows(
        to_matrix(flat_embeddings, len(flat_embeddings[0]))
    )
    relevance = np.full(valid_mask.shape, -np.inf)
    relevance[valid_mask] = np.rint(pc.list_flatten(scores).to_numpy() * scale)

    pool_indices = np.arange(len(pool_sizes))
    selections = []
    mmr_scores = relevance
    max_similarity = np.full(valid_mask.shape, -np.inf)
    for _ in range(k):
        selections.append(mmr_scores.argmax(axis=1))
        relevance[pool_indices, selections[-1]] = -np.inf
        similarities = np.einsum(
            "pfd,pd->pf", vectors, vectors[pool_indices, selections[-1]]
        )
        max_similarity = np.maximum(max_similarity, np.rint(similarities * scale))
        mmr_scores = relevance - max_similarity
    n_selected = np.minimum(pool_sizes, k)
    selected_indices = np.column_stack(selections)[np.arange(k) < n_selected[:, None]]
    return pa.ListArray.from_arrays(
        np.append(0, n_selected.cumsum()), pa.array(selected_indices, pa.int32())
    )
