"""Impute missing labels: question intents, film genres and film tags.

A fifth of the labelled rows, selected by ID, are held out as the `test` split so each run can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_union,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from matinee.functions import evaluate_once
from matinee.functions.catalog import normalize_genre, parse_relevance
from matinee.functions.text import WORD_PATTERN, is_blank, words
from matinee.functions.vectors import SERVICE_DIMENSION, SERVICE_EMBEDDER
from matinee.models.classifier import N_FEATURES, TokenClassifier
from matinee.operators.joins import flag_matches
from matinee.operators.ranking import top_k
from matinee.operators.vector_index import find_nearest
from matinee.plans.catalog.films import explode_genres
from matinee.plans.catalog.tags import compute_tag_weights
from matinee.plans.retrieval.vectors import to_index_items
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

INTENT_MODEL = "models.question_intent"
GENRE_MODEL = "models.genre_from_tags"
NO_GENRE = "(none listed)"
VOTING_NEIGHBOURS = 30


def tokenize_question(query_col: str) -> Column:
    """Tokenize a question into unigrams and bigrams. Quote marks are kept because they signal a title question."""

    def add_bigrams(tokens: Column) -> Column:
        bigrams = zip_with(
            array_prepend(tokens, "^"),
            tokens,
            lambda first, second: concat_ws(" ", first, second),
        )
        return array_union(tokens, bigrams)

    return evaluate_once(words(query_col, f"{WORD_PATTERN}|'"), add_bigrams)


def build_tag_features(scores: DataFrame) -> DataFrame:
    """Return each film's tags as `tokens` and their scores, clipped to [0, 1], as `weights`.

    Tags are first hashed into a fixed number of buckets to bound the array sizes.
    """
    relevance = parse_relevance("relevance")
    buckets = (
        scores.filter(relevance.isNotNull() & ~isnan(relevance))
        .groupBy(
            col("movieid").alias("movie_id"),
            pmod(xxhash64("tagid"), lit(8 * N_FEATURES)).alias("bucket"),
        )
        .agg(greatest(least(F.max(relevance), lit(1.0)), lit(0.0)).alias("weight"))
    )
    film_tags = buckets.groupBy("movie_id").agg(
        sort_array(collect_list(struct("bucket", "weight"))).alias("tags")
    )
    return film_tags.select(
        "movie_id",
        col("tags.bucket").alias("tokens"),
        col("tags.weight").alias("weights"),
    )


def classify_intents(
    warehouse: Warehouse, questions: DataFrame, model_name: str = INTENT_MODEL
) -> DataFrame:
    """Train a classifier on the manual labels, save it, and predict an intent for every non-blank question."""
    split = _split(isnotnull("intent_label"), col("query_id") % 5 == 0)
    tokens = tokenize_question("query").alias("tokens")
    examples = materialize(
        questions.filter(~is_blank("query")).select(
            "query_id", "intent_label", split, tokens
        )
    )
    classifier = TokenClassifier.fit(
        _filter_train_split(examples).withColumnRenamed("intent_label", "label"),
        smoothing=0.5,
    )
    classifier.save(warehouse, model_name)
    return classifier.predict(examples).select(
        "query_id", "split", col("label").alias("intent"), "confidence"
    )


def impute_genres(
    warehouse: Warehouse,
    movies: DataFrame,
    scores: DataFrame,
    model_name: str = GENRE_MODEL,
) -> DataFrame:
    """Train a classifier on tag scores, save it, and predict a genre for every film that has a score."""
    genres = explode_genres(movies).select(
        "movie_id", normalize_genre("genre").alias("label")
    )
    genres = genres.filter(~col("label").isin("", NO_GENRE)).distinct()
    films = (
        movies.select("movieid")
        .dropna()
        .distinct()
        .join(scores.select("movieid").distinct(), "movieid")
    )
    examples = materialize(
        flag_matches(films.toDF("movie_id"), genres, "movie_id", "labelled")
        .join(build_tag_features(scores), "movie_id", "left")
        .select(
            "movie_id",
            _split(col("labelled"), _is_held_out_film()),
            "tokens",
            "weights",
        )
    )
    classifier = TokenClassifier.fit(
        _filter_train_split(examples).join(genres, "movie_id"), smoothing=0.1
    )
    classifier.save(warehouse, model_name)
    return classifier.predict(examples).select(
        "movie_id", "split", col("label").alias("genre")
    )


def impute_tags(
    vectors: DataFrame, tag_weights: DataFrame, k: int = 5, recall: float = 0.9
) -> DataFrame:
    """Predict the top `k` tags for each untagged or held-out film by a weighted vote of its nearest training films.

    The most frequent training tags are added as zero-vote fallback candidates to pad each list to `k`.
    """
    films = flag_matches(
        to_index_items(vectors).withColumnRenamed("item_id", "movie_id"),
        tag_weights,
        "movie_id",
        "tagged",
    )
    split = _split(col("tagged"), _is_held_out_film(), "untagged")
    films = materialize(films.select("space", "movie_id", "embedding", split))
    train_items = _filter_train_split(films).select(
        "space", col("movie_id").alias("item_id"), "embedding"
    )
    query_id = struct("movie_id", "split").alias("query_id")
    queries = films.filter(col("split") != "train").select(
        "space", query_id, "embedding"
    )
    train_tags = materialize(
        tag_weights.withColumnRenamed("movie_id", "item_id").join(
            train_items, "item_id", "left_semi"
        )
    )

    # Closer neighbours get more weight. Integer votes keep the sums, and therefore ties, deterministic.
    votes = floor(1_000_000 / (col("rank") + 5)).alias("votes")
    neighbours = find_nearest(
        queries, train_items, VOTING_NEIGHBOURS, SERVICE_DIMENSION, recall
    )
    neighbour_votes = neighbours.join(train_tags, "item_id").select(
        "query_id.*", "tag_id", votes
    )
    top_tags = [
        row.tag_id
        for row in train_tags.groupBy("tag_id")
        .count()
        .orderBy(desc("count"), "tag_id")
        .take(k)
    ]
    fallbacks = queries.select(
        "query_id.*", explode(lit(top_tags).cast("array<string>")), lit(0)
    )
    vote_totals = (
        neighbour_votes.union(fallbacks)
        .groupBy("movie_id", "split", "tag_id")
        .agg(F.sum("votes").alias("votes"))
    )
    return top_k(vote_totals, ["movie_id"], [desc("votes"), "tag_id"], k).select(
        "movie_id", "rank", "split", "tag_id"
    )


def question_intent(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each question's intent for routing, using a model trained on manual labels."""
    return classify_intents(
        warehouse or Warehouse.fresh(spark), Dataset(spark, data_dir).questions()
    )


def run_genre_imputation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict a genre from tag scores, so films without one can still be filtered and recommended."""
    dataset = Dataset(spark, data_dir)
    return impute_genres(
        warehouse or Warehouse.fresh(spark),
        dataset.read("movies"),
        dataset.read("genome_scores"),
    )


def run_tag_imputation(
    spark: SparkSession, data_dir: str, embedder_id: str = SERVICE_EMBEDDER, k: int = 5
) -> DataFrame:
    """Predict tags for films without a profile from their nearest neighbours in embedding space."""
    dataset = Dataset(spark, data_dir)
    vectors = dataset.read("movie_vectors").filter(col("embedder_id") == embedder_id)
    return impute_tags(vectors, compute_tag_weights(*dataset.tag_tables()), k)


def _split(
    is_labelled: Column, is_held_out: Column, unlabelled_split: str = "unlabelled"
) -> Column:
    return (
        when(~is_labelled, unlabelled_split)
        .when(is_held_out, "test")
        .otherwise("train")
        .alias("split")
    )


def _is_held_out_film() -> Column:
    return substring("movie_id", -1, 1).isin("0", "5")


def _filter_train_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")
