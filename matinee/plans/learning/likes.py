"""Predict likes with logistic regression on film attributes and user vote history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    posexplode,
    struct,
    when,
    xxhash64,
)

from matinee.functions.catalog import normalize_genre
from matinee.operators.joins import lookup_join
from matinee.plans.catalog.films import aggregate_film_facts, collect_film_records
from matinee.plans.learning.recommender import TRAINING_END, is_cast_before
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

LIKE_MODEL = "models.like_odds"
# Votes are aggregated by user, film, genre and user-genre pair ("taste").
VOTE_FEATURES = ("user", "film", "genre", "taste")
FILM_FEATURES = ("imdb_rating", "review_rating", "fame", "has_awards")
FEATURES = [*VOTE_FEATURES, *FILM_FEATURES]
# Pseudo-count of neutral votes added to each group, which shrinks small-sample means toward zero.
SMOOTHING_VOTES = 4
BASELINE_RATING = 6.5


@dataclass(frozen=True)
class FilmFeatures:
    """Film-level model inputs: `facts` has one row per film, and `genres` one row per film and genre."""

    facts: DataFrame
    genres: DataFrame

    @classmethod
    def of(cls, film_records: DataFrame) -> FilmFeatures:
        facts = aggregate_film_facts(film_records).select(
            "movie_id",
            _centre_rating("imdb_rating"),
            _centre_rating("review_rating"),
            log1p(greatest("imdb_rating_count", lit(0))).alias("fame"),
            col("has_awards").cast("double"),
        )
        genres = film_records.select(
            "movie_id", explode("genres").alias("genre")
        ).withColumn("genre", normalize_genre("genre"))
        return cls(materialize(facts), materialize(genres.dropna().distinct()))


@dataclass(frozen=True)
class LikeModel:
    """Aggregated training vote counts and the fitted logistic regression coefficients."""

    tallies: DataFrame
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, votes: DataFrame, film_features: FilmFeatures) -> LikeModel:
        """Fit on `user_id`, `movie_id` and `liked`. A pair's features exclude its own votes to avoid target leakage."""
        net_votes = F.sum(when(col("liked"), 1).otherwise(-1))
        pairs = votes.groupBy("user_id", "movie_id").agg(
            count("*").alias("own_votes"), net_votes.alias("own_net")
        )
        keyed_pairs = materialize(_build_vote_count_keys(pairs, film_features))
        vote_counts = keyed_pairs.groupBy("tally", "key").agg(
            F.sum("own_votes").alias("votes"), F.sum("own_net").alias("net")
        )
        vote_counts = materialize(vote_counts)
        n_votes, n_net = (
            vote_counts.filter(col("tally") == "user")
            .agg(F.sum("votes"), F.sum("net"))
            .fillna(0)
            .first()
        )
        if abs(n_net) == n_votes:
            # Training needs both likes and dislikes, so fall back to an intercept-only model.
            return cls(vote_counts, 2 * n_net / (n_votes + SMOOTHING_VOTES), {})

        estimator = LogisticRegression(
            weightCol="n_votes", regParam=0.001, maxIter=20, tol=1e-4, family="binomial"
        )
        model = estimator.fit(
            materialize(
                _build_training_examples(
                    _build_features(keyed_pairs, vote_counts, film_features)
                )
            )
        )
        return cls(
            vote_counts,
            model.intercept,
            dict(zip(FEATURES, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, model_name: str = LIKE_MODEL) -> LikeModel:
        return cls(
            warehouse.read(model_name), **warehouse.marker(model_name).properties
        )

    def save(self, warehouse: Warehouse, model_name: str = LIKE_MODEL) -> None:
        warehouse.overwrite(
            model_name,
            self.tallies,
            properties={"intercept": self.intercept, "weights": self.weights},
        )

    def predict(self, df: DataFrame, film_features: FilmFeatures) -> DataFrame:
        """Add the `probability` that `user_id` likes `movie_id`. Supports unseen users and films."""
        pairs = (
            df.select("user_id", "movie_id")
            .distinct()
            .withColumns({"own_votes": lit(0), "own_net": lit(0)})
        )
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        scored = _build_features(
            _build_vote_count_keys(pairs, film_features), self.tallies, film_features
        )
        scored = scored.select(
            "user_id", "movie_id", (1 / (1 + exp(-log_odds))).alias("probability")
        )
        return lookup_join(df, scored, ["user_id", "movie_id"]).select(
            *df.columns, "probability"
        )


def run_like_prediction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = TRAINING_END,
) -> DataFrame:
    """Train the like model on votes before `cutoff`, save it, and score the votes from `cutoff` onward."""
    dataset = Dataset(spark, data_dir)
    film_features = FilmFeatures.of(collect_film_records(*dataset.film_tables()))
    model = LikeModel.fit(dataset.votes().filter(is_cast_before(cutoff)), film_features)
    model.save(warehouse or Warehouse.fresh(spark))
    test_votes = dataset.votes().filter(~is_cast_before(cutoff))
    return model.predict(
        test_votes.select("feedback_id", "user_id", "movie_id", "liked"), film_features
    )


def _centre_rating(rating_col: str) -> Column:
    return when(
        col(rating_col).between(0, 10), col(rating_col) - BASELINE_RATING
    ).alias(rating_col)


def _build_vote_count_keys(pairs: DataFrame, film_features: FilmFeatures) -> DataFrame:
    """Explode each user-film pair into one row per vote group, with the group type (`tally`) and hashed `key`."""

    def explode_keys(**key_cols: list[str]) -> Column:
        structs = (
            struct(lit(name).alias("tally"), xxhash64(*key).alias("key"))
            for name, key in key_cols.items()
        )
        return inline(array(*structs))

    by_id = pairs.select("*", explode_keys(user=["user_id"], film=["movie_id"]))
    by_genre = pairs.join(film_features.genres, "movie_id").select(
        "*", explode_keys(genre=["genre"], taste=["user_id", "genre"])
    )
    return by_id.unionByName(by_genre.drop("genre"))


def _build_features(
    keyed_pairs: DataFrame, vote_counts: DataFrame, film_features: FilmFeatures
) -> DataFrame:
    """Build one row per pair with its smoothed mean vote per group type and film attributes. Missing values are 0."""
    smoothed_mean = (col("net") - col("own_net")) / (
        col("votes") - col("own_votes") + SMOOTHING_VOTES
    )
    return (
        keyed_pairs.join(vote_counts, ["tally", "key"], "left")
        .groupBy("user_id", "movie_id", "own_votes", "own_net")
        .agg(
            *(
                avg(
                    when(col("tally") == name, coalesce(smoothed_mean, lit(0.0)))
                ).alias(name)
                for name in VOTE_FEATURES
            )
        )
        .join(film_features.facts, "movie_id", "left")
        .fillna(0.0, FEATURES)
    )


def _build_training_examples(pairs: DataFrame) -> DataFrame:
    """Return each pair's `features` with `label` 0 for dislikes and 1 for likes, weighted by `n_votes`."""
    n_likes = (col("own_votes") + col("own_net")) / 2
    label_counts = posexplode(array(col("own_votes") - n_likes, n_likes)).alias(
        "label", "n_votes"
    )
    return pairs.select(
        array_to_vector(array(*FEATURES)).alias("features"), label_counts
    ).filter(col("n_votes") > 0)
