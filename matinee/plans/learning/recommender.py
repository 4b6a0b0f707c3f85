"""Personalised recommendations from likes and dislikes, using matrix factorisation (Hu, Koren and Volinsky, 2008)."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from matinee.functions.vectors import dot
from matinee.operators.joins import broadcast_if_small, lookup_join
from matinee.operators.ranking import with_global_row_number
from matinee.operators.vector_index import VectorIndex
from matinee.plans.monitoring.outcomes import get_latest_votes
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

TRAINING_END = "2025-03-25"
FACTOR_TABLE = "models.taste_factors"
RECOMMENDATION_TABLE = "gold.user_recommendations"
N_FACTORS = 8
MAX_VOTES_PER_ROW = 100_000
VOTES_PER_BLOCK = 250_000
# ALS allocates a buffer for every (user block, item block) pair.
MAX_BLOCKS = 1_000


def is_cast_before(cutoff: str) -> Column:
    """Return whether a vote was cast before `cutoff`, a date or timestamp string."""
    return col("voted_at") < lit(cutoff).cast("timestamp_ntz")


def fit_als_factors(
    votes: DataFrame, max_votes_per_row: int = MAX_VOTES_PER_ROW, seed: int = 0
) -> DataFrame:
    """Fit ALS on the latest votes and return `factors` per `user_id` and per `movie_id` (the other id is null).

    ALS solves each row of the rating matrix in a single task. To limit skew, a user or film with very many votes
    is salted across several rows, whose factors are then averaged. No two users or films share a row.
    """
    ratings = _with_matrix_row_id(votes, "user_id", "movie_id", max_votes_per_row)
    ratings = _with_matrix_row_id(ratings, "movie_id", "user_id", max_votes_per_row)
    ratings = materialize(
        ratings.withColumn("rating", when(col("liked"), 1.0).otherwise(-0.2))
    )
    n_votes = ratings.count()
    if not n_votes:
        return ratings.select(
            "user_id", "movie_id", lit(None).cast("array<double>").alias("factors")
        )
    n_blocks = min(1 + n_votes // VOTES_PER_BLOCK, MAX_BLOCKS)
    model = ALS(
        userCol="user_id_row",
        itemCol="movie_id_row",
        implicitPrefs=True,
        rank=N_FACTORS,
        maxIter=5,
        alpha=10.0,
        regParam=0.3,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    ).fit(ratings)
    user_factors = _average_factors(ratings, "user_id", model.userFactors)
    film_factors = _average_factors(ratings, "movie_id", model.itemFactors)
    return user_factors.unionByName(film_factors, allowMissingColumns=True).select(
        "user_id", "movie_id", "factors"
    )


def recommend(
    factors: DataFrame, votes: DataFrame, k: int = 10, recall: float = 0.9
) -> DataFrame:
    """For each user with at least one like, return the top `k` films they have not voted on.

    An extra dimension gives all film vectors the same norm (Bachrach et al., 2014). This reduces maximum inner
    product search to cosine similarity search, which a vector index can run without scoring every pair.
    """
    film_factors = factors.filter(isnotnull("movie_id")).withColumn(
        "square", dot("factors", "factors")
    )
    max_squared_norm = film_factors.agg(F.max("square")).first()[0] or 1.0
    film_vector = concat(
        "factors", array(sqrt(max_squared_norm - col("square")), lit(0.0))
    )
    items = film_factors.select(
        lit("").alias("space"),
        col("movie_id").alias("item_id"),
        film_vector.alias("embedding"),
    )
    # The trailing epsilon keeps user vectors non-zero. Film vectors are zero there, so dot products are unchanged.
    user_vector = concat("factors", lit([0.0, 1e-30]))
    user_factors = factors.join(
        votes.filter("liked").select("user_id").distinct(), "user_id", "left_semi"
    )
    queries = user_factors.select(
        lit("").alias("space"),
        col("user_id").alias("query_id"),
        user_vector.alias("embedding"),
    )

    index = VectorIndex.build(materialize(items), N_FACTORS + 2)
    voted_pairs = votes.select("user_id", "movie_id").toDF("query_id", "item_id")
    hits = index.search(
        queries, k, index.effort_for(queries, k, recall), barred=voted_pairs
    )
    return hits.toDF("user_id", "rank", "movie_id", "score")


def build_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    until: str = TRAINING_END,
    k: int = 10,
) -> DataFrame:
    """Train on votes cast before `until`, then write the factors and each user's top `k` unvoted films."""
    warehouse = warehouse or Warehouse.fresh(spark)
    latest_votes = get_latest_votes(
        Dataset(spark, data_dir).read("feedback").filter(is_cast_before(until))
    )
    votes = materialize(latest_votes.select("user_id", "movie_id", "liked"))
    factors = warehouse.overwrite(FACTOR_TABLE, fit_als_factors(votes))
    return warehouse.overwrite(RECOMMENDATION_TABLE, recommend(factors, votes, k))


def _with_matrix_row_id(
    votes: DataFrame, key: str, other_key: str, max_votes: int
) -> DataFrame:
    """Add `<key>_row`, the rating matrix row id. Hot keys with over `max_votes` votes are salted across several rows."""
    salt_counts = materialize(
        votes.groupBy(key).agg(ceil(count("*") / max_votes).alias("pieces"))
    )
    salt = pmod(xxhash64(other_key), coalesce("pieces", lit(1)))
    salted_votes = votes.join(
        broadcast_if_small(salt_counts.filter(col("pieces") > 1)), key, "left"
    ).withColumn("piece", salt)
    salted_keys = salt_counts.select(
        key, explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
    )
    indexed_votes = lookup_join(
        salted_votes,
        with_global_row_number(salted_keys, [key, "piece"]),
        [key, "piece"],
    )
    return indexed_votes.select(
        *votes.columns, col("position").cast("int").alias(f"{key}_row")
    )


def _average_factors(cells: DataFrame, key: str, row_factors: DataFrame) -> DataFrame:
    row_mapping = cells.select(key, col(f"{key}_row").alias("id")).distinct()
    mean_factors = array(*(avg(col("features")[i]) for i in range(N_FACTORS)))
    return (
        row_mapping.join(row_factors, "id")
        .groupBy(key)
        .agg(mean_factors.alias("factors"))
    )
