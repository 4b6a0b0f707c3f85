"""Unsupervised learning: film vector clustering and storyline embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matinee.functions.vectors import (
    SERVICE_DIMENSION,
    SERVICE_EMBEDDER,
    is_valid_vector,
)
from matinee.models.latent_words import LatentWordEmbedder
from matinee.operators.kmeans import assign_cells, refine_centroids, init_centroids
from matinee.operators.matrices import to_list_array, to_matrix
from matinee.plans.catalog.films import collect_film_records
from matinee.plans.retrieval.keywords import word_counts
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

CENTROID_TABLE = "models.cell_centres"
STORYLINE_MODEL = "models.storyline_words"


def fit_centroids(
    warehouse: Warehouse,
    vectors: DataFrame,
    n_clusters: int,
    seed: int = 0,
    table: str = CENTROID_TABLE,
) -> None:
    """Fit k-means on valid film vectors from a single embedder, and save the centroids."""
    n_films = vectors.count()
    initial_centroids = init_centroids(
        vectors,
        "movie_id",
        n_films,
        SERVICE_DIMENSION,
        n_clusters,
        per_centre=64,
        even=False,
        seed=seed,
    )
    centroids = refine_centroids(vectors, initial_centroids)
    arrow_table = pa.table(
        {
            "cell": np.arange(len(centroids), dtype=np.int32),
            "centre": to_list_array(centroids),
        }
    )
    warehouse.overwrite(table, warehouse.spark.createDataFrame(arrow_table).coalesce(1))


def assign_clusters(
    warehouse: Warehouse, vectors: DataFrame, table: str = CENTROID_TABLE
) -> DataFrame:
    """Return each film's nearest saved centroid and the squared distance to it."""
    centroids = to_matrix(
        warehouse.read(table).toArrow().sort_by("cell")["centre"], SERVICE_DIMENSION
    )
    return assign_cells(vectors, centroids).select("movie_id", "cell", "distance")


def embed_storylines(
    warehouse: Warehouse, film_records: DataFrame, model_name: str = STORYLINE_MODEL
) -> DataFrame:
    """Fit an embedder on the film storylines, save it, and return their embeddings."""
    counts = materialize(word_counts(film_records, ["storyline"]))
    embedder = LatentWordEmbedder.fit(counts, "movie_id")
    embedder.save(warehouse, model_name)
    return embedder.embed_counts(
        counts.groupBy("movie_id").agg(F.sum("count").alias("n_words")),
        counts,
        "movie_id",
    )


def cluster_films(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    embedder_id: str = SERVICE_EMBEDDER,
    n_clusters: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Cluster the film vectors so the catalog can be browsed by theme."""
    warehouse = warehouse or Warehouse.fresh(spark)
    vectors = Dataset(spark, data_dir).read("movie_vectors")
    valid_vectors = vectors.filter(
        (col("embedder_id") == embedder_id) & is_valid_vector("embedding")
    )
    fit_centroids(warehouse, valid_vectors, n_clusters, seed)
    return assign_clusters(warehouse, valid_vectors)


def build_storyline_embeddings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train text embeddings on the catalog's storylines, as an offline alternative to a hosted embedder."""
    return embed_storylines(
        warehouse or Warehouse.fresh(spark),
        collect_film_records(*Dataset(spark, data_dir).film_tables()),
    )
