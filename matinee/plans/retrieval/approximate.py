"""Approximate nearest neighbour (ANN) retrieval, for when both the query and item sets are too large for exact search.

Each job tunes the search effort on its own data to reach `TARGET_RECALL`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from matinee.functions.vectors import SERVICE_DIMENSION, cosine
from matinee.operators.joins import lookup_join
from matinee.operators.vector_index import VectorIndex, find_nearest_excluding_self
from matinee.plans.retrieval.vectors import (
    FILMS_PER_QUESTION,
    CANDIDATE_POOL_SIZE,
    TARGET_RECALL,
    to_film_hits,
    to_index_items,
    to_index_queries,
)
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

SCAN_PERCENTAGES = (1, 2, 5, 10, 25, 100)
REUSE_THRESHOLD = 0.95
SEARCH_INDEX = "vector_store.search_index"
NEIGHBOUR_TABLE = "gold.movie_neighbours"


def build_search_index(
    vectors: DataFrame, max_k: int = CANDIDATE_POOL_SIZE
) -> VectorIndex:
    """Cluster the film vectors into an index that can be searched at any effort level."""
    return VectorIndex.build(to_index_items(vectors), SERVICE_DIMENSION, max_k)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    scan_percentages: Sequence[int] = SCAN_PERCENTAGES,
    k: int = FILMS_PER_QUESTION,
) -> DataFrame:
    """Measure single-pass recall at each effort level, comparing hits with the exact results by score."""
    ground_truth = (
        index.search(queries, k)
        .groupBy("query_id")
        .agg(F.min("score").alias("last"), count("*").alias("n"))
    )
    ground_truth = materialize(ground_truth)
    n_questions, n_exact = ground_truth.agg(count("*"), F.sum("n")).fillna(0).first()

    # Only hits that reach a query's lowest exact score count towards recall, so each trial can prune the rest.
    thresholded_queries = queries.drop("floor").join(
        ground_truth.select("query_id", col("last").alias("floor")), "query_id"
    )
    trials = thresholded_queries.withColumn(
        "effort_pct", explode(lit(list(scan_percentages)))
    )
    trials = trials.withColumn("query_id", struct("query_id", "effort_pct"))
    match_counts = (
        index.probe(trials, k, col("query_id.effort_pct") / 100)
        .select("query_id.*", "score")
        .join(ground_truth, "query_id")
        .groupBy("effort_pct")
        .agg(count_if(col("score") >= col("last")).alias("n_matched"))
    )
    effort_levels = queries.sparkSession.createDataFrame(
        pa.table({"effort_pct": pa.array(scan_percentages, pa.int32())})
    )
    return effort_levels.join(match_counts, "effort_pct", "left").select(
        "effort_pct",
        lit(n_questions).cast("bigint").alias("n_questions"),
        lit(n_exact).cast("bigint").alias("n_exact"),
        try_divide(zeroifnull("n_matched"), lit(n_exact)).alias("recall"),
    )


def find_neighbours(
    vectors: DataFrame, k: int = 10, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each film's `k` nearest neighbours, excluding the film itself."""
    items = to_index_items(vectors)
    hits = find_nearest_excluding_self(
        items.withColumnRenamed("item_id", "query_id"),
        items,
        k,
        SERVICE_DIMENSION,
        recall,
    )
    return hits.toDF("movie_id", "rank", "neighbour_id", "score")


def find_earlier_near_duplicates(
    questions: DataFrame,
    threshold: float = REUSE_THRESHOLD,
    recall: float = TARGET_RECALL,
    block_rows: int | None = None,
) -> DataFrame:
    """Match each question to an earlier one with cosine similarity of at least `threshold`, if one is found.

    Ids are ordered by time and scores are capped at the threshold, so the top hit is the earliest question
    that meets it: either an earlier question or the question itself. Exact duplicates and dense groups of
    near-duplicates are resolved within their own index cell. Only unmatched questions probe further cells,
    with the effort tuned on their nearest neighbours (excluding self-matches).
    """
    timestamped = materialize(
        to_index_queries(
            questions.withColumn("query_id", struct("asked_at", "query_id"))
        )
    )
    items = timestamped.withColumnRenamed("query_id", "item_id")
    index = VectorIndex.build(items, SERVICE_DIMENSION, max_k=2, block_rows=block_rows)

    def find_earlier_matches(queries: DataFrame, effort: float) -> DataFrame:
        hits = index.probe(queries, 1, effort, cap=threshold)
        return hits.filter(col("item_id") < col("query_id")).select(
            "query_id", "item_id"
        )

    thresholded_queries = timestamped.withColumn("floor", lit(threshold))
    same_cell_matches = materialize(find_earlier_matches(thresholded_queries, 0.0))
    unmatched = materialize(
        thresholded_queries.join(same_cell_matches, "query_id", "left_anti")
    )
    matches = same_cell_matches.union(
        find_earlier_matches(
            unmatched,
            index.effort_for(unmatched.drop("floor"), 2, recall, ignore_self=True),
        )
    )
    matches = lookup_join(
        matches, items.select("item_id", col("embedding").alias("source")), "item_id"
    )
    return timestamped.join(matches, "query_id", "left").select(
        "query_id.query_id",
        col("item_id.query_id").alias("source_id"),
        cosine("embedding", "source").alias("score"),
    )


def search_approximate_topk(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    k: int = FILMS_PER_QUESTION,
    effort: float | None = None,
) -> DataFrame:
    """Build and save a search index, then return the approximate top `k` films for each question.

    `effort` is the fraction of the index to scan, where 1 is exact. By default it is tuned to the target recall.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    dataset = Dataset(spark, data_dir)
    queries = materialize(to_index_queries(dataset.questions()))
    index = build_search_index(
        dataset.read("movie_vectors"), max(k, CANDIDATE_POOL_SIZE)
    )
    index = (
        index.tuned(queries, k, TARGET_RECALL)
        if effort is None
        else replace(index, effort=effort)
    )
    index.save(warehouse, SEARCH_INDEX)
    return to_film_hits(
        replace(index, entries=warehouse.read(SEARCH_INDEX)).search(
            queries, k, index.effort
        )
    )


def report_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recall of approximate search at each effort level."""
    dataset = Dataset(spark, data_dir)
    return measure_recall(
        build_search_index(dataset.read("movie_vectors")),
        materialize(to_index_queries(dataset.questions())),
    )


def movie_neighbours(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 10
) -> DataFrame:
    """Precompute and store each film's nearest neighbours for fast "more like this" lookups."""
    neighbours = find_neighbours(Dataset(spark, data_dir).read("movie_vectors"), k)
    return (warehouse or Warehouse.fresh(spark)).overwrite(NEIGHBOUR_TABLE, neighbours)


def find_reusable_answers(
    spark: SparkSession, data_dir: str, threshold: float = REUSE_THRESHOLD
) -> DataFrame:
    """Match questions to earlier near-duplicates whose answers could be reused instead of calling the model."""
    return find_earlier_near_duplicates(Dataset(spark, data_dir).questions(), threshold)
