"""K-means over unit vectors, with deterministic results regardless of partitioning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from matinee.operators.matrices import (
    sum_rows_by,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from matinee.operators.sampling import draw_sample

MAX_INIT_VALUES = 1 << 24
INIT_PASSES = 8
SCORES_PER_STEP = 1 << 18
TASKS_PER_CORE = 2
# Partial sums are integer multiples of 1 / FIXED_POINT_SCALE, so the result is independent of summation order.
FIXED_POINT_SCALE = 1 << 20


def init_centroids(
    df: DataFrame,
    key: str,
    n_rows: int,
    dimension: int,
    k: int,
    per_centre: int,
    even: bool,
    seed: int = 0,
) -> np.ndarray:
    """Return up to `k` initial centroids, fitted on a sample of at most `MAX_INIT_VALUES` scalar values.

    If `even` is set, centroids follow the density of the distinct vectors, producing cells of similar size.
    Otherwise k-means++ spreads them out, so that even very small clusters get their own cell.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = [to_matrix(batch["embedding"], dimension) for batch in batches]
        points = normalize_rows(np.concatenate(matrices or [np.eye(1, dimension)]))
        if even:
            checksums = (
                points.round(5) * np.random.default_rng(seed).random(dimension)
            ).sum(axis=1)
            points = points[np.sort(np.unique(checksums, return_index=True)[1])]
        centroids = (
            points[:k]
            if even
            else _kmeans_plus_plus(points, k, np.random.default_rng(seed))
        )
        for _ in range(INIT_PASSES):
            cells, _ = nearest_centroid(points, centroids)
            centroids = _cluster_means(
                sum_rows_by(cells, points, len(centroids)),
                np.bincount(cells, minlength=len(centroids)),
            )
        yield pa.record_batch({"centre": to_list_array(centroids)})

    sample_size = min(k * per_centre, MAX_INIT_VALUES // dimension)
    sample = draw_sample(df.select(key, "embedding"), key, n_rows, sample_size, seed)
    return to_matrix(
        sample.coalesce(1).mapInArrow(fit, "centre array<double>").toArrow()["centre"],
        dimension,
    )


def refine_centroids(
    df: DataFrame, centroids: np.ndarray, max_iter: int = 30, tolerance: float = 1e-3
) -> np.ndarray:
    """Run Lloyd's algorithm until the relative reduction in squared error is within `tolerance`.

    Each iteration scans all rows. Tasks return partial sums, so only per-centroid totals are collected.
    """
    for _ in range(max_iter):
        totals = _aggregate_cell_stats(df, centroids)
        sums = totals[:, :-2]
        sizes = totals[:, -2]
        error = totals[:, -1].sum()
        if not sizes.any():
            break
        previous = centroids[sizes > 0]
        centroids = _cluster_means(sums, sizes)
        if sizes[sizes > 0] @ np.square(centroids - previous).sum(
            axis=1
        ) <= tolerance * max(error, 1e-3):
            break
    return centroids


def assign_cells(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add `cell`, the centroid nearest to each row's normalized `embedding`, and the squared `distance` to it."""

    @arrow_udf("cell int, distance double")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        cells, distances = nearest_centroid(
            normalize_rows(to_matrix(vectors, centroids.shape[1])), centroids
        )
        return pa.StructArray.from_arrays(
            [pa.array(cells, pa.int32()), pa.array(distances)], ["cell", "distance"]
        )

    return df.withColumn("_place", find_nearest_cell("embedding")).select(
        *df.columns, "_place.*"
    )


def rows_per_step(n_centroids: int) -> int:
    """Return how many vectors to score against all centroids at once so that the scores fit in the CPU cache."""
    return max(64, SCORES_PER_STEP // n_centroids)


def nearest_centroid(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    cells = np.empty(len(points), dtype=np.int32)
    chunk_size = rows_per_step(len(centroids))
    for start in range(0, len(points), chunk_size):
        scores = points[start : start + chunk_size] @ centroids.T
        scores -= half_squared_norms
        cells[start : start + chunk_size] = scores.argmax(axis=1)
    return cells, np.square(points - centroids[cells]).sum(axis=1)


def _kmeans_plus_plus(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to `k` points, weighted by squared distance to the nearest point already selected (k-means++)."""
    selected = [0]
    distances = np.full(len(points), np.inf)
    while len(selected) < k:
        distances = np.minimum(
            distances, np.maximum(2 - 2 * (points @ points[selected[-1]]), 0)
        )
        if distances.max() < 1e-9:
            break
        cumulative_weights = np.cumsum(distances)
        selected.append(
            np.searchsorted(cumulative_weights, rng.random() * cumulative_weights[-1])
        )
    return points[selected]


def _cluster_means(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return sums[sizes > 0] / sizes[sizes > 0, None]


def _aggregate_cell_stats(df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return one row per cell with its vector sum, vector count and sum of squared distances."""
    shape = (len(centroids), centroids.shape[1] + 2)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            points = normalize_rows(to_matrix(batch["embedding"], centroids.shape[1]))
            cells, distances = nearest_centroid(points, centroids)
            values = np.rint(
                np.column_stack([points, np.ones(len(points)), distances])
                * FIXED_POINT_SCALE
            )
            totals += sum_rows_by(cells, values, len(centroids)).astype(np.int64)
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_idx, "total": totals.ravel()[nonzero_idx]}
        )

    # Each task returns totals for every cell, so the task count must not grow with the row count.
    n_tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    partial_sums = (
        df.select("embedding")
        .coalesce(n_tasks)
        .mapInArrow(compute_partial_sums, "slot bigint, total bigint")
    )
    merged = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(shape)
    totals.flat[merged["slot"].to_numpy()] = (
        merged["total"].to_numpy() / FIXED_POINT_SCALE
    )
    return totals
