"""Exact top-k search by integer inner product over a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorted by this key, a pivot's vectors
form concentric rings of bounded size. Since |q - x|^2 = |q|^2 + |x|^2 - 2 dot(q, x), a vector can match a query's
k-th best score only within some search radius of the query. By the triangle inequality, such a vector's distance
to its pivot differs from the query's by at most that radius, so all other rings are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from matinee.llm.vectors import (
    inner_products,
    is_finite,
    deduplicate_by_id,
    to_padded_matrix,
)
from matinee.operators.blocks import search_blocks
from matinee.operators.kmeans import nearest_centroid, rows_per_step
from matinee.operators.matrices import sum_rows_by
from matinee.operators.ranking import top_k
from matinee.operators.sampling import draw_sample
from matinee.sources.scratch import materialize

MAX_PIVOTS = 4096
SAMPLE_PER_PIVOT = 32
MAX_SAMPLE_VALUES = 1 << 23
ANNULI_PER_RING = 8
QUERIES_PER_SALT = 2048
# Search radii are padded by this fraction of the norms and distances involved, well above any rounding error.
DISTANCE_TOLERANCE = 1e-5
ROUTE_SCHEMA = "query_id bigint, vector array<bigint>, floor bigint, pivot bigint, distance double, low double, high double"
MAX_SCORE = 2**63 - 1
NO_THRESHOLD = -MAX_SCORE


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Quantise each component x to the 64-bit integer floor(scale * x). Return null if any is null or not finite."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class PivotIndex:
    """Holds the indexed vectors, each ring's distance range, and each pivot's radius and maximum squared norm."""

    entries: DataFrame
    rings: DataFrame
    pivots: Broadcast

    @classmethod
    def build(
        cls, df: DataFrame, id_col: str, vector: Column, ring_size: int = 16_384
    ) -> PivotIndex:
        """Build an index over the integer vectors in `df`.

        Rows with a null id or vector are dropped, and duplicate ids keep the vector that sorts first.
        Shorter vectors are treated as zero-padded. Only the pivots are fitted on a sample, of at most
        `MAX_SAMPLE_VALUES` values; they affect search cost, never results. Identical vectors are ordered
        by id, so even duplicates of a single vector are split into rings of `ring_size`.
        """
        sc = df.sparkSession.sparkContext
        vectors = materialize(
            deduplicate_by_id(df, id_col, vector).filter(isnotnull("vector"))
        )
        centres = _fit_pivots(vectors)
        schema = "id bigint, vector array<bigint>, pivot bigint, distance double, square double"
        assigned = vectors.mapInArrow(
            partial(_assign_pivots, sc.broadcast(centres)), schema
        )
        ordered = assigned.repartitionByRange(
            "pivot", "distance", "id"
        ).sortWithinPartitions("pivot", "distance", "id")
        entries = materialize(
            ordered.withColumn(
                "ring", expr(f"monotonically_increasing_id() div {ring_size}")
            )
        )

        bounds = [
            F.min("distance").alias("near"),
            F.max("distance").alias("far"),
            F.max("square").alias("square"),
        ]
        ring_window = Window.partitionBy("pivot").orderBy("ring")
        previous_bound = {"inner_far": lag("far", 1, -1.0).over(ring_window)}
        rings = materialize(
            entries.groupBy("pivot", "ring").agg(*bounds).withColumns(previous_bound)
        )
        pivot_stats = (
            rings.groupBy("pivot").agg(F.max("far"), F.max("square")).toArrow()
        )
        pivot_ids, radii, max_sq_norms = (
            column.to_numpy() for column in pivot_stats.columns
        )
        return cls(
            entries,
            rings.drop("square"),
            sc.broadcast((pivot_ids, centres[pivot_ids], radii, max_sq_norms)),
        )

    def search(
        self,
        queries: DataFrame,
        id_col: str,
        vector: Column,
        k: int = 10,
        skip_self: bool = True,
    ) -> DataFrame:
        """Return up to `k` highest inner products per query, as `query_id`, `rank`, `id` and `score`.

        Ties go to the smaller id, and `skip_self` excludes a query's own id. Queries are cleaned the same way as
        indexed rows, other columns are ignored, and the result is empty if either side is. Scores are clamped to
        the 64-bit range.

        The first pass searches the ring containing each query to get a lower bound on its k-th score. The second
        searches the rings within the resulting radius. A ring with many queries is replicated across tasks.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        valid_queries = deduplicate_by_id(queries, id_col, vector).filter(
            isnotnull("vector")
        )
        valid_queries = valid_queries.select(
            col("id").alias("query_id"), "vector", lit(NO_THRESHOLD).alias("floor")
        )

        def find_thresholds(routes: pa.Table, ring: pa.Table) -> list:
            return [
                routes["query_id"],
                routes["vector"],
                _search_ring(k, skip_self, routes, ring)[0],
            ]

        def find_hits(routes: pa.Table, ring: pa.Table) -> list:
            return _search_ring(k, skip_self, routes, ring)[1]

        contains_query = (col("inner_far") < col("high")) & (col("low") <= col("far"))
        probes = materialize(self._route(valid_queries, _nearest_pivot, contains_query))
        thresholds = materialize(
            self._visit(
                probes,
                find_thresholds,
                "query_id bigint, vector array<bigint>, floor bigint",
            )
        )
        within_radius = (col("near") <= col("high")) & (col("low") <= col("far"))
        routes = self._route(thresholds, _candidate_pivots, within_radius)
        hits = self._visit(
            routes, find_hits, "query_id bigint, id bigint, score bigint"
        )
        return top_k(hits, ["query_id"], [desc("score"), "id"], k).select(
            "query_id", "rank", "id", "score"
        )

    def _route(
        self, queries: DataFrame, choose_pivots: Callable, ring_condition: Column
    ) -> DataFrame:
        pivot_routes = queries.mapInArrow(
            partial(_route_to_pivots, self.pivots, choose_pivots), ROUTE_SCHEMA
        )
        ring_routes = pivot_routes.join(self.rings, "pivot").filter(ring_condition)
        return ring_routes.select(
            "pivot", "ring", "query_id", "vector", "floor", "distance"
        )

    def _visit(
        self, routes: DataFrame, search_fn: Callable, schema_ddl: str
    ) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        return search_blocks(
            routes, self.entries, ["pivot", "ring"], search_fn, schema, QUERIES_PER_SALT
        )


def _fit_pivots(vectors: DataFrame, n_iterations: int = 5) -> np.ndarray:
    """Fit about sqrt(row count) / 4 pivots by running k-means on a bounded sample."""
    n_rows, n_dims = vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    n_pivots = min(math.isqrt(n_rows) // 4 + 1, MAX_PIVOTS)
    sample_size = max(1, min(n_pivots * SAMPLE_PER_PIVOT, MAX_SAMPLE_VALUES // n_dims))
    points = to_padded_matrix(
        draw_sample(vectors, "id", n_rows, sample_size).toArrow()["vector"]
    )
    if not len(points):
        return np.zeros((1, 1))
    centres = points[:n_pivots]
    for _ in range(n_iterations):
        cluster_ids = nearest_centroid(points, centres)[0]
        sizes = np.bincount(cluster_ids, minlength=len(centres))
        centres = (
            sum_rows_by(cluster_ids, points, len(centres))[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return centres


def _compute_pivot_distances(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[tuple]:
    """Yield chunks of rows with the squared norm of each `vector` and its distance to each centre."""
    chunk_size = rows_per_step(len(centres))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch[start : start + chunk_size]
            points = to_padded_matrix(chunk["vector"])
            sq_norms = np.square(points).sum(axis=1)
            sq_distances = (
                sq_norms[:, None]
                + np.square(centres).sum(axis=1)
                - 2 * inner_products(points, centres)
            )
            yield chunk, sq_norms, np.sqrt(sq_distances.clip(0))


def _assign_pivots(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, sq_norms, distances in _compute_pivot_distances(batches, centres.value):
        index_columns = [distances.argmin(axis=1), distances.min(axis=1), sq_norms]
        yield pa.record_batch(
            [*chunk.columns, *index_columns],
            [*chunk.column_names, "pivot", "distance", "square"],
        )


def _route_to_pivots(
    pivots: Broadcast, choose: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivot_ids, centres, radii, max_sq_norms = pivots.value
    if not len(pivot_ids):
        return
    for chunk, sq_norms, distances in _compute_pivot_distances(batches, centres):
        search_radii = _search_radius(
            sq_norms[:, None],
            max_sq_norms,
            chunk["floor"].to_numpy()[:, None],
            distances,
        )
        query_idx, pivot_idx, low, high = choose(distances, search_radii, radii)
        columns = [
            *chunk.take(query_idx).columns,
            pivot_ids[pivot_idx],
            distances[query_idx, pivot_idx],
            low,
            high,
        ]
        yield pa.record_batch(
            columns, [*chunk.column_names, "pivot", "distance", "low", "high"]
        )


def _nearest_pivot(
    distances: np.ndarray, reach: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pair each query with its nearest pivot, using its distance capped at the pivot's radius as both search bounds."""
    pivot_idx = distances.argmin(axis=1)
    capped_distances = np.minimum(distances.min(axis=1), radii[pivot_idx])
    return np.arange(len(pivot_idx)), pivot_idx, capped_distances, capped_distances


def _candidate_pivots(
    distances: np.ndarray, reach: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query-pivot pairs that may have a hit within the search radius `reach`, with their distance bounds."""
    pairs = np.nonzero(distances - reach <= radii)
    return *pairs, (distances - reach)[pairs], (distances + reach)[pairs]


def _search_radius(
    sq_norms: np.ndarray,
    max_sq_norm: np.ndarray,
    thresholds: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """Return how far from a query a vector with squared norm up to `max_sq_norm` can still score `thresholds`."""
    sq_norm_sums = sq_norms + max_sq_norm
    radius = np.sqrt((sq_norm_sums - 2.0 * thresholds).clip(0)) + DISTANCE_TOLERANCE * (
        np.sqrt(sq_norm_sums) + distances
    )
    return np.where(thresholds > NO_THRESHOLD, radius, np.inf)


def _search_ring(
    k: int, skip_self: bool, routes: pa.Table, ring: pa.Table
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Search one ring and return the queries' updated score thresholds and their hits.

    The ring is split into annuli. Each query scans them nearest first, raises its threshold as it finds better
    scores, and stops at the first annulus outside its search radius.
    """
    ring = ring.sort_by("distance")
    ids = ring["id"].to_numpy()
    radii = ring["distance"].to_numpy()
    max_sq_norm = ring["square"].to_numpy().max()
    query_ids = routes["query_id"].to_numpy()
    distances = routes["distance"].to_numpy()
    sq_norms = np.square(to_padded_matrix(routes["vector"])).sum(axis=1)
    # Doubles multiply far faster than integers, and are exact as long as no partial sum reaches 2^53.
    score_bound = math.sqrt(sq_norms.max() * max_sq_norm)
    dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    queries = to_padded_matrix(routes["vector"], dtype)
    items = to_padded_matrix(ring["vector"], dtype)

    annuli = np.array_split(np.arange(len(ids)), min(ANNULI_PER_RING, len(ids)))
    inner_radii, outer_radii = (
        radii[[annulus[end] for annulus in annuli]] for end in (0, -1)
    )
    lower_bounds = np.maximum(
        inner_radii - distances[:, None], distances[:, None] - outer_radii
    )
    top_scores = np.repeat(routes["floor"].to_numpy()[:, None], k, axis=1)
    hits = [np.empty((3, 0), np.int64)]
    for next_annulus, lower_bound in zip(
        np.argsort(lower_bounds, axis=1).T, np.sort(lower_bounds, axis=1).T
    ):
        within_radius = lower_bound <= _search_radius(
            sq_norms, max_sq_norm, top_scores[:, 0], distances
        )
        for annulus_idx in np.unique(next_annulus[within_radius]):
            active = np.flatnonzero(within_radius & (next_annulus == annulus_idx))
            candidates = annuli[annulus_idx][np.argsort(ids[annuli[annulus_idx]])]
            scores = (
                inner_products(queries[active], items[candidates])
                .clip(-MAX_SCORE, MAX_SCORE)
                .astype(np.int64)
            )
            if skip_self:
                scores[query_ids[active, None] == ids[candidates]] = NO_THRESHOLD - 1
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], scores]), -k, axis=1
            )[:, -k:]
            is_tied = scores == top_scores[active, :1]
            is_tied &= is_tied.cumsum(axis=1, dtype=np.int32) <= k
            query_idx, item_idx = np.nonzero(
                is_tied | (scores > top_scores[active, :1])
            )
            hits.append(
                np.stack(
                    [
                        active[query_idx],
                        candidates[item_idx],
                        scores[query_idx, item_idx],
                    ]
                )
            )
    query_idx, item_idx, hit_scores = np.hstack(hits)
    keep_mask = hit_scores >= top_scores[query_idx, 0]
    return top_scores[:, 0].copy(), [
        query_ids[query_idx[keep_mask]],
        ids[item_idx[keep_mask]],
        hit_scores[keep_mask],
    ]
