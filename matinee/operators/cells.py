"""Voronoi cells of a vector index: their centroids, radii and block assignments."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from matinee.operators.matrices import to_list_array, to_matrix, normalize_rows

MAX_CELLS = 16_384
# Well above double-precision error, and above half a unit in a score's last decimal place.
PRUNING_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class VoronoiCells:
    """Metadata for at most `MAX_CELLS` cells, small enough for every task to hold a copy.

    A cell's vectors are within `radius` radians of its centroid. Small neighbouring cells share a block.
    A cell too large for one block is split across `n_blocks` consecutive blocks starting at `first_block`.
    """

    centre: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_block: np.ndarray
    n_blocks: np.ndarray

    @classmethod
    def single(cls, dimension: int, size: int) -> VoronoiCells:
        """Create one cell covering the whole unit sphere, for an index too small to be worth clustering."""
        return cls.pack(
            np.eye(1, dimension), np.full(1, size), np.full(1, math.pi), max(size, 1)
        )

    @classmethod
    def measure(
        cls, assignments: DataFrame, centroids: np.ndarray, rows_per_block: int
    ) -> VoronoiCells:
        """Build cells from rows with an assigned `cell` and the squared `distance` to its unit-length centroid."""
        cell_stats = (
            assignments.groupBy("cell").agg(count("*"), F.max("distance")).toArrow()
        )
        cell_ids, n_rows, squared_chord = (
            column.to_numpy() for column in cell_stats.columns
        )
        size = np.zeros(len(centroids), dtype=np.int64)
        radius = np.zeros(len(centroids))
        size[cell_ids], radius[cell_ids] = n_rows, 2 * np.arcsin(
            np.minimum(np.sqrt(squared_chord) / 2, 1)
        )
        return cls.pack(centroids, size, radius, rows_per_block)

    @classmethod
    def pack(
        cls,
        centroids: np.ndarray,
        size: np.ndarray,
        radius: np.ndarray,
        rows_per_block: int,
    ) -> VoronoiCells:
        """Pack cells into blocks of up to `rows_per_block` vectors, in greedy nearest-neighbour order."""
        n_blocks = np.maximum(1, -(-size // rows_per_block))
        first_block = np.full(len(size), -1)
        cell, block, remaining_capacity = 0, -1, -1
        for _ in size:
            if size[cell] > remaining_capacity:
                block = block + 1
                remaining_capacity = rows_per_block
            first_block[cell] = block
            block = block + n_blocks[cell] - 1
            remaining_capacity = remaining_capacity - size[cell]
            cell = np.where(
                first_block < 0, centroids @ centroids[cell], -np.inf
            ).argmax()
        return cls(centroids, size, radius, first_block, n_blocks)

    @classmethod
    def from_table(cls, df: DataFrame) -> VoronoiCells:
        table = df.toArrow().sort_by("cell")
        centroids = to_matrix(table["centre"], len(table["centre"][0]))
        return cls(
            centroids,
            *(
                table[name].to_numpy()
                for name in ("size", "radius", "first_block", "n_blocks")
            ),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        cell_ids = np.arange(len(self.size), dtype=np.int32)
        return spark.createDataFrame(
            pa.table(
                {**vars(self), "centre": to_list_array(self.centre), "cell": cell_ids}
            )
        )

    @property
    def dimension(self) -> int:
        return self.centre.shape[1]

    @property
    def total_blocks(self) -> int:
        return int((self.first_block + self.n_blocks).max())

    def closeness(self, vectors: pa.Array) -> np.ndarray:
        """Return the cosine similarity of each query to each centroid."""
        return normalize_rows(to_matrix(vectors, self.dimension)) @ self.centre.T

    def ceilings(
        self, similarities: np.ndarray, cells: int | slice = slice(None)
    ) -> np.ndarray:
        """Return an upper bound on cosine similarity per query and cell, given the similarities to the centroids."""
        cos_radius = np.cos(self.radius[cells])
        sin_radius = np.sin(self.radius[cells])
        boundary_similarities = (
            similarities * cos_radius
            + np.sqrt(np.maximum(1 - similarities**2, 0)) * sin_radius
        )
        return (
            np.where(similarities < cos_radius, boundary_similarities, 1.0)
            + PRUNING_TOLERANCE
        )

    def efforts(self, similarities: np.ndarray) -> np.ndarray:
        """Return the fraction of the index each query must scan to reach each cell, probing the nearest first."""
        order = np.argsort(-similarities, axis=1)
        sizes = self.size[order]
        sorted_fractions = (sizes.cumsum(axis=1) - sizes / 2) / max(self.size.sum(), 1)
        sorted_fractions[:, 0] = 0
        scan_fractions = np.empty_like(sorted_fractions)
        np.put_along_axis(scan_fractions, order, sorted_fractions, axis=1)
        return scan_fractions

    def visits(
        self, vectors: pa.Array, scan_fractions: pa.Array, min_scores: pa.Array
    ) -> pa.StructArray:
        """Select the cells each query must probe: those within its scan fraction that could meet its minimum score.

        Returns the `blocks` holding those cells and `horizon`, the query's lowest cosine similarity to their centroids.
        """
        similarities = self.closeness(vectors)
        scan_fraction = scan_fractions.to_numpy()[:, None]
        min_score = min_scores.to_numpy()[:, None]
        probe_mask = np.broadcast_to(self.size > 0, similarities.shape)
        if scan_fraction.min() < 1:
            probe_mask = probe_mask & (self.efforts(similarities) <= scan_fraction)
        if min_score.max() > -1:
            probe_mask = probe_mask & (self.ceilings(similarities) >= min_score)
        min_similarity = np.where(probe_mask, similarities, np.inf).min(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(min_similarity), self._blocks_of(probe_mask)],
            ["horizon", "blocks"],
        )

    def _blocks_of(self, probe_mask: np.ndarray) -> pa.ListArray:
        query_idx, cell_idx = np.nonzero(probe_mask)
        block_counts = np.zeros((len(probe_mask), self.total_blocks), dtype=np.int64)
        block_counts[query_idx, self.first_block[cell_idx]] = self.n_blocks[cell_idx]
        query_idx, starts = np.nonzero(block_counts)
        counts = block_counts[query_idx, starts]
        blocks = (starts + counts - counts.cumsum()).repeat(counts) + np.arange(
            counts.sum()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx.repeat(counts), np.arange(len(probe_mask) + 1)),
            blocks,
        )
