"""Per-task scoring for vector search: find the top-k items in one block for one batch (lane) of queries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.vectors import SCORE_DECIMALS
from matinee.operators.cells import PRUNING_TOLERANCE, VoronoiCells
from matinee.operators.matrices import normalize_rows

# Scores are computed in tiles that fit in the CPU cache.
TILE_ITEMS = 256
TILE_QUERIES = 512
# A batch is scored in chunks of neighbouring queries, so intermediate arrays stay small regardless of batch size.
QUERIES_PER_STEP = 8_192
# If at most this fraction of a tile's pairs are candidates, they are scored individually.
SPARSE_THRESHOLD = 1 / 24
SCORE_SCALE = 10**SCORE_DECIMALS


class _UnitVectors:
    """A view of stored vectors in the given `order`. Only the requested rows are copied, L2-normalized as float64."""

    def __init__(self, vectors: pa.ChunkedArray, order: np.ndarray, dimension: int):
        self._stored = (
            pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dimension)
        )
        self._order = order

    def __len__(self) -> int:
        return len(self._order)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return normalize_rows(self._stored[self._order[indices]].astype(np.float64))


class _TopKBuffer:
    """The running top `k` items for each query, and the minimum score a new candidate must reach.

    Each entry encodes the fixed-point score and the item's index in id order as one exactly representable number,
    so the largest entries have the highest scores, with ties broken by the smallest id.
    """

    def __init__(
        self,
        queries: np.ndarray,
        vectors: _UnitVectors,
        floors: np.ndarray,
        k: int,
        cap: float,
    ):
        self.queries = queries
        self.vectors = vectors
        self.floors = floors - PRUNING_TOLERANCE
        self.k = k
        self.cap = cap
        self.entries = np.full((len(queries), k), -np.inf)
        self._rough_queries = queries.astype(np.float32)
        self._rough_error = (queries.shape[1] + 2) * np.finfo(np.float32).eps

    def offer(self, rows: np.ndarray, items: np.ndarray, barred: np.ndarray) -> None:
        """Score each tile in float32, then rescore in float64 where a query's top k could improve."""
        vectors = self.vectors[items]
        vectors_f32 = vectors.astype(np.float32)
        for tile in _split_into_tiles(rows, TILE_QUERIES):
            approx_scores = vectors_f32 @ self._rough_queries[tile].T
            thresholds = (self.floors[tile] - self._rough_error).astype(np.float32)
            active_idx = np.flatnonzero(approx_scores.max(axis=0) >= thresholds)
            if not len(active_idx):
                continue
            tile = tile[active_idx]
            candidate_mask = approx_scores.T[active_idx] >= thresholds[active_idx, None]
            if (
                barred.size
                or np.count_nonzero(candidate_mask)
                > SPARSE_THRESHOLD * candidate_mask.size
            ):
                self._admit(tile, self._score_all(tile, items, vectors, barred))
            else:
                self._admit(
                    tile, self._score_some(tile, items, vectors, candidate_mask)
                )

    def _score_all(
        self,
        rows: np.ndarray,
        items: np.ndarray,
        vectors: np.ndarray,
        barred: np.ndarray,
    ) -> np.ndarray:
        scores = self.queries[rows] @ vectors.T
        if barred.size:
            row_idx, item_idx = barred[:, np.isin(barred[0], rows)]
            scores[np.searchsorted(rows, row_idx), np.searchsorted(items, item_idx)] = (
                -np.inf
            )
        return self._as_entries(scores, items)

    def _score_some(
        self, rows: np.ndarray, items: np.ndarray, vectors: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        row_idx, item_idx = np.divmod(np.flatnonzero(mask), len(items))
        col_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        entries = np.full((len(rows), col_idx.max() + 1), -np.inf)
        entries[row_idx, col_idx] = self._as_entries(
            np.vecdot(self.queries[rows[row_idx]], vectors[item_idx]), items[item_idx]
        )
        return entries

    def _as_entries(self, scores: np.ndarray, items: np.ndarray) -> np.ndarray:
        np.minimum(scores, self.cap, out=scores)
        scores *= SCORE_SCALE
        np.rint(scores, out=scores)
        scores *= len(self.vectors)
        scores -= items
        return scores

    def _admit(self, rows: np.ndarray, entries: np.ndarray) -> None:
        merged = np.hstack([self.entries[rows], entries])
        merged.partition(-self.k, axis=1)
        self.entries[rows] = merged[:, -self.k :]
        kth_scores = np.ceil(merged[:, -self.k] / len(self.vectors)) / SCORE_SCALE
        self.floors[rows] = np.maximum(
            self.floors[rows], kth_scores - PRUNING_TOLERANCE
        )

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode the entries into query indices, item indices and scores."""
        scaled_scores = np.ceil(self.entries / len(self.vectors))
        is_hit = (
            scaled_scores / SCORE_SCALE > self.floors[:, None] + PRUNING_TOLERANCE / 2
        )
        items = (
            scaled_scores[is_hit] * len(self.vectors) - self.entries[is_hit]
        ).astype(np.int64)
        return np.nonzero(is_hit)[0], items, scaled_scores[is_hit] / SCORE_SCALE + 0.0


def score_block(
    routes: pa.Table,
    block: pa.Table,
    cells: VoronoiCells,
    k: int,
    cap: float,
    is_piece: bool = False,
) -> list[pa.Array]:
    """Return `query_id`, `item_id`, `score` and `cell` for the top `k` items of each routed query.

    Each query probes the cells whose centroid similarity is at least its `horizon`, starting with the nearest
    cell. Cells whose upper bound is below the query's current k-th score or its `floor` are pruned.
    In a partial block (`is_piece`), even the nearest cell may fall below the `horizon` threshold.
    """
    if not routes.num_rows:
        return [
            routes["query_id"],
            block["item_id"][:0],
            pa.array([], pa.float64()),
            block["cell"][:0],
        ]
    order = pc.sort_indices(
        block.select(["item_id"]).combine_chunks(), [("item_id", "ascending")]
    ).to_numpy()
    item_vectors = _UnitVectors(block["embedding"], order, cells.dimension)
    block = block.select(["item_id", "cell"]).take(order)
    item_cells = block["cell"].to_numpy()
    cell_ids = np.unique(item_cells)
    items_by_cell = _positions_of(cell_ids, item_cells)
    centroids = cells.centre[cell_ids]
    query_vectors = _UnitVectors(
        routes["embedding"], np.arange(len(routes)), cells.dimension
    )
    tiles = _split_into_tiles(np.arange(len(routes)), TILE_QUERIES)
    nearest_cells = np.concatenate(
        [cell_ids[(query_vectors[tile] @ centroids.T).argmax(axis=1)] for tile in tiles]
    )
    routes = routes.drop_columns("embedding").combine_chunks()

    def score_chunk(indices: np.ndarray) -> list[pa.Array]:
        chunk = routes.take(indices)
        queries = query_vectors[indices]
        nearest_cell = nearest_cells[indices]
        top_hits = _TopKBuffer(queries, item_vectors, chunk["floor"].to_numpy(), k, cap)
        min_similarity = chunk["horizon"].to_numpy() - PRUNING_TOLERANCE
        exclusions = _excluded_pairs(chunk, block)
        exclusions_by_cell = _positions_of(cell_ids, item_cells[exclusions[1]])

        def probe_cell(cell: int, rows: np.ndarray, similarity: np.ndarray) -> None:
            rows = rows[cells.ceilings(similarity, cell) >= top_hits.floors[rows]]
            if not len(rows):
                return
            cell_exclusions = exclusions[:, exclusions_by_cell[cell]]
            for items in _split_into_tiles(items_by_cell[cell], TILE_ITEMS):
                tile_exclusions = cell_exclusions[
                    :,
                    (cell_exclusions[1] >= items[0])
                    & (cell_exclusions[1] <= items[-1]),
                ]
                top_hits.offer(rows, items, tile_exclusions)

        for cell, rows in _positions_of(cell_ids, nearest_cell).items():
            similarity = queries[rows] @ cells.centre[cell]
            should_probe = (similarity >= min_similarity[rows]) | (not is_piece)
            probe_cell(cell, rows[should_probe], similarity[should_probe])
        for cell in cell_ids:
            similarity = queries @ cells.centre[cell]
            rows = np.flatnonzero(
                (similarity >= min_similarity) & (nearest_cell != cell)
            )
            probe_cell(cell, rows, similarity[rows])

        query_idx, item_idx, scores = top_hits.result()
        id_columns = (
            chunk["query_id"].take(query_idx),
            block["item_id"].take(item_idx),
        )
        return [
            *(column.combine_chunks() for column in id_columns),
            pa.array(scores),
            pa.array(item_cells[item_idx]),
        ]

    chunks = _split_into_tiles(
        np.argsort(nearest_cells, kind="stable"), QUERIES_PER_STEP
    )
    return [pa.chunked_array(arrays) for arrays in zip(*map(score_chunk, chunks))]


def score_visitors(
    lane: pa.Table,
    block: pa.Table,
    floors: np.ndarray,
    cells: VoronoiCells,
    k: int,
    cap: float,
    is_piece: bool = False,
) -> list[pa.Array]:
    """Run `score_block` on the queries that share the block's space and list it in their `blocks`."""
    block_lists = lane["blocks"].combine_chunks()
    min_scores = np.maximum(lane["floor"].to_numpy(), floors[0])
    rows = pc.list_parent_indices(block_lists).filter(
        pc.equal(pc.list_flatten(block_lists), block["block"][0])
    )
    rows = rows.filter(
        pc.equal(lane["space"].combine_chunks().take(rows), block["space"][0])
    )
    routes = (
        lane.drop_columns(["blocks", "floor"])
        .append_column("floor", pa.array(min_scores))
        .take(rows)
    )
    return score_block(routes, block, cells, k, cap, is_piece)


def score_unclustered(
    lane: pa.Table, items: pa.Table, floors: np.ndarray, dimension: int, k: int
) -> list[pa.Array]:
    """Run `score_block` on every query against all `items` in its space, treating them as a single cell."""
    query_columns = {name: lane[name] for name in ("space", "query_id", "embedding")}
    routes = pa.table(
        {**query_columns, "floor": floors[0], "horizon": np.full(len(lane), -np.inf)}
    )
    items = items.append_column("cell", pa.array(np.zeros(len(items), dtype=np.int32)))
    single_cell = VoronoiCells.single(dimension, len(items))
    hits = []
    for space in pc.unique(items["space"]):
        tables = (
            table.filter(pc.equal(table["space"], space)) for table in (routes, items)
        )
        hits.append(
            pa.table(
                score_block(*tables, single_cell, k, 1.0),
                names=["query_id", "item_id", "score", "cell"],
            )
        )
    return pa.concat_tables(hits).columns


def _split_into_tiles(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _positions_of(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each of the sorted `keys` to its indices in `values`, in ascending order."""
    order = np.argsort(values, kind="stable")
    return dict(zip(keys, np.split(order, np.searchsorted(values[order], keys[1:]))))


def _excluded_pairs(routes: pa.Table, block: pa.Table) -> np.ndarray:
    """Return the excluded pairs as route indices (first row) and item indices (second row)."""
    if "barred" not in routes.column_names:
        return np.empty((2, 0), dtype=np.int64)
    exclusion_lists = routes["barred"].combine_chunks()
    # Hash only the excluded ids, since a hash table of all ids takes several times the memory of the ids themselves.
    excluded_ids = pc.list_flatten(exclusion_lists)
    matched_idx = np.flatnonzero(pc.is_in(block["item_id"], excluded_ids))
    item_idx = matched_idx[
        pc.index_in(excluded_ids, block["item_id"].take(matched_idx)).to_numpy()
    ]
    return np.stack([pc.list_parent_indices(exclusion_lists).to_numpy(), item_idx])
