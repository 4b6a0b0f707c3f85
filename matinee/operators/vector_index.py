"""Distributed nearest-neighbour search by cosine similarity between two tables of any size.

Items (`space`, `item_id`, `embedding`) are clustered into cells, as in an inverted file (IVF) index (Jégou, Douze
and Schmid, 2011), and the cells are packed into blocks of bounded size. Each query (`space`, `query_id`,
`embedding`) is routed only to the blocks it needs within its space. Tasks score a block with NumPy and keep the top
`k` items per query, so no other pairs are shuffled. If queries need many blocks each, query batches scan the stored
blocks (a sweep) instead of being replicated to each block. Neither table is broadcast or collected.

Query ids must be unique, item ids unique within a space, and all vectors valid. Scores are rounded to six decimals,
and ties are broken by the smaller id. A search is approximate only if the requested `effort` or `recall` is below 1,
regardless of table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from matinee.operators.blocks import isin_bulk, search_blocks
from matinee.operators.cells import MAX_CELLS, VoronoiCells
from matinee.operators.joins import semi_join_filter, lookup_join
from matinee.operators.kmeans import (
    assign_cells,
    refine_centroids,
    rows_per_step,
    init_centroids,
)
from matinee.operators.matrices import normalize_rows
from matinee.operators.ranking import top_k, exclude_self_matches
from matinee.operators.sampling import TUNING_QUERIES, draw_sample
from matinee.operators.sweep import (
    keep_packed,
    pack_blocks,
    scan_entries,
    store_packed,
    sweep_blocks,
)
from matinee.operators.vector_scoring import (
    score_block,
    score_unclustered,
    score_visitors,
)
from matinee.sources.files import write_files
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

# Number of vector components per item block (32 MB as stored) and per lane (the query batch of one task).
BLOCK_VALUES = 1 << 23
LANE_VALUES = 1 << 21
MAX_UNCLUSTERED_ROWS = 32_768
# A sweep reads every block for every query batch, so it only pays off if queries need at least this fraction of blocks.
MIN_SWEEP_FRACTION = 1 / 16
REFINING_PASSES = 1
NO_COSINE_THRESHOLD = -2.0
EXACT_EFFORT = 1.0
BLOCK_KEYS = ["space", "block"]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of items with their assigned `cell` and `block`.

    `max_k` is the maximum number of results per query, and `effort` is the tuned search effort.
    If `is_stored` is true, each block's entries are co-located. `store_blocks` persists the packed blocks for a sweep.
    """

    entries: DataFrame
    cells: VoronoiCells
    max_k: int | None = None
    effort: float | None = None
    is_stored: bool = False
    store_blocks: Callable[[DataFrame], DataFrame] = store_packed

    @classmethod
    def build(
        cls,
        items: DataFrame,
        dimension: int,
        max_k: int | None = None,
        block_rows: int | None = None,
        exact_only: bool = False,
        to_save: bool = False,
    ) -> VectorIndex:
        """Build an index over `items`. Centroids are initialized from a sample and then refined on all items.

        With `exact_only`, clustering is skipped if each space fits in one block, which does not affect the results.
        Among items with identical vectors, only the first `max_k` ids can ever be returned, so only those
        are indexed. This avoids repeatedly scoring large groups of duplicates.
        With `to_save`, the cell assignments are not materialized and are recomputed when the index is saved.
        """
        block_rows = block_rows or BLOCK_VALUES // dimension
        n_items, max_space_size = (
            items.groupBy("space")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        if exact_only and max_space_size <= min(block_rows, MAX_UNCLUSTERED_ROWS):
            entries = items.withColumns(
                {"cell": lit(0), "block": lit(0).cast("bigint")}
            )
            return cls(entries, VoronoiCells.single(dimension, max_space_size))

        n_cells = min(MAX_CELLS, 1 + math.isqrt(4 * n_items))
        seeds = normalize_rows(
            init_centroids(
                items, "item_id", n_items, dimension, n_cells, per_centre=20, even=True
            )
        )
        centroids = normalize_rows(refine_centroids(items, seeds, REFINING_PASSES))
        centroids[~centroids.any(axis=1), 0] = 1
        assigned = assign_cells(
            _limit_duplicate_vectors(items, max_k) if max_k else items, centroids
        )
        assigned = assigned if to_save else materialize(assigned)
        cells = VoronoiCells.measure(assigned, centroids, block_rows)
        block = _lookup_by_cell(cells.first_block) + pmod(
            xxhash64("item_id"), _lookup_by_cell(cells.n_blocks)
        )
        entries = assigned.select(*items.columns, "cell", block.alias("block"))
        return cls(entries, cells, max_k)

    @classmethod
    def load(
        cls, warehouse: Warehouse, name: str, block_table: str | None = None
    ) -> VectorIndex:
        """Load a saved index from the warehouse.

        If `block_table` is given, the first sweep caches its packed blocks there for reuse until the index changes.
        """
        entries = warehouse.read(name)
        marker = warehouse.marker(name)
        properties = marker.properties
        cells = VoronoiCells.from_table(
            warehouse.spark.read.parquet(properties["cells"])
        )
        store_fn = (
            partial(keep_packed, warehouse, block_table, marker.stamp)
            if block_table
            else store_packed
        )
        return cls(
            entries,
            cells,
            properties["max_k"],
            properties["effort"],
            is_stored=True,
            store_blocks=store_fn,
        )

    def save(self, warehouse: Warehouse, name: str, **properties: Any) -> None:
        """Save the index partitioned by block. A table property points to the cell metadata, so they stay in sync."""
        cells_path = warehouse.new_folder(name)
        write_files(self.cells.to_table(warehouse.spark).coalesce(1), cells_path)
        properties |= {"cells": cells_path, "max_k": self.max_k, "effort": self.effort}
        # Each task sorts one block, which is too small to spill, so a partial read of its file gets whole cells.
        by_block = self.entries.repartitionById(
            self.cells.total_blocks, col("block").cast("int")
        )
        by_cell = by_block.sortWithinPartitions("block", "cell")
        warehouse.overwrite(
            name, by_cell, partition_by=["block"], properties=properties, arranged=True
        )

    def tuned(self, queries: DataFrame, k: int, recall: float) -> VectorIndex:
        """Return a copy of the index with `effort` tuned to reach `recall` on a sample of `queries`."""
        return replace(self, effort=self.effort_for(queries, k, recall))

    def search(
        self,
        queries: DataFrame,
        k: int,
        effort: float = EXACT_EFFORT,
        barred: DataFrame | None = None,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `item_id` and `score` for the top `k` items per query, or all if there are fewer.

        `effort` is the fraction of the index that a query may scan; 1 gives an exact search. Queries that
        get fewer than `k` results at a lower effort are retried at full effort. `barred` lists the
        (`query_id`, `item_id`) pairs to exclude from the results.
        """
        return self.locate(queries, k, effort, barred).drop("cell")

    def locate(
        self,
        queries: DataFrame,
        k: int,
        effort: float = EXACT_EFFORT,
        barred: DataFrame | None = None,
    ) -> DataFrame:
        """Like `search`, but also return each item's `cell` for use with `fetch`."""
        probe = partial(self.probe, k=k, barred=barred)
        if effort >= EXACT_EFFORT and self.cells.total_blocks == 1:
            return probe(queries)
        if effort >= EXACT_EFFORT:
            # Probing the nearest cell gives a lower bound on the k-th score, which prunes most blocks.
            kth_hits = probe(queries, effort=0.0).filter(col("rank") == k)
            min_scores = kth_hits.select("query_id", col("score").alias("floor"))
            return probe(
                self._in_known_spaces(queries).join(min_scores, "query_id", "left")
            )
        hits = materialize(probe(queries, effort=effort))
        complete_ids = hits.filter(col("rank") == k).select("query_id")
        retry_queries = materialize(queries.join(complete_ids, "query_id", "left_anti"))
        if (
            retry_queries.isEmpty()
            or (retry_queries := self._in_known_spaces(retry_queries)).isEmpty()
        ):
            return hits
        return hits.join(complete_ids, "query_id", "left_semi").unionByName(
            probe(retry_queries)
        )

    def fetch(self, hits: DataFrame) -> DataFrame:
        """Return the full index entries for hits from `locate`, reading only the blocks that contain their cells."""
        cell_ids = hits.agg(collect_set("cell")).first()[0]
        block_ranges = zip(
            self.cells.first_block[cell_ids], self.cells.n_blocks[cell_ids]
        )
        block_ids = (
            block
            for start, n_blocks in block_ranges
            for block in range(start, start + n_blocks)
        )
        return self.entries.filter(isin_bulk("block", block_ids)).transform(
            semi_join_filter(hits.select("item_id"))
        )

    def probe(
        self,
        queries: DataFrame,
        k: int,
        effort: float | Column = EXACT_EFFORT,
        cap: float = 1.0,
        barred: DataFrame | None = None,
    ) -> DataFrame:
        """Run a single search pass, which may return fewer than `k` hits per query. Hits include the item's `cell`.

        `effort` may vary per query. An optional `floor` column sets each query's minimum score.
        Scores are clipped to at most `cap`.
        """
        if self.max_k is not None and k > self.max_k:
            raise ValueError(
                f"This index was built for at most {self.max_k} results per query"
            )
        planned = self._plan(queries, effort)
        if barred is None and self._is_worth_sweeping(planned):
            ranked = self._sweep(planned, k, cap)
        else:
            ranked = self._visit(self._route(planned, barred), k, cap)
        return ranked.select("query_id", "rank", "item_id", "score", "cell")

    def effort_for(
        self, queries: DataFrame, k: int, recall: float, ignore_self: bool = False
    ) -> float:
        """Estimate the effort needed to reach the target `recall` for `queries`.

        Ground truth comes from an exact search on a fixed-size query sample, so the estimate adapts as the data grows.
        If no sampled query has a neighbour, recall cannot be measured and the full effort is returned.
        """
        if recall >= 1:
            return EXACT_EFFORT
        sample = materialize(
            draw_sample(queries, "query_id", queries.count(), TUNING_QUERIES)
        )
        items = self.entries.select("space", "item_id", "embedding")
        scorer = partial(score_unclustered, dimension=self.cells.dimension, k=k)
        exact_hits = _rank_hits(
            scan_entries(
                sample.toArrow(), items, scorer, self._hit_schema(sample), k, ["score"]
            ),
            k,
        )
        if ignore_self:
            exact_hits = exact_hits.filter(col("query_id") != col("item_id"))
        targets = broadcast(
            materialize(
                exact_hits.join(sample, "query_id").select(
                    "space", "item_id", "embedding"
                )
            )
        )
        item_cells = self.entries.join(
            targets, ["space", "item_id"], "left_semi"
        ).select("space", "item_id", "cell")
        query_cell_pairs = (
            item_cells.join(targets, ["space", "item_id"])
            .select("embedding", "cell")
            .toArrow()
        )
        if not query_cell_pairs.num_rows:
            return EXACT_EFFORT
        required_efforts = []
        for batch in query_cell_pairs.to_batches(rows_per_step(len(self.cells.size))):
            efforts = self.cells.efforts(self.cells.closeness(batch["embedding"]))
            required_efforts.extend(
                efforts[np.arange(batch.num_rows), batch["cell"].to_numpy()]
            )
        return float(np.quantile(required_efforts, recall, method="higher"))

    def _in_known_spaces(self, queries: DataFrame) -> DataFrame:
        return lookup_join(
            queries, self.entries.select("space").distinct(), "space", "left_semi"
        )

    def _visit(self, routes: DataFrame, k: int, cap: float) -> DataFrame:
        """Shuffle the routed queries to their blocks and return the ranked hits."""
        scorer = partial(score_block, cells=self.cells, k=k, cap=cap)
        hits = search_blocks(
            routes,
            self._vectors,
            BLOCK_KEYS,
            scorer,
            self._hit_schema(routes),
            self._queries_per_lane,
        )
        return _rank_hits(hits, k)

    def _sweep(self, planned: DataFrame, k: int, cap: float) -> DataFrame:
        """Scan all blocks and return the ranked hits. Queries are deduplicated by a 96-bit hash for the scan."""
        dedup_cols = planned.drop("query_id").columns
        query_hash = concat_ws(
            " ", F.hex(xxhash64(*dedup_cols)), F.hex(F.hash(*dedup_cols))
        )
        deduped = planned.withColumn("query_id", query_hash).dropDuplicates(
            ["query_id"]
        )
        scorer = partial(
            score_visitors, cells=self.cells, k=k, cap=cap, is_piece=self.is_stored
        )
        blocks = self.store_blocks(
            pack_blocks(self._vectors, BLOCK_KEYS, in_place=self.is_stored)
        )
        hits = sweep_blocks(
            deduped,
            blocks,
            scorer,
            self._hit_schema(deduped),
            self._queries_per_lane,
            k,
            ["score"],
        )
        ranked = _rank_hits(hits, k).withColumnRenamed("query_id", "search_id")
        return lookup_join(
            planned.select("query_id", query_hash.alias("search_id")),
            ranked,
            "search_id",
        )

    @property
    def _vectors(self) -> DataFrame:
        return self.entries.select("space", "item_id", "embedding", "cell", "block")

    @property
    def _queries_per_lane(self) -> int:
        return LANE_VALUES // self.cells.dimension

    def _hit_schema(self, queries: DataFrame) -> StructType:
        id_schema = StructType(
            [queries.schema["query_id"], self.entries.schema["item_id"]]
        )
        return id_schema.toNullable().add("score", "double").add("cell", "integer")

    def _is_worth_sweeping(self, planned: DataFrame) -> bool:
        """Return whether the queries need much of the index and routing would create more rows than both tables hold."""
        if self.cells.total_blocks == 1:
            return False
        n_queries, n_routes = planned.agg(
            count("*"), zeroifnull(F.sum(size("blocks")))
        ).first()
        return n_routes > max(
            n_queries + self.cells.size.sum(),
            MIN_SWEEP_FRACTION * n_queries * self.cells.total_blocks,
        )

    def _route(self, planned: DataFrame, barred: DataFrame | None) -> DataFrame:
        """Explode each query to one row per required `block`, listing its excluded items in that block as `barred`."""
        routes = planned.withColumn("block", explode("blocks")).drop("blocks")
        if barred is None:
            return routes
        excluded_items = lookup_join(
            barred, self.entries.select("space", "item_id", "block"), "item_id"
        )
        exclusions = excluded_items.groupBy("query_id", "space", "block").agg(
            collect_set("item_id").alias("barred")
        )
        return routes.join(exclusions, ["query_id", "space", "block"], "left")

    def _plan(self, queries: DataFrame, effort: float | Column) -> DataFrame:
        """Add each query's minimum score (`floor`), minimum centroid similarity (`horizon`) and `blocks` to probe."""
        cells = self.cells
        min_score = (
            coalesce("floor", lit(NO_COSINE_THRESHOLD))
            if "floor" in queries.columns
            else lit(NO_COSINE_THRESHOLD)
        )
        queries = queries.select(
            "space", "query_id", "embedding", min_score.alias("floor")
        )
        if (
            cells.total_blocks == 1
            and not isinstance(effort, Column)
            and effort >= EXACT_EFFORT
        ):
            single_block = array(lit(0).cast("bigint"))
            return queries.select(
                "*",
                lit(NO_COSINE_THRESHOLD).alias("horizon"),
                single_block.alias("blocks"),
            )

        @arrow_udf("horizon double, blocks array<bigint>")
        def plan_probes(
            vectors: pa.Array, efforts: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            batch_size = rows_per_step(len(cells.size))
            batches = (
                slice(start, start + batch_size)
                for start in range(0, len(vectors), batch_size)
            )
            return pa.concat_arrays(
                [
                    cells.visits(vectors[batch], efforts[batch], min_scores[batch])
                    for batch in batches
                ]
            )

        planned = queries.withColumn(
            "visits", plan_probes("embedding", lit(effort), "floor")
        )
        return materialize(planned.select(*queries.columns, "visits.*"))


def find_nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    dimension: int,
    recall: float = 1.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Build an index over `items` and run one top-k search, either exact or tuned to the target `recall`."""
    index = VectorIndex.build(items, dimension, k, block_rows, exact_only=recall >= 1)
    return index.search(queries, k, index.effort_for(queries, k, recall))


def find_nearest_excluding_self(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    dimension: int,
    recall: float = 1.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Like `find_nearest`, but exclude self-matches for queries that are also items."""
    index = VectorIndex.build(
        items, dimension, k + 1, block_rows, exact_only=recall >= 1
    )
    return exclude_self_matches(
        index.search(
            queries, k + 1, index.effort_for(queries, k + 1, recall, ignore_self=True)
        ),
        k,
    )


def _lookup_by_cell(values: np.ndarray) -> Column:
    """Look up the value for each row's `cell`. Unlike a join, this costs nothing when the columns are pruned."""
    return expr(f"array({', '.join(map(str, values))})[cell]")


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k(hits, ["query_id"], [desc("score"), "item_id"], k)


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` items per distinct vector. Sorting by a 96-bit hash is far cheaper than by an array."""
    hashed = items.withColumns(
        {"_long_hash": xxhash64("embedding"), "_short_hash": F.hash("embedding")}
    )
    return top_k(hashed, ["_long_hash", "_short_hash", "space"], ["item_id"], k).select(
        *items.columns
    )
