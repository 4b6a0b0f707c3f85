from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from matinee.operators import blocks, sweep, vector_index
from matinee.operators.cells import VoronoiCells
from matinee.operators.matrices import to_list_array, normalize_rows
from matinee.operators.vector_index import (
    VectorIndex,
    find_nearest,
    find_nearest_excluding_self,
)
from matinee.operators.vector_scoring import _excluded_pairs, score_block
from matinee.plans.retrieval.approximate import measure_recall
from tests.support import bag, count_scanned_rows, collect_stage_metrics

DIMENSION = 8
SMALL_BLOCK_ROWS = 40
# Keep references to the memory pools, since Arrow buffers must not outlive their pool.
TRACKED_MEMORY_POOLS = []


def generate_clustered_vectors(n: int, seed: int) -> np.ndarray:
    """Generate vectors around a few centroids. A third are exact duplicates, and some differ only in scale."""
    centroids = np.random.default_rng(0).normal(size=(6, DIMENSION))
    rng = np.random.default_rng(seed)
    vectors = centroids[rng.integers(6, size=n)] + 0.4 * rng.normal(size=(n, DIMENSION))
    vectors[::3] = centroids[0]
    vectors[1::20] = centroids[1] * rng.uniform(0.5, 9, size=(len(vectors[1::20]), 1))
    return vectors.astype(np.float32)


ITEMS = [
    ("rare" if n in (1, 2) else "main", str(n), vector.tolist())
    for n, vector in enumerate(generate_clustered_vectors(600, 1))
]
QUERIES = [
    ({5: "rare", 7: "unknown"}.get(n, "main"), n, vector.tolist())
    for n, vector in enumerate(generate_clustered_vectors(150, 2))
]


def brute_force_topk(queries, items, k, is_allowed=lambda query_id, item_id: True):
    matrix = normalize_rows(np.array([vector for *_, vector in items]))
    hits = []
    for space, query_id, vector in queries:
        scores = (matrix @ normalize_rows(np.array([vector]))[0]).round(6).tolist()
        candidates = sorted(
            (-score, item_id)
            for score, (item_space, item_id, _) in zip(scores, items)
            if item_space == space and is_allowed(query_id, item_id)
        )
        hits += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(candidates[:k], 1)
        ]
    return hits


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(
        ITEMS, "space string, item_id string, embedding array<float>"
    )


@pytest.fixture(scope="module")
def queries(spark):
    return spark.createDataFrame(
        QUERIES, "space string, query_id bigint, embedding array<float>"
    )


@pytest.fixture(scope="module")
def index(items):
    return VectorIndex.build(items, DIMENSION, block_rows=SMALL_BLOCK_ROWS)


@pytest.mark.parametrize("block_rows", [SMALL_BLOCK_ROWS, 10_000])
def test_exact_search_equals_brute_force(queries, items, block_rows):
    assert bag(
        find_nearest(queries, items, 4, DIMENSION, block_rows=block_rows)
    ) == bag(brute_force_topk(QUERIES, ITEMS, 4))


@pytest.mark.parametrize("max_broadcast_blocks", [1, 100])
def test_splitting_hot_block_queries_across_lanes_preserves_results(
    queries, items, monkeypatch, max_broadcast_blocks
):
    monkeypatch.setattr(vector_index, "LANE_VALUES", 10 * DIMENSION)
    monkeypatch.setattr(blocks, "MAX_BROADCAST_BLOCKS", max_broadcast_blocks)
    assert bag(find_nearest(queries, items, 4, DIMENSION)) == bag(
        brute_force_topk(QUERIES, ITEMS, 4)
    )


def test_excludes_self_matches(items):
    hits = find_nearest_excluding_self(
        items.withColumnRenamed("item_id", "query_id"),
        items,
        3,
        DIMENSION,
        block_rows=SMALL_BLOCK_ROWS,
    )
    assert bag(hits) == bag(
        brute_force_topk(ITEMS, ITEMS, 3, lambda query_id, item_id: query_id != item_id)
    )


def test_skewed_cell_is_split_across_blocks(index):
    block_sizes = [
        row["count"] for row in index.entries.groupBy("block").count().collect()
    ]
    assert sum(block_sizes) == len(ITEMS)
    assert index.cells.n_blocks.max() >= 5
    assert max(block_sizes) < 2 * SMALL_BLOCK_ROWS


def test_excluded_pairs_are_never_returned(spark, index, queries):
    excluded = {
        (query_id, item_id)
        for query_id, rank, item_id, _ in brute_force_topk(QUERIES, ITEMS, 30)
        if rank != 2
    }
    excluded |= {(0, item_id) for _, item_id, _ in ITEMS[5:]}
    hits = index.search(
        queries,
        4,
        barred=spark.createDataFrame(list(excluded), "query_id bigint, item_id string"),
    )
    assert bag(hits) == bag(
        brute_force_topk(QUERIES, ITEMS, 4, lambda *pair: pair not in excluded)
    )


def test_low_effort_search_still_returns_k_hits(index, queries):
    hits = index.search(queries, 20, effort=0.0).select("query_id", "rank")
    assert bag(hits) == bag(hit[:2] for hit in brute_force_topk(QUERIES, ITEMS, 20))


def test_tuned_effort_meets_target_recall_without_exhaustive_search(index, queries):
    effort = index.effort_for(queries, 4, 0.95)
    kth_scores = {
        query_id: score for query_id, _, _, score in brute_force_topk(QUERIES, ITEMS, 4)
    }
    assert effort < 0.6
    assert (
        np.mean(
            [
                hit.score >= kth_scores[hit.query_id]
                for hit in index.search(queries, 4, effort).collect()
            ]
        )
        >= 0.95
    )


def test_probe_filters_scores_below_floor(index, queries):
    hits = index.probe(queries.withColumn("floor", lit(0.97)), 4, 1.0).drop("cell")
    assert bag(hits) == bag(
        hit for hit in brute_force_topk(QUERIES, ITEMS, 4) if hit[3] >= 0.97
    )


def test_save_and_load_preserves_search_results(index, queries, warehouse):
    index.save(warehouse, "store.index")
    assert bag(
        VectorIndex.load(warehouse, "store.index").search(queries, 4, 0.1)
    ) == bag(index.search(queries, 4, 0.1))


def test_single_query_scans_only_probed_blocks_of_saved_index(
    index, queries, warehouse, configure
):
    index.save(warehouse, "store.index")
    loaded_index = VectorIndex.load(warehouse, "store.index")
    configure({"spark.sql.adaptive.enabled": "false"})
    hits = loaded_index.probe(queries.filter("query_id = 2"), 4, 0.05)
    assert 0 < count_scanned_rows(hits) < len(ITEMS) / 4
    fetched_df = loaded_index.fetch(hits)
    assert (
        0 < count_scanned_rows(fetched_df) < len(ITEMS) / 4 and fetched_df.count() == 4
    )


def test_index_is_independent_of_input_partitioning(index, items):
    rebuilt_index = VectorIndex.build(
        items.repartition(5), DIMENSION, block_rows=SMALL_BLOCK_ROWS
    )
    assert bag(rebuilt_index.entries) == bag(index.entries)


def test_search_rejects_k_above_max_k(items, queries):
    with pytest.raises(ValueError, match="at most 2"):
        VectorIndex.build(items, DIMENSION, max_k=2).search(queries, 3)


def test_empty_cells_do_not_share_blocks_with_skewed_cell():
    cells = VoronoiCells.pack(np.eye(4), np.array([25, 0, 4, 6]), np.zeros(4), 10)
    assert cells.n_blocks.tolist() == [3, 1, 1, 1]
    assert cells.first_block.tolist() == [0, 3, 3, 3]


def test_full_scan_queries_are_not_replicated_per_block(spark, monkeypatch, configure):
    vectors = (
        np.random.default_rng(3).normal(size=(900, 64)).astype(np.float32).tolist()
    )
    vectors[:5] = [vectors[5]] * 5
    rows = [("main", i, vector) for i, vector in enumerate(vectors)]
    vectors_df = spark.createDataFrame(
        rows, "space string, item_id int, embedding array<float>"
    )
    unclustered_index = VectorIndex.build(
        vectors_df.filter("item_id >= 300"), 64, block_rows=20
    )
    queries_df = vectors_df.filter("item_id < 300").withColumnRenamed(
        "item_id", "query_id"
    )
    monkeypatch.setattr(vector_index, "LANE_VALUES", 50 * 64)
    configure({"spark.sql.files.minPartitionNum": "3"})
    hits, metrics = collect_stage_metrics(
        spark, lambda: bag(unclustered_index.probe(queries_df, 2).drop("cell"))
    )
    assert hits == bag(brute_force_topk(rows[:300], rows[300:], 2))
    assert metrics["shuffled_bytes"] < 4 * np.float32(vectors).nbytes


def test_recall_trials_return_only_true_positives(index, queries, monkeypatch):
    original_probe = VectorIndex.probe
    probe_results = []

    def spy_probe(*args, **kwargs):
        probe_results.append(original_probe(*args, **kwargs))
        return probe_results[-1]

    monkeypatch.setattr(VectorIndex, "probe", spy_probe)
    low_effort, full_effort = (
        measure_recall(index, queries, [1, 100]).orderBy("effort_pct").collect()
    )
    assert low_effort.recall < full_effort.recall == 1
    assert probe_results[-1].count() == round(
        (low_effort.recall + 1) * full_effort.n_exact
    )


def test_scoring_does_not_copy_block_to_float64():
    vectors = np.random.default_rng(4).standard_normal((20_000, 128), dtype=np.float32)
    block = pa.table(
        {
            "item_id": np.arange(20_000)[::-1],
            "embedding": to_list_array(vectors),
            "cell": [0] * 20_000,
        }
    )
    routed_queries = pa.table(
        {
            "query_id": [0],
            "embedding": to_list_array(vectors[:1]),
            "floor": [-2.0],
            "horizon": [-2.0],
        }
    )
    tracemalloc.start()
    try:
        hits = score_block(
            routed_queries, block, VoronoiCells.single(128, 20_000), 1, 1.0
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [column.to_pylist() for column in hits] == [[0], [19_999], [1.0], [0]]
    assert peak_bytes < vectors.nbytes


def test_to_save_index_is_built_and_tuned_without_materializing_items(
    spark, index, items, queries
):
    built_index, build_metrics = collect_stage_metrics(
        spark,
        lambda: VectorIndex.build(
            items, DIMENSION, block_rows=SMALL_BLOCK_ROWS, to_save=True
        ),
    )
    sample_queries = queries.filter("query_id < 6")
    effort, tuning_metrics = collect_stage_metrics(
        spark, lambda: built_index.effort_for(sample_queries, 4, 0.95)
    )
    assert build_metrics["written_rows"] == 0 and tuning_metrics["shuffled_rows"] < len(
        ITEMS
    )
    assert bag(built_index.entries) == bag(
        index.entries
    ) and effort == index.effort_for(sample_queries, 4, 0.95)


def make_unclustered_dataset(spark, n_queries, n_items):
    """Return unclustered query and item DataFrames, plus the expected top-2 hits for each query."""
    vectors = (
        np.random.default_rng(6)
        .normal(size=(n_queries + n_items, 64))
        .astype(np.float32)
        .tolist()
    )
    rows = [
        ("main" if i % 9 else "rare", i, vector) for i, vector in enumerate(vectors)
    ]
    queries_df = spark.createDataFrame(
        rows[:n_queries], "space string, query_id int, embedding array<float>"
    )
    items_df = spark.createDataFrame(
        rows[n_queries:], "space string, item_id int, embedding array<float>"
    )
    return (
        queries_df,
        items_df,
        bag(brute_force_topk(rows[:n_queries], rows[n_queries:], 2)),
    )


def test_full_scan_of_saved_index_does_not_shuffle_item_vectors(
    spark, warehouse, configure
):
    queries_df, items_df, expected = make_unclustered_dataset(spark, 200, 3000)
    VectorIndex.build(items_df, 64, block_rows=150).save(warehouse, "store.index")
    loaded_index = VectorIndex.load(warehouse, "store.index")
    configure(
        {
            "spark.sql.files.minPartitionNum": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
        }
    )
    hits, metrics = collect_stage_metrics(
        spark, lambda: bag(loaded_index.probe(queries_df, 2).drop("cell"))
    )
    assert hits == expected
    assert metrics["shuffled_bytes"] < 3000 * 64 * 4


def test_partial_block_returns_no_hits_from_unprobed_cells():
    cells = VoronoiCells.pack(np.eye(2), np.array([1, 1]), np.zeros(2), 10)
    partial_block = pa.table({"item_id": [1], "embedding": [[0.0, 1.0]], "cell": [1]})
    routed_queries = pa.table(
        {
            "query_id": [0, 1],
            "embedding": [[1.0, 0.0]] * 2,
            "floor": [-2.0] * 2,
            "horizon": [1.0, 0.0],
        }
    )
    assert score_block(routed_queries, partial_block, cells, 1, 1.0, is_piece=True)[
        0
    ].to_pylist() == [1]


def test_full_scan_shuffle_does_not_grow_with_index_file_count(
    spark, monkeypatch, configure
):
    queries_df, items_df, expected = make_unclustered_dataset(spark, 300, 600)
    unclustered_index = VectorIndex.build(items_df, 64, block_rows=20)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    hits, metrics = collect_stage_metrics(
        spark, lambda: bag(unclustered_index.probe(queries_df, 2).drop("cell"))
    )
    assert hits == expected
    assert metrics["shuffled_rows"] < 10 * len(expected)


def test_serialized_blocks_are_reused_until_saved_index_changes(spark, warehouse):
    queries_df, items_df, expected = make_unclustered_dataset(spark, 100, 600)

    def search():
        return bag(
            VectorIndex.load(warehouse, "store.index", "store.blocks")
            .probe(queries_df, 2)
            .drop("cell")
        )

    built_index = VectorIndex.build(items_df, 64, block_rows=50)
    replace(built_index, entries=built_index.entries.filter("item_id % 2 = 0")).save(
        warehouse, "store.index"
    )
    assert search() != expected
    built_index.save(warehouse, "store.index")
    assert search() == expected
    hits, metrics = collect_stage_metrics(spark, search)
    assert hits == expected and warehouse.marker("store.blocks").number == 2
    assert metrics["written_bytes"] < 600 * 64 * 4


def test_scoring_full_lane_does_not_copy_all_queries():
    vectors = np.random.default_rng(8).standard_normal((65_536, 32), dtype=np.float32)
    block = pa.table(
        {
            "item_id": np.arange(50),
            "embedding": to_list_array(vectors[:50]),
            "cell": [0] * 50,
        }
    )
    thresholds = {name: np.full(len(vectors), -2.0) for name in ("floor", "horizon")}
    routed_queries = pa.table(
        {
            "query_id": np.arange(len(vectors)),
            "embedding": to_list_array(vectors),
            **thresholds,
        }
    )
    tracemalloc.start()
    try:
        query_ids, item_ids, _, _ = score_block(
            routed_queries, block, VoronoiCells.single(32, 50), 1, 1.0
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    nearest_item_ids = (unit_vectors @ unit_vectors[:50].T).round(6).argmax(axis=1)
    assert sorted(zip(query_ids.to_pylist(), item_ids.to_pylist())) == list(
        enumerate(nearest_item_ids)
    )
    assert peak_bytes < 1.5 * vectors.nbytes


def measure_peak_arrow_memory(action):
    """Run `action` and return its result and peak Arrow memory usage in bytes."""
    original_pool = pa.default_memory_pool()
    TRACKED_MEMORY_POOLS.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(TRACKED_MEMORY_POOLS[-1])
    try:
        return action(), TRACKED_MEMORY_POOLS[-1].max_memory()
    finally:
        pa.set_memory_pool(original_pool)


def test_serialization_does_not_copy_entire_block():
    vectors = (
        np.random.default_rng(9).integers(4, size=(100_000, 32)).astype(np.float32)
    )
    block = pa.concat_tables(
        pa.table({"embedding": to_list_array(chunk)}) for chunk in np.split(vectors, 10)
    )
    serialized, peak_bytes = measure_peak_arrow_memory(
        lambda: sweep._serialize_rows(block)
    )
    assert sweep._deserialize_rows(serialized[0]) == block
    assert peak_bytes < vectors.nbytes


def test_excluded_pair_lookup_does_not_hash_entire_block():
    block = pa.table({"item_id": [str(item_id) for item_id in range(200_000)]})
    routed_queries = pa.table({"barred": [["7", "199999"], None, ["7"]]})
    pairs, peak_bytes = measure_peak_arrow_memory(
        lambda: _excluded_pairs(routed_queries, block)
    )
    assert pairs.tolist() == [[0, 0, 2], [7, 199_999, 7]]
    assert peak_bytes < block.nbytes / 4
