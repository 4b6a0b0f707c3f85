from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import col, lit

from matinee.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from matinee.llm.hnsw import NO_NODE, HnswGraph
from matinee.llm.queries import embedding_groups
from matinee.operators.matrices import normalize_rows
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import bag


def generate_vectors_with_duplicates(n_rows, seed=0):
    """Generate random vectors with near-threshold pairs, exact and scaled duplicates, and a third of the rows in one cluster."""
    rng = np.random.default_rng(seed)
    n_pairs = n_rows // 10
    vectors = normalize_rows(rng.normal(size=(n_rows, 48)))
    noise = normalize_rows(rng.normal(size=vectors.shape))
    vectors[:n_pairs] = (
        vectors[n_pairs : 2 * n_pairs]
        + rng.uniform(0.25, 0.4, (n_pairs, 1)) * noise[:n_pairs]
    )
    vectors[-n_rows // 3 :] = vectors[-1] + 0.1 * noise[-n_rows // 3 :]
    vectors[3 * n_pairs : 3 * n_pairs + 50] = vectors[0]
    vectors[4 * n_pairs : 4 * n_pairs + 80] = vectors[1] * rng.uniform(0.5, 9, (80, 1))
    return vectors.astype(np.float32)


def test_near_duplicate_search_has_no_false_positives_and_high_recall(spark):
    vectors = generate_vectors_with_duplicates(3000)
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected_components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    result = find_near_duplicate_vectors(
        embeddings_df, settings=GraphSettings(shard_size=1000, first_beam=1)
    )
    ids, n_links, component_ids, is_representative = np.array(
        sorted(result.groups.collect())
    ).T

    assert (ids == np.arange(len(vectors))).all() and (
        is_representative == (ids == component_ids)
    ).all()
    assert (n_links <= adjacency.sum(axis=1)).all() and n_links.sum() % 2 == 0
    assert all(
        expected_components[i] == expected_components[component_ids[i]] for i in ids
    )
    assert (
        n_links.sum() >= 0.99 * adjacency.sum()
        and n_links[adjacency.sum(axis=1) == 1].mean() >= 0.97
    )
    audits = result.audits.collect()
    assert len(audits) == 6 and all(
        audit.n_found >= 0.97 * audit.n_true > 0 for audit in audits
    )
    assert 1 < max(audit.beam for audit in audits) < 500


def test_hnsw_layers_are_valid_and_wider_beam_improves_recall():
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.normal(size=(4000, 32))).astype(np.float32)
    graph = HnswGraph.build(vectors, degree=16, beam=16)
    assert [len(layer) for layer in graph.layers] == [4000, 500, 63, 8]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            neighbors = [neighbor for neighbor in row if neighbor != NO_NODE]
            assert (
                neighbors
                and node not in neighbors
                and len(set(neighbors)) == len(neighbors)
                and max(neighbors) < len(layer)
            )
    narrow_beam_hits, wide_beam_hits = (
        sum(len(nodes) for _, nodes in graph.within(vectors[::8], 0.99, beam))
        for beam in (1, 64)
    )
    assert narrow_beam_hits < 495 <= wide_beam_hits <= 500


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark, tmp_path):
    def make_unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    valid_rows = [
        (3, make_unit_vector(0)),
        (2, make_unit_vector(18)),
        (-1, make_unit_vector(36)),
        (4, make_unit_vector(55)),
        (5, make_unit_vector(0)),
        (6, [3e38, 0.0, 0.0]),
    ]
    invalid_rows = list(
        enumerate(
            [
                None,
                [],
                [0.0, 0.0],
                [0.0, 0.0],
                [None, 1.0],
                [math.nan, 1.0],
                [math.inf, 1.0],
            ],
            10,
        )
    )
    embeddings_df = spark.createDataFrame(
        [
            *valid_rows,
            *invalid_rows,
            valid_rows[0],
            (4, None),
            (None, make_unit_vector(1)),
        ],
        EMBEDDING_SCHEMA,
    )
    with_conflicting_columns(
        embeddings_df, "id", "node", "vector", "n_links", "kept"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(3, 3, -1), (2, 4, -1), (-1, 1, -1), (4, 0, 4), (5, 3, -1), (6, 3, -1)]
    expected += [(vec_id, 0, vec_id) for vec_id, _ in invalid_rows]
    assert bag(embedding_groups(spark, str(tmp_path))) == bag(
        (*row, row[0] == row[2], 1.0) for row in expected
    )


def test_handles_identical_vectors_and_empty_input(spark):
    duplicates_df = spark.range(500).select(
        col("id").alias("vec_id"), lit([1.0, 2.0]).alias("embedding")
    )
    assert bag(find_near_duplicate_vectors(duplicates_df).groups) == bag(
        (i, 499, 0, i == 0) for i in range(500)
    )
    assert find_near_duplicate_vectors(duplicates_df.limit(0)).groups.collect() == []
