from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from matinee.llm import pivot_search
from matinee.llm.pivot_search import PivotIndex, quantise
from matinee.llm.queries import highest_inner_products
from matinee.operators.blocks import search_blocks
from matinee.statements import load_statement
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    open_corpus_duckdb,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, bag, data_dir


def search(embeddings_df, queries_df, k=10, ring_size=16_384):
    vector_col = quantise(col("embedding"))
    return PivotIndex.build(embeddings_df, "vec_id", vector_col, ring_size).search(
        queries_df, "vec_id", vector_col, k
    )


def brute_force_topk(vectors, query_ids, k):
    quantised = {
        vec_id: [math.floor(1024 * float(np.float32(x))) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        inner_products = {
            vec_id: sum(a * b for a, b in zip(quantised[query_id], quantised[vec_id]))
            for vec_id in quantised
            if vec_id != query_id
        }
        ranked = sorted(
            (max(min(-product, 2**63 - 1), 1 - 2**63), vec_id)
            for vec_id, product in inner_products.items()
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_report_matches_reference_sql(spark):
    corpus_dir = data_dir("sf0.1")
    assert_same_rows(
        highest_inner_products(spark, corpus_dir),
        open_corpus_duckdb(corpus_dir),
        load_statement("highest_inner_products"),
    )


def test_small_rings_match_brute_force_with_varying_norms_duplicates_and_ties(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 5)) * rng.lognormal(size=(600, 1))
    vectors[::3], vectors[1::10] = vectors[0], rng.integers(-1, 2, (60, 5))
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    hits_df = search(
        embeddings_df, embeddings_df.filter("vec_id % 7 = 0"), ring_size=24
    )
    assert bag(hits_df) == bag(
        brute_force_topk(dict(enumerate(vectors)), range(0, 600, 7), 10)
    )


def test_bounds_prune_most_rings_for_clustered_vectors(spark, monkeypatch):
    angles = np.random.default_rng(1).uniform(0, 2 * np.pi, 3000)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    probes_per_ring = []

    def search_blocks_spy(routes_df, entries_df, *args):
        probes_per_ring.append(
            routes_df.count() / entries_df.select("pivot", "ring").distinct().count()
        )
        return search_blocks(routes_df, entries_df, *args)

    monkeypatch.setattr(pivot_search, "search_blocks", search_blocks_spy)
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    hits_df = search(
        embeddings_df, embeddings_df.filter("vec_id < 50"), k=3, ring_size=50
    )
    assert bag(hits_df) == bag(brute_force_topk(dict(enumerate(vectors)), range(50), 3))
    assert sum(probes_per_ring) / 50 < 0.2


@pytest.mark.parametrize("large", [1e6, 1e12])
def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark, large):
    valid_vectors = {
        0: [1.0, 2.0],
        -5: [0.0, 0.0],
        2: [],
        3: [-1.0, 0.5, 9.0],
        4: [large, 0.37],
        5: [large, -0.11],
    }
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (0, [1.0, 2.0]),
        (0, [7.0, 7.0]),
        (0, None),
        (None, [5.0, 5.0]),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA),
        "id",
        "vector",
        "rank",
        "score",
        "pivot",
    )
    assert bag(search(embeddings_df, embeddings_df)) == bag(
        brute_force_topk(valid_vectors, valid_vectors, 10)
    )


def test_empty_index_or_queries_return_no_hits(spark):
    single_row_df = spark.createDataFrame([(1, [1.0])], EMBEDDING_SCHEMA)
    assert (
        search(single_row_df.limit(0), single_row_df).collect()
        == search(single_row_df, single_row_df.limit(0)).collect()
        == []
    )
