from __future__ import annotations

import json
import re

import numpy as np
import pytest
from matinee.operators.matrices import normalize_rows
from matinee.plans.catalog.films import FILM_TABLE, merge_sources, movies_info
from matinee.plans.retrieval import approximate, documents, vectors
from tests.awkward import vector
from tests.support import at, bag, fetch, create_source_df


def fetch_unit_vectors(connection, statement_name):
    return {
        key: normalize_rows(np.array([embedding]))[0]
        for key, _, embedding in fetch(connection, f"FROM ${{{statement_name}}}")
    }


@pytest.mark.parametrize(
    ("n_words", "sizes"),
    [
        (0, []),
        (1, [1]),
        (64, [64]),
        (65, [64, 17]),
        (112, [64, 64]),
        (113, [64, 64, 17]),
    ],
)
def test_chunking_stops_once_end_of_text_is_reached(spark, n_words, sizes):
    storylines_df = spark.createDataFrame(
        [("1", " w\n" * n_words)], "movie_id string, storyline string"
    )
    assert [
        row.n_words
        for row in documents.chunk_storylines(storylines_df)
        .orderBy("chunk_index")
        .collect()
    ] == sizes


def test_approximate_neighbours_meet_recall_at_10_target(data, sql):
    reference_query = """
        SELECT a.movie_id, row_number() OVER (PARTITION BY a.movie_id ORDER BY cosine DESC) AS rank, b.movie_id, cosine
        FROM ${usable_film_vectors} a JOIN ${usable_film_vectors} b USING (embedder_id),
             LATERAL (SELECT round(list_cosine_similarity(a.vector, b.vector), 6) AS cosine)
        WHERE a.movie_id <> b.movie_id QUALIFY rank <= 10 ORDER BY rank
    """
    exact_hits = fetch(sql, reference_query)
    hits = approximate.movie_neighbours(data.spark, data.folder).collect()
    cutoff_scores = {row[0]: row[3] for row in exact_hits}
    assert bag(hit[:2] for hit in hits) == bag(row[:2] for row in exact_hits)
    assert all(hit.movie_id != hit.neighbour_id for hit in hits)
    assert np.mean([hit.score >= cutoff_scores[hit.movie_id] for hit in hits]) >= 0.9


@pytest.mark.parametrize("block_rows", [50, 10_000])
def test_reused_answers_come_from_earlier_near_duplicate_questions(spark, block_rows):
    rng = np.random.default_rng(5)
    embeddings = normalize_rows(rng.normal(size=(60, 32)))[rng.integers(60, size=600)]
    embeddings += 0.035 * rng.normal(size=(600, 32))
    embeddings[::3] = embeddings[0]
    embeddings, minutes = (
        embeddings.astype(np.float32),
        rng.integers(50, size=600).tolist(),
    )
    rows = [
        (n, None, at(minutes[n]), None, "emb-b", embeddings[n].tolist(), None)
        for n in range(600)
    ]
    rows += [
        (600, None, at(0), None, "emb-b", vector(), None),
        (601, None, at(99), None, "emb-a", embeddings[0].tolist(), None),
    ]
    results = approximate.find_earlier_near_duplicates(
        create_source_df(spark, "questions", rows), block_rows=block_rows
    ).collect()

    unit_vectors = normalize_rows(embeddings.astype(float))
    sort_keys = np.array(minutes) * 1000 + np.arange(600)
    similarities = (unit_vectors @ unit_vectors.T).round(6)
    is_valid_source = (similarities >= 0.95) & (sort_keys[None, :] < sort_keys[:, None])
    matches = [row for row in results if row.source_id is not None]
    assert sorted(row.query_id for row in results) == [*range(600), 601]
    assert all(
        is_valid_source[query_id, source_id]
        and score == similarities[query_id, source_id]
        for query_id, source_id, score in matches
    )
    assert len(matches) >= 0.9 * is_valid_source.any(axis=1).sum()
    assert sum(row.query_id % 3 == 0 for row in matches) >= 199
