from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from matinee.llm.queries import simhash_groups
from matinee.llm.simhash import (
    PivotTable,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    find_candidate_cells,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    open_corpus_duckdb,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import bag, data_dir, get_executed_plan


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_duplicate_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, edges
        ).items()
    ]


def signed(number):
    return number - (number >> 63 << 64)


def test_simhash_groups_match_brute_force(spark):
    texts = dict(
        open_corpus_duckdb(data_dir("sf0.01"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_groups(texts)
    ]
    assert len({row[2] for row in expected}) < len(expected)
    assert bag(simhash_groups(spark, data_dir("sf0.01"))) == bag(expected)


def test_handles_edge_case_and_long_texts_with_conflicting_columns(spark):
    long_text = generate_text(120_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} and more",
        "y" * 600_000,
        f"one{' ' * 600_000}two",
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            create_documents_df(spark, texts), "id", "fingerprint", "component_id"
        )
    )
    assert bag(groups_df) == bag(
        (i, signed(fingerprint), component_id)
        for i, fingerprint, component_id in reference_duplicate_groups(
            dict(enumerate(texts))
        )
    )


@pytest.mark.parametrize(
    ("max_bits", "tile_rows"), [(2, 1024), (2, 8), (3, 16), (0, 8)]
)
def test_fingerprint_components_match_all_pairs_comparison(spark, max_bits, tile_rows):
    rng = random.Random(max_bits)
    fingerprints = {0, 3, 1 << 63}
    for bits in [range(64)] * 20 + [range(0, 30, 2)] * 3:
        fingerprint = rng.getrandbits(64)
        for _ in range(15 if len(bits) == 64 else 150):
            fingerprint ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
            fingerprints.add(fingerprint)
    expected_edges = [
        (signed(a), signed(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_bits
    ]
    nodes = list(map(signed, fingerprints))
    edges = link_fingerprints(
        spark.createDataFrame(zip(nodes), "fingerprint bigint"), max_bits, tile_rows
    ).collect()
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, expected_edges
    )


def test_oversized_cell_is_split_without_losing_near_duplicate_pairs(spark):
    bit_positions = [
        bits for n_bits in range(4) for bits in combinations(range(6, 64, 3), n_bits)
    ]
    fingerprints = [sum(1 << bit for bit in bits) for bits in bit_positions]
    assignments_df = spark.createDataFrame(
        [(signed(fingerprint), 0) for fingerprint in fingerprints],
        "fingerprint bigint, cell bigint",
    )
    rows = find_candidate_cells(assignments_df, max_bits=2, max_rows=200).collect()
    cells = defaultdict(set)
    for row in rows:
        cells[row.fingerprint % 2**64].add(row.cell)
    cell_sizes = Counter(row.cell for row in rows)
    assert all(row["count"] == cell_sizes[row.cell] <= 200 for row in rows) and len(
        rows
    ) < 9 * len(fingerprints)
    assert all(
        cells[a] & cells[b]
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 2
    )


def test_pivot_table_lower_bounds_hamming_distance_and_separates_dissimilar_fingerprints():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    pivot_distances = PivotTable(2).distances(fingerprints)
    lower_bounds = np.abs(pivot_distances[1:] - pivot_distances[:-1]).max(axis=1)
    assert (
        lower_bounds
        <= np.bitwise_count((fingerprints[1:] ^ fingerprints[:-1]).view(np.uint64))
    ).all()
    assert (lower_bounds > 2).mean() > 0.999
    assert len(np.unique(PivotTable(2).cells(fingerprints))) > 0.999 * 6 * len(
        fingerprints
    )


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(50, seed) for seed in range(3))
    documents_df = create_documents_df(
        spark, [a, a, a, a, b, c, c], [7, 7, None, 9, 7, None, None]
    )
    expected = [(7, 7), (7, 7), (None, 7), (9, 7), (7, 7), (None, None), (None, None)]
    assert bag(find_near_duplicate_groups(documents_df).drop("fingerprint")) == bag(
        expected
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents_df, "row_key", "component_id")
    )
    assert bag(deduplicated_df.select("doc_id", "text", "row_key")) == bag(
        [(7, a, "clash"), (7, b, "clash"), (None, c, "clash")]
    )


def test_deduplication_shuffles_texts_once(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_executed_plan(
        drop_near_duplicates(create_documents_df(spark, ["some text"]))
    )
    assert plan.partition("Scan ExistingRDD")[0].count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
