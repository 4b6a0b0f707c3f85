"""Near-duplicate vector detection by cosine similarity, using one HNSW graph per shard.

Identical vectors are deduplicated into one node. Nodes are hash-partitioned into shards of bounded size, so a large
cluster of near-duplicates is distributed evenly. Every node is then queried against every shard's graph, by tasks
that each load two shards. A task verifies and counts its links locally, and returns one row per linked node instead
of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.llm.batches import sizes_to_offsets
from matinee.llm.hnsw import LONG_RANGE_LINKS, NODES_PER_BATCH, HnswGraph, layer_sizes
from matinee.llm.vectors import is_finite, deduplicate_by_id, to_padded_matrix
from matinee.operators.components import connected_components, union_edges
from matinee.operators.joins import lookup_join
from matinee.operators.matrices import normalize_rows
from matinee.sources.scratch import materialize

# Graph search runs in single precision, so its threshold is lowered by this margin to allow for rounding error.
ROUNDING_MARGIN = 1e-4
# Groups are hash-partitioned, so several partitions per group are needed for most groups to get their own.
PARTITIONS_PER_GROUP = 4


@dataclass(frozen=True)
class GraphSettings:
    """Settings for shard size, graph construction and the recall audit that tunes the beam width.

    An audit compares graph search with brute force for up to `audit_queries` vectors, and doubles the beam width
    from `first_beam` until recall reaches `min_recall`. Each graph is audited with synthetic probes just inside the
    threshold, which are the hardest to match, and again with the vectors of each shard that queries it.
    """

    shard_size: int = 16_384
    degree: int = 32
    build_beam: int = 32
    first_beam: int = 4
    min_recall: float = 0.97
    audit_queries: int = 512


@dataclass(frozen=True)
class VectorGroups:
    """Near-duplicate groups and their recall audits.

    `groups` has one row per vector. `audits` has one row per shard pair, with the beam width (`beam`), the number
    of true links in the sample (`n_true`) and how many of them were found (`n_found`).
    """

    groups: DataFrame
    audits: DataFrame


def find_near_duplicate_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> VectorGroups:
    """Link vectors whose double-precision cosine similarity is at least `threshold`, and group them.

    Each id gets `n_links` (the uncapped number of directly linked vectors), `component_id` (the smallest id in its
    connected component) and `kept` (whether it is that id). There are no false positives; the audits measure recall.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and duplicate ids are reduced to one row with the smallest valid
    vector. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vector = col(vector_col)
    valid_vector = when(is_finite(vector) & exists(vector, lambda x: x != 0), vector)
    vectors_df = materialize(deduplicate_by_id(df, id_col, valid_vector))
    by_vector = vectors_df.filter(isnotnull("vector")).groupBy("vector")
    nodes_df = materialize(
        by_vector.agg(F.min("id").alias("node"), count("*").alias("weight"))
    )

    n_shards = max(1, -(-nodes_df.count() // settings.shard_size))
    graphs_df = materialize(_build_graphs(nodes_df, n_shards, threshold, settings))
    search_results_df = materialize(
        _search_graphs(graphs_df, n_shards, threshold, settings)
    )
    linked_df = search_results_df.select(inline("linked"))
    components_df = connected_components(
        linked_df.select(col("node").alias("a"), col("root").alias("b"))
    )
    link_counts_df = linked_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled_df = materialize(link_counts_df.join(components_df, "node"))
    min_ids_df = labelled_df.groupBy("component").agg(F.min("node").alias("smallest"))

    id_to_node_df = lookup_join(vectors_df, nodes_df, "vector", "left").drop("vector")
    component_id = coalesce("smallest", "node", "id")
    groups_df = lookup_join(
        id_to_node_df, lookup_join(labelled_df, min_ids_df, "component"), "node", "left"
    ).select(
        col("id").alias(id_col),
        (zeroifnull("n_links") + zeroifnull(col("weight") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
    )
    return VectorGroups(groups_df, search_results_df.drop("linked"))


def _build_graphs(
    nodes_df: DataFrame, n_shards: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Build one graph per shard, adding each node's `shard`, `position`, `links` on all layers and shard `beam`."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        rng = np.random.default_rng(shard["shard"][0].as_py())
        shard = shard.sort_by("node").take(rng.permutation(shard.num_rows))
        vectors = normalize_rows(_rescale_vectors(shard["vector"])).astype(np.float32)
        graph = HnswGraph.build(vectors, settings.degree, settings.build_beam)
        probes = _generate_probes(
            vectors[rng.permutation(len(vectors))[: settings.audit_queries]],
            threshold,
            rng,
        )
        beam = _tune_beam_width(
            graph, probes, threshold, settings.first_beam, settings.min_recall
        )[0]
        node_idx = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
        links = np.concatenate(graph.layers)[np.argsort(node_idx, kind="stable")]
        offsets = pa.array(
            sizes_to_offsets(np.bincount(node_idx) * links.shape[1]), pa.int32()
        )
        new_cols = [
            np.arange(len(vectors)),
            pa.ListArray.from_arrays(offsets, links.ravel()),
            np.full(len(vectors), beam),
        ]
        return pa.table(
            [*shard.columns, *new_cols],
            [*shard.column_names, "position", "links", "beam"],
        )

    sharded_df = nodes_df.withColumn("shard", pmod(xxhash64("node"), lit(n_shards)))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in sharded_df.dtypes)
    by_shard = sharded_df.repartition(
        _n_partitions(nodes_df, n_shards), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(
        build_shard_graph, f"{schema}, position bigint, links array<int>, beam bigint"
    )


def _search_graphs(
    graphs_df: DataFrame, n_shards: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per shard pair, including self-pairs, with its recall audit and its `linked` nodes."""

    def search_pair(pair_table: pa.Table) -> pa.Table:
        return _ShardPair(pair_table, threshold, settings).link()

    replicated_df = graphs_df.withColumn(
        "other", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    paired_df = replicated_df.withColumn(
        "pair", least("shard", "other") * n_shards + greatest("shard", "other")
    ).drop("other")
    by_pair = paired_df.repartition(
        _n_partitions(graphs_df, n_shards * (n_shards + 1) // 2), "pair"
    ).groupBy("pair")
    audit_schema = "shards array<bigint>, beam bigint, n_true bigint, n_found bigint"
    return by_pair.applyInArrow(
        search_pair,
        f"{audit_schema}, linked array<struct<node: bigint, n_links: bigint, root: bigint>>",
    )


def _n_partitions(df: DataFrame, n_groups: int) -> int:
    """Return an explicit partition count, because AQE sizes partitions by bytes and shards are small but CPU-heavy."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        PARTITIONS_PER_GROUP * n_groups,
        max(PARTITIONS_PER_GROUP * cores, shuffle_partitions),
    )


class _ShardPair:
    """The consecutively indexed nodes of two shards, or of one shard paired with itself."""

    def __init__(self, rows: pa.Table, threshold: float, settings: GraphSettings):
        self.rows = rows.sort_by([("shard", "ascending"), ("position", "ascending")])
        self.threshold = threshold
        self.settings = settings
        self.shards, sizes = np.unique(self.rows["shard"], return_counts=True)
        self.low = slice(0, sizes[0])
        self.high = slice(rows.num_rows - sizes[-1], rows.num_rows)
        self.exact = _rescale_vectors(self.rows["vector"])
        self.squares = np.square(self.exact).sum(axis=1)
        self.units = normalize_rows(self.exact).astype(np.float32)
        # Bitset of seen node pairs, so that a link found in both directions is counted once.
        self.known = np.zeros(sizes[0] * sizes[-1] // 8 + 1, np.uint8)

    def link(self) -> pa.Table:
        """Query each shard's graph with all vectors of the other shard."""
        weights = self.rows["weight"].to_numpy()
        ids = self.rows["node"].to_numpy()
        n_links = np.zeros_like(weights)
        root = np.arange(len(weights))
        audits = []
        for query_shard, graph_shard in [(self.low, self.high), (self.high, self.low)][
            : len(self.shards)
        ]:
            graph = self._graph(graph_shard)
            queries = self.units[query_shard]
            sample = queries[:: -(-len(queries) // self.settings.audit_queries)]
            beam = self.rows["beam"][graph_shard.start].as_py()
            audits.append(
                _tune_beam_width(
                    graph, sample, self.threshold, beam, self.settings.min_recall
                )
            )
            for query_idx, node_idx in _find_candidates(
                graph, queries, self.threshold, audits[-1][0]
            ):
                a, b = self._verified(
                    *self._unknown(
                        query_idx + query_shard.start, node_idx + graph_shard.start
                    )
                )
                np.add.at(n_links, a, weights[b])
                np.add.at(n_links, b, weights[a])
                union_edges(root, a, b)
        nodes = pa.StructArray.from_arrays(
            [ids, n_links, ids[root]], ["node", "n_links", "root"]
        ).filter(n_links > 0)
        beams, n_true, n_found = zip(*audits)
        audit = {
            "shards": [self.shards],
            "beam": [max(beams)],
            "n_true": [sum(n_true)],
            "n_found": [sum(n_found)],
        }
        return pa.table(
            audit | {"linked": pa.ListArray.from_arrays([0, len(nodes)], nodes)}
        )

    def _graph(self, shard: slice) -> HnswGraph:
        links = self.rows["links"][shard]
        width = self.settings.degree + LONG_RANGE_LINKS
        all_layers = pc.list_flatten(links).to_numpy().reshape(-1, width)
        offsets = sizes_to_offsets(pc.list_value_length(links).to_numpy()) // width
        sizes = layer_sizes(len(links), self.settings.degree)
        return HnswGraph(
            self.units[shard],
            [all_layers[offsets[:size] + level] for level, size in enumerate(sizes)],
        )

    def _unknown(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of distinct nodes not yet seen in either order, and mark them as seen."""
        width = self.high.stop - self.high.start
        pair_keys = np.minimum(a, b) * width + np.maximum(a, b) - self.high.start
        pair_keys = np.unique(pair_keys[a != b])
        pair_keys = pair_keys[self.known[pair_keys >> 3] >> (pair_keys & 7) & 1 == 0]
        np.add.at(self.known, pair_keys >> 3, (1 << (pair_keys & 7)).astype(np.uint8))
        return pair_keys // width, pair_keys % width + self.high.start

    def _verified(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = np.einsum("ij,ij->i", self.exact[a], self.exact[b]) / np.sqrt(
            self.squares[a] * self.squares[b]
        )
        return a[cosines >= self.threshold], b[cosines >= self.threshold]


def _rescale_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines stay bit-identical."""
    matrix = to_padded_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _generate_probes(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate one random probe per unit vector, with the given cosine similarity to that vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal).astype(
        np.float32
    )


def _find_candidates(
    graph: HnswGraph, queries: np.ndarray, threshold: float, beam: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(queries), NODES_PER_BATCH):
        for query_idx, node_idx in graph.within(
            queries[start : start + NODES_PER_BATCH], threshold - ROUNDING_MARGIN, beam
        ):
            yield query_idx + start, node_idx


def _tune_beam_width(
    graph: HnswGraph, sample: np.ndarray, threshold: float, beam: int, min_recall: float
) -> tuple[int, ...]:
    """Double `beam` until recall on the sample reaches `min_recall`, and return it with the true and found link counts.

    Both overall recall and mean per-query recall must pass, or one large cluster would mask missed isolated pairs.
    """
    ground_truth = sample @ graph.vectors.T >= threshold - ROUNDING_MARGIN / 2
    n_true = ground_truth.sum(axis=1)
    while True:
        n_found = np.zeros_like(n_true)
        for query_idx, node_idx in _find_candidates(graph, sample, threshold, beam):
            n_found += np.bincount(
                query_idx[ground_truth[query_idx, node_idx]], minlength=len(sample)
            )
        recalls = n_found[n_true > 0] / n_true[n_true > 0]
        passed = (
            n_found.sum() >= min_recall * n_true.sum()
            and recalls.sum() >= min_recall * len(recalls)
        )
        if passed or beam >= len(graph.vectors):
            return beam, int(n_true.sum()), int(n_found.sum())
        beam *= 2
