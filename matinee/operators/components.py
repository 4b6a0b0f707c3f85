"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, identified by a representative node.

    Each iteration merges every node into the lowest-hash node it is connected to within a batch of edges.
    This shrinks the graph by a constant factor regardless of its diameter, and repeats until no edges remain.
    Only aggregations and joins that Spark can split are used, so a high-degree node's neighbours are never
    collected in one task. Self-loops and edges with a null endpoint are ignored.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_canonicalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, step=len(mappings)))
        edges = materialize(
            _canonicalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def union_edges(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges (`a`, `b`) to a local union-find forest in place. `root` maps each node to its set's lowest index."""
    while (disconnected := root[a] != root[b]).any():
        a, b = a[disconnected], b[disconnected]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root[:] = root[root]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    hashed = edges.select(
        "a",
        "b",
        *(xxhash64(lit(step), endpoint).alias(f"{endpoint}_draw") for endpoint in "ab"),
    )
    candidates = hashed.mapInArrow(
        _propose_representatives,
        hashed.drop("b_draw").toDF("node", "leader", "draw").schema,
    )
    return candidates.groupBy("node").agg(min_by("leader", "draw").alias("component"))


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([batch["a_draw"], batch["b_draw"]])
        order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(order)
        root = np.arange(len(order))
        union_edges(root, *np.argsort(order)[codes].reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(root), "draw": hashes[order][root]}
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
