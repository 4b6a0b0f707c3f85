"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two Words",
    "ÉCOLE İstanbul ǅ 𝒳😀 a\x0bb\x1cc\x00d",
    "12 34 !!",
    "a " * 50,
]
SYLLABLES = {
    "en": "th he in er an ing wh ly ble st",
    "de": "sch ein ung keit ü ä ver ch pf tz",
    "ru": "ст но ен ов ни ра ко ый ть же",
}


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns({name: lit("clash") for name in column_names})


def open_corpus_duckdb(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
        )
    return connection


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
