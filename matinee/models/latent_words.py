"""A text embedder trained on a corpus with latent semantic analysis (Deerwester et al., 1990)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from matinee.functions.text import words
from matinee.operators.joins import lookup_join
from matinee.operators.matrices import to_list_array, to_matrix, normalize_rows
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

N_HASH_BUCKETS = 1 << 15
DIMENSION = 64
PASSES = 3


@dataclass(frozen=True, eq=False)
class LatentWordEmbedder:
    """Embeds a text by projecting its TF-IDF vector onto `basis`. `rarity` holds the IDF weights.

    Terms are hashed into a fixed number of buckets, so no term is dropped and the model size is constant.
    """

    rarity: np.ndarray
    basis: np.ndarray

    @property
    def name(self) -> str:
        return f"latent-words-{hashlib.sha256(self.basis.tobytes()).hexdigest()[:12]}"

    @property
    def dimension(self) -> int:
        return self.basis.shape[1]

    @classmethod
    def fit(
        cls,
        term_counts: DataFrame,
        key: str,
        dimension: int = DIMENSION,
        n_buckets: int = N_HASH_BUCKETS,
        seed: int = 0,
    ) -> LatentWordEmbedder:
        """Fit the model on `term_counts`, which has one row per document (`key`) and `term`, with its `count`.

        The basis is computed by subspace iteration (Halko, Martinsson and Tropp, 2011). In each iteration, tasks
        multiply it by their partition of the corpus, and only the summed result is collected to the driver.
        """
        bags = materialize(_build_bags_of_words(term_counts, key, n_buckets))
        bucket_counts = (
            bags.select(explode("bag.slot")).groupBy("col").count().toArrow()
        )
        doc_freq = np.bincount(
            bucket_counts[0].to_numpy(), bucket_counts[1].to_numpy(), n_buckets
        )
        idf = np.log1p(max(bags.count(), 1) / doc_freq.clip(1))
        basis = np.random.default_rng(seed).standard_normal(
            (n_buckets, dimension), np.float32
        )
        for _ in range(PASSES):
            basis = _orthonormalize(_multiply_by_cooccurrence(bags, idf, basis)).astype(
                np.float32
            )
        return cls(idf, basis)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> LatentWordEmbedder:
        table = warehouse.read(name).toArrow().sort_by("slot")
        basis = to_matrix(table["vector"], len(table["vector"][0]))
        return cls(table["rarity"].to_numpy(), basis.astype(np.float32))

    def save(self, warehouse: Warehouse, name: str) -> None:
        table = pa.table(
            {
                "slot": np.arange(len(self.rarity)),
                "rarity": self.rarity,
                "vector": to_list_array(self.basis),
            }
        )
        warehouse.overwrite(name, warehouse.spark.createDataFrame(table))

    def embed_counts(
        self, documents: DataFrame, term_counts: DataFrame, key: str
    ) -> DataFrame:
        """Add an `embedding` computed from `term_counts`. Documents with no known terms get the first unit vector."""
        idf, basis = self.rarity, self.basis

        @arrow_udf("array<float>")
        def embed_bags(bags: pa.Array) -> pa.Array:
            embeddings = _sparse_product(*_tfidf_entries(bags, idf), basis, len(bags))
            embeddings[~embeddings.any(axis=1), 0] = 1
            return to_list_array(normalize_rows(embeddings).astype(np.float32))

        with_bags = lookup_join(
            documents,
            _build_bags_of_words(term_counts, key, len(self.rarity)),
            key,
            "left",
        )
        return with_bags.select(
            *documents.columns, embed_bags("bag").alias("embedding")
        )

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed = df.withColumn("_text_id", md5(text_col))
        terms = (
            keyed.select("_text_id", text_col)
            .distinct()
            .select("_text_id", explode(words(text_col)).alias("term"))
        )
        return self.embed_counts(
            keyed, terms.groupBy("_text_id", "term").count(), "_text_id"
        ).drop("_text_id")


def _build_bags_of_words(term_counts: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Build each document's `bag` of term counts per hash bucket, sorted by bucket, with at most `n_buckets` entries."""
    bucket = pmod(xxhash64("term"), lit(n_buckets)).alias("slot")
    bucket_counts = term_counts.groupBy(key, bucket).agg(F.sum("count").alias("count"))
    return bucket_counts.groupBy(key).agg(
        sort_array(collect_list(struct("slot", "count"))).alias("bag")
    )


def _tfidf_entries(
    bags: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the TF-IDF matrix in COO format (document, bucket, weight), L2-normalized per document."""
    doc_idx = pc.list_parent_indices(bags).to_numpy()
    bucket, count = (column.to_numpy() for column in pc.list_flatten(bags).flatten())
    weight = np.log1p(count) * idf[bucket]
    return doc_idx, bucket, weight / np.sqrt(np.bincount(doc_idx, weight**2))[doc_idx]


def _sparse_product(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(row_idx, values * factor[col_idx], n_rows)
            for factor in dense.T.copy()
        ]
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, padded with zero columns if `matrix` is rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )
    return matrix @ (eigenvectors / singular_values)


def _multiply_by_cooccurrence(
    bags: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the term co-occurrence matrix by `basis` without materializing that matrix."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            doc_idx, bucket, weight = _tfidf_entries(batch["bag"], idf)
            projected = _sparse_product(doc_idx, bucket, weight, basis, batch.num_rows)
            total += _sparse_product(bucket, doc_idx, weight, projected, len(basis))
        nonzero_buckets = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"slot": nonzero_buckets, "part": to_list_array(total[nonzero_buckets])}
        )

    sum_exprs = ", ".join(f"sum(part[{i}])" for i in range(basis.shape[1]))
    partial_sums = bags.select("bag").mapInArrow(
        compute_partial_sums, "slot bigint, part array<double>"
    )
    merged = (
        partial_sums.groupBy("slot")
        .agg(expr(f"array({sum_exprs})").alias("total"))
        .toArrow()
    )
    product = np.zeros(basis.shape)
    product[merged["slot"].to_numpy()] = to_matrix(merged["total"], basis.shape[1])
    return product
