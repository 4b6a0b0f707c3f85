"""Shared helpers for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, forall, isnotnull, lit

from matinee.operators.ranking import top_k


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def deduplicate_by_id(df: DataFrame, id_col: str, vector: Column) -> DataFrame:
    """Return one row per non-null `id`, keeping the vector that sorts first, with nulls last."""
    valid_df = df.select(
        col(id_col).cast("bigint").alias("id"), vector.alias("vector")
    ).filter(isnotnull("id"))
    return top_k(valid_df, ["id"], [asc_nulls_last("vector")], 1).drop("rank")


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64, min_width: int = 1
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding shorter rows."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of the rows of `left` and `right`, treating the narrower as zero-padded."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T
