"""Task-local matrix helpers and conversions between Arrow arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), dimension)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def sum_rows_by(group_ids: np.ndarray, matrix: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `matrix` by group. Row `g` of the result is the total for group `g`."""
    n_cols = matrix.shape[1]
    flat_idx = group_ids.astype(np.int64)[:, None] * n_cols + np.arange(n_cols)
    return np.bincount(flat_idx.ravel(), matrix.ravel(), n_groups * n_cols).reshape(
        n_groups, n_cols
    )
