"""Helpers for processing Arrow text batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

SLICE_BYTES = 1 << 22


def text_bytes(text_col: str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most `max_size`. Oversized items get their own slice."""
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of roughly `max_bytes` bytes without splitting any individual text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to Arrow-style offsets: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def map_texts(
    text_col: str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a mapper to chunks of UTF-8 encoded texts in an Arrow UDF. `mapper_factory` is called once per task."""

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for texts in batches:
            for chunk in slice_texts(texts):
                yield mapper(texts[chunk])

    # Marked nondeterministic only to stop Catalyst from inlining the UDF into filters and evaluating it twice.
    return map_batches.asNondeterministic()(text_bytes(text_col))
