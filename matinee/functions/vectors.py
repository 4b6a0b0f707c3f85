"""Column expressions for embedding vectors stored as arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from matinee.functions import ColumnOrName

# Current model and vector dimension of the external embedding service.
SERVICE_EMBEDDER = "emb-b"
SERVICE_DIMENSION = 32
SCORE_DECIMALS = 6


def is_valid_vector(
    vector: ColumnOrName, dimension: int = SERVICE_DIMENSION, allow_zero: bool = False
) -> Column:
    """Check whether a vector has `dimension` elements, all finite. Zero vectors are valid only with `allow_zero`."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # `array_contains` is null for an array with a null element, so this rules out both NaN and null.
    has_no_nan_or_null = ~array_contains(vector, lit(math.nan).cast("float"))
    in_range = (max_abs >= 0 if allow_zero else max_abs > 0) & (max_abs < math.inf)
    return coalesce(
        (size(vector) == dimension) & has_no_nan_or_null & in_range, lit(False)
    )


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute double-precision cosine similarity, rounded to `SCORE_DECIMALS` places. Null if either vector is zero."""
    return F.round(
        try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right))),
        SCORE_DECIMALS,
    )
