"""Deterministic, bounded-size sampling for initialization and tuning only; final results always cover all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

# Enough queries to estimate recall to within about one percentage point.
TUNING_QUERIES = 1_000


def draw_sample(
    df: DataFrame, key: str, n_rows: int, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` of the `n_rows` rows by hashing `key`, and return them in pseudorandom order."""
    scaled_hash = xxhash64(key, lit(seed)) / 2.0**64 + 0.5
    return (
        df.filter(scaled_hash <= 1.2 * sample_size / max(n_rows, 1))
        .orderBy(scaled_hash, *df.columns)
        .limit(sample_size)
    )
