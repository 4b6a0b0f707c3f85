"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from matinee.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `fact_df`, which may have skewed keys, to `lookup_df`, which has few rows per key.

    AQE splits a skewed partition only if both sides read directly from a shuffle. A lookup table that was just
    grouped by the join key would reuse its partitioning, leaving the hot key in a single task. Also joining
    on the key's hash forces a shuffle on both sides, so the skew join optimization applies.
    Spark still broadcasts `lookup_df` if runtime statistics show that it is small.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = xxhash64(*keys)
    joined = fact_df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined.drop("_hash")


def join_key_conditions(left_key: str, right_key: str) -> list[Column]:
    """Return the key and hash conditions used by `lookup_join`, for joins that need additional predicates."""
    return [col(left_key) == col(right_key), xxhash64(left_key) == xxhash64(right_key)]


def flag_matches(
    fact_df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's keys exist in `lookup_df`."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    flagged_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(fact_df, flagged_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def semi_join_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame with a null-safe semi join on all columns of `keys_df`.

    Small key sets are broadcast, so a small batch can select its rows from a large table without a shuffle.
    """
    keys = broadcast_if_small(
        keys_df.distinct().toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    )
    conditions = [
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns
    ]
    return lambda df: df.join(keys, conditions, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter an already materialized `df` with a null-safe anti join on all columns of `keys_df`.

    The result is cheap to reread: small key sets are broadcast to avoid a shuffle; otherwise the join is materialized.
    """
    keys = keys_df.toDF(*(f"_unwanted_{name}" for name in keys_df.columns))
    conditions = [
        col(name).eqNullSafe(col(f"_unwanted_{name}")) for name in keys_df.columns
    ]
    if keys.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(keys), conditions, "left_anti")
    return materialize(df.join(keys, conditions, "left_anti"))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it has at most `max_rows` rows. Assumes narrow rows."""
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized
