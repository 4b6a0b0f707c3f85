"""Fuzzy join on strings with an edit distance of at most one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def join_within_one_edit(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal `keys` whose strings differ by at most one code point, adding the edit `distance`.

    Each string is expanded into (prefix, suffix) variants by deleting zero or one code point at each position.
    Two strings are within one edit if and only if they share a variant, so the equi-join on variants produces
    only true matches, even when many strings have a common prefix.
    """
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast dozens of times more.
    matches = _explode_deletion_variants(left, left_col).join(
        _explode_deletion_variants(right, right_col).hint("merge"), [*keys, "_cut"]
    )
    pairs = matches.drop("_cut").distinct()
    return pairs.withColumn("distance", levenshtein(left_col, right_col, 1)).filter(
        col("distance") >= 0
    )


def _explode_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    position = col("_place")
    n_deleted = col("_width")
    prefix = F.left(text_col, position)
    suffix = substr(text_col, position + n_deleted + 1)
    return (
        df.withColumn("_place", explode(sequence(lit(0), length(text_col))))
        .withColumn("_width", explode(array(lit(0), lit(1))))
        .filter(position + n_deleted <= length(text_col))
        .select(*df.columns, xxhash64(position, prefix, suffix).alias("_cut"))
    )
