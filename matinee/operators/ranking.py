"""Per-group and global ranking that avoids shuffling a skewed group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from matinee.functions import ColumnOrName
from matinee.sources.scratch import materialize


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so each input task shuffles at most `k` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def get_latest_records(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `group_cols`, keeping the row with the greatest `order_by` values."""
    return top_k(df, group_cols, [desc(name) for name in order_by], 1).drop("rank")


def exclude_self_matches(hits: DataFrame, k: int) -> DataFrame:
    """Remove self-matches from each query's `k + 1` hits and keep the top `k`."""
    return top_k(
        hits.filter(col("query_id") != col("item_id")), ["query_id"], ["rank"], k
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `position`, a 1-based global row number ordered by `order_by`.

    An unpartitioned window would run in a single task. Instead, rows are numbered within sorted range partitions,
    and only one summary row per partition is collected to compute the partition offsets.
    """
    numbered = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        numbered.groupBy("_range")
        .agg(F.min("_serial"), count("*"))
        .toArrow()
        .sort_by("_range")
    )
    partition_ids, first_row_ids, n_rows = (
        column.to_numpy() for column in partition_stats.columns
    )
    offsets = pa.table(
        {
            "_range": partition_ids,
            "_shift": n_rows.cumsum() - n_rows + 1 - first_row_ids,
        }
    )
    with_offsets = numbered.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return with_offsets.select(
        (col("_serial") + col("_shift")).alias("position"), *df.columns
    )
