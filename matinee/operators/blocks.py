"""Cogroup index blocks with the queries routed to them, using salting to bound task size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BlockSearch = Callable[[pa.Table, pa.Table], Sequence[pa.Array]]

MAX_BROADCAST_BLOCKS = 100_000
# Replicating a block is not worth the cost for fewer queries than this, even if cores are idle.
MIN_QUERIES_PER_SALT = 2_048
# Salted keys are hash-partitioned, so a few partitions per key are needed to avoid most collisions.
PARTITIONS_PER_SALT = 3


def search_blocks(
    routes: DataFrame,
    entries: DataFrame,
    block: list[str],
    search_fn: BlockSearch,
    schema: StructType,
    queries_per_salt: int,
) -> DataFrame:
    """Apply `search_fn(routes, entries)`, which returns the columns of `schema`, to each block.

    `entries` is an index split into blocks of bounded size, and `routes` has one row per `query_id` and block
    to search. Hot blocks are salted and replicated so that each salt (`lane`) gets at most roughly
    `queries_per_salt` queries. Blocks with no queries are not shuffled, and are pruned if they are partitions.
    """
    arrow_schema = to_arrow_schema(schema)

    def search_group(group_routes: pa.Table, group_entries: pa.Table) -> pa.Table:
        if not group_routes.num_rows or not group_entries.num_rows:
            return arrow_schema.empty_table()
        return pa.table(
            list(search_fn(group_routes, group_entries)), names=arrow_schema.names
        ).cast(arrow_schema)

    salt_counts, block_filter, n_partitions = _compute_salt_counts(
        routes.groupBy(*block).count(), block[-1], queries_per_salt
    )
    salted_routes = routes.join(salt_counts, block).withColumn(
        "lane", pmod(xxhash64("query_id"), "lanes")
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    replicated_entries = (
        entries.where(block_filter)
        .join(salt_counts, block)
        .withColumn("lane", all_salts)
    )
    # Re-alias the columns to avoid ambiguous references when both sides of the cogroup derive from the same table.
    left, right = (
        side.toDF(*side.columns)
        .drop("lanes")
        .repartition(n_partitions, *block, "lane")
        .groupBy(*block, "lane")
        for side in (salted_routes, replicated_entries)
    )
    return left.cogroup(right).applyInArrow(search_group, schema)


def isin_bulk(column: str, values: Iterable[int]) -> Column:
    """Build an IN predicate for possibly thousands of integers, avoiding the JVM call per value that `isin` makes."""
    return expr(
        f"{column} IN ({', '.join(str(int(value)) for value in set(values)) or 'NULL'})"
    )


def _compute_salt_counts(
    query_counts: DataFrame, number: str, queries_per_salt: int
) -> tuple[DataFrame, Column, int]:
    """Return the salt count (`lanes`) per block, a filter on the block ID column `number`, and the partition count.

    The partition count is set explicitly because AQE sizes partitions by bytes, and these are small but CPU-heavy.
    """
    spark = query_counts.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(
        PARTITIONS_PER_SALT * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    collected = query_counts.limit(MAX_BROADCAST_BLOCKS + 1).toArrow()
    if collected.num_rows > MAX_BROADCAST_BLOCKS:
        salt_counts = query_counts.withColumn(
            "lanes", ceil(col("count") / queries_per_salt)
        ).drop("count")
        return salt_counts, lit(True), max_partitions
    n_routes = collected["count"].to_numpy()
    salt_counts = -(
        -n_routes
        // min(queries_per_salt, max(MIN_QUERIES_PER_SALT, n_routes.sum() // cores))
    )
    salt_df = spark.createDataFrame(
        collected.drop_columns("count").append_column("lanes", pa.array(salt_counts))
    )
    block_filter = isin_bulk(number, collected[number].to_pylist())
    return (
        broadcast(salt_df),
        block_filter,
        int(np.clip(PARTITIONS_PER_SALT * salt_counts.sum(), 1, max_partitions)),
    )
