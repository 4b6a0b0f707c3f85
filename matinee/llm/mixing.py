"""Mix sources to target weights by Poisson resampling, using only Spark SQL functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.functions import evaluate_once
from matinee.llm.arrays import prefix_scan
from matinee.llm.tables import unique_column_name
from matinee.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
COPIES_PER_CHUNK = 1024
REPEATS_PER_SLICE = 4096
# Beyond TAIL_WIDTH * (stddev + 1) from the mean, the Poisson tail is too small for a 53-bit draw to sample.
TAIL_WIDTH = 12


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    size_col: str | None = "n_chars",
    key_cols: tuple[str, ...] = ("doc_id", "text"),
    seed: int = 0,
    range_size: int = 1 << 28,
) -> DataFrame:
    """Upsample or downsample each source to its target share, and return the documents in random order.

    See `compute_sampling_rates` for the shares. Each document's copy count is Poisson distributed with its source's
    rate as the mean. The draw is a hash of `seed` and `key_cols`, so it is deterministic across reruns, retries and
    partitionings. Each copy has all input columns, a zero-based `copy` index and the `shuffle_key` that the result
    is globally sorted by. The key is uniform, so both a dominant source and the copies of a document are spread
    evenly. Each task sorts one key range. The number of ranges is the shuffle partition count, increased if needed
    to keep each range within about `range_size`, in units of `size_col`.

    A null source is treated as a separate source. Nulls in other columns and texts of any length pass through. Rows
    with duplicate `key_cols` get independent copy counts and shuffle keys, so even a row that makes up most of a
    source neither distorts its share nor causes partition skew. Existing `copy` and `shuffle_key` columns are
    overwritten, and empty input returns an empty result.
    """
    rates = compute_sampling_rates(
        documents, weights, temperature, epochs, source_col, size_col
    )
    cdf_tables = materialize(
        rates.filter(col("rate") > 0).select("*", *_poisson_cdf_table(col("rate")))
    )
    row_bytes = 8 * F.size("cumulative") + zeroifnull(octet_length("source"))
    agg_exprs = [F.sum(row_bytes), F.max("rate"), F.sum(col("rate") * col("size"))]
    n_bytes, max_rate, expected_size = cdf_tables.agg(
        *map(zeroifnull, agg_exprs)
    ).first()

    cdf_col, draw, count_col = (
        unique_column_name(documents, name) for name in ("poisson", "draw", "n_copies")
    )
    cdf_lookup = cdf_tables.select(
        struct("source", "fewest", "cumulative").alias(cdf_col)
    )
    cdf_lookup = broadcast(cdf_lookup) if n_bytes <= MAX_BROADCAST_BYTES else cdf_lookup
    hashed = _rehash_duplicate_draws(
        documents.withColumn(draw, xxhash64(lit(seed), *key_cols)), draw
    )
    hashed = hashed.join(
        cdf_lookup, col(source_col).cast("string").eqNullSafe(col(cdf_col)["source"])
    )
    counted = hashed.withColumn(
        count_col, _inverse_cdf(col(cdf_col), _hash_to_uniform(col(draw)))
    ).drop(cdf_col)
    copies = _replicate_rows(counted, count_col, spread=max_rate > COPIES_PER_CHUNK)
    keyed = copies.withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64(draw, "copy"))
    ).drop(draw, count_col)
    # Equal-width ranges of a uniform key are already balanced, which avoids the sampling pass of a global sort.
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(shuffle_partitions, math.ceil(expected_size / range_size))
    partitioned = keyed.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    size_col: str | None = "n_chars",
) -> DataFrame:
    """Return each `source` with its `size`, `target_share` and sampling `rate` (mean copies per document).

    Size is the sum of `size_col`, with nulls and values below 1 counted as 1, or the document count if `size_col`
    is None. Shares are proportional to `weights`, normalised over the sources present; unlisted sources get zero.
    Without `weights`, shares are proportional to `size ** (1 / temperature)`. The expected size of the mix is
    `epochs` times the input size.
    """
    if temperature <= 0 or not all(
        0 <= number < math.inf for number in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive, and the weights and epochs finite and not negative."
        )
    size = greatest(col(size_col), lit(1)) if size_col else lit(1)
    source = col(source_col).cast("string").alias("source")
    sizes = materialize(documents.groupBy(source).agg(F.sum(size).alias("size")))
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    shares = sizes.withColumn("target_share", weight / (total_weight or 1.0))
    return shares.withColumn(
        "rate", col("target_share") * float(epochs * (total_size or 0)) / col("size")
    )


def _rehash_duplicate_draws(df: DataFrame, draw: str) -> DataFrame:
    """Replace each duplicate `draw` with a hash of the full row and its index among identical rows.

    Identical rows are interchangeable, so their order does not matter. They are numbered within bounded-size
    slices, and only the row counts are combined across slices.
    """
    dup_keys = materialize(
        df.groupBy(draw).count().filter(col("count") > 1).drop("count")
    )
    if dup_keys.isEmpty():
        return df
    slice_col, end_col = (
        unique_column_name(df, name) for name in ("slice", "slice_end")
    )
    row_hash = xxhash64(draw, to_json(struct("*")))
    slice_id = expr(f"monotonically_increasing_id() div {REPEATS_PER_SLICE}")
    dups = materialize(
        df.join(dup_keys, draw, "left_semi").withColumns(
            {draw: row_hash, slice_col: slice_id}
        )
    )
    running_total = F.sum("count").over(Window.partitionBy(draw).orderBy(slice_col))
    ends = (
        dups.groupBy(draw, slice_col)
        .count()
        .select(draw, slice_col, running_total.alias(end_col))
    )
    dup_idx = col(end_col) - row_number().over(
        Window.partitionBy(draw, slice_col).orderBy(end_col)
    )
    rehashed = (
        dups.join(ends, [draw, slice_col])
        .withColumn(draw, xxhash64(draw, dup_idx))
        .drop(slice_col, end_col)
    )
    return df.join(dup_keys, draw, "left_anti").unionByName(rehashed)


def _poisson_cdf_table(rate: Column) -> list[Column]:
    """Build a truncated Poisson CDF: the minimum count (`fewest`) and the `cumulative` probabilities from there.

    Each probability is `rate / count` times the previous one. Accumulating in log space and normalising at the end
    supports rates where exp(-rate) would underflow.
    """
    half_width = TAIL_WIDTH * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - half_width), lit(0))
    log_ratios = transform(
        sequence(min_count + 1, ceil(rate + half_width)),
        lambda count: log(rate / count),
    )
    masses = transform(
        prefix_scan(array_prepend(log_ratios, 0.0)), lambda log_mass: exp(log_mass)
    )
    cdf = evaluate_once(
        prefix_scan(masses),
        lambda sums: transform(sums, lambda s: s / element_at(sums, -1)),
    )
    return [min_count.alias("fewest"), cdf.alias("cumulative")]


def _inverse_cdf(table: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds `uniform`."""
    cdf_prefix = evaluate_once(
        uniform,
        lambda u: F.filter(table["cumulative"], lambda probability: probability <= u),
    )
    return table["fewest"] + F.size(cdf_prefix)


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _replicate_rows(df: DataFrame, count_col: str, spread: bool) -> DataFrame:
    """Explode to one row per `copy` in bounded chunks. With `spread`, repartition all but each row's first chunk."""
    start_col = unique_column_name(df, "first_copy")
    last_copy = col(count_col) - 1
    chunk_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_CHUNK))
    )
    chunks = df.withColumn(start_col, explode(chunk_starts))
    if spread:
        n_partitions = df.sparkSession.sparkContext.defaultParallelism
        chunks = chunks.filter(col(start_col) == 0).union(
            chunks.filter(col(start_col) > 0).repartition(n_partitions)
        )
    copy_indices = sequence(
        start_col, least(col(start_col) + (COPIES_PER_CHUNK - 1), last_copy)
    )
    return chunks.withColumn("copy", explode(copy_indices)).drop(start_col)
