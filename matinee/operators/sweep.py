"""Block nested-loop search for workloads where most queries probe most blocks of an index.

A shuffle would write every query once per block, and every block once per query group (`lane`). Instead, each query
group and each block is serialized into one row and stored once, and tasks read their cross join, much like Spark ALS's
`recommendForAllUsers`. Each task keeps a running top-k across blocks, so it returns `k` hits per query.
A task searches all blocks for its query group, or a subset if there are too few groups to keep the cores busy.
The number of hits therefore does not grow with the index size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.sources.files import write_files
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

ThresholdSearch = Callable[[pa.Table, pa.Table, np.ndarray], Sequence[pa.Array]]

TASKS_PER_CORE = 2
ROWS_PER_FRAME = 8_192


def pack_blocks(
    entries: DataFrame, block_cols: list[str], in_place: bool = False
) -> DataFrame:
    """Group `entries` by `block_cols` and serialize each group into one row, to be stored for `sweep_blocks`.

    If the entries are already clustered by the last of these columns, set `in_place` to avoid a shuffle.
    A block that spans several input partitions then produces one row per partition.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split(pa.Table.from_batches([batch]), block_cols[-1:])
        )
        for _, block_chunks in groupby(chunks, lambda chunk: chunk[block_cols[-1]][0]):
            for group in _split(pa.concat_tables(block_chunks), block_cols[:-1]):
                yield pa.record_batch({"packed": _serialize_rows(group)})

    return (
        entries.mapInArrow(serialize_partition, "packed binary")
        if in_place
        else _serialize_groups(entries, block_cols).select("packed")
    )


def store_packed(packed: DataFrame) -> DataFrame:
    """Materialize serialized blocks with one row per file, so that multiple blocks are never buffered together."""
    return materialize(packed, rows_per_file=1)


def keep_packed(
    warehouse: Warehouse, table: str, source: str, packed: DataFrame
) -> DataFrame:
    """Like `store_packed`, but persist to `table`, skipping the write if it was already built from `source`."""
    if warehouse.marker(table).properties.get("source") != source:
        folder = warehouse.new_folder(table)
        write_files(packed, folder, maxRecordsPerFile=1)
        warehouse.attach(table, folder, source=source)
    return warehouse.read(table)


def sweep_blocks(
    queries: DataFrame,
    blocks: DataFrame,
    search_fn: ThresholdSearch,
    schema: StructType,
    queries_per_group: int,
    k: int,
    score_cols: Sequence[str],
) -> DataFrame:
    """Return a superset of each query's top `k` hits, ranked by `score_cols` descending, then `item_id` ascending.

    `queries` has one row per `query_id` and is read twice. `blocks` is the materialized output of `pack_blocks`.
    `search_fn(queries, block, thresholds)` returns the columns of `schema`, starting with the query ID. `thresholds`
    has one row per score column and one column per query; hits that rank below it may be pruned.
    """
    arrow_schema = to_arrow_schema(schema)

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns))
        for _, group_pairs in groupby(pairs, lambda pair: pair[0].as_py()):
            tables = _iter_queries_then_blocks(group_pairs)
            hits = _search_top_k(
                next(tables), tables, search_fn, arrow_schema.names, k, score_cols
            )
            yield from hits.cast(arrow_schema).to_batches()

    n_groups = 1 + queries.count() // queries_per_group
    n_block_partitions = max(
        1,
        TASKS_PER_CORE
        * queries.sparkSession.sparkContext.defaultParallelism
        // n_groups,
    )
    bucketed_queries = queries.withColumn(
        "lane", pmod(xxhash64("query_id"), lit(n_groups)).cast("int")
    )
    query_groups = _serialize_groups(bucketed_queries, ["lane"]).repartitionById(
        n_groups, "lane"
    )
    # A cross join buffers its right partition (here, one query group) in memory and streams the left partition.
    pairs = (
        blocks.toDF("entries")
        .coalesce(n_block_partitions)
        .crossJoin(query_groups.hint("shuffle_replicate_nl"))
    )
    return pairs.select("lane", "packed", "entries").mapInArrow(search_pairs, schema)


def scan_entries(
    queries: pa.Table,
    entries: DataFrame,
    search_fn: ThresholdSearch,
    schema: StructType,
    k: int,
    score_cols: Sequence[str],
) -> DataFrame:
    """Like `sweep_blocks`, for a query set small enough to send to every task. Does not shuffle `entries`."""
    arrow_schema = to_arrow_schema(schema)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (pa.Table.from_batches([batch]) for batch in batches if batch.num_rows)
        if (first := next(blocks, None)) is not None:
            hits = _search_top_k(
                queries,
                chain([first], blocks),
                search_fn,
                arrow_schema.names,
                k,
                score_cols,
            )
            yield from hits.cast(arrow_schema).to_batches()

    return entries.mapInArrow(search_batches, schema)


def _iter_queries_then_blocks(
    pairs: Iterable[tuple[pa.Scalar, ...]],
) -> Iterator[pa.Table]:
    """Deserialize a query group, then its blocks. Pairs are not retained, as each keeps its whole batch in memory."""
    for i, (_, queries, block) in enumerate(pairs):
        if not i:
            yield _deserialize_rows(queries)
        yield _deserialize_rows(block)


def _search_top_k(
    queries: pa.Table,
    blocks: Iterable[pa.Table],
    search_fn: ThresholdSearch,
    columns: list[str],
    k: int,
    score_cols: Sequence[str],
) -> pa.Table:
    """Return each query's top `k` hits across all `blocks`. Row indices replace the query IDs during the search."""
    indexed_queries = queries.drop_columns("query_id").append_column(
        "query_id", pa.array(np.arange(len(queries)))
    )
    thresholds = np.full((len(score_cols), len(queries)), -np.inf)
    sort_keys = [
        (columns[0], "ascending"),
        *((name, "descending") for name in score_cols),
        ("item_id", "ascending"),
    ]

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        hits = pa.concat_tables(tables).combine_chunks().sort_by(sort_keys)
        query_idx = hits[0].to_numpy()
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        thresholds[:, query_idx[rank == k]] = [
            hits[name].to_numpy()[rank == k] for name in score_cols
        ]
        return hits.filter(rank <= k)

    buffered = []
    for block in blocks:
        candidates = pa.table(
            list(search_fn(indexed_queries, block, thresholds)), names=columns
        )
        query_idx, meets_threshold = candidates[0].to_numpy(), np.ones(
            len(candidates), dtype=bool
        )
        for name, threshold in zip(score_cols[::-1], thresholds[::-1]):
            scores = candidates[name].to_numpy()
            meets_threshold = np.where(
                scores == threshold[query_idx],
                meets_threshold,
                scores > threshold[query_idx],
            )
        buffered.append(candidates.filter(meets_threshold))
        # Defer sorting until there are at least half as many new hits as already merged ones.
        if len(buffered) == 1 or 2 * sum(map(len, buffered[1:])) >= len(buffered[0]):
            buffered = [merge_top_k(buffered)]
    top_hits = merge_top_k(buffered) if len(buffered) > 1 else buffered[0]
    return top_hits.set_column(0, columns[0], queries["query_id"].take(top_hits[0]))


def _serialize_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per group, with its `keys` and its serialized rows in `packed`."""

    def serialize_group(group: pa.Table) -> pa.Table:
        return (
            group.select(keys)
            .slice(0, 1)
            .append_column("packed", _serialize_rows(group))
        )

    schema = df.select(*keys).schema.toNullable().add("packed", "binary")
    return df.groupBy(*keys).applyInArrow(serialize_group, schema)


def _split(table: pa.Table, keys: list[str]) -> Iterator[pa.Table]:
    """Yield one table per distinct combination of `keys`, dropping rows with a null key."""
    if not keys:
        yield table
        return
    for value in pc.unique(table[keys[0]]).drop_null():
        yield from _split(table.filter(pc.equal(table[keys[0]], value)), keys[1:])


def _serialize_rows(table: pa.Table) -> pa.Array:
    """Serialize `table` to one Arrow IPC binary value, compressed per batch, without copying the output buffer."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        for start in range(0, len(table), ROWS_PER_FRAME):
            writer.write_table(table.slice(start, ROWS_PER_FRAME).combine_chunks())
    packed = sink.getvalue()
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(np.int32([0, packed.size])), packed]
    )


def _deserialize_rows(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
