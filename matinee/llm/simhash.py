"""Near-duplicate document detection using SimHash (Charikar, 2002) and a pivot-distance table.

Every distinct fingerprint gets a row of Hamming distances to fixed pivot fingerprints. By the triangle inequality,
the largest coordinate difference between two rows is a lower bound on their Hamming distance. Pairs are pruned by
this bound, and only the remaining candidates are compared bit by bit (Micó, Oncina and Vidal, 1994).

The table also provides the blocking keys. The 64 bits are split into `max_bits + 2` bands, and each band has a
family of pivots that differ from the first pivot only within that band. Matching fingerprints agree on at least two
bands, and over those bands' families their rows differ by a constant. Such rows share a block, called a cell.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from matinee.llm.batches import map_texts, slice_by_size
from matinee.llm.tables import unique_column_name
from matinee.operators.components import connected_components, union_edges
from matinee.operators.joins import lookup_join
from matinee.operators.matrices import to_list_array
from matinee.sources.scratch import materialize

HASH_SEED = 42
WHITESPACE = re.compile(rb"\s")
CHUNK_BYTES = 1 << 18
ROWS_PER_SWEEP = 1 << 14
MAX_SLICES = 4


def find_near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if they differ in at most `max_bits` bits, and no match is missed. Fingerprints are
    deduplicated before the search, so any number of exact duplicates costs only one row there.

    Null and blank texts have fingerprint zero and are matched like any other. Long texts are never truncated.
    Duplicate rows and ids are preserved. `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives an empty result.
    """
    hashed_df = materialize(
        documents.select(
            col(id_col).alias("id"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    components = connected_components(
        link_fingerprints(distinct_df, max_bits, tile_rows)
    )
    matched = materialize(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_ids = matched.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    labels = distinct_df.join(
        lookup_join(matched.drop("first_id"), min_ids, "component"),
        "fingerprint",
        "left",
    )
    labels = labels.select(
        "fingerprint", coalesce("linked_id", "first_id").alias("component_id")
    )
    return lookup_join(hashed_df, labels, "fingerprint").select(
        col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    key_col = unique_column_name(documents, "row_key")
    row_key = struct(
        col(id_col).isNull().alias("unnamed"),
        id_col,
        xxhash64(text_col).alias("text_hash"),
    )
    keyed_df = documents.withColumn(key_col, row_key)
    groups = find_near_duplicate_groups(
        keyed_df, key_col, text_col, shingle_words, max_bits
    )
    canonical_keys = (
        groups.filter(col(key_col) == col("component_id")).select(key_col).distinct()
    )
    # Match the key types exactly, including nullability, so the deduplication and join share one shuffle of the texts.
    aligned_df = keyed_df.withColumn(
        key_col, col(key_col).cast(canonical_keys.schema[key_col].dataType)
    )
    return (
        aligned_df.dropDuplicates([key_col]).join(canonical_keys, key_col).drop(key_col)
    )


def simhash(text_col: str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words is a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(digests, ">i8").astype(np.int64))

    return map_texts(text_col, lambda: fingerprint_batch, "bigint")


def link_fingerprints(
    distinct_df: DataFrame, max_bits: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_bits`.

    A cell with more than `tile_rows` rows is split into slices, and each pair of slices forms a tile, so no task
    holds an oversized cell. Each tile emits a spanning forest rather than all its pairs. The tile count is quadratic
    in the slice count, so a cell that would need more than `MAX_SLICES` is first split into smaller cells.
    """
    pivots = PivotTable(max_bits)

    @arrow_udf("array<bigint>")
    def assign_cells(fingerprints: pa.Array) -> pa.Array:
        return to_list_array(pivots.cells(fingerprints.to_numpy()))

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["prints"]).to_numpy()
            for chunk in slice_by_size(sizes, ROWS_PER_SWEEP):
                tile_ids = np.repeat(np.arange(len(sizes[chunk])), sizes[chunk])
                yield pa.record_batch(
                    pivots.forest(
                        batch["prints"][chunk].flatten().to_numpy(), tile_ids
                    ),
                    ["a", "b"],
                )

    assignments = distinct_df.select(
        "fingerprint", explode(assign_cells("fingerprint")).alias("cell")
    )
    n_slices = ceil(col("count") / tile_rows)
    sliced = find_candidate_cells(assignments, max_bits, MAX_SLICES * tile_rows).select(
        "cell",
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    )
    tiles = sliced.groupBy("cell", least("own", "other"), greatest("own", "other"))
    tile_fingerprints = tiles.agg(collect_list("fingerprint").alias("prints")).select(
        "prints"
    )
    return tile_fingerprints.mapInArrow(find_tile_edges, "a bigint, b bigint")


def find_candidate_cells(
    assignments: DataFrame, max_bits: int, max_rows: int
) -> DataFrame:
    """Split oversized cells, drop singletons, and return each `fingerprint` with its `cell` and that cell's `count`.

    The bits that vary within a cell of more than `max_rows` rows are assigned round-robin to `max_bits + 1` bands,
    and rows that agree on a band form a new cell. Matching fingerprints agree on at least one band, so they still
    share a cell. Fewer bits vary at each level, so the recursion terminates: for 2 bits and 4,096 rows it takes at
    most three splits on any corpus.
    """
    n_bands = max_bits + 1
    # Splitting a cell with fewer than n_bands**n_bands rows can increase the number of candidate pairs.
    is_oversized = col("count") > max(max_rows, n_bands**n_bands)
    cell_sizes = materialize(
        assignments.groupBy("cell").count().filter(col("count") > 1)
    )
    small_cells = lookup_join(assignments, cell_sizes.filter(~is_oversized), "cell")
    if cell_sizes.filter(is_oversized).isEmpty():
        return small_cells
    large_cells = materialize(
        lookup_join(assignments, cell_sizes.filter(is_oversized), "cell")
        .drop("count")
        .distinct()
    )
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    bands = (
        large_cells.groupBy("cell")
        .agg(varying_bits)
        .withColumn("zone", explode(_split_mask_round_robin(col("varying"), n_bands)))
    )
    subcell_id = xxhash64("cell", "zone", col("fingerprint").bitwiseAND(col("zone")))
    subcells = lookup_join(large_cells, bands, "cell").select(
        "fingerprint", subcell_id.alias("cell")
    )
    return small_cells.unionByName(find_candidate_cells(subcells, max_bits, max_rows))


class PivotTable:
    """Pivot fingerprints used for blocking and candidate pruning at a given Hamming distance threshold."""

    def __init__(self, max_bits: int, family_size: int = 12, seed: int = 0):
        if not 0 <= max_bits <= 14:
            raise ValueError("max_bits must lie between 0 and 14.")
        rng = np.random.default_rng(seed)
        band_masks = [
            sum(1 << int(bit) for bit in band)
            for band in np.array_split(np.arange(64), max_bits + 2)
        ]
        shape = (len(band_masks), family_size)
        flip_masks = (
            rng.integers(2**64, size=shape, dtype=np.uint64)
            & np.array(band_masks, np.uint64)[:, None]
        )
        self.max_bits = max_bits
        self.pivots = rng.integers(2**64, dtype=np.uint64) ^ np.append(
            np.uint64(0), flip_masks
        )
        self._mixers = rng.integers(2**63, size=shape)

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance matrix, with one row per fingerprint and one column per pivot."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self.pivots
        ).astype(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one blocking key per fingerprint and pair of pivot families.

        Fingerprints share a key if their distances, relative to the first pivot, are equal over both families.
        """
        distances = self.distances(fingerprints).astype(np.int64)
        offsets = (distances[:, 1:] - distances[:, :1] + 64).reshape(
            len(fingerprints), *self._mixers.shape
        )
        family_hashes = (offsets * self._mixers).sum(axis=2).T
        return np.column_stack(
            [first + second for first, second in combinations(family_hashes, 2)]
        )

    def forest(
        self, fingerprints: np.ndarray, tile_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Return a spanning forest of the matches within each tile, as two arrays of edge endpoints.

        Rows are sorted by distance to the first pivot, and each is compared with the following rows until that
        distance differs by more than `max_bits`.
        """
        distances = self.distances(fingerprints)
        sort_key = tile_ids * 128 + distances[:, 0]
        order = np.argsort(sort_key)
        fingerprints = fingerprints[order]
        distances = distances[order]
        sort_key = sort_key[order]
        window_end = np.searchsorted(sort_key, sort_key + self.max_bits, "right")
        roots = np.arange(len(fingerprints))
        active = np.arange(len(fingerprints))
        offset = 1
        while len(active := active[active + offset < window_end[active]]):
            candidates = active[
                np.abs(distances[active] - distances[active + offset]).max(axis=1)
                <= self.max_bits
            ]
            hamming = np.bitwise_count(
                (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                    np.uint64
                )
            )
            matches = candidates[hamming <= self.max_bits]
            union_edges(roots, matches, matches + offset)
            offset += 1
        is_non_root = fingerprints != fingerprints[roots]
        return [fingerprints[is_non_root], fingerprints[roots][is_non_root]]


def _split_mask_round_robin(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of `mask` round-robin over an array of `n_bands` masks."""
    all_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_band_mask(band_idx: int) -> Column:
        band_bits = F.filter(set_bits, lambda bit, i: i % n_bands == band_idx)
        return aggregate(
            band_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_band_mask, range(n_bands)))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _chunk_text(text):
        words += chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes) // 8
        words = words[len(hashes) // 8 :]
    if words and not n_shingles:
        return xxhash.xxh64_digest(b" ".join(words), HASH_SEED)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _chunk_text(text: bytes) -> Iterator[bytes]:
    """Split text into chunks at word boundaries to avoid holding a very long word list in memory."""
    start = 0
    while boundary := WHITESPACE.search(text, start + CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
