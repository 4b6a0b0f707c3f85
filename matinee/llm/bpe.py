"""Byte-level BPE encoding and decoding of text columns using a pretrained rank table."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from matinee.llm.batches import SLICE_BYTES, map_texts, sizes_to_offsets, slice_by_size
from matinee.llm.merge_tree import PairMerger
from matinee.llm.tables import unique_column_name

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Total merge tree leaves per step, sized to fit in the CPU cache.
LEAVES_PER_STEP = 1 << 16
MIN_PIECES_PER_STEP = 16


@dataclass(frozen=True)
class BytePairVocabulary:
    """A BPE vocabulary: token bytes ordered by rank, plus the pre-tokenization pattern."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if len({token for token in self.tokens if len(token) == 1}) != 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairVocabulary:
        """Read a rank file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            tuple(
                tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
            ),
            pattern,
        )

    @cached_property
    def pairs(self) -> np.ndarray:
        """All possible token merges, as rows of `(left_id, right_id, merged_id)`."""
        token_to_id = {token: rank for rank, token in enumerate(self.tokens)}
        merges = [
            (token_to_id[token[:split_pos]], token_to_id[token[split_pos:]], rank)
            for token, rank in token_to_id.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in token_to_id and token[split_pos:] in token_to_id
        ]
        return np.array(merges, np.int64).reshape(-1, 3)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the `Codec` constructor arguments. Their size depends on the vocabulary, not the corpus."""
        return spark.sparkContext.broadcast(
            (pa.array(self.tokens, pa.binary()), self.pairs, self.pattern)
        )


def encode_documents(
    df: DataFrame,
    vocabulary: BytePairVocabulary,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding `token_ids` and `n_tokens` columns. Requires no shuffle and adds no special tokens.

    With `packed`, the ids are stored as one binary value of little-endian uint32s, the format used by training
    shards. With `round_trip`, the ids are also decoded back to bytes in the same pass and returned as `decoded`.

    Null or empty texts produce no tokens, and long texts or words are never truncated. Ties between pairs are
    merged leftmost first. All rows are preserved, including duplicates, and existing output columns are overwritten.
    """
    broadcast_vocab = vocabulary.broadcast(df.sparkSession)
    fields = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    fields |= {"decoded": "binary"} if round_trip else {}

    def encode(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        columns = [
            _pack_token_ids(ids) if packed else ids,
            pc.list_value_length(ids).cast(pa.int64()),
        ]
        return pa.StructArray.from_arrays(
            columns + ([codec.decode(ids)] if round_trip else []), list(fields)
        )

    schema = ", ".join(f"{field} {data_type}" for field, data_type in fields.items())
    temp_col = unique_column_name(df, "encoded")
    encoded_df = df.withColumn(
        temp_col,
        map_texts(
            text_col, lambda: partial(encode, Codec(*broadcast_vocab.value)), schema
        ),
    )
    return encoded_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def decode_documents(
    df: DataFrame, vocabulary: BytePairVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing the `decoded` column.

    The result is null if the id array is null or contains a null or out-of-vocabulary id.
    """
    broadcast_vocab = vocabulary.broadcast(df.sparkSession)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*broadcast_vocab.value)
        for ids in batches:
            for chunk in slice_by_size(
                pc.list_value_length(ids).fill_null(0).to_numpy(), SLICE_BYTES // 4
            ):
                yield codec.decode(ids[chunk])

    return df.withColumn("decoded", decode(ids_col))


def encode_text_array(
    spark: SparkSession, vocabulary: BytePairVocabulary, texts: Column
) -> Column:
    """Encode each text in an array column to token ids. The array and its elements must be non-null."""
    broadcast_vocab = vocabulary.broadcast(spark)

    @arrow_udf("array<array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*broadcast_vocab.value)
        for batch in batches:
            text_counts = pc.list_value_length(batch).to_numpy()
            n_bytes = np.diff(
                sizes_to_offsets(pc.binary_length(batch.flatten()).to_numpy())[
                    sizes_to_offsets(text_counts)
                ]
            )
            for chunk in slice_by_size(n_bytes, SLICE_BYTES):
                yield _to_list_array(
                    text_counts[chunk],
                    codec.encode(batch[chunk].flatten().cast(pa.binary())),
                )

    return encode(texts)


class Codec:
    """Executor-side BPE encoder and decoder for Arrow arrays."""

    def __init__(self, tokens: pa.Array, pairs: np.ndarray, pattern: str):
        self._tokens = tokens
        self._split = partial(regex.compile(pattern).findall, concurrent=False)
        self._merger = PairMerger(pairs, len(tokens))
        self._byte_ids = pc.index_in(
            pa.array([bytes([byte]) for byte in range(256)]), tokens
        ).to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts to token ids. Pre-tokenized pieces are deduplicated so that each is merged only once."""
        split_texts = (
            self._split(text.decode(errors="replace")) for text in texts.to_pylist()
        )
        pieces = [pa.array(matches, pa.binary()) for matches in split_texts]
        dict_encoded = (
            pa.chunked_array(pieces, pa.binary()).combine_chunks().dictionary_encode()
        )
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        piece_offsets = sizes_to_offsets(np.fromiter(map(len, pieces), np.int64))
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_vocab, flat_ids, None))
        decoded = pc.binary_join(
            _to_list_array(pc.list_value_length(ids).fill_null(0).to_numpy(), tokens),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Look up pieces that are already tokens, and merge the rest in batches bucketed by merge tree width."""
        exact_match_ids = pc.index_in(pieces, self._tokens)
        is_token = exact_match_ids.is_valid().to_numpy(zero_copy_only=False)
        widths = 1 << np.frexp(pc.binary_length(pieces).to_numpy())[1].astype(np.int64)
        row_indices = [np.flatnonzero(is_token)]
        ids = [
            _to_list_array(np.ones(is_token.sum(), int), exact_match_ids.drop_null())
        ]
        for width in np.unique(widths[~is_token]).tolist():
            bucket_indices = np.flatnonzero((widths == width) & ~is_token)
            for chunk in slice_by_size(widths[bucket_indices], LEAVES_PER_STEP):
                row_indices.append(bucket_indices[chunk])
                ids.append(self._merge(pieces.take(bucket_indices[chunk]), width))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(row_indices)))

    def _merge(self, pieces: pa.Array, width: int) -> pa.ListArray:
        ids = np.full((len(pieces), width), self._merger.blank, np.int64)
        byte_mask = np.arange(width) < pc.binary_length(pieces).to_numpy()[:, None]
        ids[byte_mask] = self._byte_ids[
            np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        ]
        if len(pieces) >= MIN_PIECES_PER_STEP:
            merged = self._merger.merge_many(ids)
        else:
            merged = np.stack([self._merger.merge_one(row) for row in ids])
        token_mask = merged != self._merger.blank
        return _to_list_array(
            token_mask.sum(axis=1), pa.array(merged[token_mask], pa.int32())
        )


def _to_list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(ids.offsets.to_numpy() * 4),
        pa.py_buffer(ids.values.to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)
