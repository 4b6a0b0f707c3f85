"""Score documents by their marginal probability under a unigram subword language model.

Pieces never cross word boundaries, so a document's lattice is a chain of word lattices and its log probability is
the sum of theirs. Each distinct word is therefore scored once, in a table that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from matinee.llm.batches import (
    SLICE_BYTES,
    map_texts,
    sizes_to_offsets,
    text_bytes,
    slice_texts,
)
from matinee.llm.lattice import END_TOKEN, Lattice, PieceVocabulary
from matinee.sources.scratch import materialize

LATTICE_BYTES = 1 << 16
MAX_COMMON_TOKEN_BYTES = 64
METRIC_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    adaptation_passes: int = 1,
    smoothing: float = 0.1,
    max_common_tokens: int = 1 << 18,
) -> DataFrame:
    """Score every row, training on the rows where `held_out` is false or null.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. The result
    contains the id, `held_out` and:

    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (total training tokens).
    - `base_score`: the baseline log10 probability from whole-token counts with additive `smoothing`.
    - `score`: the log10 probability marginalised over all segmentations into `vocabulary` pieces. Before scoring,
      each of the `adaptation_passes` moves the piece weights towards their expected counts in the training text.
      The set of pieces is fixed, and with 0 passes so are the weights.

    Up to `max_common_tokens` frequent tokens are broadcast, which keeps hot keys out of the join used for the
    remaining tokens. This limit does not affect the result.

    A null or blank text has only the end token. Long texts and words are never truncated. Duplicate rows and rows
    with null or duplicate ids are all counted and preserved. With no training rows, the counts are zero and the
    weights are unchanged. Other columns are ignored, and empty input returns an empty result.
    """
    held_out = coalesce(held_out, lit(False))
    docs = documents.select(
        col(id_col).alias("id"),
        held_out.alias("held_out"),
        text_bytes(text_col).alias("text"),
    )
    partial_counts = docs.drop("id").mapInArrow(
        _count_tokens, "token binary, n_all bigint, n_train bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(
            *(F.sum(n).alias(n) for n in ("n_all", "n_train"))
        )
    )
    n_train, n_distinct, min_common_count = _summarise_token_counts(
        counts, max_common_tokens
    )

    trie = documents.sparkSession.sparkContext.broadcast(vocabulary.trie())
    for _ in range(adaptation_passes):
        vocabulary = vocabulary.adapted(
            _expected_piece_counts(counts, trie, vocabulary.log_probabilities)
        )
    token_scores = materialize(
        counts.select(
            "token",
            (
                (col("n_all") >= min_common_count)
                & (length("token") <= MAX_COMMON_TOKEN_BYTES)
            ).alias("common"),
            (col("n_train") > 0).cast("double").alias("n_known"),
            log10(
                (col("n_train") + smoothing) / (n_train + smoothing * (n_distinct + 1))
            ).alias("base_score"),
            _log10_marginal(col("token"), trie, vocabulary.log_probabilities).alias(
                "score"
            ),
        )
    )
    return _sum_over_tokens(docs, token_scores).select(
        col("id").alias(id_col),
        "held_out",
        "n_tokens",
        col("n_known").cast("bigint"),
        lit(n_train).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of tokens and the index of the text each token came from."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    positions = np.arange(len(texts), dtype=np.int32)
    doc_idx = np.repeat(positions, pc.list_value_length(word_lists).to_numpy())[
        non_empty
    ]
    return pa.concat_arrays(
        [words.filter(non_empty), pa.repeat(END_TOKEN, len(texts))]
    ), np.append(doc_idx, positions)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], 2 * SLICE_BYTES):
            tokens, doc_idx = _split_tokens(batch["text"][chunk])
            encoded = tokens.dictionary_encode()
            codes = encoded.indices.to_numpy()
            is_train = ~batch["held_out"][chunk].to_numpy(zero_copy_only=False)[doc_idx]
            n_train = np.bincount(codes[is_train], minlength=len(encoded.dictionary))
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "n_all": np.bincount(codes),
                    "n_train": n_train,
                }
            )


def _summarise_token_counts(
    counts: DataFrame, max_common_tokens: int
) -> tuple[int, int, int]:
    """Return total and distinct training token counts, and a frequency cutoff at most `max_common_tokens` meet."""
    histogram = counts.groupBy(length(F.bin("n_all")).alias("bits")).agg(
        count("*").alias("n_tokens"),
        F.sum("n_train").alias("n_train"),
        count_if(col("n_train") > 0).alias("seen"),
    )
    buckets = sorted(histogram.collect(), reverse=True)
    running_totals = np.cumsum([row.n_tokens for row in buckets])
    over_limit = [
        row.bits
        for row, n_tokens in zip(buckets, running_totals)
        if n_tokens > max_common_tokens
    ]
    return (
        sum(row.n_train for row in buckets),
        sum(row.seen for row in buckets),
        1 << max(over_limit, default=1),
    )


def _expected_piece_counts(
    counts: DataFrame, trie: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probabilities))
        for batch in batches:
            for chunk in slice_texts(batch["token"], LATTICE_BYTES):
                lattice = Lattice(batch["token"][chunk], *trie.value)
                piece_counts += lattice.expected_counts(
                    log_probabilities, batch["n_train"][chunk].to_numpy()
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    train = counts.filter(col("n_train") > 0).select("token", "n_train")
    totals = (
        train.mapInArrow(aggregate_partition, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(log_probabilities)
    )


def _log10_marginal(
    token: Column, trie: Broadcast, log_probabilities: np.ndarray
) -> Column:
    @arrow_udf("double")
    def score_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in batches:
            for chunk in slice_texts(tokens, LATTICE_BYTES):
                yield pa.array(
                    Lattice(tokens[chunk], *trie.value).log_marginals(log_probabilities)
                    / np.log(10)
                )

    return score_tokens(token)


def _sum_over_tokens(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum `METRIC_COLUMNS` per document, using a broadcast lookup for common tokens and a join for the rest."""
    common = docs.sparkSession.sparkContext.broadcast(
        scores.filter("common").drop("common").toArrow().combine_chunks()
    )
    schema = ", ".join(
        [
            "n_tokens bigint",
            "rare array<binary>",
            *(f"{name} double" for name in METRIC_COLUMNS),
        ]
    )
    sums = map_texts("text", lambda: partial(_sum_common_tokens, common.value), schema)
    indexed = docs.select(
        monotonically_increasing_id().alias("row"), "id", "held_out", sums.alias("sums")
    )
    common_sums = materialize(indexed.select("row", "id", "held_out", "sums.*"))
    rare = common_sums.select("row", explode("rare").alias("token")).join(
        scores.filter(~col("common")), "token"
    )
    rare_sums = rare.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in METRIC_COLUMNS)
    )
    joined = common_sums.drop("rare").join(rare_sums, "row", "left")
    return joined.withColumns(
        {name: col(name) + zeroifnull(f"rare_{name}") for name in METRIC_COLUMNS}
    )


def _sum_common_tokens(common: pa.Table, texts: pa.Array) -> pa.Array:
    tokens, doc_idx = _split_tokens(texts)
    lookup_idx = pc.index_in(tokens, common["token"]).fill_null(-1).to_numpy()
    sums = [
        np.bincount(doc_idx, np.append(common[name], 0.0)[lookup_idx], len(texts))
        for name in METRIC_COLUMNS
    ]
    rare_idx = np.flatnonzero(lookup_idx < 0)
    rare_idx = rare_idx[np.argsort(doc_idx[rare_idx], kind="stable")]
    offsets = pa.array(
        sizes_to_offsets(np.bincount(doc_idx[rare_idx], minlength=len(texts))),
        pa.int32(),
    )
    rare = pa.ListArray.from_arrays(offsets, tokens.take(rare_idx))
    return pa.StructArray.from_arrays(
        [np.bincount(doc_idx), rare, *sums], ["n_tokens", "rare", *METRIC_COLUMNS]
    )
