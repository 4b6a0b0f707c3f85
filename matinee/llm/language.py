"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from matinee.llm.batches import (
    map_texts,
    sizes_to_offsets,
    slice_by_size,
    text_bytes,
    slice_texts,
)
from matinee.llm.tables import unique_column_name

UNDETERMINED = "und"
# Maximum number of cells in the broadcast matrix: 512 languages at the default bucket count.
MAX_MODEL_CELLS = 1 << 25
WINDOW_CHARS = 1 << 15
# 2^64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that lower-cases texts and maps all n-grams of 1 to `longest` characters to buckets."""

    longest: int = 3
    bucket_bits: int = 16

    @property
    def n_buckets(self) -> int:
        return 1 << self.bucket_bits

    def sparse_rows(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse count matrices of bounded size as (text index per row, row offsets, bucket indices).

        A long text is split into several rows, which overlap so that every n-gram is counted exactly once.
        """
        overlap = self.longest - 1
        text_indices, windows = [], []
        for text_idx, text in enumerate(texts):
            padded = f"{' ' * overlap}{text.lower()} "
            for start in range(0, len(padded) - overlap, WINDOW_CHARS):
                text_indices.append(text_idx)
                windows.append(padded[start : start + WINDOW_CHARS + overlap])
        sizes = np.fromiter(map(len, windows), np.int64)
        for chunk in slice_by_size(sizes, WINDOW_CHARS):
            code_points = np.frombuffer(
                "".join(windows[chunk]).encode("utf-32-le"), "<u4"
            ).astype(np.uint64)
            mask = np.ones(len(code_points), bool)
            mask[sizes_to_offsets(sizes[chunk])[:-1, None] + np.arange(overlap)] = False
            offsets = sizes_to_offsets((sizes[chunk] - overlap) * self.longest)[:-1]
            yield np.array(text_indices[chunk]), offsets, self._buckets(
                code_points
            ).compress(mask, axis=0).ravel()

    def _buckets(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash buckets of the n-grams ending at each position."""
        buckets = np.empty((len(code_points), self.longest), np.intp)
        hashes = np.ones_like(code_points)
        for lookback in range(self.longest):
            hashes = (np.roll(hashes, 1) + code_points) * np.uint64(HASH_MULTIPLIER)
            buckets[:, lookback] = hashes >> np.uint64(64 - self.bucket_bits)
        return buckets


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model holding each language's log prior and per-bucket log probabilities."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        hasher: NgramHasher = NgramHasher(),
        smoothing: float = 0.1,
    ) -> LanguageIdentifier:
        """Fit the model on all rows with a language label and at least one letter. Duplicate rows are all counted.

        Counts are pre-aggregated per task, so a dominant language shuffles no more data than a rare one.
        Raises ValueError, rather than dropping languages, if the model would exceed `MAX_MODEL_CELLS`.
        """
        train_df = labelled_df.select(
            col(lang_col).cast("string").alias("lang"),
            text_bytes(text_col).alias("text"),
        )
        partial_counts_df = train_df.filter(col("lang").isNotNull()).mapInArrow(
            partial(_count_ngrams, hasher), "lang string, bucket bigint, n bigint"
        )
        totals_df = partial_counts_df.groupBy("lang", "bucket").agg(
            F.sum("n").alias("n")
        )
        max_languages = MAX_MODEL_CELLS // hasher.n_buckets
        per_language_df = totals_df.groupBy("lang").agg(
            collect_list(struct("bucket", "n")).alias("cells")
        )
        model = per_language_df.orderBy("lang").limit(max_languages + 1).toArrow()
        if model.num_rows > max_languages:
            raise ValueError(
                f"More than {max_languages} languages need a hasher with fewer bucket_bits."
            )

        counts = np.zeros((model.num_rows, hasher.n_buckets + 1))
        for row, cells in zip(counts, model["cells"]):
            buckets, bucket_counts = cells.values.flatten()
            row[buckets.to_numpy()] = bucket_counts.to_numpy()
        n_documents = counts[:, -1]
        smoothed = counts[:, :-1] + smoothing
        log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        # Ignore buckets unseen in training, as they would only favour the language with the least training text.
        log_probabilities[:, ~counts[:, :-1].any(axis=0)] = 0
        return cls(
            hasher,
            model["lang"].to_pylist(),
            np.log(n_documents / n_documents.sum()),
            log_probabilities,
        )

    def predict(self, documents_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the columns `lang_pred` and `score` (its posterior probability), without a shuffle.

        Texts are not truncated, and duplicate rows get identical results. The result is `und` with score 0 if the
        text is null or has no letters, or if the model is empty. Ties go to the language that sorts first.
        """
        broadcast_matrix = documents_df.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        classify = partial(_classify, self.hasher, self.languages, self.log_priors)
        prediction = map_texts(
            text_col,
            lambda: partial(classify, broadcast_matrix.value),
            "lang_pred string, score double",
        )
        temp_col = unique_column_name(documents_df, "verdict")
        scored_df = documents_df.withColumn(temp_col, prediction)
        return scored_df.withColumns(
            {field: col(temp_col)[field] for field in ("lang_pred", "score")}
        ).drop(temp_col)


def _decode(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count_ngrams(
    hasher: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language and bucket. An extra trailing bucket holds the document count."""
    counts = defaultdict(lambda: np.zeros(hasher.n_buckets + 1, np.int64))
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            labels = batch["lang"][chunk]
            texts = batch["text"][chunk]
            for language in labels.unique().to_pylist():
                examples = list(
                    filter(
                        _has_letter, _decode(texts.filter(pc.equal(labels, language)))
                    )
                )
                counts[language][-1] += len(examples)
                for _, _, buckets in hasher.sparse_rows(examples):
                    counts[language][:-1] += np.bincount(
                        buckets, minlength=hasher.n_buckets
                    )
    for language, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": row[nonzero],
            }
        )


def _classify(
    hasher: NgramHasher,
    languages: list[str],
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
    raw: pa.Array,
) -> pa.Array:
    texts = _decode(raw)
    log_joint = np.tile(log_priors, (len(texts), 1))
    for text_indices, offsets, buckets in hasher.sparse_rows(texts):
        for language_idx, weights in enumerate(log_probabilities):
            np.add.at(
                log_joint[:, language_idx],
                text_indices,
                np.add.reduceat(weights.take(buckets), offsets),
            )
    best_idx = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    if languages:
        has_letter = np.fromiter(map(_has_letter, texts), bool)
        best_idx[has_letter] = log_joint.argmax(axis=1)[has_letter]
        score[has_letter] = (
            1
            / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                has_letter
            ]
        )
    labels = pa.array([*languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(best_idx), pa.array(score)], ["lang_pred", "score"]
    )
