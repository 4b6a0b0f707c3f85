"""Corpus preprocessing pipeline: language ID, near-deduplication, PII masking, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last return only the columns of the `documents` table. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from matinee.llm.batches import text_bytes
from matinee.llm.bpe import BytePairVocabulary, encode_documents
from matinee.llm.language import LanguageIdentifier
from matinee.llm.mixing import mix_sources
from matinee.llm.pii import SpanClassifier
from matinee.llm.queries import RANK_FILE
from matinee.llm.simhash import drop_near_duplicates
from matinee.llm.tables import DOCUMENT_COLUMNS, read_table, get_tokenizer_path
from matinee.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and overwrite `lang`, null or not, with its prediction.

    Drops documents whose text is null or has no letters, or whose top language scores below `MIN_LANGUAGE_SCORE`.
    If there are no labels to train on, only documents without letters are dropped.
    """
    model = LanguageIdentifier.fit(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    confident_df = model.predict(docs).filter(col("score") >= MIN_LANGUAGE_SCORE)
    return confident_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_bits=2
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    masked_df = SpanClassifier.fit(docs).mask(docs)
    return masked_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null counts as its own source. Upsampled documents keep their original id.
    """
    return mix_sources(
        docs.select(*DOCUMENT_COLUMNS), temperature=2.0, epochs=1.0
    ).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE ids and flag lossless round trips. Null text is treated as empty."""
    encoded_df = encode_documents(
        docs, BytePairVocabulary.read(get_tokenizer_path(RANK_FILE)), round_trip=True
    )
    is_lossless = (col("decoded") == text_bytes("text")).alias("lossless")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", is_lossless
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("mix_sources", balance_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's `documents` table, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
