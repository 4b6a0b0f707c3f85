"""Moderation of generated text before it is shown: leak redaction, blocklist filtering and PII masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from matinee.functions.redaction import (
    count_contacts,
    count_leaks,
    mask_contacts,
    remove_leaks,
)
from matinee.plans.monitoring.log import shown_answers, unpack_exchanges
from matinee.plans.rules.lexicon import listed_words, terms_of
from matinee.sources.dataset import Dataset
from matinee.sources.warehouse import Warehouse

MASKED_LOG_TABLE = "gold.masked_exchanges"


def redact_leaks(answers: DataFrame) -> DataFrame:
    """Remove and count the lines in each answer that leak internal data."""
    return answers.select(
        "request_id",
        count_leaks("answer").alias("n_leaks"),
        remove_leaks("answer").alias("answer"),
    )


def with_blocked_count(
    answers: DataFrame, lexicon: DataFrame, key: str = "request_id"
) -> DataFrame:
    """Add `n_blocked`, the number of blocklisted words in each `answer`."""
    blocked_words = listed_words(answers, key, "answer", terms_of(lexicon, "block"))
    counts = blocked_words.groupBy(key).agg(count("*").alias("n_blocked"))
    return answers.join(counts, key, "left").fillna({"n_blocked": 0})


def withhold_unsafe(answers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the blocklisted words in each answer, and withhold the whole answer if it contains any."""
    is_safe = col("n_blocked") == 0
    return with_blocked_count(answers, lexicon).select(
        "request_id",
        "n_blocked",
        when(is_safe, "ok").otherwise("withheld").alias("status"),
        when(is_safe, col("answer")).alias("answer"),
    )


def mask_exchanges(exchanges: DataFrame) -> DataFrame:
    """Mask email addresses and phone numbers in questions and answers, and drop user ids and payloads."""
    return unpack_exchanges(exchanges).select(
        "request_id",
        "row_index",
        mask_contacts("query").alias("query"),
        mask_contacts("answer").alias("answer"),
        (count_contacts("query") + count_contacts("answer")).alias("n_masked"),
    )


def redact_internal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged answers without the lines that leak internal ids, tags or tag scores."""
    return redact_leaks(shown_answers(Dataset(spark, data_dir).exchanges()))


def withhold_unsafe_logged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged answers, withholding any that contain a blocklisted word."""
    dataset = Dataset(spark, data_dir)
    return withhold_unsafe(shown_answers(dataset.exchanges()), dataset.read("lexicon"))


def mask_personal_data(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a PII-masked copy of the serving log for sharing."""
    masked = mask_exchanges(Dataset(spark, data_dir).exchanges())
    return (warehouse or Warehouse.fresh(spark)).overwrite(MASKED_LOG_TABLE, masked)
