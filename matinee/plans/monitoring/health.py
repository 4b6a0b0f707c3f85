"""Traffic, error and latency metrics for the serving endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from matinee.plans.monitoring.log import decode_responses, request_date
from matinee.sources.dataset import Dataset

PERCENTILES = (50, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A HyperLogLog sketch with 2 ** 14 registers estimates distinct users with a standard error of 0.8%.
USER_SKETCH_BITS = 14


def is_http_error() -> Column:
    """Return whether the status code is null or not 200."""
    return ~col("status_code").eqNullSafe(200)


def summarise_health(payload_log: DataFrame) -> DataFrame:
    """Aggregate metrics per day and model version. Responses are decoded first to avoid shuffling their text."""
    return (
        decode_responses(payload_log)
        .dropDuplicates(["request_id"])
        .groupBy(request_date(), "model_name", "model_version")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("user_id").alias("n_users"),
            count_if(is_http_error()).alias("n_http_errors"),
            count_if(col("status") != "ok").alias("n_unanswered"),
            avg("execution_ms").alias("mean_ms"),
            F.max("execution_ms").alias("max_ms"),
        )
    )


def estimate_latency_quantiles(exchanges: DataFrame) -> DataFrame:
    """Estimate latency percentiles and distinct users per model and day, using bounded-memory sketches.

    Each model also gets a rollup row across all days, with a null `request_date`.
    """
    dated_exchanges = exchanges.select("*", request_date())
    estimates = dated_exchanges.groupingSets(
        [["model_name", "request_date"], ["model_name"]], "model_name", "request_date"
    ).agg(
        count("*").alias("n_requests"),
        percentile_approx(
            "execution_ms",
            [percent / 100 for percent in PERCENTILES],
            QUANTILE_ACCURACY,
        ).alias("ms"),
        hll_sketch_estimate(hll_sketch_agg("user_id", USER_SKETCH_BITS)).alias(
            "n_users"
        ),
    )
    percentile_cols = (
        col("ms")[i].alias(f"p{percent}_ms") for i, percent in enumerate(PERCENTILES)
    )
    return estimates.select(
        "model_name", "request_date", "n_requests", *percentile_cols, "n_users"
    )


def report_serving_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, users, failures and latency per day and model version."""
    return summarise_health(Dataset(spark, data_dir).read("payload_log", spread=True))


def report_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate latency percentiles and distinct users per model, by day and overall."""
    return estimate_latency_quantiles(Dataset(spark, data_dir).exchanges())
