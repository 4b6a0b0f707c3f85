"""Streaming jobs for the serving log: question and answer extraction, hourly metrics and vote attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    window,
)

from matinee.operators.joins import lookup_join
from matinee.plans.monitoring.health import is_http_error
from matinee.plans.monitoring.log import unpack_exchanges
from matinee.plans.monitoring.outcomes import position_in_context
from matinee.sources.files import stream_parquet
from matinee.sources.warehouse import Warehouse
from matinee.streaming.batches import Batch, apply_stream

UNPACKED_TABLE = "silver.unpacked_exchanges"
TRAFFIC_TABLE = "gold.hourly_traffic"
VOTED_TABLE = "silver.voted_exchanges"
VOTE_ATTRIBUTION_WINDOW = timedelta(hours=1)
REQUEST_COLUMNS = ["request_id", "request_ts", "model_name", "model_version"]
VOTE_COLUMNS = ["feedback_id", "request_id", "movie_id", "voted_at", "liked"]


def unpack_new_exchanges(
    warehouse: Warehouse, input_dir: str, table: str = UNPACKED_TABLE
) -> tuple[DataFrame, DataFrame]:
    """Unpack new exchanges from `input_dir`. Return all flattened rows and all quarantined requests.

    Both are partitions of the same table, so a single write routes each request to exactly one of them.
    """
    output_columns = [
        "request_id",
        "row_index",
        "request_ts",
        "model_name",
        "model_version",
        "query",
        "answer",
    ]

    def unpack_batch(batch: Batch) -> None:
        is_malformed = isnull("row_index")
        unpacked_df = unpack_exchanges(
            batch.first_arrivals("request_id"), keep_unreadable=True
        ).select(
            *output_columns,
            when(is_malformed, col("request")).alias("request"),
            is_malformed.alias("quarantined"),
        )
        warehouse.append(
            table, unpacked_df, partition_by=["quarantined"], batch=batch.number
        )

    log_stream = stream_parquet(warehouse.spark, input_dir, "payload_log")
    apply_stream(
        log_stream.select(*REQUEST_COLUMNS, "request", "response"),
        warehouse,
        table,
        unpack_batch,
        "request_ts",
    )
    exchanges_df = warehouse.read(table)
    quarantine_df = exchanges_df.filter("quarantined").select(
        *REQUEST_COLUMNS, "request"
    )
    return (
        exchanges_df.filter(~col("quarantined")).select(*output_columns),
        quarantine_df,
    )


def update_traffic(
    warehouse: Warehouse, input_dir: str, table: str = TRAFFIC_TABLE
) -> DataFrame:
    """Merge new exchanges from `input_dir` into the hourly traffic metrics, and return all metrics.

    The table stores sums rather than means, so a window can be updated with arbitrarily late data.
    """
    keys = ["window_start", "model_name"]
    sum_columns = ["n_requests", "n_errors", "n_timed", "total_ms"]

    def upsert_batch(batch: Batch) -> None:
        metrics_df = _aggregate_hourly_traffic(batch.first_arrivals("request_id"))
        if warehouse.exists(table):
            existing_df = warehouse.read_keys(
                table, _aggregate_hourly_traffic(batch.rows)
            )
            metrics_df = (
                metrics_df.unionByName(existing_df)
                .groupBy(*keys)
                .agg(*(F.sum(name).alias(name) for name in sum_columns))
            )
        warehouse.upsert(table, metrics_df, keys, batch=batch.number)

    log_stream = stream_parquet(warehouse.spark, input_dir, "payload_log").select(
        *REQUEST_COLUMNS, "status_code", "execution_ms"
    )
    apply_stream(log_stream, warehouse, table, upsert_batch, "request_ts")
    mean_ms = try_divide("total_ms", "n_timed").alias("mean_ms")
    return warehouse.read(table).select(*keys, "n_requests", "n_errors", mean_ms)


def join_new_votes(
    warehouse: Warehouse,
    log_dir: str,
    vote_dir: str,
    attribution_window: timedelta = VOTE_ATTRIBUTION_WINDOW,
    table: str = VOTED_TABLE,
) -> DataFrame:
    """Join votes to their exchanges when cast within `attribution_window` after the request, and return all matches.

    Either side may arrive first, with no limit on lateness. Each match is written by the batch that completes the pair.
    """

    def join_batch(batch: Batch) -> None:
        requests_df = batch.nearby(
            [*REQUEST_COLUMNS, "context_ids"], attribution_window
        ).filter(isnotnull("request_ts"))
        votes_df = batch.nearby(VOTE_COLUMNS, attribution_window).filter(
            isnotnull("voted_at")
        )
        joined_df = lookup_join(
            votes_df.withColumnRenamed("new", "new_vote"), requests_df, "request_id"
        )
        in_window = col("voted_at").between(
            col("request_ts"), col("request_ts") + lit(attribution_window)
        )
        matched_df = joined_df.filter(
            in_window & (col("new") | col("new_vote"))
        ).withColumn("place", position_in_context())
        output_columns = [
            "feedback_id",
            "request_id",
            "movie_id",
            "liked",
            "model_name",
            "model_version",
            "place",
        ]
        warehouse.append(table, matched_df.select(*output_columns), batch=batch.number)

    log_stream = stream_parquet(warehouse.spark, log_dir, "payload_log").select(
        *REQUEST_COLUMNS, "context_ids"
    )
    vote_stream = stream_parquet(warehouse.spark, vote_dir, "feedback").select(
        *VOTE_COLUMNS
    )
    event_stream = log_stream.unionByName(
        vote_stream.filter(isnotnull("request_id")), allowMissingColumns=True
    )
    apply_stream(
        event_stream, warehouse, table, join_batch, coalesce("request_ts", "voted_at")
    )
    return warehouse.read(table)


def _aggregate_hourly_traffic(exchanges_df: DataFrame) -> DataFrame:
    window_start = window("request_ts", "1 hour")["start"]
    return exchanges_df.groupBy(window_start.alias("window_start"), "model_name").agg(
        count("*").alias("n_requests"),
        count_if(is_http_error()).alias("n_errors"),
        count("execution_ms").alias("n_timed"),
        F.sum(col("execution_ms").cast("double")).alias("total_ms"),
    )
