"""Streaming sessionization of each user's chat questions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from matinee.operators.timelines import aggregate_event_spans, merge_spans
from matinee.sources.files import stream_parquet
from matinee.sources.warehouse import Warehouse
from matinee.streaming.batches import Batch, apply_stream

SESSION_TABLE = "gold.question_sessions"
SESSION_GAP = timedelta(minutes=30)


def update_sessions(
    warehouse: Warehouse,
    input_dir: str,
    gap: timedelta = SESSION_GAP,
    table: str = SESSION_TABLE,
) -> DataFrame:
    """Merge new questions from `input_dir` into their users' sessions, and return all sessions.

    Inactivity longer than `gap` starts a new session. Sessions are never finalized: each batch re-merges
    the sessions of its users, so a late-arriving question can merge two existing sessions.
    """

    def upsert_batch(batch: Batch) -> None:
        spans_df = aggregate_event_spans(
            batch.first_arrivals("query_id"), "user_id", "asked_at", "query_id", gap
        )
        if warehouse.exists(table):
            spans_df = spans_df.unionByName(warehouse.read_keys(table, batch.rows))
        warehouse.upsert(
            table,
            merge_spans(spans_df, "user_id", gap),
            ["user_id"],
            batch=batch.number,
        )

    question_stream = stream_parquet(warehouse.spark, input_dir, "questions").select(
        "query_id", "user_id", "asked_at"
    )
    apply_stream(question_stream.dropna(), warehouse, table, upsert_batch, "asked_at")
    return warehouse.read(table).withColumnsRenamed(
        {"n_events": "n_questions", "first_id": "first_query_id"}
    )
