"""Test that each stream matches its batch result when rows arrive out of order over several micro-batches."""

from __future__ import annotations

import json
import random
from functools import partial
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from matinee.plans.catalog import films
from matinee.plans.monitoring.health import report_serving_health
from matinee.sources.warehouse import Warehouse
from matinee.streaming import catalog, serving, sessions
from tests.support import (
    assert_same_rows,
    at,
    bag,
    fetch,
    open_duckdb,
    create_source_df,
)


def deliver_in_batches(data, table: str, input_dir: Path, write_file=pq.write_table):
    """Write the table's rows to three files in `input_dir` in random order, yielding the directory after each file."""
    arrow_table = pq.read_table(data.path(table))
    shuffled_indices = random.Random(4).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    input_dir.mkdir()
    for batch_index in range(3):
        write_file(
            arrow_table.take(shuffled_indices[batch_index::3]),
            input_dir / f"part-{batch_index}",
        )
        yield str(input_dir)


def fail_before_commit(table: str, warehouse: Warehouse) -> Warehouse:
    """Return a warehouse with the same root that fails after writing a batch to `table` but before committing it."""

    class FailingWarehouse(Warehouse):
        def _finish(self, name, marker, **options):
            if name == table and marker.batch:
                raise InterruptedError
            return super()._finish(name, marker, **options)

    return FailingWarehouse(warehouse.spark, warehouse.root)


def test_unpacked_log_matches_batch(data, sql, warehouse, tmp_path):
    for input_dir in deliver_in_batches(data, "payload_log", tmp_path / "in"):
        unpacked_df, quarantined_df = serving.unpack_new_exchanges(warehouse, input_dir)
    assert_same_rows(unpacked_df, sql, "FROM ${unpacked_exchanges}")
    quarantine_query = "SELECT request_id, request FROM ${inference_log} ANTI JOIN ${request_payload} USING (request_id)"
    assert_same_rows(
        quarantined_df.select("request_id", "request"), sql, quarantine_query
    )


def test_hourly_traffic_matches_batch(data, sql, warehouse, tmp_path):
    for input_dir in deliver_in_batches(data, "payload_log", tmp_path / "in"):
        serving.update_traffic(warehouse, input_dir)
    assert_same_rows(
        serving.update_traffic(warehouse, input_dir), sql, "FROM ${hourly_traffic}"
    )
    assert warehouse.marker(serving.TRAFFIC_TABLE).number == 3


def test_vote_join_matches_batch(data, sql, warehouse, tmp_path):
    log_batches = deliver_in_batches(data, "payload_log", tmp_path / "log")
    for input_dirs in zip(
        log_batches, deliver_in_batches(data, "feedback", tmp_path / "votes")
    ):
        joined_df = serving.join_new_votes(warehouse, *input_dirs)
    assert_same_rows(joined_df, sql, "FROM ${voted_exchanges}")


def test_vote_join_matches_across_midnight_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    requests = [
        {"request_id": i, "request_ts": at(-70), "model_name": "chat"} for i in (1, 2)
    ]
    votes = [(i, 7, i, "film", at(-10), True) for i in (1, 2)]
    for request_index, vote_index in [(0, 1), (1, 0), (0, 0)]:
        create_source_df(spark, "payload_log", [requests[request_index]]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/log")
        create_source_df(spark, "feedback", [votes[vote_index]]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/votes")
        joined_df = serving.join_new_votes(
            warehouse, f"{tmp_path}/log", f"{tmp_path}/votes"
        )
    assert bag(joined_df.select("feedback_id", "request_id")) == bag([(1, 1), (2, 2)])


def test_sessions_match_batch(data, sql, warehouse, tmp_path):
    for input_dir in deliver_in_batches(data, "questions", tmp_path / "in"):
        sessions_df = sessions.update_sessions(warehouse, input_dir)
    assert_same_rows(sessions_df, sql, "FROM ${question_sessions}")


def test_late_arriving_question_merges_two_sessions(spark, warehouse, tmp_path):
    session_counts = []
    for minutes in ([], [0, 60], [30, 60]):
        rows = [
            {"query_id": minute, "user_id": 1, "asked_at": at(minute)}
            for minute in minutes
        ]
        create_source_df(spark, "questions", rows).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        sessions_df = sessions.update_sessions(warehouse, str(tmp_path / "in"))
        session_counts.append(sessions_df.count())
    assert session_counts == [0, 2, 1]
    assert bag(sessions_df) == bag([(1, at(0), at(60), 3, 0)])


def test_tag_profiles_recover_from_failure_while_new_files_arrive(
    data, sql, warehouse, tmp_path
):
    batches = deliver_in_batches(
        data, "genome_scores", tmp_path / "in", pyarrow.csv.write_csv
    )
    update_profiles = partial(
        catalog.update_tag_profiles, tag_names=data.read("genome_tags"), multi_line=True
    )
    update_profiles(warehouse, next(batches))
    with pytest.raises(InterruptedError):
        update_profiles(
            fail_before_commit(catalog.LIVE_PROFILE_TABLE, warehouse), next(batches)
        )
    assert_same_rows(
        update_profiles(warehouse, next(batches)), sql, "FROM ${live_tag_profiles}"
    )


def test_film_table_matches_batch(data, sql, warehouse, tmp_path):
    films.write_bronze_tables(warehouse, data)
    for input_dir in deliver_in_batches(data, "page_feed", tmp_path / "in"):
        films_df = catalog.update_film_table(warehouse, input_dir)
    assert_same_rows(films_df, sql, "FROM ${live_film_table}")


def test_film_table_recovers_from_failure_between_writes(awkward, warehouse, tmp_path):
    films.write_bronze_tables(warehouse, awkward)
    for input_dir in deliver_in_batches(awkward, "page_feed", tmp_path / "in"):
        with pytest.raises(InterruptedError):
            catalog.update_film_table(
                fail_before_commit(catalog.LIVE_PAGE_TABLE, warehouse), input_dir
            )
        films_df = catalog.update_film_table(warehouse, input_dir)
    connection = open_duckdb(awkward.folder)
    assert_same_rows(films_df, connection, "FROM ${live_film_table}")
    assert_same_rows(
        warehouse.read(catalog.LIVE_FEED_QUARANTINE),
        connection,
        "FROM page_feed ANTI JOIN ${json_ingest} USING (line_id)",
    )
    films.merge_tables(warehouse)
    assert_same_rows(
        catalog.update_film_table(warehouse, input_dir),
        connection,
        "FROM ${live_film_table}",
    )
