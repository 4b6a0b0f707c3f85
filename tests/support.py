"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import batch_jobs
from matinee.session import open_session
from matinee.sources.schemas import SCHEMAS
from matinee.statements import expand_statements


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def create_test_session(base_dir: str) -> SparkSession:
    """Create a session whose time zone has a DST transition in the test data's month, to expose time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        # Limit JIT compilation: jobs on small inputs finish before the higher tiers would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/catalog",
    }
    return open_session("local[*]", spark_conf)


def run_jobs_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, input_dir: str
) -> dict[str, Future[DataFrame]]:
    """Run the `job` of each selected test in the module concurrently, since small jobs leave most cores idle."""
    job_names = {
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    }

    def run_job(job: Callable[..., DataFrame]) -> DataFrame:
        result_df = job(spark, input_dir)
        result_df.collect()
        return result_df

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_job, job)
            for name, job in batch_jobs().items()
            if name in job_names
        }


def open_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = f"{input_dir}/{table}.parquet"
        if os.path.exists(path):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch(connection: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return connection.sql(expand_statements(sql)).fetchall()


def bag(rows: DataFrame | Iterable[Iterable[Any]]) -> Counter:
    """Return the rows as a multiset, treating NaNs as equal and rounding floats to nine decimal places."""
    return Counter(
        map(_to_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(expand_statements(sql))
    assert actual.columns == expected.columns
    actual_rows = bag(actual)
    expected_rows = bag(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:2]}, {len(missing)} missing {missing[:2]}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd()
    return execution.executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows read by its file scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "FileSourceScan" in leaf.getClass().getName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, Counter]:
    """Run `action` and return its result with the total rows and bytes shuffled and written by its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, metrics = sc.statusTracker(), Counter()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )
        metrics.update(
            written_rows=stage.outputRecords(), written_bytes=stage.outputBytes()
        )
    return result, metrics


def create_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with a source table's schema from tuples or dicts. Columns omitted from a dict are null."""
    return spark.createDataFrame(list(rows), SCHEMAS[table_name])


def at(minutes: float) -> datetime:
    """Return a timestamp offset by `minutes` from a base time shortly before DST starts in the session time zone."""
    return datetime(2025, 3, 9, 1) + timedelta(minutes=minutes)


def _to_comparable(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )
