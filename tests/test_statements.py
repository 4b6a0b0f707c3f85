"""Tests for batch jobs that have a reference SQL statement."""

from __future__ import annotations

import re

import pytest

from matinee.jobs import batch_jobs
from matinee.statements import SQL_FILES, load_statement
from tests.support import get_executed_plan, run_jobs_concurrently

# Each SQL statement is named after its job, unless several jobs share it.
STATEMENTS = {name: name for name in batch_jobs() if name in SQL_FILES} | {
    "overwrite_table": "movie_catalog",
    "overwrite_table_strict": "tag_profiles",
    "tags_to_json": "tag_profiles",
    "split_genres": "movie_catalog",
    "derive_column": "dated_pages",
    "rename_column": "keyed_pages",
    "catalog_projection": "movies_info",
}


@pytest.fixture(scope="module")
def results(request, data):
    return run_jobs_concurrently(request, data.spark, data.folder)


@pytest.mark.parametrize("job", STATEMENTS)
def test_plan_has_no_cross_join_or_row_at_a_time_udf(job, results):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_executed_plan(results[job].result()),
    )
