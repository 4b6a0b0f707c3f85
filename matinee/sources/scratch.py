"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import write_files
from matinee.sources.paths import SharedPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[SharedPath]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matinee-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/matinee-{label}-{uuid.uuid4().hex}"
    path = SharedPath(spark, scratch_dir)
    path.make_folder()
    path.delete_on_exit()
    return scratch_dir


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    The result is written as Parquet to shared storage, so it survives executor loss, supports column
    pruning and gives the planner size statistics. The directory is deleted on application exit.
    """
    spark = df.sparkSession
    scratch_dir = new_folder(spark, "step")
    _scoped_scratch_paths.get([]).append(SharedPath(spark, scratch_dir))
    write_files(df, scratch_dir, maxRecordsPerFile=rows_per_file)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created in this block. For long-running applications."""
    scratch_paths: list[SharedPath] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            path.delete()
