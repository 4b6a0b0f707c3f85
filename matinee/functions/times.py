"""Helpers for UTC timestamps stored as TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

from matinee.functions import ColumnOrName, as_column


def epoch_millis(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole milliseconds since the Unix epoch."""
    seconds = (as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18, 6)"
    )
    return floor(seconds * 1000).cast("bigint")


def as_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for time windows and watermarks."""
    return f"{duration // timedelta(microseconds=1)} microseconds"
