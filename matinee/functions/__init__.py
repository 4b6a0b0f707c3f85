"""Column expressions. All use only Spark built-in functions and work with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, transform

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once per row even if `func` references it repeatedly."""
    return transform(array(expr), func)[0]
