"""SQL array expressions that run in near-linear time in the array length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from matinee.functions import evaluate_once


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array with an associative `combine` (cumulative sum by default).

    Uses a Hillis-Steele scan, doubling the stride at each step. Appending results one by one would take
    quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        last_step = floor(log2(greatest(size(items), lit(1))))
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return evaluate_once(values, scan)
