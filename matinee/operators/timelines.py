"""Event-time running totals and sessionization, bucketed by time to spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct

from matinee.functions.times import as_interval
from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize


def with_total_before(
    df: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    bucket_duration: str = "1 hour",
) -> DataFrame:
    """Add a point-in-time `total` to each row: the sum of its key's deltas strictly before its `moment`.

    `deltas` has the key columns, `moment` and `amount`. The total is the running sum within the row's time bucket
    plus the totals of earlier buckets. One window covers a bucket's distinct timestamps and the other has one
    row per bucket, so no window partition holds all the rows of a key.
    """
    zero_deltas = df.select(*keys, "moment", lit(0).alias("amount")).dropna()
    timeline = materialize(
        deltas.select(*keys, "moment", "amount")
        .unionByName(zero_deltas)
        .groupBy(*keys, "moment")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("slice", F.window("moment", bucket_duration)["start"])
    )
    amount = col("amount")
    prior_bucket_totals = (
        timeline.groupBy(*keys, "slice")
        .agg(F.sum(amount).alias("amount"))
        .withColumn(
            "carried",
            F.sum(amount).over(Window.partitionBy(*keys).orderBy("slice")) - amount,
        )
        .drop("amount")
    )
    bucket_running_sum = (
        F.sum(amount).over(Window.partitionBy(*keys, "slice").orderBy("moment"))
        - amount
    )
    total = (col("carried") + bucket_running_sum).alias("total")
    totals = timeline.join(prior_bucket_totals, [*keys, "slice"]).select(
        *keys, "moment", total
    )
    return lookup_join(
        df, totals.filter(col("total") != 0), [*keys, "moment"], "left"
    ).fillna({"total": 0})


def aggregate_event_spans(
    events: DataFrame, key: str, time_col: str, id_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events per key and tumbling window into spans: `started_at`, `ended_at`, `n_events`, `first_id`.

    The window duration equals the session gap, so a window's events always belong to the same session.
    Each key is reduced to one row per window, regardless of its event count.
    """
    time_window = F.window(time_col, as_interval(gap))
    spans = events.groupBy(key, time_window.alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        count("*").alias("n_events"),
        min_by(id_col, struct(time_col, id_col)).alias("first_id"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart into sessions. The output can be merged again."""
    window = Window.partitionBy(key).orderBy("started_at", "first_id")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("started_at") > max_previous_end + lit(gap))
        .withColumn("session", count_if("opens").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_events").alias("n_events"),
            min_by("first_id", struct("started_at", "first_id")).alias("first_id"),
        )
        .drop("session")
    )
