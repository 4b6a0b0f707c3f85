from __future__ import annotations

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    lit,
    md5,
    nullif,
    sort_array,
    when,
)

from matinee.operators.components import connected_components
from matinee.operators.fuzzy import join_within_one_edit
from matinee.operators.joins import (
    broadcast_if_small,
    flag_matches,
    semi_join_filter,
    lookup_join,
)
from matinee.operators.kmeans import assign_cells, refine_centroids, init_centroids
from matinee.operators.ranking import top_k, with_global_row_number
from matinee.operators.timelines import (
    aggregate_event_spans,
    merge_spans,
    with_total_before,
)
from tests.support import at, bag, get_executed_plan


def test_top_k_applies_limit_before_shuffle(spark):
    ranked_df = top_k(
        spark.range(1000).withColumn("group", col("id") % 2), ["group"], [desc("id")], 2
    )
    assert bag(ranked_df) == bag([(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(ranked_df)


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i % 3 or None, str(i)) for i in range(500)]
    numbered_df = with_global_row_number(
        spark.createDataFrame(rows, "n int, id string"), [desc("n"), asc("id")]
    )
    sorted_rows = sorted(rows, key=lambda row: (-(row[0] or 0), row[1]))
    assert bag(numbered_df) == bag(
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    )


def test_lookup_join_allows_skew_join_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(90_000, numPartitions=6).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 99)
    )
    lookup_df = facts_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(facts_df.join(lookup_df, "key"))
    assert "skew=true" in get_executed_plan(lookup_join(facts_df, lookup_df, "key"))


def test_flag_matches_does_not_drop_or_duplicate_rows(spark):
    facts_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert bag(flag_matches(facts_df, lookup_df, "key", "known")) == bag(
        [("a", True), ("a", True), ("b", False), (None, False)]
    )


def test_broadcasts_only_tables_within_row_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    broadcast_join_df, shuffle_join_df = (
        spark.range(50).join(broadcast_if_small(spark.range(10), limit), "id")
        for limit in (10, 9)
    )
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join_df)
    assert "BroadcastHashJoin" not in get_executed_plan(shuffle_join_df)
    assert bag(broadcast_join_df) == bag(shuffle_join_df)


def test_semi_join_filter_avoids_shuffle_for_small_key_set(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).select(nullif("id", lit(0)).alias("key"))
    filtered_df = df.transform(
        semi_join_filter(spark.createDataFrame([(7,), (7,), (None,)], "key bigint"))
    )
    assert bag(filtered_df) == bag([(7,), (None,)])
    assert "hashpartitioning" not in get_executed_plan(filtered_df)


def test_running_totals_include_only_strictly_earlier_changes(spark):
    rng = random.Random(1)
    changes = [
        (rng.choice("aab"), at(rng.randrange(0, 300, 10)), rng.choice([1, -1]))
        for _ in range(200)
    ]
    probes = [
        (key, at(minute))
        for key in ("a", "a", "b", "c", None)
        for minute in range(-10, 320, 5)
    ]
    totals_df = with_total_before(
        spark.createDataFrame(probes, "key string, moment timestamp_ntz"),
        spark.createDataFrame(changes, "key string, moment timestamp_ntz, amount int"),
        ["key"],
    )
    expected = [
        (
            key,
            as_of_ts,
            sum(
                amount
                for change_key, change_ts, amount in changes
                if change_key == key and change_ts < as_of_ts
            ),
        )
        for key, as_of_ts in probes
    ]
    assert bag(totals_df) == bag(expected)


def test_gap_equal_to_timeout_does_not_end_session(spark):
    gap = timedelta(minutes=30)
    events = [
        (1, at(minute), event_id)
        for event_id, minute in [
            (9, 0),
            (4, 0),
            (2, 30),
            (7, 60),
            (1, 90.001),
            (3, 100),
        ]
    ]
    spans_df = aggregate_event_spans(
        spark.createDataFrame(events, "user int, moment timestamp_ntz, id int"),
        "user",
        "moment",
        "id",
        gap,
    )
    assert bag(merge_spans(spans_df, "user", gap)) == bag(
        [(1, at(0), at(60), 4, 4), (1, at(90.001), at(100), 2, 1)]
    )


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_fuzzy_join_matches_brute_force(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé🚀", repeat=length)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "left string")
    distances = [
        (left, right, edit_distance(left, right))
        for left, right in product(texts, texts)
    ]
    assert bag(join_within_one_edit(df, "left", df.toDF("right"), "right")) == bag(
        pair for pair in distances if pair[2] <= 1
    )


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_handles_long_chains_and_hubs(
    spark, configure, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)})
    chain = [f"chain{i}" for i in random.Random(2).sample(range(200), 200)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"hub{i}") for i in range(100)),
        ("x", "y"),
        ("y", "x"),
        ("x", "x"),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    components_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert bag(components_df) == bag(
        [
            (sorted(chain),),
            (sorted(["hub", *(f"hub{n}" for n in range(100))]),),
            (["x", "y"],),
        ]
    )


def test_kmeans_finds_same_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    points = np.eye(4)[np.arange(400) % 4] + 0.05 * rng.normal(size=(400, 4))
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id int, embedding array<float>"
    )
    centroids, repartitioned_centroids = (
        refine_centroids(
            input_df,
            init_centroids(input_df, "id", 400, 4, 4, per_centre=10, even=False),
        )
        for input_df in (df, df.repartition(7))
    )
    assert np.array_equal(centroids, repartitioned_centroids)
    assert (
        assign_cells(df, centroids).select(col("id") % 4, "cell").distinct().count()
        == len(centroids)
        == 4
    )


def test_fuzzy_join_does_not_broadcast_blocking_keys(spark):
    texts_df = spark.range(50).select(md5(col("id").cast("string")))
    pairs_df = join_within_one_edit(texts_df.toDF("a"), "a", texts_df.toDF("b"), "b")
    assert "BroadcastExchange" not in get_executed_plan(pairs_df)
    assert bag(pairs_df) == bag((text, text, 0) for (text,) in texts_df.collect())
