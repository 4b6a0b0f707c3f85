from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from matinee.llm import mixing
from matinee.llm.mixing import mix_sources, compute_sampling_rates
from matinee.llm.queries import mixed_corpus
from matinee.llm.tables import DOCUMENT_COLUMNS, read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import bag, data_dir, get_executed_plan


@pytest.fixture(scope="module")
def corpus(spark):
    source = when(col("id") < 8000, "web").when(col("id") < 9500, "books")
    columns = [
        col("id").alias("doc_id"),
        lit("text").alias("text"),
        source.alias("source"),
    ]
    return spark.range(10_000).select(
        *columns, when(source == "books", 40).otherwise(10).alias("n_chars")
    )


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_and_source_weights(corpus):
    weights = {"web": 1, "books": 2, None: 1, "absent": 5}
    rates = {"web": 29 / 32, "books": 29 / 12, None: 14.5}
    mixed_rows = mix_sources(corpus, weights, epochs=2, seed=3).collect()
    hashed_rows = corpus.select(
        "doc_id", "source", xxhash64(lit(3), "doc_id", "text")
    ).collect()
    copy_counts = {
        doc_id: poisson_quantile(rates[source], (row_hash % 2**64 >> 11) / 2**53)
        for doc_id, source, row_hash in hashed_rows
    }
    assert bag((row.doc_id, row["copy"]) for row in mixed_rows) == bag(
        (doc_id, n) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    )
    for source, share in {"web": 0.25, "books": 0.5, None: 0.25}.items():
        assert sum(
            row.n_chars for row in mixed_rows if row.source == source
        ) == pytest.approx(share * 290_000, rel=0.05)


def test_shuffle_is_global_balanced_and_deterministic(corpus, configure, monkeypatch):
    mixed_df = mix_sources(corpus)
    rows = mixed_df.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len({row.source for row in rows[:200]}) == 3
    partition_sizes = [
        row[1] for row in mixed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )
    assert mix_sources(corpus, seed=1).collect() != rows
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert mix_sources(corpus.repartition(5)).collect() == rows


def test_range_partition_count_scales_with_output_size(corpus):
    mixed_df = mix_sources(corpus, epochs=2, range_size=12_000)
    rows = mixed_df.withColumn("range", spark_partition_id()).collect()
    partition_sizes = Counter()
    for row in rows:
        partition_sizes[row.range] += row.n_chars
    assert len(partition_sizes) == 25 and max(partition_sizes.values()) < 1.15 * 12_000
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)


@pytest.mark.parametrize("n_notes", [1, 6000])
def test_hot_key_preserves_source_share_without_partition_skew(
    spark, configure, monkeypatch, n_notes
):
    is_hot_key = col("id") < 6000
    documents_df = spark.range(12_000).select(
        when(~is_hot_key, col("id")).alias("doc_id"),
        lit("text").alias("text"),
        when(is_hot_key, "mirror").otherwise("web").alias("source"),
        create_map(lit("note"), col("id") % n_notes).alias("notes"),
    )
    rows = (
        mix_sources(documents_df, size_col=None)
        .withColumn("range", spark_partition_id())
        .collect()
    )
    hot_key_rows = [row for row in rows if row.source == "mirror"]
    assert len(hot_key_rows) == pytest.approx(6000, rel=0.05)
    assert sum(row["copy"] == 0 for row in hot_key_rows) == pytest.approx(
        6000 * (1 - math.exp(-1)), rel=0.05
    )
    assert len({row.shuffle_key for row in rows}) == len(rows)
    assert (
        max(Counter(row.range for row in hot_key_rows).values())
        < 1.2 * len(hot_key_rows) / 8
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(mixing, "REPEATS_PER_SLICE", 100)
    assert mix_sources(documents_df.repartition(5), size_col=None).collect() == [
        row[:-1] for row in rows
    ]


def test_temperature_flattens_source_distribution(corpus):
    total_weight = sum(map(math.sqrt, (8000, 1500, 500)))
    expected = [(size, math.sqrt(size) / total_weight) for size in (8000, 1500, 500)]
    assert bag(
        compute_sampling_rates(corpus, size_col=None).select("size", "target_share")
    ) == bag(expected)
    with pytest.raises(ValueError):
        compute_sampling_rates(corpus, {"web": -1})


def test_single_document_can_be_heavily_upsampled(spark):
    copy_indices = [
        row["copy"]
        for row in mix_sources(
            create_documents_df(spark, ["only"]), epochs=20_000
        ).collect()
    ]
    assert (
        sorted(copy_indices) == list(range(len(copy_indices)))
        and abs(len(copy_indices) - 20_000) < 600
    )


def test_handles_nulls_long_texts_duplicates_and_conflicting_columns(spark):
    rows = [
        (None,) * 5,
        (1, "", None, "a", 0),
        (2, "x" * 500_000, "en", "a", -1),
        *[(3, "twice", "en", "b", 5)] * 2,
    ]
    conflicting_cols = [
        "rate",
        "poisson",
        "draw",
        "n_copies",
        "first_copy",
        "slice",
        "slice_end",
        "count",
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (4, "no weight", "en", "c", 9)], DOCUMENT_SCHEMA),
        *conflicting_cols,
        "copy",
    )
    mixed_rows = mix_sources(
        documents_df, {None: 1, "a": 2, "b": 10}, epochs=8
    ).collect()
    assert {tuple(row[:13]) for row in mixed_rows} == {
        (*row, *["clash"] * 8) for row in rows
    }
    copy_indices = sorted(row["copy"] for row in mixed_rows if row.doc_id == 3)
    max_copies = copy_indices[-1] + 1
    min_copies = len(copy_indices) - copy_indices[-1] - 1
    assert min_copies > 0 and copy_indices == sorted(
        [*range(max_copies), *range(min_copies)]
    )
    assert (
        mix_sources(documents_df, {"absent": 1}).collect()
        == mix_sources(documents_df.limit(0)).collect()
        == []
    )


def test_report_preserves_document_columns_and_uses_no_python_udfs(spark):
    mixed_df = mixed_corpus(spark, data_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))
    assert set(bag(mixed_df.select(*DOCUMENT_COLUMNS))) < set(
        bag(read_table(spark, data_dir("sf0.01"), "documents"))
    )
    assert mixed_df.count() == pytest.approx(1000, abs=120)
