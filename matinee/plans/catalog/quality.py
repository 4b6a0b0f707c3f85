"""Data quality checks for the catalog sources and the merged film table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from matinee.functions import ColumnOrName, as_column
from matinee.functions.catalog import parse_relevance, extract_page_id_strict
from matinee.functions.text import empty_to_null
from matinee.operators.joins import flag_matches
from matinee.plans.catalog.films import merge_sources
from matinee.plans.catalog.tags import SCORE_COLUMNS
from matinee.sources.dataset import Dataset
from matinee.sources.warehouse import Warehouse

SOURCE_TABLES = ("genome_scores", "genome_tags", "movies", "links", "title_pages")
CLEAN_SCORE_TABLE = "bronze.clean_scores"
SCORE_QUARANTINE_TABLE = "quarantine.genome_scores"


def find_duplicate_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return total and distinct row counts for each duplicate key. Supports keys of one or two columns."""
    key_cols = {
        f"key_{position}": as_column(key) for position, key in enumerate(keys, 1)
    }
    variants = (
        df.withColumns(key_cols)
        .dropna(subset=list(key_cols))
        .groupBy(*key_cols, *df.columns)
        .count()
    )
    key_counts = variants.groupBy(*key_cols).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_variants")
    )
    second_key = col("key_2") if len(keys) > 1 else lit(None).cast("string")
    return key_counts.filter(col("n_rows") > 1).select(
        "key_1", second_key.alias("key_2"), "n_rows", "n_variants"
    )


def flag_invalid_scores(
    scores: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add a `reason` column with the first validation rule each score fails, or null if it is valid."""
    relevance = parse_relevance("relevance")
    has_missing_value = reduce(
        Column.__or__, (empty_to_null(name).isNull() for name in SCORE_COLUMNS)
    )
    reason = (
        when(has_missing_value, "missing_value")
        .when(relevance.isNull() | isnan(relevance), "not_a_number")
        .when(~relevance.between(0, 1), "out_of_range")
        .when(~col("known_tag"), "unknown_tag")
        .when(~col("known_movie"), "unknown_movie")
    )
    flagged = flag_matches(
        flag_matches(scores, tags, "tagid", "known_tag"),
        movies,
        "movieid",
        "known_movie",
    )
    return flagged.select(*SCORE_COLUMNS, reason.alias("reason"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Count null, empty and populated values for each column in a single pass."""
    profiles = array(*map(_column_profile, df.schema.fields))
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each catalog source."""
    dataset = Dataset(spark, data_dir)
    counts = (
        dataset.read(name).agg(lit(name).alias("source"), count("*").alias("n_rows"))
        for name in SOURCE_TABLES
    )
    return reduce(DataFrame.union, counts)


def report_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate source keys that cause join fan-out. One variant means exact duplicates; more mean a conflict."""
    dataset = Dataset(spark, data_dir)
    keys = {
        "genome_scores": ["movieid", "tagid"],
        "genome_tags": ["tagid"],
        "movies": ["movieid"],
        "links": ["movieid"],
        "title_pages": [extract_page_id_strict("url")],
    }
    duplicates = (
        find_duplicate_keys(dataset.read(name), keys[name]).select(
            lit(name).alias("source"), "*"
        )
        for name in keys
    )
    return reduce(DataFrame.union, duplicates)


def validate_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the tag scores into clean and quarantine tables, and return the quarantined rows."""
    warehouse = warehouse or Warehouse.fresh(spark)
    dataset = Dataset(spark, data_dir)
    flagged = flag_invalid_scores(*dataset.tag_tables(), dataset.read("movies"))
    columns = {
        CLEAN_SCORE_TABLE: flagged.drop("reason").columns,
        SCORE_QUARANTINE_TABLE: flagged.columns,
    }
    warehouse.overwrite_each(
        flagged,
        when(isnull("reason"), CLEAN_SCORE_TABLE).otherwise(SCORE_QUARANTINE_TABLE),
        columns,
    )
    return warehouse.read(SCORE_QUARANTINE_TABLE)


def report_catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each column in the merged film table."""
    return profile_columns(merge_sources(Dataset(spark, data_dir).catalog_sources()))


def _column_profile(field: StructField) -> Column:
    length_fn = {StringType: octet_length, ArrayType: array_size}.get(
        type(field.dataType)
    )
    n_empty = (
        count_if(length_fn(field.name) == 0) if length_fn else lit(0).cast("bigint")
    )
    return struct(
        lit(field.name).alias("column_name"),
        (count("*") - count(field.name)).alias("n_null"),
        n_empty.alias("n_empty"),
        (count(field.name) - n_empty).alias("n_filled"),
    )
