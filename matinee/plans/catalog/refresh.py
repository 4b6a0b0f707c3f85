"""Restartable end-to-end catalog build, from source files to warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    xxhash64,
)

from matinee.plans.catalog import films, tags
from matinee.plans.catalog.pages import PAGE_TABLE
from matinee.sources.files import read_csv, read_pages
from matinee.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CatalogFiles:
    """Source paths: four CSV files or directories, and the pages in `page_format`."""

    movies: str
    links: str
    pages: str
    scores: str
    tags: str
    page_format: str = "parquet"
    multi_line: bool = False


@dataclass(frozen=True)
class CatalogTables:
    """The output table name for each job."""

    tag_profiles: str = tags.PROFILE_TABLE
    movie_catalog: str = films.CATALOG_TABLE
    movies_info: str = films.FILM_TABLE


def refresh_catalog(
    warehouse: Warehouse,
    files: CatalogFiles,
    threshold: float = tags.RELEVANCE_THRESHOLD,
    tables: CatalogTables = CatalogTables(),
    page_table: str = PAGE_TABLE,
) -> DataFrame:
    """Refresh the bronze and silver tables, and return a summary of each job's output.

    All sources are opened before anything is written. Each table records a fingerprint of its inputs and
    is rebuilt only when that changes, so rerunning an interrupted build skips the completed jobs.
    """
    spark = warehouse.spark
    scores = read_csv(spark, files.scores, tags.SCORE_COLUMNS, files.multi_line)
    tag_names = read_csv(spark, files.tags, tags.TAG_COLUMNS, files.multi_line)
    movies = read_csv(spark, files.movies, films.MOVIE_COLUMNS, files.multi_line)
    links = read_csv(spark, files.links, films.LINK_COLUMNS, files.multi_line)
    pages = read_pages(spark, files.pages, files.page_format)
    fingerprints = _fingerprint_sources(
        spark, [files.scores, files.tags, files.movies, files.links, files.pages]
    )

    def refresh_if_stale(
        table: str, df: DataFrame, inputs: list, keep_schema: bool = False
    ) -> DataFrame:
        if warehouse.marker(table).properties.get("built_from") != inputs:
            warehouse.overwrite(
                table, df, keep_schema=keep_schema, properties={"built_from": inputs}
            )
        return warehouse.read(table)

    profile_inputs = [
        fingerprints.get(files.scores),
        fingerprints.get(files.tags),
        files.multi_line,
        threshold,
    ]
    catalog_inputs = [
        fingerprints.get(files.movies),
        fingerprints.get(files.links),
        files.multi_line,
    ]
    page_inputs = [fingerprints.get(files.pages), files.page_format]
    profiles = tags.build_tag_profiles(scores, tag_names, threshold)
    profiles = refresh_if_stale(
        tables.tag_profiles, profiles, profile_inputs, keep_schema=True
    )
    catalog = refresh_if_stale(
        tables.movie_catalog, films.build_catalog(movies, links), catalog_inputs
    )
    merged = films.merge_films(
        catalog, refresh_if_stale(page_table, pages, page_inputs), profiles
    )
    refresh_if_stale(
        tables.movies_info, merged, [*profile_inputs, *catalog_inputs, *page_inputs]
    )
    return reduce(
        DataFrame.union,
        (
            _summarise_job_output(job, warehouse.read(table))
            for job, table in vars(tables).items()
        ),
    )


def _fingerprint_sources(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Hash the file names, sizes and modification times under each path, without opening any file."""
    listings = (
        spark.read.format("binaryFile")
        .load(path)
        .select(*_file_fingerprint_columns(path))
        for path in set(paths)
    )
    return dict(
        reduce(DataFrame.union, listings)
        .groupBy("source")
        .agg(bit_xor("stamp"))
        .collect()
    )


def _file_fingerprint_columns(source: str) -> list:
    return [
        lit(source).alias("source"),
        xxhash64("path", "length", "modificationTime").alias("stamp"),
    ]


def _summarise_job_output(job: str, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(job).alias("job"),
        count("*").alias("n_rows"),
        count_distinct("movie_id").alias("n_movies"),
        count_if(isnull("movie_id")).alias("n_null_ids"),
    )
