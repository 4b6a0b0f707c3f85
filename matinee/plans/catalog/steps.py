"""Standalone steps of the catalog build, for tracing data lineage and debugging dropped rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.functions import catalog as cells
from matinee.plans.catalog import films, pages, tags
from matinee.sources.dataset import Dataset
from matinee.sources.warehouse import Warehouse


def filter_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw scores above the relevance threshold."""
    return Dataset(spark, data_dir).read("genome_scores").filter(tags.is_relevant())


def select_score_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scores with columns renamed to match the catalog schema."""
    return tags.rename_score_columns(Dataset(spark, data_dir).read("genome_scores"))


def join_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the relevant scores to their tag names."""
    return tags.get_relevant_tags(*Dataset(spark, data_dir).tag_tables())


def collect_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each film's sorted tag names and their scores into parallel arrays."""
    film_tags = tags.aggregate_tags(join_tag_names(spark, data_dir))
    return film_tags.select(
        "movie_id",
        col("tags.tag").alias("tags"),
        col("tags.relevance").alias("relevances"),
    )


def tags_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's tag profile as a JSON string."""
    return tags.build_tag_profiles(*Dataset(spark, data_dir).tag_tables())


def join_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each film to its external IDs."""
    movies, links, _ = Dataset(spark, data_dir).film_tables()
    return films.attach_links(movies, links)


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of linked films, splitting each genre string into an array."""
    movies, links, _ = Dataset(spark, data_dir).film_tables()
    return films.build_catalog(movies, links)


def extract_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each page's release text."""
    return derive_column(spark, data_dir).select(
        "url", "details_release_date", "date_of_release"
    )


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add release date and year columns to the pages."""
    return pages.with_release_year(Dataset(spark, data_dir).read("title_pages"))


def extract_url_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL segment used as each page's ID."""
    return (
        Dataset(spark, data_dir)
        .read("title_pages")
        .select("url", cells.extract_url_segment("url").alias("segment"))
    )


def strip_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the leading letters from the URL segment to get each page's join key."""
    return extract_url_segments(spark, data_dir).withColumn(
        "imdb_id", cells.strip_id_prefix("segment")
    )


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the pages for the merge by adding their ID and renaming `title`."""
    return films.keyed_pages(Dataset(spark, data_dir).read("title_pages"))


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's genres, replacing null with an empty array."""
    return (
        Dataset(spark, data_dir)
        .read("title_pages")
        .select("url", cells.array_or_empty("genres").alias("genres"))
    )


def join_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog row to its pages."""
    return films.attach_pages(
        split_genres(spark, data_dir), Dataset(spark, data_dir).read("title_pages")
    )


def merge_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genres before and after merging in its page's genres."""
    return join_page_metadata(spark, data_dir).select(
        "movie_id", "url", "ml20_genres", "genres"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join films to their pages and drop `ml20_genres`, which the merged genres supersede."""
    return join_page_metadata(spark, data_dir).drop("ml20_genres")


def join_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each catalog row to its tag profile."""
    return films.attach_profiles(
        split_genres(spark, data_dir), tags_to_json(spark, data_dir)
    )


def catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the film table's 32 columns in a single query plan, without writing anything."""
    return films.merge_sources(Dataset(spark, data_dir).catalog_sources())


def overwrite_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = films.CATALOG_TABLE,
) -> DataFrame:
    """Write the catalog to a Spark table, overwriting its data and schema."""
    return (warehouse or _create_trace_warehouse(spark)).overwrite(
        table, split_genres(spark, data_dir)
    )


def overwrite_table_strict(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = tags.PROFILE_TABLE,
) -> DataFrame:
    """Write the tag profiles to a Spark table, overwriting its data but rejecting schema changes."""
    return (warehouse or _create_trace_warehouse(spark)).overwrite(
        table, tags_to_json(spark, data_dir), keep_schema=True
    )


def register_and_read_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = pages.PAGE_TABLE,
) -> DataFrame:
    """Register the pages as a table in the Spark catalog and read it by name."""
    warehouse = warehouse or _create_trace_warehouse(spark)
    warehouse.attach(table, Dataset(spark, data_dir).path("title_pages"))
    return spark.read.table(warehouse.prefix + table)


def _create_trace_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse whose table names are stable across calls, e.g. `trace_bronze.movies`."""
    return replace(Warehouse.fresh(spark), prefix="trace_")
