"""Build the film catalog and join it with crawled pages and tag profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, isnotnull, length

from matinee.functions.catalog import (
    nan_to_null,
    merge_genres,
    split_genres,
    extract_page_id_strict,
)
from matinee.functions.text import empty_to_null
from matinee.operators.joins import lookup_join
from matinee.plans.catalog.pages import PAGE_TABLE
from matinee.plans.catalog.tags import (
    PROFILE_TABLE,
    RELEVANCE_THRESHOLD,
    build_tag_profiles,
)
from matinee.sources.dataset import CatalogSources, Dataset
from matinee.sources.files import read_csv
from matinee.sources.warehouse import Warehouse

MOVIE_COLUMNS = ("movieid", "title", "genres")
LINK_COLUMNS = ("movieid", "imdbid")
CATALOG_TABLE = "bronze.movies"
FILM_TABLE = "silver.movies_info"

# Film table columns, in the order that downstream consumers expect.
FILM_COLUMNS = [
    "movie_id",
    "title",
    "imdb_id",
    "imdb_title",
    "awards",
    "genome_tags",
    "boxoffice_budget",
    "credit",
    "critics_review_count",
    "details_also_known_as",
    "details_countries_of_origin",
    "details_filming_locations",
    "details_language",
    "details_official_site",
    "details_production_companies",
    "details_release_date",
    "episode_count",
    "featured_review",
    "genres",
    "imdb_rating",
    "imdb_rating_count",
    "media_type",
    "popularity",
    "presentation",
    "review_count",
    "review_rating",
    "specs_aspect_ratio",
    "specs_color",
    "specs_sound_mix",
    "storyline",
    "top_cast",
    "url",
]


def attach_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Left join films to their IMDb ids, without deduplicating."""
    films = movies.select(*map(empty_to_null, MOVIE_COLUMNS)).toDF(
        "movie_id", "title", "genres"
    )
    return films.join(_select_link_ids(links), "movie_id", "left")


def build_catalog(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Return films with their `imdb_id` and their genres as an array."""
    linked = attach_links(movies, links)
    return linked.select(
        "movie_id", "title", split_genres("genres").alias("ml20_genres"), "imdb_id"
    )


def load_catalog(
    warehouse: Warehouse,
    movies_path: str,
    links_path: str,
    table: str = CATALOG_TABLE,
    multi_line: bool = False,
) -> DataFrame:
    """Build the catalog from CSV files and overwrite the table, including its schema."""
    movies = read_csv(warehouse.spark, movies_path, MOVIE_COLUMNS, multi_line)
    links = read_csv(warehouse.spark, links_path, LINK_COLUMNS, multi_line)
    return warehouse.overwrite(table, build_catalog(movies, links))


def keyed_pages(pages: DataFrame) -> DataFrame:
    """Extract the `imdb_id` join key from each page's URL, and rename `title` to avoid a clash with the film's."""
    return pages.withColumn("imdb_id", extract_page_id_strict("url")).withColumnRenamed(
        "title", "imdb_title"
    )


def attach_pages(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join the catalog to pages on an exact `imdb_id` match, and merge the genres from both sides.

    All URLs without a trailing slash share one id. Spark can split such a skewed key on either side of an inner join
    but not on the right of a left join, so unmatched rows come from a separate anti join against the distinct ids.
    """
    pages_with_id = keyed_pages(pages)
    unmatched = lookup_join(
        catalog, pages_with_id.select("imdb_id").distinct(), "imdb_id", "left_anti"
    )
    joined = lookup_join(catalog, pages_with_id, "imdb_id").unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.withColumn("genres", merge_genres("ml20_genres", "genres"))


def attach_profiles(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `genome_tags`, which is null for a film without a relevant tag."""
    return lookup_join(catalog, profiles, "movie_id", "left")


def merge_films(catalog: DataFrame, pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the 32-column film table. Pages are joined last so their large text columns are shuffled only once."""
    return attach_pages(attach_profiles(catalog, profiles), pages).select(*FILM_COLUMNS)


def merge_sources(sources: CatalogSources) -> DataFrame:
    """Build the film table from the raw sources in a single query plan, without intermediate tables."""
    catalog = build_catalog(sources.movies, sources.links)
    return merge_films(
        catalog, sources.pages, build_tag_profiles(sources.scores, sources.tags)
    )


def write_bronze_tables(
    warehouse: Warehouse, dataset: Dataset, threshold: float = RELEVANCE_THRESHOLD
) -> None:
    """Create a dataset's tag profile, catalog and page tables under their default names."""
    warehouse.overwrite(
        PROFILE_TABLE,
        build_tag_profiles(*dataset.tag_tables(), threshold),
        keep_schema=True,
    )
    warehouse.overwrite(
        CATALOG_TABLE, build_catalog(dataset.read("movies"), dataset.read("links"))
    )
    warehouse.attach(PAGE_TABLE, dataset.path("title_pages"))


def merge_tables(
    warehouse: Warehouse,
    catalog_table: str = CATALOG_TABLE,
    page_table: str = PAGE_TABLE,
    profile_table: str = PROFILE_TABLE,
    table: str = FILM_TABLE,
) -> DataFrame:
    """Join the stored catalog, page and profile tables and overwrite the film table, including its schema."""
    inputs = map(warehouse.read, (catalog_table, page_table, profile_table))
    return warehouse.overwrite(table, merge_films(*inputs))


def get_film_id_pairs(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct (`movie_id`, `imdb_id`) pairs in the catalog."""
    film_ids = movies.select(col("movieid").alias("movie_id")).distinct()
    return lookup_join(
        _select_link_ids(links).dropna().distinct(), film_ids, "movie_id", "left_semi"
    )


def collect_film_records(
    movies: DataFrame, links: DataFrame, pages: DataFrame
) -> DataFrame:
    """Union catalog entries with their linked pages, for jobs that aggregate by film.

    A film has one row per catalog entry (`title`, `genres`) and one per page (all other page columns and
    `genres`). The values match the film table, but without the join fan-out between entries and pages.
    """
    entries = movies.select(
        empty_to_null("movieid").alias("movie_id"),
        empty_to_null("title").alias("title"),
        split_genres(empty_to_null("genres")).alias("genres"),
    ).filter(isnotnull("movie_id"))
    linked_pages = get_film_id_pairs(movies, links).join(keyed_pages(pages), "imdb_id")
    return entries.unionByName(linked_pages, allowMissingColumns=True)


def aggregate_film_facts(records: DataFrame) -> DataFrame:
    """Aggregate to one row per film, with its lexicographically first title and URL and its highest ratings."""
    return records.groupBy("movie_id").agg(
        F.min("title").alias("title"),
        F.min("url").alias("url"),
        F.max(nan_to_null("imdb_rating")).alias("imdb_rating"),
        F.max(nan_to_null("review_rating")).alias("review_rating"),
        F.max("imdb_rating_count").alias("imdb_rating_count"),
        bool_or(length("awards") > 0).alias("has_awards"),
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return a (`movie_id`, `genre`) row for each non-empty genre in `movies`, without normalizing or deduplicating."""
    exploded = movies.select(
        col("movieid").alias("movie_id"), explode(split_genres("genres")).alias("genre")
    )
    return exploded.filter(isnotnull("movie_id") & (col("genre") != ""))


def movies_info(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    threshold: float = RELEVANCE_THRESHOLD,
    table: str = FILM_TABLE,
) -> DataFrame:
    """Create the bronze catalog, tag profile and page tables, and join them into the film table."""
    warehouse = warehouse or Warehouse.fresh(spark)
    write_bronze_tables(warehouse, Dataset(spark, data_dir), threshold)
    return merge_tables(warehouse, table=table)


def _select_link_ids(links: DataFrame) -> DataFrame:
    return links.select(*map(empty_to_null, LINK_COLUMNS)).toDF("movie_id", "imdb_id")
