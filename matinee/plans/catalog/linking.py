"""Audit film-to-page joins, fuzzy match unlinked films, and group duplicate films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from matinee.functions.catalog import (
    normalize_page_id,
    extract_page_id_lenient,
    extract_page_id_strict,
)
from matinee.functions.text import extract_first_year, title_key, extract_title_year
from matinee.operators.components import connected_components
from matinee.operators.fuzzy import join_within_one_edit
from matinee.operators.joins import flag_matches, lookup_join
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import materialize

# Match levels between an IMDb ID and a page URL, ordered from strictest to most lenient.
MATCH_OUTCOMES = ["matched", "url_form", "id_form"]


def audit_links(movies: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each film's strictest page match across its IMDb IDs, with the smallest URL at that level."""
    lenient_id = extract_page_id_lenient("url")
    page_keys = (
        pages.select(
            "url",
            _explode_key_variants(
                extract_page_id_strict("url"), lenient_id, normalize_page_id(lenient_id)
            ),
        )
        .groupBy("way", "form")
        .agg(F.min("url").alias("url"))
    )
    imdb_id = col("imdbid")
    link_keys = links.filter(imdb_id.isNotNull()).select(
        "movieid", _explode_key_variants(imdb_id, imdb_id, normalize_page_id(imdb_id))
    )
    best_matches = (
        lookup_join(link_keys, page_keys, ["way", "form"], "left")
        .groupBy("movieid")
        .agg(F.min(when(isnotnull("url"), struct("way", "url"))).alias("best"))
    )
    outcome = coalesce(get(lit(MATCH_OUTCOMES), col("best.way")), lit("no_page"))
    outcomes = best_matches.select("movieid", outcome.alias("outcome"), "best.url")
    audited = (
        movies.select("movieid").dropna().distinct().join(outcomes, "movieid", "left")
    )
    return audited.fillna({"outcome": "no_link"}).withColumnRenamed(
        "movieid", "movie_id"
    )


def find_orphan_pages(
    movies: DataFrame, links: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the pages that match no catalog row, with the reason for each."""
    in_catalog = col("has_film") & (col("movieid") != "") & (col("imdbid") != "")
    linked_ids = (
        flag_matches(links, movies, "movieid", "has_film")
        .groupBy(col("imdbid").alias("page_id"))
        .agg((count_if(in_catalog) > 0).alias("in_catalog"))
    )
    reason = (
        when(isnull("page_id") | ~col("page_id").rlike(r"\A[0-9]+\z"), "bad_url")
        .when(isnull("in_catalog"), "no_link")
        .otherwise("no_movie")
    )
    return (
        lookup_join(
            pages.withColumn("page_id", extract_page_id_strict("url")),
            linked_ids,
            "page_id",
            "left",
        )
        .filter(~col("in_catalog").eqNullSafe(True))
        .select("url", "title", "page_id", reason.alias("reason"))
    )


def match_titles(movies: DataFrame, pages: DataFrame) -> DataFrame:
    """Return all film-page pairs whose years differ by at most 1 and whose title keys are within one edit."""
    film_keys = _build_title_year_keys(
        movies, col("movieid").alias("movie_id"), extract_title_year("title"), "film"
    )
    page_keys = _build_title_year_keys(
        pages, col("url"), extract_first_year("details_release_date"), "page"
    )
    # Match distinct title keys to avoid repeating comparisons across films, pages and years.
    title_matches = join_within_one_edit(
        film_keys.select("film_key").distinct(),
        "film_key",
        page_keys.select("page_key").distinct(),
        "page_key",
    )
    candidate_years = explode(sequence(col("film_year") - 1, col("film_year") + 1))
    return (
        lookup_join(film_keys, title_matches, "film_key")
        .withColumn("page_year", candidate_years)
        .join(page_keys, ["page_key", "page_year"])
        .groupBy("movie_id", "url")
        .agg(F.min("distance").alias("distance"))
    )


def group_linked_films(links: DataFrame) -> DataFrame:
    """Group films connected by shared external IDs, returning each film's group ID (its smallest member) and size."""
    valid_links = links.withColumnRenamed("movieid", "movie_id").filter(
        isnotnull("movie_id")
    )
    external_ids = valid_links.select(
        "movie_id", posexplode(array("imdbid", "tmdbid")).alias("site", "outside_id")
    )
    external_ids = external_ids.filter(col("outside_id") != "")
    # Linking each film to the smallest movie ID per external ID gives the same components as linking all pairs.
    min_ids = external_ids.groupBy("site", "outside_id").agg(
        F.min("movie_id").alias("first"), count("*").alias("n")
    )
    edges = lookup_join(
        external_ids, min_ids.filter(col("n") > 1), ["site", "outside_id"]
    ).select("movie_id", "first")
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "movie_id"
    )
    components = materialize(components)
    groups = components.groupBy("component").agg(
        F.min("movie_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        valid_links.select("movie_id")
        .distinct()
        .join(lookup_join(components, groups, "component"), "movie_id", "left")
        .select(
            "movie_id", coalesce("group_id", "movie_id").alias("group_id"), "group_size"
        )
        .fillna({"group_size": 1})
    )


def audit_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each film matched a page and, if not, which page a more lenient match would recover."""
    return audit_links(*Dataset(spark, data_dir).film_tables())


def find_unmatched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled pages that the catalog merge silently drops."""
    return find_orphan_pages(*Dataset(spark, data_dir).film_tables())


def match_pages_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match pages on title and year for films that have no match by ID."""
    movies, links, pages = Dataset(spark, data_dir).film_tables()
    unlinked = (
        audit_links(movies, links, pages)
        .filter(isnull("url"))
        .select(col("movie_id").alias("movieid"))
    )
    return match_titles(lookup_join(movies, unlinked, "movieid", "left_semi"), pages)


def movie_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog entries that refer to the same film, to avoid duplicate recommendations."""
    return group_linked_films(Dataset(spark, data_dir).read("links"))


def _explode_key_variants(*variants: Column) -> Column:
    return posexplode(array(*variants)).alias("way", "form")


def _build_title_year_keys(
    df: DataFrame, id_col: Column, year: Column, prefix: str
) -> DataFrame:
    keyed = df.select(
        id_col, title_key("title").alias(f"{prefix}_key"), year.alias(f"{prefix}_year")
    )
    return materialize(keyed.distinct()).dropna().filter(col(f"{prefix}_key") != "")
