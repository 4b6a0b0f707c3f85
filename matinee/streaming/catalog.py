"""Incremental updates to tag profiles and the film table from streams of scores and crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, size, sort_array

from matinee.functions.catalog import (
    array_or_empty,
    extract_page_id_lenient,
    extract_page_id_strict,
    tags_from_json,
    tags_to_json,
)
from matinee.operators.joins import flag_matches, lookup_join
from matinee.plans.catalog import films, pages, tags
from matinee.sources.files import stream_csv, stream_parquet
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse
from matinee.streaming.batches import Batch, apply_stream

LIVE_PROFILE_TABLE = "silver.live_tag_profiles"
LIVE_PAGE_TABLE = "silver.live_pages"
LIVE_CATALOG_TABLE = "silver.live_catalog"
LIVE_FEED_QUARANTINE = "quarantine.live_page_feed"


def update_tag_profiles(
    warehouse: Warehouse,
    inbox: str,
    tag_names: DataFrame,
    threshold: float = tags.RELEVANCE_THRESHOLD,
    table: str = LIVE_PROFILE_TABLE,
    multi_line: bool = False,
) -> DataFrame:
    """Merge new CSV scores from `inbox` into the films' tag profiles, and return all profiles."""

    def upsert_batch(batch: Batch) -> None:
        updates_df = tags.aggregate_tags(
            tags.get_relevant_tags(batch.rows, tag_names, threshold)
        )
        if warehouse.exists(table):
            existing_df = warehouse.read_keys(
                table, tags.rename_score_columns(batch.rows)
            )
            existing_df = existing_df.select(
                col("movie_id").alias("stored_id"), "genome_tags"
            )
            merged_tags = sort_array(
                concat("tags", array_or_empty(tags_from_json("genome_tags")))
            )
            join_condition = col("movie_id").eqNullSafe(col("stored_id"))
            updates_df = updates_df.join(
                existing_df, join_condition, "left"
            ).withColumn("tags", merged_tags)
        n_tags = size("tags").cast("bigint").alias("n_tags")
        profiles_df = updates_df.select(
            "movie_id", tags_to_json("tags").alias("genome_tags"), n_tags
        )
        warehouse.upsert(table, profiles_df, ["movie_id"], batch=batch.number)

    score_stream = stream_csv(warehouse.spark, inbox, "genome_scores", multi_line)
    apply_stream(
        score_stream.filter(tags.is_relevant(threshold)), warehouse, table, upsert_batch
    )
    return warehouse.read(table)


def update_film_table(
    warehouse: Warehouse, inbox: str, table: str = films.FILM_TABLE
) -> DataFrame:
    """Apply new page feed records from `inbox` to the film table, and return the table.

    The table is bootstrapped from the bronze tables. If a catalog build has overwritten it since the last call, it is
    rebuilt from those tables and all crawls so far. Each batch reads and rewrites only the affected page and film buckets.
    """
    if not warehouse.marker(table).keys:
        _bootstrap_film_table(warehouse, table)

    def upsert_batch(batch: Batch) -> None:
        changes_df = materialize(
            pages.page_changes(
                warehouse, pages.accepted_crawls(batch.rows), LIVE_PAGE_TABLE
            )
        )
        warehouse.upsert(
            table,
            _rebuild_changed_films(warehouse, changes_df, table),
            ["imdb_id"],
            batch=batch.number,
        )
        warehouse.upsert(LIVE_PAGE_TABLE, changes_df, ["page_id"], batch=batch.number)
        warehouse.append(
            LIVE_FEED_QUARANTINE, pages.rejected_lines(batch.rows), batch=batch.number
        )

    feed_stream = stream_parquet(warehouse.spark, inbox, "page_feed")
    apply_stream(
        pages.parse_feed(feed_stream), warehouse, LIVE_FEED_QUARANTINE, upsert_batch
    )
    return warehouse.read(table)


def _bootstrap_film_table(warehouse: Warehouse, table: str) -> None:
    """Write the page, catalog and film tables, bucketed by the lookup keys that micro-batches use."""
    pages_df = pages.initial_pages(warehouse.read(pages.PAGE_TABLE))
    if warehouse.exists(LIVE_PAGE_TABLE):
        crawled_df = warehouse.read(LIVE_PAGE_TABLE).filter(isnotnull("line_id"))
        pages_df = lookup_join(
            pages_df, crawled_df.select("page_id"), "page_id", "left_anti"
        ).unionByName(crawled_df)
    pages_df = warehouse.overwrite(LIVE_PAGE_TABLE, pages_df, keys=["page_id"])
    tagged_df = films.attach_profiles(
        warehouse.read(films.CATALOG_TABLE), warehouse.read(tags.PROFILE_TABLE)
    )
    catalog_df = warehouse.overwrite(LIVE_CATALOG_TABLE, tagged_df, keys=["imdb_id"])
    films_df = films.attach_pages(catalog_df, pages_df).select(*films.FILM_COLUMNS)
    warehouse.overwrite(
        table, films_df, keys=["imdb_id"], properties=warehouse.marker(table).properties
    )


def _rebuild_changed_films(
    warehouse: Warehouse, changes_df: DataFrame, table: str
) -> DataFrame:
    """Recompute the rows for films whose `imdb_id` matches the old or new version of a changed page."""
    page_versions_df = warehouse.read_keys(LIVE_PAGE_TABLE, changes_df).unionByName(
        changes_df
    )
    affected_ids_df = materialize(
        page_versions_df.select(extract_page_id_strict("url").alias("imdb_id"))
        .dropna()
        .distinct()
    )
    film_pages_df = (
        warehouse.read_keys(table, affected_ids_df)
        .filter(isnotnull("url"))
        .withColumn("page_id", extract_page_id_lenient("url"))
    )
    unchanged_df = lookup_join(
        film_pages_df, changes_df.select("page_id"), "page_id", "left_anti"
    ).select(*films.FILM_COLUMNS)
    updated_df = films.attach_pages(
        warehouse.read_keys(LIVE_CATALOG_TABLE, affected_ids_df), changes_df
    )
    # Keep a row with no page only if the film matches neither a changed nor an unchanged page.
    updated_df = flag_matches(updated_df, unchanged_df, "imdb_id", "has_other").filter(
        isnotnull("url") | ~col("has_other")
    )
    return unchanged_df.union(updated_df.select(*films.FILM_COLUMNS))
