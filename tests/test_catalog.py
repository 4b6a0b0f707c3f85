from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, concat, create_map, lit, md5, when

from matinee.plans.catalog import films, linking, quality, tags
from matinee.plans.catalog.refresh import CatalogFiles, CatalogTables, refresh_catalog
from matinee.sources.files import MissingColumnsError, read_csv, write_csv
from matinee.sources.warehouse import SchemaChangeError, Warehouse
from tests.support import (
    assert_same_rows,
    bag,
    get_executed_plan,
    open_duckdb,
    create_source_df,
)

TABLES = list(vars(CatalogTables()).values())


@pytest.fixture
def files(awkward, tmp_path):
    paths = {
        table: str(tmp_path / table)
        for table in ("movies", "links", "genome_scores", "genome_tags")
    }
    for table, path in paths.items():
        write_csv(awkward.read(table), path)
    movies_path, links_path, scores_path, tags_path = paths.values()
    return CatalogFiles(
        movies_path,
        links_path,
        awkward.path("title_pages"),
        scores_path,
        tags_path,
        multi_line=True,
    )


def versions(warehouse):
    return [warehouse.marker(table).number for table in TABLES]


def test_tag_profiles_preserve_score_formatting_and_duplicates(spark):
    scores = [
        ("1", "1", "0.90"),
        ("1", "2", "0.40025"),
        ("1", "3", "0.4"),
        ("3", "9", "0.8"),
        *[("4", "3", "0.7")] * 2,
    ]
    tag_names_df = create_source_df(
        spark, "genome_tags", [("1", "space"), ("2", "dreams"), ("3", "a\x1fb")]
    )
    assert dict(
        tags.build_tag_profiles(
            create_source_df(spark, "genome_scores", scores), tag_names_df
        ).collect()
    ) == {
        "1": '[{"tag":"dreams","relevance":"0.40025"},{"tag":"space","relevance":"0.90"}]',
        "4": '[{"tag":"a\\u001Fb","relevance":"0.7"},{"tag":"a\\u001Fb","relevance":"0.7"}]',
    }


def test_higher_threshold_returns_subset_of_tags(awkward):
    low_threshold_tags, high_threshold_tags = (
        bag(tags.get_relevant_tags(*awkward.tag_tables(), threshold))
        for threshold in (0.4, 0.7)
    )
    assert high_threshold_tags < low_threshold_tags


def test_merge_preserves_page_columns_with_complex_types(awkward):
    sources = awkward.catalog_sources()
    pages_df = sources.pages.withColumn("awards", create_map(lit("wins"), lit(2)))
    assert (
        dict(films.merge_sources(replace(sources, pages=pages_df)).dtypes)["awards"]
        == "map<string,int>"
    )


def test_loads_tables_from_csv_files(warehouse, files, awkward):
    connection = open_duckdb(awkward.folder)
    warehouse.overwrite(films.CATALOG_TABLE, awkward.read("lexicon"))
    assert_same_rows(
        films.load_catalog(warehouse, files.movies, files.links, multi_line=True),
        connection,
        "FROM ${movie_catalog}",
    )
    assert_same_rows(
        tags.load_tag_profiles(warehouse, files.scores, files.tags, multi_line=True),
        connection,
        "FROM ${tag_profiles}",
    )
    with pytest.raises(SchemaChangeError):
        tags.load_tag_profiles(
            warehouse, files.scores, files.tags, table=films.CATALOG_TABLE
        )


def test_csv_scores_match_source_table(spark, files, awkward):
    scores_df = read_csv(spark, files.scores, tags.SCORE_COLUMNS)
    assert_same_rows(
        scores_df, open_duckdb(awkward.folder), "FROM ${scores_as_csv_cells}"
    )


def test_refresh_resumes_after_failure(warehouse, files, awkward):
    class FailingWarehouse(Warehouse):
        def overwrite(self, name, df, **options):
            if name == films.FILM_TABLE:
                raise InterruptedError
            return super().overwrite(name, df, **options)

    with pytest.raises(InterruptedError):
        refresh_catalog(FailingWarehouse(warehouse.spark, warehouse.root), files)
    assert versions(warehouse) == [1, 1, 0]
    connection = open_duckdb(awkward.folder)
    for _ in range(2):
        assert_same_rows(
            refresh_catalog(warehouse, files), connection, "FROM ${catalog_summary}"
        )
        assert versions(warehouse) == [1, 1, 1]
    assert_same_rows(
        warehouse.read(films.FILM_TABLE), connection, "FROM ${movies_info}"
    )


def test_refresh_rebuilds_only_affected_tables(warehouse, files, awkward):
    refresh_catalog(warehouse, files)
    refresh_catalog(warehouse, files, threshold=0.8)
    assert versions(warehouse) == [2, 1, 2]
    write_csv(awkward.read("links"), files.links)
    refresh_catalog(warehouse, files, threshold=0.8)
    assert versions(warehouse) == [2, 2, 3]


def test_refresh_validates_all_sources_before_writing(warehouse, files, awkward):
    with pytest.raises(AnalysisException):
        refresh_catalog(warehouse, replace(files, links=f"{files.links}-absent"))
    with pytest.raises(MissingColumnsError):
        refresh_catalog(warehouse, replace(files, pages=awkward.path("movies")))
    assert not Path(warehouse.root).exists()


def test_clean_and_quarantined_scores_reconcile_with_input(warehouse, awkward):
    quarantined_df = quality.validate_scores(awkward.spark, awkward.folder, warehouse)
    assert bag(quarantined_df.drop("reason")) + bag(
        warehouse.read(quality.CLEAN_SCORE_TABLE)
    ) == bag(awkward.read("genome_scores"))


def test_identity_groups_match_reference_with_graph_contraction(data, sql, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    assert_same_rows(
        linking.group_linked_films(data.read("links")),
        sql,
        "FROM ${movie_identity_groups}",
    )


def test_page_join_handles_skew_from_urls_without_trailing_slash(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(12_000, numPartitions=6)
    id_col = col("id").cast("string")
    url = concat(lit("/title/tt"), id_col, when(col("id") % 3 > 0, "/").otherwise(""))
    pages_df = ids_df.select(
        url.alias("url"), md5(id_col).alias("title"), lit(["Drama"]).alias("genres")
    )
    catalog_df = ids_df.select(
        "id", id_col.alias("imdb_id"), lit(["War"]).alias("ml20_genres")
    )
    joined_df = films.attach_pages(catalog_df, pages_df)
    assert "skew=true" in get_executed_plan(joined_df)
    expected = (
        (n, f"/title/tt{n}/", ["War", "Drama"]) if n % 3 else (n, None, ["War"])
        for n in range(12_000)
    )
    assert bag(joined_df.select("id", "url", "genres")) == bag(expected)
