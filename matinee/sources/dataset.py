"""Readers for a data directory that stores each source table as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.sources.paths import SharedPath
from matinee.sources.schemas import SCHEMAS

TABLE_CONF_PREFIX = "spark.matinee.table."
ROW_GROUP_BYTES = 128 << 20
SINGLE_TASK_BYTES = 1 << 20


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if its source at `path` has too few Parquet row groups to use all cores.

    Large tables are returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = SharedPath(df.sparkSession, path).size()
    has_few_row_groups = (
        n_files < parallelism
        and SINGLE_TASK_BYTES < n_bytes < parallelism * ROW_GROUP_BYTES
    )
    return df.repartition(parallelism) if has_few_row_groups else df


@dataclass(frozen=True)
class CatalogSources:
    """The five raw tables that the film catalog is built from."""

    movies: DataFrame
    links: DataFrame
    pages: DataFrame
    scores: DataFrame
    tags: DataFrame


@dataclass(frozen=True)
class Dataset:
    """Reads the source tables in a directory using their declared schemas.

    Set `spark.matinee.table.<name>` to read that source from a Spark catalog table instead.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a raw source table. Set `spread` to repartition small inputs before expensive per-row work."""
        if table := self.spark.conf.get(TABLE_CONF_PREFIX + name, None):
            return self.spark.read.table(table).select(
                *StructType.fromDDL(SCHEMAS[name]).names
            )
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return repartition_small_input(df, self.path(name)) if spread else df

    def read_or_empty(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        if (
            self.spark.conf.get(TABLE_CONF_PREFIX + name, None)
            or SharedPath(self.spark, self.path(name)).exists()
        ):
            return self.read(name)
        return self.spark.createDataFrame([], SCHEMAS[name])

    def questions(self) -> DataFrame:
        """Read the questions, deduplicated by `query_id`."""
        return self.read("questions").dropDuplicates(["query_id"])

    def exchanges(self) -> DataFrame:
        """Read the logged exchanges, deduplicated by `request_id`."""
        return self.read("payload_log").dropDuplicates(["request_id"])

    def votes(self) -> DataFrame:
        """Read the likes and dislikes, deduplicated by `feedback_id`."""
        return self.read("feedback").dropDuplicates(["feedback_id"])

    def film_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the film, link and crawled page tables."""
        return self.read("movies"), self.read("links"), self.read("title_pages")

    def tag_tables(self) -> tuple[DataFrame, DataFrame]:
        """Read the tag score and tag name tables."""
        return self.read("genome_scores"), self.read("genome_tags")

    def catalog_sources(self) -> CatalogSources:
        return CatalogSources(*self.film_tables(), *self.tag_tables())
