"""Film documents and storyline chunks, used for embedding and as context for the chat model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
)

from matinee.functions.catalog import OMIT_NULLS, tags_from_json
from matinee.plans.catalog.films import collect_film_records, merge_sources
from matinee.sources.dataset import CatalogSources, Dataset

# The fields most relevant to a recommendation, in descending order of importance.
KEY_FIELDS = [
    "title",
    "genome_tags",
    "genres",
    "storyline",
    "awards",
    "imdb_rating",
    "review_rating",
    "top_cast",
    "credit",
]


def to_documents(films: DataFrame) -> DataFrame:
    """Serialize each film row to JSON in `movies_json`, with key fields first and nulls omitted."""
    field_order = KEY_FIELDS + [
        name for name in films.columns if name not in KEY_FIELDS
    ]
    parsed_films = films.withColumn("genome_tags", tags_from_json("genome_tags"))
    return parsed_films.select(
        "movie_id", to_json(struct(*field_order), OMIT_NULLS).alias("movies_json")
    )


def get_most_complete_documents(films: DataFrame) -> DataFrame:
    """Return one document per film, keeping the longest when duplicate source keys produce several."""
    documents = to_documents(films).filter(isnotnull("movie_id"))
    return documents.groupBy("movie_id").agg(
        _longest_text("movies_json"), count("*").alias("n_documents")
    )


def build_film_documents(sources: CatalogSources) -> DataFrame:
    """Build one document per film directly from the raw sources."""
    return get_most_complete_documents(merge_sources(sources))


def chunk_storylines(
    film_records: DataFrame, chunk_size: int = 64, overlap: int = 16
) -> DataFrame:
    """Split each film's longest storyline into chunks of up to `chunk_size` words that overlap by `overlap` words."""
    if not 0 <= overlap < chunk_size:
        raise ValueError("The overlap must be at least 0 and less than the chunk size")
    stride = chunk_size - overlap
    n_words = size("words")
    last_start = greatest(n_words - overlap, lit(1))
    chunks = transform(
        sequence(lit(1), last_start, lit(stride)),
        lambda start: F.slice("words", start, chunk_size),
    )
    return (
        film_records.filter(isnotnull("storyline"))
        .groupBy("movie_id")
        .agg(_longest_text("storyline"))
        .select(
            "movie_id",
            regexp_extract_all("storyline", lit("[^ \t\r\n]+"), 0).alias("words"),
        )
        .select(
            "movie_id",
            posexplode(when(n_words > 0, chunks)).alias("chunk_index", "words"),
        )
        .select(
            "movie_id",
            "chunk_index",
            array_join("words", " ").alias("chunk"),
            n_words.alias("n_words"),
        )
    )


def build_record_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON document for every row of the merged film table."""
    return to_documents(merge_sources(Dataset(spark, data_dir).catalog_sources()))


def build_storyline_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split storylines into overlapping chunks so that any part of a long plot is searchable."""
    return chunk_storylines(
        collect_film_records(*Dataset(spark, data_dir).film_tables())
    )


def _longest_text(text_col: str) -> Column:
    """Aggregate to the longest string in the group, breaking ties by the lexicographically smallest."""
    return F.min(struct(-length(text_col), text_col))[text_col].alias(text_col)
