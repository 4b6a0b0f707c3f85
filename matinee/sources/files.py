"""Batch and streaming I/O for CSV, JSON and Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from matinee.sources.schemas import PAGE_COLUMNS, SCHEMAS

# Quotes in quoted fields are escaped by doubling (RFC 4180), and every file's header must match the first file's.
CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
PARQUET_OPTIONS = {
    # Each row group is read by a single task, so smaller row groups increase downstream parallelism.
    "parquet.block.size": 32 << 20,
    # Dictionary encoding of floats takes minutes near the default size limit, so fall back to plain encoding sooner.
    "parquet.dictionary.page.size": 256 << 10,
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


class UnreadableSourceError(ValueError):
    """Raised when a source contains malformed records."""


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select `columns` case-insensitively, raising `MissingColumnsError` if any are missing."""
    columns_by_lower = {name.lower(): name for name in df.columns}
    missing = [name for name in columns if name.lower() not in columns_by_lower]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return df.select(
        *(df[columns_by_lower[name.lower()]].alias(name) for name in columns)
    )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header. Values stay strings to preserve leading zeros in IDs; empty fields are null.

    Set `multi_line` if quoted fields may contain line breaks. This makes the files non-splittable.
    """
    df = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(path)
    return require_columns(df, columns, path)


def write_csv(df: DataFrame, path: str) -> None:
    """Append `df` as CSV files that round-trip through `read_csv`, including leading and trailing whitespace."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.mode("append").options(**CSV_OPTIONS, **whitespace_options).csv(path)


def write_files(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: int | None,
) -> None:
    """Append `df` to the directory at `path`, ignoring options set to None."""
    write_options = {
        name: value for name, value in options.items() if value is not None
    }
    df.write.mode("append").options(**PARQUET_OPTIONS, **write_options).partitionBy(
        *partition_by
    ).save(path, file_format)


def read_pages(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read crawled pages from `parquet`, `jsonl` (one object per line) or `json` (one array per file).

    JSON omits null fields, so only `url` is required. JSON input is validated eagerly for a missing `url`
    column and for corrupt records.
    """
    if file_format == "parquet":
        return require_columns(spark.read.parquet(path), PAGE_COLUMNS, path)
    if file_format not in ("jsonl", "json"):
        raise ValueError(f"Unknown page format {file_format!r}")
    options = {
        "multiLine": file_format == "json",
        "columnNameOfCorruptRecord": "broken",
    }
    validation_df = spark.read.json(path, "url string, broken string", **options)
    n_pages, n_urls, n_corrupt = validation_df.agg(
        count("*"), count("url"), count("broken")
    ).first()
    if n_corrupt:
        raise UnreadableSourceError(
            f"{path} holds {n_corrupt} records that are not JSON objects"
        )
    if n_pages and not n_urls:
        raise MissingColumnsError(f"{path} lacks the columns url")
    return spark.read.json(path, SCHEMAS["title_pages"], **options)


def stream_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files in `path` as a stream, using the source table's schema."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(path)


def stream_csv(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read the CSV files in `path` as a stream, using the source table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**CSV_OPTIONS, multiLine=multi_line)
        .csv(path)
    )
