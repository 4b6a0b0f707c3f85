"""Table readers and column helpers for a text corpus."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from matinee.sources.dataset import repartition_small_input

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset's `documents`, `embeddings` or `conversations` table."""
    path = f"{data_dir}/{table_name}.parquet"
    return repartition_small_input(spark.read.parquet(path), path)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out(n_folds: int, id_col: str = "doc_id") -> Column:
    """Flag one in `n_folds` ids as held out, using the CRC-32 of the id as a string. Null ids are never held out."""
    return coalesce(crc32(col(id_col).cast("string")) % n_folds == 0, lit(False))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
