"""Spark catalog tables with crash-safe writes.

An in-place overwrite deletes the old data before the new data exists. Instead, data is written to a new directory,
and only then is the table or partition location updated. A small commit marker file records each completed write
and its micro-batch number. It also lets a session with an in-memory catalog re-register the table.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from matinee.sources.files import write_files
from matinee.sources.paths import SharedPath
from matinee.sources.scratch import materialize, new_folder

BATCH_COLUMN = "_batch"
BUCKET_COLUMN = "_bucket"
STAMP_PROPERTY = "matinee.stamp"
LAYOUT_PROPERTY = "matinee.shape"
MAX_BROADCAST_KEYS = 500_000


class SchemaChangeError(ValueError):
    """Raised when a write would make a disallowed change to a table's column names, types or partitioning."""


class UnknownTableError(LookupError):
    """Raised when a table has no committed writes."""


class ForeignTableError(ValueError):
    """Raised when a catalog table with the same name exists but was not created by a warehouse."""


@dataclass(frozen=True)
class CommitMarker:
    """Metadata for a table's latest commit. `number` is the commit count, or 0 if the table does not exist yet."""

    number: int = 0
    folder: str = ""
    file_format: str = "parquet"
    columns: str = ""
    partition_by: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    buckets: list[str] = field(default_factory=list)
    batch: int = 0
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def stamp(self) -> str:
        """A version identifier that changes with every commit."""
        return f"{self.number}@{self.folder}"

    @property
    def shape(self) -> str:
        """The `CREATE TABLE` DDL fragment for the table's schema, format and partitioning."""
        columns_ddl = ", ".join(
            [
                self.columns,
                *(
                    f"{column} int"
                    for column in (BATCH_COLUMN, BUCKET_COLUMN)
                    if column in self.partition_by
                ),
            ]
        )
        partition_clause = (
            f" PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        return f"({columns_ddl}) USING {self.file_format} OPTIONS (partitionOverwriteMode 'dynamic'){partition_clause}"

    @property
    def bucket(self) -> Column:
        """An expression that hashes a row's `keys` to its bucket ID."""
        return pmod(xxhash64(*self.keys), lit(len(self.buckets))).cast("int")


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under `root`, in any `file_format` that Spark supports.

    Names have the form `layer.table`, e.g. `silver.movies_info`, and are registered in the catalog with `prefix`.
    Keyed tables have `n_buckets` hash partitions. An upsert rewrites each affected bucket, so keep buckets small.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    n_buckets: int = 8
    prefix: str = ""

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with a unique catalog prefix. Its files are deleted on application exit."""
        return cls(
            spark,
            new_folder(spark, "warehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def folder(self, name: str) -> str:
        return SharedPath(self.spark, f"{self.root}/{name.replace('.', '/')}").uri

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for a table's new data files."""
        return f"{self.folder(name)}/{uuid.uuid4().hex}"

    def marker(self, name: str) -> CommitMarker:
        version = self._marker_path(name, "*").count_matches()
        return (
            CommitMarker(**json.loads(self._marker_path(name, version).read_text()))
            if version
            else CommitMarker()
        )

    def exists(self, name: str) -> bool:
        return self._marker_path(name, 1).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table from the catalog, preserving the column order it was written with."""
        marker = self.marker(name)
        return self._table(name, marker).select(
            *StructType.fromDDL(marker.columns).names
        )

    def read_keys(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys match `lookup_df` (null-safe), scanning only the relevant buckets."""
        return self._match_keys(name, self.marker(name), lookup_df, "left_semi")[1]

    def attach(
        self, name: str, path: str, file_format: str = "parquet", **properties: Any
    ) -> None:
        """Register existing files as a table without copying them. Later writes do not modify those files."""
        location = SharedPath(self.spark, path).uri
        schema_ddl = _get_schema_ddl(self.spark.read.load(path, file_format))
        self._finish(
            name,
            CommitMarker(
                folder=location,
                file_format=file_format,
                columns=schema_ddl,
                properties=properties,
            ),
        )

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        *,
        keep_schema: bool = False,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite a table and return its new contents. Set `keep_schema` to reject schema changes.

        The table is partitioned either by `partition_by` or by a hash of `keys` to support later upserts.
        Set `arranged` to skip the shuffle when `df` is already partitioned that way.
        """
        if keep_schema:
            _check_schema_unchanged(name, self.marker(name), df)
        marker = replace(
            self._layout(name, df, partition_by, keys),
            properties=dict(properties or {}),
        )
        _write_data_files(df, marker.folder, marker, arranged)
        self._finish(name, marker)
        return self.spark.read.table(self.prefix + name).select(*df.columns)

    def overwrite_each(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite the tables in `columns_by_table` in one pass, routing each row by `target_table`."""
        location = self.new_folder(next(iter(columns_by_table)))
        write_files(
            df.withColumn("table", target_table), location, ["table"], self.file_format
        )
        for name, columns in columns_by_table.items():
            SharedPath(self.spark, f"{location}/table={name}").make_folder()
            self._finish(
                name,
                replace(
                    self._layout(name, df.select(*columns)),
                    folder=f"{location}/table={name}",
                ),
            )

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        batch: int | None = None,
    ) -> None:
        """Append `df` partitioned by batch, creating the table if needed. No-op if `batch` is already committed."""
        marker = self.marker(name)
        partition_columns = [*partition_by, BATCH_COLUMN]
        if batch is not None and batch <= marker.batch:
            return
        _check_schema_unchanged(name, marker, df)
        if not marker.number:
            marker = self._finish(name, self._layout(name, df, partition_columns))
        if marker.partition_by != partition_columns:
            raise SchemaChangeError(
                f"{name} was not made for appends by {list(partition_by)}"
            )
        batch_df = df.withColumn(BATCH_COLUMN, lit(batch or 0)).select(
            *self._table(name, marker).columns
        )
        # A retried batch overwrites any output left by its previous attempt.
        batch_df.hint("rebalance", *partition_by).write.insertInto(
            self.prefix + name, overwrite=batch is not None
        )
        self._finish(name, replace(marker, batch=batch or marker.batch), moved=False)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], *, batch: int | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows with the same keys. No-op if `batch` is already committed."""
        marker = self.marker(name)
        if batch is not None and batch <= marker.batch:
            return
        _check_schema_unchanged(name, marker, df)
        if not marker.number:
            marker = self._layout(name, df, keys=keys)
            _write_data_files(df, marker.folder, marker)
        elif marker.keys == list(keys):
            df = materialize(df)
            location = self.new_folder(name)
            affected_buckets, unchanged_df = self._match_keys(
                name, marker, df, "left_anti"
            )
            _write_data_files(unchanged_df.union(df), location, marker)
            marker = replace(
                marker,
                buckets=[
                    location if i in affected_buckets else old
                    for i, old in enumerate(marker.buckets)
                ],
            )
        else:
            raise SchemaChangeError(f"{name} was not made for upserts by {list(keys)}")
        self._finish(name, replace(marker, batch=batch or marker.batch))

    def _match_keys(
        self, name: str, marker: CommitMarker, lookup_df: DataFrame, how: str
    ) -> tuple[set[int], DataFrame]:
        """Return the bucket IDs for the keys in `lookup_df`, and those buckets' rows semi- or anti-joined to the keys.

        Small key sets are broadcast explicitly, as Spark would only learn their size after shuffling the existing rows.
        """
        bucket_ids, n_keys = lookup_df.agg(
            collect_set(marker.bucket), count("*")
        ).first()
        existing_df = (
            self._table(name, marker)
            .filter(col(BUCKET_COLUMN).isin(bucket_ids))
            .drop(BUCKET_COLUMN)
        )
        keys_df = lookup_df.select(
            *(col(key).alias(f"_other_{key}") for key in marker.keys)
        ).distinct()
        join_condition = [
            col(key).eqNullSafe(col(f"_other_{key}")) for key in marker.keys
        ]
        return set(bucket_ids), existing_df.join(
            broadcast(keys_df) if n_keys <= MAX_BROADCAST_KEYS else keys_df,
            join_condition,
            how,
        )

    def _layout(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ) -> CommitMarker:
        marker = CommitMarker(
            0,
            self.new_folder(name),
            self.file_format,
            _get_schema_ddl(df),
            list(partition_by),
            list(keys),
        )
        return (
            replace(
                marker,
                partition_by=[BUCKET_COLUMN],
                buckets=[marker.folder] * self.n_buckets,
            )
            if keys
            else marker
        )

    def _finish(
        self, name: str, marker: CommitMarker, moved: bool = True
    ) -> CommitMarker:
        """Commit a write by creating its marker file, then update the catalog."""
        self._declared(name)
        marker = replace(
            marker, number=self._marker_path(name, "*").count_matches() + 1
        )
        self._marker_path(name, marker.number).create_text(json.dumps(asdict(marker)))
        self._declare(name, marker, moved)
        return marker

    def _table(self, name: str, marker: CommitMarker) -> DataFrame:
        if not marker.number:
            raise UnknownTableError(f"{self.root} holds no table {name}")
        if self._declared(name).get(STAMP_PROPERTY) != marker.stamp:
            self._declare(name, marker)
        return self.spark.read.table(self.prefix + name)

    def _declared(self, name: str) -> dict[str, str]:
        """Return the catalog table's properties, if it exists. Raise if it was not created by a warehouse."""
        if not self.spark.catalog.tableExists(self.prefix + name):
            return {}
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.prefix}{name}").collect()
        )
        if STAMP_PROPERTY not in properties:
            raise ForeignTableError(
                f"The catalog's table {self.prefix}{name} does not belong to a warehouse"
            )
        return properties

    def _declare(self, name: str, marker: CommitMarker, moved: bool = True) -> None:
        """Register the marker's files in the catalog. The version stamp is set last to mark the update as complete.

        An unpartitioned table with unchanged DDL is relocated atomically, so it stays visible to readers. Any other
        table is dropped and recreated; it is external, so dropping it deletes no data.
        """
        table, sql = self.prefix + name, self.spark.sql
        if (
            moved
            and not marker.partition_by
            and self._declared(name).get(LAYOUT_PROPERTY) == marker.shape
        ):
            sql(f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(marker.folder)}")
        elif moved:
            if layer := name.rpartition(".")[0]:
                sql(
                    f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {_quote_sql_string(self.folder(layer))}"
                )
            sql(f"DROP TABLE IF EXISTS {table}")
            sql(
                f"CREATE TABLE {table} {marker.shape} LOCATION {_quote_sql_string(marker.folder)}"
            )
            if marker.buckets:
                bucket_locations = (
                    (f"{BUCKET_COLUMN}={bucket_id}", location)
                    for bucket_id, location in enumerate(marker.buckets)
                )
                partition_clauses = (
                    f"PARTITION ({spec}) LOCATION {_quote_sql_string(f'{location}/{spec}')}"
                    for spec, location in bucket_locations
                )
                sql(f"ALTER TABLE {table} ADD {' '.join(partition_clauses)}")
            elif marker.partition_by and SharedPath(self.spark, marker.folder).exists():
                sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        properties_sql = f"'{STAMP_PROPERTY}' = {_quote_sql_string(marker.stamp)}, '{LAYOUT_PROPERTY}' = {_quote_sql_string(marker.shape)}"
        sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({properties_sql})")

    def _marker_path(self, name: str, version: int | str) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.root}/{name.replace('.', '/')}/_finished/{version}.json"
        )


def _write_data_files(
    df: DataFrame, location: str, marker: CommitMarker, arranged: bool = False
) -> None:
    df = df.withColumn(BUCKET_COLUMN, marker.bucket) if marker.keys else df
    # Rebalancing coalesces a small partition into one file and splits a skewed partition across several.
    df = (
        df.hint("rebalance", *marker.partition_by)
        if marker.partition_by and not arranged
        else df
    )
    write_files(df, location, marker.partition_by, marker.file_format)


def _get_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def _check_schema_unchanged(name: str, marker: CommitMarker, df: DataFrame) -> None:
    if marker.number and marker.columns != _get_schema_ddl(df):
        raise SchemaChangeError(
            f"{name} holds {marker.columns} and cannot take {_get_schema_ddl(df)}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
