"""Readers and schema validation for the raw input tables."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billwright.errors import MissingColumnError, MissingInputError
from billwright.functions.columns import aliased_columns
from billwright.session import run_concurrently
from billwright.sources import files
from billwright.sources.schemas import INPUT_SCHEMAS, leaf_columns


@dataclass(frozen=True)
class Inputs:
    """Raw input tables, each a Parquet file or directory at ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path(table))

    def require(self, *tables: str) -> None:
        """Raise an error listing the missing tables, if any."""
        missing_tables = [table for table in tables if not self.has(table)]
        if missing_tables:
            raise MissingInputError(
                f"{self.folder} lacks the input tables: {', '.join(missing_tables)}"
            )

    def require_columns(self, *tables: str) -> None:
        """Raise if a table is missing or lacks a declared column, which would be read as null."""
        self.require(*tables)
        readers = (partial(self.read_as_stored, table) for table in tables)
        for table, stored_df in zip(
            tables, run_concurrently(self.spark, *readers), strict=True
        ):
            require_declared_columns(table, stored_df)

    def require_columns_in_files(self, table: str, among: str) -> None:
        """Like :meth:`require_columns`, but also check each file with a row matching ``among``.

        A column may have been renamed in the newer files only.
        """
        self.require_columns(table)
        if files.is_folder(self.spark, self.path(table)):
            _require_columns_per_file(table, self.read(table).filter(among))

    def read(self, table: str) -> DataFrame:
        """Read a table, with its declared schema if it has one."""
        if table not in INPUT_SCHEMAS:
            return self.read_as_stored(table)
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table))

    def read_files(self, table: str, uris: Sequence[str]) -> DataFrame:
        """Read files by their ``_metadata.file_path`` URIs. Raise if any lacks a declared column."""
        reader = self.spark.read.schema(INPUT_SCHEMAS[table])
        if files.is_folder(self.spark, self.path(table)):
            reader = reader.option("basePath", self.path(table))
        df = reader.parquet(*map(_escape_glob_path, uris))
        _require_columns_per_file(table, df)
        return df

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream. Existing files must have all declared columns."""
        self.require(table)
        if self.read(table).inputFiles():
            self.require_columns(table)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = self.path("{" + table + "}")
        return stream_files(self.spark, pattern, INPUT_SCHEMAS[table], files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each Parquet file under ``path`` once, regardless of its modification time."""
    # By default, Spark skips files over a week older than the newest, such as backfilled files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def require_declared_columns(table: str, df: DataFrame) -> None:
    """Raise if ``df`` is missing any column declared for the input ``table``."""
    existing_columns = set(leaf_columns(df.schema))
    missing_columns = [
        name
        for name in leaf_columns(INPUT_SCHEMAS[table])
        if name not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnError(table, missing_columns)


def _require_columns_per_file(table: str, df: DataFrame) -> None:
    """Validate the schema of each file with an all-null column, since that column may be missing."""
    count_exprs = ", ".join(
        f"count({name})" for name in leaf_columns(INPUT_SCHEMAS[table])
    )
    file_stats = df.groupBy("_metadata.file_path").agg(
        *aliased_columns(fewest=f"least({count_exprs})")
    )
    for uri, _ in file_stats.filter("fewest = 0").collect():
        require_declared_columns(
            table, df.sparkSession.read.parquet(_escape_glob_path(uri))
        )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
