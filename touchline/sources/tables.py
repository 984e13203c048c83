"""Parquet tables of a folder, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stream_glob(folder: str, name: str) -> str:
    """A glob naming exactly ``<name>.parquet`` (file or folder) for a file stream.

    A file stream source needs a folder or a glob; the one-character class
    keeps the pattern from matching any other file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The table as a stream of newly arriving files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(folder, name))
