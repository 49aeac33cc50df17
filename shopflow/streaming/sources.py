"""Streaming sources over stored tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_glob(path: str) -> str:
    """A glob that matches ``path`` itself, whether it is one file or a folder.

    Spark's file source treats a plain path as a folder; a glob lets a
    single Parquet file be replayed as a stream too.
    """
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored Parquet table as a stream (files in modification order)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))
