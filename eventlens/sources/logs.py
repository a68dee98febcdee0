"""Headerless comma-separated logs as exported by the shop's services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_log(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
             strict: bool = True) -> DataFrame:
    """Read a raw log with its declared schema, never inferred.

    ``fmt='csv'`` reads headerless, unquoted comma-separated lines; with
    ``strict`` a malformed number fails the job instead of silently becoming
    null.  ``fmt='parquet'`` reads an already columnar copy of the same log.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return (spark.read.schema(schema)
            .option("header", "false")
            .option("quote", "")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .csv(path))


def stream_log(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming counterpart of :func:`read_log` over a folder that receives new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.option("header", "false").option("quote", "").option("mode", "FAILFAST").csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one row per line in a ``value`` column."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Streaming text files, one row per line."""
    return spark.readStream.text(path)
