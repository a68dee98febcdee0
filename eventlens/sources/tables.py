"""Readers for the shop's raw tables, batch and streaming.

Tables live as ``<base_dir>/<name>.parquet``.  They are read with the
declared schema of :mod:`eventlens.schemas`, so Spark prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table; new files are picked up as they land.

    A table stored as a folder is watched as a whole.  A table stored as a
    single file is read by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
