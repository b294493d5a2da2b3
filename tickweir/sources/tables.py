"""Readers for the input tables: Parquet files or directories with explicit schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tickweir.files import Folder
from tickweir.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Files are listed eagerly, so every action sees the same snapshot."""
    return read_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream an input table, reading existing files first and then new ones as they arrive."""
    return stream_parquet(
        spark, table_path(data_dir, name), INPUT_TABLES[name], **options
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or file. Partition columns, such as ``day``, follow ``schema``."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet directory or file. ``options`` are passed to Spark's file source."""
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob matching this file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + name + "}")
    # Disable partition discovery so new partition directories cannot add columns mid-stream.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(path)
