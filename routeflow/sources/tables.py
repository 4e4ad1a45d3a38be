"""Batch reads of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_glob(data_dir: str, name: str) -> str:
    """A path pattern that a streaming file source can watch for ``name``.

    The file source needs a folder or a pattern; a pattern also matches a
    table written as a single file.
    """
    return table_path(data_dir, name) + "*"
