"""Reading the raw extract tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.schemas import BRONZE, EXTRACT_LINES


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` declared, never inferred.

    Declaring the schema keeps scans to the named columns and makes a file
    with mismatching types fail loudly instead of silently changing types.
    """
    return spark.read.schema(schema).parquet(path)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw CRM/ERP table from ``source_dir`` (``<name>.parquet``)."""
    return read_declared(spark, table_path(source_dir, name), BRONZE[name])


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed extract-file lines from ``source_dir`` (``extract_lines.parquet``)."""
    return read_declared(spark, table_path(source_dir, "extract_lines"), EXTRACT_LINES)

