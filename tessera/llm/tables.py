"""Reading the text tables these operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``source_dir``, on any store Spark reads."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
