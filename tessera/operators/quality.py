"""Generic data-quality operators. Each returns rows for inspection and changes nothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_untrimmed
from tessera.schemas import text_columns


def value_counts(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Row count per (column, distinct value), NULL included, in one scan.

    Every row is exploded into one (column_name, value) pair per profiled
    column, then grouped once; partial aggregation keeps a frequent value
    from flooding the shuffle.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("value"))
          for name, c in columns.items()]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def duplicate_keys(df: DataFrame, key: str, name: str = "occurrences") -> DataFrame:
    """Keys (NULL as one key) held by more than one row, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def untrimmed_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values with leading or trailing spaces, with their row counts."""
    return (
        df.where(is_untrimmed(column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def orphan_keys(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with child row counts."""
    counts = (
        child.select(child_key.alias("_k"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_key).alias("_p")).distinct()
    return counts.join(parents, counts["_k"] == parents["_p"], "left_anti").withColumnRenamed("_k", "key")


def text_length_violations(df: DataFrame, table_name: str, limit: int) -> DataFrame:
    """Distinct text values longer than ``limit`` code points, per column."""
    cols = text_columns(df.schema)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    )
    return (
        df.select(F.inline(pairs))
        .where(F.char_length("value") > limit)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "value",
            F.char_length("value").cast("int").alias("value_length"),
            "row_count",
        )
    )


def key_fanout(df: DataFrame, key: str, table_name: str, payload: Sequence[str]) -> DataFrame:
    """Non-NULL keys held by several rows: row count and distinct row contents."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*[F.col(c) for c in payload])).alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("key_value"),
            "row_count",
            "distinct_rows",
        )
    )


def failure_share(failing: Column, checked: Column) -> Column:
    return F.when(checked > 0, failing / checked)
