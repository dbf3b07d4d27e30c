"""Global positions (surrogate keys, prefix counts) computed without one global task.

``row_number()`` or a running sum over an un-partitioned window moves every row to a
single task. Here the rows are range-partitioned and sorted instead, and stored once with
the number of their partition and their place in it. The rows of each partition are then
counted, and a row's position is its place plus the rows of all earlier partitions. What is
stored doesn't change when a lost executor has its work done again.

The session's shuffle partitions say how finely the rows are cut, and adaptive execution
merges small partitions. Rows equal in every sort column share a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: ``monotonically_increasing_id`` holds the partition above this bit and the place below it.
PLACE_BITS = 33


def ascending(columns: Sequence[str]) -> list[Column]:
    """Sort orders of ``columns``, ascending with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def sorted_and_stored(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` in the given order, with ``_part`` and each row's ``_place`` in it (from 0)."""
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    stored = materialize(
        ranged.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()), "keys-sorted"
    )
    return stored.select(
        *df.columns,
        F.shiftright("_id", PLACE_BITS).alias("_part"),
        F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1).alias("_place"),
    )


def _with_offset(rows: DataFrame, weight: Column) -> DataFrame:
    """Add ``_offset``: the total weight of all earlier partitions."""
    totals = rows.groupBy("_part").agg(F.sum(weight).alias("_total"))
    # One row per partition, so neither the window nor the broadcast grows with the rows.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return rows.join(F.broadcast(offsets), "_part")


def surrogate_keys(
    df: DataFrame, order_cols: Sequence[str], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 1..N following ``order_cols`` ascending with NULLs last.

    The order should be total (pass every output column after the business
    order) so keys are reproducible; rows equal in all columns are
    interchangeable.
    """
    # Stored first, as range partitioning reads its input twice.
    df = materialize(df, "keys-input")
    rows = _with_offset(sorted_and_stored(df, ascending(order_cols), partitions), F.lit(1))
    return rows.select(*df.columns, (F.col("_offset") + F.col("_place") + 1).cast("bigint").alias(name))


def rows_strictly_before(df: DataFrame, value_col: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: how many rows of ``df`` have a strictly smaller ``value_col``.

    NULL values are not counted and get NULL. Works on the histogram of
    distinct values (one partial aggregation) and joins the result back on the
    value.
    """
    histogram = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    histogram = materialize(histogram, "keys-input")
    rows = _with_offset(sorted_and_stored(histogram, ascending([value_col]), partitions), F.col("_cnt"))
    earlier = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))
    return df.join(rows.select(value_col, before.cast("bigint").alias(name)), value_col, "left")
