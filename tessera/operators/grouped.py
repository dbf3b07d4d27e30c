"""Positions and neighbours within groups, safe for groups of any size.

A window partitioned by a key sends each key's rows to one task. When one key holds a
large share of all rows (a NULL key in a dirty master, one wholesale customer), that task
does the whole share. Here all rows are range-partitioned by key and sort order together,
so that a large group lies in several partitions, one after another:

1. rows are numbered by a window within (partition, group);
2. a group that goes on from earlier partitions adds the number of its rows there. Only
   the first group of a partition can do so, hence there is at most one such number for
   each partition.

A neighbour ("next row's value") is an equi-join on (group, position + 1), which spreads
even a large group over all tasks. Orders are ascending, with NULLs first or last per
column, or exactly the reverse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import ascending, sorted_and_stored


@dataclass(frozen=True)
class Asc:
    """An ascending sort column, NULLs first or last."""

    column: str
    nulls_first: bool = False

    def order(self) -> Column:
        c = F.col(self.column)
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()

    def reversed_order(self) -> Column:
        c = F.col(self.column)
        return c.desc_nulls_last() if self.nulls_first else c.desc_nulls_first()


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def with_position(
    df: DataFrame, keys: Sequence[str], spec: Sequence[Asc], name: str, reverse: bool = False
) -> DataFrame:
    """Add ``name``: each row's 1-based position within its group.

    Positions follow ``spec`` (ascending), or its exact reverse with
    ``reverse=True``. NULL key values form their own group. Rows equal in
    every ``spec`` column take consecutive positions in any order.
    """
    order = [s.reversed_order() if reverse else s.order() for s in spec]
    rows = sorted_and_stored(df, [*ascending(keys), *order])
    pieces = rows.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(
        F.col("_part").alias("_c_part"),
        *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.sum("_rows").over(earlier).alias("_before"),
    ).where(F.col("_before").isNotNull())
    within = F.row_number().over(Window.partitionBy("_part", *keys).orderBy("_place"))
    placed = rows.withColumn("_within", within)
    # At most one row for each partition.
    found = placed.join(
        F.broadcast(carried), (placed["_part"] == carried["_c_part"]) & _key_match(placed, carried, keys, "_c_"), "left"
    )
    position = F.col("_within") + F.coalesce(F.col("_before"), F.lit(0))
    return found.select(*df.columns, position.cast("long").alias(name))


def with_neighbour_value(
    df: DataFrame, keys: Sequence[str], spec: Sequence[Asc], value: str, name: str, step: int = 1
) -> DataFrame:
    """Add ``name``: ``value`` of the row ``step`` positions later in ``spec`` order.

    ``step=1`` is the next row (a lead), ``step=-1`` the previous (a lag);
    NULL where there is no such row.
    """
    return neighbour(with_position(df, keys, spec, "_own_pos"), keys, "_own_pos", value, name, step).drop("_own_pos")


def neighbour(
    numbered: DataFrame, keys: Sequence[str], pos: str, value: str, name: str, step: int = 1
) -> DataFrame:
    """Add ``name``: ``value`` of the row at position ``pos + step`` in the same group.

    An equi-join on (group, position), so rows spread over tasks by position
    rather than by group.
    """
    other = numbered.select(
        *[F.col(k).alias(f"_n_{k}") for k in keys],
        (F.col(pos) - step).alias("_n_pos"),
        F.col(value).alias(name),
    )
    cond = _key_match(numbered, other, keys, "_n_") & (numbered[pos] == other["_n_pos"])
    return numbered.join(other, cond, "left").select(*numbered.columns, name)
