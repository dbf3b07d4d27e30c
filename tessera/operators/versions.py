"""Operators over versioned entities: latest row, recency ranks, validity ranges.

Ranks and neighbouring versions go through ``operators.grouped``, so a key
with a very large number of rows is split over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.grouped import Asc, neighbour, with_neighbour_value, with_position


def _nulls_latest_key(order_col: str, tiebreak: Sequence[str]) -> Column:
    """A struct ordering rows so that the greatest is the latest.

    A NULL ``order_col`` counts as later than any value. Remaining ties are
    broken by ``tiebreak`` columns, greatest value winning, so the choice is
    deterministic.
    """
    parts = [F.col(order_col).isNull().alias("_null_latest"), F.col(order_col).alias("_order")]
    parts += [F.col(c).alias(f"_tb{i}") for i, c in enumerate(tiebreak)]
    return F.struct(*parts)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the latest ``order_col``, NULL counting latest.

    Built as a grouped ``max_by`` rather than a window, so each map task first
    reduces its rows to one candidate per key (partial aggregation). A key
    holding a large share of all rows therefore costs one row per map task in
    the shuffle instead of a giant sorted window partition.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != order_col]
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), _nulls_latest_key(order_col, tiebreak))
    return (
        df.groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
        .select(*df.columns)
    )


def rank_by_recency(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str = "flag_last",
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Number each key's rows 1..n newest first (NULL dates first); keep all rows.

    Ties on the date are ordered like ``keep_latest`` breaks them, so rank 1 is
    exactly the row the latest-row selection keeps.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != order_col]
    # The reverse of: date descending NULLs first, tie-breakers descending NULLs last.
    oldest_first = [Asc(order_col), *[Asc(c, nulls_first=True) for c in tiebreak]]
    ranked = with_position(df, keys, oldest_first, name, reverse=True)
    return ranked.withColumn(name, F.col(name).cast("int"))


def version_order(start_col: str, tiebreak: Sequence[str]) -> list[Asc]:
    """Versions ordered by start ascending, NULL starts last, then tie-breakers."""
    return [Asc(start_col), *[Asc(c) for c in tiebreak]]


def with_next_start(
    df: DataFrame, keys: Sequence[str], start_col: str, tiebreak: Sequence[str], name: str = "_next_start"
) -> DataFrame:
    """Add the next version's start (NULL for the last version)."""
    return with_neighbour_value(df, keys, version_order(start_col, tiebreak), start_col, name, step=1)


def end_from_next_start(next_start: str = "_next_start") -> Column:
    """End date of a version: the day before the next version starts."""
    return F.date_sub(F.col(next_start).cast("date"), 1)


def end_from_next_start_ts(next_start: str = "_next_start") -> Column:
    """As ``end_from_next_start`` but a timestamp exactly one day earlier."""
    return F.col(next_start) - F.expr("INTERVAL 1 DAY")


def with_previous_value(
    df: DataFrame, keys: Sequence[str], start_col: str, tiebreak: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the previous version's ``value`` in start order (NULL for the first)."""
    return with_neighbour_value(df, keys, version_order(start_col, tiebreak), value, name, step=-1)


def with_validity_ranges(df: DataFrame, keys: Sequence[str], date_col: str, version_name: str = "version_no") -> DataFrame:
    """Type-2 ranges over one row per (key, date): number, valid_from/to, is_current."""
    numbered = with_position(df, keys, [Asc(date_col)], version_name)
    with_next = neighbour(numbered, keys, version_name, date_col, "_next")
    return (
        with_next.withColumn(version_name, F.col(version_name).cast("int"))
        .withColumn("valid_from", F.col(date_col))
        .withColumn("valid_to", F.date_sub(F.col("_next"), 1))
        .withColumn("is_current", F.col("_next").isNull())
        .drop("_next")
    )
