"""Small relational operators: projections, key filters, audit stamps, ordering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source: business_name}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_key(df: DataFrame, column: str, value) -> DataFrame:
    """All rows of one key (pushed to the scan as an equality filter)."""
    return df.where(F.col(column) == F.lit(value))


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """All rows of several keys (pushed to the scan as an IN filter)."""
    return df.where(F.col(column).isin(list(values)))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose business key columns are all present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """The open-ended versions (no end date) of a versioned entity."""
    return df.where(F.col(end_col).isNull())


def audit_stamp(df: DataFrame, as_of: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Add one load time, the same for every row of the run."""
    return df.withColumn(name, F.lit(as_of).cast("timestamp_ntz"))


def sort_rows(df: DataFrame, column: str, descending: bool = True) -> DataFrame:
    """Order a result; descending puts NULLs first, ascending puts them last."""
    c = F.col(column)
    return df.orderBy(c.desc_nulls_first() if descending else c.asc_nulls_last())


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (an early-stopping limit, no sort)."""
    return df.limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """A column's distinct raw values, NULL included."""
    return df.select(column).distinct()
