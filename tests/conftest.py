"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from tessera.plans import gold, history
from tessera.session import build_session

TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
    "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]",
        shuffle_partitions=8,
        extra_conf={
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tessera-test-ckpt-"),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def register_gold(con: duckdb.DuckDBPyConnection, spark, source_dir: str) -> None:
    """Make the computed gold tables of ``source_dir`` known to DuckDB."""
    star = gold.star_schema(spark, source_dir)
    tables = {
        "dim_customers": star.dim_customers, "dim_products": star.dim_products, "fact_sales": star.fact(),
        "dim_customers_history": history.dim_customers_history(spark, source_dir),
        "dim_products_history": gold.dim_products_history(spark, source_dir),
    }
    for name, table in tables.items():
        con.register(f"{name}_rows", table.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    """The query and the SQL statement return the same multiset of rows."""
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
            f"unexpected {extra}; missing {missing}"
        )
