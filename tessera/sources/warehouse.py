"""The warehouse's table store: full refreshes as immutable, versioned folders.

Every write of a table goes to a new folder ``<root>/<layer>/<table>/v=<id>``,
where ids sort by the time of the write.
Spark's job commit writes ``_SUCCESS`` only when all tasks have finished, so a
version without it is incomplete and never read. The current contents of a
table are its newest committed version, and a write that fails half-way leaves
the previous contents in place. Nothing is ever deleted; old versions can be
expired by a separate retention job.

Tables that only make sense together are staged first, in folders ``s=<id>``
that nobody reads, and then released together: one small table names the staged
version of each, and its commit makes all of them current at once.

The catalog holds each table as a view of its current contents, appended rows
included; replacing a view never leaves a moment without the table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import TEXT_LIMIT, text_columns


#: The table of each layer that names the versions released together.
RELEASES = "releases"


class TextLimitError(ValueError):
    """A text value is longer than the declared column limit."""


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def text_limit_violations(df: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """Per text column: how many values exceed ``limit`` characters (one row per column)."""
    cols = text_columns(df.schema)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, violations bigint")
    counts = df.agg(
        *[F.count_if(F.char_length(F.col(c)) > limit).alias(c) for c in cols]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, violations)")


def check_text_limit(df: DataFrame, limit: int = TEXT_LIMIT) -> dict[str, int]:
    """Counts of over-long values per text column (one aggregation job)."""
    return {r["column_name"]: r["violations"] for r in text_limit_violations(df, limit).collect()}


def _run_id(path: str) -> str:
    """The run id in the name of a version or increment folder."""
    return path.rstrip("/").rsplit("=", 1)[-1]


class Warehouse:
    """Layered tables under one root folder (a shared, durable location).

    The catalog has a database for each layer. ``prefix`` begins their names, so that
    several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, register: bool = True, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        self.prefix = prefix

    # -- paths ---------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath, jvm

    def committed_versions(self, layer: str, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        fs, hpath, jvm = self._fs(self.table_dir(layer, name))
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                    found.append(p.toString())
        return sorted(found)

    def _current(self, layer: str, name: str) -> tuple[str | None, str]:
        """The current version's path, and the run id from which it has been current."""
        versions = self.committed_versions(layer, name)
        path = versions[-1] if versions else None
        since = _run_id(path) if path else ""
        releases = self.committed_versions(layer, RELEASES) if name != RELEASES else []
        for release in reversed(releases):
            if _run_id(release) < since:
                break
            row = self.spark.read.parquet(release).where(F.col("name") == name).first()
            if row:
                return row["path"], _run_id(release)
        return path, since

    def current_path(self, layer: str, name: str) -> str | None:
        return self._current(layer, name)[0]

    def committed_increments(self, layer: str, name: str) -> list[str]:
        """Committed appended increments written after the current version."""
        current, since = self._current(layer, name)
        if current is None:
            return []
        fs, hpath, jvm = self._fs(self.table_dir(layer, name))
        found = []
        for status in fs.listStatus(hpath):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("a=") and _run_id(p.getName()) > since:
                if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                    found.append(p.toString())
        return sorted(found)

    # -- writes --------------------------------------------------------------
    def full_refresh(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        schema: T.StructType | None = None,
        text_limit: int | None = None,
        partition_by: list[str] | None = None,
        register: bool | None = None,
        staged: bool = False,
    ) -> str:
        """Replace a table's contents with ``df``; returns the new version path.

        ``schema`` casts and orders the columns by name before writing, so a
        column can never land in another column's place. With ``text_limit``
        the write is refused, before anything is written, when a text value is
        longer than the limit. A ``staged`` version is not current until
        ``release`` names it.
        """
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if text_limit is not None:
            bad = {c: n for c, n in check_text_limit(df, text_limit).items() if n}
            if bad:
                raise TextLimitError(f"{layer}.{name}: values over {text_limit} characters in {bad}")
        path = f"{self.table_dir(layer, name)}/{'s' if staged else 'v'}={new_run_id()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if not staged and (self.register if register is None else register):
            self._register(layer, name)
        return path

    def release(self, layer: str, paths: dict[str, str]) -> None:
        """Make staged versions current together; ``paths`` maps tables to them."""
        rows = self.spark.createDataFrame(list(paths.items()), "name string, path string")
        self.full_refresh(rows.coalesce(1), layer, RELEASES, register=False)
        if self.register:
            for name in paths:
                self._register(layer, name)

    def full_refresh_many(
        self, items: list[tuple[DataFrame, str, str, T.StructType | None]], parallel: int = 8,
        staged: bool = False,
    ) -> dict[tuple[str, str], str]:
        """Fully refresh several independent tables, their writes running concurrently.

        Each table is written to its own new version exactly as
        ``full_refresh`` does; Spark runs the write jobs side by side so small
        tables do not leave the cluster idle. Catalog entries are updated
        afterwards, one table at a time. Any failed write raises after all
        writes have finished, and leaves that table's previous contents.
        """
        def write(item):
            df, layer, name, schema = item
            return (layer, name), self.full_refresh(df, layer, name, schema, register=False, staged=staged)

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
            results = dict(pool.map(write, items))
        if self.register and not staged:
            for layer, name in results:
                self._register(layer, name)
        return results

    def declare(self, layer: str, name: str, schema: T.StructType) -> str:
        """Create a table with a declared schema and no rows."""
        empty = self.spark.createDataFrame([], schema)
        return self.full_refresh(empty, layer, name, schema)

    def append(self, df: DataFrame, layer: str, name: str, origin: Sequence[str] = ()) -> str:
        """Add rows to a table as a new committed increment.

        Columns bind by name; table columns missing from ``df`` are NULL. The
        increment is written under a new run id, after the current version.
        ``origin`` names columns of ``df`` that say where its rows came from. They
        are no columns of the table, but ``appended`` finds them.
        """
        current = self.current_path(layer, name)
        if current is None:
            raise FileNotFoundError(f"{layer}.{name} must exist before rows are appended")
        schema = self.spark.read.parquet(current).schema
        aligned = df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ], *origin)
        path = f"{self.table_dir(layer, name)}/a={new_run_id()}"
        aligned.write.mode("errorifexists").parquet(path)
        if self.register:
            self._register(layer, name)
        return path

    def catalog_name(self, layer: str, name: str) -> str:
        """The name under which any session of the catalog finds a table."""
        return f"`{self.prefix}{layer}`.`{name}`"

    def store_view(self, layer: str, name: str, query: str) -> None:
        """Store a view in the catalog, for every session; others never meet a moment without it."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` LOCATION '{self.root}/{layer}'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(layer, name)} AS {query}")

    def _register(self, layer: str, name: str) -> None:
        """Point the catalog's view of a table at its current contents."""
        spark = self.spark
        parts = [f"SELECT * FROM parquet.`{self.current_path(layer, name)}`"]
        if increments := self.committed_increments(layer, name):
            folders = ",".join(p.rsplit("/", 1)[-1] for p in increments)
            columns = ", ".join(f"`{c}`" for c in spark.read.parquet(self.current_path(layer, name)).columns)
            parts.append(f"SELECT {columns} FROM parquet.`{self.table_dir(layer, name)}/{{{folders}}}`")
        self.store_view(layer, name, " UNION ALL ".join(parts))

    # -- reads ---------------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        """Current contents: the newest committed version plus later increments."""
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        base = self.spark.read.parquet(path)
        if increments := self.committed_increments(layer, name):
            base = base.unionByName(self.spark.read.schema(base.schema).parquet(*increments))
        return base

    def appended(self, layer: str, name: str, schema: str) -> DataFrame:
        """Columns of the rows appended since the current version, their origin included."""
        if increments := self.committed_increments(layer, name):
            return self.spark.read.schema(schema).parquet(*increments)
        return self.spark.createDataFrame([], schema)

    def publish_view(self, df: DataFrame, name: str) -> None:
        """Publish a query as a temporary view, recomputed on each read."""
        df.createOrReplaceTempView(name)
