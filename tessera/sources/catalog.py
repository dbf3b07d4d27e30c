"""Tables of Spark's catalog: declared columns, defaults, text limits and partitions.

These are ordinary Parquet tables, read and written by name from any session that shares
the catalog. Spark itself fills defaults and refuses over-long text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import text_columns
from tessera.session import scratch_path

LOAD_TIME = "dwh_create_date"
#: The audit column's default: the time of the insert.
AUDIT_DEFAULT = {LOAD_TIME: "localtimestamp()"}


def _quoted(columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}`" for c in columns)


class CatalogTables:
    """The tables of one catalog database, stored below ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database = spark, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> CatalogTables:
        """A database of its own below the shared checkpoint folder."""
        return cls(spark, f"{purpose}_{uuid.uuid4().hex}", scratch_path(spark, purpose))

    def full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def create(
        self, name: str, schema: T.StructType, text_limit: int | None = None,
        defaults: Mapping[str, str] | None = None, partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (), buckets: int = 1,
    ) -> None:
        """Declare an empty table.

        With ``text_limit`` text columns take that many characters at most.
        ``defaults`` gives SQL expressions for columns that an insert leaves out. Rows equal
        in ``bucket_by`` share one of ``buckets`` buckets, so joins on those columns needn't
        shuffle the table.
        """
        limited = text_columns(schema) if text_limit else []
        columns = ", ".join(
            f"`{f.name}` " + (f"VARCHAR({text_limit})" if f.name in limited else f.dataType.simpleString())
            + (f" DEFAULT {defaults[f.name]}" if defaults and f.name in defaults else "")
            for f in schema.fields
        )
        parted = f" PARTITIONED BY ({_quoted(partition_by)})" if partition_by else ""
        bucketed = f" CLUSTERED BY ({_quoted(bucket_by)}) INTO {buckets} BUCKETS" if bucket_by else ""
        self.spark.sql(f"CREATE TABLE {self.full_name(name)} ({columns}) USING parquet{parted}{bucketed}")

    def buckets(self, name: str) -> int:
        """How many buckets a table was declared with."""
        described = self.spark.sql(f"DESCRIBE EXTENDED {self.full_name(name)}")
        return int(described.where("col_name = 'Num Buckets'").first().data_type)

    def set_default(self, name: str, column: str, value: str) -> None:
        """Change the default of later inserts; rows that are in keep what they have."""
        self.spark.sql(f"ALTER TABLE {self.full_name(name)} ALTER COLUMN `{column}` SET DEFAULT {value}")

    def insert(self, df: DataFrame, name: str, partition: Mapping[str, str] | None = None) -> None:
        """Add rows, their columns bound by name; columns that ``df`` lacks take their defaults.

        With ``partition`` (column to SQL literal) the rows replace that partition instead,
        so that the same load can run again.
        """
        view = f"insert_{uuid.uuid4().hex}"
        df.createTempView(view)
        try:
            values = ", ".join(f"`{c}` = {v}" for c, v in (partition or {}).items())
            how, where = ("OVERWRITE", f" PARTITION ({values})") if partition else ("INTO", "")
            self.spark.sql(
                f"INSERT {how} {self.full_name(name)}{where} ({_quoted(df.columns)}) SELECT * FROM `{view}`"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def insert_fitting(self, df: DataFrame, name: str, text_limit: int) -> DataFrame:
        """Add the rows whose text fits the limit; returns the others."""
        too_long = F.lit(False)
        for column in text_columns(df.schema):
            too_long |= F.coalesce(F.char_length(F.col(column)) > text_limit, F.lit(False))
        self.insert(df.where(~too_long), name)
        return df.where(too_long)

    @contextmanager
    def _partitions_alone(self) -> Iterator[None]:
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            yield
        finally:
            self.spark.conf.set(key, before)

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Replace the partitions that ``df`` has rows in; the files of all others stay."""
        with self._partitions_alone():
            df.select(*self.read(name).columns).write.insertInto(self.full_name(name), overwrite=True)

    def recreate(self, name: str, df: DataFrame, schema: T.StructType, **declared) -> str:
        """Put a table with another layout in the place of ``name``, holding ``df``.

        The new table is complete before the two change names. Returns the name under
        which the old one stays. ``declared`` goes to ``create``.
        """
        run = uuid.uuid4().hex
        new, old = f"{name}_new_{run}", f"{name}_until_{run}"
        self.create(new, schema, **declared)
        self.insert(df, new)
        self.spark.sql(f"ALTER TABLE {self.full_name(name)} RENAME TO {self.full_name(old)}")
        self.spark.sql(f"ALTER TABLE {self.full_name(new)} RENAME TO {self.full_name(name)}")
        return old
