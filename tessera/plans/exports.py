"""Bulk load of the full CSV exports of all CRM and ERP sources.

The exports arrive line by line. Each file's name says which table it belongs to; the
table's declared schema says how many fields a line has and what they hold. A line that
doesn't fit goes to a quarantine table with the reason, and never stops the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import csv
from tessera.plans.refresh import default_root
from tessera.schemas import BRONZE, CSV_EXPORT_LINES
from tessera.session import materialize, scratch_path
from tessera.sources.tables import read_declared, table_path
from tessera.sources.warehouse import Warehouse

REJECTS = "csv_export_rejects"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _typed(text: Column, kind: T.DataType) -> tuple[Column, Column]:
    """(value, whether the text fits) of one field."""
    if isinstance(kind, T.StringType):
        return text, F.lit(True)
    text = F.nullif(text, F.lit(""))
    if isinstance(kind, T.DateType):
        return csv.iso_date_or_reject(text)
    pattern = _TIMESTAMP if isinstance(kind, T.TimestampNTZType) else r"^-?[0-9]+\z"
    value = F.when(text.rlike(pattern), text.try_cast(kind))
    return value, text.isNull() | value.isNotNull()


def parse_export(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The lines of one table with its typed columns and ``reject_reason``.

    Copies of a file line count once. The reason is NULL for accepted lines, and for a
    header (line 1) that holds the declared column names in any case.
    """
    once = lines.groupBy("file_name", "line_no").agg(F.max("line").alias("line"))
    split = once.withColumn("_fields", F.transform(csv.split_fields(csv.strip_final_cr("line")), csv.text_value))
    fields = F.col("_fields")
    typed = [(f.name, *_typed(F.get(fields, i), f.dataType)) for i, f in enumerate(schema.fields)]
    header = ",".join(schema.names).lower()
    reason = F.when(
        F.col("line_no") == 1, F.when(F.lower(csv.strip_final_cr("line")) != header, F.lit("bad_header"))
    ).when(F.size(fields) != len(schema), F.lit("field_count"))
    for name, _, fits in typed:
        reason = reason.when(~fits, F.lit(f"bad_{name}"))
    return split.select(
        "file_name", "line_no", "line", reason.alias("reject_reason"), *[value.alias(name) for name, value, _ in typed]
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def load_exports(wh: Warehouse, lines: DataFrame) -> dict[str, DataFrame]:
    """Replace the six bronze tables and the quarantine table by what ``lines`` hold.

    Returns the stored tables by name, from which a warehouse refresh can start. Lines of
    files that are named for none of the tables are quarantined too.
    """
    named = F.regexp_extract("file_name", r"^(.*)_[0-9]{3}\.csv$", 1)
    # Stored by table, so that each table reads its own lines alone.
    path = scratch_path(wh.spark, "export-lines")
    lines.withColumn("table_name", F.when(named.isin([*BRONZE]), named)).write.partitionBy("table_name").parquet(path)
    lines = wh.spark.read.schema(f"{_ddl(lines)}, table_name string").parquet(path)
    rejects = lines.where("table_name IS NULL").select(
        "table_name", "file_name", "line_no", "line", F.lit("unknown_table").alias("reason")
    ).distinct()
    tables = []
    for name, schema in BRONZE.items():
        own = lines.where(F.col("table_name") == name)
        # Stored once, as both the accepted and the rejected lines are taken from it. Only
        # the latter need their text.
        text = F.when(F.col("reject_reason").isNotNull(), F.col("line"))
        parsed = materialize(parse_export(own, schema).withColumn("line", text), "export")
        accepted = parsed.where((F.col("line_no") > 1) & F.col("reject_reason").isNull())
        tables.append((accepted, "bronze", name, schema))
        rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "file_name", "line_no", "line", F.col("reject_reason").alias("reason")
        )
        rejects = rejects.unionByName(rejected)
    paths = wh.full_refresh_many([*tables, (rejects, "bronze", REJECTS, None)])
    return {name: wh.spark.read.parquet(path) for (_, name), path in paths.items()}


def describe_exports(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, rejected lines, NULLs and distinct values.

    Values are counted before they are compared, so a frequent value is one row.
    """
    rejects = stored[REJECTS]
    values = None
    for name, schema in BRONZE.items():
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in schema.names]
        long = stored[name].select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))
        values = values.unionByName(long) if values else long
    counted = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    columns = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    lost = rejects.where(F.col("line_no") > 1).groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_lines"))
    declared = rejects.sparkSession.createDataFrame(
        [(name, column) for name, schema in BRONZE.items() for column in schema.names],
        "table_name string, column_name string",
    )
    found = declared.join(columns, ["table_name", "column_name"], "left").join(lost, "table_name", "left")
    return found.select(
        "table_name", "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("row_count", "rejected_lines", "null_count", "distinct_count")],
    )


def load_csv_exports(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the CSV exports into the bronze tables and report what arrived in every column."""
    lines = read_declared(spark, table_path(source_dir, "csv_export_lines"), CSV_EXPORT_LINES)
    return describe_exports(load_exports(Warehouse(spark, root or default_root(spark)), lines))
