"""Loading headed CSV extract files into typed tables with a declared schema.

Fields bind by position; the header line is skipped. An unquoted empty field
reads as NULL while a quoted empty string stays an empty string, doubled
quotes inside a quoted field stand for one quote, and CRLF line ends are
accepted. Text keeps its leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialize

# A null marker that never occurs in data, so only unquoted empty fields are NULL.
_NULL_MARKER = "\u0000"
CORRUPT_COLUMN = "_corrupt_record"


def _reader(spark: SparkSession, schema: T.StructType, mode: str):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", mode)
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
    )


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files strictly: a malformed row fails the read."""
    return _reader(spark, schema, "FAILFAST").csv(path)


def load_csv_with_rejects(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected raw lines) from headed CSV files.

    Rows that do not fit the declared schema are kept whole in the rejects
    instead of stopping the load. The files are parsed once and the parsed
    rows stored in the shared checkpoint folder, so both outputs come from
    the same reading.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    raw = _reader(spark, with_corrupt, "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN).csv(path)
    raw = materialize(raw.withColumn("_source_file", F.input_file_name()), "csv-parsed")
    good = raw.where(F.col(CORRUPT_COLUMN).isNull()).select(*[f.name for f in schema.fields])
    bad = raw.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col("_source_file").alias("file_name"), F.col(CORRUPT_COLUMN).alias("line")
    )
    return good, bad


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files in the same convention ``load_csv`` reads."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
