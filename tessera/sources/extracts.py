"""Landing of raw CSV extract lines into typed bronze rows, with quarantine.

Extract files arrive as lines (``file_name``, ``line_no``, ``landed_at``,
``line``). A file may land several times and a line may be delivered twice;
each (file, line number) counts once, with the text of its first landing.
Parsing, validation and typing are column expressions evaluated by the JVM;
every rejected line is kept with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import csv
from tessera.schemas import (
    CUSTOMER_EXTRACT_COLUMNS,
    CUSTOMER_EXTRACT_PREFIX,
    SALES_EXTRACT_COLUMNS,
    SALES_EXTRACT_PREFIX,
)
from tessera.session import materialize

SALES_FIELDS = len(SALES_EXTRACT_COLUMNS)
CUSTOMER_FIELDS = len(CUSTOMER_EXTRACT_COLUMNS)


def source_of(file_name: Column) -> Column:
    """The part of ``crm/<source>_YYYYMMDD_NNNNNNN.csv`` naming the source."""
    return F.regexp_extract(file_name, r"^crm/(.+)_[0-9]{8}_[^_]*$", 1)


def business_date(file_name: Column) -> Column:
    """The eight-digit date after the last-but-one underscore of the name."""
    return F.try_to_date(F.regexp_extract(file_name, r"_([0-9]{8})_[^_]*$", 1), "yyyyMMdd")


def first_landings(lines: DataFrame) -> DataFrame:
    """One row per (file, line number): first landing time, its text, deliveries.

    Grouped with partial aggregation, so a file landed many times is reduced
    inside each task before the shuffle.
    """
    return lines.groupBy("file_name", "line_no").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.min_by("line", "landed_at").alias("line"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def _blank(line: Column) -> Column:
    return F.trim(csv.strip_final_cr(line)) == ""


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Typed sales fields plus ``reject_reason`` (NULL for accepted lines).

    Accepted lines have exactly nine fields; an empty field is NULL; fields
    3 to 9 are empty or an optional minus sign and digits within 32-bit range
    (the customer id within 64-bit). Text fields keep spaces and case.

    The line is split once into an array of values; validity is one
    higher-order check over that array, so a filter on the outcome stays a
    small expression wherever the optimizer places it.
    """
    vals = lines.select("*", csv.parse_fields(F.col("line")).alias("_vals"))
    v = F.col("_vals")
    # One pass over the fields: text fields always pass, the customer id is
    # 64-bit, the other numbers 32-bit. 0 when every field passes.
    flags = F.transform(
        v,
        lambda x, i: F.when(i < 2, F.lit(True))
        .when(i == 2, csv.integer_text_ok(x, 64))
        .otherwise(csv.integer_text_ok(x, 32)),
    )
    checked = vals.select(
        "*",
        F.when(F.size(v) == SALES_FIELDS, F.array_position(flags, False)).alias("_bad_at"),
    )
    names = F.array(*[F.lit(f"bad_{n}") for n in SALES_EXTRACT_COLUMNS])
    reason = (
        F.when(_blank(F.col("line")), F.lit("blank_line"))
        .when(F.col("_bad_at").isNull(), F.lit("field_count"))
        .when(F.col("_bad_at") > 0, F.element_at(names, F.col("_bad_at").cast("int")))
    )
    typed = []
    for i, name in enumerate(SALES_EXTRACT_COLUMNS):
        value = F.get(v, i)
        if i >= 2:
            value = F.when(csv.is_integer_text(value), value.try_cast("bigint" if i == 2 else "int"))
        typed.append(value.alias(name))
    return checked.select(*lines.columns, *typed, reason.alias("reject_reason"))


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Typed customer fields plus ``reject_reason`` (NULL for accepted lines).

    Seven fields: a non-empty digit id within 64-bit, five text fields, and a
    ``YYYY-MM-DD`` or empty date.
    """
    vals = lines.select("*", csv.parse_fields(F.col("line")).alias("_vals"))
    v = F.col("_vals")
    raw_id = F.get(v, 0)
    cst_id = F.when(raw_id.rlike(r"^[0-9]+\z"), raw_id.try_cast("bigint"))
    created, created_ok = csv.iso_date_or_reject(F.get(v, 6))
    reason = (
        F.when(_blank(F.col("line")), F.lit("blank_line"))
        .when(F.size(v) != CUSTOMER_FIELDS, F.lit("field_count"))
        .when(cst_id.isNull(), F.lit("bad_cst_id"))
        .when(~created_ok, F.lit("bad_cst_create_date"))
    )
    return vals.select(
        *lines.columns,
        cst_id.alias("cst_id"),
        *[F.get(v, i).alias(CUSTOMER_EXTRACT_COLUMNS[i]) for i in range(1, 6)],
        created.alias("cst_create_date"),
        reason.alias("reject_reason"),
    )


def header_ok(line: Column, columns: Sequence[str]) -> Column:
    """Line 1 without its final carriage return equals the declared column list."""
    return csv.strip_final_cr(line) == F.lit(",".join(columns))


def _data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") > 1))


def first_sales_lines(lines: DataFrame) -> DataFrame:
    """Each sales line as it first landed, parsed, with the reason if it is rejected."""
    return parse_sales_lines(first_landings(_data_lines(lines, SALES_EXTRACT_PREFIX)))


def _stored(parsed: DataFrame, purpose: str) -> DataFrame:
    """Parsed lines, stored. Only rejected ones keep their text."""
    return materialize(parsed.withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line"))), purpose)


def land_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed sales rows, rejected lines) from raw extract lines.

    The parsed lines are stored, so that each line is parsed once for both.
    """
    parsed = _stored(first_sales_lines(lines), "sales-lines")
    accepted = parsed.where(F.col("reject_reason").isNull()).select(
        "file_name", "line_no", *SALES_EXTRACT_COLUMNS
    )
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("reject_reason").alias("reason")
    )
    return accepted, rejected


def land_customers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed customer change rows, rejected lines); every landing kept.

    Customer changes keep each landing so that the latest landing can win. As with sales,
    the parsed lines are stored.
    """
    parsed = _stored(parse_customer_lines(_data_lines(lines, CUSTOMER_EXTRACT_PREFIX)), "customer-lines")
    accepted = parsed.where(F.col("reject_reason").isNull()).select(
        "file_name", "line_no", "landed_at", *CUSTOMER_EXTRACT_COLUMNS
    )
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "landed_at", "line", F.col("reject_reason").alias("reason")
    )
    return accepted, rejected
