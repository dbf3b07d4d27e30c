"""Jobs over landed extract files: bronze landing, file bookkeeping, customer merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import dates
from tessera.operators.versions import keep_latest
from tessera.plans import silver
from tessera.schemas import (
    CUSTOMER_EXTRACT_COLUMNS,
    CUSTOMER_EXTRACT_PREFIX,
    DEFAULT_AS_OF,
    SALES_EXTRACT_COLUMNS,
    SALES_EXTRACT_PREFIX,
)
from tessera.session import scratch_path
from tessera.sources import extracts
from tessera.sources.tables import read_extract_lines
from tessera.sources.warehouse import Warehouse


SALES_LINES, CUSTOMER_LINES, REJECTS = "sales_extract_lines", "customer_extract_lines", "extract_rejects"


def wrong_headers(lines: DataFrame) -> DataFrame:
    """Header lines that don't name the declared columns of their source."""
    headers = extracts.first_landings(lines.where("line_no = 1"))
    found = None
    for prefix, columns in (
        (SALES_EXTRACT_PREFIX, SALES_EXTRACT_COLUMNS), (CUSTOMER_EXTRACT_PREFIX, CUSTOMER_EXTRACT_COLUMNS),
    ):
        wrong = headers.where(F.col("file_name").startswith(prefix) & ~extracts.header_ok(F.col("line"), columns))
        found = found.unionByName(wrong) if found else wrong
    return found.select("file_name", "line_no", "line", F.lit("wrong_header").alias("reason"))


def land_extracts(wh: Warehouse, lines: DataFrame) -> None:
    """Store landed sales and customer lines, typed, and quarantine what breaks their layout."""
    sales, sales_rejects = extracts.land_sales(lines)
    customers, customer_rejects = extracts.land_customers(lines)
    rejects = sales_rejects.unionByName(
        customer_rejects.drop("landed_at").dropDuplicates(["file_name", "line_no", "line"])
    ).unionByName(wrong_headers(lines))
    wh.full_refresh_many([
        (sales, "bronze", SALES_LINES, None), (customers, "bronze", CUSTOMER_LINES, None),
        (rejects, "bronze", REJECTS, None),
    ])


def land_bronze_extracts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land all extract files in the bronze layer; its typed sales lines."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    land_extracts(wh, read_extract_lines(spark, source_dir))
    return wh.read("bronze", SALES_LINES)


CLOSE_DAY = 5


def monthly_revenue_restatements(spark: SparkSession, source_dir: str, close_day: int = CLOSE_DAY) -> DataFrame:
    """Each order month's revenue when it was closed, and what late lines added since.

    A month closes at the end of day ``close_day`` of the month after it. A line is late
    if it first landed later than that.
    """
    accepted = extracts.first_sales_lines(read_extract_lines(spark, source_dir)).where(F.col("reject_reason").isNull())
    sales = silver.clean_sales(accepted, as_of=None, keep=("first_landed_at",))
    month = dates.month_start("sls_order_dt")
    late = F.col("first_landed_at").cast("date") >= F.date_add(F.add_months(month, 1), close_day)
    lines = sales.where(F.col("sls_order_dt").isNotNull()).select(
        month.alias("order_month"), late.alias("late"), F.col("sls_sales").cast("bigint").alias("amount")
    )

    def total(counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0)).cast("bigint")

    return lines.groupBy("order_month").agg(
        total(~F.col("late")).alias("closed_revenue"),
        total(F.col("late")).alias("late_revenue"),
        total(F.lit(True)).alias("current_revenue"),
        F.count_if("late").alias("late_lines"),
    )


def sales_extract_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales extract lines that break the declared layout, with the reason."""
    _, rejected = extracts.land_sales(read_extract_lines(spark, source_dir))
    return rejected


def build_extract_file_inventory(lines: DataFrame) -> DataFrame:
    """One bookkeeping row per landed file: landings, lines, rejects, header, lateness."""
    landings = lines.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    first = extracts.first_landings(lines)
    sales = extracts.parse_sales_lines(first.where(F.col("file_name").startswith(SALES_EXTRACT_PREFIX)))
    cust = extracts.parse_customer_lines(first.where(F.col("file_name").startswith(CUSTOMER_EXTRACT_PREFIX)))
    other = first.where(
        ~F.col("file_name").startswith(SALES_EXTRACT_PREFIX) & ~F.col("file_name").startswith(CUSTOMER_EXTRACT_PREFIX)
    ).withColumn("reject_reason", F.lit("unknown_source"))

    def per_file(df: DataFrame, columns) -> DataFrame:
        header = extracts.header_ok(F.col("line"), columns) if columns else F.lit(False)
        return df.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("line_no") > 1).alias("data_lines"),
            F.count_if((F.col("line_no") > 1) & F.col("reject_reason").isNotNull()).alias("rejected_lines"),
            F.coalesce(F.max(F.when(F.col("line_no") == 1, header)), F.lit(False)).alias("header_ok"),
        )

    counts = (
        per_file(sales, SALES_EXTRACT_COLUMNS)
        .unionByName(per_file(cust, CUSTOMER_EXTRACT_COLUMNS))
        .unionByName(per_file(other, None))
    )
    j = landings.join(counts, "file_name")
    bdate = extracts.business_date(F.col("file_name"))
    return j.select(
        "file_name",
        bdate.alias("business_date"),
        "landings", "first_landed_at", "last_landed_at", "lines", "data_lines", "rejected_lines", "header_ok",
        F.datediff(F.col("first_landed_at").cast("date"), bdate).cast("int").alias("days_late"),
    )


def extract_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_extract_file_inventory(read_extract_lines(spark, source_dir))


def latest_customer_changes(lines: DataFrame) -> DataFrame:
    """The winning accepted change per ``cst_id``: landed last, then file, then line."""
    accepted, _ = extracts.land_customers(lines)
    return keep_latest(
        accepted.select(*CUSTOMER_EXTRACT_COLUMNS, "landed_at", "file_name", "line_no"),
        ["cst_id"],
        "landed_at",
        tiebreak=["file_name", "line_no"],
    )


def apply_customer_changes(base: DataFrame, changes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Upsert cleaned winning changes into a silver customer table.

    Ids with a change take it; others keep their base row. Applying the same
    changes again gives the same table.
    """
    cleaned = changes.select(*silver.clean_customer_columns(changes))
    kept = base.select(*[c for c in base.columns if c != "dwh_create_date"]).join(
        cleaned.select("cst_id"), "cst_id", "left_anti"
    )
    merged = kept.unionByName(cleaned)
    return merged.withColumn("dwh_create_date", F.lit(as_of).cast("timestamp_ntz"))


def customer_change_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer change lines that break the declared layout, with the reason."""
    _, rejected = extracts.land_customers(read_extract_lines(spark, source_dir))
    return rejected
