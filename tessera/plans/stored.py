"""Jobs that keep catalog tables: loads by day, refreshed partitions, changed layouts."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import gold, silver
from tessera.schemas import BRONZE, DEFAULT_AS_OF, GOLD, SALES_EXTRACT_PREFIX, SILVER
from tessera.session import materialize, scratch_path
from tessera.sources import extracts
from tessera.sources.catalog import AUDIT_DEFAULT, LOAD_TIME, CatalogTables
from tessera.sources.tables import read_bronze, read_extract_lines

SALES = "crm_sales_details"
REJECTS = "crm_sales_details_rejects"
FACT = "fact_sales_by_year"
LINE = ("file_name", "line_no")
#: Loads that run side by side. A load is small, and most of its time is not spent on rows.
LOADERS = 12


# -- silver sales, load by load ---------------------------------------------------
def _load_days(lines: DataFrame) -> DataFrame:
    """Per landing day its files, and the lines that had landed on an earlier day."""
    landed = lines.select(*LINE, F.col("landed_at").cast("date").alias("day"))
    files = landed.groupBy("day").agg(F.count_distinct("file_name").alias("files"))
    again = (
        landed.where("line_no > 1").groupBy(*LINE)
        .agg(F.collect_set("day").alias("days"), F.min("day").alias("first"))
        .select("first", F.explode("days").alias("day")).where("day > first")
        .groupBy("day").agg(F.count("*").alias("repeated_lines"))
    )
    return files.join(again, "day", "left")


def _loaded_by_day(spark: SparkSession, accepted: DataFrame, schema: T.StructType) -> DataFrame:
    """The cleaned rows of each load, with the audit value that its insert gave them.

    Inserts leave out the audit column. Its default is set to the load's time before each
    load. A default holds for a whole table, so each loader has a table of its own.
    """
    # One entry for each day.
    days = [r.load_day for r in accepted.select("load_day").distinct().orderBy("load_day").collect()]
    loaders = max(1, min(LOADERS, len(days)))
    loads = CatalogTables.fresh(spark, "loads")
    names = [f"loader_{i}" for i in range(loaders)]
    for name in names:
        loads.create(name, schema, defaults=AUDIT_DEFAULT, partition_by=["load_day"])

    def load(i: int) -> None:
        for day in days[i::loaders]:
            loads.set_default(names[i], LOAD_TIME, f"TIMESTAMP_NTZ '{day + dt.timedelta(days=1)} 00:00:00'")
            new = silver.clean_sales(accepted.where(F.col("load_day") == F.lit(day)), as_of=None)
            loads.insert(new, names[i], partition={"load_day": f"DATE '{day}'"})

    with ThreadPoolExecutor(loaders) as pool:
        list(pool.map(load, range(loaders)))
    return reduce(DataFrame.unionByName, [loads.read(name) for name in names])


def load_sales_by_day(tables: CatalogTables, lines: DataFrame, since: dt.date | None = None) -> None:
    """Append each landing day's new sales lines to silver sales, one load for each day.

    A load replaces its own partition, so loading again from any day on (``since``) gives
    the same table. Silver sales changes once all loads are complete.
    """
    day = T.StructField("load_day", T.DateType())
    schema = T.StructType([*SILVER[SALES].fields, day])
    if not tables.exists(SALES):
        tables.create(SALES, schema, defaults=AUDIT_DEFAULT, partition_by=["load_day"])
        columns = "file_name string, line_no int, line string, reason string, load_day date"
        tables.create(REJECTS, T.StructType.fromDDL(columns), partition_by=["load_day"])
    spark, path = tables.spark, scratch_path(tables.spark, "loads")
    parsed = extracts.first_sales_lines(lines).withColumn("load_day", F.col("first_landed_at").cast("date"))
    if since:
        parsed = parsed.where(F.col("load_day") >= F.lit(since))
    # Stored by day, so that each load reads its own lines alone.
    parsed.hint("rebalance", "load_day").write.partitionBy("load_day").parquet(path)
    parsed = spark.read.schema(parsed.schema).parquet(path)

    rejected = parsed.where("reject_reason IS NOT NULL").withColumnRenamed("reject_reason", "reason")
    tables.replace_partitions(rejected.hint("rebalance", "load_day"), REJECTS)
    loaded = _loaded_by_day(spark, parsed.where("reject_reason IS NULL"), schema)
    tables.replace_partitions(loaded.hint("rebalance", "load_day"), SALES)


def replay_landed_sales(spark: SparkSession, source_dir: str, tables: CatalogTables | None = None) -> DataFrame:
    """Rebuild silver sales from all landed files, and report what each day's load did."""
    tables = tables or CatalogTables.fresh(spark, "replay")
    lines = read_extract_lines(spark, source_dir).where(F.col("file_name").startswith(SALES_EXTRACT_PREFIX))
    load_sales_by_day(tables, lines)
    loaded = tables.read(SALES).groupBy(F.date_sub(F.col(LOAD_TIME).cast("date"), 1).alias("day")).agg(
        F.count("*").alias("appended_lines"), F.sum("sls_sales").alias("revenue")
    )
    rejected = tables.read(REJECTS).groupBy(F.col("load_day").alias("day")).agg(F.count("*").alias("rejected_lines"))
    found = _load_days(lines).join(loaded, "day", "left").join(rejected, "day", "left")
    counts = ["appended_lines", "rejected_lines", "repeated_lines", "revenue"]
    return found.select(
        F.date_add("day", 1).cast("timestamp_ntz").alias(LOAD_TIME), "files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


# -- the fact by order year -------------------------------------------------------
def _landed_sales(lines: DataFrame) -> DataFrame:
    """Accepted sales lines, cleaned, with their file, line and first landing."""
    accepted = extracts.first_sales_lines(lines).where("reject_reason IS NULL")
    return silver.clean_sales(accepted, as_of=None, keep=(*LINE, "first_landed_at"))


def _by_year(star: gold.StarSchema, sales: DataFrame) -> DataFrame:
    fact = gold.build_fact_sales(sales, star.dim_products, star.dim_customers, keep=LINE)
    return fact.withColumn("order_year", F.year("order_date"))


def add_to_fact(tables: CatalogTables, rows: DataFrame) -> None:
    """Add landed fact rows to the stored fact, rewriting only the order years they fall in.

    A line that is in already adds nothing, so the same rows can come again.
    """
    rows = materialize(rows, "fact-new")
    stored = tables.read(FACT)

    def in_years_of(found: DataFrame) -> DataFrame:
        """The stored partitions of the years in ``found``, of which there are few."""
        years = [r[0] for r in found.select("order_year").distinct().collect()]
        known = F.col("order_year").isin([y for y in years if y is not None])
        return stored.where(known | F.col("order_year").isNull() if None in years else known)

    new = materialize(rows.join(in_years_of(rows).select(*LINE), list(LINE), "left_anti"), "fact-new")
    # Stored first, as a table can't be read while its partitions are replaced.
    changed = materialize(in_years_of(new).unionByName(new), "fact-years")
    tables.replace_partitions(changed.hint("rebalance", "order_year"), FACT)


def _per_year(tables: CatalogTables, rows: str) -> DataFrame:
    return tables.read(FACT).groupBy("order_year").agg(
        F.count("*").alias(rows), F.sum("sales_amount").alias("total_sales")
    )


LAST_LOAD = dt.datetime(2025, 1, 1)


def refresh_sales_partitions(
    spark: SparkSession, source_dir: str, last_load: dt.datetime = LAST_LOAD, tables: CatalogTables | None = None
) -> DataFrame:
    """Store the fact as of ``last_load``, add what landed since, and report each order year."""
    tables = tables or CatalogTables.fresh(spark, "fact")
    star = gold.star_schema(spark, source_dir)
    landed = materialize(_landed_sales(read_extract_lines(spark, source_dir)), "landed-sales")
    early = F.col("first_landed_at") < F.lit(last_load).cast("timestamp_ntz")
    if not tables.exists(FACT):
        origin = "file_name string, line_no int, order_year int"
        schema = T.StructType([*GOLD["fact_sales"].fields, *T.StructType.fromDDL(origin).fields])
        tables.create(FACT, schema, partition_by=["order_year"])
        start = star.sales.unionByName(landed.where(early).drop("first_landed_at"), allowMissingColumns=True)
        tables.replace_partitions(_by_year(star, start).hint("rebalance", "order_year"), FACT)
    before = materialize(_per_year(tables, "rows_before").drop("total_sales"), "fact-before")
    add_to_fact(tables, _by_year(star, landed.where(~early)))
    after = _per_year(tables, "rows_after").withColumnRenamed("order_year", "year")
    rows_before = F.coalesce(F.col("rows_before"), F.lit(0))
    return after.join(before, F.col("year").eqNullSafe(F.col("order_year")), "left").select(
        F.col("year").alias("order_year"), rows_before.alias("rows_before"), "rows_after", "total_sales",
        (F.col("rows_after") > rows_before).alias("replaced"),
    )


# -- another layout ---------------------------------------------------------------
#: Silver tables whose layout changed, with the function that makes the present one.
UPGRADES = {"crm_prd_info": silver.clean_products, SALES: silver.clean_sales}


def _column_profile(table: DataFrame, name: str, which: str) -> DataFrame:
    """Per column its type, and the rows in which it isn't NULL."""
    types = {f.name: f.dataType.simpleString().upper().removesuffix("_NTZ") for f in table.schema.fields}
    counts = table.agg(*[F.count(c).alias(c) for c in types])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias(f"{which}_type"), F.col(c).alias(f"{which}_values"))
        for c, t in types.items()
    ])
    return counts.select(F.lit(name).alias("table_name"), F.inline(rows))


def upgrade_layout(tables: CatalogTables, name: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recreate a silver table in its present layout; what happened to each column."""
    present = UPGRADES[name](tables.read(name).drop(LOAD_TIME), as_of)
    old = tables.recreate(name, present, SILVER[name], defaults=AUDIT_DEFAULT)
    before = _column_profile(tables.read(old), name, "old")
    return before.join(_column_profile(tables.read(name), name, "new"), ["table_name", "column_name"], "full")


def upgrade_silver_layout(spark: SparkSession, source_dir: str, tables: CatalogTables | None = None) -> DataFrame:
    """Move stored silver products and sales from their first layout, that of the raw tables."""
    tables = tables or CatalogTables.fresh(spark, "layout")
    report = None
    for name in UPGRADES:
        if not tables.exists(name):
            first = T.StructType([*BRONZE[name].fields, SILVER[name][LOAD_TIME]])
            tables.create(name, first, defaults=AUDIT_DEFAULT)
            tables.insert(read_bronze(spark, source_dir, name), name)
        changed = upgrade_layout(tables, name)
        report = report.unionByName(changed) if report else changed
    return report
