"""The gold layer as stored views over silver, which every read computes anew.

The views are published once. They name the silver tables of the catalog, so whatever
silver holds at the time of a read is what a report sees, in any session that shares the
catalog. With a persistent metastore they outlast the application as well.

A single sort over all rows would number the surrogate keys in one task. The views cut the
rows into ranges that follow the order of the keys instead: each range is numbered on its
own, starting after the rows of all earlier ranges. The order covers every column, so two
reads of the same silver tables give the same keys.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import gold, silver
from tessera.plans.updates import load_landed_files
from tessera.schemas import DEFAULT_AS_OF, SILVER
from tessera.session import materialize, scratch_path
from tessera.sources.tables import read_bronze, read_extract_lines
from tessera.sources.warehouse import Warehouse

LIVE = "live_gold"

#: Customer ids are given in sequence; this many consecutive ones are numbered together.
IDS_PER_RANGE = 65_536
#: Products that start on one day are numbered by the first characters of their number.
NUMBER_PREFIX = 4


def _numbered(rows: str, key: str, ranges: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> str:
    """A query that numbers ``rows`` from 1 in the given order, NULLs last.

    ``ranges`` are expressions that never fall while the order rises.
    """
    cut = ", ".join(f"{e} AS range_{i}" for i, e in enumerate(ranges))
    names = [f"range_{i}" for i in range(len(ranges))]
    same = " AND ".join(f"placed.{n} <=> starts.{n}" for n in names)

    def ascending(columns: Sequence[str]) -> str:
        return ", ".join(f"{c} ASC NULLS LAST" for c in columns)

    return f"""
    WITH cut_rows AS ({rows} |> EXTEND {cut}),
    starts AS (
        TABLE cut_rows
        |> AGGREGATE count(*) AS held GROUP BY {", ".join(names)}
        |> EXTEND sum(held) OVER (ORDER BY {ascending(names)} ROWS UNBOUNDED PRECEDING) - held AS earlier
    ),
    placed AS (
        TABLE cut_rows
        |> EXTEND row_number() OVER (PARTITION BY {", ".join(names)} ORDER BY {ascending(order)}) AS place
    )
    SELECT starts.earlier + placed.place AS {key}, {", ".join(f"placed.{c}" for c in columns)}
    FROM placed JOIN starts ON {same}
    """


def _customers(wh: Warehouse) -> str:
    crm, demographics, locations = (
        wh.catalog_name("silver", t) for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")
    )
    rows = f"""
        TABLE {crm}
        |> LEFT JOIN (SELECT cid AS cst_key, bdate AS birthdate, gen FROM {demographics}) USING (cst_key)
        |> LEFT JOIN (SELECT cid AS cst_key, cntry AS country FROM {locations}) USING (cst_key)
        |> SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS firstname,
                  cst_lastname AS lastname, country, cst_marital_status AS marital_status,
                  coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender, birthdate,
                  cst_create_date AS create_date
    """
    ranges = [f"floor(customer_id / {IDS_PER_RANGE})"]
    return _numbered(rows, "customer_key", ranges, gold.CUSTOMER_COLUMNS, gold.CUSTOMER_COLUMNS)


def _products(wh: Warehouse) -> str:
    rows = f"""
        TABLE {wh.catalog_name("silver", "crm_prd_info")}
        |> WHERE prd_end_dt IS NULL
        |> LEFT JOIN (
            SELECT id AS cat_id, cat, subcat, maintenance FROM {wh.catalog_name("silver", "erp_px_cat_g1v2")}
        ) USING (cat_id)
        |> SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
                  cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
                  prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
    """
    ranges = ["start_date", f"left(product_number, {NUMBER_PREFIX})"]
    return _numbered(rows, "product_key", ranges, gold.PRODUCT_KEY_ORDER, gold.PRODUCT_COLUMNS)


def _sales(wh: Warehouse) -> str:
    products, customers = (wh.catalog_name(LIVE, t) for t in ("dim_products", "dim_customers"))
    return f"""
        TABLE {wh.catalog_name("silver", "crm_sales_details")}
        |> LEFT JOIN (SELECT product_number AS sls_prd_key, product_key FROM {products}) USING (sls_prd_key)
        |> LEFT JOIN (SELECT customer_id AS sls_cust_id, customer_key FROM {customers}) USING (sls_cust_id)
        |> SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
                  sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
                  sls_quantity AS quantity, sls_price AS price
    """


def publish_live_gold(wh: Warehouse) -> None:
    """Store both dimensions and the fact as views in the catalog's live gold database."""
    for name, query in (("dim_products", _products), ("dim_customers", _customers), ("fact_sales", _sales)):
        wh.store_view(LIVE, name, query(wh))


def sales_by_country(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Fact rows and revenue per customer country, read from the live views alone.

    Sales are added up per customer before the countries are looked up, so a customer
    with a large share of them is one row in the join.
    """
    per_customer = spark.table(wh.catalog_name(LIVE, "fact_sales")).groupBy("customer_key").agg(
        F.count("*").alias("lines"), F.sum("sales_amount").alias("revenue")
    )
    countries = spark.table(wh.catalog_name(LIVE, "dim_customers")).select("customer_key", "country")
    return per_customer.join(countries, "customer_key", "left").groupBy("country").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )


def live_gold_views(
    spark: SparkSession, source_dir: str, wh: Warehouse | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish gold as views, load landed files into silver, and report what the views show.

    One row per customer country: its sales before and after the load. The views are not
    published again in between.
    """
    wh = wh or Warehouse(spark, scratch_path(spark, "live"), prefix=f"live_{uuid.uuid4().hex}_")
    wh.full_refresh_many([
        (clean(read_bronze(spark, source_dir, name), as_of), "silver", name, SILVER[name])
        for name, clean in silver.CLEANERS.items()
    ])
    publish_live_gold(wh)
    before = materialize(sales_by_country(spark, wh), "live-before")
    load_landed_files(wh, read_extract_lines(spark, source_dir), as_of)
    after = sales_by_country(spark, wh)

    moments = before.withColumn("moment", F.lit("before")).unionByName(after.withColumn("moment", F.lit("after")))
    return moments.groupBy("country").agg(*[
        F.coalesce(F.sum(F.when(F.col("moment") == moment, F.col(value))), F.lit(0)).cast("bigint")
        .alias(f"{value}_{moment}")
        for value in ("lines", "revenue") for moment in ("before", "after")
    ])
