"""Gold tables that keep history: customer versions, and the facts that point at them.

A sales line finds the customer and the product as they were on its order date.
Version keys only fit the run that numbered them, so both version dimensions and
the fact are stored and released together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import surrogate_keys
from tessera.operators.lookup import left_lookup
from tessera.plans import gold, silver
from tessera.plans.customers import customer_history_scd2
from tessera.plans.refresh import default_root
from tessera.schemas import DEFAULT_AS_OF
from tessera.sources.warehouse import Warehouse

CUSTOMER_VERSION_COLUMNS = [
    "customer_id", "version_no", "customer_number", "firstname", "lastname", "country",
    "marital_status", "gender", "birthdate", "valid_from", "valid_to", "is_current",
]
DIM_CUSTOMERS = "dim_customers_history"
DIM_PRODUCTS = "dim_products_history"
FACT = "fact_sales_point_in_time"


def build_dim_customers_history(history: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Every customer version with its ERP birth date, gender and country, and a key."""
    joined = left_lookup(history, demographics, "cst_key", "cid", ["bdate", "gen"])
    joined = left_lookup(joined, locations, "cst_key", "cid", ["cntry"])
    described = joined.select(
        F.col("cst_id").alias("customer_id"),
        "version_no",
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gold.customer_gender("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        "valid_from", "valid_to", "is_current",
    )
    keyed = surrogate_keys(described, CUSTOMER_VERSION_COLUMNS, "customer_version_key")
    return keyed.select("customer_version_key", *CUSTOMER_VERSION_COLUMNS)


def dim_customers_history(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension with all versions, not only current ones."""
    return build_dim_customers_history(
        customer_history_scd2(spark, source_dir),
        silver.silver_demographics(spark, source_dir, as_of),
        silver.silver_locations(spark, source_dir, as_of),
    )


def build_fact_point_in_time(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the customer and product versions valid on its order date."""
    hot = gold.hot_sales_keys(sales)
    valid_on = ("sls_order_dt", "valid_from", "valid_to")
    found = left_lookup(
        sales, customers, "sls_cust_id", "customer_id", ["customer_version_key", "version_no"],
        hot_keys=hot["sls_cust_id"], valid_on=valid_on,
    )
    found = left_lookup(
        found, products, "sls_prd_key", "product_number", ["product_version_key", "product_id"],
        hot_keys=hot["sls_prd_key"], valid_on=valid_on, broadcast_rows=gold.BROADCAST_PRODUCTS,
    )
    return found.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_cust_id").alias("customer_id"),
        "customer_version_key",
        F.col("version_no").alias("customer_version_no"),
        F.col("sls_prd_key").alias("product_number"),
        "product_version_key",
        "product_id",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def fact_sales_customer_point_in_time(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Store both version dimensions and the fact that uses their keys; return the fact."""
    wh = Warehouse(spark, root or default_root(spark))
    staged = wh.full_refresh_many([
        (dim_customers_history(spark, source_dir, as_of), "gold", DIM_CUSTOMERS, None),
        (gold.dim_products_history(spark, source_dir, as_of), "gold", DIM_PRODUCTS, None),
    ], staged=True)
    customers, products = (spark.read.parquet(staged["gold", name]) for name in (DIM_CUSTOMERS, DIM_PRODUCTS))
    fact = build_fact_point_in_time(silver.silver_sales(spark, source_dir, as_of), customers, products)
    path = wh.full_refresh(fact, "gold", FACT, staged=True)
    wh.release("gold", {name: path for (_, name), path in staged.items()} | {FACT: path})
    return spark.read.parquet(path)


#: The same fact in DuckDB SQL, over the stored dimensions and the raw sales.
FACT_SALES_CUSTOMER_POINT_IN_TIME_SQL = f"""
WITH sale AS ({silver.SILVER_SALES_SQL})
SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, customer_version_key,
       version_no AS customer_version_no, sls_prd_key AS product_number, product_version_key, product_id,
       sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM sale
LEFT JOIN dim_customers_history c ON c.customer_id = sls_cust_id AND c.valid_from <= sls_order_dt
                    AND coalesce(c.valid_to, sls_order_dt) >= sls_order_dt
LEFT JOIN dim_products_history p ON p.product_number = sls_prd_key AND p.valid_from <= sls_order_dt
                   AND coalesce(p.valid_to, sls_order_dt) >= sls_order_dt
"""
