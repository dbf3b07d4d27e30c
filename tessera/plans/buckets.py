"""Silver sales stored by customer, so that customer lookups never shuffle them.

A table in buckets of customers would put all lines of a wholesale customer into one
bucket, which a single task must then read. Here the lines of such customers are dealt to
several parts, and the part is a bucket column beside the customer. The few rows that
look like them in a customer table are repeated for each part when the two are joined.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.lookup import broadcast_if_small, hot_values_of, key_sketch, left_lookup
from tessera.plans import gold
from tessera.schemas import SILVER
from tessera.session import materialize
from tessera.sources.catalog import AUDIT_DEFAULT, CatalogTables

SALES = "sales_by_customer"
#: The customers whose lines are dealt to several parts. Each has a hundredth of all lines or more.
SPREAD = "sales_by_customer_spread"
#: One task reads one bucket; take about one for each 200 MB of sales.
BUCKETS = 64
PART = "customer_part"
#: Products that are sent to every executor, at most (some 50 bytes each).
BROADCAST_PRODUCTS = 1_000_000


def _part(customer: Column, spread: list[int], parts: int, line: Column) -> Column:
    """The part of a sales line: 0 for most customers. Lines without a customer have negative ones."""
    dealt = F.pmod(line, F.lit(parts)).cast("int")
    return F.when(customer.isNull(), -1 - dealt).when(customer.isin(spread), dealt).otherwise(0)


def store_sales(tables: CatalogTables, sales: DataFrame, buckets: int = BUCKETS) -> None:
    """Add cleaned sales lines to the table, which the first call creates with ``buckets``.

    The customers to spread are those with a hundredth or more of the first load's lines.
    Later loads keep to them, as a line's part has to agree with that of its customer.
    """
    if not tables.exists(SALES):
        hot = hot_values_of(key_sketch(sales, ["sls_cust_id"]), ["sls_cust_id"])["sls_cust_id"]
        tables.create(SPREAD, T.StructType.fromDDL("customer_id bigint"))
        tables.insert(tables.spark.createDataFrame([(c,) for c in hot], "customer_id bigint"), SPREAD)
        schema = T.StructType([*SILVER["crm_sales_details"].fields, T.StructField(PART, T.IntegerType())])
        tables.create(SALES, schema, defaults=AUDIT_DEFAULT, bucket_by=["sls_cust_id", PART], buckets=buckets)
    buckets = tables.buckets(SALES)
    spread = [r.customer_id for r in tables.read(SPREAD).collect()]
    part = _part(F.col("sls_cust_id"), spread, buckets, F.xxhash64(*sales.columns))
    # Dealt as the buckets are, so that each bucket is written as one file.
    tables.insert(sales.withColumn(PART, part).repartition(buckets, "sls_cust_id", PART), SALES)


def with_customers(tables: CatalogTables, sales: DataFrame, customers: DataFrame, key: str, take: list[str]) -> DataFrame:
    """Left lookup of stored ``sales`` in ``customers``, adding the columns ``take``.

    Only the customers are shuffled. Each one that is spread is repeated for its parts.
    """
    name = uuid.uuid4().hex
    # A hundred customers at most.
    spread = [r.customer_id for r in tables.read(SPREAD).collect()]
    last = F.when(F.col(key).isin(spread), tables.buckets(SALES) - 1).otherwise(0)
    known = customers.select(
        F.col(key).alias(f"key_{name}"), F.explode(F.sequence(F.lit(0), last)).alias(f"part_{name}"), *take
    )
    same = (F.col("sls_cust_id") == F.col(f"key_{name}")) & (F.col(PART) == F.col(f"part_{name}"))
    return sales.join(known, same, "left").drop(f"key_{name}", f"part_{name}")


def build_fact(
    tables: CatalogTables, dim_products: DataFrame, dim_customers: DataFrame,
    broadcast_products: int = BROADCAST_PRODUCTS,
) -> DataFrame:
    """The sales fact from the stored sales.

    Up to ``broadcast_products`` products go to every executor, so the sales aren't shuffled
    at all. With more, they are shuffled once, for the products.
    """
    found = with_customers(tables, tables.read(SALES), dim_customers, "customer_id", ["customer_key"])
    products = broadcast_if_small(dim_products.select("product_number", "product_key"), broadcast_products)
    return gold.fact_columns(left_lookup(found, products, "sls_prd_key", "product_number", ["product_key"]))


def fact_sales_from_buckets(spark: SparkSession, source_dir: str, tables: CatalogTables | None = None) -> DataFrame:
    """Store the cleaned sales by customer, and look up both dimensions for every line."""
    tables = tables or CatalogTables.fresh(spark, "buckets")
    star = gold.star_schema(spark, source_dir)
    if not tables.exists(SALES):
        store_sales(tables, materialize(star.sales, "sales"))
    return build_fact(tables, star.dim_products, star.dim_customers)
