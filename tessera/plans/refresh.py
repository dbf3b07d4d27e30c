"""The warehouse refresh: raw extracts to bronze, silver and gold in one run.

Every table is replaced by a full refresh into a new committed version, so a
failed or interrupted run leaves the previous contents readable, and running
again with the same inputs writes the same contents. Each layer is read back
from what the previous layer committed, which also cuts the lineage between
layers. Both gold dimensions are materialised before the fact is built from
them, so the fact's surrogate keys are exactly those the stored dimensions
carry, and all three become current together: whoever reads during a refresh, or
after one that stopped, finds dimensions and fact of one run. The stored gold tables are also published as the temporary views
``gold_dim_customers``, ``gold_dim_products`` and ``gold_fact_sales``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookup import LookupCounts, hot_values_of, key_sketch
from tessera.operators.quality import text_length_violations
from tessera.plans import checks, gold, silver
from tessera.schemas import BRONZE, DEFAULT_AS_OF, GOLD, SILVER, TEXT_LIMIT
from tessera.session import checkpoint_dir
from tessera.sources.tables import read_bronze
from tessera.sources.warehouse import TextLimitError, Warehouse

WAREHOUSE_ROOT_CONF = "tessera.warehouse.root"


def default_root(spark: SparkSession) -> str:
    """The configured warehouse root, else a folder under the shared checkpoint folder."""
    return spark.conf.get(WAREHOUSE_ROOT_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/warehouse"


def _count(path: str, spark: SparkSession, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
    )


def run_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    text_limit_policy: str = "report",
    raw: dict[str, DataFrame] | None = None,
) -> tuple[Warehouse, dict[tuple[str, str], str]]:
    """Run all layers in order; returns the store and the path of every table written.

    ``text_limit_policy`` decides what an over-long text value does: ``"fail"``
    stops the run before a table is written, ``"report"`` writes the values to
    the ``audit.text_limit_violations`` table and carries on. ``raw`` holds the raw
    tables by name, if they are not to be read from ``source_dir``.
    """
    raw = raw or {name: read_bronze(spark, source_dir, name) for name in BRONZE}
    wh = Warehouse(spark, root or default_root(spark))
    written: dict[tuple[str, str], str] = {}

    violations = None
    for name in BRONZE:
        part = text_length_violations(raw[name], name, TEXT_LIMIT)
        violations = part if violations is None else violations.unionByName(part)
    if text_limit_policy == "fail" and violations.limit(1).count():
        raise TextLimitError("raw text values exceed the declared limit; see varchar_limit_violations")
    written[("audit", "text_limit_violations")] = wh.full_refresh(violations, "audit", "text_limit_violations")

    written.update(wh.full_refresh_many(
        [(raw[name], "bronze", name, schema) for name, schema in BRONZE.items()]
    ))

    bronze = {name: spark.read.schema(BRONZE[name]).parquet(written[("bronze", name)]) for name in BRONZE}
    written.update(wh.full_refresh_many(
        [(clean(bronze[name], as_of), "silver", name, SILVER[name]) for name, clean in silver.CLEANERS.items()]
    ))

    s = {name: spark.read.parquet(written[("silver", name)]) for name in SILVER}
    wh.full_refresh(key_sketch(s["crm_sales_details"], gold.SALES_KEYS), "silver", SALES_KEY_SKETCHES)
    rejects = checks.rejected_sales_reasons(s["crm_sales_details"], s["crm_prd_info"], s["crm_cust_info"])
    written[("silver", "crm_sales_details_rejects")] = wh.full_refresh(rejects, "silver", "crm_sales_details_rejects")

    written.update(publish_gold(wh, s))
    return wh, written


#: The table that holds sketches of the keys in silver sales, one row for each load.
SALES_KEY_SKETCHES = "crm_sales_details_keys"


def stored_hot_keys(wh: Warehouse) -> dict[str, list] | None:
    """Keys that many sales lines share, from the stored sketches; None if there are none."""
    if wh.current_path("silver", SALES_KEY_SKETCHES) is None:
        return None
    return hot_values_of(wh.read("silver", SALES_KEY_SKETCHES), gold.SALES_KEYS)


class MultipliedRowsError(ValueError):
    """A lookup of the gold layer found several matches for a row."""


def publish_gold(
    wh: Warehouse, s: dict[str, DataFrame], counts: LookupCounts | None = None, refuse_multiplied: bool = False
) -> dict[tuple[str, str], str]:
    """Build both dimensions and the fact from the silver tables ``s`` and release them.

    They become current together, as surrogate keys only fit their own run. ``counts``
    takes what the lookups missed or multiplied. With ``refuse_multiplied`` nothing is
    released if one of them multiplied rows, and gold stays as it was.
    """
    counts = counts or (LookupCounts() if refuse_multiplied else None)
    spark = wh.spark
    staged = wh.full_refresh_many([
        (gold.build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], counts=counts),
         "gold", "dim_products", GOLD["dim_products"]),
        (gold.build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], counts=counts),
         "gold", "dim_customers", GOLD["dim_customers"]),
    ], staged=True)
    dims = {name: spark.read.parquet(path) for (_, name), path in staged.items()}
    fact = gold.build_fact_sales(
        s["crm_sales_details"], dims["dim_products"], dims["dim_customers"], hot=stored_hot_keys(wh), counts=counts
    )
    staged[("gold", "fact_sales")] = wh.full_refresh(fact, "gold", "fact_sales", GOLD["fact_sales"], staged=True)
    if refuse_multiplied:
        multiplied = {name: n for name, _, _, n, _ in counts.rows() if n}
        if multiplied:
            raise MultipliedRowsError(f"rows with several matches, by lookup: {multiplied}")
    wh.release("gold", {name: path for (_, name), path in staged.items()})
    for name in GOLD:
        wh.publish_view(spark.read.parquet(staged[("gold", name)]), f"gold_{name}")
    return staged


def guarded_gold_publish(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
    refuse_multiplied: bool = False,
) -> DataFrame:
    """Publish gold from the raw tables; what each of its lookups missed or multiplied."""
    wh = Warehouse(spark, root or default_root(spark))
    wh.full_refresh_many([
        (clean(read_bronze(spark, source_dir, name), as_of), "silver", name, SILVER[name])
        for name, clean in silver.CLEANERS.items()
    ])
    counts = LookupCounts()
    publish_gold(wh, {name: wh.read("silver", name) for name in SILVER}, counts, refuse_multiplied)
    return counts.report(spark)


def refresh_warehouse(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the whole refresh and report the row count of every bronze, silver and gold table."""
    _, written = run_refresh(spark, source_dir, root, as_of)
    out = None
    for (layer, name), path in written.items():
        if layer not in ("bronze", "silver", "gold") or name.endswith("_rejects"):
            continue
        part = _count(path, spark, layer, name)
        out = part if out is None else out.unionByName(part)
    return out


def write_fact_partitioned(fact: DataFrame, wh: Warehouse) -> str:
    """Store the fact as Parquet partitioned by order year, as a new version.

    The rebalance hint lets adaptive execution cut the rows into evenly sized
    write tasks per year: a year holding a large share of the rows is split
    over several files and small years are merged, instead of every task
    writing a small file for every year.
    """
    with_year = fact.withColumn("order_year", F.year("order_date").cast("int")).hint("rebalance", "order_year")
    return wh.full_refresh(with_year, "gold", "fact_sales_by_year", partition_by=["order_year"])


def partition_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows and sales per order-year partition, read back from the written folder."""
    return spark.read.parquet(path).groupBy(F.col("order_year").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").cast("bigint").alias("total_sales")
    )


def fact_sales_partitioned_write(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the sales fact partitioned by order year and report each partition."""
    wh = Warehouse(spark, root or default_root(spark))
    path = write_fact_partitioned(gold.fact_sales(spark, source_dir, as_of), wh)
    return partition_report(spark, path)


FLAT_PRODUCT = ["product_number", "product_name", "category", "subcategory", "product_line"]
FLAT_CUSTOMER = ["customer_id", "country", "gender", "marital_status", "birthdate"]


def bi_sales_table(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every sales line with its customer's and product's attributes, stored for BI tools.

    The table is a folder of Parquet files in the gold layer. Surrogate keys are
    left out, as they change from run to run.
    """
    wh = Warehouse(spark, root or default_root(spark))
    flat = gold.star_schema(spark, source_dir, as_of).fact(FLAT_PRODUCT, FLAT_CUSTOMER).select(
        "order_number", "order_date", "shipping_date", "due_date", *FLAT_CUSTOMER, *FLAT_PRODUCT,
        "quantity", "price", "sales_amount",
    )
    return spark.read.parquet(wh.full_refresh(flat, "gold", "bi_sales"))


BI_SALES_TABLE_SQL = f"""
WITH {silver.silver_ctes()}
SELECT order_number, order_date, shipping_date, due_date, {", ".join(FLAT_CUSTOMER)}, {", ".join(FLAT_PRODUCT)},
       quantity, price, sales_amount
FROM fact_sales LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
"""

FACT_SALES_PARTITIONED_WRITE_SQL = f"""
WITH {silver.silver_ctes()}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS row_count,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales GROUP BY 1
"""

REFRESH_WAREHOUSE_SQL = f"""
WITH {silver.silver_ctes()}
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS row_count FROM crm_cust_info
UNION ALL SELECT 'bronze', 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'bronze', 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'bronze', 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'bronze', 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
UNION ALL SELECT 'silver', 'crm_cust_info', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM silver_categories
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
"""
