"""Silver layer: cleansed, audit-stamped copies of the six raw tables.

Each ``clean_*`` function is a pure ``DataFrame -> DataFrame`` transform of one
raw table; each ``silver_*`` job reads the raw table from a folder of Parquet
tables and applies it. Only customers and products shuffle (one aggregation
or window on their key); the other four are single projections that stream
through one stage with no exchange.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; tests compare each job with its statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import dates, measures, text
from tessera.operators.relational import audit_stamp, drop_null_keys
from tessera.operators.versions import end_from_next_start, keep_latest, with_next_start
from tessera.schemas import DEFAULT_AS_OF
from tessera.sources.tables import read_bronze

# Code tables of the CRM and ERP systems (normalized code -> label).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER = {"F": "Female", "M": "Male"}
GENDER_SPELLINGS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country aliases, matched exactly as typed (before trimming, case-sensitive).
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}
ERP_KEY_PREFIX = "NAS"


def _stamp(as_of: dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz").alias("dwh_create_date")


# -- customers ----------------------------------------------------------------
def clean_customer_attributes() -> list:
    """Cleansing projections of a customer's key, names and codes."""
    return [
        F.col("cst_key"),
        text.trim_spaces("cst_firstname").alias("cst_firstname"),
        text.trim_spaces("cst_lastname").alias("cst_lastname"),
        text.decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        text.decode_codes("cst_gndr", GENDER).alias("cst_gndr"),
    ]


def clean_customer_columns(df: DataFrame) -> list:
    """Cleansing projections of one raw customer row (id, attributes, date)."""
    return [F.col("cst_id"), *clean_customer_attributes(), F.col("cst_create_date")]


def clean_customers(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One latest row per non-NULL ``cst_id`` (NULL date counts latest), cleaned."""
    keyed = drop_null_keys(raw, ["cst_id"])
    latest = keep_latest(keyed, ["cst_id"], "cst_create_date")
    return latest.select(*clean_customer_columns(latest), _stamp(as_of))


def silver_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_customers(read_bronze(spark, source_dir, "crm_cust_info"), as_of)


SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'N/A' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'N/A' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date IS NULL DESC, cst_create_date DESC,
               cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
               cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
               cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) t
WHERE rn = 1
"""


# -- products -----------------------------------------------------------------
PRODUCT_VERSION_TIEBREAK = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


def clean_products(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Split the key, default cost, decode line, re-derive end dates.

    The end date is derived over versions sharing the full raw key, so the
    window runs in the same projection that shortens the key; the stored end
    date is ignored.
    """
    dated = with_next_start(raw, ["prd_key"], "prd_start_dt", PRODUCT_VERSION_TIEBREAK)
    return dated.select(
        F.col("prd_id"),
        text.key_prefix("prd_key", 5).alias("cat_id"),
        text.key_suffix("prd_key", 7).alias("prd_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        text.decode_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        dates.timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        end_from_next_start().alias("prd_end_dt"),
        _stamp(as_of),
    )


def silver_products(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_products(read_bronze(spark, source_dir, "crm_prd_info"), as_of)


SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER (
            PARTITION BY prd_key
            ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                     prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST)
            AS DATE) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
"""


# -- sales --------------------------------------------------------------------
def clean_sales(
    raw: DataFrame,
    as_of: dt.datetime | None = DEFAULT_AS_OF,
    as_written: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Convert integer dates and repair amount and price, all in one projection.

    Dates bind by name. ``as_written=True`` reproduces the older load: ship
    and due dates swapped, and an impossible eight-digit date aborts the job.
    ``keep`` columns pass through first; ``as_of=None`` omits the audit column.
    """
    to_date = dates.int_to_date_strict if as_written else dates.int_to_date
    ship_src, due_src = ("sls_due_dt", "sls_ship_dt") if as_written else ("sls_ship_dt", "sls_due_dt")
    amount, qty, price = "sls_sales", "sls_quantity", "sls_price"
    stamp = [_stamp(as_of)] if as_of is not None else []
    return raw.select(
        *[F.col(c) for c in keep],
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        to_date("sls_order_dt").alias("sls_order_dt"),
        to_date(ship_src).alias("sls_ship_dt"),
        to_date(due_src).alias("sls_due_dt"),
        measures.repair_amount(amount, qty, price).cast("int").alias("sls_sales"),
        F.col(qty),
        measures.repair_price(amount, qty, price).cast("int").alias("sls_price"),
        *stamp,
    )


def silver_sales(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_sales(read_bronze(spark, source_dir, "crm_sales_details"), as_of)


def silver_sales_as_written(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The older sales load, kept for parity runs against historical output.

    It fails on impossible dates, and does so before it returns: a later action
    that reads no date column would otherwise succeed.
    """
    raw = read_bronze(spark, source_dir, "crm_sales_details")
    impossible = [
        F.when(F.col(name).between(10_000_000, 99_999_999) & dates.int_to_date(name).isNull(),
               F.concat(F.lit(f"{name} holds an impossible date: "), F.col(name).cast("string")))
        for name in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    ]
    if row := raw.select(F.coalesce(*impossible).alias("found")).where("found IS NOT NULL").first():
        raise ValueError(row.found)
    return clean_sales(raw, as_of, as_written=True)


def _int_date_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR sls_sales != sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS sls_price,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""


# -- ERP demographics, locations, categories ----------------------------------
def clean_demographics(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Strip the ``NAS`` key prefix, null future birth dates, decode gender spellings."""
    return raw.select(
        text.strip_prefix("cid", ERP_KEY_PREFIX).alias("cid"),
        dates.null_after("bdate", as_of).alias("bdate"),
        text.decode_synonyms("gen", GENDER_SPELLINGS).alias("gen"),
        _stamp(as_of),
    )


def silver_demographics(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_demographics(read_bronze(spark, source_dir, "erp_cust_az12"), as_of)


SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= TIMESTAMP '2026-01-01 00:00:00' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""


def clean_locations(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Remove hyphens from customer numbers; standardise a few country codes."""
    return raw.select(
        text.strip_separators("cid", "-").alias("cid"),
        text.standardize_country("cntry", COUNTRY_ALIASES).alias("cntry"),
        _stamp(as_of),
    )


def silver_locations(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_locations(read_bronze(spark, source_dir, "erp_loc_a101"), as_of)


SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry = 'DE' THEN 'Germany'
            WHEN cntry IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR cntry = '' THEN 'N/A'
            ELSE trim(cntry, ' ') END AS cntry,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""


def clean_categories(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The category list unchanged, plus the audit column."""
    return audit_stamp(raw.select("id", "cat", "subcat", "maintenance"), as_of)


def silver_categories(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_categories(read_bronze(spark, source_dir, "erp_px_cat_g1v2"), as_of)


SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
"""


# The cleansing transform of each raw table, by table name.
CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def silver_ctes() -> str:
    """The silver tables as DuckDB CTEs, for statements built on them."""
    return ",\n".join(f"{name} AS ({sql})" for name, sql in {
        "silver_customers": SILVER_CUSTOMERS_SQL,
        "silver_products": SILVER_PRODUCTS_SQL,
        "silver_sales": SILVER_SALES_SQL,
        "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
        "silver_locations": SILVER_LOCATIONS_SQL,
        "silver_categories": SILVER_CATEGORIES_SQL,
    }.items())
