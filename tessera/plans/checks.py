"""Data-quality checks over the raw extracts and the cleansed layers.

Checks report and never change data. Each job reads a folder of raw tables
and returns the offending rows or a summary; the ``*_SQL`` constants state
the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import dates, measures, text
from tessera.operators import quality
from tessera.operators.lookup import broadcast_if_small, left_lookup
from tessera.operators.relational import filter_in_list, preview_rows, sort_rows
from tessera.operators.versions import end_from_next_start_ts, rank_by_recency, with_next_start
from tessera.plans import gold, silver
from tessera.schemas import BRONZE, DEFAULT_AS_OF, TEXT_LIMIT
from tessera.session import materialize
from tessera.sources.tables import read_bronze

EARLIEST_BIRTHDATE = dt.date(1925, 1, 1)
SPOT_CHECK_IDS = [1000000, 1000001]
PREVIEW_ROWS = 30
CATEGORY_BROADCAST_ROWS = 100_000


def _category_id(c: str = "prd_key"):
    return text.key_prefix(c, 5)


_CAT_ID_SQL = "replace(substring(prd_key, 1, 5), '-', '_')"


# -- raw master checks ---------------------------------------------------------
def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys occurring in more than one row of the product and customer masters."""
    parts = []
    for table, key in (("crm_prd_info", "prd_id"), ("crm_cust_info", "cst_id")):
        dup = quality.duplicate_keys(read_bronze(spark, source_dir, table), key)
        parts.append(dup.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "occurrences"))
    return parts[0].unionByName(parts[1])


DUPLICATE_KEY_REPORT_SQL = """
SELECT 'crm_prd_info' AS table_name, prd_id AS key_value, count(*) AS occurrences
FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1
UNION ALL
SELECT 'crm_cust_info', cst_id, count(*) FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1
"""


def code_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw spelling of the coded columns with its row count."""
    cust = read_bronze(spark, source_dir, "crm_cust_info")
    prd = read_bronze(spark, source_dir, "crm_prd_info")
    a = quality.value_counts(cust, {
        "crm_cust_info.cst_gndr": F.col("cst_gndr"),
        "crm_cust_info.cst_marital_status": F.col("cst_marital_status"),
    })
    b = quality.value_counts(prd, {
        "crm_prd_info.prd_line": F.col("prd_line"),
        "crm_prd_info.cat_id": _category_id(),
    })
    return a.unionByName(b)


CODE_VALUE_PROFILE_SQL = f"""
SELECT 'crm_cust_info.cst_gndr' AS column_name, cst_gndr AS value, count(*) AS row_count
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL SELECT 'crm_cust_info.cst_marital_status', cst_marital_status, count(*)
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL SELECT 'crm_prd_info.prd_line', prd_line, count(*) FROM crm_prd_info GROUP BY prd_line
UNION ALL SELECT 'crm_prd_info.cat_id', {_CAT_ID_SQL}, count(*) FROM crm_prd_info GROUP BY 2
"""


def padded_lastnames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw last names whose length changes when spaces are trimmed."""
    cust = read_bronze(spark, source_dir, "crm_cust_info")
    c = F.col("cst_lastname")
    return cust.where(c.isNotNull() & (F.char_length(c) != F.char_length(F.trim(c)))).select(
        "cst_id", "cst_lastname"
    )


PADDED_LASTNAMES_SQL = """
SELECT cst_id, cst_lastname FROM crm_cust_info
WHERE cst_lastname IS NOT NULL AND length(cst_lastname) != length(trim(cst_lastname, ' '))
"""


def untrimmed_values(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Values with leading or trailing spaces in names and order numbers."""
    sources = [
        ("crm_prd_info.prd_nm", read_bronze(spark, source_dir, "crm_prd_info"), "prd_nm"),
        ("crm_sales_details.sls_ord_num", read_bronze(spark, source_dir, "crm_sales_details"), "sls_ord_num"),
        ("silver.crm_cust_info.cst_firstname", silver.silver_customers(spark, source_dir, as_of), "cst_firstname"),
    ]
    out = None
    for name, df, column in sources:
        part = quality.untrimmed_values(df, column).select(F.lit(name).alias("source"), "value", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


UNTRIMMED_VALUES_SQL = f"""
WITH silver_customers AS ({silver.SILVER_CUSTOMERS_SQL})
SELECT 'crm_prd_info.prd_nm' AS source, prd_nm AS value, count(*) AS row_count
FROM crm_prd_info WHERE prd_nm != trim(prd_nm, ' ') GROUP BY prd_nm
UNION ALL SELECT 'crm_sales_details.sls_ord_num', sls_ord_num, count(*)
FROM crm_sales_details WHERE sls_ord_num != trim(sls_ord_num, ' ') GROUP BY sls_ord_num
UNION ALL SELECT 'silver.crm_cust_info.cst_firstname', cst_firstname, count(*)
FROM silver_customers WHERE cst_firstname != trim(cst_firstname, ' ') GROUP BY cst_firstname
"""


def bad_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions whose cost is negative or missing (zero passes)."""
    prd = read_bronze(spark, source_dir, "crm_prd_info")
    return prd.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select("prd_id", "prd_key", "prd_cost")


BAD_PRODUCT_COSTS_SQL = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
"""


def nonpositive_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose integer order date is at most 0, the 0 placeholder shown as NULL."""
    sales = read_bronze(spark, source_dir, "crm_sales_details")
    return sales.where(F.col("sls_order_dt") <= 0).select(
        "sls_ord_num", F.nullif(F.col("sls_order_dt"), F.lit(0)).alias("sls_order_dt")
    )


NONPOSITIVE_ORDER_DATES_SQL = """
SELECT sls_ord_num, nullif(sls_order_dt, 0) AS sls_order_dt
FROM crm_sales_details WHERE sls_order_dt <= 0
"""


def _amount_check(spark: SparkSession, source_dir: str, as_written: bool) -> DataFrame:
    sales = read_bronze(spark, source_dir, "crm_sales_details")
    test = measures.amounts_disagree_as_written if as_written else measures.amounts_disagree
    a, q, p = "sls_sales", "sls_quantity", "sls_price"
    return sales.where(test(a, q, p)).select(
        "sls_ord_num", a, q, p,
        measures.repair_amount(a, q, p).cast("int").alias("new_sales"),
        measures.repair_price(a, q, p).cast("int").alias("new_price"),
    )


def sales_amount_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose measures disagree or are missing or non-positive, beside repaired values."""
    return _amount_check(spark, source_dir, as_written=False)


def sales_amount_check_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older consistency check, which compared amount * quantity with price."""
    return _amount_check(spark, source_dir, as_written=True)


def _amount_check_sql(disagree: str) -> str:
    return f"""
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS new_sales,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS new_price
FROM crm_sales_details
WHERE {disagree} OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
"""


SALES_AMOUNT_CONSISTENCY_SQL = _amount_check_sql("sls_sales != sls_quantity * sls_price")
SALES_AMOUNT_CHECK_AS_WRITTEN_SQL = _amount_check_sql("CAST(sls_sales AS BIGINT) * sls_quantity != sls_price")


def implausible_birthdates(
    spark: SparkSession, source_dir: str, earliest: dt.date = EARLIEST_BIRTHDATE, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """ERP birth dates before ``earliest`` or after ``as_of``, latest first."""
    az = read_bronze(spark, source_dir, "erp_cust_az12")
    b = F.col("bdate")
    bad = (b < F.lit(earliest)) | (b.cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz"))
    return sort_rows(az.where(bad).select("cid", "bdate"), "bdate", descending=True)


IMPLAUSIBLE_BIRTHDATES_SQL = """
SELECT cid, bdate FROM erp_cust_az12
WHERE bdate < DATE '1925-01-01' OR bdate > TIMESTAMP '2026-01-01 00:00:00'
ORDER BY bdate DESC
"""


def product_validity_check(spark: SparkSession, source_dir: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Stored end dates beside the end derived from the next version's start.

    ``keys`` restricts the report to some raw product keys; ``None`` reports
    every key.
    """
    prd = read_bronze(spark, source_dir, "crm_prd_info")
    if keys is not None:
        prd = prd.where(F.col("prd_key").isin(list(keys)))
    prd = with_next_start(prd, ["prd_key"], "prd_start_dt", silver.PRODUCT_VERSION_TIEBREAK)
    start, end = F.col("prd_start_dt"), F.col("prd_end_dt")
    return prd.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        end_from_next_start_ts().alias("derived_end"),
        F.coalesce(end < start, F.lit(False)).alias("stored_end_before_start"),
    )


PRODUCT_VALIDITY_CHECK_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       lead(prd_start_dt) OVER (
            PARTITION BY prd_key
            ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                     prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST)
         - INTERVAL 1 DAY AS derived_end,
       coalesce(prd_end_dt < prd_start_dt, false) AS stored_end_before_start
FROM crm_prd_info
"""


def orphan_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids derived from product keys that the category list lacks."""
    prd = read_bronze(spark, source_dir, "crm_prd_info")
    cats = read_bronze(spark, source_dir, "erp_px_cat_g1v2")
    return quality.orphan_keys(prd, _category_id(), cats, "id").select(
        F.col("key").alias("cat_id"), F.col("row_count").alias("product_rows")
    )


ORPHAN_PRODUCT_CATEGORIES_SQL = f"""
SELECT {_CAT_ID_SQL} AS cat_id, count(*) AS product_rows FROM crm_prd_info
WHERE prd_key IS NOT NULL AND {_CAT_ID_SQL} NOT IN (SELECT id FROM erp_px_cat_g1v2 WHERE id IS NOT NULL)
GROUP BY 1
"""

# Exact-match recode of ERP gender letters; unknown values pass through.
GENDER_PASSTHROUGH = {"": None, "F": "Female", "M": "Male"}


def recode_gender_passthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP gender recoded exactly, unknown values kept and empty turned into NULL."""
    az = read_bronze(spark, source_dir, "erp_cust_az12")
    return az.select("cid", "gen", text.recode_passthrough("gen", GENDER_PASSTHROUGH).alias("gen_recoded"))


RECODE_GENDER_PASSTHROUGH_SQL = """
SELECT cid, gen, CASE WHEN gen = '' THEN NULL WHEN gen = 'F' THEN 'Female'
                      WHEN gen = 'M' THEN 'Male' ELSE gen END AS gen_recoded
FROM erp_cust_az12
"""


def varchar_limit_violations(spark: SparkSession, source_dir: str, limit: int = TEXT_LIMIT) -> DataFrame:
    """Raw text values longer than the declared text limit, per table and column."""
    out = None
    for name in BRONZE:
        part = quality.text_length_violations(read_bronze(spark, source_dir, name), name, limit)
        out = part if out is None else out.unionByName(part)
    return out


def _varchar_sql() -> str:
    parts = []
    for name, schema in BRONZE.items():
        for f in schema.fields:
            if f.dataType.typeName() == "string":
                parts.append(
                    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {f.name} AS value, "
                    f"CAST(length({f.name}) AS INTEGER) AS value_length, count(*) AS row_count "
                    f"FROM {name} WHERE length({f.name}) > {TEXT_LIMIT} GROUP BY {f.name}"
                )
    return "\nUNION ALL\n".join(parts)


VARCHAR_LIMIT_VIOLATIONS_SQL = _varchar_sql()


# -- cleansed-layer checks -----------------------------------------------------------
#: Unknown keys that are sent to every executor, at most (some 30 bytes each).
BROADCAST_KEYS = 1_000_000


def sales_line_rejects(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed sales lines still unusable for reporting, one row per reason."""
    sales = silver.silver_sales(spark, source_dir, as_of)
    products = silver.silver_products(spark, source_dir, as_of)
    customers = silver.silver_customers(spark, source_dir, as_of)
    return rejected_sales_reasons(sales, products, customers)


def rejected_sales_reasons(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``(sls_ord_num, sls_prd_key, sls_cust_id, reason)``: a row for each reason of each line.

    The unknown keys are found first. Lines are only shuffled if there are very many of
    them, and then those of best-selling products and wholesale customers are spread.
    """
    hot = gold.hot_sales_keys(sales)
    flagged = sales
    for key, known, known_key, flag in (
        ("sls_prd_key", products, "prd_key", "_up"), ("sls_cust_id", customers, "cst_id", "_uc"),
    ):
        used = sales.select(F.col(key).alias("_used")).where("_used IS NOT NULL").distinct()
        unknown = materialize(used.join(known, F.col("_used") == F.col(known_key), "left_anti"), "unknown-keys")
        flagged = left_lookup(
            flagged, unknown.withColumn(flag, F.lit(True)), key, "_used", [flag], hot_keys=hot[key],
            broadcast_rows=BROADCAST_KEYS,
        )
    amount, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    reasons = [
        ("no_order_date", F.col("sls_order_dt").isNull()),
        ("bad_price", price.isNull() | (price <= 0)),
        ("bad_amount", amount.isNull() | (amount <= 0) | (amount != measures.product(qty, price))),
        ("bad_quantity", qty.isNull() | (qty <= 0)),
        ("unknown_product", F.col("sls_prd_key").isNull() | F.col("_up").isNotNull()),
        ("unknown_customer", F.col("sls_cust_id").isNull() | F.col("_uc").isNotNull()),
    ]
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]), lambda x: x.isNotNull())
    return flagged.select("sls_ord_num", "sls_prd_key", "sls_cust_id", F.explode(tags).alias("reason"))


SALES_LINE_REJECTS_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}),
     silver_products AS ({silver.SILVER_PRODUCTS_SQL}),
     silver_customers AS ({silver.SILVER_CUSTOMERS_SQL}),
     f AS (
       SELECT s.*,
              s.sls_prd_key IN (SELECT prd_key FROM silver_products WHERE prd_key IS NOT NULL) AS kp,
              s.sls_cust_id IN (SELECT cst_id FROM silver_customers) AS kc
       FROM silver_sales s)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, reason FROM (
  SELECT *, 'no_order_date' AS reason FROM f WHERE sls_order_dt IS NULL
  UNION ALL SELECT *, 'bad_price' FROM f WHERE sls_price IS NULL OR sls_price <= 0
  UNION ALL SELECT *, 'bad_amount' FROM f
     WHERE sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * sls_price
  UNION ALL SELECT *, 'bad_quantity' FROM f WHERE sls_quantity IS NULL OR sls_quantity <= 0
  UNION ALL SELECT *, 'unknown_product' FROM f WHERE kp IS NOT TRUE
  UNION ALL SELECT *, 'unknown_customer' FROM f WHERE kc IS NOT TRUE
) r
"""


def order_date_sequence_check(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed lines shipped before ordered, or due before shipped or ordered."""
    s = silver.silver_sales(spark, source_dir, as_of)
    o, sh, du = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    flags = s.select(
        "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        F.coalesce(sh < o, F.lit(False)).alias("ship_before_order"),
        F.coalesce(du < sh, F.lit(False)).alias("due_before_ship"),
        F.coalesce(du < o, F.lit(False)).alias("due_before_order"),
    )
    return flags.where(F.col("ship_before_order") | F.col("due_before_ship") | F.col("due_before_order"))


ORDER_DATE_SEQUENCE_CHECK_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}),
f AS (SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt,
             coalesce(sls_ship_dt < sls_order_dt, false) AS ship_before_order,
             coalesce(sls_due_dt < sls_ship_dt, false) AS due_before_ship,
             coalesce(sls_due_dt < sls_order_dt, false) AS due_before_order
      FROM silver_sales)
SELECT * FROM f WHERE ship_before_order OR due_before_ship OR due_before_order
"""


def customer_crosswalk(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many ERP demographic and location rows match each cleansed customer.

    ERP rows are counted per key before the join, so a repeated key never
    multiplies customer rows.
    """
    cust = silver.silver_customers(spark, source_dir, as_of)
    demo = silver.silver_demographics(spark, source_dir, as_of).groupBy("cid").agg(F.count(F.lit(1)).alias("d"))
    loc = silver.silver_locations(spark, source_dir, as_of).groupBy("cid").agg(F.count(F.lit(1)).alias("l"))
    j = cust.join(demo, cust["cst_key"] == demo["cid"], "left").drop("cid")
    j = j.join(loc, j["cst_key"] == loc["cid"], "left").drop("cid")
    d, l_ = F.coalesce(F.col("d"), F.lit(0)), F.coalesce(F.col("l"), F.lit(0))
    status = (
        F.when((d >= 1) & (l_ >= 1), "complete")
        .when(d >= 1, "no_location")
        .when(l_ >= 1, "no_demographics")
        .otherwise("crm_only")
    )
    return j.select(
        "cst_id", "cst_key",
        d.cast("bigint").alias("demographics_matches"),
        l_.cast("bigint").alias("location_matches"),
        status.alias("status"),
    )


CUSTOMER_CROSSWALK_SQL = f"""
WITH silver_customers AS ({silver.SILVER_CUSTOMERS_SQL}),
     silver_demographics AS ({silver.SILVER_DEMOGRAPHICS_SQL}),
     silver_locations AS ({silver.SILVER_LOCATIONS_SQL}),
     d AS (SELECT cid, count(*) AS n FROM silver_demographics GROUP BY cid),
     l AS (SELECT cid, count(*) AS n FROM silver_locations GROUP BY cid)
SELECT c.cst_id, c.cst_key, coalesce(d.n, 0) AS demographics_matches, coalesce(l.n, 0) AS location_matches,
       CASE WHEN coalesce(d.n, 0) >= 1 AND coalesce(l.n, 0) >= 1 THEN 'complete'
            WHEN coalesce(d.n, 0) >= 1 THEN 'no_location'
            WHEN coalesce(l.n, 0) >= 1 THEN 'no_demographics' ELSE 'crm_only' END AS status
FROM silver_customers c LEFT JOIN d ON c.cst_key = d.cid LEFT JOIN l ON c.cst_key = l.cid
"""


def erp_key_fanout(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed ERP and category keys held by several rows (they multiply join rows)."""
    demo = silver.silver_demographics(spark, source_dir, as_of)
    loc = silver.silver_locations(spark, source_dir, as_of)
    cats = silver.silver_categories(spark, source_dir, as_of)
    return (
        quality.key_fanout(demo, "cid", "erp_cust_az12", ["cid", "bdate", "gen"])
        .unionByName(quality.key_fanout(loc, "cid", "erp_loc_a101", ["cid", "cntry"]))
        .unionByName(quality.key_fanout(cats, "id", "erp_px_cat_g1v2", ["id", "cat", "subcat", "maintenance"]))
    )


ERP_KEY_FANOUT_SQL = f"""
WITH silver_demographics AS ({silver.SILVER_DEMOGRAPHICS_SQL}),
     silver_locations AS ({silver.SILVER_LOCATIONS_SQL}),
     silver_categories AS ({silver.SILVER_CATEGORIES_SQL})
SELECT 'erp_cust_az12' AS table_name, cid AS key_value, count(*) AS row_count,
       count(DISTINCT (cid, bdate, gen)) AS distinct_rows
FROM silver_demographics WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'erp_loc_a101', cid, count(*), count(DISTINCT (cid, cntry))
FROM silver_locations WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'erp_px_cat_g1v2', id, count(*), count(DISTINCT (id, cat, subcat, maintenance))
FROM silver_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def gender_source_conflicts(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers whose CRM and ERP records both know the gender but disagree."""
    cust = silver.silver_customers(spark, source_dir, as_of)
    demo = silver.silver_demographics(spark, source_dir, as_of)
    j = cust.join(demo, cust["cst_key"] == demo["cid"], "inner")
    crm, erp = F.col("cst_gndr"), F.col("gen")
    return j.where((crm != "N/A") & (erp != "N/A") & (crm != erp)).select(
        "cst_id", "cst_key", crm.alias("crm_gender"), erp.alias("erp_gender")
    )


GENDER_SOURCE_CONFLICTS_SQL = f"""
WITH silver_customers AS ({silver.SILVER_CUSTOMERS_SQL}),
     silver_demographics AS ({silver.SILVER_DEMOGRAPHICS_SQL})
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON c.cst_key = d.cid
WHERE c.cst_gndr != 'N/A' AND d.gen != 'N/A' AND c.cst_gndr != d.gen
"""


def fact_orphan_lookups(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product numbers and customer ids in sales that found no dimension row."""
    sales = silver.silver_sales(spark, source_dir, as_of)
    dp = gold.dim_products(spark, source_dir, as_of).select(F.col("product_number").alias("_k"))
    dc = gold.dim_customers(spark, source_dir, as_of).select(F.col("customer_id").alias("_k"))

    def without_match(kind: str, key: str, dim: DataFrame) -> DataFrame:
        # Lines are counted per key first, so that a hot key joins as one row.
        per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("sales_rows"))
        return per_key.join(dim, per_key[key] == dim["_k"], "left_anti").select(
            F.lit(kind).alias("kind"), F.col(key).cast("string").alias("value"), "sales_rows"
        )

    return without_match("product", "sls_prd_key", dp).unionByName(without_match("customer", "sls_cust_id", dc))


FACT_ORPHAN_LOOKUPS_SQL = f"""
WITH {silver.silver_ctes()}
SELECT 'product' AS kind, sls_prd_key AS value, count(*) AS sales_rows FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = s.sls_prd_key)
GROUP BY sls_prd_key
UNION ALL
SELECT 'customer', CAST(sls_cust_id AS VARCHAR), count(*) FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
GROUP BY sls_cust_id
"""


def warehouse_reconciliation(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Row counts, sales totals and distinct customers from raw to silver to gold."""
    star = gold.star_schema(spark, source_dir, as_of)
    raw_sales = read_bronze(spark, source_dir, "crm_sales_details")
    raw_cust = read_bronze(spark, source_dir, "crm_cust_info")
    silver_sales = silver.silver_sales(spark, source_dir, as_of)
    silver_cust = silver.silver_customers(spark, source_dir, as_of)
    fact_ids = star.fact(customers=["customer_id"])

    def stage(name, df, amount, cust_id):
        total = F.sum(F.col(amount)).cast("bigint") if amount else F.lit(None).cast("bigint")
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            total.alias("total_sales"),
            F.count_distinct(F.col(cust_id)).alias("distinct_customer_ids"),
        ).select(F.lit(name).alias("stage"), "row_count", "total_sales", "distinct_customer_ids")

    parts = [
        stage("bronze_sales", raw_sales, "sls_sales", "sls_cust_id"),
        stage("silver_sales", silver_sales, "sls_sales", "sls_cust_id"),
        stage("gold_fact_sales", fact_ids, "sales_amount", "customer_id"),
        stage("bronze_customers", raw_cust, None, "cst_id"),
        stage("silver_customers", silver_cust, None, "cst_id"),
        stage("gold_dim_customers", star.dim_customers, None, "customer_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WAREHOUSE_RECONCILIATION_SQL = f"""
WITH {silver.silver_ctes()}
SELECT 'bronze_sales' AS stage, count(*) AS row_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       count(DISTINCT sls_cust_id) AS distinct_customer_ids FROM crm_sales_details
UNION ALL SELECT 'silver_sales', count(*), CAST(sum(sls_sales) AS BIGINT), count(DISTINCT sls_cust_id)
FROM silver_sales
UNION ALL SELECT 'gold_fact_sales', count(*), CAST(sum(f.sales_amount) AS BIGINT), count(DISTINCT c.customer_id)
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
UNION ALL SELECT 'bronze_customers', count(*), NULL, count(DISTINCT cst_id) FROM crm_cust_info
UNION ALL SELECT 'silver_customers', count(*), NULL, count(DISTINCT cst_id) FROM silver_customers
UNION ALL SELECT 'gold_dim_customers', count(*), NULL, count(DISTINCT customer_id) FROM dim_customers
"""


def data_quality_scorecard(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For each named check: rows checked and rows failing, one aggregation per table."""
    cust = read_bronze(spark, source_dir, "crm_cust_info")
    prd = read_bronze(spark, source_dir, "crm_prd_info")
    sales = read_bronze(spark, source_dir, "crm_sales_details")
    az = read_bronze(spark, source_dir, "erp_cust_az12")
    loc = read_bronze(spark, source_dir, "erp_loc_a101")
    cats = read_bronze(spark, source_dir, "erp_px_cat_g1v2")

    ids = broadcast_if_small(
        cats.select(F.col("id").alias("_id")).where(F.col("_id").isNotNull()).distinct(),
        CATEGORY_BROADCAST_ROWS,
    ).withColumn("_hit", F.lit(True))
    prd_flagged = prd.withColumn("_cat", _category_id()).join(ids, F.col("_cat") == F.col("_id"), "left")

    b = F.col("bdate")
    implausible = (b < F.lit(EARLIEST_BIRTHDATE)) | (
        b.cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz")
    )
    specs = [
        ("crm_cust_info", cust, [
            ("cust_null_id", F.col("cst_id").isNull()),
            ("cust_untrimmed_name", text.is_untrimmed("cst_firstname") | text.is_untrimmed("cst_lastname")),
        ]),
        ("crm_prd_info", prd_flagged, [
            ("prd_bad_cost", F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
            ("prd_orphan_category", F.col("_cat").isNotNull() & F.col("_hit").isNull()),
        ]),
        ("crm_sales_details", sales, [
            ("sls_bad_order_date", dates.int_to_date("sls_order_dt").isNull()),
            ("sls_inconsistent_amount", measures.amounts_disagree("sls_sales", "sls_quantity", "sls_price")),
        ]),
        ("erp_cust_az12", az, [("az_implausible_birthdate", implausible)]),
        ("erp_loc_a101", loc, [
            ("loc_missing_country", F.col("cntry").isNull() | (F.trim(F.col("cntry")) == "")),
        ]),
    ]
    out = None
    for table, df, checks in specs:
        agg = df.agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks],
        )
        stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
        part = agg.selectExpr(
            f"stack({len(checks)}, {stack}) AS (check_name, failing_rows)", "_n AS checked_rows"
        ).select(
            "check_name",
            F.lit(table).alias("table_name"),
            F.col("checked_rows").cast("bigint"),
            F.col("failing_rows").cast("bigint"),
            quality.failure_share(F.col("failing_rows"), F.col("checked_rows")).alias("failing_share"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _scorecard_sql() -> str:
    def row(check, table, cond, source=None):
        src = source or table
        return (
            f"SELECT '{check}' AS check_name, '{table}' AS table_name, count(*) AS checked_rows, "
            f"count(*) FILTER (WHERE {cond}) AS failing_rows, "
            f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {cond})) / count(*) END AS failing_share "
            f"FROM {src}"
        )
    int_date = silver._int_date_sql("sls_order_dt")
    return "\nUNION ALL\n".join([
        row("cust_null_id", "crm_cust_info", "cst_id IS NULL"),
        row("cust_untrimmed_name", "crm_cust_info",
            "coalesce(cst_firstname != trim(cst_firstname, ' '), false) OR "
            "coalesce(cst_lastname != trim(cst_lastname, ' '), false)"),
        row("prd_bad_cost", "crm_prd_info", "prd_cost IS NULL OR prd_cost < 0"),
        row("prd_orphan_category", "crm_prd_info",
            f"prd_key IS NOT NULL AND {_CAT_ID_SQL} NOT IN (SELECT id FROM erp_px_cat_g1v2 WHERE id IS NOT NULL)"),
        row("sls_bad_order_date", "crm_sales_details", f"({int_date}) IS NULL"),
        row("sls_inconsistent_amount", "crm_sales_details",
            "coalesce(sls_sales != sls_quantity * sls_price, false) OR sls_sales IS NULL OR sls_quantity IS NULL "
            "OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0"),
        row("az_implausible_birthdate", "erp_cust_az12",
            "bdate < DATE '1925-01-01' OR bdate > TIMESTAMP '2026-01-01 00:00:00'"),
        row("loc_missing_country", "erp_loc_a101", "cntry IS NULL OR trim(cntry, ' ') = ''"),
    ])


DATA_QUALITY_SCORECARD_SQL = _scorecard_sql()


# -- spot checks and inspection ------------------------------------------------
def customer_rows_for_ids(spark: SparkSession, source_dir: str, ids: Sequence[int] = tuple(SPOT_CHECK_IDS)) -> DataFrame:
    """Every raw CRM customer row of the given ids (filter pushed to the scan)."""
    return filter_in_list(read_bronze(spark, source_dir, "crm_cust_info"), "cst_id", ids)


CUSTOMER_ROWS_FOR_IDS_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IN (1000000, 1000001)"


def preview_silver_customers(
    spark: SparkSession, source_dir: str, n: int = PREVIEW_ROWS, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Any ``n`` rows of the cleansed customer table."""
    return preview_rows(silver.silver_customers(spark, source_dir, as_of), n)


def customer_version_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw customer row numbered newest first within its id (all rows kept)."""
    cust = read_bronze(spark, source_dir, "crm_cust_info")
    return rank_by_recency(cust, ["cst_id"], "cst_create_date")


CUSTOMER_VERSION_RANKS_SQL = """
SELECT *, CAST(row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS FIRST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
             cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST)
  AS INTEGER) AS flag_last
FROM crm_cust_info
"""
