"""Declared schemas of the warehouse's bronze, silver and gold tables.

Schemas are declared, never inferred. Every column is nullable. Text columns
are declared ``VARCHAR(50)`` by the warehouse; ``TEXT_LIMIT`` is that limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

TEXT_LIMIT = 50

# The load time stamped on every silver row when a run does not pass its own.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
}


def _schema(columns: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

EXTRACT_LINES = _schema(
    "file_name STRING, line_no INT, landed_at TIMESTAMP_NTZ, line STRING"
)

CSV_EXPORT_LINES = _schema("file_name STRING, line_no BIGINT, line STRING")

SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, firstname STRING, "
        "lastname STRING, country STRING, marital_status STRING, gender STRING, "
        "birthdate DATE, create_date DATE"
    ),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "cost INT, product_line STRING, start_date DATE"
    ),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"
    ),
}

# Column lists of the landed CSV extract files, in file order; the header
# line of each file must equal these names joined by commas.
SALES_EXTRACT_COLUMNS = [f.name for f in BRONZE["crm_sales_details"].fields]
CUSTOMER_EXTRACT_COLUMNS = [f.name for f in BRONZE["crm_cust_info"].fields]

SALES_EXTRACT_PREFIX = "crm/sales_details_"
CUSTOMER_EXTRACT_PREFIX = "crm/cust_info_"


def text_columns(schema: T.StructType) -> list[str]:
    """Names of the schema's string columns (the declared VARCHAR columns)."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
