"""Two business units in one star schema, kept apart where their ids coincide.

Each unit is cleaned and joined over its own six tables. Only the finished dimensions and
facts are put together: every row names its unit, and a unit's surrogate keys start after
those of the units before it. Equal ids of different units thus never meet in a join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import exports, gold, silver
from tessera.plans.refresh import FLAT_CUSTOMER, FLAT_PRODUCT
from tessera.schemas import BRONZE, CSV_EXPORT_LINES, DEFAULT_AS_OF, GOLD
from tessera.session import materialize, scratch_path
from tessera.sources.tables import read_bronze, read_declared, table_path
from tessera.sources.warehouse import Warehouse

LAYER = "gold_units"
UNIT = "business_unit"
FLAT_TABLE = [
    "order_number", "order_date", "shipping_date", "due_date", *FLAT_CUSTOMER, *FLAT_PRODUCT,
    "quantity", "price", "sales_amount",
]


def _unit_gold(raw: dict[str, DataFrame], as_of: dt.datetime, used: dict[str, int]) -> dict[str, DataFrame]:
    """One unit's dimensions and its fact with the attributes of the flat table.

    ``used`` says how many keys of each dimension are taken, and is brought up to date.
    """
    s = {name: clean(raw[name], as_of) for name, clean in silver.CLEANERS.items()}
    dims = {
        "dim_products": gold.build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        "dim_customers": gold.build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
    }
    for name, dim in dims.items():
        key = GOLD[name].names[0]
        dims[name] = materialize(dim.withColumn(key, F.col(key) + used.get(name, 0)), "unit-dimension")
        used[name] = used.get(name, 0) + dims[name].count()
    star = gold.StarSchema(s["crm_sales_details"], **dims)
    return dims | {"fact_sales": star.fact(FLAT_PRODUCT, FLAT_CUSTOMER)}


def publish_units(wh: Warehouse, units: dict[str, dict[str, DataFrame]], as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Store the dimensions, the fact and the flat table of all units, and release them together.

    ``units`` maps each unit's name to its raw tables.
    """
    used: dict[str, int] = {}
    found = {unit: _unit_gold(raw, as_of, used) for unit, raw in units.items()}

    def of_all_units(name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            tables[name].select(F.lit(unit).alias(UNIT), "*") for unit, tables in found.items()
        ])

    # Stored first, so that the fact and the flat table come from one set of lookups.
    sales = materialize(of_all_units("fact_sales"), "unit-sales")
    staged = wh.full_refresh_many([
        (of_all_units("dim_customers"), LAYER, "dim_customers", None),
        (of_all_units("dim_products"), LAYER, "dim_products", None),
        (sales.select(UNIT, *GOLD["fact_sales"].names), LAYER, "fact_sales", None),
        (sales.select(UNIT, *FLAT_TABLE), LAYER, "bi_sales", None),
    ], staged=True)
    wh.release(LAYER, {name: path for (_, name), path in staged.items()})


def consolidate_business_units(
    spark: SparkSession, source_dir: str, wh: Warehouse | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every sales line of both units with its own unit's customer and product attributes.

    The second unit delivers CSV exports; their unusable lines go to the quarantine table
    of the export load.
    """
    wh = wh or Warehouse(spark, scratch_path(spark, "units"), register=False)
    lines = read_declared(spark, table_path(source_dir, "csv_export_lines"), CSV_EXPORT_LINES)
    publish_units(wh, {
        "main": {name: read_bronze(spark, source_dir, name) for name in BRONZE},
        "second": exports.load_exports(wh, lines),
    }, as_of)
    return wh.read(LAYER, "bi_sales")
