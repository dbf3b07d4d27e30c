"""Gold as stored views. The changes that a test makes to silver are made up."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from tessera.plans import gold, views
from tessera.schemas import GOLD, SILVER
from tessera.sources.warehouse import Warehouse


def computed_gold(wh: Warehouse) -> dict:
    """Both dimensions and the fact, built from the silver tables as they are now."""
    s = {name: wh.read("silver", name) for name in SILVER}
    products = gold.build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    customers = gold.build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return {
        "dim_products": products, "dim_customers": customers,
        "fact_sales": gold.build_fact_sales(s["crm_sales_details"], products, customers),
    }


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_another_session_sees_current_silver_through_the_views(spark, scratch, name):
    wh = Warehouse(spark, scratch, prefix=f"views_{name.replace('.', '_')}_")
    report = views.live_gold_views(spark, data_dir(name), wh).collect()
    other = spark.newSession()

    def assert_current():
        for table, expected in computed_gold(wh).items():
            shown = other.table(wh.catalog_name(views.LIVE, table))
            assert dict(shown.dtypes) == {f.name: f.dataType.simpleString() for f in GOLD[table].fields}
            assert rows_of_spark(shown) == rows_of_spark(expected.select(*shown.columns)), table

    assert_current()
    tables = computed_gold(wh)
    country = {r.customer_key: r.country for r in tables["dim_customers"].collect()}
    lines, revenue = defaultdict(int), defaultdict(int)
    for r in tables["fact_sales"].collect():
        lines[country.get(r.customer_key)] += 1
        revenue[country.get(r.customer_key)] += r.sales_amount or 0
    assert {r.country: (r.lines_after, r.revenue_after) for r in report if r.lines_after} == {
        c: (n, revenue[c]) for c, n in lines.items()
    }
    assert sum(r.lines_before for r in report) < sum(r.lines_after for r in report)

    # Ids far apart, below zero and missing, so that customers fall into several ranges.
    customers = wh.read("silver", "crm_cust_info")
    far = F.when(F.col("cst_id") % 3 == 0, -F.col("cst_id") * 1000).when(F.col("cst_id") % 3 == 1, F.col("cst_id") * 1000)
    wh.full_refresh(customers.withColumn("cst_id", far), "silver", "crm_cust_info", SILVER["crm_cust_info"])
    assert_current()


def test_views_over_empty_tables_are_empty(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="views_empty_")
    for table, schema in SILVER.items():
        wh.declare("silver", table, schema)
    views.publish_live_gold(wh)
    assert [spark.table(wh.catalog_name(views.LIVE, t)).count() for t in GOLD] == [0, 0, 0]
    assert views.sales_by_country(spark, wh).collect() == []
