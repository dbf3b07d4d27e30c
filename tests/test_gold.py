"""The gold tables over hand-made silver rows. All customers, products and orders are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import checks, gold
from tessera.schemas import SILVER

DAY = dt.date(2024, 3, 1)
LOAD = dt.datetime(2026, 1, 1)


@pytest.fixture
def silver(spark):
    def table(name, rows):
        return spark.createDataFrame([(*r, LOAD) for r in rows], SILVER[name])

    return {
        "customers": table("crm_cust_info", [
            (11, "CU2", "Ann", "Oak", "Single", "Female", DAY),
            (10, "CU1", "Bo", None, "N/A", "N/A", None),
            (12, None, "Cy", "Elm", "Married", "N/A", DAY),
            (13, "CU4", "Di", "Ash", "Married", "N/A", DAY),
        ]),
        "demographics": table("erp_cust_az12", [
            ("CU1", dt.date(1990, 5, 6), "Male"), ("CU2", None, "Male"), (None, DAY, "Male"),
            ("CU4", DAY, None), ("CU9", DAY, "Male"),
        ]),
        "locations": table("erp_loc_a101", [("CU1", "Germany"), ("CU2", "France"), ("CU2", "Spain"), (None, "Italy")]),
        "products": table("crm_prd_info", [
            (3, "HK_BT", "B-1", "Boot", 50, "Road", dt.date(2023, 1, 1), None),
            (2, "HK_BT", "B-1", "Boot", 40, "Road", dt.date(2022, 1, 1), dt.date(2022, 12, 31)),
            (1, "XX_YY", "A-1", "Axe", 0, "N/A", dt.date(2021, 1, 1), None),
            (4, None, "C-1", None, 5, "N/A", None, None),
        ]),
        "categories": table("erp_px_cat_g1v2", [("HK_BT", "Hiking", "Boots", "Yes"), (None, "Odd", None, None)]),
        "sales": table("crm_sales_details", [
            ("SO1", "B-1", 11, DAY, DAY, None, 100, 2, 50), ("SO2", "A-1", 99, None, None, None, None, 1, None),
            ("SO3", None, None, DAY, None, DAY, 5, 1, 5), ("SO1", "B-1", 10, DAY, DAY, None, 100, 2, 50),
        ]),
    }


def people(table) -> list[tuple]:
    return [
        (r.customer_key, r.customer_id, r.country, r.gender, r.birthdate)
        for r in table.orderBy("customer_key").collect()
    ]


def test_customers_take_what_the_erp_knows(silver):
    """A repeated location gives a row each; a missing number finds nothing."""
    args = [silver[t] for t in ("customers", "demographics", "locations")]
    assert people(gold.build_dim_customers(*args)) == [
        (1, 10, "Germany", "Male", dt.date(1990, 5, 6)), (2, 11, "France", "Female", None),
        (3, 11, "Spain", "Female", None), (4, 12, None, "N/A", None), (5, 13, None, "N/A", DAY),
    ]
    older = people(gold.build_dim_customers(*args, as_written=True))
    assert [p[3] for p in older] == ["N/A", "Female", "Female", "N/A", "N/A"]


def test_products_are_current_versions_by_start_date(silver):
    got = gold.build_dim_products(silver["products"], silver["categories"]).orderBy("product_key").collect()
    assert [(r.product_key, r.product_id, r.category, r.subcategory, r.cost) for r in got] == [
        (1, 1, None, None, 0), (2, 3, "Hiking", "Boots", 50), (3, 4, None, None, 5),
    ]
    history = gold.build_dim_products_history(silver["products"], silver["categories"]).collect()
    assert sorted((r.product_version_key, r.product_id, r.is_current) for r in history) == [
        (1, 1, True), (2, 2, False), (3, 3, True), (4, 4, True),
    ]


def test_sales_point_at_both_dimensions(silver):
    products = gold.build_dim_products(silver["products"], silver["categories"])
    customers = gold.build_dim_customers(*(silver[t] for t in ("customers", "demographics", "locations")))
    fact = gold.build_fact_sales(silver["sales"], products, customers)
    assert sorted(((r.order_number, r.product_key, r.customer_key, r.sales_amount) for r in fact.collect()), key=str) == [
        ("SO1", 2, 1, 100), ("SO1", 2, 2, 100), ("SO1", 2, 3, 100), ("SO2", 1, None, None), ("SO3", None, None, 5),
    ]


def _shuffles(df) -> int:
    """How often rows are shuffled by key if no table is small enough to be broadcast by itself."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # A new DataFrame, as a plan is made only once.
        return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sales_are_shuffled_for_customers_alone(spark, silver):
    products = spark.createDataFrame([(1, "P1", "Tent")], "product_key long, product_number string, product_name string")
    customers = spark.createDataFrame([(1, 10, "DE")], "customer_key long, customer_id long, country string")
    fact = gold.build_fact_sales(silver["sales"], products, customers, ["product_name"], ["country"])
    # The sales and the customers.
    assert _shuffles(fact) == 2


def test_unknown_keys_are_found_without_shuffling_sales(spark, silver):
    products = spark.createDataFrame([("P1",)], "prd_key string")
    assert _shuffles(checks.rejected_sales_reasons(silver["sales"], products, silver["customers"])) == 0
