"""Sales in buckets by customer: lookups without a shuffle, and no bucket with most lines."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tessera.plans import buckets, gold
from tessera.schemas import SILVER
from tessera.sources.catalog import CatalogTables


def shuffled_scans(df) -> list[str]:
    """The tables below each shuffle of the plan, as the plan's text names them."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[ :|+\-]*", line).group()) for line in plan]
    found = []
    for i, line in enumerate(plan):
        if re.search(r"\bExchange (hash|range|Round|Single)", line):
            j = i + 1
            while j < len(plan) and depth[j] > depth[i]:
                found += re.findall(r"Scan parquet (\S*)", plan[j])
                j += 1
    return found


@pytest.fixture(scope="module")
def stored(spark):
    tables = CatalogTables.fresh(spark, "buckets")
    star = gold.star_schema(spark, data_dir("sf0.001"))
    buckets.store_sales(tables, star.sales, buckets=16)
    return tables, star


def test_fact_equals_the_one_from_shuffled_lookups(stored):
    tables, star = stored
    fact = buckets.build_fact(tables, star.dim_products, star.dim_customers)
    plain = star.fact()
    assert fact.schema.names == plain.schema.names
    assert fact.exceptAll(plain).isEmpty() and plain.exceptAll(fact).isEmpty()


@pytest.mark.parametrize(("products", "shuffles"), [(10**6, False), (1, True)])
def test_lookups_leave_the_stored_sales_in_place(spark, stored, products, shuffles):
    tables, star = stored
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if customers were many
    try:
        fact = buckets.build_fact(tables, star.dim_products, star.dim_customers, products)
        scans = shuffled_scans(fact)
        assert scans and any(buckets.SALES in s for s in scans) == shuffles
        assert fact.count() == star.fact().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hot_customers_and_lines_without_one_fill_many_buckets(spark):
    names = [n for n in SILVER["crm_sales_details"].names if n != "dwh_create_date"]
    lines = spark.range(6000).select(
        F.concat(F.lit("SO"), "id").alias("sls_ord_num"), F.lit("P").alias("sls_prd_key"),
        F.when(F.col("id") < 2000, 7).when(F.col("id") >= 4000, F.col("id")).cast("long").alias("sls_cust_id"),
    )
    kinds = {f.name: f.dataType for f in SILVER["crm_sales_details"].fields}
    lines = lines.select(*[F.col(n) if n in lines.columns else F.lit(None).cast(kinds[n]).alias(n) for n in names])
    tables = CatalogTables.fresh(spark, "buckets")
    buckets.store_sales(tables, lines, buckets=16)
    files = tables.read(buckets.SALES).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) < 6000 / 4
    customers = spark.createDataFrame([(7, "a"), (7, "b"), (4001, "c"), (None, "d")], "id long, name string")
    found = buckets.with_customers(tables, tables.read(buckets.SALES), customers, "id", ["name"])
    assert {r.name: r["count"] for r in found.groupBy("name").count().collect()} == {
        "a": 2000, "b": 2000, "c": 1, None: 3999,
    }
    # A second load keeps to the same customers.
    buckets.store_sales(tables, lines)
    found = buckets.with_customers(tables, tables.read(buckets.SALES), customers, "id", ["name"])
    assert found.where("name = 'a'").count() == 4000
