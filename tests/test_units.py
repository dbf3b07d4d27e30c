"""Two business units in one star schema."""

from __future__ import annotations

import pytest

from conftest import data_dir, rows_of_spark
from tessera.plans import exports, refresh, units
from tessera.schemas import BRONZE, CSV_EXPORT_LINES
from tessera.sources.tables import read_bronze
from tessera.sources.warehouse import Warehouse


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_unit_is_as_if_it_were_alone(spark, scratch, name):
    source, wh = data_dir(name), Warehouse(spark, f"{scratch}/wh", register=False)
    got = units.consolidate_business_units(spark, source, wh)
    for table in BRONZE:
        wh.read("bronze", table).write.parquet(f"{scratch}/second/{table}.parquet")
    for unit, folder in (("main", source), ("second", f"{scratch}/second")):
        alone = refresh.bi_sales_table(spark, folder, f"{scratch}/{unit}-alone")
        assert rows_of_spark(got.where(f"business_unit = '{unit}'").drop("business_unit")) == rows_of_spark(alone)

    fact = wh.read(units.LAYER, "fact_sales")
    assert fact.count() == got.count()
    for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        rows = wh.read(units.LAYER, dim).select("business_unit", key).collect()
        unit_of = {r[key]: r.business_unit for r in rows}
        assert sorted(unit_of) == list(range(1, len(rows) + 1))
        used = fact.where(f"{key} IS NOT NULL").select("business_unit", key).distinct().collect()
        assert used and all(unit_of[r[key]] == r.business_unit for r in used)


def test_a_unit_without_rows_leaves_the_other_whole(spark, scratch):
    wh = Warehouse(spark, scratch, register=False)
    raw = {table: read_bronze(spark, data_dir("sf0.001"), table) for table in BRONZE}
    empty = exports.load_exports(wh, spark.createDataFrame([], CSV_EXPORT_LINES))
    units.publish_units(wh, {"none": empty, "main": raw})
    flat = wh.read(units.LAYER, "bi_sales")
    assert {r[0] for r in flat.select("business_unit").distinct().collect()} == {"main"}
    assert flat.count() >= raw["crm_sales_details"].count()
