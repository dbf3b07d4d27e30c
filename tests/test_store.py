"""CSV loading and the versioned table store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from tessera.schemas import BRONZE
from tessera.sources.csv_files import load_csv, load_csv_with_rejects, write_csv
from tessera.sources.warehouse import Warehouse

PRODUCTS = BRONZE["crm_prd_info"]


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_load_csv_by_position_with_quotes_and_crlf(spark, scratch):
    # Made-up product extract: a quoted comma, a doubled quote, padding, an
    # empty cost, a quoted empty name and CRLF line ends.
    text = (
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n"
        '210,CO-RF-FR-R92B-58,"Frame, Black",,R ,2003-07-01,\r\n'
        '211,CO-RF-FR-R92R-58,"Frame ""Red""",12,S ,2011-07-01 00:00:00,2012-06-30\r\n'
        '212,AC-HE-HL-U509,"",3,,2011-07-01,\r\n'
    )
    path = os.path.join(scratch, "prd", "prd_info.csv")
    _write(path, text)
    rows = load_csv(spark, os.path.dirname(path), PRODUCTS).orderBy("prd_id").collect()
    assert [r.prd_nm for r in rows] == ["Frame, Black", 'Frame "Red"', ""]
    assert rows[0].prd_cost is None and rows[0].prd_line == "R " and rows[0].prd_end_dt is None
    assert rows[2].prd_line is None


def test_load_csv_quarantines_bad_rows(spark, scratch):
    # Made-up rows: text in a number field and a short line.
    text = (
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
        "1,AA-BB-1,ok,5,M,2020-01-01,\n"
        "l2,AA-BB-2,bad id,5,M,2020-01-01,\n"
        "3,AA-BB-3\n"
    )
    path = os.path.join(scratch, "bad", "x.csv")
    _write(path, text)
    good, bad = load_csv_with_rejects(spark, os.path.dirname(path), PRODUCTS)
    assert [r.prd_id for r in good.collect()] == [1]
    assert sorted(r.line for r in bad.collect()) == ["3,AA-BB-3", "l2,AA-BB-2,bad id,5,M,2020-01-01,"]
    with pytest.raises(Exception):
        load_csv(spark, os.path.dirname(path), PRODUCTS).collect()


def test_csv_round_trip_of_a_raw_table(spark, scratch):
    from conftest import data_dir
    from tessera.sources.tables import read_bronze

    df = read_bronze(spark, data_dir("odd"), "crm_prd_info")
    path = os.path.join(scratch, "rt")
    write_csv(df, path)
    back = load_csv(spark, path, PRODUCTS)
    assert rows_of_spark(back) == rows_of_spark(df)


def test_store_declare_refresh_append_read(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    schema = BRONZE["erp_loc_a101"]
    wh.declare("bronze", "erp_loc_a101", schema)
    assert wh.read("bronze", "erp_loc_a101").count() == 0
    wh.append(spark.createDataFrame([("CU-1",)], "cid string"), "bronze", "erp_loc_a101")
    got = wh.read("bronze", "erp_loc_a101").collect()
    assert [(r.cid, r.cntry) for r in got] == [("CU-1", None)]
    wh.append(spark.createDataFrame([("CU-3",)], "cid string"), "bronze", "erp_loc_a101")
    assert spark.table("bronze.erp_loc_a101").count() == wh.read("bronze", "erp_loc_a101").count() == 2
    first = wh.full_refresh(spark.createDataFrame([("CU-2", "DE")], schema), "bronze", "erp_loc_a101", schema)
    assert [(r.cid, r.cntry) for r in wh.read("bronze", "erp_loc_a101").collect()] == [("CU-2", "DE")]
    assert spark.table("bronze.erp_loc_a101").count() == 1
    assert os.path.exists(first.replace("file:", ""))


def test_failed_refresh_keeps_previous_contents(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh2"))
    schema = BRONZE["erp_loc_a101"]
    wh.full_refresh(spark.createDataFrame([("CU-1", "DE")], schema), "bronze", "loc", schema)
    failing = spark.createDataFrame([("CU-9", "x")], schema).select(
        "cid", F.raise_error(F.lit("made-up failure for the test")).cast("string").alias("cntry")
    )
    with pytest.raises(Exception):
        Warehouse(spark, os.path.join(scratch, "wh2")).full_refresh(failing, "bronze", "loc", schema)
    assert [(r.cid, r.cntry) for r in wh.read("bronze", "loc").collect()] == [("CU-1", "DE")]
