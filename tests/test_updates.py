"""Exports, updates from landed files and stored history, on small lines made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tessera.plans import customers, exports
from tessera.schemas import BRONZE, CSV_EXPORT_LINES
from tessera.sources.warehouse import Warehouse

EXTRACT = "file_name string, line_no int, landed_at timestamp_ntz, line string"


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.001")


def test_exports_are_typed_counted_and_quarantined(spark, scratch):
    # Made-up export files: quoted commas, empty text in quotes, bad numbers and dates, a repeated line.
    lines = [
        "prd_id,PRD_KEY,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        '1,K,"Tent, red",5,"",2022-07-01,2022-07-02 10:20:30\r',
        "2,K, Tent ,,,,",
        "3,K,Tent,5.5,,,",
        "4,K,Tent,5,,2022-02-30,",
        "5,K,Tent",
        "",
    ]
    rows = [("crm_prd_info_000.csv", n, line) for n, line in enumerate(lines, 1)]
    rows += rows[1:2] + [("erp_loc_a101_000.csv", 1, "country,cid"), ("erp_loc_a101_000.csv", 2, "C1,DE")]
    wh = Warehouse(spark, scratch)
    stored = exports.load_exports(wh, spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert {tuple(r) for r in stored["crm_prd_info"].collect()} == {
        (1, "K", "Tent, red", 5, "", dt.datetime(2022, 7, 1), dt.datetime(2022, 7, 2, 10, 20, 30)),
        (2, "K", " Tent ", None, None, None, None),
    }
    assert {(r.table_name, r.line_no, r.reason) for r in stored[exports.REJECTS].collect()} == {
        ("crm_prd_info", 4, "bad_prd_cost"), ("crm_prd_info", 5, "bad_prd_start_dt"),
        ("crm_prd_info", 6, "field_count"), ("crm_prd_info", 7, "field_count"), ("erp_loc_a101", 1, "bad_header"),
    }
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in exports.describe_exports(stored).collect()}
    assert len(report) == sum(len(s) for s in BRONZE.values())
    assert report["crm_prd_info", "prd_line"] == (2, 4, 1, 1)
    assert report["crm_prd_info", "prd_key"] == (2, 4, 0, 1)
    assert report["erp_loc_a101", "cid"] == (1, 0, 0, 1)
    assert report["crm_cust_info", "cst_id"] == (0, 0, 0, 0)


def _history(wh):
    return sorted(
        (r.cst_id, r.version_no, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.cst_firstname)
        for r in wh.read("silver", customers.HISTORY).collect()
    )


def test_stored_history_does_not_depend_on_how_files_are_spread_over_runs(spark, tmp_path):
    # Made-up customers: a replaced version, a late older one, a new customer, and a file landed again.
    base = spark.createDataFrame(
        [(1, "C1", "a", "x", "S", "F", dt.date(2024, 1, 5))], BRONZE["crm_cust_info"]
    )

    def change(file, n, landed, cst_id, name, day):
        landed_at = dt.datetime(2024, 2, landed)
        return (f"crm/cust_info_20240201_{file}.csv", n, landed_at, f"{cst_id},C{cst_id},{name},x,S,F,2024-01-{day}")

    rows = [
        change(1, 2, 1, 1, "b", "05"), change(2, 2, 2, 1, "c", "05"), change(2, 3, 2, 1, "d", "02"),
        change(3, 2, 3, 2, "e", "09"), change(1, 2, 9, 1, "b", "05"), change(3, 3, 3, "bad", "f", "09"),
    ]
    want = [(1, 1, 2, 4, False, "d"), (1, 2, 5, None, True, "c"), (2, 1, 9, None, True, "e")]
    for i, runs in enumerate([[rows], [rows[:1], rows[1:4], rows[4:]], [rows[3:], rows[:3], rows]]):
        wh = Warehouse(spark, str(tmp_path / str(i)))
        wh.full_refresh(customers.build_customer_history(base), "silver", customers.HISTORY)
        for run in runs:
            customers.extend_stored_history(wh, spark.createDataFrame(run, EXTRACT))
        assert _history(wh) == want
        assert wh.read("silver", customers.REJECTS).count() == 1


def test_lines_of_unknown_exports_are_quarantined(spark, scratch):
    """Made-up lines of a file that is named for none of the tables."""
    rows = [("hr_staff_000.csv", 1, "id"), ("hr_staff_000.csv", 1, "id"), ("erp_loc_a101_000.csv", 1, "cid,cntry"),
            ("erp_loc_a101_000.csv", 2, "CU-1,DE")]
    stored = exports.load_exports(Warehouse(spark, scratch), spark.createDataFrame(rows, CSV_EXPORT_LINES))
    assert [tuple(r) for r in stored["erp_loc_a101"].collect()] == [("CU-1", "DE")]
    assert [(r.table_name, r.file_name, r.reason) for r in stored[exports.REJECTS].collect()] == [
        (None, "hr_staff_000.csv", "unknown_table")
    ]
