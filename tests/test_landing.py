"""Landing of raw extract lines, checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tessera.plans import landing
from tessera.schemas import CUSTOMER_EXTRACT_COLUMNS, EXTRACT_LINES, SALES_EXTRACT_COLUMNS
from tessera.sources import extracts
from tessera.sources.warehouse import Warehouse

INT = re.compile(r"^-?[0-9]+$")


def _fields(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return [""]
    return next(csv.reader([line], quotechar='"', doublequote=True, strict=False))


def _int(v: str, bits: int):
    if v == "":
        return True, None
    if not INT.match(v):
        return False, None
    n = int(v)
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return (lo <= n <= hi), (n if lo <= n <= hi else None)


def _first_landings(rows):
    first = {}
    for r in rows:
        k = (r["file_name"], r["line_no"])
        if k not in first or r["landed_at"] < first[k]["landed_at"]:
            first[k] = r
    return first


def expected_sales(rows):
    out = set()
    for (f, n), r in _first_landings(rows).items():
        if not f.startswith("crm/sales_details_") or n <= 1:
            continue
        fields = _fields(r["line"])
        if len(fields) != 9:
            continue
        vals, ok = [], True
        for i, v in enumerate(fields):
            if i < 2:
                vals.append(v if v != "" else None)
                continue
            good, typed = _int(v, 64 if i == 2 else 32)
            ok &= good
            vals.append(typed)
        if ok:
            out.add((f, n, *vals))
    return out


def _rows(sf):
    return pq.read_table(f"{data_dir(sf)}/extract_lines.parquet").to_pylist()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_land_bronze_extracts_matches_plain_python(spark, sf):
    got = {tuple(r) for r in landing.land_bronze_extracts(spark, data_dir(sf)).collect()}
    assert got == expected_sales(_rows(sf))


def test_quotes_inside_fields_and_final_carriage_returns(spark):
    # Made-up lines: a quote inside a field, a quoted comma, a doubled quote, one and two final returns.
    tail = "1,20200101,20200102,20200103,6,2,3"
    texts = [f'SO1,AB"C,{tail}', f'"S,1","a""b",{tail}\r', f"SO3,P,{tail}\r\r", f'"SO4,P,{tail}']
    rows = [("crm/sales_details_20200101_0000001.csv", i + 2, dt.datetime(2020, 1, 2), t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, landed_at timestamp_ntz, line string")
    accepted, rejected = extracts.land_sales(lines)
    got = {r.line_no: (r.sls_ord_num, r.sls_prd_key, r.sls_price) for r in accepted.collect()}
    assert got == {2: ("SO1", 'AB"C', 3), 3: ("S,1", 'a"b', 3), 5: ('"SO4', "P", 3)}
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(4, "bad_sls_price")]


def test_landed_lines_and_rejects_are_stored(spark, scratch):
    """Made-up lines of three files, one with a header that names other columns."""
    header, day = ",".join(CUSTOMER_EXTRACT_COLUMNS), dt.datetime(2024, 1, 2)
    files = {
        "crm/cust_info_20240101_0000001.csv": [header, "1,CU1,Ann,,M,F,2024-01-01", "x,CU2,Bo,,,,"],
        "crm/cust_info_20240102_0000002.csv": [header.upper(), "2,CU2,Bo,,,,"],
        "crm/sales_details_20240101_0000001.csv": [",".join(SALES_EXTRACT_COLUMNS) + "\r", "SO1,P,1,,,,5,1,5", "SO2"],
    }
    rows = [(f, i, day, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
    wh = Warehouse(spark, scratch)
    landing.land_extracts(wh, spark.createDataFrame(rows, EXTRACT_LINES))
    assert [r.sls_ord_num for r in wh.read("bronze", landing.SALES_LINES).collect()] == ["SO1"]
    assert sorted(r.cst_id for r in wh.read("bronze", landing.CUSTOMER_LINES).collect()) == [1, 2]
    assert sorted((r.file_name[4:8], r.line_no, r.reason) for r in wh.read("bronze", landing.REJECTS).collect()) == [
        ("cust", 1, "wrong_header"), ("cust", 3, "bad_cst_id"), ("sale", 3, "field_count"),
    ]


def test_landed_columns_follow_declared_order(spark):
    df = landing.land_bronze_extracts(spark, data_dir("sf0.001"))
    assert df.columns == ["file_name", "line_no", *SALES_EXTRACT_COLUMNS]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_extract_file_inventory_matches_plain_python(spark, sf):
    rows = _rows(sf)
    first = _first_landings(rows)
    sales_ok = {(r[0], r[1]) for r in expected_sales(rows)}
    changes_ok = {(r["file_name"], r["line_no"]) for r in _customer_rows(rows)}
    per = defaultdict(lambda: {"landed": set(), "lines": set()})
    for r in rows:
        per[r["file_name"]]["landed"].add(r["landed_at"])
        per[r["file_name"]]["lines"].add(r["line_no"])
    want = {}
    for f, v in per.items():
        bdate = dt.datetime.strptime(re.search(r"_([0-9]{8})_[^_]*$", f).group(1), "%Y%m%d").date()
        data = {n for n in v["lines"] if n > 1}
        ok = sales_ok if f.startswith("crm/sales_details_") else changes_ok
        header = first.get((f, 1), {}).get("line", "")
        header = header[:-1] if header.endswith("\r") else header
        cols = SALES_EXTRACT_COLUMNS if f.startswith("crm/sales_details_") else CUSTOMER_EXTRACT_COLUMNS
        fl = min(v["landed"])
        want[f] = (bdate, len(v["landed"]), fl, max(v["landed"]), len(v["lines"]), len(data),
                   len([n for n in data if (f, n) not in ok]), header == ",".join(cols), (fl.date() - bdate).days)
    got = {r[0]: tuple(r[1:]) for r in landing.extract_file_inventory(spark, data_dir(sf)).collect()}
    assert got == want


def _customer_rows(rows):
    """Accepted customer change lines under their first landing (inventory view)."""
    out = []
    for (f, n), r in _first_landings(rows).items():
        if f.startswith("crm/cust_info_") and n > 1 and _customer_ok(r["line"]):
            out.append(r)
    return out


def _customer_ok(line):
    fields = _fields(line)
    if len(fields) != 7:
        return False
    if not re.match(r"^[0-9]+$", fields[0]) or int(fields[0]) > 2**63 - 1:
        return False
    d = fields[6]
    if d == "":
        return True
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", d):
        return False
    try:
        dt.date.fromisoformat(d)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quarantines_hold_every_rejected_line(spark, sf):
    rows = _rows(sf)
    accepted = {(r[0], r[1]) for r in expected_sales(rows)}
    first = _first_landings(rows)
    want_sales = {
        (f, n) for (f, n) in first if f.startswith("crm/sales_details_") and n > 1 and (f, n) not in accepted
    }
    got_sales = {(r.file_name, r.line_no) for r in landing.sales_extract_rejects(spark, data_dir(sf)).collect()}
    assert got_sales == want_sales
    want_cust = sorted(
        (r["file_name"], r["line_no"], r["landed_at"]) for r in rows
        if r["file_name"].startswith("crm/cust_info_") and r["line_no"] > 1 and not _customer_ok(r["line"])
    )
    got_cust = sorted(
        (r.file_name, r.line_no, r.landed_at) for r in landing.customer_change_rejects(spark, data_dir(sf)).collect()
    )
    assert got_cust == want_cust
