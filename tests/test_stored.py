"""Catalog tables and the jobs that keep them. All rows that tests write are made up."""

from __future__ import annotations

import csv
import datetime as dt
import os
import threading
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from tessera.operators import lookup
from tessera.plans import gold, refresh, silver, stored
from tessera.schemas import BRONZE, SILVER, TEXT_LIMIT
from tessera.sources.catalog import AUDIT_DEFAULT, CatalogTables
from tessera.sources.tables import read_bronze, read_extract_lines
from tessera.sources.warehouse import Warehouse

CATEGORY = SILVER["erp_px_cat_g1v2"]


@pytest.fixture
def tables(spark):
    # Listings of a database also show the session's temporary views, which other tests may leave.
    for view in spark.catalog.listTables():
        if view.isTemporary:
            spark.catalog.dropTempView(view.name)
    return CatalogTables.fresh(spark, "test")


def test_inserts_fill_declared_defaults(spark, tables):
    tables.create("categories", CATEGORY, defaults={**AUDIT_DEFAULT, "maintenance": "'No'"})
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tables.insert(spark.createDataFrame([("Tents", "A")], "cat string, id string"), "categories")
    tables.set_default("categories", "dwh_create_date", "TIMESTAMP_NTZ '2024-01-02 00:00:00'")
    tables.insert(spark.createDataFrame([("B", None)], "id string, maintenance string"), "categories")
    first, second = tables.read("categories").orderBy("id").collect()
    assert (first.id, first.cat, first.subcat, first.maintenance) == ("A", "Tents", None, "No")
    assert before <= first.dwh_create_date <= before + dt.timedelta(minutes=5)
    assert (second.maintenance, second.dwh_create_date) == (None, dt.datetime(2024, 1, 2))


def test_all_tables_keep_text_within_the_limit(spark, tables):
    for layer, schemas in (("bronze", BRONZE), ("silver", SILVER)):
        for name, schema in schemas.items():
            tables.create(f"{layer}_{name}", schema, text_limit=TEXT_LIMIT)
    assert len(spark.catalog.listTables(tables.database)) == 12
    rows = spark.createDataFrame([("é" * 50, "a"), ("b" * 51, "b"), (None, "c")], "cid string, cntry string")
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        tables.insert(rows, "bronze_erp_loc_a101")
    assert tables.read("bronze_erp_loc_a101").count() == 0
    refused = tables.insert_fitting(rows, "bronze_erp_loc_a101", TEXT_LIMIT)
    assert [r.cntry for r in refused.collect()] == ["b"]
    assert {r.cntry for r in tables.read("bronze_erp_loc_a101").collect()} == {"a", "c"}


def test_a_recreated_table_keeps_the_old_one_until_it_is_complete(spark, tables):
    tables.create("t", BRONZE["erp_loc_a101"])
    tables.insert(spark.createDataFrame([("a", "b")], "cid string, cntry string"), "t")
    broken = tables.read("t").select(F.raise_error(F.lit("stopped")).cast("string").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.recreate("t", broken, CATEGORY)
    assert tables.read("t").collect() == [("a", "b")]
    old = tables.recreate("t", tables.read("t").select(F.col("cid").alias("id")), CATEGORY)
    assert tables.read("t").columns == CATEGORY.names and tables.read(old).collect() == [("a", "b")]
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        tables.read("t").select("cntry")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_upgraded_tables_hold_the_present_results(spark, tables, name):
    report = stored.upgrade_silver_layout(spark, data_dir(name), tables).collect()
    for table, job in (("crm_prd_info", silver.silver_products), ("crm_sales_details", silver.silver_sales)):
        expected = job(spark, data_dir(name))
        assert rows_of_spark(tables.read(table)) == rows_of_spark(expected)
        raw = read_bronze(spark, data_dir(name), table)
        for r in (r for r in report if r.table_name == table and r.column_name != "dwh_create_date"):
            for side, frame in ((r.old_values, raw), (r.new_values, expected)):
                known = r.column_name in frame.columns
                assert side == (frame.where(F.col(r.column_name).isNotNull()).count() if known else None)
    kinds = {(r.column_name, r.old_type, r.new_type) for r in report}
    assert {("cat_id", None, "STRING"), ("prd_end_dt", "TIMESTAMP", "DATE"), ("sls_due_dt", "INT", "DATE")} <= kinds


def landed_by_hand(source_dir: str, spark) -> dict[dt.date, dict]:
    """Each day's counts from the raw lines, one after another."""
    lines = read_extract_lines(spark, source_dir).where("file_name LIKE 'crm/sales_details_%'").collect()
    first: dict[tuple, tuple] = {}
    days: dict[dt.date, dict] = defaultdict(lambda: {"files": set(), "lines": set()})
    for r in lines:
        days[r.landed_at.date()]["files"].add(r.file_name)
        if r.line_no > 1:
            days[r.landed_at.date()]["lines"].add((r.file_name, r.line_no))
            first[r.file_name, r.line_no] = min(first.get((r.file_name, r.line_no), (r.landed_at, r.line)), (r.landed_at, r.line))
    for key, (at, line) in first.items():
        fields = next(csv.reader([line.removesuffix("\r")]), [])
        numbers = [f.removeprefix("-") for f in fields[2:]]
        good = len(fields) == 9 and all(
            n == "" or n.isascii() and n.isdigit() and int(n) < 2**(63 if i == 0 else 31) for i, n in enumerate(numbers)
        )
        days[at.date()].setdefault("good" if good else "bad", set()).add(key)
    return {
        day: (len(d["files"]), len(d.get("good", ())), len(d.get("bad", ())),
              len(d["lines"]) - len(d.get("good", ())) - len(d.get("bad", ())))
        for day, d in days.items()
    }


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_day_is_one_load(spark, tables, name):
    got = stored.replay_landed_sales(spark, data_dir(name), tables).collect()
    counts = {
        (r.dwh_create_date - dt.timedelta(days=1)).date():
        (r.files, r.appended_lines, r.rejected_lines, r.repeated_lines) for r in got
    }
    assert counts == landed_by_hand(data_dir(name), spark)
    table = rows_of_spark(tables.read("crm_sales_details"))
    assert sum(r.revenue for r in got) == (tables.read("crm_sales_details").agg(F.sum("sls_sales")).first()[0] or 0)
    middle = sorted(counts)[len(counts) // 2]
    lines = read_extract_lines(spark, data_dir(name))
    stored.load_sales_by_day(tables, lines, since=middle)
    assert rows_of_spark(tables.read("crm_sales_details")) == table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_new_lines_rewrite_only_their_years(spark, tables, name):
    source = data_dir(name)
    landed = stored._landed_sales(read_extract_lines(spark, source)).toPandas()
    cut = landed.first_landed_at.sort_values().iloc[len(landed) * 4 // 5].to_pydatetime()
    got = {r.order_year: r for r in stored.refresh_sales_partitions(spark, source, cut, tables).collect()}
    years = Counter(d.year if d is not None and d == d else None for d in landed.sls_order_dt)
    plain = gold.fact_sales(spark, source).groupBy(F.year("order_date").alias("y")).count()
    expected = Counter({r.y: r["count"] for r in plain.collect()})
    assert sum(r.rows_after for r in got.values()) >= sum((expected + years).values())
    late = landed[landed.first_landed_at >= cut]
    gained = {d.year if d is not None and d == d else None for d in late.sls_order_dt}
    assert {y for y, r in got.items() if r.replaced} == gained

    files = {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in tables.read("fact_sales_by_year").inputFiles()}
    before = rows_of_spark(tables.read("fact_sales_by_year"))
    again = {r.order_year: r for r in stored.refresh_sales_partitions(spark, source, cut, tables).collect()}
    assert rows_of_spark(spark.table(tables.full_name("fact_sales_by_year"))) == before
    assert not any(r.replaced for r in again.values())

    template = tables.read("fact_sales_by_year").where("order_year = 2023").limit(1)
    stored.add_to_fact(tables, template.withColumn("file_name", F.lit("made up")).withColumn("line_no", F.lit(2)))
    now = set(spark.table(tables.full_name("fact_sales_by_year")).inputFiles())
    assert {f for f in files if "order_year=2023" not in f} == {f for f in now if "order_year=2023" not in f}
    assert not {f for f in files if "order_year=2023" in f} & now


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lookups_are_counted_while_gold_is_written(spark, scratch, name):
    source = data_dir(name)
    got = {r[0]: tuple(r[1:]) for r in refresh.guarded_gold_publish(spark, source, scratch).collect()}
    star = gold.star_schema(spark, source)
    products = silver.silver_products(spark, source).where("prd_end_dt IS NULL")
    customers = silver.silver_customers(spark, source)
    for lookup, left, key, right, other in (
        ("demographics", customers, "cst_key", silver.silver_demographics(spark, source), "cid"),
        ("location", customers, "cst_key", silver.silver_locations(spark, source), "cid"),
        ("category", products, "cat_id", silver.silver_categories(spark, source), "id"),
        ("product", star.sales, "sls_prd_key", star.dim_products, "product_number"),
        ("customer", star.sales, "sls_cust_id", star.dim_customers, "customer_id"),
    ):
        known = Counter(r[0] for r in right.select(other).collect() if r[0] is not None)
        matches = [known[r[0]] for r in left.select(key).collect()]
        several = [n for n in matches if n > 1]
        assert got[lookup] == (len(matches), matches.count(0), len(several), sum(several) - len(several)), lookup

    wh = Warehouse(spark, scratch)
    published = wh.current_path("gold", "fact_sales")
    if any(row[2] for row in got.values()):
        with pytest.raises(refresh.MultipliedRowsError):
            refresh.guarded_gold_publish(spark, source, scratch, refuse_multiplied=True)
        assert wh.current_path("gold", "fact_sales") == published


def test_empty_tables_have_a_row_for_each_lookup(spark, scratch):
    for name, schema in BRONZE.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/raw/{name}.parquet")
    got = refresh.guarded_gold_publish(spark, f"{scratch}/raw", f"{scratch}/wh", refuse_multiplied=True).collect()
    assert sorted(map(tuple, got)) == [(n, 0, 0, 0, 0) for n in ("category", "customer", "demographics", "location", "product")]


def test_hot_keys_come_from_the_sketches_of_all_loads(spark, scratch):
    """Two loads of made-up keys: one customer is frequent only over both."""
    wh = Warehouse(spark, scratch)
    loads = [[7] * 300 + [None] * 500 + list(range(1000, 1800)), [7] * 30 + [8] * 60 + list(range(5000, 6500))]
    for n, keys in enumerate(loads):
        rows = spark.createDataFrame([("P", k) for k in keys], "sls_prd_key string, sls_cust_id long")
        sketch = lookup.key_sketch(rows, gold.SALES_KEYS)
        write = wh.append if n else wh.full_refresh
        write(sketch, "silver", refresh.SALES_KEY_SKETCHES)
    assert refresh.stored_hot_keys(wh) == {"sls_prd_key": ["P"], "sls_cust_id": [7, 8]}
    assert refresh.stored_hot_keys(Warehouse(spark, f"{scratch}/other")) is None


def test_loads_of_several_days_run_side_by_side(spark, tables, monkeypatch):
    """Each load waits for another one to begin, which never happens if they run in turn."""
    lines = [
        (f"crm/sales_details_2024010{d}_0000001.csv", 2, dt.datetime(2024, 1, d, 9), f"SO{d},P,1,20240101,,,{d},1,{d}")
        for d in range(1, 5)
    ]
    meeting, insert = threading.Barrier(2, timeout=60), CatalogTables.insert

    def met(*args, **options):
        meeting.wait()
        return insert(*args, **options)

    monkeypatch.setattr(CatalogTables, "insert", met)
    stored.load_sales_by_day(tables, spark.createDataFrame(lines, "file_name string, line_no int, landed_at timestamp_ntz, line string"))
    rows = tables.read(stored.SALES).select("sls_ord_num", "dwh_create_date").collect()
    assert sorted(rows) == [(f"SO{d}", dt.datetime(2024, 1, d + 1)) for d in range(1, 5)]
