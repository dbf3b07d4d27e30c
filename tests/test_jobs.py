"""Jobs without a fixed answer, checked against brute force, tolerances and round trips."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of_spark
from tessera.plans import checks, customers, estimates, gold, refresh, reports, silver
from tessera.schemas import BRONZE
from tessera.sources.tables import read_bronze
from tessera.sources.warehouse import TextLimitError


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.01")


def test_approx_distinct_customers_within_five_percent(spark, sf):
    got = {r.order_month: r for r in estimates.approx_distinct_customers_monthly(spark, sf).collect()}
    s = silver.silver_sales(spark, sf).where(F.col("sls_order_dt").isNotNull())
    exact = s.groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("sls_cust_id").alias("c")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.m]
        assert g.lines == r.lines
        assert abs(g.customers_estimate - r.c) <= 0.05 * r.c


def test_approx_quantiles_rank_within_one_percent(spark, sf):
    got = {r.order_year: r for r in estimates.approx_order_value_quantiles(spark, sf).collect()}
    orders = reports.order_summary(spark, sf).where("order_date IS NOT NULL AND total_sales IS NOT NULL")
    per_year = {}
    for r in orders.select(F.year("order_date").alias("y"), "total_sales").collect():
        per_year.setdefault(r.y, []).append(r.total_sales)
    assert set(got) == set(per_year)
    for y, values in per_year.items():
        values.sort()
        n = len(values)
        assert got[y].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[y], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_report_every_frequent_product(spark, sf):
    got = {r.product_number: r.lines_estimate for r in estimates.heavy_hitter_products(spark, sf).collect()}
    s = silver.silver_sales(spark, sf).where("sls_prd_key IS NOT NULL")
    counts = Counter(r[0] for r in s.select("sls_prd_key").collect())
    n = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_stratified_sample_laws(spark, sf):
    a = estimates.stratified_sales_sample(spark, sf)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        b = rows_of_spark(estimates.stratified_sales_sample(spark, sf))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert rows_of_spark(a) == b
    full = silver.silver_sales(spark, sf).withColumn("order_year", F.year("sls_order_dt").cast("int"))
    source = rows_of_spark(full.select(*a.columns))
    kept = rows_of_spark(a)
    assert all(source[row] >= c for row, c in kept.items())
    strata = Counter(r.order_year for r in full.select("order_year").collect())
    sampled = Counter(r.order_year for r in a.select("order_year").collect())
    for year, n in strata.items():
        k, f = sampled.get(year, 0), 0.01
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_forecast_matches_least_squares(spark, sf):
    star = gold.star_schema(spark, sf)
    series = estimates.monthly_category_series(star)
    got = estimates.forecast_series(series).collect()
    hist = {}
    for r in series.collect():
        hist.setdefault(r.category, []).append((r.order_month, r.revenue))
    for r in got:
        points = sorted(hist[r.category])
        xs = np.array([m.year * 12 + m.month for m, _ in points], dtype=float)
        ys = np.array([v for _, v in points], dtype=float)
        if len(xs) > 1:
            slope, intercept = np.polyfit(xs, ys, 1)
        else:
            slope, intercept = 0.0, ys[0]
        x = r.forecast_month.year * 12 + r.forecast_month.month
        assert r.forecast_revenue == pytest.approx(max(0.0, intercept + slope * x), rel=1e-6, abs=1e-3)
    assert {r.months_ahead for r in got} == {1, 2, 3}


def test_segments_assign_each_customer_to_nearest_centre(spark, sf):
    rfm = reports.rfm_measures(silver.silver_sales(spark, sf))
    model, assigned = customers.fit_segments(rfm)
    centres = np.array(model.stages[-1].clusterCenters())
    rows = assigned.select("customer_id", "segment", "_features").collect()
    assert len(rows) == rfm.count() == len({r.customer_id for r in rows})
    for r in rows[:500]:
        d = ((centres - r._features.toArray()) ** 2).sum(axis=1)
        assert r.segment == int(np.argmin(d))


def test_customer_history_extension_equals_full_rebuild(spark, sf):
    raw = read_bronze(spark, sf, "crm_cust_info")
    early = raw.where("cst_create_date < DATE '2023-01-01' OR cst_create_date IS NULL")
    late = raw.where("cst_create_date >= DATE '2023-01-01'")
    stored = customers.build_customer_history(early).select(*customers.HISTORY_COLUMNS)
    extended = customers.add_versions(stored, customers.customer_versions(late))
    full = customers.build_customer_history(raw).select(*customers.HISTORY_COLUMNS)
    assert rows_of_spark(extended) == rows_of_spark(full)


def test_refresh_rerun_leaves_same_contents(spark, sf, scratch):
    wh1, first = refresh.run_refresh(spark, sf, root=scratch)
    wh2, second = refresh.run_refresh(spark, sf, root=scratch)
    for key, path in first.items():
        assert path != second[key]
        a, b = spark.read.parquet(path), spark.read.parquet(second[key])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    current = wh2.current_path("gold", "fact_sales")
    assert current.rsplit("/", 1)[-1] == second[("gold", "fact_sales")].rsplit("/", 1)[-1]
    fact = spark.read.parquet(second[("gold", "fact_sales")])
    dims = spark.read.parquet(second[("gold", "dim_customers")])
    orphan = fact.where("customer_key IS NOT NULL").join(dims, "customer_key", "left_anti")
    assert orphan.count() == 0


def test_stopped_refresh_keeps_gold_tables_of_one_run(spark, scratch, monkeypatch):
    first, second, root = (os.path.join(scratch, d) for d in ("first", "second", "wh"))
    for name in BRONZE:
        df = read_bronze(spark, data_dir("sf0.001"), name)
        df.write.parquet(os.path.join(first, f"{name}.parquet"))
        if name == "crm_cust_info":
            # A made-up customer with the lowest id, which shifts every surrogate key.
            extra = [(1, "CU00000000001", "Ann", "Lee", "S", "F", dt.date(2020, 1, 1))]
            df = df.unionByName(spark.createDataFrame(extra, BRONZE[name]))
        df.write.parquet(os.path.join(second, f"{name}.parquet"))

    def customer_per_line():
        fact, customers = (wh.read("gold", t) for t in ("fact_sales", "dim_customers"))
        catalog = spark.table("gold.fact_sales").join(spark.table("gold.dim_customers"), "customer_key")
        joined = fact.join(customers, "customer_key").select("order_number", "customer_id")
        assert rows_of_spark(catalog.select("order_number", "customer_id")) == rows_of_spark(joined)
        return rows_of_spark(joined)

    wh, _ = refresh.run_refresh(spark, first, root=root)
    before = customer_per_line()
    with monkeypatch.context() as patch:
        patch.setattr(gold, "build_fact_sales", lambda *a, **options: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.run_refresh(spark, second, root=root)
    assert customer_per_line() == before
    refresh.run_refresh(spark, second, root=root)
    assert customer_per_line() == before
    assert wh.read("gold", "dim_customers").where("customer_id = 1").count() == 1


def test_refresh_can_refuse_over_long_text(spark, scratch):
    raw = os.path.join(scratch, "raw")
    for name in BRONZE:
        df = read_bronze(spark, data_dir("sf0.001"), name)
        if name == "crm_prd_info":
            # A made-up product whose name is longer than the text limit.
            extra = spark.createDataFrame(
                [(999999, "HK-BT-XX-99999", "N" * 60, 1, "M ", None, None)], BRONZE[name]
            )
            df = df.unionByName(extra)
        df.write.parquet(os.path.join(raw, f"{name}.parquet"))
    root = os.path.join(scratch, "wh")
    with pytest.raises(TextLimitError):
        refresh.run_refresh(spark, raw, root=root, text_limit_policy="fail")
    assert not os.path.exists(os.path.join(root, "bronze"))
    _, written = refresh.run_refresh(spark, raw, root=root)
    report = spark.read.parquet(written[("audit", "text_limit_violations")]).collect()
    assert [(r.table_name, r.column_name, r.value_length) for r in report] == [("crm_prd_info", "prd_nm", 60)]


def test_partitioned_write_rerun_has_no_stale_partitions(spark, sf, scratch):
    first = refresh.fact_sales_partitioned_write(spark, sf, root=scratch)
    again = refresh.fact_sales_partitioned_write(spark, sf, root=scratch)
    assert rows_of_spark(first) == rows_of_spark(again)
    total = again.agg(F.sum("row_count")).first()[0]
    assert total == gold.fact_sales(spark, sf).count()


def test_silver_sales_as_written_fails_on_impossible_dates(spark, sf):
    with pytest.raises(Exception):
        silver.silver_sales_as_written(spark, sf).collect()


def test_preview_returns_distinct_silver_rows(spark, sf):
    got = checks.preview_silver_customers(spark, sf).collect()
    assert len(got) == 30 == len({r.cst_id for r in got})
    ids = {r.cst_id for r in silver.silver_customers(spark, sf).select("cst_id").collect()}
    assert {r.cst_id for r in got} <= ids


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_identity_clusters_brute_force(spark, name):
    d = data_dir(name)
    got = {r.cst_id: tuple(r[1:]) for r in customers.customer_identity_clusters(spark, d).collect()}
    rows = duck(d).execute("SELECT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, k in rows:
        find(("i", i))
        if k is not None:
            a, b = find(("i", i)), find(("k", k))
            if a != b:
                parent[a] = b
    members, keys = {}, {}
    for i, k in rows:
        root = find(("i", i))
        members.setdefault(root, set()).add(i)
        if k is not None:
            keys.setdefault(root, set()).add(k)
    want = {}
    for root, ids in members.items():
        for i in ids:
            want[i] = (min(ids), len(ids), len(keys.get(root, ())))
    assert got == want
