"""Per-group positions and neighbours when some groups are far larger than others.

Small partitions are not merged here, so that large groups lie in several of them;
results must equal plain windows and the jobs' SQL statements.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from tessera.operators.grouped import Asc, with_neighbour_value, with_position
from tessera.plans import checks, customers, reports, silver


@pytest.fixture
def tiny_groups(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    yield
    spark.conf.set(merging, before)


def _skewed(spark, n=4000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        k = rng.choice([None] * 30 + ["hot"] * 50 + [f"k{j}" for j in range(20)])
        rows.append((k, rng.choice([None, *range(100)]), rng.choice([None, "a", "b"]), i))
    return spark.createDataFrame(rows, "k string, d int, t string, id long").repartition(5)


@pytest.mark.parametrize("reverse", [False, True])
def test_positions_match_window(spark, tiny_groups, reverse):
    df = _skewed(spark)
    spec = [Asc("d", nulls_first=True), Asc("t"), Asc("id")]
    got = {r.id: r.p for r in with_position(df, ["k"], spec, "p", reverse=reverse).collect()}
    orders = [s.reversed_order() if reverse else s.order() for s in spec]
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy(*orders)))
    assert got == {r.id: r.p for r in want.collect()}


@pytest.mark.parametrize("step", [1, -1, 2])
def test_neighbours_match_lead_and_lag(spark, tiny_groups, step):
    df = _skewed(spark, seed=step + 7)
    spec = [Asc("d"), Asc("t", nulls_first=True), Asc("id")]
    got = {r.id: r.v for r in with_neighbour_value(df, ["k"], spec, "d", "v", step).collect()}
    w = Window.partitionBy("k").orderBy(*[s.order() for s in spec])
    shifted = F.lead("d", step).over(w) if step > 0 else F.lag("d", -step).over(w)
    assert got == {r.id: r.v for r in df.withColumn("v", shifted).collect()}


JOBS = {
    "silver_products": (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    "customer_version_ranks": (checks.customer_version_ranks, checks.CUSTOMER_VERSION_RANKS_SQL),
    "product_validity_check": (checks.product_validity_check, checks.PRODUCT_VALIDITY_CHECK_SQL),
    "product_cost_changes": (reports.product_cost_changes, reports.PRODUCT_COST_CHANGES_SQL),
    "customer_history_scd2": (customers.customer_history_scd2, customers.CUSTOMER_HISTORY_SCD2_SQL),
    "repeat_purchase_gaps": (reports.repeat_purchase_gaps, reports.REPEAT_PURCHASE_GAPS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_jobs_with_split_groups_match_statements(spark, tiny_groups, name):
    d = data_dir("odd")
    job, sql = JOBS[name]
    assert_same_rows(job(spark, d), duck(d), sql)
