"""Column builders and operators on small inputs built here, with odd rows.

Expected values follow the warehouse's cleansing rules; inputs are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions import dates, measures, text
from tessera.operators.graph import connected_components
from tessera.operators.keys import rows_strictly_before, surrogate_keys
from tessera.operators.versions import end_from_next_start, keep_latest, rank_by_recency, with_next_start
from tessera.plans import gold, silver
from tessera.schemas import BRONZE

D = dt.date


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {type_name}")


def test_decode_codes(spark):
    df = one_col(spark, [" s ", "M", "Single", "", None])
    got = [r[0] for r in df.select(text.decode_codes("c", silver.MARITAL_STATUS)).collect()]
    assert got == ["Single", "Married", "N/A", "N/A", "N/A"]


def test_decode_synonyms(spark):
    df = one_col(spark, [" female", "m", "U", None, "MALE\t"])
    got = [r[0] for r in df.select(text.decode_synonyms("c", silver.GENDER_SPELLINGS)).collect()]
    # A tab is not a space: "MALE\t" stays unrecognised.
    assert got == ["Female", "Male", "N/A", "N/A", "N/A"]


def test_recode_passthrough(spark):
    from tessera.plans.checks import GENDER_PASSTHROUGH

    df = one_col(spark, ["", "F", "f", "M ", None])
    got = [r[0] for r in df.select(text.recode_passthrough("c", GENDER_PASSTHROUGH)).collect()]
    assert got == [None, "Female", "f", "M ", None]


def test_standardize_country(spark):
    df = one_col(spark, ["DE", "USA", "US ", "de", "", " ", None, "germany"])
    got = [r[0] for r in df.select(text.standardize_country("c", silver.COUNTRY_ALIASES)).collect()]
    assert got == ["Germany", "United States", "US", "de", "N/A", "", "N/A", "germany"]


def test_split_composite_key(spark):
    df = one_col(spark, ["AA-BB-CC-1", "A-B", None])
    got = df.select(text.key_prefix("c", 5), text.key_suffix("c", 7)).collect()
    assert [tuple(r) for r in got] == [("AA_BB", "CC-1"), ("A_B", ""), (None, None)]


def test_strip_prefix_and_separators(spark):
    df = one_col(spark, ["NASCU1", "nasCU1", "NASNAS1", "NAS", None])
    assert [r[0] for r in df.select(text.strip_prefix("c", "NAS")).collect()] == ["CU1", "nasCU1", "NAS1", "", None]
    df = one_col(spark, ["CU-0-1", None])
    assert [r[0] for r in df.select(text.strip_separators("c")).collect()] == ["CU01", None]


def test_trim_spaces_keeps_other_white_space(spark):
    df = one_col(spark, ["  a b  ", "\ta\t", " a ", None])
    got = [r[0] for r in df.select(text.trim_spaces("c")).collect()]
    assert got == ["a b", "\ta\t", " a ", None]
    flags = [r[0] for r in df.select(text.is_untrimmed("c")).collect()]
    assert flags == [True, False, False, False]


def test_int_to_date(spark):
    df = one_col(spark, [20240229, 0, -2024022, 1234, 202402290, 20230231, None], "int")
    got = [r[0] for r in df.select(dates.int_to_date("c")).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None, None, None]


def test_int_to_date_strict_fails_on_impossible_date(spark):
    df = one_col(spark, [20240229, 20230231], "int")
    with pytest.raises(Exception):
        df.select(dates.int_to_date_strict("c")).collect()
    ok = one_col(spark, [20240229, 0, 1234], "int").select(dates.int_to_date_strict("c")).collect()
    assert [r[0] for r in ok] == [D(2024, 2, 29), None, None]


def test_null_after(spark):
    df = one_col(spark, [D(2026, 1, 2), D(2026, 1, 1), D(1910, 1, 1)], "date")
    got = [r[0] for r in df.select(dates.null_after("c", dt.datetime(2026, 1, 1))).collect()]
    assert got == [None, D(2026, 1, 1), D(1910, 1, 1)]


REPAIRS = [
    # amount, qty, price -> new amount, new price
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (20, 2, -10, 20, 10),
    (25, 2, -10, 20, 12),
    (7, 2, None, 7, 3),
    (-7, 2, None, None, -3),
    (20, 2, 0, 0, 10),
    (None, 2, -10, 20, None),
    (20, 0, None, 20, None),
    (20, 0, 10, 0, 10),
    (20, None, 10, 20, 10),
    (None, 2, None, None, None),
]


def test_amounts_beyond_32_bits_become_null(spark):
    # Made-up measures whose products need more than 32 bits.
    df = spark.createDataFrame([(5, 2_000_000_000, 3), (2_000_000_000, 2, 5)], "a int, q int, p int")
    got = df.select(
        measures.repair_amount("a", "q", "p"), measures.amounts_disagree("a", "q", "p"),
        measures.amounts_disagree_as_written("a", "q", "p"),
    ).collect()
    assert [tuple(r) for r in got] == [(None, True, True), (10, True, True)]


def test_amount_and_price_repair_read_raw_values(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "a int, q int, p int")
    got = df.select(measures.repair_amount("a", "q", "p"), measures.repair_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [r[3:] for r in REPAIRS]


def test_consistency_check_equations(spark):
    df = spark.createDataFrame([(20, 2, 10)], "a int, q int, p int")
    assert df.select(measures.amounts_disagree("a", "q", "p")).first()[0] is False
    assert df.select(measures.amounts_disagree_as_written("a", "q", "p")).first()[0] is True


def test_keep_latest_prefers_null_date_and_ignores_order(spark):
    rows = [(1, D(2020, 1, 1), "jan"), (1, D(2020, 2, 1), "feb"), (1, None, "undated"),
            (2, D(2020, 1, 1), "a"), (2, D(2020, 1, 1), "b"), (None, None, "x"), (None, None, "y")]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, d date, v string").repartition(4)
    got = {r["k"]: r["v"] for r in keep_latest(df, ["k"], "d").collect()}
    assert got[1] == "undated"
    assert got[2] == "b"
    assert got[None] in ("x", "y")


def test_rank_by_recency_rank_one_is_kept_row(spark):
    rows = [(1, D(2020, 1, 1), "jan"), (1, D(2020, 2, 1), "feb"), (1, None, "undated"),
            (2, D(2020, 1, 1), "a"), (2, D(2020, 1, 1), "b")]
    df = spark.createDataFrame(rows, "k long, d date, v string")
    ranked = rank_by_recency(df, ["k"], "d")
    firsts = {r["k"]: r["v"] for r in ranked.where("flag_last = 1").collect()}
    kept = {r["k"]: r["v"] for r in keep_latest(df, ["k"], "d").collect()}
    assert firsts == kept
    assert ranked.count() == 5


def test_silver_customers_drops_null_ids(spark):
    # Made-up customer rows.
    rows = [(None, "K1", " Ann ", "Lee", "s", "f", D(2020, 1, 1)), (None, "K2", "Bo", "Li", "M", "M", None),
            (7, "K7", "Cy", " Ng ", "x", None, None)]
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    out = silver.clean_customers(df).collect()
    assert [(r.cst_id, r.cst_lastname, r.cst_marital_status, r.cst_gndr) for r in out] == [(7, "Ng", "N/A", "N/A")]


def test_end_dates_from_next_start(spark):
    rows = [("A", 1, D(2020, 1, 1)), ("A", 2, D(2020, 3, 1)),
            ("B", 3, D(2020, 1, 1)), ("B", 4, D(2020, 1, 1)),
            ("C", 5, D(2020, 1, 1)), ("C", 6, None)]
    df = spark.createDataFrame(rows, "k string, id long, s date")
    dated = with_next_start(df, ["k"], "s", ["id"])
    got = {r["id"]: r["e"] for r in dated.select("id", end_from_next_start().alias("e")).collect()}
    assert got == {1: D(2020, 2, 29), 2: None, 3: D(2019, 12, 31), 4: None, 5: None, 6: None}


def _raw_products(spark, rows):
    return spark.createDataFrame(
        rows, "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
              "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")


def test_end_dates_partition_by_full_raw_key(spark):
    # Two raw keys share the short product number X; both stay current, so a
    # sale of X matches both and becomes two fact rows.
    t = dt.datetime
    prd = _raw_products(spark, [(1, "AA-AA-X", "n", 1, "M", t(2020, 1, 1), None),
                                (2, "BB-BB-X", "n", 1, "R", t(2021, 1, 1), None)])
    sp = silver.clean_products(prd)
    assert sp.where("prd_end_dt IS NULL").count() == 2
    cats = spark.createDataFrame([("AA_AA", "c", "s", "Yes")], "id string, cat string, subcat string, maintenance string")
    dp = gold.build_dim_products(sp, silver.clean_categories(cats))
    sales = spark.createDataFrame(
        [("SO1", "X", 1, 20200101, 20200106, 20200115, 10, 1, 10)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    cust = spark.createDataFrame([], "customer_key long, customer_id long")
    fact = gold.build_fact_sales(silver.clean_sales(sales), dp, cust)
    assert fact.count() == 2
    assert fact.where("customer_key IS NULL").count() == 2


def test_ship_and_due_dates_bind_by_name(spark):
    sales = spark.createDataFrame(
        [("SO1", "X", 1, 20200101, 20200106, 20200115, 10, 1, 10)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    r = silver.clean_sales(sales).first()
    assert (r.sls_ship_dt, r.sls_due_dt) == (D(2020, 1, 6), D(2020, 1, 15))
    w = silver.clean_sales(sales, as_written=True).first()
    assert (w.sls_ship_dt, w.sls_due_dt) == (D(2020, 1, 15), D(2020, 1, 6))


def _customer_inputs(spark):
    # Made-up customer, demographic and location rows.
    cust = spark.createDataFrame(
        [(1, "CU1", "A", "B", "S", "N/A", D(2020, 1, 1), None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz")
    demo = spark.createDataFrame(
        [("CU1", D(1990, 5, 1), "Female", None), ("CU1", D(1991, 5, 1), "Female", None)],
        "cid string, bdate date, gen string, dwh_create_date timestamp_ntz")
    loc = spark.createDataFrame([("CU2", "DE", None)], "cid string, cntry string, dwh_create_date timestamp_ntz")
    return cust, demo, loc


def test_dim_customers_gender_fallback_and_fanout(spark):
    cust, demo, loc = _customer_inputs(spark)
    dim = gold.build_dim_customers(cust, demo, loc).orderBy("customer_key").collect()
    assert [r.customer_key for r in dim] == [1, 2]
    assert {r.gender for r in dim} == {"Female"}
    assert all(r.country is None for r in dim)
    written = gold.build_dim_customers(cust, demo, loc, as_written=True).collect()
    assert {r.gender for r in written} == {"N/A"}


@pytest.mark.parametrize("n, buckets", [(1, 8), (37, 8), (5000, 8), (5000, 64)])
def test_surrogate_keys_equal_global_row_number(spark, n, buckets):
    rng = random.Random(n)
    rows = [(rng.choice([None, *range(50)]), rng.choice([None, "a", "b", "c"]), i) for i in range(n)]
    df = spark.createDataFrame(rows, "x int, y string, id long").repartition(7)
    keyed = surrogate_keys(df, ["x", "y", "id"], "k", partitions=buckets)
    w = Window.orderBy(F.col("x").asc_nulls_last(), F.col("y").asc_nulls_last(), F.col("id").asc_nulls_last())
    want = df.withColumn("k", F.row_number().over(w).cast("long"))
    assert {r.id: r.k for r in keyed.collect()} == {r.id: r.k for r in want.collect()}
    ks = sorted(r.k for r in keyed.select("k").collect())
    assert ks == list(range(1, n + 1))


@pytest.mark.parametrize("buckets", [1, 6])
def test_rows_strictly_before_brute_force(spark, buckets):
    rng = random.Random(5)
    vals = [rng.choice([None, *range(-20, 40)]) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v int")
    ranked = rows_strictly_before(df, "v", "before", partitions=buckets)
    got = {r.id: r.before for r in ranked.collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        assert got[i] == (None if v is None else sum(1 for u in present if u < v))


def test_connected_components_brute_force(spark):
    rng = random.Random(9)
    # Made-up links between ids and shared keys, with NULLs and chains.
    edges = [(rng.randrange(300), rng.choice([None, *[f"k{j}" for j in range(260)]])) for _ in range(500)]
    edges += [(1000 + i, f"chain{i}") for i in range(20)] + [(1001 + i, f"chain{i}") for i in range(20)]
    df = spark.createDataFrame(edges, "node long, link string")
    got = {r.node: r.component for r in connected_components(df, "node", "link").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of = {}
    for node, link in edges:
        find(("n", node))
        if link is not None:
            if link in first_of:
                a, b = find(("n", node)), find(("n", first_of[link]))
                parent[max(a, b)] = min(a, b)
            else:
                first_of[link] = node
    groups = {}
    for node, _ in edges:
        groups.setdefault(find(("n", node)), set()).add(node)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want
    assert got[1019] == 1000


def test_connected_components_long_chain(spark):
    # A chain of 400 ids, each sharing a made-up key with the next, shuffled.
    n = 400
    edges = [(i, f"c{i}") for i in range(n)] + [(i + 1, f"c{i}") for i in range(n - 1)]
    random.Random(4).shuffle(edges)
    df = spark.createDataFrame(edges, "node long, link string").repartition(6)
    got = {r.node: r.component for r in connected_components(df, "node", "link").collect()}
    assert got == {i: 0 for i in range(n)}


def test_relational_helpers(spark):
    from tessera.operators import relational as R

    df = spark.createDataFrame([(1, "a"), (2, None), (None, "c"), (2, "d")], "k long, v string")
    assert sorted(r.k for r in R.filter_key(df, "k", 2).collect()) == [2, 2]
    assert R.filter_in_list(df, "k", [1, 2]).count() == 3
    assert R.drop_null_keys(df, ["k"]).count() == 3
    assert R.current_versions(df, "v").count() == 1
    assert sorted(map(str, (r.k for r in R.distinct_values(df, "k").collect()))) == ["1", "2", "None"]
    assert R.project_rename(df, {"v": "value", "k": "key"}).columns == ["value", "key"]
    assert [r.k for r in R.sort_rows(df, "k").collect()] == [None, 2, 2, 1]
    assert R.preview_rows(df, 2).count() == 2
    stamped = R.audit_stamp(df, dt.datetime(2026, 1, 1)).select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamped] == [dt.datetime(2026, 1, 1)]


@pytest.mark.parametrize("split", [False, True])
def test_left_lookup_with_hot_and_null_keys(spark, split):
    from tessera.operators.lookup import hot_key_values, left_lookup

    rng = random.Random(11)
    # Made-up lines: one key holds half of them, a fifth have no key.
    keys = [rng.choice(["HOT"] * 50 + [None] * 20 + [f"K{i}" for i in range(30)]) for _ in range(5000)]
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string").repartition(4)
    right = spark.createDataFrame(
        [("HOT", 1), ("HOT", 2), ("K1", 3), ("K2", 4), (None, 5), ("NEVER", 6)], "rk string, v int"
    )
    hot = hot_key_values(left, ["k"])["k"] if split else None
    got = left_lookup(left, right, "k", "rk", ["v"], hot_keys=hot)
    want = left.join(right, left["k"] == right["rk"], "left").select("id", "k", "v")
    assert sorted(map(tuple, got.select("id", "k", "v").fillna(-1, ["v"]).collect())) == sorted(
        map(tuple, want.fillna(-1, ["v"]).collect())
    )
    if split:
        assert "HOT" in hot


@pytest.mark.parametrize("most", [6, 5])
def test_left_lookup_in_a_small_table_leaves_rows_in_place(spark, most):
    from tessera.operators.lookup import left_lookup

    # Made-up rows with missing and repeated keys. The table has six rows.
    left = spark.createDataFrame([(1, "A"), (2, "A"), (3, None), (4, "Z"), (5, "B")], "id long, k string")
    right = spark.createDataFrame(
        [("A", 1), ("A", 2), ("B", 3), (None, 4), ("C", 5), ("D", 6)], "rk string, v int"
    )
    got = left_lookup(left, right, "k", "rk", ["v"], hot_keys=["A"], broadcast_rows=most)
    assert got.columns == ["id", "k", "v"]
    assert sorted(got.fillna(-1, ["v"]).select("id", "v").collect()) == [
        (1, 1), (1, 2), (2, 1), (2, 2), (3, -1), (4, -1), (5, 3)
    ]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in plan) == (most == 6)
