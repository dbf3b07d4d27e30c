"""Business reports over the cleansed sales and the gold star schema.

Aggregations are written so that hot keys (one wholesale customer, a few
best-selling products) are reduced by partial aggregation before any shuffle,
and per-customer or per-product facts are aggregated before they are joined
back. Top-k reports use ordered limits rather than a global window. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables and the
stored gold tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import dates
from tessera.operators.keys import rows_strictly_before
from tessera.operators.lookup import broadcast_if_small, left_lookup
from tessera.operators.grouped import Asc, with_neighbour_value, with_position
from tessera.operators.versions import version_order, with_previous_value
from tessera.plans import gold, silver
from tessera.schemas import DEFAULT_AS_OF
from tessera.session import materialize
from tessera.sources.tables import read_bronze

AS_OF_DATE = DEFAULT_AS_OF.date()
TOP_CUSTOMERS = 100
TOP_PRODUCTS_PER_CATEGORY = 10
PAIR_MIN_ORDERS = 5
TYPICAL_PRICE_BROADCAST_ROWS = 1_000_000

_G = silver.silver_ctes


def order_key(c: str = "sls_ord_num"):
    """Order numbers compared space-trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c)))


_ORDER_KEY_SQL = "upper(trim(sls_ord_num, ' '))"


# -- orders -------------------------------------------------------------------
def build_order_summary(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy(order_key().alias("order_number"))
        .agg(
            F.min("sls_cust_id").alias("customer_id"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
            F.sum("sls_sales").cast("bigint").alias("total_sales"),
            F.min("sls_order_dt").alias("order_date"),
            F.max("sls_ship_dt").alias("last_ship_date"),
        )
    )


def order_summary(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed order lines rolled up to one row per order."""
    return build_order_summary(silver.silver_sales(spark, source_dir, as_of))


_ORDER_SUMMARY_BODY = f"""
SELECT {_ORDER_KEY_SQL} AS order_number, min(sls_cust_id) AS customer_id, count(*) AS line_count,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY 1
"""
ORDER_SUMMARY_SQL = f"WITH silver_sales AS ({silver.SILVER_SALES_SQL})\n{_ORDER_SUMMARY_BODY}"


def basket_size_distribution(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many orders have one line, two lines, and so on, with each size's share."""
    sizes = (
        order_summary(spark, source_dir, as_of)
        .groupBy(F.col("line_count").alias("lines_per_order"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    # One row per distinct basket size: the total is taken over a handful of rows.
    total = F.sum("orders").over(Window.partitionBy())
    return sizes.select("lines_per_order", "orders", (F.col("orders") / total).alias("share"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}), os AS ({_ORDER_SUMMARY_BODY})
SELECT line_count AS lines_per_order, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM os GROUP BY line_count
"""


def shipping_lead_times(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per order month: lines shipped, order-to-ship days and late shipments."""
    s = silver.silver_sales(spark, source_dir, as_of).where(F.col("sls_order_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    both = F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull()
    late = both & (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    agg = s.groupBy(dates.month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("sls_ship_dt").alias("shipped_lines"),
        F.avg(days).alias("avg_ship_days"),
        F.max(days).cast("int").alias("max_ship_days"),
        F.count_if(late).alias("late_lines"),
        F.count_if(both).alias("_both"),
    )
    return agg.select(
        "order_month", "lines", "shipped_lines", "avg_ship_days", "max_ship_days", "late_lines",
        F.when(F.col("_both") > 0, F.col("late_lines") / F.col("_both")).alias("late_share"),
    )


SHIPPING_LEAD_TIMES_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL})
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       count(sls_ship_dt) AS shipped_lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       CASE WHEN count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE sls_ship_dt > sls_due_dt))
                 / count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) END AS late_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""


# -- customers ------------------------------------------------------------------
def customer_lifetime_summary(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per buying customer: first and last order, orders, lines, revenue, order value."""
    s = silver.silver_sales(spark, source_dir, as_of).where(F.col("sls_cust_id").isNotNull())
    agg = s.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct(order_key()).alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue"),
    )
    return agg.withColumn(
        "avg_order_value", F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders"))
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL})
SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
       count(DISTINCT {_ORDER_KEY_SQL}) AS orders, count(*) AS lines,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
       CASE WHEN count(DISTINCT {_ORDER_KEY_SQL}) > 0
            THEN coalesce(sum(sls_sales), 0) / count(DISTINCT {_ORDER_KEY_SQL}) END AS avg_order_value
FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
"""


def _buying(s: DataFrame) -> DataFrame:
    return s.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())


def new_vs_returning_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per month: ordering customers, of which new and returning."""
    s = _buying(silver.silver_sales(spark, source_dir, as_of))
    active = s.select("sls_cust_id", dates.month_start("sls_order_dt").alias("order_month")).distinct()
    first = active.groupBy("sls_cust_id").agg(F.min("order_month").alias("_first"))
    j = active.join(first, "sls_cust_id")
    return (
        j.groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("order_month") == F.col("_first")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
    )


_ACTIVE_MONTHS_SQL = """
active AS (SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m
           FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
first AS (SELECT sls_cust_id, min(m) AS f FROM active GROUP BY sls_cust_id)
"""
NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}), {_ACTIVE_MONTHS_SQL}
SELECT m AS order_month, count(*) AS active_customers, count(*) FILTER (WHERE m = f) AS new_customers,
       count(*) - count(*) FILTER (WHERE m = f) AS returning_customers
FROM active JOIN first USING (sls_cust_id) GROUP BY m
"""


def monthly_cohort_retention(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers of each first-order month cohort ordering again k months later."""
    s = _buying(silver.silver_sales(spark, source_dir, as_of))
    active = s.select("sls_cust_id", dates.month_start("sls_order_dt").alias("m")).distinct()
    first = active.groupBy("sls_cust_id").agg(F.min("m").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(first, "sls_cust_id")
    counts = j.groupBy(
        "cohort_month", dates.months_between_starts("m", "cohort_month").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}), {_ACTIVE_MONTHS_SQL},
sizes AS (SELECT f, count(*) AS cohort_size FROM first GROUP BY f)
SELECT a.f AS cohort_month,
       CAST((year(a.m) - year(a.f)) * 12 + month(a.m) - month(a.f) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       count(*) / any_value(s.cohort_size) AS retention
FROM (SELECT * FROM active JOIN first USING (sls_cust_id)) a JOIN sizes s ON a.f = s.f
GROUP BY 1, 2
"""


def repeat_purchase_gaps(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gaps in days between consecutive order days of repeat customers.

    Lines are first reduced to distinct (customer, day) pairs, so a customer
    with very many lines contributes at most one row per calendar day.
    """
    s = _buying(silver.silver_sales(spark, source_dir, as_of))
    days = s.select("sls_cust_id", "sls_order_dt").distinct()
    prev = with_neighbour_value(days, ["sls_cust_id"], [Asc("sls_order_dt")], "sls_order_dt", "_prev", step=-1)
    gaps = prev.withColumn("_gap", F.datediff("sls_order_dt", "_prev"))
    return (
        gaps.groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.avg("_gap").alias("avg_gap_days"),
            F.min("_gap").cast("int").alias("min_gap_days"),
            F.max("_gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("order_days") >= 2)
    )


REPEAT_PURCHASE_GAPS_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}),
d AS (SELECT DISTINCT sls_cust_id, sls_order_dt FROM silver_sales
      WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
g AS (SELECT sls_cust_id, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap
      FROM d)
SELECT sls_cust_id AS customer_id, count(*) AS order_days, avg(gap) AS avg_gap_days,
       CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY sls_cust_id HAVING count(*) >= 2
"""


def rfm_measures(sales: DataFrame, as_of_date: dt.date = AS_OF_DATE) -> DataFrame:
    """Per buying customer: days since the last order, distinct orders, total spend."""
    return _buying(sales).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.datediff(F.lit(as_of_date), F.max("sls_order_dt")).cast("int").alias("recency_days"),
        F.count_distinct(order_key()).alias("frequency"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("monetary"),
    )


def build_rfm(sales: DataFrame, as_of_date: dt.date = AS_OF_DATE) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, scored 1 to 5.

    A customer's rank on a measure is one plus the number of customers that
    are strictly worse; ranks come from a distributed prefix count over the
    measure's value histogram, never from one global window.
    """
    per = rfm_measures(sales, as_of_date)
    per = materialize(per, "rfm-measures")
    n = per.count()
    scored = per.withColumn("_neg_recency", -F.col("recency_days"))
    # Worse recency is a larger number of days: rank on the negated value.
    scored = rows_strictly_before(scored, "_neg_recency", "_r_before")
    scored = rows_strictly_before(scored, "frequency", "_f_before")
    scored = rows_strictly_before(scored, "monetary", "_m_before")

    def score(before):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(before) / F.lit(n))).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_r_before").alias("r_score"),
        score("_f_before").alias("f_score"),
        score("_m_before").alias("m_score"),
    ).withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score"))


def rfm_scores(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every buying customer."""
    return build_rfm(silver.silver_sales(spark, source_dir, as_of), as_of.date())


RFM_SCORES_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}),
per AS (SELECT sls_cust_id AS customer_id,
               CAST(DATE '2026-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
               count(DISTINCT {_ORDER_KEY_SQL}) AS frequency,
               CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS monetary
        FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC) AS rr,
             rank() OVER (ORDER BY frequency ASC) AS fr,
             rank() OVER (ORDER BY monetary ASC) AS mr FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS VARCHAR) AS rfm_code
FROM r
"""


# -- star-schema reports --------------------------------------------------------
def build_monthly_sales_by_category(star: gold.StarSchema) -> DataFrame:
    f = star.fact(products=["category"]).where(F.col("order_date").isNotNull())
    return f.groupBy(dates.month_start("order_date").alias("order_month"), "category").agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
    )


def monthly_sales_by_category(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue, quantity, lines and orders per product category."""
    return build_monthly_sales_by_category(gold.star_schema(spark, source_dir, as_of))


_MONTHLY_BODY = """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, p.category,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       count(*) AS lines, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""
MONTHLY_SALES_BY_CATEGORY_SQL = f"WITH {_G()}\n{_MONTHLY_BODY}"


def sales_by_country_year(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Yearly revenue, buying customers and lines per customer country."""
    star = gold.star_schema(spark, source_dir, as_of)
    f = star.fact(customers=["country", "customer_id"]).where(F.col("order_date").isNotNull())
    return f.groupBy(F.year("order_date").cast("int").alias("order_year"), "country").agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


SALES_BY_COUNTRY_YEAR_SQL = f"""
WITH {_G()}
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, count(DISTINCT c.customer_id) AS customers,
       count(*) AS lines
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""


def top_customers_by_revenue(
    spark: SparkSession, source_dir: str, k: int = TOP_CUSTOMERS, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The ``k`` customers with the highest revenue, with their order counts."""
    star = gold.star_schema(spark, source_dir, as_of)
    f = star.fact(customers=["customer_id"]).where(F.col("customer_key").isNotNull())
    per = f.groupBy("customer_id").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
    )
    # An ordered limit keeps k rows per task before merging; the rank is then
    # numbered over at most k rows.
    top = per.orderBy(F.col("revenue").desc(), F.col("customer_id").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "revenue", "orders")


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {_G()},
per AS (SELECT c.customer_id, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
               count(DISTINCT f.order_number) AS orders
        FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.customer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank, *
      FROM per)
SELECT rank, customer_id, revenue, orders FROM r WHERE rank <= 100
"""


def top_products_by_revenue(
    spark: SparkSession, source_dir: str, k: int = TOP_PRODUCTS_PER_CATEGORY, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category.

    The per-category rank filter is planned as a group limit that keeps only
    the top rows of each category in every task before the shuffle.
    """
    star = gold.star_schema(spark, source_dir, as_of)
    f = star.fact(products=["category", "product_number"]).where(F.col("product_key").isNotNull())
    per = f.groupBy("category", "product_number").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue")
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_number").asc_nulls_last())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "product_number", "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {_G()},
per AS (SELECT p.category, p.product_number, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
        FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category
                     ORDER BY revenue DESC, product_number ASC NULLS LAST) AS INTEGER) AS rank FROM per)
SELECT category, rank, product_number, revenue FROM r WHERE rank <= 10
"""


def running_revenue_by_category(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly category revenue, zero-filled, with running total and 3-month average."""
    monthly = build_monthly_sales_by_category(gold.star_schema(spark, source_dir, as_of)).select(
        "category", "order_month", F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue")
    )
    monthly = monthly.groupBy("category", "order_month").agg(F.sum("revenue").alias("revenue"))
    spans = monthly.groupBy("category").agg(F.min("order_month").alias("_lo"), F.max("order_month").alias("_hi"))
    calendar = spans.select(
        F.col("category").alias("_cat"),
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    )
    filled = calendar.join(
        monthly,
        calendar["_cat"].eqNullSafe(monthly["category"]) & (calendar["_month"] == monthly["order_month"]),
        "left",
    ).select(
        F.col("_cat").alias("category"),
        F.col("_month").alias("order_month"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
    )
    w = Window.partitionBy("category").orderBy("order_month")
    return filled.select(
        "category", "order_month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_revenue"),
        F.avg("revenue").over(w.rowsBetween(-2, 0)).alias("moving_avg_3m"),
    )


RUNNING_REVENUE_BY_CATEGORY_SQL = f"""
WITH {_G()}, m AS ({_MONTHLY_BODY}),
mm AS (SELECT category, order_month, sum(coalesce(revenue, 0)) AS revenue FROM m GROUP BY 1, 2),
spans AS (SELECT category, min(order_month) AS lo, max(order_month) AS hi FROM mm GROUP BY 1),
cal AS (SELECT category, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS order_month FROM spans),
filled AS (SELECT c.category, c.order_month, CAST(coalesce(mm.revenue, 0) AS BIGINT) AS revenue
           FROM cal c LEFT JOIN mm ON c.category IS NOT DISTINCT FROM mm.category AND c.order_month = mm.order_month)
SELECT category, order_month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY category ORDER BY order_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue,
       avg(revenue) OVER (PARTITION BY category ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_avg_3m
FROM filled
"""


def category_year_over_year(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Yearly revenue per category beside the previous calendar year's, with growth."""
    star = gold.star_schema(spark, source_dir, as_of)
    f = star.fact(products=["category"]).where(F.col("order_date").isNotNull())
    yearly = f.groupBy("category", F.year("order_date").cast("int").alias("order_year")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue")
    )
    prev = yearly.select(
        F.col("category").alias("_pc"), (F.col("order_year") + 1).alias("_py"), F.col("revenue").alias("prev_revenue")
    )
    j = yearly.join(
        prev, yearly["category"].eqNullSafe(prev["_pc"]) & (yearly["order_year"] == prev["_py"]), "left"
    )
    return j.select(
        "category", "order_year", "revenue", "prev_revenue",
        F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).alias("growth"),
    )


CATEGORY_YEAR_OVER_YEAR_SQL = f"""
WITH {_G()},
y AS (SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
             CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue != 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND a.order_year = b.order_year + 1
"""


def sales_rollup_cube(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue by category and country with subtotals and a grand total."""
    star = gold.star_schema(spark, source_dir, as_of)
    # Summed per category and country first: the cube then repeats a few rows, not every line.
    pairs = star.fact(products=["category"], customers=["country"]).groupBy("category", "country").agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    return pairs.cube("category", "country").agg(
        (F.grouping("category") == 1).alias("category_total"),
        (F.grouping("country") == 1).alias("country_total"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
    ).select("category", "country", "category_total", "country_total", "revenue", "lines")


SALES_ROLLUP_CUBE_SQL = f"""
WITH {_G()}
SELECT p.category, c.country, grouping(p.category) = 1 AS category_total, grouping(c.country) = 1 AS country_total,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, count(*) AS lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY CUBE (p.category, c.country)
"""


def margin_by_product_line(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Yearly revenue, cost and gross margin per product line at current cost.

    Cost and margin cover the lines whose amount, quantity and cost are all
    known; a group without such lines has cost and margin 0 and no margin
    percentage.
    """
    star = gold.star_schema(spark, source_dir, as_of)
    f = star.fact(products=["product_line", "cost"]).where(F.col("order_date").isNotNull())
    costed = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull() & F.col("cost").isNotNull()
    agg = f.groupBy("product_line", F.year("order_date").cast("int").alias("order_year")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("quantity").cast("bigint") * F.col("cost"))), F.lit(0))
        .cast("bigint").alias("cost_total"),
        F.coalesce(F.sum(F.when(costed, F.col("sales_amount"))), F.lit(0)).cast("bigint").alias("_costed_revenue"),
    )
    margin = F.col("_costed_revenue") - F.col("cost_total")
    return agg.select(
        "product_line", "order_year", "revenue", "cost_total", margin.cast("bigint").alias("margin"),
        F.when(F.col("_costed_revenue") != 0, margin / F.col("_costed_revenue")).alias("margin_pct"),
    )


MARGIN_BY_PRODUCT_LINE_SQL = f"""
WITH {_G()},
j AS (SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year, f.sales_amount, f.quantity, p.cost,
             f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL AND p.cost IS NOT NULL AS costed
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE f.order_date IS NOT NULL),
a AS (SELECT product_line, order_year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
             CAST(coalesce(sum(CASE WHEN costed THEN CAST(quantity AS BIGINT) * cost END), 0) AS BIGINT) AS cost_total,
             CAST(coalesce(sum(CASE WHEN costed THEN sales_amount END), 0) AS BIGINT) AS cr
      FROM j GROUP BY 1, 2)
SELECT product_line, order_year, revenue, cost_total, cr - cost_total AS margin,
       CASE WHEN cr != 0 THEN (cr - cost_total) / cr END AS margin_pct
FROM a
"""

# Age bands of the customer report: (label, lowest age, highest age).
AGE_BANDS = [
    ("under 25", None, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65 and over", 65, None),
]


def _age_band(age):
    expr = F.when(age.isNull(), F.lit("unknown"))
    for label, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def _revenue_per_customer_key(star: gold.StarSchema) -> DataFrame:
    # Fact revenue is summed per customer key first (partial aggregation
    # absorbs a customer with a large share of lines) and then joined.
    return (
        star.fact().where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").alias("_rev"))
    )


def customer_age_bands(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers and revenue per age band, ages taken at the load date."""
    star = gold.star_schema(spark, source_dir, as_of)
    dims = star.dim_customers.withColumn(
        "age_band", _age_band(dates.whole_years_between("birthdate", F.lit(as_of.date())))
    )
    j = dims.join(_revenue_per_customer_key(star), "customer_key", "left")
    return j.groupBy("age_band").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("bigint").alias("revenue"),
    )


CUSTOMER_AGE_BANDS_SQL = f"""
WITH {_G()},
d AS (SELECT *, CASE WHEN birthdate IS NULL THEN NULL
                     ELSE CAST(date_diff('year', birthdate, DATE '2026-01-01')
                          - CASE WHEN (month(DATE '2026-01-01'), day(DATE '2026-01-01'))
                                      < (month(birthdate), day(birthdate)) THEN 1 ELSE 0 END AS INTEGER) END AS age
      FROM dim_customers),
b AS (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 24 THEN 'under 25'
                     WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
                     WHEN age <= 64 THEN '55-64' ELSE '65 and over' END AS age_band FROM d),
r AS (SELECT customer_key, sum(sales_amount) AS rev FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT age_band, count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(r.rev), 0) AS BIGINT) AS revenue
FROM b LEFT JOIN r USING (customer_key) GROUP BY age_band
"""


def demographic_revenue_mix(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue by gender and marital status, with each group's share of the total."""
    star = gold.star_schema(spark, source_dir, as_of)
    j = star.dim_customers.join(_revenue_per_customer_key(star), "customer_key", "left")
    groups = j.groupBy("gender", "marital_status").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("bigint").alias("revenue"),
    )
    # One row per (gender, marital status) pair: the total spans a few rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return groups.withColumn("revenue_share", F.when(total != 0, F.col("revenue") / total))


DEMOGRAPHIC_REVENUE_MIX_SQL = f"""
WITH {_G()},
r AS (SELECT customer_key, sum(sales_amount) AS rev FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1),
g AS (SELECT gender, marital_status, count(DISTINCT customer_id) AS customers,
             CAST(coalesce(sum(r.rev), 0) AS BIGINT) AS revenue
      FROM dim_customers LEFT JOIN r USING (customer_key) GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER () != 0 THEN revenue / sum(revenue) OVER () END AS revenue_share FROM g
"""


# -- products -------------------------------------------------------------------
def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost change from each product version to the next."""
    prd = read_bronze(spark, source_dir, "crm_prd_info").withColumn(
        "_cost", F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int")
    )
    order = version_order("prd_start_dt", silver.PRODUCT_VERSION_TIEBREAK)
    numbered = with_position(prd, ["prd_key"], order, "_pos")
    with_prev = with_previous_value(
        numbered, ["prd_key"], "prd_start_dt", silver.PRODUCT_VERSION_TIEBREAK, "_cost", "prev_cost"
    )
    v = with_prev.where(F.col("_pos") > 1).select(
        F.substring("prd_key", 7, 2147483647).alias("_short"),
        "prd_id",
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_cost").alias("cost"),
        "prev_cost",
    )
    change = F.col("cost") - F.col("prev_cost")
    return v.select(
        F.col("_short").alias("prd_key"), "prd_id", "prd_start_dt", "cost", "prev_cost",
        change.cast("int").alias("change"),
        F.when(F.col("prev_cost") != 0, change / F.col("prev_cost")).alias("change_pct"),
    )


PRODUCT_COST_CHANGES_SQL = """
WITH v AS (
  SELECT substring(prd_key, 7) AS short_key, prd_id, CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(coalesce(prd_cost, 0) AS INTEGER) AS cost,
         lag(CAST(coalesce(prd_cost, 0) AS INTEGER)) OVER w AS prev_cost,
         row_number() OVER w AS pos
  FROM crm_prd_info
  WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST,
               prd_nm ASC NULLS LAST, prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST))
SELECT short_key AS prd_key, prd_id, prd_start_dt, cost, prev_cost, CAST(cost - prev_cost AS INTEGER) AS change,
       CASE WHEN prev_cost != 0 THEN (cost - prev_cost) / prev_cost END AS change_pct
FROM v WHERE pos > 1
"""


def price_outlier_lines(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Lines whose unit price is below half or above twice the product's lower median.

    The median comes from the (product, price) histogram, reduced by partial
    aggregation, so a best-selling product never gathers its lines in one
    task; the one-row-per-product result is broadcast back when small.
    """
    s = silver.silver_sales(spark, source_dir, as_of).where(
        F.col("sls_prd_key").isNotNull() & (F.col("sls_price") > 0)
    )
    hist = s.groupBy("sls_prd_key", "sls_price").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("sls_prd_key").orderBy("sls_price")
    cum = hist.select(
        "sls_prd_key", "sls_price",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy("sls_prd_key")).alias("_n"),
    )
    typical = (
        cum.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
        .groupBy("sls_prd_key")
        .agg(F.min("sls_price").cast("int").alias("typical_price"))
    )
    typical = broadcast_if_small(typical, TYPICAL_PRICE_BROADCAST_ROWS)
    j = s.join(typical, "sls_prd_key")
    p, t = F.col("sls_price"), F.col("typical_price")
    return j.where((p * 2 < t) | (p > t * 2)).select("sls_ord_num", "sls_prd_key", "sls_price", "typical_price")


PRICE_OUTLIER_LINES_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}),
s AS (SELECT * FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_price > 0),
r AS (SELECT sls_prd_key, sls_price, row_number() OVER (PARTITION BY sls_prd_key ORDER BY sls_price) AS pos,
             count(*) OVER (PARTITION BY sls_prd_key) AS n FROM s),
t AS (SELECT sls_prd_key, CAST(min(sls_price) AS INTEGER) AS typical_price FROM r WHERE pos = CAST(ceil(n / 2) AS BIGINT)
      GROUP BY 1)
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_price, t.typical_price FROM s JOIN t USING (sls_prd_key)
WHERE s.sls_price * 2 < t.typical_price OR s.sls_price > t.typical_price * 2
"""


def product_pair_affinity(
    spark: SparkSession, source_dir: str, min_orders: int = PAIR_MIN_ORDERS, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    Orders are reduced to distinct (order, product) rows. A pair can reach
    ``min_orders`` only if both products do, so products below the threshold
    are removed before pairs are formed (exact pruning); pairs come from a
    self-join on the order key restricted to product_a < product_b.
    """
    s = silver.silver_sales(spark, source_dir, as_of).where(
        F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()
    )
    items = s.select(order_key().alias("o"), F.col("sls_prd_key").alias("p")).distinct()
    total_orders = items.select("o").distinct().count()
    support = items.groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= min_orders)
    kept = items.join(frequent.select("p"), "p", "left_semi")
    a = kept.select("o", F.col("p").alias("product_a"))
    b = kept.select("o", F.col("p").alias("product_b"))
    pairs = (
        a.join(b, "o").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    sa = frequent.select(F.col("p").alias("product_a"), F.col("n").alias("orders_a"))
    sb = frequent.select(F.col("p").alias("product_b"), F.col("n").alias("orders_b"))
    j = pairs.join(sa, "product_a").join(sb, "product_b")
    return j.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_b"),
        (F.col("orders_together") * F.lit(total_orders) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}),
i AS (SELECT DISTINCT {_ORDER_KEY_SQL} AS o, sls_prd_key AS p FROM silver_sales
      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT p, count(*) AS c FROM i GROUP BY p),
t AS (SELECT count(DISTINCT o) AS total FROM i),
pr AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together
       FROM i a JOIN i b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT pr.product_a, pr.product_b, pr.orders_together, na.c AS orders_a, nb.c AS orders_b,
       pr.orders_together / na.c AS confidence_a_b, pr.orders_together * t.total / (na.c * nb.c) AS lift
FROM pr JOIN n na ON pr.product_a = na.p JOIN n nb ON pr.product_b = nb.p, t
"""


def fact_sales_point_in_time(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each cleansed sales line matched to the product version valid on its order date."""
    s = silver.silver_sales(spark, source_dir, as_of)
    p = silver.silver_products(spark, source_dir, as_of)
    hot = gold.hot_sales_keys(s)["sls_prd_key"]
    matched = left_lookup(
        s, p, "sls_prd_key", "prd_key", ["prd_id", "prd_cost"],
        hot_keys=hot, valid_on=("sls_order_dt", "prd_start_dt", "prd_end_dt"),
        broadcast_rows=gold.BROADCAST_PRODUCTS,
    )
    return matched.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("version_cost"),
    )


FACT_SALES_POINT_IN_TIME_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}), silver_products AS ({silver.SILVER_PRODUCTS_SQL})
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, p.prd_id AS product_id, p.prd_cost AS version_cost
FROM silver_sales s LEFT JOIN silver_products p
  ON s.sls_prd_key = p.prd_key AND p.prd_start_dt IS NOT NULL AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
"""
