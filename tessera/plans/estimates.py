"""Approximate aggregates, heavy hitters, sampling and demand forecasts.

Approximations use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, the quantile summary of ``percentile_approx``), so each task keeps a
fixed-size summary per group however many rows the group has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import dates
from tessera.plans import gold, silver
from tessera.plans.reports import build_monthly_sales_by_category, build_order_summary
from tessera.schemas import DEFAULT_AS_OF
from tessera.session import materialize

DISTINCT_RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7
FORECAST_HORIZON = 3


def approx_distinct_customers_monthly(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    s = silver.silver_sales(spark, source_dir, as_of).where(F.col("sls_order_dt").isNotNull())
    return s.groupBy(dates.month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_cust_id", DISTINCT_RSD).cast("double").alias("customers_estimate"),
    )


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per year."""
    orders = build_order_summary(silver.silver_sales(spark, source_dir, as_of)).where(
        F.col("order_date").isNotNull() & F.col("total_sales").isNotNull()
    )
    q = F.percentile_approx("total_sales", QUANTILES, QUANTILE_ACCURACY)
    agg = orders.groupBy(F.year("order_date").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return agg.select(
        "order_year", "orders",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def heavy_hitter_products(
    spark: SparkSession, source_dir: str, share: float = HEAVY_HITTER_SHARE, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their counts.

    Counts are exact: per-product counting combines inside each task before
    the shuffle, so even products with a large share of the lines cost one
    row per task.
    """
    s = silver.silver_sales(spark, source_dir, as_of).where(F.col("sls_prd_key").isNotNull())
    counts = materialize(
        s.groupBy(F.col("sls_prd_key").alias("product_number")).agg(F.count(F.lit(1)).alias("lines_estimate")),
        "product-line-counts",
    )
    total = counts.agg(F.sum("lines_estimate")).first()[0] or 0
    return counts.where(F.col("lines_estimate") >= F.lit(share * total)).select(
        "product_number", "lines_estimate",
        (F.col("lines_estimate") / F.lit(total)).alias("share_estimate"),
    )


HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH silver_sales AS ({silver.SILVER_SALES_SQL}),
c AS (SELECT sls_prd_key AS product_number, count(*) AS lines_estimate FROM silver_sales
      WHERE sls_prd_key IS NOT NULL GROUP BY 1),
t AS (SELECT sum(lines_estimate) AS n FROM c)
SELECT product_number, lines_estimate, lines_estimate / t.n AS share_estimate FROM c, t
WHERE lines_estimate >= 0.01 * t.n
"""


def stratified_sales_sample(
    spark: SparkSession,
    source_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """A reproducible Bernoulli sample of cleansed sales lines within each order year.

    Each line is drawn by a hash of its values, the seed and its number among
    equal lines, so the sample depends on the data alone and not on how files
    are split. Every year is sampled at the same rate.
    """
    columns = [
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        "sls_sales", "sls_quantity", "sls_price",
    ]
    equal = silver.silver_sales(spark, source_dir, as_of).groupBy(*columns).agg(F.count("*").alias("_n"))
    lines = equal.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    draw = F.pmod(F.xxhash64(*columns, "_copy", F.lit(seed)), F.lit(1_000_000_007)) / 1_000_000_007
    return lines.where(draw < fraction).select(F.year("sls_order_dt").cast("int").alias("order_year"), *columns)


def monthly_category_series(star: gold.StarSchema) -> DataFrame:
    """Revenue per category and month, months without sales filled with zero."""
    monthly = build_monthly_sales_by_category(star).groupBy("category", "order_month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    spans = monthly.groupBy("category").agg(F.min("order_month").alias("_lo"), F.max("order_month").alias("_hi"))
    cal = spans.select(
        F.col("category").alias("_cat"),
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    )
    return cal.join(
        monthly, cal["_cat"].eqNullSafe(monthly["category"]) & (cal["_month"] == monthly["order_month"]), "left"
    ).select(
        F.col("_cat").alias("category"),
        F.col("_month").alias("order_month"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


def forecast_series(series: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Least-squares linear trend per category over all of its months.

    The fit is closed-form from per-category sums, so it is one aggregation;
    forecasts below zero are clipped to zero.
    """
    idx = (F.year("order_month") * 12 + F.month("order_month")).cast("double")
    stats = series.withColumn("_x", idx).groupBy("category").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("_x").alias("sx"), F.sum("revenue").alias("sy"),
        F.sum(F.col("_x") * F.col("revenue")).alias("sxy"), F.sum(F.col("_x") * F.col("_x")).alias("sxx"),
        F.max("order_month").alias("last_month"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = stats.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    month = F.add_months("last_month", F.col("h"))
    x = (F.year(month) * 12 + F.month(month)).cast("double")
    return ahead.select(
        "category",
        month.alias("forecast_month"),
        F.col("h").cast("int").alias("months_ahead"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x).alias("forecast_revenue"),
        F.col("n").cast("int").alias("history_months"),
        F.col("slope").alias("monthly_trend"),
    )


def category_demand_forecast(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue forecast per category for the next three months from its sales history."""
    return forecast_series(monthly_category_series(gold.star_schema(spark, source_dir, as_of)))
