"""Products that a customer may want next, learned from who bought what.

Alternating least squares describes customers and products by a few numbers each, so that
customers with similar purchases come to lie near the same products. A customer is shown the
nearest products that they haven't bought.

Only a few products are compared with each customer. Products that lie near each other form
groups, and a group is passed over when even its best corner can't beat what was found
elsewhere, so the result is the same as if all had been compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keys import surrogate_keys
from tessera.plans import gold, silver
from tessera.session import materialize

PER_CUSTOMER = 5
#: Few numbers and a strong pull to zero found most purchases that were held out.
RANK = 8
ITERATIONS = 10
REGULARIZATION = 1.0
#: How much more a repeated purchase says than a product that wasn't bought.
CONFIDENCE = 20.0
SEED = 7
#: Purchases that a block of the learning step holds, about, once there are more than ten blocks.
BLOCK_PURCHASES = 10_000_000
#: Customers and products that one task holds, at most; small tables are dealt to several tasks too.
CUSTOMERS_AT_ONCE = 50_000
PRODUCTS_AT_ONCE = 1_000_000
LEAST_CUSTOMERS = 2_000
SMALL_PARTS = 64
#: Customers that are compared with a group of products in one step.
STEP = 2_000


def purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """How often each customer ordered each product that is still sold, both numbered from 1.

    Lines are counted before anything is joined, so a wholesale customer is one row per
    product. Lines without a customer or product say nothing and are left out.
    """
    bought = sales.where("sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL").groupBy(
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_prd_key").alias("product_number")
    ).agg(F.count_distinct("sls_ord_num").alias("orders"))
    sold = products.where("product_number IS NOT NULL").select("product_number").distinct()
    bought = materialize(bought.join(sold, "product_number", "left_semi"), "purchases")
    for column, number in (("customer_id", "customer"), ("product_number", "product")):
        numbers = surrogate_keys(bought.select(column).distinct(), [column], number)
        bought = bought.join(numbers.withColumn(number, F.col(number).cast("int")), column)
    return materialize(bought, "purchases")


def fit_tastes(bought: DataFrame) -> ALSModel:
    blocks = max(10, math.ceil(bought.count() / BLOCK_PURCHASES))
    return ALS(
        userCol="customer", itemCol="product", ratingCol="orders", implicitPrefs=True, alpha=CONFIDENCE,
        rank=RANK, maxIter=ITERATIONS, regParam=REGULARIZATION, seed=SEED, numUserBlocks=blocks, numItemBlocks=blocks,
    ).fit(bought)


def _groups(points: np.ndarray) -> np.ndarray:
    """Row numbers of ``points``, a line for each group of near ones; -1 fills the last places.

    Groups are halved along their widest side until they have about as many points as there
    are groups.
    """
    groups = [np.arange(len(points))]
    while len(groups[0]) > max(32, len(groups)):
        halves = []
        for rows in groups:
            x = points[rows]
            order = np.argpartition(x[:, np.argmax(np.ptp(x, axis=0))], len(rows) // 2)
            halves += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        groups = halves
    lines = np.full((len(groups), max(map(len, groups))), -1)
    for line, rows in zip(lines, groups, strict=True):
        line[: len(rows)] = np.sort(rows)
    return lines


def best_new(
    tastes: np.ndarray, bought: list[np.ndarray], products: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each customer the ``most`` best rows of ``products`` not in ``bought``, and their scores.

    A score is the inner product of both vectors. Places that no product is left for have
    a score of minus infinity.
    """
    groups = _groups(products)
    vectors = products[groups]
    filled = (groups >= 0)[:, :, None]
    low = np.where(filled, vectors, np.inf).min(axis=1)
    high = np.where(filled, vectors, -np.inf).max(axis=1)
    scores = np.full((len(tastes), most), -np.inf, tastes.dtype)
    rows = np.full((len(tastes), most), -1)
    for start in range(0, len(tastes), STEP):
        taste, score, row = (x[start : start + STEP] for x in (tastes, scores, rows))
        known = np.sort(np.concatenate([
            i * len(products) + np.asarray(b, dtype=np.int64) for i, b in enumerate(bought[start : start + STEP])
        ] + [[np.iinfo(np.int64).max]]))
        # The most that any product of a group can score, with room for rounding.
        bound = np.maximum(taste, 0) @ high.T + np.minimum(taste, 0) @ low.T
        bound += 1e-5 * (np.abs(taste) @ np.maximum(np.abs(low), np.abs(high)).T)
        active = np.arange(len(taste))
        while len(active):
            group = bound.argmax(axis=1)
            reach = bound[np.arange(len(active)), group]
            going = (reach > -np.inf) & (reach >= score[active, -1])
            if not going.all():
                active, group, bound = active[going], group[going], bound[going]
            bound[np.arange(len(active)), group] = -np.inf
            found = np.matmul(vectors[group], taste[active][:, :, None])[:, :, 0]
            found[groups[group] < 0] = -np.inf
            i, j = np.nonzero((found > -np.inf) & (found >= score[active, -1:]))
            key = active[i] * len(products) + groups[group[i], j]
            old = known[np.searchsorted(known, key)] == key
            found[i[old], j[old]] = -np.inf
            both = np.concatenate([score[active], found], axis=1)
            top = np.argsort(-both, axis=1, kind="stable")[:, :most]
            score[active] = np.take_along_axis(both, top, axis=1)
            row[active] = np.take_along_axis(np.concatenate([row[active], groups[group]], axis=1), top, axis=1)
    return rows, scores


def recommend(bought: DataFrame, per_customer: int = PER_CUSTOMER) -> DataFrame:
    """The best products for each customer among those they haven't bought.

    Customers are dealt to parts and products to pieces. Each task compares a part with a
    piece, and the best of all pieces are kept.
    """
    nothing = "customer_id bigint, product_number string, rank int, score double"
    if bought.isEmpty():
        return bought.sparkSession.createDataFrame([], nothing)
    model = fit_tastes(bought)
    # Both are numbered from 1 without gaps.
    customers, products = bought.agg(F.max("customer"), F.max("product")).first()
    parts = max(math.ceil(customers / CUSTOMERS_AT_ONCE), min(SMALL_PARTS, math.ceil(customers / LEAST_CUSTOMERS)))
    pieces = math.ceil(products / PRODUCTS_AT_ONCE)

    def dealt(rows: DataFrame, part, piece) -> DataFrame:
        rows = rows.withColumn("part", part).withColumn("piece", piece)
        return rows.repartition(parts * pieces, "part", "piece")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tastes = bought.groupBy("customer").agg(F.first("customer_id").alias("customer_id"), F.collect_list("product").alias("bought"))
    tastes = tastes.join(model.userFactors.withColumnRenamed("id", "customer"), "customer")
    left = dealt(tastes, F.pmod("customer", F.lit(parts)), each(pieces))
    right = dealt(model.itemFactors.withColumnRenamed("id", "product"), each(parts), F.pmod("product", F.lit(pieces)))

    def compare(customers: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
        if customers.empty or products.empty:
            return pd.DataFrame({"customer_id": [], "product": [], "score": []})
        products = products.sort_values("product")
        numbers = products["product"].to_numpy()
        # A piece holds some of the products only.
        known = [np.flatnonzero(np.isin(numbers, b)) if pieces > 1 else np.searchsorted(numbers, b) for b in customers["bought"]]
        rows, scores = best_new(np.stack(customers["features"]), known, np.stack(products["features"]), per_customer)
        i, j = np.nonzero(scores > -np.inf)
        return pd.DataFrame({
            "customer_id": customers["customer_id"].to_numpy()[i], "product": numbers[rows[i, j]], "score": scores[i, j]
        })

    found = left.groupBy("part", "piece").cogroup(right.groupBy("part", "piece")).applyInPandas(
        compare, "customer_id bigint, product int, score double"
    )
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_customer)
    names = bought.select("product", "product_number").distinct()
    return ranked.join(names, "product").select("customer_id", "product_number", "rank", "score")


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five products for every buying customer, best first, with name and category."""
    products = materialize(gold.dim_products(spark, source_dir), "dim-products")
    found = recommend(purchases(silver.silver_sales(spark, source_dir), products))
    # A number can have several current versions; the one with the highest key is shown.
    named = products.groupBy("product_number").agg(
        F.max_by(F.struct("product_name", "category"), "product_key").alias("shown")
    )
    return found.join(named, "product_number").select(
        "customer_id", "rank", "product_number", "shown.product_name", "shown.category", "score"
    )
