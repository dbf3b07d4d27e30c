"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered with gap-free surrogate keys in a total order over
their columns, so a run's keys are reproducible and identical rows are the
only interchangeable ones. The fact looks up both keys with left joins.
Customers come first, while sales lines are narrow: if there are many, this join
shuffles the sales. Products, of which there are far fewer, are then sent to every
executor, so that sales are shuffled once at most.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators.keys import surrogate_keys
from tessera.operators.lookup import LookupCounts, broadcast_if_small, hot_key_values, left_lookup
from tessera.operators.relational import current_versions, project_rename
from tessera.plans import silver
from tessera.schemas import DEFAULT_AS_OF
from tessera.session import materialize

# A category list is a few dozen rows; broadcast it only under this bound.
CATEGORY_BROADCAST_ROWS = 100_000
#: Products or product versions that are sent to every executor, at most (some 200 bytes each).
BROADCAST_PRODUCTS = 1_000_000

CUSTOMER_COLUMNS = [
    "customer_id", "customer_number", "firstname", "lastname", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
PRODUCT_COLUMNS = [
    "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]
PRODUCT_KEY_ORDER = [
    "start_date", "product_number", "product_id", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line",
]


def customer_gender(crm: str, erp: str, as_written: bool = False):
    """CRM gender unless unknown, then the ERP gender, then ``N/A``.

    ``as_written`` reproduces the older view that tested for the literal
    ``NA``, which the cleaned CRM gender never holds, so the ERP value was
    never used.
    """
    return text.resolve_precedence(crm, erp, unknown="NA" if as_written else "N/A")


def _counted_lookup(
    counts: LookupCounts | None, name: str, left: DataFrame, right: DataFrame, left_key: str, right_key: str,
    take: list[str], **options,
) -> DataFrame:
    """``left_lookup``, with its matches numbered if ``counts`` is to count them."""
    if counts:
        right = counts.numbered(right.select(right_key, *take), right_key, name)
        take = [*take, counts.column(name)]
    return left_lookup(left, right, left_key, right_key, take, **options)


def build_dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, as_written: bool = False,
    counts: LookupCounts | None = None,
) -> DataFrame:
    """Customer dimension: CRM customer, ERP birth date/gender and country.

    Both lookups join on the same left key (``cst_key``), so the customer side
    is shuffled once and reused by the second join.
    """
    joined = _counted_lookup(counts, "demographics", customers, demographics, "cst_key", "cid", ["bdate", "gen"])
    joined = _counted_lookup(counts, "location", joined, locations, "cst_key", "cid", ["cntry"])
    if counts:
        joined = counts.watch(joined, ["demographics", "location"])
    projected = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        customer_gender("cst_gndr", "gen", as_written).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    keyed = surrogate_keys(projected, CUSTOMER_COLUMNS, "customer_key")
    return keyed.select("customer_key", *CUSTOMER_COLUMNS)


def _with_categories(products: DataFrame, categories: DataFrame, counts: LookupCounts | None = None) -> DataFrame:
    cats = categories.select("id", "cat", "subcat", "maintenance")
    if counts:
        cats = counts.numbered(cats, "id", "category")
    cats = broadcast_if_small(cats, CATEGORY_BROADCAST_ROWS)
    joined = products.join(cats, products["cat_id"] == cats["id"], "left").drop("id")
    return counts.watch(joined, ["category"]) if counts else joined


def build_dim_products(
    products: DataFrame, categories: DataFrame, counts: LookupCounts | None = None
) -> DataFrame:
    """Current product versions (open-ended derived range) with their category."""
    current = current_versions(products, "prd_end_dt")
    projected = project_rename(_with_categories(current, categories, counts), {
        "prd_id": "product_id",
        "prd_key": "product_number",
        "prd_nm": "product_name",
        "cat_id": "category_id",
        "cat": "category",
        "subcat": "subcategory",
        "maintenance": "maintenance",
        "prd_cost": "cost",
        "prd_line": "product_line",
        "prd_start_dt": "start_date",
    })
    keyed = surrogate_keys(projected, PRODUCT_KEY_ORDER, "product_key")
    return keyed.select("product_key", *PRODUCT_COLUMNS)


def build_dim_products_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """All product versions with validity range, category and a version key."""
    projected = _with_categories(products, categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )
    order = ["valid_from", "product_number", "product_id", "product_name", "category_id",
             "category", "subcategory", "cost", "product_line", "valid_to"]
    keyed = surrogate_keys(projected, order, "product_version_key")
    return keyed.select(
        "product_version_key", "product_id", "product_number", "product_name", "category_id",
        "category", "subcategory", "cost", "product_line", "valid_from", "valid_to", "is_current",
    )


#: Columns of a sales line that point at a dimension.
SALES_KEYS = ["sls_prd_key", "sls_cust_id"]


def hot_sales_keys(sales: DataFrame) -> dict[str, list]:
    """The best-selling products and wholesale customers that lookups have to split."""
    return hot_key_values(sales, SALES_KEYS)


def build_fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    product_columns: Sequence[str] = (),
    customer_columns: Sequence[str] = (),
    hot: dict[str, list] | None = None,
    keep: Sequence[str] = (),
    counts: LookupCounts | None = None,
) -> DataFrame:
    """Every cleaned order line with the surrogate keys of its product and customer.

    Lookups that shuffle the sales split hot keys (best-selling products, the wholesale
    customer) over several partitions and scatter NULL keys. Attributes that a
    report needs come along in the same lookups, behind the fact's own columns, and
    so do the columns of ``sales`` named in ``keep``.
    """
    hot = hot or hot_sales_keys(sales)
    with_customer = _counted_lookup(
        counts, "customer", sales, dim_customers, "sls_cust_id", "customer_id", ["customer_key", *customer_columns],
        hot_keys=hot["sls_cust_id"],
    )
    with_both = _counted_lookup(
        counts, "product", with_customer, dim_products, "sls_prd_key", "product_number", ["product_key", *product_columns],
        hot_keys=hot["sls_prd_key"], broadcast_rows=BROADCAST_PRODUCTS,
    )
    if counts:
        with_both = counts.watch(with_both, ["product", "customer"])
    return fact_columns(with_both, *product_columns, *customer_columns, *keep)


def fact_columns(sales: DataFrame, *others: str) -> DataFrame:
    """The fact's columns of sales lines that hold both surrogate keys, then ``others``."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *others,
    )


@dataclass
class StarSchema:
    """Stored dimensions of one run, and the cleaned sales that point at them."""

    sales: DataFrame
    dim_products: DataFrame
    dim_customers: DataFrame

    @cached_property
    def _hot(self) -> dict[str, list]:
        return hot_sales_keys(self.sales)

    def fact(self, products: Sequence[str] = (), customers: Sequence[str] = ()) -> DataFrame:
        """The sales fact, with the named attributes of its products and customers."""
        return build_fact_sales(
            self.sales, self.dim_products, self.dim_customers, products, customers, self._hot
        )


# -- jobs over a folder of raw tables -------------------------------------------
def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_dim_customers(
        silver.silver_customers(spark, source_dir, as_of),
        silver.silver_demographics(spark, source_dir, as_of),
        silver.silver_locations(spark, source_dir, as_of),
    )


def dim_customers_as_written(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The older customer dimension, whose gender never falls back to the ERP value."""
    return build_dim_customers(
        silver.silver_customers(spark, source_dir, as_of),
        silver.silver_demographics(spark, source_dir, as_of),
        silver.silver_locations(spark, source_dir, as_of),
        as_written=True,
    )


def dim_products(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_dim_products(
        silver.silver_products(spark, source_dir, as_of),
        silver.silver_categories(spark, source_dir, as_of),
    )


def dim_products_history(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_dim_products_history(
        silver.silver_products(spark, source_dir, as_of),
        silver.silver_categories(spark, source_dir, as_of),
    )


def star_schema(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> StarSchema:
    """Both dimensions and the fact from one run, so the fact's keys match.

    The numbered dimensions are stored once in the shared checkpoint folder:
    the fact and any report joining it read the same keys, and numbering is
    not recomputed for each use.
    """
    dp = materialize(dim_products(spark, source_dir, as_of), "dim-products")
    dc = materialize(dim_customers(spark, source_dir, as_of), "dim-customers")
    return StarSchema(silver.silver_sales(spark, source_dir, as_of), dp, dc)


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return star_schema(spark, source_dir, as_of).fact()
