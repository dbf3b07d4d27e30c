"""Customer identity, history and segmentation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.operators.versions import with_validity_ranges
from tessera.plans import silver
from tessera.plans.reports import rfm_measures
from tessera.schemas import CUSTOMER_EXTRACT_COLUMNS, DEFAULT_AS_OF
from tessera.session import materialize, scratch_path
from tessera.sources import extracts
from tessera.sources.tables import read_bronze, read_extract_lines
from tessera.sources.warehouse import Warehouse

SEGMENTS = 4
SEGMENT_SEED = 11


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM ids that share a customer number, directly or through a chain, as one identity."""
    cust = read_bronze(spark, source_dir, "crm_cust_info").select("cst_id", "cst_key")
    labels = connected_components(cust, "cst_id", "cst_key")
    keys = (
        cust.where(F.col("cst_id").isNotNull() & F.col("cst_key").isNotNull())
        .select("cst_id", "cst_key").distinct()
        .join(labels, "cst_id")
        .groupBy("component")
        .agg(F.count_distinct("cst_key").alias("cluster_keys"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_ids"))
    return (
        labels.join(sizes, "component")
        .join(keys, "component", "left")
        .select(
            "cst_id",
            F.col("component").alias("cluster_id"),
            "cluster_ids",
            F.coalesce(F.col("cluster_keys"), F.lit(0)).cast("bigint").alias("cluster_keys"),
        )
    )


# -- type-2 history -----------------------------------------------------------------
HISTORY_ATTRIBUTES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
HISTORY_COLUMNS = [
    "cst_id", "version_no", "valid_from", "valid_to", "is_current", *HISTORY_ATTRIBUTES,
]


def _one_row_per_version(raw: DataFrame) -> DataFrame:
    """One raw row per (id, date); equal-dated rows resolved deterministically."""
    dated = raw.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    pick = F.max_by(
        F.struct(*[F.col(c) for c in HISTORY_ATTRIBUTES]),
        F.struct(*[F.col(c) for c in HISTORY_ATTRIBUTES]),
    )
    return dated.groupBy("cst_id", "cst_create_date").agg(pick.alias("_r")).select(
        "cst_id", "cst_create_date", *[F.col(f"_r.{c}").alias(c) for c in HISTORY_ATTRIBUTES]
    )


def _ranges(versions: DataFrame) -> DataFrame:
    ranged = with_validity_ranges(versions, ["cst_id"], "valid_from")
    return ranged.select(*HISTORY_COLUMNS)


def _cleaned(versions: DataFrame) -> DataFrame:
    return versions.select(
        "cst_id",
        F.col("cst_create_date").alias("valid_from"),
        *silver.clean_customer_attributes(),
    )


def customer_versions(raw: DataFrame) -> DataFrame:
    """One cleaned row per customer id and date."""
    return _cleaned(_one_row_per_version(raw))


def build_customer_history(raw: DataFrame) -> DataFrame:
    """Every dated version of each customer with validity range and current flag."""
    return _ranges(customer_versions(raw))


def add_versions(history: DataFrame, versions: DataFrame) -> DataFrame:
    """A history with further versions, at most one for each id and date.

    A new version replaces a stored one of the same date; one with an older date
    falls between the stored versions. Only customers with new versions are
    numbered again.
    """
    touched = versions.select("cst_id").distinct()
    untouched = history.join(touched, "cst_id", "left_anti")
    kept = history.join(touched, "cst_id", "left_semi").join(versions, ["cst_id", "valid_from"], "left_anti")
    columns = ["cst_id", "valid_from", *HISTORY_ATTRIBUTES]
    redone = _ranges(kept.select(*columns).unionByName(versions.select(*columns)))
    return untouched.select(*HISTORY_COLUMNS).unionByName(redone)


HISTORY = "customer_history"
CHANGES = "customer_history_changes"
REJECTS = "customer_history_rejects"


def extend_stored_history(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Bring the stored customer history up to date with landed customer files.

    Every accepted landing of a dated change is kept in a table beside the history,
    rejected lines in another. The versions of all customers in ``lines`` are worked
    out from that table: each file line counts at its first landing, and of an id's
    changes with one date the last landed wins. Hence files may come in any order
    and any number of runs, and a run that stopped is mended by running it again.
    """
    accepted, rejected = extracts.land_customers(lines)
    landing = ["file_name", "line_no", "landed_at"]
    accepted = materialize(accepted.where(F.col("cst_create_date").isNotNull()).dropDuplicates(landing), "changes")
    for found, name in ((accepted, CHANGES), (rejected.dropDuplicates(landing), REJECTS)):
        if wh.current_path("silver", name) is None:
            wh.declare("silver", name, found.schema)
        wh.append(found.join(wh.read("silver", name), landing, "left_anti"), "silver", name)

    touched = accepted.select("cst_id").distinct()
    changes = wh.read("silver", CHANGES).join(touched, "cst_id", "left_semi")
    content = F.struct("landed_at", *CUSTOMER_EXTRACT_COLUMNS)
    first = changes.groupBy("file_name", "line_no").agg(F.min_by(content, "landed_at").alias("c")).select(
        "file_name", "line_no", "c.*"
    )
    winner = F.max_by(F.struct(*HISTORY_ATTRIBUTES), F.struct("landed_at", "file_name", "line_no"))
    versions = first.groupBy("cst_id", "cst_create_date").agg(winner.alias("w")).select(
        "cst_id", "cst_create_date", "w.*"
    )
    extended = add_versions(wh.read("silver", HISTORY), materialize(_cleaned(versions), "versions"))
    wh.full_refresh(extended, "silver", HISTORY)
    return wh.read("silver", HISTORY)


def extend_customer_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The history of the customer master, stored and then extended with landed changes.

    A warehouse under ``root`` that holds a history already has that one extended.
    """
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    if wh.current_path("silver", HISTORY) is None:
        wh.full_refresh(customer_history_scd2(spark, source_dir), "silver", HISTORY)
    return extend_stored_history(wh, read_extract_lines(spark, source_dir))


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_customer_history(read_bronze(spark, source_dir, "crm_cust_info")).select(*HISTORY_COLUMNS)


CUSTOMER_HISTORY_SCD2_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date
      ORDER BY cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
               cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL)
SELECT cst_id,
       CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date) AS INTEGER) AS version_no,
       cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - INTERVAL 1 DAY AS DATE)
         AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current,
       cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'N/A' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr
FROM v WHERE rn = 1
"""


# -- behavioural segments ----------------------------------------------------------
def fit_segments(rfm: DataFrame, k: int = SEGMENTS, seed: int = SEGMENT_SEED):
    """K-means over standardised recency, frequency and log spend.

    Returns the fitted pipeline model and the customers with their segment.
    Training and assignment run distributed in Spark ML.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("_r"),
        F.col("frequency").cast("double").alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("_m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    assigned = model.transform(features)
    return model, assigned


def customer_segments(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Buying customers clustered into a few segments by recency, frequency and spend."""
    rfm = rfm_measures(silver.silver_sales(spark, source_dir, as_of), as_of.date())
    _, assigned = fit_segments(rfm)
    return assigned.select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )
