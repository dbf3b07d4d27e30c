"""Every query that has a SQL statement returns exactly the statement's rows.

Statements run in DuckDB over the same raw tables, and over the gold tables that
Spark computed from them; rows are compared as multisets. The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, register_gold
from tessera.plans import checks, customers, estimates, history, refresh, reports, silver

PAIRS = {
    "silver_customers": (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    "silver_products": (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver_sales": (silver.silver_sales, silver.SILVER_SALES_SQL),
    "silver_demographics": (silver.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (silver.silver_locations, silver.SILVER_LOCATIONS_SQL),
    "silver_categories": (silver.silver_categories, silver.SILVER_CATEGORIES_SQL),
    "duplicate_key_report": (checks.duplicate_key_report, checks.DUPLICATE_KEY_REPORT_SQL),
    "code_value_profile": (checks.code_value_profile, checks.CODE_VALUE_PROFILE_SQL),
    "padded_lastnames": (checks.padded_lastnames, checks.PADDED_LASTNAMES_SQL),
    "untrimmed_values": (checks.untrimmed_values, checks.UNTRIMMED_VALUES_SQL),
    "bad_product_costs": (checks.bad_product_costs, checks.BAD_PRODUCT_COSTS_SQL),
    "nonpositive_order_dates": (checks.nonpositive_order_dates, checks.NONPOSITIVE_ORDER_DATES_SQL),
    "sales_amount_consistency": (checks.sales_amount_consistency, checks.SALES_AMOUNT_CONSISTENCY_SQL),
    "sales_amount_check_as_written": (checks.sales_amount_check_as_written, checks.SALES_AMOUNT_CHECK_AS_WRITTEN_SQL),
    "implausible_birthdates": (checks.implausible_birthdates, checks.IMPLAUSIBLE_BIRTHDATES_SQL),
    "product_validity_check": (checks.product_validity_check, checks.PRODUCT_VALIDITY_CHECK_SQL),
    "orphan_product_categories": (checks.orphan_product_categories, checks.ORPHAN_PRODUCT_CATEGORIES_SQL),
    "recode_gender_passthrough": (checks.recode_gender_passthrough, checks.RECODE_GENDER_PASSTHROUGH_SQL),
    "varchar_limit_violations": (checks.varchar_limit_violations, checks.VARCHAR_LIMIT_VIOLATIONS_SQL),
    "sales_line_rejects": (checks.sales_line_rejects, checks.SALES_LINE_REJECTS_SQL),
    "order_date_sequence_check": (checks.order_date_sequence_check, checks.ORDER_DATE_SEQUENCE_CHECK_SQL),
    "customer_crosswalk": (checks.customer_crosswalk, checks.CUSTOMER_CROSSWALK_SQL),
    "erp_key_fanout": (checks.erp_key_fanout, checks.ERP_KEY_FANOUT_SQL),
    "gender_source_conflicts": (checks.gender_source_conflicts, checks.GENDER_SOURCE_CONFLICTS_SQL),
    "fact_orphan_lookups": (checks.fact_orphan_lookups, checks.FACT_ORPHAN_LOOKUPS_SQL),
    "warehouse_reconciliation": (checks.warehouse_reconciliation, checks.WAREHOUSE_RECONCILIATION_SQL),
    "data_quality_scorecard": (checks.data_quality_scorecard, checks.DATA_QUALITY_SCORECARD_SQL),
    "customer_rows_for_ids": (checks.customer_rows_for_ids, checks.CUSTOMER_ROWS_FOR_IDS_SQL),
    "customer_version_ranks": (checks.customer_version_ranks, checks.CUSTOMER_VERSION_RANKS_SQL),
    "order_summary": (reports.order_summary, reports.ORDER_SUMMARY_SQL),
    "basket_size_distribution": (reports.basket_size_distribution, reports.BASKET_SIZE_DISTRIBUTION_SQL),
    "shipping_lead_times": (reports.shipping_lead_times, reports.SHIPPING_LEAD_TIMES_SQL),
    "customer_lifetime_summary": (reports.customer_lifetime_summary, reports.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "new_vs_returning_customers": (reports.new_vs_returning_customers, reports.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "monthly_cohort_retention": (reports.monthly_cohort_retention, reports.MONTHLY_COHORT_RETENTION_SQL),
    "repeat_purchase_gaps": (reports.repeat_purchase_gaps, reports.REPEAT_PURCHASE_GAPS_SQL),
    "rfm_scores": (reports.rfm_scores, reports.RFM_SCORES_SQL),
    "monthly_sales_by_category": (reports.monthly_sales_by_category, reports.MONTHLY_SALES_BY_CATEGORY_SQL),
    "sales_by_country_year": (reports.sales_by_country_year, reports.SALES_BY_COUNTRY_YEAR_SQL),
    "top_customers_by_revenue": (reports.top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "top_products_by_revenue": (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    "running_revenue_by_category": (reports.running_revenue_by_category, reports.RUNNING_REVENUE_BY_CATEGORY_SQL),
    "category_year_over_year": (reports.category_year_over_year, reports.CATEGORY_YEAR_OVER_YEAR_SQL),
    "sales_rollup_cube": (reports.sales_rollup_cube, reports.SALES_ROLLUP_CUBE_SQL),
    "margin_by_product_line": (reports.margin_by_product_line, reports.MARGIN_BY_PRODUCT_LINE_SQL),
    "customer_age_bands": (reports.customer_age_bands, reports.CUSTOMER_AGE_BANDS_SQL),
    "demographic_revenue_mix": (reports.demographic_revenue_mix, reports.DEMOGRAPHIC_REVENUE_MIX_SQL),
    "product_cost_changes": (reports.product_cost_changes, reports.PRODUCT_COST_CHANGES_SQL),
    "price_outlier_lines": (reports.price_outlier_lines, reports.PRICE_OUTLIER_LINES_SQL),
    "product_pair_affinity": (reports.product_pair_affinity, reports.PRODUCT_PAIR_AFFINITY_SQL),
    "fact_sales_point_in_time": (reports.fact_sales_point_in_time, reports.FACT_SALES_POINT_IN_TIME_SQL),
    "customer_history_scd2": (customers.customer_history_scd2, customers.CUSTOMER_HISTORY_SCD2_SQL),
    "heavy_hitter_products": (estimates.heavy_hitter_products, estimates.HEAVY_HITTER_PRODUCTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    d = data_dir(request.param)
    con = duck(d)
    register_gold(con, spark, d)
    return d, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_statement(spark, tables, name):
    source_dir, con = tables
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, source_dir), con, sql)


def test_refresh_counts_match_statement(spark, tables, scratch):
    source_dir, con = tables
    assert_same_rows(refresh.refresh_warehouse(spark, source_dir, root=scratch), con, refresh.REFRESH_WAREHOUSE_SQL)


def test_flat_sales_table_matches_statement(spark, tables, scratch):
    source_dir, con = tables
    assert_same_rows(refresh.bi_sales_table(spark, source_dir, root=scratch), con, refresh.BI_SALES_TABLE_SQL)


def test_versioned_fact_matches_statement(spark, tables, scratch):
    source_dir, con = tables
    got = history.fact_sales_customer_point_in_time(spark, source_dir, root=scratch)
    assert_same_rows(got, con, history.FACT_SALES_CUSTOMER_POINT_IN_TIME_SQL)


def test_partitioned_write_matches_statement(spark, tables, scratch):
    source_dir, con = tables
    got = refresh.fact_sales_partitioned_write(spark, source_dir, root=scratch)
    assert_same_rows(got, con, refresh.FACT_SALES_PARTITIONED_WRITE_SQL)
