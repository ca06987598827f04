"""Every job with expected-result SQL returns the same bag of rows as the SQL, at sf0.01 and on odd data."""

from __future__ import annotations

import os

import pytest

from tallyhouse.plans import (
    backlog, baskets, cdc, governance, history, marts, expected_sql, profiling, quality, refresh, repairs, staging, star, trends, warehouse,
)

from compare import assert_same_bag, rows_of_duckdb, rows_of_spark
from conftest import data_root, duckdb_with_tables

JOBS = {
    "stg_region": staging.stg_region_job,
    "stg_nation": staging.stg_nation_job,
    "stg_customer": staging.stg_customer_job,
    "stg_supplier": staging.stg_supplier_job,
    "stg_product": staging.stg_product_job,
    "stg_product_supplier": staging.stg_product_supplier_job,
    "stg_order": staging.stg_order_job,
    "stg_order_line_item": staging.stg_order_line_item_job,
    "dim_customer": star.dim_customer_job,
    "dim_supplier": star.dim_supplier_job,
    "dim_product": star.dim_product_job,
    "dim_order_attribute": star.dim_order_attribute_job,
    "dim_order_line_fulfillment": star.dim_order_line_fulfillment_job,
    "fact_order_line_item": star.fact_order_line_item_job,
    "build_warehouse": warehouse.build_warehouse_job,
    "order_values": marts.order_values_job,
    "mart_customer_ltv": marts.mart_customer_ltv_job,
    "mart_daily_sales_summary": marts.mart_daily_sales_summary_job,
    "customer_rfm_scores": marts.customer_rfm_scores_job,
    "monthly_sales_stats": marts.monthly_sales_stats_job,
    "rfm_member_tiers": marts.rfm_member_tiers_job,
    "customer_tier_by_region": marts.customer_tier_by_region_job,
    "top_customers_by_spend": marts.top_customers_by_spend_job,
    "order_total_reconciliation": marts.order_total_reconciliation_job,
    "customers_by_nation": profiling.customers_by_nation_job,
    "orders_by_status": profiling.orders_by_status_job,
    "top_products": profiling.top_products_job,
    "monthly_revenue_by_status": profiling.monthly_revenue_by_status_job,
    "revenue_by_region_month": profiling.revenue_by_region_month_job,
    "returns_by_month": profiling.returns_by_month_job,
    "ship_delay_by_mode": profiling.ship_delay_by_mode_job,
    "supplier_margin_by_year": profiling.supplier_margin_by_year_job,
    "unsupplied_line_pairs": profiling.unsupplied_line_pairs_job,
    "null_row_counts": quality.null_row_counts_job,
    "duplicate_keys": quality.duplicate_keys_job,
    "not_null_failures": quality.not_null_failures_job,
    "unique_failures": quality.unique_failures_job,
    "accepted_value_failures": quality.accepted_value_failures_job,
    "relationship_failures": quality.relationship_failures_job,
    "run_data_tests": quality.run_data_tests_job,
    "customer_sensitive": governance.customer_sensitive_job,
    "masked_customers": governance.masked_customers_job,
    "customer_public": governance.customer_public_job,
    "customer_summary_by_role": governance.customer_summary_by_role_job,
    "secure_share_export": governance.secure_share_export_job,
    "validate_contacts": governance.validate_contacts_job,
    "contact_quality_by_nation": governance.contact_quality_by_nation_job,
    "merge_orders_changes": cdc.merge_orders_changes_job,
    "merge_customer_changes": cdc.merge_customer_changes_job,
    "merge_lineitem_changes": cdc.merge_lineitem_changes_job,
    "merge_summary": cdc.merge_summary_job,
    "latest_change_per_key": cdc.latest_change_per_key_job,
    "customer_change_log": cdc.customer_change_log_job,
    "pending_changes": cdc.pending_changes_job,
    "landing_load_audit": cdc.landing_load_audit_job,
    "landing_replayed_rows": cdc.landing_replayed_rows_job,
    "backfill_landing_batch": cdc.backfill_landing_batch_job,
    "incremental_daily_sales_refresh": refresh.incremental_daily_sales_refresh_job,
    "customer_history": history.customer_history_job,
    "late_change_overwrites": history.late_change_overwrites_job,
    "products_bought_together": baskets.products_bought_together_job,
    "customer_cohort_retention": trends.customer_cohort_retention_job,
    "revenue_seasonality": trends.revenue_seasonality_job,
    "order_backlog_monthly": backlog.order_backlog_monthly_job,
    "repair_double_loads": repairs.repair_double_loads_job,
    "erase_deleted_customers": repairs.erase_deleted_customers_job,
}
EXPECTED = expected_sql.EXPECTED | {
    "customer_history": history.CUSTOMER_HISTORY,
    "late_change_overwrites": history.LATE_CHANGE_OVERWRITES,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER,
    "customer_cohort_retention": trends.CUSTOMER_COHORT_RETENTION,
    "revenue_seasonality": trends.REVENUE_SEASONALITY,
    "order_backlog_monthly": backlog.ORDER_BACKLOG_MONTHLY,
    "repair_double_loads": repairs.REPAIR_DOUBLE_LOADS,
    "erase_deleted_customers": repairs.ERASE_DELETED_CUSTOMERS,
}


def test_every_expected_statement_has_a_job():
    missing = set(EXPECTED) - set(JOBS)
    assert not missing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, folder, name):
    root = os.path.join(data_root(), folder)
    con = duckdb_with_tables(root)
    df = JOBS[name](spark, root)
    expected = rows_of_duckdb(con, EXPECTED[name])
    assert [f.name for f in df.schema.fields] == [d[0] for d in con.sql(EXPECTED[name]).description]
    assert_same_bag(rows_of_spark(df), expected)
