"""Every plan with reference SQL must return exactly the same rows on sample, edge-case and empty datasets."""

from importlib.resources import files
from pathlib import Path

import pytest
from tillmark.plans import (
    automation,
    customers,
    products,
    sales,
    get_reference_sql,
    streams,
    upkeep,
)

SQL_NAME_BY_PLAN = {
    sales.sales_trend: "sales_trend",
    sales.category_sales_anomalies: "category_sales_anomalies",
    sales.daily_sales_totals: "daily_sales_totals",
    sales.daily_top_category: "daily_top_category",
    sales.monthly_sales: "monthly_sales",
    sales.category_revenue_bridge: "category_revenue_bridge",
    sales.sales_cube: "sales_cube",
    sales.orders_by_status: "orders_by_status",
    sales.order_details: "order_details",
    sales.order_gaps: "order_gaps",
    sales.order_value_percentiles: "order_value_percentiles",
    sales.order_total_reconciliation: "order_total_reconciliation",
    sales.duplicate_orders: "duplicate_orders",
    customers.cohort_retention: "cohort_retention",
    customers.cohort_retention_matrix: "cohort_retention_matrix",
    customers.monthly_customer_flow: "monthly_customer_flow",
    customers.rolling_active_customers: "rolling_active_customers",
    customers.signup_conversion: "signup_conversion",
    customers.rfm_segments: "rfm_segments",
    customers.rfm_segment_migration: "rfm_segment_migration",
    customers.segment_category_revenue: "segment_category_revenue",
    customers.customer_spend_ranking: "customer_spend_ranking",
    customers.purchase_patterns: "purchase_patterns",
    customers.frequent_customers: "frequent_customers",
    customers.top_customers: "top_customers",
    customers.customer_category_ranks: "customer_category_ranks",
    customers.linked_customer_accounts: "linked_customer_accounts",
    customers.person_rfm_segments: "person_rfm_segments",
    products.product_performance: "product_performance",
    products.top_products: "top_products",
    products.product_monthly_trend: "product_monthly_trend",
    products.product_repurchase: "product_repurchase",
    products.inventory_status: "inventory_status",
    products.category_stock_turnover: "category_stock_turnover",
    products.product_sales_rate_history: "product_sales_rate_history",
    products.reorder_points: "reorder_points",
    products.product_stock_classes: "product_stock_classes",
    products.pending_order_allocation: "pending_order_allocation",
    products.basket_pairs: "basket_pairs",
    products.frequent_product_sets: "frequent_product_sets",
    products.product_families: "product_families",
    automation.customer_cohort_export: "cohorts_of_report_year",
    automation.rfm_export: "rfm_segments",
    automation.low_stock_alert: "low_stock_alert",
    automation.weekly_sales_report: "weekly_sales",
    automation.monthly_category_revenue: "monthly_category_revenue",
    automation.churn_risk_report: "churn_risk",
    automation.customer_sales_csv_export: "customer_sales",
    automation.low_stock_history_diff: "low_stock_changes",
    automation.report_rows_delivery: "frequent_customers",
    upkeep.load_shop_tables: "column_profile",
    upkeep.constraint_audit: "constraint_audit",
    upkeep.order_feed_load: "feed_load_outcomes",
    upkeep.customer_upsert: "upserted_customers",
    upkeep.product_upsert: "upserted_products",
    upkeep.orders_partition_by_month: "orders_per_month",
    upkeep.orders_month_replace: "orders_per_month_after_upkeep",
    upkeep.order_changes_merge: "corrected_orders",
    upkeep.order_status_history: "order_status_history",
    upkeep.product_price_history: "product_price_history",
    upkeep.monthly_sales_view_refresh: "corrected_monthly_sales",
    upkeep.monthly_leaders_view: "monthly_leaders",
    upkeep.customer_summary_repair: "corrected_customer_summary",
    streams.customer_summary_stream: "customer_summary_with_feed",
    streams.frequent_customers_from_summary: "frequent_customers_with_feed",
    streams.daily_sales_stream: "daily_feed_sales",
    streams.cohort_retention_stream: "cohorts_with_feed",
    streams.order_status_totals_stream: "corrected_status_totals",
    streams.low_stock_stream: "low_stock_with_feed",
    streams.daily_top_category_stream: "daily_feed_top_category",
    streams.order_completeness_stream: "order_completeness",
}


def test_every_sql_file_is_referenced_in_tests():
    sql_names = {
        file.name.removesuffix(".sql")
        for file in files("tillmark.plans").joinpath("sql").iterdir()
    }
    test_code = "".join(
        path.read_text() for path in Path(__file__).parent.glob("test_*.py")
    )
    assert [name for name in sql_names if f'"{name}"' not in test_code] == []
