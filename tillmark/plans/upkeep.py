"""Plans that run data quality checks, or write and maintain a table and return the persisted result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.maintenance.changes import append_new_orders
from tillmark.maintenance.feed_load import OrderLoader
from tillmark.maintenance.histories import build_price_history, build_status_history
from tillmark.maintenance.ingest import OrderDump
from tillmark.maintenance.nightly import ShopStore
from tillmark.maintenance.order_table import OrderTable
from tillmark.maintenance.upserts import (
    initialize_table,
    upsert_customers,
    upsert_products,
)
from tillmark.maintenance.views import CustomerSummary, MonthlySalesView
from tillmark.plans.dates import EXTRACT_DATE, HISTORY
from tillmark.reports import quality
from tillmark.reports.products import monthly_leaders
from tillmark.reports.sales import restated_category_revenue
from tillmark.sinks.tables import Batch, StoredTable
from tillmark.sources.shop import Shop
from tillmark.workspace import generate_folder_path


def _create_table(spark: SparkSession, table_name: str) -> StoredTable:
    return StoredTable(spark, generate_folder_path(spark, table_name))


def _stored_orders(spark: SparkSession, shop: Shop) -> OrderTable:
    table = OrderTable(spark, generate_folder_path(spark, "orders"))
    table.store(shop.orders)
    return table


def load_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four shop tables with their schemas and profile every column."""
    return quality.column_profile(Shop.from_folder(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each database constraint in the tables and their feeds."""
    return quality.constraint_audit(Shop.from_folder(spark, data_dir))


def order_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw point-of-sale lines as typed orders or rejected records, and return each line's outcome."""
    dump = OrderDump(spark, generate_folder_path(spark, "order_dump"))
    dump.ingest(
        Shop.from_folder(spark, data_dir).table("order_dump_lines"),
        Batch("order_dump_lines"),
    )
    return dump.outcomes().select(
        "line_id",
        "accepted",
        col("id").alias("order_id"),
        "customer_id",
        "order_date",
        "status",
        "total_amount",
    )


def order_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid orders and line items from the feeds to the stored tables, and return each record's outcome."""
    shop = Shop.from_folder(spark, data_dir)
    loader = OrderLoader(spark, generate_folder_path(spark, "order_load"))
    loader.start_from(shop)
    return loader.load(shop)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed into a stored copy of the customers table."""
    shop = Shop.from_folder(spark, data_dir)
    table = _create_table(spark, "customers")
    initialize_table(table, shop.customers)
    upsert_customers(
        table, shop.table("customer_feed"), _create_table(spark, "customer_quarantine")
    )
    return table.read().drop("change_id")


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed into a stored copy of the products table."""
    shop = Shop.from_folder(spark, data_dir)
    table = _create_table(spark, "products")
    initialize_table(table, shop.products)
    upsert_products(
        table, shop.table("product_feed"), _create_table(spark, "product_quarantine")
    )
    return table.read().drop("change_id")


def orders_partition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders partitioned by month and return a summary of each partition."""
    return _stored_orders(spark, Shop.from_folder(spark, data_dir)).partition_summary()


def orders_month_replace(
    spark: SparkSession,
    data_dir: str,
    expired_month: date = HISTORY.first,
    current_month: date = EXTRACT_DATE,
) -> DataFrame:
    """Drop the orders partition for `expired_month` and overwrite the one for `current_month` with updated data."""
    shop = Shop.from_folder(spark, data_dir)
    table = _stored_orders(spark, shop)
    table.drop_month(expired_month)
    table.replace_month(
        current_month, append_new_orders(shop.orders, shop.table("order_feed"))
    )
    return table.partition_summary().select(
        "order_month", "order_count", "total_amount"
    )


def order_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change log into a stored copy of the orders table."""
    shop = Shop.from_folder(spark, data_dir)
    table = _stored_orders(spark, shop)
    table.merge_changes(shop.table("order_changes"))
    return table.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history as validity intervals."""
    shop = Shop.from_folder(spark, data_dir)
    history = _create_table(spark, "status_history")
    history.replace(build_status_history(shop.orders, shop.table("order_changes")))
    return history.read()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's list price and stock status history as validity intervals."""
    shop = Shop.from_folder(spark, data_dir)
    history = _create_table(spark, "price_history")
    history.replace(build_price_history(shop.products, shop.table("product_feed")))
    return history.read()


def monthly_sales_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly sales view, then refresh only the months affected by order changes."""
    shop = Shop.from_folder(spark, data_dir)
    view = MonthlySalesView(spark, generate_folder_path(spark, "monthly_sales"))
    view.refresh(shop.orders)
    view.refresh_for_changes(shop.orders, shop.table("order_changes"))
    return view.read()


def monthly_leaders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the top ten customers and products for each month."""
    view = _create_table(spark, "monthly_leaders")
    view.replace(monthly_leaders(Shop.from_folder(spark, data_dir)))
    return view.read()


def customer_summary_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer summary, then update the rows for customers whose orders have changed."""
    shop = Shop.from_folder(spark, data_dir)
    summary = CustomerSummary(spark, generate_folder_path(spark, "customer_summary"))
    summary.rebuild(shop.orders)
    summary.repair(shop.orders, shop.table("order_changes"))
    return summary.read()


def nightly_shop_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all feeds to stored copies of the four tables, publish them together, and restate category revenue."""
    shop = Shop.from_folder(spark, data_dir)
    store = ShopStore(spark, generate_folder_path(spark, "shop"))
    store.start_from(shop)
    previous_snapshot = store.published()
    store.refresh(shop)
    return restated_category_revenue(previous_snapshot, store.published())
