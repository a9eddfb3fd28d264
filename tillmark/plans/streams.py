"""Plans that replay the stored feeds through a stream, with restarts, and return the resulting report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.dates import EXTRACT_DATE, REPORT_YEAR
from tillmark.reports.customers import filter_frequent_customers
from tillmark.sources.shop import Shop
from tillmark.streaming.changes import OrderStatusTotalsStream
from tillmark.streaming.order_lines import (
    DailyTopCategoryStream,
    OrderCompletenessStream,
)
from tillmark.streaming.orders import (
    CohortRetentionStream,
    CustomerSummaryStream,
    DailySalesStream,
)
from tillmark.streaming.raw_lines import OrderDumpStream
from tillmark.streaming.replay import replay_feeds
from tillmark.streaming.stock import LowStockStream
from tillmark.workspace import generate_folder_path


def customer_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update order count and revenue per customer as orders arrive."""
    shop = Shop.from_folder(spark, data_dir)
    return replay_feeds(
        CustomerSummaryStream(
            spark, generate_folder_path(spark, "customer_summary"), shop.orders
        ),
        shop,
    )


def frequent_customers_from_summary(
    spark: SparkSession, data_dir: str, since: date = REPORT_YEAR.first
) -> DataFrame:
    """Build the frequent-customer report from a streaming summary instead of the orders table."""
    shop = Shop.from_folder(spark, data_dir)
    summary_df = replay_feeds(
        CustomerSummaryStream(
            spark, generate_folder_path(spark, "customer_summary"), shop.orders, since
        ),
        shop,
    )
    return filter_frequent_customers(summary_df, shop.customers)


def daily_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales from the order feed, with the late-arriving orders that missed the morning report."""
    return replay_feeds(
        DailySalesStream(spark, generate_folder_path(spark, "daily_sales")),
        Shop.from_folder(spark, data_dir),
    )


def cohort_retention_stream(
    spark: SparkSession, data_dir: str, start: date = REPORT_YEAR.first
) -> DataFrame:
    """Incrementally update the cohort report as new and backdated orders arrive."""
    shop = Shop.from_folder(spark, data_dir)
    return replay_feeds(
        CohortRetentionStream(
            spark, generate_folder_path(spark, "cohorts"), shop.orders, start
        ),
        shop,
    )


def order_status_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update order totals per month and status as corrections arrive."""
    shop = Shop.from_folder(spark, data_dir)
    return replay_feeds(
        OrderStatusTotalsStream(
            spark, generate_folder_path(spark, "status_totals"), shop.orders
        ),
        shop,
    )


def low_stock_stream(
    spark: SparkSession, data_dir: str, extract_date: date = EXTRACT_DATE
) -> DataFrame:
    """Incrementally update the low-stock alert as order lines reduce stock."""
    shop = Shop.from_folder(spark, data_dir)
    return replay_feeds(
        LowStockStream(
            spark, generate_folder_path(spark, "low_stock"), shop, extract_date
        ),
        shop,
    )


def daily_top_category_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's best-selling category from the separate order and order line feeds."""
    shop = Shop.from_folder(spark, data_dir)
    return replay_feeds(
        DailyTopCategoryStream(
            spark, generate_folder_path(spark, "top_category"), shop.products
        ),
        shop,
    )


def order_completeness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order and its lines have arrived, and within an hour of each other."""
    return replay_feeds(
        OrderCompletenessStream(spark, generate_folder_path(spark, "completeness")),
        Shop.from_folder(spark, data_dir),
    )


def order_dump_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw point-of-sale lines as they arrive and return counts per file."""
    return replay_feeds(
        OrderDumpStream(spark, generate_folder_path(spark, "order_dump")),
        Shop.from_folder(spark, data_dir),
    )
