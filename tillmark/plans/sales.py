"""Plans for sales time series and order-level reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import Period
from tillmark.plans.dates import HISTORY, REPORT_DATE, REPORT_YEAR
from tillmark.reports import orders, sales
from tillmark.sources.shop import Shop


def sales_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return 90 days of sales with 7-day moving averages, flagging days that deviate by more than 30%."""
    return sales.sales_trend(Shop.from_folder(spark, data_dir), as_of)


def category_sales_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the 90-day sales trend check per category to locate the source of an anomaly."""
    return sales.category_sales_anomalies(Shop.from_folder(spark, data_dir), as_of)


def daily_sales_totals(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Compute daily revenue, order count and average order value."""
    return sales.daily_sales_totals(Shop.from_folder(spark, data_dir), period)


def daily_top_category(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Return the best-selling category for each day."""
    return sales.daily_top_category(Shop.from_folder(spark, data_dir), period)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales and the month-over-month change."""
    return sales.monthly_sales(Shop.from_folder(spark, data_dir))


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the list value lost to discounts and returns per category and month."""
    return sales.category_revenue_bridge(Shop.from_folder(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate all subtotals by month, country and category for dashboards."""
    return sales.sales_cube(Shop.from_folder(spark, data_dir))


def orders_by_status(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Compute order totals by status for `period`."""
    return orders.orders_by_status(Shop.from_folder(spark, data_dir), period)


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a detailed extract of all sold order lines."""
    return orders.order_details(Shop.from_folder(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's position in its customer's order history."""
    return orders.order_gaps(Shop.from_folder(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly order value percentiles, which are more robust to large orders than the mean."""
    return orders.order_value_percentiles(Shop.from_folder(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose billed total does not match their order lines."""
    return orders.order_total_reconciliation(Shop.from_folder(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders resubmitted within a minute, which inflate sales metrics."""
    return orders.duplicate_orders(Shop.from_folder(spark, data_dir))
