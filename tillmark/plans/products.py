"""Plans for product, inventory and market basket reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.dates import REPORT_DATE
from tillmark.reports import baskets, inventory, products
from tillmark.sources.shop import Shop


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue, rank and share in its category, and latest month-over-month change."""
    return products.product_performance(Shop.from_folder(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(Shop.from_folder(spark, data_dir))


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly revenue and rank."""
    return products.product_monthly_trend(Shop.from_folder(spark, data_dir))


def product_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's repeat buyer count and time to repurchase."""
    return products.product_repurchase(Shop.from_folder(spark, data_dir))


def inventory_status(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each product's days of stock and reorder quantity."""
    return inventory.inventory_status(Shop.from_folder(spark, data_dir), as_of)


def category_stock_turnover(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute inventory turnover and value per category."""
    return inventory.category_stock_turnover(Shop.from_folder(spark, data_dir), as_of)


def product_sales_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's point-in-time sales rate and stock target for every day it sold."""
    return inventory.product_sales_rate_history(Shop.from_folder(spark, data_dir))


def reorder_points(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each product's reorder point, including safety stock for demand variability."""
    return inventory.reorder_points(Shop.from_folder(spark, data_dir), as_of)


def product_stock_classes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Assign ABC and XYZ classes to prioritise products for monitoring."""
    return inventory.product_stock_classes(Shop.from_folder(spark, data_dir), as_of)


def pending_order_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to pending order lines and compute the revenue at risk on unfilled lines."""
    return inventory.pending_order_allocation(Shop.from_folder(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their lift."""
    return baskets.basket_pairs(Shop.from_folder(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products bought in the same order."""
    return baskets.frequent_product_sets(Shop.from_folder(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-purchased products into families that can be restocked together."""
    return baskets.product_families(Shop.from_folder(spark, data_dir))
