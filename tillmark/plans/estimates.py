"""Plans for approximate metrics computed from sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import Period
from tillmark.plans.dates import HISTORY, REPORT_DATE
from tillmark.reports import estimates
from tillmark.sinks.tables import StoredTable
from tillmark.sources.shop import Shop
from tillmark.workspace import generate_folder_path


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store buyer sketches per category and month, and estimate monthly and all-time distinct buyers from them."""
    sketches = StoredTable(
        spark, generate_folder_path(spark, "category_buyer_sketches")
    )
    sketches.replace(
        estimates.category_buyer_sketches(Shop.from_folder(spark, data_dir))
    )
    return estimates.estimate_category_buyers(sketches.read())


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Store daily buyer sketches, and estimate distinct buyers over the trailing 7 and 90 days from them."""
    sketches = StoredTable(spark, generate_folder_path(spark, "daily_buyer_sketches"))
    sketches.replace(estimates.daily_buyer_sketches(Shop.from_folder(spark, data_dir)))
    return estimates.estimate_rolling_customers(sketches.read(), period)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per country."""
    return estimates.country_order_value_percentiles(Shop.from_folder(spark, data_dir))


def approx_monetary_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute monetary scores from approximate spend quintiles."""
    return estimates.monetary_scores(Shop.from_folder(spark, data_dir), as_of)


def approx_most_ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear on roughly 0.5% or more of all order lines."""
    return estimates.most_ordered_products(Shop.from_folder(spark, data_dir))
