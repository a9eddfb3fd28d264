"""Plans that train a model on historical data and return its predictions alongside actuals."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import (
    categories,
    customers,
    forecasts,
    recommendations,
    unusual_orders,
)
from tillmark.plans.dates import (
    EXTRACT_DATE,
    PREVIOUS_MONTH_END,
    PREVIOUS_QUARTER_END,
    REPORT_DATE,
)
from tillmark.sources.shop import Shop

log = logging.getLogger(__name__)

FOUR_WEEKS_BEFORE_EXTRACT = EXTRACT_DATE - timedelta(weeks=4)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = PREVIOUS_QUARTER_END
) -> DataFrame:
    """Predict each customer's risk of not ordering in the next quarter, and log evaluation metrics for that quarter."""
    predictions_df = customers.predict_churn(Shop.from_folder(spark, data_dir), cutoff)
    log.info(
        "churn model on the quarter after %s: %s",
        cutoff,
        customers.evaluate_churn(predictions_df),
    )
    return predictions_df


def customer_value_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = PREVIOUS_QUARTER_END
) -> DataFrame:
    """Predict each customer's revenue in the next quarter, so churn risk can be weighted by value."""
    return customers.predict_value(Shop.from_folder(spark, data_dir), cutoff)


def rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into four RFM segments instead of using fixed thresholds."""
    return customers.rfm_clusters(Shop.from_folder(spark, data_dir), as_of)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = PREVIOUS_MONTH_END
) -> DataFrame:
    """Forecast each product's demand over the next 45 days and the reorder quantity needed to cover it."""
    return forecasts.forecast_product_demand(Shop.from_folder(spark, data_dir), cutoff)


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FOUR_WEEKS_BEFORE_EXTRACT
) -> DataFrame:
    """Forecast four weeks of daily revenue for each category."""
    return forecasts.forecast_category_revenue(
        Shop.from_folder(spark, data_dir), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = PREVIOUS_QUARTER_END
) -> DataFrame:
    """Recommend ten products for each customer."""
    return recommendations.recommend_products(Shop.from_folder(spark, data_dir), cutoff)


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for uncategorised products, so category reports can include their revenue."""
    return categories.predict_missing_categories(Shop.from_folder(spark, data_dir))


def unusual_order_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute an anomaly score and explanation for each completed order."""
    return unusual_orders.score_orders(Shop.from_folder(spark, data_dir), as_of)


def flagged_day_explanations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top five orders to investigate for each day flagged by the sales trend report."""
    return unusual_orders.explain_flagged_days(Shop.from_folder(spark, data_dir), as_of)
