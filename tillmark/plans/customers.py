"""Plans for customer, cohort and segmentation reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import Period
from tillmark.plans.dates import HISTORY, PREVIOUS_QUARTER_END, REPORT_DATE, REPORT_YEAR
from tillmark.reports import accounts, cohorts, customers, segments
from tillmark.sources.shop import Shop


def cohort_retention(
    spark: SparkSession, data_dir: str, start: date = REPORT_YEAR.first
) -> DataFrame:
    """Compute next-month retention for all monthly cohorts since `start`, including the current year's."""
    return cohorts.cohort_retention(Shop.from_folder(spark, data_dir), start)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention in every subsequent month."""
    return cohorts.cohort_retention_matrix(Shop.from_folder(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed customers per month."""
    return cohorts.monthly_customer_flow(Shop.from_folder(spark, data_dir))


def rolling_active_customers(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Compute exact daily customer counts for each recency band."""
    return cohorts.rolling_active_customers(Shop.from_folder(spark, data_dir), period)


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signup-to-purchase conversion and time to first purchase."""
    return cohorts.signup_conversion(Shop.from_folder(spark, data_dir))


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) score and segment."""
    return segments.rfm_segments(Shop.from_folder(spark, data_dir), as_of)


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    from_date: date = PREVIOUS_QUARTER_END,
    to_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute customer transitions between RFM segments, over one quarter by default."""
    return segments.rfm_segment_migration(
        Shop.from_folder(spark, data_dir), from_date, to_date
    )


def segment_category_revenue(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute revenue by customer segment and product category."""
    return segments.segment_category_revenue(Shop.from_folder(spark, data_dir), as_of)


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by spend to show revenue concentration."""
    return segments.customer_spend_ranking(Shop.from_folder(spark, data_dir))


def purchase_patterns(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR.first.year
) -> DataFrame:
    """Summarise the purchase patterns of repeat customers in `year`."""
    return customers.purchase_patterns(Shop.from_folder(spark, data_dir), year)


def frequent_customers(
    spark: SparkSession, data_dir: str, since: date = REPORT_YEAR.first
) -> DataFrame:
    """Return the customers with more than five orders of any status."""
    return customers.frequent_customers(Shop.from_folder(spark, data_dir), since)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return customers.top_customers(Shop.from_folder(spark, data_dir))


def customer_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's categories by preference."""
    return customers.customer_category_ranks(Shop.from_folder(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared an email address."""
    return accounts.linked_accounts(Shop.from_folder(spark, data_dir))


def person_rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute RFM segments with linked accounts merged, so one loyal customer is not counted as two lapsing ones."""
    shop = Shop.from_folder(spark, data_dir)
    return segments.rfm_segments(
        accounts.with_merged_accounts(shop, accounts.linked_accounts(shop)), as_of
    )


def customer_identity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person using email, name and purchase behaviour."""
    return accounts.match_identities(Shop.from_folder(spark, data_dir))
