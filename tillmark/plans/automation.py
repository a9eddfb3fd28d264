"""Plans that export reports or simulate their delivery, and return the exported or delivered data."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import Period
from tillmark.jobs.daily_sales import (
    accepted_daily_sales,
    backfill_daily_sales,
    send_daily_sales,
)
from tillmark.jobs.exports import (
    ANALYTICAL_REPORTS,
    make_cached_report_builder,
    compute_control_totals,
    export_report_bundle,
    export_report,
    get_latest_alert_changes,
)
from tillmark.jobs.period_reports import REPORT_PERIODS, export_period_reports
from tillmark.jobs.recurring import RECURRING_REPORTS, ReportRun
from tillmark.maintenance.order_table import OrderTable
from tillmark.operators.joins import union_all
from tillmark.plans.dates import HISTORY, PREVIOUS_MONTH_END, REPORT_DATE, REPORT_YEAR
from tillmark.reports.customers import frequent_customers
from tillmark.reports.sales import DAILY_REPORT_TYPE
from tillmark.sinks.delivery import (
    DeliveryError,
    read_accepted_documents,
    to_json_documents,
    deliver_documents,
)
from tillmark.sinks.endpoint import create_stub_endpoint
from tillmark.sinks.tables import StoredTable
from tillmark.sources.shop import Shop
from tillmark.workspace import generate_folder_path


def _export_and_read(
    spark: SparkSession, data_dir: str, name: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export a report and read it back. The read does not preserve file order."""
    return export_report(
        Shop.from_folder(spark, data_dir),
        name,
        generate_folder_path(spark, "exports"),
        report_date,
    ).read(spark)


def customer_cohort_export(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export last year's monthly cohorts as JSON."""
    return _export_and_read(spark, data_dir, "customer_cohort", report_date)


def rfm_export(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export every buyer's RFM score and segment as JSON."""
    return _export_and_read(spark, data_dir, "rfm", report_date)


def low_stock_alert(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export the products with under 30 days of stock as JSON."""
    return _export_and_read(spark, data_dir, "low_stock_alert", report_date)


def weekly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export weekly sales as CSV."""
    return _export_and_read(spark, data_dir, "weekly_sales_report")


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export revenue and units per month and category as JSON."""
    return _export_and_read(spark, data_dir, "monthly_category_revenue")


def churn_risk_report(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export at-risk and churned customers as JSON."""
    return _export_and_read(spark, data_dir, "churn_risk_report", report_date)


def customer_sales_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every account with its sales as CSV."""
    return _export_and_read(spark, data_dir, "customer_sales")


def low_stock_history_diff(
    spark: SparkSession,
    data_dir: str,
    from_date: date = PREVIOUS_MONTH_END,
    to_date: date = REPORT_DATE,
) -> DataFrame:
    """Export the low-stock alert for two dates and compare the two stored runs."""
    shop = Shop.from_folder(spark, data_dir)
    export_dir = generate_folder_path(spark, "exports")
    for report_date in (from_date, to_date):
        export_report(shop, "low_stock_alert", export_dir, report_date)
    return get_latest_alert_changes(spark, export_dir)


def scheduled_reports_run(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Simulate an interrupted scheduled run: stop after two reports, resume in a new run, and list the exports."""
    shop = Shop.from_folder(spark, data_dir)
    export_dir = generate_folder_path(spark, "exports")
    interrupted_steps = ReportRun(
        spark, RECURRING_REPORTS, report_date, export_dir
    ).steps(shop)
    next(interrupted_steps)
    next(interrupted_steps)
    interrupted_steps.close()

    resumed_run = ReportRun(spark, RECURRING_REPORTS, report_date, export_dir)
    resumed_run.run(shop)
    return resumed_run.summary()


def report_pack_export(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export the six analytical reports as JSON and then as CSV, and return the control totals of each export."""
    shop = Shop.from_folder(spark, data_dir)
    export_dir = generate_folder_path(spark, "exports")
    builder = make_cached_report_builder()
    bundles = [
        export_report_bundle(
            spark, shop, ANALYTICAL_REPORTS, fmt, export_dir, report_date, builder
        )
        for fmt in ("json", "csv")
    ]
    return union_all(
        compute_control_totals(spark, name, export)
        for bundle in bundles
        for name, export in bundle.items()
    )


def partitioned_period_reports(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Store orders partitioned by month and export each period report from only the partitions it needs."""
    shop = Shop.from_folder(spark, data_dir)
    order_table = OrderTable(spark, generate_folder_path(spark, "orders"))
    order_table.store(shop.orders)
    return export_period_reports(
        order_table,
        shop,
        dict.fromkeys(REPORT_PERIODS, report_date),
        generate_folder_path(spark, "exports"),
    )


def daily_sales_api(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Send one day's summary to a stub endpoint that responds as busy twice before accepting it."""
    receipts = StoredTable(spark, generate_folder_path(spark, "receipts"))
    send_daily_sales(
        Shop.from_folder(spark, data_dir),
        create_stub_endpoint(refusals=2),
        receipts,
        day,
    )
    return accepted_daily_sales(receipts)


def daily_sales_backfill(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Backfill daily summaries to a stub endpoint that fails halfway through, then restart and send the rest."""
    shop = Shop.from_folder(spark, data_dir)
    receipts = StoredTable(spark, generate_folder_path(spark, "receipts"))
    outage_date = period.first + timedelta(days=period.days // 2)
    with suppress(DeliveryError):
        backfill_daily_sales(
            shop,
            period,
            create_stub_endpoint(down_from=f"{DAILY_REPORT_TYPE}:{outage_date}"),
            receipts,
        )
    backfill_daily_sales(shop, period, create_stub_endpoint(), receipts)
    return accepted_daily_sales(receipts).drop("attempts")


def report_rows_delivery(
    spark: SparkSession, data_dir: str, since: date = REPORT_YEAR.first
) -> DataFrame:
    """Send each row of the frequent-customer report to a stub endpoint that rejects every first attempt."""
    report_df = frequent_customers(Shop.from_folder(spark, data_dir), since)
    receipts = StoredTable(spark, generate_folder_path(spark, "receipts"))
    deliver_documents(
        to_json_documents(report_df, "frequent_customers", ["customer_id"]),
        create_stub_endpoint(refusals=1),
        receipts,
    )
    return read_accepted_documents(receipts, report_df.schema).drop("attempts")
