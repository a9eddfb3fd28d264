"""Report registry and functions for exporting reports by name."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillmark.functions.money import sum_money_or_zero
from tillmark.reports import cohorts, customers, inventory, products, sales, segments
from tillmark.sinks.exports import (
    FILE_FORMATS,
    Snapshot,
    list_complete_snapshots,
    write_snapshot,
)
from tillmark.sinks.files import Folder
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize_in_order

log = logging.getLogger(__name__)

ReportBuilder = Callable[[Shop, str, date], DataFrame]


@dataclass(frozen=True)
class ReportSpec:
    """A report's build function, default file format and the column summed for its export's control total."""

    build: Callable[[Shop, date], DataFrame]
    file_format: str = "json"
    control_column: str = "total_revenue"


def start_of_year(day: date, years_back: int = 0) -> date:
    """Return January 1 of the year containing `day`, shifted back by `years_back` years."""
    return date(day.year - years_back, 1, 1)


# Annual reports cover the last full calendar year before the report date.
_COHORTS = ReportSpec(
    lambda shop, day: cohorts.cohort_retention(
        shop, start_of_year(day, 1), start_of_year(day)
    ),
    control_column="first_month_revenue",
)
_RFM = ReportSpec(segments.rfm_segments, control_column="monetary_value")
REPORTS = {
    "customer_cohort": _COHORTS,
    "customer_cohort_export": _COHORTS,
    "rfm": _RFM,
    "rfm_export": _RFM,
    "product_performance": ReportSpec(
        lambda shop, _: products.product_performance(shop)
    ),
    "sales_trend": ReportSpec(sales.sales_trend),
    "inventory_status": ReportSpec(
        inventory.inventory_status, control_column="reorder_quantity"
    ),
    "purchase_patterns": ReportSpec(
        lambda shop, day: customers.purchase_patterns(shop, day.year - 1),
        control_column="total_orders",
    ),
    "frequent_customers": ReportSpec(
        lambda shop, day: customers.frequent_customers(shop, start_of_year(day, 1))
    ),
    "customer_sales": ReportSpec(lambda shop, _: customers.customer_sales(shop), "csv"),
    "low_stock_alert": ReportSpec(
        inventory.low_stock_alert, control_column="reorder_quantity"
    ),
    "weekly_sales_report": ReportSpec(lambda shop, _: sales.weekly_sales(shop), "csv"),
    "monthly_category_revenue": ReportSpec(
        lambda shop, _: sales.monthly_category_revenue(shop)
    ),
    "churn_risk_report": ReportSpec(
        segments.churn_risk, control_column="monetary_value"
    ),
}
ANALYTICAL_REPORTS = (
    "customer_cohort_export",
    "product_performance",
    "rfm_export",
    "sales_trend",
    "inventory_status",
    "purchase_patterns",
)


def get_report_spec(name: str | None) -> ReportSpec:
    """Look up a report spec. A missing or unknown name raises a `ValueError` listing the valid names."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}: choose from {', '.join(REPORTS)}")
    return REPORTS[name]


def build_report(shop: Shop, name: str, report_date: date) -> DataFrame:
    """Build the named report, preserving its sort order."""
    return get_report_spec(name).build(shop, report_date)


def make_cached_report_builder() -> ReportBuilder:
    """Return a `build_report` wrapper that materializes each report once for reuse across export formats.

    The cache is not invalidated when source tables change, so create a new builder for each batch of exports.
    """
    return cache(
        lambda shop, name, report_date: materialize_in_order(
            build_report(shop, name, report_date)
        )
    )


def export_report(
    shop: Shop,
    name: str,
    output_dir: str,
    report_date: date | None = None,
    tags: Mapping[str, object] | None = None,
    file_format: str | None = None,
    build: ReportBuilder = build_report,
) -> Snapshot:
    """Build a report for `report_date` (default: today) and export it under its name and run timestamp.

    `file_format` is `json` or `csv` and defaults to the format in the report's spec.
    """
    spec = get_report_spec(name)
    report_date = report_date or date.today()
    start_time = time.monotonic()
    if file_format not in (None, *FILE_FORMATS):
        raise ValueError(
            f"unknown format {file_format!r}: choose from {', '.join(FILE_FORMATS)}"
        )
    log.info("starting %s for %s", name, report_date)
    tags = {"report_date": report_date.isoformat(), **(tags or {})}
    report_df = build(shop, name, report_date)
    snapshot = write_snapshot(
        report_df, output_dir, name, file_format or spec.file_format, tags=tags
    )
    elapsed_seconds = time.monotonic() - start_time
    log.info(
        "exported %s: %d rows in %.1f s to %s",
        name,
        snapshot.row_count,
        elapsed_seconds,
        snapshot.path,
    )
    return snapshot


def export_report_bundle(
    spark: SparkSession,
    shop: Shop,
    names: Sequence[str],
    file_format: str | None,
    output_dir: str,
    report_date: date | None = None,
    build: ReportBuilder = build_report,
) -> dict[str, Snapshot]:
    """Export several reports, writing a completion notice to `<output_dir>/notices` after each for a mailer to read.

    An unknown name or format fails before anything is written.
    """
    for name in names:
        get_report_spec(name)
    notices_dir = Folder(spark, f"{output_dir}/notices")
    exports = {}
    for name in names:
        export = exports[name] = export_report(
            shop, name, output_dir, report_date, file_format=file_format, build=build
        )
        notice = {
            "report_name": name,
            "finished_at": datetime.now(UTC).isoformat(),
            "export_path": export.path,
        }
        notices_dir.publish_record(f"{export.path.rpartition('/')[2]}.json", notice)
    return exports


def compute_control_totals(
    spark: SparkSession, name: str, snapshot: Snapshot
) -> DataFrame:
    """Read an export back and return a single row with its row count and control total."""
    return snapshot.read(spark).agg(
        lit(name).alias("report_name"),
        lit(snapshot.file_format).alias("file_format"),
        count("*").alias("row_count"),
        sum_money_or_zero(get_report_spec(name).control_column).alias("control_total"),
        lit(snapshot.path).alias("export_path"),
    )


def get_latest_alert_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the changes between the two latest complete low-stock alert exports in `output_dir`."""
    snapshots = list_complete_snapshots(spark, output_dir, "low_stock_alert")
    if len(snapshots) < 2:
        raise FileNotFoundError(
            f"{output_dir} holds {len(snapshots)} complete low-stock alerts, and a comparison needs two"
        )
    return inventory.alert_changes(snapshots[-2].read(spark), snapshots[-1].read(spark))
