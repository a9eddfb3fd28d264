"""Date-range reports built from the month-partitioned orders table."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillmark.functions.dates import Period
from tillmark.jobs.exports import compute_control_totals, export_report, start_of_year
from tillmark.maintenance.order_table import OrderTable
from tillmark.operators.joins import union_all
from tillmark.reports.cohorts import cohort_period
from tillmark.sources.shop import Shop

# The date range each report reads for a given report date.
REPORT_PERIODS: dict[str, Callable[[date], Period]] = {
    "sales_trend": lambda day: Period.ending(day, 90),
    "inventory_status": lambda day: Period.ending(day, 90),
    "customer_cohort_export": lambda day: cohort_period(
        start_of_year(day, 1), start_of_year(day)
    ),
    "frequent_customers": lambda day: Period.since(start_of_year(day, 1)),
}


def export_period_reports(
    orders: OrderTable, shop: Shop, report_dates: Mapping[str, date], output_dir: str
) -> DataFrame:
    """Export each named report for its date, reading orders from `orders` and all other tables from `shop`.

    Each report scans only the monthly partitions in its date range, and never the undated partition.
    Returns one row per report with the month and order counts for those partitions, plus the export's
    row count and control total.
    """
    if not report_dates or report_dates.keys() - REPORT_PERIODS.keys():
        raise ValueError(
            f"unknown report among {list(report_dates)}: choose from {', '.join(REPORT_PERIODS)}"
        )
    partitioned_shop = orders.serving(shop)

    def export_and_summarize(name: str, day: date) -> DataFrame:
        months = orders.months_in(REPORT_PERIODS[name](day))
        return compute_control_totals(
            orders.months.spark,
            name,
            export_report(partitioned_shop, name, output_dir, day),
        ).select(
            "report_name",
            lit(len(months)).cast("long").alias("month_count"),
            lit(orders.months.read_months(months).count())
            .cast("long")
            .alias("order_count"),
            "row_count",
            "control_total",
        )

    return union_all(
        export_and_summarize(name, day) for name, day in report_dates.items()
    )
