"""Materialized views of frequently read reports, with incremental refresh from order changes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.functions.dates import Period
from tillmark.maintenance.changes import (
    corrected_orders,
    get_latest_changes,
    collect_order_months,
    get_affected_rows,
)
from tillmark.operators.joins import hide_partitioning
from tillmark.reports import facts
from tillmark.reports.customers import summarize_customer_orders
from tillmark.reports.sales import monthly_totals
from tillmark.sinks.tables import KeyedTable, MonthPartitionedTable
from tillmark.sources.rules import COMPLETED
from tillmark.sources.shop import Shop, filter_orders_in_period
from tillmark.workspace import materialize


class MonthlySalesView:
    """A materialized view of monthly sales totals, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MonthPartitionedTable(spark, path, "sales_month")

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self, orders: DataFrame) -> None:
        """Rebuild every month."""
        self.table.replace(monthly_totals(Shop.from_frames(shop_orders=orders)))

    def refresh_months(self, orders: DataFrame, months: Collection[date]) -> None:
        """Rebuild the given months without rewriting other partitions."""
        months = {month.replace(day=1) for month in months}
        if not months:
            return
        orders_in_range = filter_orders_in_period(
            orders, Period(min(months), Period.month(max(months)).last)
        )
        self.table.replace_months(
            monthly_totals(Shop.from_frames(shop_orders=orders_in_range)), months
        )

    def refresh_for_changes(self, orders: DataFrame, changes: DataFrame) -> None:
        """Rebuild the months whose completed orders are affected. `orders` is the snapshot before the changes."""
        latest_changes = materialize(get_latest_changes(changes))
        sales = get_affected_rows(orders, latest_changes).filter(
            (col("status") == COMPLETED) & facts.is_set("order_date")
        )
        self.refresh_months(
            corrected_orders(orders, latest_changes), collect_order_months(sales)
        )


class CustomerSummary:
    """Order count and revenue per customer, across all order statuses."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["customer_id"])

    def read(self) -> DataFrame:
        return self.table.read()

    def rebuild(self, orders: DataFrame) -> None:
        """Recompute the summary for all customers."""
        self.table.replace(summarize_customer_orders(orders))

    def repair(self, orders: DataFrame, changes: DataFrame) -> None:
        """Recompute the summary for the affected customers. `orders` is the snapshot before the changes.

        Only their rows are written, and rows for customers with no remaining orders are deleted.
        Recomputing the aggregates, rather than applying deltas, keeps the update idempotent.
        """
        latest_changes = materialize(get_latest_changes(changes))
        affected_ids = materialize(
            get_affected_rows(orders, latest_changes)
            .select("customer_id")
            .dropna()
            .distinct()
        )
        customer_orders = corrected_orders(
            orders.join(affected_ids, "customer_id", "left_semi"), latest_changes
        )
        summary = summarize_customer_orders(hide_partitioning(customer_orders))
        self.table.upsert(
            affected_ids.join(summary, "customer_id", "left"),
            remove=col("order_count").isNull(),
        )
        self.table.compact()
