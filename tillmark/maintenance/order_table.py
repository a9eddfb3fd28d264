"""Orders partitioned by month, so each month can be read, dropped, overwritten or updated independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillmark.functions.dates import Period, month_start
from tillmark.functions.money import sum_money
from tillmark.maintenance.changes import (
    ORDER_COLUMNS,
    corrected_orders,
    collect_order_months,
    get_pending_changes,
    get_affected_rows,
)
from tillmark.sinks.tables import KeyedTable, MonthPartitionedTable
from tillmark.sources.shop import ORDER_MONTH, Shop, filter_orders_in_period
from tillmark.workspace import materialize


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.select(*ORDER_COLUMNS, month_start("order_date").alias(ORDER_MONTH))


class OrderTable:
    """An orders table with one partition per calendar month, sorted by `order_date`, and one for null dates."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.months = MonthPartitionedTable(
            spark, f"{folder}/orders", ORDER_MONTH, sort_by=["order_date"]
        )
        self._applied = KeyedTable(spark, f"{folder}/applied_changes", ["order_id"])

    def store(self, orders: DataFrame) -> None:
        """Overwrite the table with a new extract and clear the record of applied changes."""
        if self._applied.exists():
            self._applied.replace(self._applied.read().filter(lit(False)))
        self.months.replace(_with_month(orders))

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all orders, or only those in `period` using partition pruning."""
        if period is None:
            return self.months.read().select(*ORDER_COLUMNS)
        return filter_orders_in_period(
            self.months.read_months(self.months_in(period)), period
        ).select(*ORDER_COLUMNS)

    def months_in(self, period: Period) -> list[date]:
        """Return the months that overlap `period` and contain at least one order."""
        first_month = period.first.replace(day=1)
        return [
            month
            for month in self.months.partitions()
            if month and first_month <= month <= period.last
        ]

    def serving(self, shop: Shop) -> Shop:
        """Return `shop` with its orders backed by this table, so reports on a period use partition pruning."""

        def read_period(period: Period) -> Shop:
            return shop.with_tables(
                shop_orders=self.months.read_months(self.months_in(period))
            ).during(period)

        return Shop(
            lambda table: (
                self.months.read() if table == "shop_orders" else shop.table(table)
            ),
            read_period,
        )

    def partition_summary(self) -> DataFrame:
        """Return the order count, total amount and date range of each partition."""
        return (
            self.months.read()
            .groupBy(ORDER_MONTH)
            .agg(
                count("*").alias("order_count"),
                sum_money("total_amount").alias("total_amount"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"),
            )
        )

    def drop_month(self, month: date) -> None:
        """Drop the partition of an expired month."""
        self.months.drop_months([Period.month(month).first])

    def replace_month(self, month: date, orders: DataFrame) -> None:
        """Overwrite one month's partition with the rows of `orders` that fall in that month."""
        period = Period.month(month)
        self.months.replace_months(
            _with_month(filter_orders_in_period(orders, period)), [period.first]
        )

    def merge_changes(self, changes: DataFrame) -> None:
        """Merge a change log of inserts, updates and deletes, rewriting only the affected partitions.

        The latest applied change is tracked per order, so the log may arrive in any number of batches
        and in any order. Changes are marked as applied last, since applying them is idempotent.
        """
        pending_changes = materialize(get_pending_changes(changes, self._applied))
        months = collect_order_months(get_affected_rows(self.read(), pending_changes))
        if months:
            self.months.replace_months(
                _with_month(
                    corrected_orders(self.months.read_months(months), pending_changes)
                ),
                months,
            )
        self._applied.upsert(pending_changes.select("order_id", "change_id"))
        self._applied.compact()
