"""Streaming job for change data capture (CDC) events on stored orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tillmark.functions.dates import month_start
from tillmark.functions.money import to_money, sum_money_or_zero
from tillmark.maintenance.changes import (
    corrected_orders,
    get_after_images,
    get_before_images,
)
from tillmark.operators.joins import union_all
from tillmark.sinks.tables import Batch, StoredTable
from tillmark.streaming.base import StreamJob


class OrderStatusTotalsStream(StreamJob):
    """Maintain order count and amount per month and status as orders are corrected, moved and deleted.

    The streaming state holds the latest change per order, so an older change that arrives late is
    ignored. Each micro-batch retracts the previously counted version of an order and adds the latest.
    """

    feeds = ("order_changes",)
    delivery_key = ()

    def __init__(
        self, spark: SparkSession, folder: str, stored_orders: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._stored_orders = stored_orders
        self.counted = self._keyed_table("counted_changes", "order_id")
        self.totals = StoredTable(spark, f"{folder}/totals")

    def open_tables(self) -> None:
        if not self.totals.exists():
            self._write_totals([self._contributions(self._stored_orders, 1)])

    def admit(self, changes: DataFrame) -> DataFrame:
        latest_change = max_by(struct(*changes.columns), "change_id")
        return (
            changes.groupBy("order_id")
            .agg(latest_change.alias("change"))
            .select("change.*")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        before_df = get_before_images(self._stored_orders, batch_df)
        if self.counted.exists():
            before_df = corrected_orders(before_df, self.counted.rows_for(batch_df))
        retractions = self._contributions(before_df, -1)
        additions = self._contributions(get_after_images(batch_df), 1)
        self._write_totals([self.totals.read(), retractions, additions], batch)
        # Upsert last, because replaying the write above requires the previously applied changes.
        self.counted.upsert(batch_df, batch)

    def result(self) -> DataFrame:
        return self.totals.read()

    @staticmethod
    def _contributions(orders: DataFrame, sign: int) -> DataFrame:
        return orders.select(
            month_start("order_date").alias("order_month"),
            "status",
            lit(sign).alias("order_count"),
            to_money(col("total_amount") * sign).alias("total_amount"),
        )

    def _write_totals(self, dfs: list[DataFrame], batch: Batch | None = None) -> None:
        totals = (
            union_all(dfs)
            .groupBy("order_month", "status")
            .agg(
                F.sum("order_count").alias("order_count"),
                sum_money_or_zero("total_amount").alias("total_amount"),
            )
        )
        self.totals.replace(totals.filter(col("order_count") > 0), batch)
