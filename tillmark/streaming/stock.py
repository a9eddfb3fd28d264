"""Streaming job that decrements stock levels as order lines arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmark.functions.dates import Period
from tillmark.maintenance.changes import filter_new_rows
from tillmark.reports import facts
from tillmark.reports.inventory import (
    CRITICAL,
    LOW,
    days_of_stock,
    stock_and_demand,
    stock_status,
)
from tillmark.sinks.tables import Batch
from tillmark.sources.shop import Shop
from tillmark.streaming.base import StreamJob, compute_updated_totals


class LowStockStream(StreamJob):
    """Flag products with under 30 days of stock left, based on sales in the 90 days up to `snapshot_date`.

    Returned items are added back to stock, and a product's alert is removed once its stock recovers.
    """

    feeds = ("order_item_feed",)
    RATE_DAYS = 90

    def __init__(
        self, spark: SparkSession, folder: str, shop: Shop, snapshot_date: date
    ) -> None:
        super().__init__(spark, folder)
        self._shop, self._rate_period = shop, Period.ending(
            snapshot_date, self.RATE_DAYS
        )
        self.stock = self._keyed_table("stock", "product_id")
        self.alerts = self._keyed_table("alerts", "product_id")

    def open_tables(self) -> None:
        if self.alerts.exists():
            return
        self.stock.replace(
            stock_and_demand(self._shop, self._rate_period)
            .filter(col("units_sold") > 0)
            .select(
                "product_id",
                lit(0).cast("long").alias("units_taken"),
                col("stock_quantity").alias("stock_left"),
                col("units_sold").alias("units_sold_90"),
            )
        )
        self._update_alerts(self.stock.read())

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        net_units = F.sum("quantity")
        increments = (
            filter_new_rows(batch_df, self._shop.order_items)
            .filter(facts.is_set("product_id", "quantity"))
            .groupBy("product_id")
            .agg(
                net_units.alias("units_taken"),
                (-net_units).alias("stock_left"),
                lit(0).alias("units_sold_90"),
            )
        )
        self.stock.upsert(
            compute_updated_totals(self.stock, increments).filter(
                col("units_sold_90") > 0
            ),
            batch,
        )
        self._update_alerts(self.stock.last_written(), batch)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _update_alerts(self, products: DataFrame, batch: Batch | None = None) -> None:
        stock_args = col("stock_left"), col("units_sold_90"), self.RATE_DAYS
        status_df = products.withColumns(
            {
                "days_until_stockout": days_of_stock(*stock_args),
                "stock_status": stock_status(*stock_args),
            }
        )
        self.alerts.upsert(
            status_df, batch, remove=~col("stock_status").isin(CRITICAL, LOW)
        )
