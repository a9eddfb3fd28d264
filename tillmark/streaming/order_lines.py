"""Streaming jobs that join orders to their order lines, where either side may arrive arbitrarily late.

Spark's stream-stream join would keep all lines of an order in one state partition indefinitely.
Instead, both feeds are appended to one arrivals table, and each micro-batch is joined to it as a static
DataFrame. This prunes files outside the batch's order ids and splits a skewed order across tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from tillmark.functions.bands import first_match
from tillmark.operators.joins import filter_by_key_ranges
from tillmark.reports import facts
from tillmark.reports.sales import select_top_category_per_day, daily_category_revenue
from tillmark.sinks.tables import Batch, StoredTable
from tillmark.sources.rules import COMPLETED
from tillmark.streaming.base import StreamJob, compute_updated_totals


def _select_orders(arrivals: DataFrame) -> DataFrame:
    sent_at = col("sent_at").alias("order_sent_at")
    batch_number = col("batch_number").alias("order_batch")
    return arrivals.filter("is_order").select(
        "order_id", "order_date", "status", sent_at, batch_number
    )


def _select_order_lines(arrivals: DataFrame) -> DataFrame:
    lines = arrivals.filter(~col("is_order"))
    batch_number = col("batch_number").alias("line_batch")
    return lines.select(
        "order_id", "product_id", "quantity", "unit_price", "sent_at", batch_number
    )


class _OrderLineStream(StreamJob):
    feeds = ("order_feed", "order_item_feed")
    delivery_key = ("is_order", "id")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        # Sort orders and lines into separate Parquet pages so that a scan for one can skip the other.
        self.arrivals = StoredTable(
            spark, self.arrivals.path, sort_by=["is_order", "order_id", "id"]
        )
        self._growing_tables.append(self.arrivals)

    def admit(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        orders = orders.select(
            "id", col("id").alias("order_id"), "order_date", "status", "sent_at"
        )
        return orders.withColumn("is_order", lit(True)).unionByName(
            lines.filter(facts.is_set("order_id")).withColumn("is_order", lit(False)),
            allowMissingColumns=True,
        )

    def _store_arrivals(self, batch_df: DataFrame, batch: Batch) -> None:
        """Append to the arrivals table, since the other side of the join may arrive in a later micro-batch."""
        self.arrivals.append(
            batch_df.withColumn("batch_number", lit(batch.number).cast("long")), batch
        )

    def _new_matches(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Join lines to their orders, emitting each match once, in the micro-batch where its later side arrives.

        Earlier lines can only form new matches with new orders, so they are pruned to those orders' id ranges.
        """
        lines = _select_order_lines(batch_df)
        orders = _select_orders(batch_df)
        if batch.number > 0:
            arrivals = self.arrivals.read()
            earlier_lines = _select_order_lines(arrivals).filter(
                col("line_batch") < batch.number
            )
            lines = lines.unionByName(
                filter_by_key_ranges(earlier_lines, orders, "order_id")
            )
            orders = filter_by_key_ranges(
                _select_orders(arrivals), batch_df, "order_id"
            )
        return lines.join(orders, "order_id").filter(
            greatest("line_batch", "order_batch") == batch.number
        )


class DailyTopCategoryStream(_OrderLineStream):
    """Maintain the top category by line revenue for each day with sales."""

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        super().__init__(spark, folder)
        self._categories = products.select(col("id").alias("product_id"), "category")
        self.revenue = self._keyed_table("category_revenue", "sales_date", "category")
        self.winners = self._keyed_table("winners", "sales_date")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        completed_lines = (
            self._new_matches(batch_df, batch)
            .filter(
                (col("status") == COMPLETED)
                & facts.is_set("order_date", "quantity", "unit_price")
            )
            .join(self._categories, "product_id")
        )
        self.revenue.upsert(
            compute_updated_totals(
                self.revenue, daily_category_revenue(completed_lines)
            ),
            batch,
        )
        changed_days = self.revenue.rows_for(
            self.revenue.last_written(), on=["sales_date"]
        )
        self.winners.upsert(select_top_category_per_day(changed_days), batch)

    def result(self) -> DataFrame:
        return self.winners.read()


class OrderCompletenessStream(_OrderLineStream):
    """Track, per order id, whether the order and its lines have arrived and were sent within an hour of each other.

    An outcome is written when the id is first seen and updated as more rows arrive, so no timeout is needed.
    """

    TIMELY_WITHIN = timedelta(hours=1)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.outcomes = self._keyed_table("outcomes", "order_id")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        timely_lines = self._new_matches(batch_df, batch).filter(
            F.abs(col("sent_at") - col("order_sent_at")) <= self.TIMELY_WITHIN
        )
        events = batch_df.select(
            "order_id",
            when(col("is_order"), "orders").otherwise("lines").alias("counter"),
        )
        increments = (
            events.unionByName(
                timely_lines.select("order_id", lit("timely_lines").alias("counter"))
            )
            .groupBy("order_id")
            .agg(
                *(
                    count_if(col("counter") == name).alias(name)
                    for name in ("orders", "lines", "timely_lines")
                )
            )
        )
        other_lines = col("lines") - col("timely_lines")
        outcome = first_match(
            [
                (col("orders") == 0, "no_order"),
                (col("lines") == 0, "no_lines"),
                (other_lines > 0, "late_lines"),
            ],
            "complete",
        )
        counts = compute_updated_totals(self.outcomes, increments)
        self.outcomes.upsert(
            counts.withColumns({"other_lines": other_lines, "outcome": outcome}), batch
        )

    def result(self) -> DataFrame:
        return self.outcomes.read().select(
            "order_id", "timely_lines", "other_lines", "outcome"
        )
