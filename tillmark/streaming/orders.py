"""Streaming jobs that aggregate new orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, to_date, when

from tillmark.functions.money import sum_money_or_zero, safe_divide
from tillmark.maintenance.changes import filter_new_rows
from tillmark.operators.joins import union_all
from tillmark.reports import facts
from tillmark.reports.cohorts import (
    COHORT_COLUMNS,
    cohort_members,
    monthly_activity,
    with_cohort_rates,
)
from tillmark.reports.customers import summarize_customer_orders
from tillmark.sinks.tables import Batch, StoredTable
from tillmark.sources.shop import Shop
from tillmark.streaming.base import StreamJob, compute_updated_totals
from tillmark.workspace import materialize


class CustomerSummaryStream(StreamJob):
    """Maintain order count and revenue per customer across all statuses, optionally only from `since` onward."""

    feeds = ("order_feed",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored_orders: DataFrame,
        since: date | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._stored_orders = stored_orders
        self._since = since
        self.summary = self._keyed_table("summary", "customer_id")

    def open_tables(self) -> None:
        if not self.summary.exists():
            self.summary.replace(
                summarize_customer_orders(self._stored_orders, self._since)
            )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        increments = summarize_customer_orders(
            filter_new_rows(batch_df, self._stored_orders), self._since
        )
        self.summary.upsert(compute_updated_totals(self.summary, increments), batch)

    def result(self) -> DataFrame:
        return self.summary.read()


class DailySalesStream(StreamJob):
    """Maintain daily sales totals and the count of orders sent too late for the next morning's report."""

    feeds = ("order_feed",)
    REPORT_DUE_AFTER = timedelta(days=1, hours=8)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = self._keyed_table("daily_sales", "sales_date")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        day = to_date("order_date")
        increments = (
            facts.completed_orders(Shop.from_frames(shop_orders=batch_df))
            .filter(facts.is_set("order_date"))
            .groupBy(day.alias("sales_date"))
            .agg(
                sum_money_or_zero("total_amount").alias("total_revenue"),
                count("*").alias("total_orders"),
                count_if(
                    col("sent_at") >= day.cast("timestamp_ntz") + self.REPORT_DUE_AFTER
                ).alias("late_orders"),
            )
        )
        totals = compute_updated_totals(self.days, increments)
        self.days.upsert(
            totals.withColumn(
                "average_order_value", safe_divide("total_revenue", "total_orders")
            ),
            batch,
        )

    def result(self) -> DataFrame:
        columns = (
            "sales_date",
            "total_revenue",
            "total_orders",
            "average_order_value",
            "late_orders",
        )
        return self.days.read().select(*columns)


class CohortRetentionStream(StreamJob):
    """Maintain the cohort report from `start` onward. A backdated order can move a customer to an earlier cohort.

    The job stores monthly revenue per customer. Each micro-batch retracts its customers' previous
    contributions from the report and adds their updated ones; no other customer is recomputed.
    """

    feeds = ("order_feed",)
    _COUNTS = (
        "new_customers",
        "retained_customers",
        "priced_customers",
        "first_month_revenue",
    )

    def __init__(
        self, spark: SparkSession, folder: str, stored_orders: DataFrame, start: date
    ) -> None:
        super().__init__(spark, folder)
        self._stored_orders = stored_orders
        self._start = start
        self.activity = self._keyed_table("activity", "customer_id", "sales_month")
        self.report = StoredTable(spark, f"{folder}/cohorts")

    def open_tables(self) -> None:
        if not self.report.exists():
            self.activity.replace(self._activity_of(self._stored_orders))
            self._write_report([self._contributions(self.activity.read(), 1)])

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        incoming = self._activity_of(
            filter_new_rows(batch_df, self._stored_orders)
        ).withColumn("is_new", lit(True))
        existing = self.activity.rows_for(batch_df, on=["customer_id"]).withColumn(
            "is_new", lit(False)
        )
        affected_activity = materialize(existing.unionByName(incoming))
        before = affected_activity.filter(~col("is_new"))
        after = affected_activity.groupBy(*self.activity.key).agg(
            F.sum("revenue").alias("revenue"), bool_or("is_new").alias("is_new")
        )
        self._write_report(
            [
                self.report.read(),
                self._contributions(before, -1),
                self._contributions(after, 1),
            ],
            batch,
        )
        # Upsert last, because replaying the write above requires the activity from before this batch.
        self.activity.upsert(after.filter("is_new").drop("is_new"), batch)

    def result(self) -> DataFrame:
        return self.report.read().select(*COHORT_COLUMNS).orderBy("cohort_month")

    def _activity_of(self, orders: DataFrame) -> DataFrame:
        return monthly_activity(Shop.from_frames(shop_orders=orders), self._start)

    @staticmethod
    def _contributions(activity: DataFrame, sign: int) -> DataFrame:
        return cohort_members(activity).select(
            "cohort_month",
            lit(sign).alias("new_customers"),
            (col("retained").cast("int") * sign).alias("retained_customers"),
            (col("revenue").isNotNull().cast("int") * sign).alias("priced_customers"),
            (col("revenue") * sign).alias("first_month_revenue"),
        )

    def _write_report(self, dfs: list[DataFrame], batch: Batch | None = None) -> None:
        cohorts = (
            union_all(df.select("cohort_month", *self._COUNTS) for df in dfs)
            .groupBy("cohort_month")
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
            .filter(col("new_customers") > 0)
            .withColumn(
                "first_month_revenue",
                when(col("priced_customers") > 0, col("first_month_revenue")),
            )
        )
        self.report.replace(with_cohort_rates(cohorts), batch)
