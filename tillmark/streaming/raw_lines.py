"""Streaming ingestion of raw order lines from point-of-sale exports."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.maintenance.ingest import OrderDump, screen_lines
from tillmark.sinks.tables import Batch
from tillmark.streaming.base import StreamJob


class OrderDumpStream(StreamJob):
    """Parse incoming lines into typed orders or rejected records, and count both per file.

    Lines are delivered exactly once, so the job needs no state beyond Spark's log of processed files.
    """

    feeds = ("order_dump_lines",)
    delivery_key = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.dump = OrderDump(spark, folder)
        self._growing_tables += [self.dump.orders, self.dump.rejects]

    def admit(self, lines: DataFrame) -> DataFrame:
        return screen_lines(lines)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.dump.store(batch_df, batch)

    def result(self) -> DataFrame:
        return self.dump.file_tally()
