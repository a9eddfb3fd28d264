"""Base class and shared helpers for streaming jobs.

Feeds are delivered at least once and out of order, and late rows must never be dropped, so there is
no watermark. A job has two stages. The first is a streaming query that tracks seen ids in its state
store. The second merges the new rows into stored tables, pruning reads to the batch's key ranges.
Writes are idempotent: each table records the last batch applied to it, so a batch that Spark replays
after a restart updates only the tables it had not yet written.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery

from tillmark.session import SHUFFLE_PARTITIONS_SETTING, using_settings
from tillmark.sinks.tables import Batch, AppendableTable, KeyedTable, StoredTable
from tillmark.sources.schemas import SCHEMAS
from tillmark.workspace import materialize

# State never expires, so store it on disk rather than on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, feed_name: str, **options: str
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the feed's declared schema.

    Pass `maxBytesPerTrigger` or `maxFilesPerTrigger` to process a backlog in bounded micro-batches.
    """
    return (
        spark.readStream.schema(SCHEMAS[feed_name]).options(**options).parquet(folder)
    )


def _with_new_key_markers(
    stream_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add a marker row to the stream for each key, in the micro-batch where that key first appears.

    Only keys are kept in state. `dropDuplicates` would shuffle all duplicates of a row to one task,
    whereas an aggregation combines them before the shuffle. The batch timestamp, which is stable
    across replays, distinguishes a first occurrence from a later duplicate.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    markers = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key_columns)
        .agg(is_new)
        .filter("_is_new")
    )
    return stream_df.unionByName(markers, allowMissingColumns=True)


def _deduplicate_batch(batch_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key marked as new by `_with_new_key_markers`. Rows sharing a key must be duplicates."""
    aggs = [
        first(name, ignorenulls=True).alias(name)
        for name in batch_df.columns
        if name not in key_columns
    ]
    return batch_df.groupBy(*key_columns).agg(*aggs).filter("_is_new").drop("_is_new")


def compute_updated_totals(table: KeyedTable, increments: DataFrame) -> DataFrame:
    """Add each non-key column of `increments` to the stored total for the same key.

    A total stays null until a non-null value arrives. Only the changed keys are returned, ready for an upsert.
    """
    if table.exists():
        increments = materialize(increments)
        increments = increments.unionByName(
            table.rows_for(increments).select(*increments.columns)
        )
    measures = [name for name in increments.columns if name not in table.key]
    return increments.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


class StreamJob(ABC):
    """A report updated incrementally from one or more feeds. Its checkpoint, state and tables share one folder."""

    feeds: tuple[str, ...]
    # Deduplication key for the rows returned by `admit`; empty if they contain no duplicates.
    delivery_key: tuple[str, ...] = ("id",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.arrivals = StoredTable(spark, f"{folder}/arrivals")
        self._growing_tables: list[AppendableTable] = []

    def open_tables(self) -> None:
        """Bootstrap any missing tables from stored data. A no-op by default, as most jobs start empty."""

    def admit(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming stage: return the rows to apply, given the input streams in `feeds` order."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Run the batch stage: merge the micro-batch into the tables, passing `batch` to every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the report as currently stored."""

    def start(
        self,
        *streams: DataFrame,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume the job with the given Spark trigger, which defaults to a one-minute interval.

        The first run permanently fixes the number of state partitions (by default, the session's
        shuffle partition count) and the state store provider (RocksDB, unless the session configures one).
        """
        self.open_tables()
        stream_df = self.admit(*streams)
        writer = (
            (
                _with_new_key_markers(stream_df, self.delivery_key)
                if self.delivery_key
                else stream_df
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .foreachBatch(self._process)
        )
        partition_settings = (
            {SHUFFLE_PARTITIONS_SETTING: state_partitions} if state_partitions else {}
        )
        with using_settings(
            self.spark, partition_settings, defaults=_ROCKSDB_STATE_SETTINGS
        ):
            return writer.start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop and compact the tables."""
        self.start(
            *streams, state_partitions=state_partitions, availableNow=True
        ).awaitTermination()
        self.compact()

    def compact(self) -> None:
        """Compact small files. Micro-batches never do this, so call it periodically while the job runs."""
        for table in self._growing_tables:
            table.compact()

    def _keyed_table(self, name: str, *key_columns: str) -> KeyedTable:
        table = KeyedTable(self.spark, f"{self.folder}/{name}", key_columns)
        self._growing_tables.append(table)
        return table

    def _store_arrivals(self, batch_df: DataFrame, batch: Batch) -> None:
        """Overwrite the arrivals table, since most jobs need only the current micro-batch."""
        self.arrivals.replace(batch_df, batch)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the micro-batch runs the stateful query once, and `apply` then reads a static table in the
        # caller's session, where AQE is enabled. A replay must still run the query to restore its state.
        batch = Batch("stream", batch_id)
        if self.arrivals.has_applied(Batch("stream", batch_id + 1)):
            raise RuntimeError(
                f"the progress saved in {self.folder} is older than the tables beside it"
            )
        if self.arrivals.has_applied(batch):
            batch_df.write.format("noop").mode("append").save()
        elif self.delivery_key:
            self._store_arrivals(_deduplicate_batch(batch_df, self.delivery_key), batch)
        else:
            self._store_arrivals(batch_df, batch)
        self.apply(self.arrivals.last_written(), batch)
