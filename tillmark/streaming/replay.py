"""Replay stored feeds through a streaming job to rebuild its tables or test it."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from tillmark.session import get_shuffle_partitions
from tillmark.sources.shop import Shop
from tillmark.streaming.base import StreamJob, read_feed

# Every state partition is checkpointed in every micro-batch, so small feeds get at most one per core.
ROWS_PER_STATE_PARTITION = 250_000


def _send_order_key(df: DataFrame) -> Column:
    """Return a numeric sort key for send order: `sent_at` if present, otherwise the raw line number."""
    return (
        col("sent_at").cast("timestamp") if "sent_at" in df.columns else col("line_id")
    ).cast("double")


def replay_feeds(job: StreamJob, shop: Shop, num_chunks: int = 3) -> DataFrame:
    """Replay the job's feeds in chunks, in the order they were sent, and return the job's result.

    Every row belongs to exactly one chunk. The query stops after each chunk and resumes from its
    checkpoint for the next, as it does when a scheduler runs `catch_up`.
    """
    spark = job.spark
    feeds = {name: shop.table(name) for name in job.feeds}
    primary_df = feeds[job.feeds[0]]
    fractions = [i / num_chunks for i in range(num_chunks)]
    num_rows, quantiles = primary_df.agg(
        count("*"), percentile_approx(_send_order_key(primary_df), fractions, 100)
    ).first()
    boundaries = [float("-inf"), *(quantiles or [])[1:], float("inf")]
    target_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_STATE_PARTITION
    )

    for start, end in pairwise(boundaries):
        for name, df in feeds.items():
            sort_key = _send_order_key(df)
            df.filter((sort_key >= start) & (sort_key < end)).write.mode(
                "append"
            ).parquet(f"{job.folder}/landing/{name}")
        streams = [
            read_feed(spark, f"{job.folder}/landing/{name}", name) for name in feeds
        ]
        job.catch_up(
            *streams,
            state_partitions=min(get_shuffle_partitions(spark), target_partitions),
        )
    return job.result()
