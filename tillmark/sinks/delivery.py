"""Deliver report rows to an endpoint directly from the executors, one JSON document per row.

Spark may retry a task, so delivery is at-least-once. Each request carries an idempotency key that is
stable across attempts and runs, which lets the receiver deduplicate.
"""

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillmark.sinks import endpoint as endpoint_module
from tillmark.sinks.endpoint import TOKEN_ENV_VAR, Endpoint, DeliveryReceipt
from tillmark.sinks.exports import JSON_OPTIONS
from tillmark.sinks.tables import StoredTable
from tillmark.workspace import materialize

log = logging.getLogger(__name__)

# Pickle the endpoint module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(endpoint_module)

_RECEIPT_SCHEMA = "key string, delivered boolean, attempts bigint, answer string"


class DeliveryError(RuntimeError):
    """Raised when documents cannot be delivered."""


def to_json_documents(
    report: DataFrame, report_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Serialize each row to a JSON `body`, including null fields, with a `key` like `daily_sales:2025-03-31`."""
    key_parts = [
        coalesce(url_encode(col(name).cast("string")), lit("~")) for name in key_columns
    ]
    return report.select(
        concat_ws(":", lit(report_name), *key_parts).alias("key"),
        to_json(struct(*report.columns), JSON_OPTIONS).alias("body"),
    )


def deliver_documents(
    documents: DataFrame,
    endpoint: Endpoint,
    receipts: StoredTable,
    waves: int = 1,
    tasks: int | None = None,
) -> None:
    """Send the documents not yet marked as delivered in `receipts`, and record each outcome.

    Documents are split into `waves` batches and receipts are committed after each, so a killed job
    resends at most one batch. A task stops sending once a document exhausts its retries, and the call
    fails after that batch's receipts are committed. `tasks` sets the parallelism, and therefore the
    load on the endpoint; by default Spark derives it from the data size.
    """
    if not endpoint.token:
        raise DeliveryError(
            f"no bearer token: set {TOKEN_ENV_VAR} or give the endpoint one"
        )
    if receipts.exists():
        documents = documents.join(
            receipts.read().filter("delivered"), "key", "left_anti"
        )
    batches = [documents]
    if waves > 1:
        wave = pmod(xxhash64("key"), lit(waves))
        pending = materialize(
            documents.withColumn("wave", wave).sortWithinPartitions("wave")
        )
        batches = [
            pending.filter(col("wave") == wave_index) for wave_index in range(waves)
        ]
    for batch in batches:
        _send_batch(
            batch.repartition(tasks, "key") if tasks else batch.repartition("key"),
            endpoint,
            receipts,
        )


def _send_batch(
    documents: DataFrame, endpoint: Endpoint, receipts: StoredTable
) -> None:
    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retries_exhausted = Event()

        def send_document(key: str, body: str) -> DeliveryReceipt | None:
            if retries_exhausted.is_set():
                return None
            receipt = endpoint.send(key, body)
            if not receipt.delivered:
                retries_exhausted.set()
            return receipt

        with ThreadPoolExecutor(endpoint.requests_per_task) as pool:
            for batch in batches:
                results = pool.map(
                    send_document, batch["key"].to_pylist(), batch["body"].to_pylist()
                )
                if receipt_rows := [
                    receipt._asdict() for receipt in results if receipt
                ]:
                    yield pa.RecordBatch.from_pylist(receipt_rows)

    receipts.append(
        documents.sortWithinPartitions("key").mapInArrow(
            send_partition, _RECEIPT_SCHEMA
        )
    )

    first_failure = F.min(when(~col("delivered"), struct("key", "attempts", "answer")))
    delivered_count, failure = (
        receipts.last_written().agg(count_if("delivered"), first_failure).first()
    )
    log.info("delivered %d documents to %s", delivered_count, endpoint.url)
    if failure:
        raise DeliveryError(
            f"{failure.key} was not accepted in {failure.attempts} attempts: {failure.answer}"
        )


def read_accepted_documents(receipts: StoredTable, schema: StructType) -> DataFrame:
    """Parse the accepted documents echoed back by the receiver, with the number of `attempts` for each.

    A delivered key is never resent, so it has one successful receipt even if it was received twice.
    """
    document = from_json("answer", schema, {**JSON_OPTIONS, "mode": "FAILFAST"})
    accepted = (
        receipts.read()
        .filter("delivered")
        .select(document.alias("document"), "attempts")
    )
    return accepted.select("document.*", "attempts")
