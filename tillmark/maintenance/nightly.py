"""Refresh all four shop tables from their feeds and publish them as one consistent release."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from tillmark.maintenance.changes import corrected_orders, get_pending_changes
from tillmark.maintenance.feed_load import OrderLoader
from tillmark.maintenance.upserts import (
    initialize_table,
    upsert_customers,
    upsert_products,
)
from tillmark.operators.joins import union_all
from tillmark.sinks.files import Folder
from tillmark.sinks.tables import KeyedTable, StoredTable
from tillmark.sources.rules import CUSTOMER, ENTITIES, ORDER, ORDER_ITEM, PRODUCT
from tillmark.sources.schemas import SCHEMAS
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize

log = logging.getLogger(__name__)


class ShopStore:
    """Versioned copies of the shop's tables under one folder.

    A refresh updates the tables one at a time, but readers never see intermediate state. They use the
    latest release, a small manifest that pins one version of each table and is written last.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._loader = OrderLoader(spark, folder)
        self._tables = {
            CUSTOMER.table: StoredTable(spark, f"{folder}/customers"),
            PRODUCT.table: StoredTable(spark, f"{folder}/products"),
            ORDER.table: self._loader.orders,
            ORDER_ITEM.table: self._loader.order_items,
        }
        self._applied_changes = KeyedTable(
            spark, f"{folder}/applied_changes", ["order_id"]
        )
        self._releases = Folder(spark, f"{folder}/releases")

    def start_from(self, shop: Shop) -> None:
        """Initialize the four tables from an extract and publish them, unless already done."""
        for entity in (CUSTOMER, PRODUCT):
            initialize_table(self._tables[entity.table], shop.table(entity.table))
        self._loader.start_from(shop)
        if not self._latest_release():
            self._release()

    def published(self) -> Shop:
        """Return a snapshot of the four tables at the latest release, unaffected by later refreshes."""
        versions = self._latest_release()
        if not versions:
            raise FileNotFoundError(
                f"nothing has been published in {self._releases.path}"
            )
        return Shop(
            lambda name: self._tables[name]
            .read_version(versions[name])
            .select(*SCHEMAS[name].names)
        )

    def refresh(self, feeds: Shop) -> None:
        """Apply the customer, product, order and line item feeds, then the order changes, and publish the result.

        Each stage reads the previous stage's output, so customers and products accepted in this run
        pass the foreign key checks. Each stage also detects input it has already processed, so
        rerunning a completed or interrupted refresh produces the same tables.
        """
        stages = {
            "customer upsert": (self._upsert_customers, [CUSTOMER]),
            "product upsert": (self._upsert_products, [PRODUCT]),
            "order load": (self._load_orders, [ORDER, ORDER_ITEM]),
            "change merge": (self._merge_changes, [ORDER]),
        }
        for name, (run_stage, entities) in stages.items():
            start_time = time.monotonic()
            run_stage(feeds)
            counts = (
                f"{self._tables[entity.table].read().count()} rows in {entity.table}"
                for entity in entities
            )
            log.info(
                "%s: %s after %.1f s",
                name,
                " and ".join(counts),
                time.monotonic() - start_time,
            )
        self._release()

    def quarantine(self) -> DataFrame:
        """Return the rejected rows from all refreshes as (feed, reason, row), with `row` serialized as JSON."""

        def read_rejected_rows(feed_name: str) -> DataFrame:
            rejected_df = (
                self._loader.quarantine(feed_name)
                .read()
                .withColumnRenamed("outcome", "reason")
            )
            row_json = to_json(struct(*SCHEMAS[feed_name].names))
            return rejected_df.select(
                lit(feed_name).alias("feed"), "reason", row_json.alias("row")
            )

        return union_all(read_rejected_rows(entity.feed) for entity in ENTITIES)

    def _upsert_customers(self, feeds: Shop) -> None:
        feed_name = CUSTOMER.feed
        upsert_customers(
            self._tables[CUSTOMER.table],
            feeds.table(feed_name),
            self._loader.quarantine(feed_name),
        )

    def _upsert_products(self, feeds: Shop) -> None:
        feed_name = PRODUCT.feed
        upsert_products(
            self._tables[PRODUCT.table],
            feeds.table(feed_name),
            self._loader.quarantine(feed_name),
        )

    def _load_orders(self, feeds: Shop) -> None:
        lookup_tables = {
            entity.table: self._tables[entity.table].read()
            for entity in (CUSTOMER, PRODUCT)
        }
        self._loader.load(feeds.with_tables(**lookup_tables))
        self._loader.order_items.compact()

    def _merge_changes(self, feeds: Shop) -> None:
        """Merge pending order changes. They are marked as applied last, since applying them is idempotent."""
        pending_changes = materialize(
            get_pending_changes(feeds.table("order_changes"), self._applied_changes)
        )
        if not pending_changes.isEmpty():
            self._loader.orders.replace(
                corrected_orders(self._loader.orders.read(), pending_changes)
            )
            self._applied_changes.upsert(
                pending_changes.select("order_id", "change_id")
            )
        for table in (self._loader.orders, self._applied_changes):
            table.compact()

    def _latest_release(self) -> dict[str, int]:
        names = self._releases.names()
        return self._releases.read_record(names[-1]) if names else {}

    def _release(self) -> None:
        versions = {name: table.version for name, table in self._tables.items()}
        if versions != self._latest_release():
            self._releases.publish_record(
                f"{len(self._releases.names()) + 1:010d}.json", versions
            )
