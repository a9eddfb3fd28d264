"""Validate incoming orders and line items, and append the valid rows exactly once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillmark.functions.bands import first_match
from tillmark.maintenance.changes import filter_new_rows
from tillmark.operators.joins import filter_by_key_ranges
from tillmark.sinks.tables import Batch, StoredTable
from tillmark.sources.rules import ORDER, ORDER_ITEM, Entity
from tillmark.sources.schemas import SCHEMAS
from tillmark.sources.shop import Shop

LOADED = "loaded"


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Return one row per id. Rows that share an id are exact duplicates, so grouping by all columns is enough."""
    return feed.groupBy(*feed.columns).agg(count("*").alias("deliveries"))


def _lookup_foreign_key(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Add a `found_<column>` flag: true if the column matches an id in `table`, otherwise null."""
    return rows.join(
        table.select(col("id").alias(column), lit(True).alias(f"found_{column}")),
        column,
        "left",
    )


def _is_orphaned(column: str) -> Column:
    return col(column).isNotNull() & col(f"found_{column}").isNull()


class OrderLoader:
    """Loads orders and line items into tables under one folder, with a quarantine table for each feed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.orders = StoredTable(spark, f"{folder}/orders")
        self.order_items = StoredTable(spark, f"{folder}/order_items")

    def quarantine(self, feed_name: str) -> StoredTable:
        """Return the table of a feed's rejected rows and their `outcome`."""
        return StoredTable(self._spark, f"{self._folder}/quarantine/{feed_name}")

    def start_from(self, shop: Shop) -> None:
        """Initialize the order and line item tables from `shop` if they do not exist."""
        for entity, table in ((ORDER, self.orders), (ORDER_ITEM, self.order_items)):
            if not table.exists():
                table.replace(
                    shop.table(entity.table).select(*SCHEMAS[entity.table].names)
                )

    def load(self, shop: Shop) -> DataFrame:
        """Load both feeds and return the outcome for each id, as (table_name, id, deliveries, outcome).

        A feed's validation results are persisted before they are applied, so a rerun or restart completes
        and reports the first run's results. Orders are loaded first because line items reference them.
        """
        batch = Batch(
            "_".join(
                Batch.of_content(shop.table(entity.feed)).source
                for entity in (ORDER, ORDER_ITEM)
            )
        )
        order_results = self._load_feed(
            ORDER, self.orders, batch, lambda: self._check_orders(shop)
        )
        line_results = self._load_feed(
            ORDER_ITEM, self.order_items, batch, lambda: self._check_lines(shop)
        )
        return order_results.unionByName(line_results)

    def _load_feed(
        self,
        entity: Entity,
        table: StoredTable,
        batch: Batch,
        validate: Callable[[], DataFrame],
    ) -> DataFrame:
        results_table = StoredTable(
            self._spark, f"{self._folder}/verdicts/{batch.source}/{entity.feed}"
        )
        is_rerun = results_table.exists()
        if not is_rerun:
            results_table.replace(
                validate().select(*SCHEMAS[entity.feed].names, "deliveries", "outcome")
            )
        validation_results = results_table.read()

        new_rows = validation_results.filter(col("outcome") == LOADED).select(
            *SCHEMAS[entity.table].names
        )
        if is_rerun:
            # Another feed may have loaded some of these rows since this load was interrupted.
            new_rows = filter_new_rows(new_rows, table.read())
        self.quarantine(entity.feed).append(
            validation_results.filter(col("outcome") != LOADED), batch
        )
        table.append(new_rows, batch)
        return validation_results.select(
            lit(entity.feed).alias("table_name"), "id", "deliveries", "outcome"
        )

    def _check_orders(self, shop: Shop) -> DataFrame:
        feed = shop.table(ORDER.feed)
        rejection_rules = [
            (col("found_id"), "already_stored"),
            (ORDER.row_breaches()["status", "allowed_value"], "bad_status"),
            (_is_orphaned("customer_id"), "unknown_customer"),
        ]
        return (
            _deduplicate_feed(feed)
            .transform(
                _lookup_foreign_key,
                "id",
                filter_by_key_ranges(self.orders.read(), feed, "id"),
            )
            .transform(_lookup_foreign_key, "customer_id", shop.customers)
            .withColumn("outcome", first_match(rejection_rules, LOADED))
        )

    def _check_lines(self, shop: Shop) -> DataFrame:
        feed = shop.table(ORDER_ITEM.feed)
        rejection_rules = [
            (col("found_id"), "already_stored"),
            (col("quantity").isNull() | col("unit_price").isNull(), "missing_value"),
            (_is_orphaned("order_id"), "unknown_order"),
            (_is_orphaned("product_id"), "unknown_product"),
        ]
        return (
            _deduplicate_feed(feed)
            .transform(
                _lookup_foreign_key,
                "id",
                filter_by_key_ranges(self.order_items.read(), feed, "id"),
            )
            .transform(_lookup_foreign_key, "order_id", self.orders.read())
            .transform(_lookup_foreign_key, "product_id", shop.products)
            .withColumn("outcome", first_match(rejection_rules, LOADED))
        )
