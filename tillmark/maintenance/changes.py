"""Change data capture (CDC) helpers for orders. For each order, the change with the highest `change_id` applies."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillmark.functions.dates import month_start
from tillmark.operators.joins import filter_by_key_ranges
from tillmark.operators.top import get_latest_records
from tillmark.sinks.tables import KeyedTable
from tillmark.sources.schemas import SCHEMAS

ORDER_COLUMNS = SCHEMAS["shop_orders"].names


def is_delete() -> Column:
    """Check whether `op` is exactly "delete". Any other op is a full-row upsert."""
    return col("op") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    return get_latest_records(changes, ["order_id"], "change_id")


def get_pending_changes(changes: DataFrame, applied_changes: KeyedTable) -> DataFrame:
    """Return each order's latest change if it is newer than the (order_id, change_id) entry in `applied_changes`."""
    latest_changes = get_latest_changes(changes)
    if not applied_changes.exists():
        return latest_changes
    applied_ids = applied_changes.rows_for(changes).withColumnRenamed(
        "change_id", "applied_id"
    )
    is_new = col("applied_id").isNull() | (col("change_id") > col("applied_id"))
    return (
        latest_changes.join(applied_ids, "order_id", "left")
        .filter(is_new)
        .drop("applied_id")
    )


def _get_changed_ids(changes: DataFrame) -> DataFrame:
    return changes.select(col("order_id").alias("id"))


def get_before_images(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the existing orders that the changes update or delete."""
    ids = _get_changed_ids(latest_changes)
    return (
        filter_by_key_ranges(orders, ids, "id")
        .join(ids, "id", "left_semi")
        .select(*ORDER_COLUMNS)
    )


def get_after_images(latest_changes: DataFrame) -> DataFrame:
    """Return the new version of each inserted or updated order."""
    return (
        latest_changes.filter(~is_delete())
        .withColumnRenamed("order_id", "id")
        .select(*ORDER_COLUMNS)
    )


def get_affected_rows(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the before and after images of each changed order, which identify its old and new groups."""
    return get_before_images(orders, latest_changes).unionByName(
        get_after_images(latest_changes)
    )


def corrected_orders(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return all orders with the changes applied. This operation is idempotent."""
    unchanged_orders = orders.join(
        _get_changed_ids(latest_changes), "id", "left_anti"
    ).select(*ORDER_COLUMNS)
    return unchanged_orders.unionByName(get_after_images(latest_changes))


def collect_order_months(orders: DataFrame) -> set[date | None]:
    """Collect the distinct order months, with `None` for orders without a date."""
    return {
        month
        for (month,) in orders.select(month_start("order_date")).distinct().collect()
    }


def filter_new_rows(feed: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the feed rows whose id is not in the target table."""
    return feed.join(filter_by_key_ranges(target_df, feed, "id"), "id", "left_anti")


def append_new_orders(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the existing orders plus the deduplicated new orders from the feed."""
    incoming_orders = feed.select(*ORDER_COLUMNS).distinct()
    return orders.select(*ORDER_COLUMNS).unionByName(
        filter_new_rows(incoming_orders, orders)
    )
