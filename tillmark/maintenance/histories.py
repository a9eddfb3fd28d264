"""Reconstruct order status and product price history from the feeds, as the shop tables hold only current state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillmark.functions.money import zero_if_null
from tillmark.maintenance.changes import is_delete
from tillmark.operators.periods import build_state_history
from tillmark.sources.rules import PRODUCT


def build_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the validity periods of each order's status and deletion flag."""
    snapshot = orders.withColumnRenamed("id", "order_id").withColumn(
        "deleted", lit(False)
    )
    change_log = changes.withColumns(
        {"status": when(~is_delete(), col("status")), "deleted": is_delete()}
    )
    return build_state_history(snapshot, change_log, "order_id", ["status", "deleted"])


def build_price_history(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the validity periods of each product's list price and in-stock flag, ignoring invalid feed rows."""
    derived_columns = {
        "product_id": col("id"),
        "in_stock": zero_if_null("stock_quantity") > 0,
    }
    change_log = feed.filter(PRODUCT.first_breach().isNull())
    return build_state_history(
        products.withColumns(derived_columns),
        change_log.withColumns(derived_columns),
        "product_id",
        ["price", "in_stock"],
    )
