"""Base views and column expressions shared by the reports.

Revenue has two definitions that may differ: an order's billed `total_amount`, and the
`line_revenue` of its lines. Order and customer reports use the first; product and category
reports use the second.

The customers and products tables grow with the shop, so no join here uses a broadcast hint. Each join
is structured so that Spark can broadcast a side based on its measured size, or split a skewed key (a
best-seller or a very large order) across tasks (see `tillmark.operators.joins`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillmark.functions.money import to_money, sum_money_or_zero, safe_divide
from tillmark.operators.joins import size_partitioned_join
from tillmark.sources.rules import COMPLETED
from tillmark.sources.shop import Shop


def accounts(shop: Shop) -> DataFrame:
    """Return the customers with columns renamed to avoid ambiguity in joins."""
    return shop.customers.withColumnsRenamed(
        {"id": "customer_id", "name": "customer_name"}
    )


def catalog(shop: Shop) -> DataFrame:
    """Return the products with columns renamed to avoid ambiguity in joins."""
    return shop.products.withColumnsRenamed(
        {"id": "product_id", "name": "product_name"}
    )


def orders_with_status(shop: Shop, status: str) -> DataFrame:
    """Return the orders that match `status` exactly, keyed by `order_id`."""
    return shop.orders.filter(col("status") == status).withColumnRenamed(
        "id", "order_id"
    )


def completed_orders(shop: Shop) -> DataFrame:
    """Return the orders that count as sales, including undated and guest orders."""
    return orders_with_status(shop, COMPLETED)


def customer_orders(shop: Shop) -> DataFrame:
    """Return the completed orders with a non-null customer and date, as required for customer histories."""
    return completed_orders(shop).filter(is_set("customer_id", "order_date"))


def order_lines(shop: Shop) -> DataFrame:
    """Return all order lines, keyed by `item_id`."""
    return shop.order_items.withColumnRenamed("id", "item_id")


def sold_lines(shop: Shop) -> DataFrame:
    """Join order lines to their completed orders."""
    return order_lines(shop).join(completed_orders(shop), "order_id")


def portioned_sold_lines(shop: Shop) -> DataFrame:
    """Return `sold_lines` in partitions of bounded size, for fine-grained groupings such as product and day."""
    return size_partitioned_join(order_lines(shop), completed_orders(shop), "order_id")


def sold_products(shop: Shop) -> DataFrame:
    """Join `sold_lines` to the product catalog, dropping lines with an unknown product."""
    return sold_lines(shop).join(catalog(shop), "product_id")


def is_set(column: str, *other_columns: str) -> Column:
    """Return a condition that all the columns are non-null, in a form that supports predicate pushdown."""
    condition = col(column).isNotNull()
    return condition & is_set(*other_columns) if other_columns else condition


def line_revenue() -> Column:
    """Return quantity times unit price. Compute it after joins, since its two inputs are cheaper to shuffle."""
    return to_money(col("quantity") * col("unit_price"))


def line_totals() -> list[Column]:
    """Return aggregate expressions for line revenue and units, including returns."""
    return [
        F.sum(line_revenue()).alias("total_revenue"),
        F.sum("quantity").alias("total_units"),
    ]


def order_totals() -> list[Column]:
    """Return aggregate expressions for revenue, order count and average order value. Null amounts count as 0."""
    revenue = sum_money_or_zero("total_amount")
    order_count = count("*")
    return [
        revenue.alias("total_revenue"),
        order_count.alias("total_orders"),
        safe_divide(revenue, order_count).alias("average_order_value"),
    ]
