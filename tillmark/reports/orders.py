"""Order-level and line-level reports."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillmark.functions.bands import first_match
from tillmark.functions.dates import Period, calendar_day_diff, month_start
from tillmark.functions.money import to_money, sum_money, zero_if_null, safe_divide
from tillmark.operators.joins import lookup_join
from tillmark.operators.sequences import (
    following,
    group_size,
    group_sum,
    latest,
    with_window_measures,
    position,
    lag,
    running_sum,
)
from tillmark.reports import facts
from tillmark.sources.shop import Shop, filter_orders_in_period
from tillmark.workspace import materialize


def orders_by_status(shop: Shop, period: Period) -> DataFrame:
    """Return the period's order count and total amount by status, without normalizing status values."""
    return (
        filter_orders_in_period(shop.orders, period)
        .groupBy("status")
        .agg(
            count("*").alias("order_count"),
            sum_money("total_amount").alias("total_amount"),
        )
    )


def order_details(shop: Shop) -> DataFrame:
    """Return sold lines of catalog products, enriched with order and product columns and total units per order.

    Units are aggregated and joined back because a window would put a very large order in a single task.
    Product attributes are joined last to avoid shuffling their strings with the lines.
    """
    lines = facts.order_lines(shop)
    catalog = facts.catalog(shop)
    orders = (
        lines.join(catalog, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("order_units"))
        .join(facts.completed_orders(shop), "order_id")
    )
    details = lookup_join(lines, orders, "order_id").join(catalog, "product_id")
    return details.select(
        "item_id",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        facts.line_revenue().alias("line_revenue"),
        "order_units",
    )


def order_gaps(shop: Shop) -> DataFrame:
    """Number each customer's orders in both directions and compute days to adjacent orders and running spend."""
    history = with_window_measures(
        facts.customer_orders(shop).drop("status"),
        partition_by=["customer_id"],
        order_by=["order_date", "order_id"],
        order_no=position(),
        orders=group_size(),
        previous_date=lag(col("order_date")),
        next_date=following(col("order_date")),
        running_spend=running_sum(to_money("total_amount")),
    )
    return history.select(
        "order_id",
        "customer_id",
        "order_no",
        (col("orders") - col("order_no") + 1).alias("order_no_from_end"),
        calendar_day_diff("order_date", "previous_date").alias("days_since_previous"),
        calendar_day_diff("next_date", "order_date").alias("days_until_next"),
        "running_spend",
    )


def duplicate_orders(
    shop: Shop, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find likely duplicates: orders placed within `max_gap` of the previous one with the same customer and amount.

    Consecutive duplicates form a run. Each row includes the run's first order ID and its own sequence number.
    """
    match_keys = ["customer_id", "total_amount"]
    sort_keys = ["order_date", "order_id"]
    order_time = col("order_date")
    orders = shop.orders.select(
        col("id").alias("order_id"), *match_keys, "order_date"
    ).filter(facts.is_set(*match_keys, "order_date"))
    window_measures = {
        "place": position(),
        "previous_time": lag(order_time),
        "next_time": following(order_time),
    }
    orders_in_runs = (
        with_window_measures(orders, match_keys, sort_keys, **window_measures)
        .withColumn(
            "is_repeat",
            coalesce(order_time <= col("previous_time") + max_gap, lit(False)),
        )
        .filter(col("is_repeat") | (col("next_time") <= order_time + max_gap))
        .select("order_id", *match_keys, "place", "is_repeat")
    )
    run_start = when(~col("is_repeat"), struct("order_id", "place"))
    return (
        with_window_measures(
            materialize(orders_in_runs), match_keys, ["place"], start=latest(run_start)
        )
        .filter("is_repeat")
        .select(
            "order_id",
            *match_keys,
            col("start.order_id").alias("first_order_id"),
            (col("place") - col("start.place")).alias("repeat_no"),
        )
    )


def order_value_percentiles(
    shop: Shop, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each month's mean order value and exact nearest-rank percentiles, without interpolation."""
    amount = col("total_amount")
    order_count = col("orders")
    histogram = (
        facts.completed_orders(shop)
        .filter(facts.is_set("order_date", "total_amount"))
        .groupBy(month_start("order_date").alias("sales_month"), amount)
        .agg(count("*").alias("orders"))
    )
    cumulative = with_window_measures(
        materialize(histogram),
        ["sales_month"],
        [amount],
        up_to_here=running_sum(order_count),
        in_month=group_sum(order_count),
    )
    percentile_exprs = [
        F.min(
            when(col("up_to_here") * 100 >= col("in_month") * percentile, amount)
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return cumulative.groupBy("sales_month").agg(
        F.sum(order_count).alias("order_count"),
        safe_divide(sum_money(amount * order_count), F.sum(order_count)).alias(
            "avg_order_value"
        ),
        *percentile_exprs,
    )


def order_total_reconciliation(shop: Shop) -> DataFrame:
    """Return orders of any status whose total differs from the sum of their lines, or where either is missing."""
    order_totals = shop.orders.select(
        col("id").alias("order_id"), "total_amount", lit(True).alias("is_stored")
    )
    line_totals = (
        facts.order_lines(shop)
        .filter(facts.is_set("order_id"))
        .groupBy("order_id")
        .agg(
            F.sum(facts.line_revenue()).alias("lines_amount"),
            count("*").alias("line_count"),
        )
    )
    difference = to_money(col("total_amount") - col("lines_amount"))
    issue = first_match(
        [
            (col("is_stored").isNull(), "no_order"),
            (col("line_count").isNull(), "no_lines"),
            (col("total_amount").isNull(), "no_total"),
            (difference != 0, "mismatch"),
        ]
    )
    return (
        order_totals.join(line_totals, "order_id", "full")
        .select(
            "order_id",
            issue.alias("issue"),
            "total_amount",
            "lines_amount",
            difference.alias("difference"),
            zero_if_null("line_count").alias("line_count"),
        )
        .filter(facts.is_set("issue"))
    )
