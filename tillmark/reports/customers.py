"""Customer-level reports on spend, order frequency and category preferences."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    lag,
    lit,
    rank,
    sort_array,
    sqrt,
    to_date,
    when,
)

from tillmark.functions.dates import Period, calendar_day_diff, start_of_day
from tillmark.functions.money import sum_money, zero_if_null, safe_divide
from tillmark.operators.calendars import calendar_window
from tillmark.operators.top import get_top_n, get_top_n_per_group
from tillmark.reports import facts
from tillmark.sources.shop import Shop, filter_orders_since
from tillmark.workspace import materialize


def summarize_customer_orders(
    orders: DataFrame, since: date | None = None
) -> DataFrame:
    """Return order count and revenue per customer, excluding guests. `since` filters out earlier and undated orders."""
    if since is not None:
        orders = filter_orders_since(orders, since)
    return (
        orders.filter(facts.is_set("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            sum_money("total_amount").alias("total_revenue"),
        )
    )


def filter_frequent_customers(
    summary: DataFrame, customers: DataFrame, order_threshold: int = 5
) -> DataFrame:
    """Return known customers with more than `order_threshold` orders, sorted by revenue.

    `summary` is the output of `summarize_customer_orders`.
    """
    return (
        customers.select(col("id").alias("customer_id"), "name", "email")
        .join(summary.filter(col("order_count") > order_threshold), "customer_id")
        .orderBy(desc_nulls_last("total_revenue"), "customer_id")
    )


def frequent_customers(shop: Shop, since: date, order_threshold: int = 5) -> DataFrame:
    """Return customers with more than `order_threshold` orders of any status on or after `since`, sorted by revenue."""
    return filter_frequent_customers(
        summarize_customer_orders(shop.during(Period.since(since)).orders),
        shop.customers,
        order_threshold,
    )


def customer_sales(shop: Shop) -> DataFrame:
    """Return the completed order count and revenue for every account, including those with no orders."""
    return (
        shop.customers.select(
            col("id").alias("customer_id"), "name", "email", "country", "created_at"
        )
        .join(
            summarize_customer_orders(facts.completed_orders(shop)),
            "customer_id",
            "left",
        )
        .withColumns(
            {name: zero_if_null(name) for name in ("order_count", "total_revenue")}
        )
    )


def top_customers(shop: Shop, limit: int = 10) -> DataFrame:
    """Return the known customers with the most revenue from completed orders, breaking ties by lowest id."""
    buyers = (
        facts.accounts(shop)
        .select("customer_id", "customer_name", "email")
        .join(summarize_customer_orders(facts.completed_orders(shop)), "customer_id")
        .withColumn("total_revenue", zero_if_null("total_revenue"))
    )
    return get_top_n(buyers, [desc("total_revenue"), "customer_id"], limit)


def customer_category_ranks(shop: Shop) -> DataFrame:
    """Return each customer's units and revenue per category, with the category's rank and share by units.

    Each window partition has one row per category, regardless of how many order lines the customer has.
    """
    rank_window = Window.partitionBy("customer_id").orderBy(desc("total_units"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        facts.sold_products(shop)
        .filter(facts.is_set("customer_id"))
        .groupBy("customer_id", "category")
        .agg(*facts.line_totals())
        .select(
            "customer_id",
            "category",
            "total_units",
            "total_revenue",
            rank().over(rank_window).cast("long").alias("category_rank"),
            safe_divide("total_units", F.sum("total_units").over(total_window)).alias(
                "unit_share"
            ),
        )
    )


def _get_favourite_categories(shop: Shop) -> DataFrame:
    """Return each customer's top category by units, if not null. Tied categories are comma-separated."""
    top_categories = customer_category_ranks(shop).filter(
        (col("category_rank") == 1) & facts.is_set("category")
    )
    category_names = array_join(sort_array(collect_list("category")), ", ")
    return top_categories.groupBy("customer_id").agg(
        category_names.alias("most_frequent_category")
    )


def _compute_order_cadence(orders: DataFrame, active_period: Period) -> DataFrame:
    """Compute each customer's order count, average order value, and mean and stddev of days between orders.

    Same-day orders are 0 days apart and add nothing to the sum of gaps or squared gaps, so
    the window needs only one row per customer and day.
    """
    daily_orders = (
        orders.groupBy("customer_id", to_date("order_date").alias("day"))
        .agg(
            count("*").alias("orders"),
            count("total_amount").alias("priced_orders"),
            sum_money("total_amount").alias("spend"),
        )
        .withColumn(
            "gap",
            calendar_day_diff(
                "day", lag("day").over(calendar_window("day", "customer_id"))
            ),
        )
    )
    gap_count = (F.sum(when(facts.is_set("day"), col("orders"))) - 1).cast(
        "decimal(18,0)"
    )
    lifetime_days = calendar_day_diff(F.max("day"), F.min("day"))
    sum_squared_gaps = zero_if_null(F.sum(col("gap") * col("gap")))
    return daily_orders.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"),
        safe_divide(lifetime_days, gap_count).alias("avg_days_between_orders"),
        safe_divide(
            sqrt(gap_count * sum_squared_gaps - lifetime_days * lifetime_days),
            gap_count,
        ).alias("stddev_days_between_orders"),
        safe_divide(F.sum("spend"), F.sum("priced_orders")).alias("avg_order_value"),
        lifetime_days.alias("customer_lifetime_days"),
        bool_or(col("day").between(active_period.first, active_period.last)).alias(
            "was_active"
        ),
    )


def _compute_spending_trend(orders: DataFrame, num_orders: int) -> DataFrame:
    """Compare the average value of each customer's last `num_orders` orders with that of their first `num_orders`.

    A single top-N selects both sets, using negated sort keys for the last orders.
    """
    is_last = col("is_last")
    time_since_epoch = col("order_date") - start_of_day(date(1970, 1, 1))
    sort_keys = [
        col("order_date").isNull() != is_last,
        when(is_last, -time_since_epoch).otherwise(time_since_epoch),
        when(is_last, bitwise_not("order_id")).otherwise(col("order_id")),
    ]
    exploded_orders = orders.withColumn("is_last", explode(lit([False, True])))
    early_amount, recent_amount = (
        when(condition, col("total_amount")) for condition in (~is_last, is_last)
    )
    is_increasing = sum_money(recent_amount) * count(early_amount) > sum_money(
        early_amount
    ) * count(recent_amount)
    return (
        get_top_n_per_group(
            exploded_orders, ["customer_id", "is_last"], sort_keys, num_orders
        )
        .groupBy("customer_id")
        .agg(
            when(is_increasing, "Increasing")
            .otherwise("Decreasing")
            .alias("trend_indicator")
        )
    )


def purchase_patterns(
    shop: Shop, year: int, min_orders: int = 3, num_trend_orders: int = 3
) -> DataFrame:
    """Return cadence, top category, average order value, trend and lifetime for repeat customers active in `year`.

    Metrics cover the customer's full history. The trend is `Increasing` only if the last `num_trend_orders`
    orders average strictly more than the first `num_trend_orders`; undated orders count as the latest.
    """
    orders = facts.completed_orders(shop)
    repeat_customers = materialize(
        _compute_order_cadence(orders, Period.year(year))
        .filter(col("was_active") & (col("total_orders") >= min_orders))
        .join(_compute_spending_trend(orders, num_trend_orders), "customer_id")
        .join(
            facts.accounts(shop).select("customer_id", "customer_name", "email"),
            "customer_id",
        )
    )
    filtered_shop = shop.with_tables(
        shop_orders=shop.orders.join(repeat_customers, "customer_id", "left_semi")
    )
    return (
        repeat_customers.join(
            _get_favourite_categories(filtered_shop), "customer_id", "left"
        )
        .select(
            "customer_id",
            "customer_name",
            "email",
            "total_orders",
            "avg_days_between_orders",
            "stddev_days_between_orders",
            "most_frequent_category",
            "avg_order_value",
            "trend_indicator",
            "customer_lifetime_days",
        )
        .orderBy(
            desc("total_orders"), desc_nulls_last("avg_order_value"), "customer_id"
        )
    )
