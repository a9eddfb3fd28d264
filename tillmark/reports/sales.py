"""Sales reports: daily, weekly and monthly totals, top categories and anomaly detection."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayname,
    desc,
    greatest,
    grouping,
    lag,
    least,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tillmark.functions.dates import Period, month_start, week_start
from tillmark.functions.money import (
    sum_money,
    sum_money_or_zero,
    zero_if_null,
    percent,
    percent_change,
    safe_divide,
)
from tillmark.operators.calendars import (
    calendar_window,
    fill_missing_days,
    join_date_spine,
)
from tillmark.operators.top import get_top_n_per_group
from tillmark.reports import facts
from tillmark.sources.shop import Shop

# Downstream consumers match on these exact strings, so do not correct their spelling.
NO_CATEGORY = "N/A"
ANOMALY_FLAG = "Need to be Check"
NORMAL_FLAG = "Normal"
DAILY_REPORT_TYPE = "daily_sales"


def daily_sales_totals(shop: Shop, period: Period) -> DataFrame:
    """Return revenue, order count and average order value for each day, zero-filling days without sales."""
    daily_totals = (
        facts.completed_orders(shop.during(period))
        .groupBy(to_date("order_date").alias("sales_date"))
        .agg(*facts.order_totals())
    )
    measures = [
        zero_if_null(name).alias(name)
        for name in ("total_revenue", "total_orders", "average_order_value")
    ]
    return join_date_spine(daily_totals, period, "sales_date").select(
        "sales_date", *measures
    )


def select_top_category_per_day(category_revenue: DataFrame) -> DataFrame:
    """Select each day's highest-revenue category from rows of (sales_date, category, category_revenue).

    Ties are broken by category name in code point order. Uncategorized products form one group,
    which sorts last in ties and is labeled `N/A`.
    """
    sort_keys = [desc("category_revenue"), asc_nulls_last("category")]
    return get_top_n_per_group(category_revenue, ["sales_date"], sort_keys, 1).select(
        "sales_date",
        coalesce("category", lit(NO_CATEGORY)).alias("top_category"),
        "category_revenue",
    )


def daily_category_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate line revenue by (sales_date, category). `lines` must include `order_date` and `category`."""
    return lines.groupBy(to_date("order_date").alias("sales_date"), "category").agg(
        F.sum(facts.line_revenue()).alias("category_revenue")
    )


def daily_top_category(shop: Shop, period: Period) -> DataFrame:
    """Return the top category by line revenue for each day of the period, or `N/A` and 0 on days without sales."""
    revenue = daily_category_revenue(facts.sold_products(shop.during(period)))
    return join_date_spine(
        select_top_category_per_day(revenue), period, "sales_date"
    ).select(
        "sales_date",
        coalesce("top_category", lit(NO_CATEGORY)).alias("top_category"),
        zero_if_null("category_revenue").alias("category_revenue"),
    )


def daily_summary(shop: Shop, period: Period) -> DataFrame:
    """Return the sales totals and top category for each day of the period."""
    top_category = daily_top_category(shop, period).select("sales_date", "top_category")
    return daily_sales_totals(shop, period).join(top_category, "sales_date")


def daily_sales_payload(
    shop: Shop, period: Period, generated_at: datetime | None = None
) -> DataFrame:
    """Build one nested summary per day in the schema that the reporting endpoint expects."""
    timestamp = (
        (generated_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    revenue = col("total_revenue").cast("double").alias("total_revenue")
    return daily_summary(shop, period).select(
        lit(DAILY_REPORT_TYPE).alias("report_type"),
        col("sales_date").cast("string").alias("date"),
        struct(revenue, "total_orders", "average_order_value", "top_category").alias(
            "data"
        ),
        lit(timestamp).alias("generated_at"),
    )


def _compare_to_moving_average(
    revenue_column: str, frame: WindowSpec, threshold_pct: int
) -> tuple[Column, Column, Column]:
    """Return the moving average, the percentage deviation from it and the anomaly flag.

    Both sides of the comparison are scaled by the number of days, so the flag involves no division
    and a deviation of exactly the threshold is never flagged.
    """
    total = F.sum(revenue_column).over(frame)
    num_days = count("*").over(frame)
    scaled_diff = col(revenue_column) * num_days - total
    is_anomaly = (total != 0) & (
        F.abs(scaled_diff) * 100 > F.abs(total) * threshold_pct
    )
    return (
        safe_divide(total, num_days),
        percent(scaled_diff, total),
        when(is_anomaly, ANOMALY_FLAG).otherwise(NORMAL_FLAG),
    )


def sales_trend(
    shop: Shop,
    as_of: date,
    days: int = 90,
    window_days: int = 7,
    threshold_pct: int = 30,
) -> DataFrame:
    """Return gap-filled daily sales up to `as_of` with moving averages and a revenue anomaly flag.

    The moving average includes the current day and uses a partial window at the start of the period.
    """
    frame = calendar_window("sales_date").rowsBetween(1 - window_days, 0)
    moving_avg, deviation, flag = _compare_to_moving_average(
        "total_revenue", frame, threshold_pct
    )
    return (
        daily_sales_totals(shop, Period.ending(as_of, days))
        .select(
            "sales_date",
            "total_orders",
            "total_revenue",
            moving_avg.alias(f"avg_{window_days}_days_revenue"),
            avg("total_orders").over(frame).alias(f"avg_{window_days}_days_orders"),
            deviation.alias(f"current_date_revenue_vs_{window_days}_days_avg_pct"),
            dayname("sales_date").alias("day_of_week"),
            flag.alias("flag"),
        )
        .orderBy("sales_date")
    )


def category_sales_anomalies(
    shop: Shop,
    as_of: date,
    days: int = 90,
    window_days: int = 7,
    threshold_pct: int = 30,
) -> DataFrame:
    """Apply the `sales_trend` anomaly check to the line revenue of each category with sales in the period."""
    period = Period.ending(as_of, days)
    revenue = daily_category_revenue(facts.sold_products(shop.during(period)))
    frame = calendar_window("sales_date", "category").rowsBetween(1 - window_days, 0)
    moving_avg, deviation, flag = _compare_to_moving_average(
        "category_revenue", frame, threshold_pct
    )
    return fill_missing_days(
        revenue, ["category"], period, "sales_date", "category_revenue"
    ).select(
        "category",
        "sales_date",
        col("category_revenue").alias("total_revenue"),
        moving_avg.alias(f"avg_{window_days}_days_revenue"),
        deviation.alias("deviation_pct"),
        flag.alias("flag"),
    )


def weekly_sales(shop: Shop) -> DataFrame:
    """Return revenue, order count and average order value for each week with sales. Weeks start on Monday."""
    orders = facts.completed_orders(shop).filter(facts.is_set("order_date"))
    return (
        orders.groupBy(week_start("order_date").alias("week_start"))
        .agg(*facts.order_totals())
        .orderBy("week_start")
    )


def monthly_totals(shop: Shop) -> DataFrame:
    """Return revenue, order count and average order value for each month with sales."""
    orders = facts.completed_orders(shop).filter(facts.is_set("order_date"))
    return orders.groupBy(month_start("order_date").alias("sales_month")).agg(
        *facts.order_totals()
    )


def monthly_sales(shop: Shop) -> DataFrame:
    """Add month-over-month revenue change to `monthly_totals`; null if the previous month had no sales or revenue."""
    month_window = calendar_window("sales_month")
    is_consecutive = add_months(lag("sales_month").over(month_window), 1) == col(
        "sales_month"
    )
    return (
        monthly_totals(shop)
        .withColumn(
            "previous_revenue",
            when(is_consecutive, lag("total_revenue").over(month_window)),
        )
        .withColumn(
            "mom_revenue_change_pct",
            percent_change("total_revenue", "previous_revenue"),
        )
        .drop("previous_revenue")
        .orderBy("sales_month")
    )


def monthly_category_revenue(shop: Shop) -> DataFrame:
    """Aggregate line revenue and units by month and category."""
    return (
        facts.sold_products(shop)
        .filter(facts.is_set("order_date"))
        .groupBy(month_start("order_date").alias("sales_month"), "category")
        .agg(*facts.line_totals())
        .orderBy("sales_month", asc_nulls_last("category"))
    )


def restated_category_revenue(old_shop: Shop, new_shop: Shop) -> DataFrame:
    """Compare `monthly_category_revenue` across two shop snapshots, using 0 where either lacks the row."""
    keys = ["sales_month", "category"]
    old_totals = monthly_category_revenue(old_shop).toDF(
        *keys, "old_revenue", "old_units"
    )
    new_totals = monthly_category_revenue(new_shop).toDF(
        *keys, "new_revenue", "new_units"
    )
    combined = old_totals.unionByName(new_totals, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in combined.columns
            if name not in keys
        )
    )


def category_revenue_bridge(shop: Shop) -> DataFrame:
    """Return the gross-to-net revenue bridge by month and category: list value, discounts and returns.

    `list_value` minus `discounts` minus `returns` equals `total_revenue` in `monthly_category_revenue`.
    Current list prices are used, so a price increase since the sale also appears as a discount.
    """
    quantity = col("quantity")
    revenue = facts.line_revenue()
    list_value = sum_money_or_zero(when(quantity > 0, quantity * col("price")))
    gross_units = F.sum(greatest(quantity, lit(0)))
    returned_units = -F.sum(least(quantity, lit(0)))
    return (
        facts.sold_products(shop)
        .filter(facts.is_set("order_date"))
        .groupBy(month_start("order_date").alias("sales_month"), "category")
        .agg(
            list_value.alias("list_value"),
            (list_value - sum_money_or_zero(when(quantity > 0, revenue))).alias(
                "discounts"
            ),
            sum_money_or_zero(when(quantity < 0, -revenue)).alias("returns"),
            sum_money(revenue).alias("total_revenue"),
            percent(returned_units, gross_units).alias("returned_units_pct"),
        )
    )


def sales_cube(shop: Shop) -> DataFrame:
    """Return revenue, units and exact distinct order counts for every combination of month, country and category.

    An order has one month and one country, so order counts are additive across those dimensions. It can span
    categories, so only one of its category rows is flagged for counting when category is rolled up.
    The cube then runs on pre-aggregated rows, avoiding a distinct count and an eightfold expansion of the lines.
    """
    totals = [F.sum(name).alias(name) for name in ("total_revenue", "total_units")]
    dimensions = {
        "by_month": "sales_month",
        "by_country": "country",
        "by_category": "category",
    }
    order_window = Window.partitionBy("order_id").orderBy("category")
    pre_aggregated = (
        facts.order_lines(shop)
        .join(facts.catalog(shop), "product_id", "left")
        .groupBy("order_id", "category")
        .agg(*facts.line_totals())
        .withColumn("stands_for_order", row_number().over(order_window) == 1)
        .join(
            facts.completed_orders(shop).join(
                facts.accounts(shop), "customer_id", "left"
            ),
            "order_id",
        )
        .groupBy(month_start("order_date").alias("sales_month"), "country", "category")
        .agg(
            *totals,
            count("*").alias("orders_in_category"),
            count_if("stands_for_order").alias("orders"),
        )
    )
    order_count = when(
        grouping("category") == 0, F.sum("orders_in_category")
    ).otherwise(F.sum("orders"))
    grouping_flags = [
        (grouping(name) == 0).alias(flag) for flag, name in dimensions.items()
    ]
    return (
        pre_aggregated.cube(*dimensions.values())
        .agg(*grouping_flags, *totals, order_count.alias("order_count"))
        .select(
            *dimensions,
            *dimensions.values(),
            "total_revenue",
            "total_units",
            "order_count",
        )
    )
