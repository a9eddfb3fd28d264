"""Customer acquisition and retention reports.

Orders are first aggregated to one row per customer and month, or per customer and day. That step
uses partial aggregation before the shuffle and limits even the most active customer to one row per
month or day, so the per-customer window partitions that follow stay small.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    first,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tillmark.functions.dates import (
    Period,
    calendar_day_diff,
    month_start,
    calendar_month_diff,
)
from tillmark.functions.money import sum_money, sum_money_or_zero, zero_if_null, percent
from tillmark.operators.calendars import (
    calendar_window,
    fill_missing_months,
    join_date_spine,
)
from tillmark.reports import facts
from tillmark.sources.shop import Shop, filter_orders_since

COHORT_COLUMNS = (
    "cohort_month",
    "new_customers",
    "first_month_revenue",
    "running_total_customers",
    "retention_rate_percent",
)


def monthly_activity(shop: Shop, since: date | None = None) -> DataFrame:
    """Return each customer's revenue for each month in which they made a purchase."""
    orders = facts.customer_orders(shop)
    if since is not None:
        orders = filter_orders_since(orders, since)
    return orders.groupBy(
        "customer_id", month_start("order_date").alias("sales_month")
    ).agg(sum_money("total_amount").alias("revenue"))


def cohort_members(activity: DataFrame) -> DataFrame:
    """Reduce `monthly_activity` to each customer's first month and whether they bought in the following month."""
    customer_window = calendar_window("sales_month", "customer_id")
    is_retained = (
        lead("sales_month")
        .over(customer_window)
        .eqNullSafe(add_months("sales_month", 1))
    )
    return (
        activity.withColumns(
            {"month_no": row_number().over(customer_window), "retained": is_retained}
        )
        .filter(col("month_no") == 1)
        .select(
            "customer_id",
            col("sales_month").alias("cohort_month"),
            "revenue",
            "retained",
        )
    )


def with_cohort_rates(cohorts: DataFrame) -> DataFrame:
    """Add the running customer total and retention rate from each cohort's `new_customers` and `retained_customers`."""
    return cohorts.withColumns(
        {
            "running_total_customers": F.sum("new_customers").over(
                calendar_window("cohort_month")
            ),
            "retention_rate_percent": percent("retained_customers", "new_customers"),
        }
    )


def cohort_period(start: date, end: date | None) -> Period:
    """Return the period `cohort_retention` reads: from `start` through the month after the last cohort before `end`."""
    if end is None:
        return Period.since(start)
    last_cohort = Period.month(max(start, end - timedelta(days=1)))
    return Period(start, Period.month(last_cohort.last + timedelta(days=1)).last)


def cohort_retention(shop: Shop, start: date, end: date | None = None) -> DataFrame:
    """Return monthly cohorts with their size, first-month revenue, running customer total and next-month retention.

    A customer's cohort is the month of their first order on or after `start`; earlier history is
    ignored. `end` only filters out cohorts that begin on or after it, so the last cohort's retention
    still uses the following month. Later orders are not read.
    """
    members = cohort_members(monthly_activity(shop.during(cohort_period(start, end))))
    if end is not None:
        members = members.filter(col("cohort_month") < end)
    cohorts = members.groupBy("cohort_month").agg(
        count("*").alias("new_customers"),
        F.sum("revenue").alias("first_month_revenue"),
        count_if("retained").alias("retained_customers"),
    )
    return with_cohort_rates(cohorts).select(*COHORT_COLUMNS).orderBy("cohort_month")


def cohort_retention_matrix(shop: Shop) -> DataFrame:
    """Return each cohort's active customers, retention and revenue from its first month to the latest sales month."""
    cohort_activity = (
        monthly_activity(shop)
        .withColumn(
            "cohort_month", F.min("sales_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "sales_month")
        .agg(
            count("*").alias("active_customers"),
            sum_money_or_zero("revenue").alias("revenue"),
        )
    )
    global_window = calendar_window("sales_month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matrix = fill_missing_months(
        cohort_activity.withColumn(
            "latest_month", F.max("sales_month").over(global_window)
        ),
        series=["cohort_month"],
        month="sales_month",
        measures=["active_customers", "revenue"],
        through=col("latest_month"),
    )
    cohort_window = calendar_window("sales_month", "cohort_month")
    return matrix.withColumn(
        "cohort_size", first("active_customers").over(cohort_window)
    ).select(
        "cohort_month",
        calendar_month_diff("sales_month", "cohort_month")
        .cast("long")
        .alias("months_since"),
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("retention_percent"),
        "revenue",
        F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
    )


def monthly_customer_flow(shop: Shop) -> DataFrame:
    """Count each month's new, retained and reactivated buyers, and the previous month's buyers who lapsed."""
    month_gap = col("months_since_previous")
    count_exprs = {
        "active_customers": count("*"),
        "new_customers": count_if(month_gap.isNull()),
        "retained_customers": count_if(month_gap == 1),
        "returned_customers": count_if(month_gap > 1),
    }
    previous_month = lag("sales_month").over(
        calendar_window("sales_month", "customer_id")
    )
    monthly_counts = (
        monthly_activity(shop)
        .withColumn(
            "months_since_previous", calendar_month_diff("sales_month", previous_month)
        )
        .groupBy("sales_month")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    previous_active = zero_if_null(
        lag("active_customers").over(calendar_window("sales_month"))
    )
    return fill_missing_months(
        monthly_counts, [], "sales_month", list(count_exprs)
    ).withColumn("lapsed_customers", previous_active - col("retained_customers"))


def rolling_active_customers(
    shop: Shop, period: Period, bands: Sequence[int] = (30, 90, 180, 365)
) -> DataFrame:
    """Return the exact daily count of customers whose latest order is at most N days old, for each N in `bands`.

    A purchase keeps its customer active in a band until it expires or the next purchase supersedes it.
    These intervals never overlap, so a running sum of +1 at each start and -1 at each end counts
    distinct customers without exploding each purchase into one row per day.
    """
    day = col("day")
    next_purchase = col("next_purchase")
    purchases = (
        facts.customer_orders(
            shop.during(Period.ending(period.last, period.days + max(bands)))
        )
        .select("customer_id", to_date("order_date").alias("day"))
        .distinct()
        .withColumn(
            "next_purchase", lead(day).over(calendar_window("day", "customer_id"))
        )
        .groupBy(day, next_purchase)
        .agg(count("*").alias("customers"))
    )
    boundary_events = [
        struct(
            lit(band).alias("band"),
            greatest(event_date, lit(period.first)).alias("sales_date"),
            (col("customers") * sign).alias("change"),
        )
        for band in bands
        for event_date, sign in (
            (day, 1),
            (least(next_purchase, date_add(day, band + 1)), -1),
        )
    ]
    daily_deltas = (
        purchases.select(inline(array(*boundary_events)))
        .groupBy("sales_date")
        .agg(
            *(
                F.sum(when(col("band") == band, col("change"))).alias(f"change_{band}")
                for band in bands
            )
        )
    )
    running_window = calendar_window("sales_date")
    return join_date_spine(daily_deltas, period, "sales_date").select(
        "sales_date",
        *(
            F.sum(zero_if_null(f"change_{band}"))
            .over(running_window)
            .alias(f"active_{band}")
            for band in bands
        ),
    )


def signup_conversion(shop: Shop) -> DataFrame:
    """Return conversion counts and the average days to first order, per sign-up month and country.

    A first order placed before sign-up counts as 0 days.
    """
    first_orders = (
        facts.completed_orders(shop)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"), count("*").alias("orders"))
    )
    days_to_first_order = calendar_day_diff("first_order", "created_at")
    return (
        facts.accounts(shop)
        .join(first_orders, "customer_id", "left")
        .groupBy(month_start("created_at").alias("signup_month"), "country")
        .agg(
            count("*").alias("customer_count"),
            count("orders").alias("buyers"),
            count_if(col("orders").isNull()).alias("never_bought"),
            avg(when(days_to_first_order < 0, 0).otherwise(days_to_first_order)).alias(
                "avg_days_to_first_order"
            ),
        )
    )
