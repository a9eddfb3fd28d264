"""Product sales reports: rankings, monthly trends and repeat purchases.

Lines are aggregated by product before the catalog join, so best-sellers do not skew it. A single
category can contain most of the catalog, so ranks are computed with `with_window_measures`.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    desc,
    lag,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_date,
    try_element_at,
    unix_date,
    when,
)

from tillmark.functions.dates import calendar_day_diff, month_start
from tillmark.functions.money import (
    sum_money_or_zero,
    zero_if_null,
    percent,
    percent_change,
    safe_divide,
)
from tillmark.operators.calendars import calendar_window, fill_missing_months
from tillmark.operators.sequences import (
    group_size,
    group_sum,
    with_window_measures,
    rank,
)
from tillmark.operators.top import get_top_n, get_top_n_per_group
from tillmark.reports import facts
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize


def _aggregate_monthly_product_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "product_id", month_start("order_date").alias("sales_month")
    ).agg(*facts.line_totals())


def _materialize_with_latest_month(df: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize the DataFrame and compute its latest `sales_month` in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, unix_date(F.max("sales_month")).alias("latest"))
    )
    return materialized, date_from_unix_date(lit(observation.get["latest"]))


def product_performance(shop: Shop, top_pct: int = 20) -> DataFrame:
    """Return each sold product's all-time revenue, category rank and share, and latest month-over-month change.

    The last month is the latest one with any sales, even if it is incomplete; pass
    `shop.as_of(month_end)` to compare full months. Uncategorized products are ranked together but
    have a null share. A product is flagged when its percent rank is at most `top_pct`.
    """
    revenue = col("total_revenue")
    monthly_revenue = collect_list(
        when(facts.is_set("sales_month"), struct("sales_month", revenue))
    )
    # Keep products missing from the catalog until the last month is computed, because their sales count towards it.
    products, last_month = _materialize_with_latest_month(
        _aggregate_monthly_product_sales(facts.sold_lines(shop))
        .groupBy("product_id")
        .agg(
            F.sum(revenue).alias("total_revenue"),
            F.sum("total_units").alias("total_units"),
            F.max("sales_month").alias("sales_month"),
            map_from_entries(
                F.slice(sort_array(monthly_revenue, asc=False), 1, 2)
            ).alias("two_latest_months"),
        )
        .join(
            facts.catalog(shop).select("product_id", "product_name", "category"),
            "product_id",
            "left",
        )
    )
    months = {
        "last_month_revenue": last_month,
        "prev_month_revenue": add_months(last_month, -1),
    }
    matched_products = products.filter(facts.is_set("product_name")).withColumns(
        {
            name: zero_if_null(try_element_at("two_latest_months", month))
            for name, month in months.items()
        }
    )
    ranked = with_window_measures(
        matched_products.drop("two_latest_months", "sales_month"),
        partition_by=["category"],
        order_by=[-revenue],
        revenue_rank=rank(),
        category_products=group_size(),
        category_revenue=group_sum(revenue),
    )
    is_top_ranked = (col("revenue_rank") - 1) * 100 <= (
        col("category_products") - 1
    ) * top_pct
    return ranked.select(
        "product_id",
        "product_name",
        "category",
        "total_revenue",
        "total_units",
        "revenue_rank",
        when(facts.is_set("category"), percent(revenue, "category_revenue")).alias(
            "pct_of_category_revenue"
        ),
        "last_month_revenue",
        "prev_month_revenue",
        percent_change("last_month_revenue", "prev_month_revenue").alias(
            "mom_revenue_change_pct"
        ),
        when(is_top_ranked, f"Top {top_pct}%")
        .otherwise("Normal")
        .alias(f"top_{top_pct}_flag"),
    ).orderBy(asc_nulls_last("category"), "revenue_rank", "product_id")


def product_monthly_trend(shop: Shop) -> DataFrame:
    """Return monthly revenue, growth and category rank per product, from its first sale to the latest sales month."""
    monthly_sales, last_month = _materialize_with_latest_month(
        _aggregate_monthly_product_sales(
            facts.sold_lines(shop).filter(facts.is_set("order_date"))
        ).join(facts.catalog(shop).select("product_id", "category"), "product_id")
    )
    history = fill_missing_months(
        monthly_sales,
        ["product_id"],
        "sales_month",
        ["total_revenue", "total_units"],
        through=last_month,
    ).withColumn(
        "previous_revenue",
        lag("total_revenue").over(calendar_window("sales_month", "product_id")),
    )
    ranked = with_window_measures(
        materialize(history),
        ["sales_month", "category"],
        [-col("total_revenue")],
        revenue_rank=rank(),
    )
    return ranked.select(
        "product_id",
        "sales_month",
        "category",
        "total_revenue",
        "total_units",
        percent_change("total_revenue", "previous_revenue").alias(
            "mom_revenue_change_pct"
        ),
        "revenue_rank",
    )


def top_products(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return the top catalog products by line revenue, breaking ties by lowest product ID."""
    totals = facts.sold_lines(shop).groupBy("product_id").agg(*facts.line_totals())
    product_sales = (
        facts.catalog(shop)
        .select("product_id", "product_name", "category")
        .join(totals, "product_id")
    )
    return get_top_n(product_sales, [desc("total_revenue"), "product_id"], top_n)


def monthly_leaders(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return each month's top customers and products by revenue, with one row per month and rank."""

    def get_monthly_top_n(
        df: DataFrame, key: str, revenue: Column, revenue_alias: str
    ) -> DataFrame:
        totals = (
            df.filter(facts.is_set(key, "order_date"))
            .groupBy(month_start("order_date").alias("sales_month"), key)
            .agg(revenue.alias(revenue_alias))
        )
        return get_top_n_per_group(
            totals, ["sales_month"], [desc(revenue_alias), key], top_n
        )

    customers = get_monthly_top_n(
        facts.completed_orders(shop),
        "customer_id",
        sum_money_or_zero("total_amount"),
        "customer_revenue",
    )
    products = get_monthly_top_n(
        facts.sold_lines(shop),
        "product_id",
        F.sum(facts.line_revenue()),
        "product_revenue",
    )
    return customers.join(products, ["sales_month", "place"], "full")


def product_repurchase(shop: Shop) -> DataFrame:
    """Return each product's buyer count, repeat buyer count (on different days) and mean days between purchases.

    A customer's purchase intervals sum to the span from their first to their last purchase, so no sort is needed.
    """
    buyer_intervals = (
        facts.portioned_sold_lines(shop)
        .filter(
            facts.is_set("product_id", "customer_id", "order_date")
            & (col("quantity") > 0)
        )
        .select("product_id", "customer_id", to_date("order_date").alias("day"))
        .distinct()
        .groupBy("product_id", "customer_id")
        .agg(
            (count("*") - 1).alias("gaps"),
            calendar_day_diff(F.max("day"), F.min("day")).alias("span"),
        )
    )
    return buyer_intervals.groupBy("product_id").agg(
        count("*").alias("buyers"),
        count_if(col("gaps") > 0).alias("repeat_buyers"),
        safe_divide(F.sum("span"), F.sum("gaps")).alias("avg_days_between_purchases"),
    )
