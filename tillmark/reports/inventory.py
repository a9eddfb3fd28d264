"""Inventory reports: days of supply, reorder quantities and stock allocation to pending orders."""

from datetime import date
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    to_date,
    unix_date,
    when,
)

from tillmark.functions.bands import first_match
from tillmark.functions.dates import Period, calendar_day_diff
from tillmark.functions.money import (
    ceil_div,
    floor_div,
    to_money,
    sum_money_or_zero,
    zero_if_null,
    percent,
    safe_divide,
)
from tillmark.operators.sequences import group_sum, with_window_measures, running_sum
from tillmark.reports import facts
from tillmark.sources.rules import PENDING
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize

# Stock statuses, most urgent first, and their thresholds in days of supply.
CRITICAL = "Critical"
LOW = "Low"
ADEQUATE = "Adequate"
DEAD_STOCK = "Dead Stock"
OVERSTOCKED = "Overstocked"
STATUSES_BY_URGENCY = [CRITICAL, LOW, ADEQUATE, DEAD_STOCK, OVERSTOCKED]
CRITICAL_UNDER_DAYS = 7
LOW_UNDER_DAYS = 30
ADEQUATE_UP_TO_DAYS = 90


def days_of_stock(stock: Column, units_sold: Column, days: int) -> Column:
    """Return the days of supply given `units_sold` over `days` days, or null unless `units_sold` is positive."""
    return when(units_sold > 0, safe_divide(stock * days, units_sold))


def stock_status(stock: Column, units_sold: Column, days: int) -> Column:
    """Classify stock by days of supply, using integer arithmetic so that threshold comparisons are exact."""
    return first_match(
        [
            (units_sold <= 0, DEAD_STOCK),
            (stock * days < units_sold * CRITICAL_UNDER_DAYS, CRITICAL),
            (stock * days < units_sold * LOW_UNDER_DAYS, LOW),
            (stock * days <= units_sold * ADEQUATE_UP_TO_DAYS, ADEQUATE),
        ],
        OVERSTOCKED,
    )


def _target_stock(units_sold: Column, days: int, cover_days: int) -> Column:
    """Return the stock needed to cover `cover_days` of sales, rounded up to whole units."""
    return when(units_sold > 0, ceil_div(units_sold * cover_days, days)).otherwise(0)


def _available_stock() -> Column:
    """Return the sellable stock, treating null or negative quantities as 0."""
    return greatest(col("stock_quantity").cast("long"), lit(0))


def stock_and_demand(shop: Shop, period: Period) -> DataFrame:
    """Return every product's stock, with its `units_sold` net of returns and last order date in the period."""
    demand = (
        facts.sold_lines(shop.during(period))
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        facts.catalog(shop)
        .join(demand, "product_id", "left")
        .withColumns(
            {
                "stock_quantity": zero_if_null("stock_quantity").cast("long"),
                "units_sold": zero_if_null("units_sold"),
            }
        )
    )


def inventory_status(
    shop: Shop, as_of: date, days: int = 90, cover_days: int = 45
) -> DataFrame:
    """Return the sales rate, days of supply, status and reorder quantity of each product with sales or stock.

    The rate is computed over the `days` days ending on `as_of`, and the reorder quantity replenishes
    stock to `cover_days` of sales. Rows are sorted with the most urgent first.
    """
    stock = col("stock_quantity")
    units_sold = col("units_sold")
    urgency = array_position(lit(STATUSES_BY_URGENCY), col("stock_status"))
    return (
        stock_and_demand(shop, Period.ending(as_of, days))
        .filter((units_sold > 0) | (stock > 0))
        .select(
            "product_id",
            "product_name",
            "category",
            "stock_quantity",
            units_sold.alias(f"units_sold_{days}"),
            (units_sold / days).alias("daily_sales_rate"),
            days_of_stock(stock, units_sold, days).alias("days_until_stockout"),
            "last_order_date",
            stock_status(stock, units_sold, days).alias("stock_status"),
            greatest(_target_stock(units_sold, days, cover_days) - stock, lit(0)).alias(
                "reorder_quantity"
            ),
        )
        .orderBy(urgency, asc_nulls_first("days_until_stockout"), "product_id")
    )


def low_stock_alert(shop: Shop, as_of: date) -> DataFrame:
    """Return the Critical and Low products from `inventory_status`, sorted by days until stockout."""
    return (
        inventory_status(shop, as_of)
        .filter(col("stock_status").isin(CRITICAL, LOW))
        .drop("daily_sales_rate", "last_order_date")
        .orderBy("days_until_stockout", "product_id")
    )


def alert_changes(previous_alerts: DataFrame, current_alerts: DataFrame) -> DataFrame:
    """Return the products that were added, were removed or changed status between two `low_stock_alert` runs."""
    old = col("old_status")
    new = col("new_status")
    return (
        previous_alerts.select("product_id", col("stock_status").alias("old_status"))
        .join(
            current_alerts.select(
                "product_id", col("stock_status").alias("new_status")
            ),
            "product_id",
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change_type",
            first_match(
                [(old.isNull(), "added"), (new.isNull(), "removed")], "changed"
            ),
        )
    )


def category_stock_turnover(
    shop: Shop, as_of: date, days: int = 90, cover_days: int = 45
) -> DataFrame:
    """Return each category's turnover and the value of its stock, dead stock and shortfall at list prices."""
    stock = _available_stock()
    units_sold = col("units_sold")
    price = col("price")
    shortfall = greatest(_target_stock(units_sold, days, cover_days) - stock, lit(0))
    return (
        stock_and_demand(shop, Period.ending(as_of, days))
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum(stock).alias("stock_units"),
            F.sum(units_sold).alias(f"units_sold_{days}"),
            safe_divide(F.sum(units_sold), F.sum(stock)).alias("turnover"),
            sum_money_or_zero(stock * price).alias("stock_value"),
            sum_money_or_zero(when(units_sold <= 0, stock * price)).alias(
                "dead_stock_value"
            ),
            sum_money_or_zero(shortfall * price).alias("reorder_value"),
        )
    )


def product_sales_rate_history(
    shop: Shop, days: int = 90, cover_days: int = 45
) -> DataFrame:
    """Return each product's trailing sales and target stock for every day on which it sold.

    The window has one row per day. The trailing sum is the difference of two running sums, which
    Spark computes incrementally, whereas a sliding frame would be re-aggregated for every row.
    """
    product_window = Window.partitionBy("product_id").orderBy("day_number")

    def cumulative_units(days_ago: int) -> Column:
        return zero_if_null(
            F.sum("units_sold").over(
                product_window.rangeBetween(Window.unboundedPreceding, -days_ago)
            )
        )

    trailing_units = col("trailing_units")
    return (
        facts.portioned_sold_lines(shop)
        .filter(facts.is_set("product_id", "order_date"))
        .groupBy("product_id", to_date("order_date").alias("sales_date"))
        .agg(F.sum("quantity").alias("units_sold"))
        .withColumn("day_number", unix_date("sales_date"))
        .withColumn("trailing_units", cumulative_units(0) - cumulative_units(days))
        .select(
            "product_id",
            "sales_date",
            "units_sold",
            trailing_units.alias(f"units_sold_{days}"),
            (trailing_units / days).alias("daily_sales_rate"),
            _target_stock(trailing_units, days, cover_days).alias("target_stock"),
        )
    )


def _demand_statistics(shop: Shop, period: Period, bucket_days: int) -> DataFrame:
    """Return revenue and the mean and standard deviation of units per time bucket for catalog products with net sales.

    Buckets without sales count as 0 in both statistics, without generating rows for them.
    """
    num_buckets = period.days // bucket_days
    units = col("units").cast("decimal(18,0)")
    total = F.sum(units)
    return (
        facts.portioned_sold_lines(shop.during(period))
        .groupBy(
            "product_id",
            floor_div(calendar_day_diff("order_date", lit(period.first)), bucket_days),
        )
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(facts.line_revenue()).alias("revenue"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("units").alias("total_units"),
            safe_divide(total, lit(num_buckets)).alias("mean_units"),
            (
                F.sqrt(F.sum(units * units) * num_buckets - total * total) / num_buckets
            ).alias("units_spread"),
        )
        .filter(col("total_units") > 0)
        .join(facts.catalog(shop).select("product_id", "stock_quantity"), "product_id")
    )


def reorder_points(
    shop: Shop, as_of: date, days: int = 90, lead_days: int = 7, spreads: float = 1.65
) -> DataFrame:
    """Return the reorder point of each product with net sales: lead-time demand plus safety stock.

    A flat days-of-supply rule ignores demand variability. Safety stock is `spreads` standard
    deviations of lead-time demand (the z-score); 1.65 gives a service level of about 95%.
    """
    safety_stock = ceil(col("units_spread") * spreads * sqrt(lead_days))
    return (
        _demand_statistics(shop, Period.ending(as_of, days), 1)
        .select(
            "product_id",
            zero_if_null("stock_quantity").cast("long").alias("stock_quantity"),
            col("mean_units").alias("daily_sales_rate"),
            col("units_spread").alias("daily_sales_spread"),
            safety_stock.alias("safety_stock"),
            (_target_stock(col("total_units"), days, lead_days) + safety_stock).alias(
                "reorder_point"
            ),
        )
        .withColumn("reorder_now", col("stock_quantity") <= col("reorder_point"))
    )


def product_stock_classes(shop: Shop, as_of: date, weeks: int = 52) -> DataFrame:
    """Classify each product with net sales by revenue (ABC) and demand variability (XYZ).

    In descending revenue order, a product is A if the preceding products account for under 80% of
    revenue and B if under 95%. It is X if the coefficient of variation of its weekly units is under 0.5
    and Y if under 1.
    """
    revenue = col("total_revenue")
    variation = col("units_spread") / col("mean_units")
    demand_stats = _demand_statistics(shop, Period.ending(as_of, weeks * 7), 7).filter(
        revenue > 0
    )
    ranked = with_window_measures(
        materialize(demand_stats),
        [],
        [-revenue, "product_id"],
        so_far=running_sum(revenue),
        overall=group_sum(revenue),
    )
    preceding_x100 = (col("so_far") - revenue) * 100
    total = col("overall")
    return ranked.select(
        "product_id",
        "total_revenue",
        percent("so_far", total).alias("cumulative_revenue_pct"),
        first_match(
            [(preceding_x100 < total * 80, "A"), (preceding_x100 < total * 95, "B")],
            "C",
        ).alias("value_class"),
        variation.alias("weekly_variation"),
        first_match([(variation < 0.5, "X"), (variation < 1, "Y")], "Z").alias(
            "demand_class"
        ),
    )


def pending_order_allocation(shop: Shop) -> DataFrame:
    """Allocate each product's stock to pending order lines in FIFO order and compute the revenue at risk."""
    quantity = col("quantity").cast("long")
    pending = (
        facts.order_lines(shop)
        .filter(col("quantity") > 0)
        .join(facts.orders_with_status(shop, PENDING), "order_id")
        .join(facts.catalog(shop), "product_id")
        .select(
            "item_id",
            "order_id",
            "product_id",
            "order_date",
            "quantity",
            "unit_price",
            "stock_quantity",
        )
    )
    fifo_order = [col("order_date").isNull(), "order_date", "order_id", "item_id"]
    demand = with_window_measures(
        materialize(pending),
        ["product_id"],
        fifo_order,
        asked_so_far=running_sum(quantity),
    )
    shortfall = least(
        quantity, greatest(col("asked_so_far") - _available_stock(), lit(0))
    )
    return demand.select(
        "item_id",
        "order_id",
        "product_id",
        (quantity - shortfall).alias("allocated_units"),
        shortfall.alias("short_units"),
        to_money(shortfall * col("unit_price")).alias("revenue_at_risk"),
    )
