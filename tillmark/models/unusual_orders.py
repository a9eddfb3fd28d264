"""Order anomaly scoring against customer and product baselines, used to explain days flagged by the sales trend.

Amounts, quantities and prices are compared on a signed log scale, which captures relative differences
and also handles zeros, refunds and returns. Deviations are z-scores, measured in standard deviations.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    to_date,
)

from tillmark.functions.bands import first_match
from tillmark.functions.dates import Period
from tillmark.functions.money import zero_if_null, safe_divide
from tillmark.operators.joins import size_partitioned_join
from tillmark.operators.top import get_top_n_per_group
from tillmark.reports import facts
from tillmark.reports.sales import ANOMALY_FLAG, sales_trend
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize

# Weight of the prior in each customer or product baseline, as a number of pseudo-observations.
PRIOR_ROWS = 10
# Relative standard deviations: the floor for any measure, and the one assumed for an order total versus its lines.
MIN_SPREAD, BILLING_SPREAD = 0.1, 0.25
# Minimum absolute z-score for a deviation to be reported as a reason.
DEVIATION_THRESHOLD = 3.0


def _signed_log(col_name: str) -> Column:
    return signum(col_name) * log1p(F.abs(col(col_name).cast("double")))


def _signed_exp(value: Column) -> Column:
    return signum(value) * expm1(F.abs(value))


def _moments(value: Column) -> Column:
    """Aggregate a column into a struct of its count, sum and sum of squares."""
    return struct(
        count(value).alias("rows"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )


def _compute_global_stats(
    group_stats: DataFrame, moments: Column
) -> tuple[Column, Column]:
    """Return the mean and variance across all groups as literal columns."""
    row_count = F.sum(moments.rows)
    mean, mean_square = group_stats.agg(
        *(
            zero_if_null(safe_divide(F.sum(moments[field]), row_count))
            for field in ("total", "squares")
        )
    ).first()
    return lit(mean), lit(mean_square - mean * mean)


def _compute_baseline_and_deviation(
    value: Column, moments: Column, prior_mean: Column, prior_variance: Column
) -> tuple[Column, Column]:
    """Return the smoothed mean of the row's group and the row's z-score against it.

    Leave-one-out statistics prevent an outlier from biasing its own baseline.
    """
    row_count = zero_if_null(moments.rows - 1) + PRIOR_ROWS
    mean = (zero_if_null(moments.total - value) + PRIOR_ROWS * prior_mean) / row_count
    mean_square = (
        zero_if_null(moments.squares - value * value)
        + PRIOR_ROWS * (prior_variance + prior_mean * prior_mean)
    ) / row_count
    return mean, (value - mean) / sqrt(
        greatest(mean_square - mean * mean, lit(MIN_SPREAD**2))
    )


def _compute_line_deviations(shop: Shop, lines: DataFrame) -> DataFrame:
    """Return each order's line total and its largest absolute quantity and price z-scores against product baselines."""
    log_quantity = _signed_log("quantity")
    log_price = _signed_log("unit_price")
    quantity_moments = col("quantities")
    price_moments = col("prices")
    product_stats = materialize(
        shop.order_items.groupBy("product_id")
        .agg(
            _moments(log_quantity).alias("quantities"),
            _moments(log_price).alias("prices"),
        )
        .join(
            facts.catalog(shop).select(
                "product_id", _signed_log("price").alias("list_price")
            ),
            "product_id",
        )
    )
    _, quantity_deviation = _compute_baseline_and_deviation(
        log_quantity,
        quantity_moments,
        *_compute_global_stats(product_stats, quantity_moments),
    )
    _, price_deviation = _compute_baseline_and_deviation(
        log_price, price_moments, col("list_price"), lit(MIN_SPREAD**2)
    )
    return (
        size_partitioned_join(lines, product_stats, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum(facts.line_revenue()).alias("lines_amount"),
            F.max(F.abs(quantity_deviation)).alias("quantity_deviation"),
            F.max(F.abs(price_deviation)).alias("price_deviation"),
        )
    )


def _collect_flagged_days(shop: Shop, as_of: date) -> list[date]:
    return [
        row.sales_date
        for row in sales_trend(shop, as_of).collect()
        if row.flag == ANOMALY_FLAG
    ]


def score_orders(shop: Shop, as_of: date) -> DataFrame:
    """Score each completed order, returning four deviations, their combined `unusual_score` and the `main_reason`.

    The deviations compare the amount with the customer baseline, quantity and price with the product
    baselines, and the order total with the line total. Each defaults to 0 if it cannot be computed.
    `excess_revenue` is the amount minus the customer baseline, and `on_flagged_day` marks orders on
    days flagged by the sales trend up to `as_of`. Guest order amounts and unknown product quantities
    fall back to the global baseline.
    """
    return _compute_anomaly_scores(
        shop,
        facts.completed_orders(shop),
        facts.order_lines(shop),
        _collect_flagged_days(shop, as_of),
    )


def _compute_anomaly_scores(
    shop: Shop, orders: DataFrame, lines: DataFrame, flagged_days: Collection[date]
) -> DataFrame:
    """Score the given orders and their lines against baselines from the shop's full history."""
    log_amount = _signed_log("total_amount")
    amount_moments = col("amounts")
    orders_with_amount = facts.completed_orders(shop).filter(
        facts.is_set("total_amount")
    )
    customer_stats = materialize(
        orders_with_amount.groupBy("customer_id").agg(
            _moments(log_amount).alias("amounts")
        )
    )
    log_baseline, amount_deviation = _compute_baseline_and_deviation(
        log_amount,
        amount_moments,
        *_compute_global_stats(customer_stats, amount_moments),
    )
    deviations = {
        "amount": amount_deviation,
        "quantity": col("quantity_deviation"),
        "price": col("price_deviation"),
        "billing": (log_amount - _signed_log("lines_amount")) / BILLING_SPREAD,
    }
    magnitudes = {reason: F.abs(f"{reason}_deviation") for reason in deviations}
    max_magnitude = greatest(*magnitudes.values(), lit(DEVIATION_THRESHOLD))
    return (
        orders.join(customer_stats, "customer_id", "left")
        .join(_compute_line_deviations(shop, lines), "order_id", "left")
        .withColumn("sales_date", to_date("order_date"))
        .select(
            "order_id",
            "customer_id",
            "sales_date",
            col("sales_date")
            .isin(*flagged_days)
            .eqNullSafe(True)
            .alias("on_flagged_day"),
            "total_amount",
            (col("total_amount") - _signed_exp(log_baseline)).alias("excess_revenue"),
            *(
                zero_if_null(deviation).alias(f"{reason}_deviation")
                for reason, deviation in deviations.items()
            ),
        )
        .withColumn(
            "unusual_score",
            sqrt(sum(magnitude * magnitude for magnitude in magnitudes.values())),
        )
        .withColumn(
            "main_reason",
            first_match(
                (magnitude == max_magnitude, reason)
                for reason, magnitude in magnitudes.items()
            ),
        )
    )


def explain_flagged_days(shop: Shop, as_of: date, top_n: int = 5) -> DataFrame:
    """Return the `top_n` orders by absolute excess revenue for each day flagged by the sales trend.

    Baselines use the full history, but only orders and lines from the flagged days are joined and scored.
    """
    flagged_days = _collect_flagged_days(shop, as_of)
    filtered_shop = shop.during(
        Period(min(flagged_days, default=as_of), max(flagged_days, default=as_of))
    )
    orders = facts.completed_orders(filtered_shop).filter(
        to_date("order_date").isin(flagged_days) & facts.is_set("total_amount")
    )
    scored_orders = _compute_anomaly_scores(
        shop,
        orders,
        facts.order_lines(filtered_shop).join(orders, "order_id", "left_semi"),
        flagged_days,
    )
    top_orders = get_top_n_per_group(
        scored_orders,
        ["sales_date"],
        [F.abs("excess_revenue").desc(), "order_id"],
        top_n,
    )
    detail_cols = [
        "order_id",
        "customer_id",
        "total_amount",
        "excess_revenue",
        "unusual_score",
        "main_reason",
    ]
    return top_orders.select("sales_date", "place", *detail_cols)
