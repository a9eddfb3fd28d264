"""Sales forecasts: unit demand per product and daily revenue per category."""

from datetime import date
from math import fsum
from statistics import median

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, datediff, floor, get, greatest, lit, when

from tillmark.functions.bands import first_match
from tillmark.functions.dates import Period, is_on_or_before
from tillmark.functions.money import zero_if_null, safe_divide
from tillmark.models.history import (
    is_prediction_row,
    aggregate_daily_events,
    fit_median_forecast,
    build_feature_snapshots,
)
from tillmark.operators.calendars import fill_missing_days
from tillmark.reports import facts
from tillmark.reports.sales import daily_category_revenue
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize


def _downweight_peak_days(
    daily_events: DataFrame, horizon: int, peak_day_factor: float
) -> tuple[DataFrame, float]:
    """Downweight promotion and bulk-order spikes; also return the weighted units for the last `horizon` days."""
    units_by_age = dict(
        daily_events.filter(col("age") >= 0)
        .groupBy("age")
        .agg(F.sum("amount"))
        .collect()
    )
    weights = {}
    for age, units in units_by_age.items():
        window_units = [
            units_by_age[other_age]
            for other_age in range(age - 14, age + 15)
            if other_age in units_by_age
        ]
        cap = peak_day_factor * median(window_units)
        if units > cap > 0:
            weights[age] = cap / units
    recent_units = fsum(
        units * weights.get(age, 1)
        for age, units in units_by_age.items()
        if age < horizon
    )
    day_weight = first_match(
        ((col("age") == age, weight) for age, weight in weights.items()), 1.0
    )
    return daily_events.withColumn("day_weight", day_weight), recent_units


def forecast_product_demand(
    shop: Shop, cut_off: date, horizon: int = 45, peak_day_factor: float = 2
) -> DataFrame:
    """Forecast each product's unit demand and reorder quantity for the `horizon` days after the cut-off.

    A product's share of units comes from its long-term history, while total volume comes from the
    last `horizon` days, so a past peak season does not inflate the forecast as it would a flat 90-day
    rate. `fit_median_forecast` then corrects for slow-moving and discontinued products. Training uses
    the actual volume after each earlier cut-off, which keeps seasonality out of that correction.
    Daily volume is capped at `peak_day_factor` times the median of the surrounding four weeks.
    """
    lines = facts.portioned_sold_lines(shop)
    daily_events = materialize(
        aggregate_daily_events(lines, "product_id", col("quantity"), cut_off, horizon)
    )
    daily_events, recent_units = _downweight_peak_days(
        daily_events, horizon, peak_day_factor
    )
    snapshots = materialize(
        build_feature_snapshots(daily_events, "product_id", horizon, recent_days=90)
    )
    units_per_day = col("daily_rate") * greatest(
        safe_divide("past_amount", "past_events"), lit(0.0)
    )
    volume = when(is_prediction_row(), recent_units).otherwise(F.sum("future_amount"))
    scale = safe_divide(volume, F.sum(units_per_day.cast("decimal(38,12)")))
    scales = dict(
        snapshots.filter(units_per_day > 0).groupBy("days_back").agg(scale).collect()
    )
    snapshot_offsets = range(0, max(scales, default=0) + 1, horizon)
    scale_by_step = np.maximum(
        [scales.get(days_back) or 0.0 for days_back in snapshot_offsets], 0.0
    )
    expected = units_per_day * get(
        lit(scale_by_step), (col("days_back") / horizon).cast("int")
    )

    forecast = fit_median_forecast(
        snapshots.filter(~is_prediction_row()), expected, horizon
    )
    predictions = snapshots.filter(is_prediction_row()).withColumn("forecast", forecast)
    return (
        facts.catalog(shop)
        .join(predictions, "product_id", "left")
        .select(
            "product_id",
            zero_if_null("recent_amount").alias("units_sold_90"),
            zero_if_null("future_amount").alias("actual_units"),
            zero_if_null("forecast").alias("forecast_units"),
            greatest(
                ceil(zero_if_null("forecast")) - zero_if_null("stock_quantity"), lit(0)
            ).alias("reorder_quantity"),
        )
    )


def _compute_weekday_factors(
    daily_revenue: DataFrame, cut_off: date, weeks: int
) -> list[float]:
    """Return the median ratio of total daily revenue to its weekly mean for each weekday, Monday to Sunday."""
    period = Period.ending(cut_off, weeks * 7)
    week_window = Window.partitionBy(floor(datediff(lit(cut_off), "sales_date") / 7))
    daily_totals = daily_revenue.groupBy("sales_date").agg(
        F.sum("revenue").alias("revenue")
    )
    factors = dict(
        fill_missing_days(daily_totals, [], period, "sales_date", "revenue")
        .withColumn("week_revenue", F.sum("revenue").over(week_window))
        .filter(col("week_revenue") > 0)
        .groupBy(F.weekday("sales_date"))
        .agg(F.median(safe_divide("revenue", "week_revenue") * 7))
        .collect()
    )
    return [max(factors.get(weekday, 1.0), 0.0) for weekday in range(7)]


def forecast_category_revenue(
    shop: Shop,
    cut_off: date,
    horizon: int = 28,
    level_weeks: int = 8,
    seasonality_weeks: int = 52,
) -> DataFrame:
    """Forecast daily revenue per category for the `horizon` days after the cut-off.

    The forecast is the category's level over the last `level_weeks` times the shop-wide weekly seasonality
    over the last `seasonality_weeks`. Both are medians, making them robust to promotions, outages and bulk
    orders. The result also includes actual revenue and a seven-day average baseline.
    """
    day = col("sales_date")
    revenue = col("revenue")
    forecast_period = Period.following(cut_off, horizon)
    level_period = Period.ending(cut_off, level_weeks * 7)
    lines = facts.sold_products(shop).filter(
        is_on_or_before("order_date", forecast_period.last)
    )
    daily_revenue = materialize(
        daily_category_revenue(lines).withColumnRenamed("category_revenue", "revenue")
    )
    seasonality = get(
        lit(_compute_weekday_factors(daily_revenue, cut_off, seasonality_weeks)),
        F.weekday(day),
    )

    category_window = Window.partitionBy("category")
    eligible_df = daily_revenue.withColumn(
        "first_day", F.min(day).over(category_window)
    ).filter(col("first_day") <= cut_off)
    level = F.median(when(day <= cut_off, safe_divide(revenue, seasonality))).over(
        category_window
    )
    last_week_revenue = F.sum(
        when(day.between(Period.ending(cut_off, 7).first, cut_off), revenue)
    ).over(category_window)
    return (
        fill_missing_days(
            eligible_df,
            ["category"],
            Period(level_period.first, forecast_period.last),
            "sales_date",
            "revenue",
        )
        .select(
            "category",
            "sales_date",
            revenue.alias("actual_revenue"),
            safe_divide(last_week_revenue, lit(7)).alias("baseline_revenue"),
            greatest(level * seasonality, lit(0.0)).alias("forecast_revenue"),
        )
        .filter(day > cut_off)
    )
