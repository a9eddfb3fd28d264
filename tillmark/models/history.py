"""Training features from purchase history, and the median forecast shared by the customer value and demand models."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log10,
    log2,
    percentile,
    sequence,
    when,
)

from tillmark.functions.bands import first_match
from tillmark.functions.dates import calendar_day_diff, is_on_or_before
from tillmark.functions.money import floor_div, zero_if_null

# Exponential decay time constant: a purchase this many days old has 1/e the weight of one made today.
RECENCY_DECAY_DAYS = 180
# Days added to tenure to smooth the event rate, so that a first purchase does not inflate a new key's rate.
SETTLING_DAYS = 30

_WEIGHT_SCALE = 10_000
_PRIOR_ROWS = 5


def recency_weight(age_days: Column) -> Column:
    """Return the decay weight as a scaled integer, so sums are order-independent and forecasts are deterministic."""
    return ceil(exp(-age_days / RECENCY_DECAY_DAYS) * _WEIGHT_SCALE)


def aggregate_daily_events(
    events: DataFrame, key: str, amount: Column, cut_off: date, horizon: int
) -> DataFrame:
    """Aggregate events by key and day, up to `horizon` days after the cut-off.

    `age` is the number of days before the cut-off. `day_weight` is 1; callers may lower it for unrepresentative days.
    """
    return (
        events.filter(
            col(key).isNotNull()
            & is_on_or_before("order_date", cut_off + timedelta(days=horizon))
        )
        .groupBy(key, calendar_day_diff(lit(cut_off), "order_date").alias("age"))
        .agg(
            count("*").alias("events"),
            F.sum(amount).alias("amount"),
            lit(1.0).alias("day_weight"),
        )
    )


def build_feature_snapshots(
    daily_events: DataFrame,
    key: str,
    horizon: int,
    recent_days: int,
    cut_offs: int | None = None,
) -> DataFrame:
    """Build point-in-time features and targets for each key from the output of `aggregate_daily_events`.

    Snapshots are taken at the cut-off (`days_back` is 0) and at earlier cut-offs spaced one horizon
    apart, optionally limited to the latest `cut_offs`. Earlier snapshots, including their targets, use
    only events up to the cut-off, so they can be used for training without leakage. The input is
    repartitioned by key first to avoid shuffling the exploded rows.
    """
    age = col("age")
    event_count = col("events")
    amount = col("amount")
    is_past = age >= 0
    weighted_events = ceil(event_count * col("day_weight") * recency_weight(age))

    def sum_if(condition: Column, value: Column) -> Column:
        return zero_if_null(F.sum(when(condition, value)))

    exposure = RECENCY_DECAY_DAYS * (
        1 - exp(-(col("tenure_days") + SETTLING_DAYS) / RECENCY_DECAY_DAYS)
    )
    max_days_back = least(floor_div(age + horizon, horizon), lit(cut_offs)) * horizon
    return (
        daily_events.repartition(key)
        .withColumn("days_back", explode(sequence(lit(0), max_days_back, lit(horizon))))
        .withColumn("age", age - col("days_back"))
        .groupBy(key, "days_back")
        .agg(
            F.min(when(is_past, age)).alias("recency_days"),
            F.max(when(is_past, age)).alias("tenure_days"),
            sum_if(is_past, event_count).alias("past_events"),
            sum_if(is_past, amount).alias("past_amount"),
            (sum_if(is_past, weighted_events) / _WEIGHT_SCALE).alias("weighted_events"),
            sum_if(is_past & (age < recent_days), amount).alias("recent_amount"),
            sum_if(~is_past, event_count).alias("future_events"),
            sum_if(~is_past, amount).alias("future_amount"),
        )
        .withColumn("daily_rate", zero_if_null(col("weighted_events") / exposure))
    )


def is_prediction_row() -> Column:
    """Return whether a `build_feature_snapshots` row is for prediction rather than training."""
    return col("days_back") == 0


def activity_band(horizon: int) -> Column:
    """Bucket snapshot rows by expected event count, in log2 steps of 0.5, and by inactivity.

    A key is inactive if its usual rate implies more than four events since its last one.
    """
    expected_events = least(greatest(col("daily_rate") * horizon, lit(0.25)), lit(16.0))
    is_inactive = col("daily_rate") * zero_if_null("recency_days") > 4
    return floor(log2(expected_events) * 2) * 2 + is_inactive.cast("int")


def fit_median_forecast(train_df: DataFrame, expected: Column, horizon: int) -> Column:
    """Fit the median actual-to-expected ratio per `activity_band` and return `expected` scaled by it.

    The median minimizes absolute error. It is 0 for most infrequent buyers and slow-moving products and
    approaches the mean for highly active ones. Older cut-offs are downweighted, and a few pseudo-observations
    at factor 1 regularize sparse bands. Factors are uncapped but rounded to three digits to keep the histogram small.
    """
    band = activity_band(horizon)
    factor = greatest(col("future_amount") / expected, lit(0.0))
    bin_width = F.pow(10, floor(log10(greatest(factor, lit(1.0)))) - 2)
    histogram = (
        train_df.filter(expected > 0)
        .groupBy(
            band.alias("band"),
            (F.round(factor / bin_width) * bin_width).alias("factor"),
        )
        .agg(F.sum(recency_weight(col("days_back") - horizon)).alias("weight"))
    )
    prior = histogram.withColumns(
        {"factor": lit(1.0), "weight": lit(_PRIOR_ROWS * _WEIGHT_SCALE)}
    ).distinct()
    medians = (
        histogram.union(prior)
        .groupBy("band")
        .agg(percentile("factor", 0.5, col("weight")))
        .collect()
    )
    return expected * first_match(
        ((band == band_no, median) for band_no, median in medians), 1.0
    )
