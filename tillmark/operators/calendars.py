"""Date spines and gap filling for daily and monthly time series.

Windows run over rows already aggregated by day or month, so partition size is bounded by the
date range rather than by order volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tillmark.functions.dates import Period, calendar_month_diff


def calendar_window(time_col: str, *series: str) -> WindowSpec:
    """Return a window partitioned by `series` and ordered by `time_col`, for series with one row per day or month."""
    return Window.partitionBy(*series).orderBy(time_col)


def build_date_spine(spark: SparkSession, period: Period, date_col: str) -> DataFrame:
    """Return one row per day of the period, with the date in `date_col`."""
    offsets = spark.range(0, period.days, numPartitions=1)
    return offsets.select(
        date_add(lit(period.first), col("id").cast("int")).alias(date_col)
    )


def join_date_spine(daily_df: DataFrame, period: Period, date_col: str) -> DataFrame:
    """Left join the period's date spine to data with at most one row per day, leaving nulls on missing days."""
    period_df = daily_df.filter(col(date_col).between(period.first, period.last))
    return build_date_spine(daily_df.sparkSession, period, date_col).join(
        broadcast(period_df), date_col, "left"
    )


def fill_missing_days(
    daily_df: DataFrame,
    series: Sequence[str],
    period: Period,
    date_col: str,
    measure: str,
) -> DataFrame:
    """Return one row per series and day of the period, filling `measure` with 0 on missing days."""
    dates = transform(
        sequence(lit(0), lit(period.days - 1)), lambda n: date_add(lit(period.first), n)
    )
    return (
        daily_df.groupBy(*series)
        .agg(map_from_entries(collect_list(struct(date_col, measure))).alias("_by_day"))
        .withColumn(date_col, explode(dates))
        .select(
            *series,
            date_col,
            coalesce(try_element_at("_by_day", col(date_col)), lit(0)).alias(measure)
        )
    )


def fill_missing_months(
    monthly_df: DataFrame,
    series: Sequence[str],
    month: str,
    measures: Sequence[str],
    through: Column | None = None,
) -> DataFrame:
    """Add missing months to each series, setting `measures` to 0 and forward-filling the other columns.

    Each series starts at its own first month and ends at `through`, which defaults to its own last month.
    """
    last_month = col(month) if through is None else through
    next_row_month = coalesce(
        lead(month).over(calendar_window(month, *series)), add_months(last_month, 1)
    )
    offset = col("_offset")
    return (
        monthly_df.withColumn("_span", calendar_month_diff(next_row_month, month))
        .withColumn("_offset", explode(sequence(lit(0), col("_span") - 1)))
        .withColumn(month, add_months(month, offset))
        .withColumns(
            {name: when(offset == 0, col(name)).otherwise(0) for name in measures}
        )
        .drop("_span", "_offset")
    )
