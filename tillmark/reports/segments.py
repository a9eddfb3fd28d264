"""Customer ranking and segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    to_date,
    when,
)

from tillmark.functions.bands import ntile_from_rank, first_match
from tillmark.functions.dates import calendar_day_diff
from tillmark.functions.money import sum_money
from tillmark.operators.sequences import (
    group_size,
    with_window_measures,
    position,
    rank,
    running_sum,
)
from tillmark.reports import facts
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize

# RFM thresholds: (max days since last order, score) and (min order count, score), with a default
# score of 1, followed by (min total RFM score, segment).
RECENCY_SCORES = ((30, 5), (90, 4), (180, 3), (365, 2))
FREQUENCY_SCORES = ((20, 5), (11, 4), (6, 3), (3, 2))
SEGMENTS = ((12, "Champions"), (9, "Loyal"), (6, "At Risk"), (3, "Lost"))
CHURNING_SEGMENTS = ("At Risk", "Lost")
UNSCORED_SEGMENT = "New"
QUINTILES = 5


def _score_customers(
    shop: Shop, as_of_dates: Sequence[date], account_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute RFM scores per known buyer and report date (`as_of`) in a single pass over the orders."""
    measures = (
        facts.completed_orders(shop.as_of(max(as_of_dates)))
        .withColumn("as_of", explode(lit(list(as_of_dates))))
        .filter(col("order_date").isNull() | (to_date("order_date") <= col("as_of")))
        .groupBy("customer_id", "as_of")
        .agg(
            calendar_day_diff("as_of", F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency_count"),
            sum_money("total_amount").alias("monetary_value"),
        )
        .join(
            facts.accounts(shop).select("customer_id", *account_columns), "customer_id"
        )
    )
    ranked = with_window_measures(
        materialize(measures),
        ["as_of"],
        ["monetary_value", "customer_id"],
        place=position(),
        buyers=group_size(),
    )
    recency = first_match(
        (
            (col("recency_days") <= max_days, score)
            for max_days, score in RECENCY_SCORES
        ),
        1,
    )
    frequency = first_match(
        (
            (col("frequency_count") >= min_orders, score)
            for min_orders, score in FREQUENCY_SCORES
        ),
        1,
    )
    monetary = ntile_from_rank(col("place"), col("buyers"), QUINTILES)
    segment = first_match(
        (col("rfm_score") >= min_score, name) for min_score, name in SEGMENTS
    )
    return ranked.withColumn("rfm_score", recency + frequency + monetary).withColumn(
        "segment", segment
    )


def rfm_segments(shop: Shop, as_of: date) -> DataFrame:
    """Return each buyer's RFM measures, total score and segment, sorted by descending score.

    The monetary score is the exact spend quintile (5 is highest), with ties broken by customer ID.
    Orders with a null date count towards frequency and spend.
    """
    return (
        _score_customers(shop, [as_of], ["customer_name", "email"])
        .select(
            "customer_id",
            "customer_name",
            "email",
            "recency_days",
            "frequency_count",
            "monetary_value",
            "rfm_score",
            "segment",
        )
        .orderBy(desc("rfm_score"), desc_nulls_last("monetary_value"), "customer_id")
    )


def churn_risk(shop: Shop, as_of: date) -> DataFrame:
    """Return customers in the At Risk and Lost segments, sorted by descending monetary value."""
    churning_customers = rfm_segments(shop, as_of).filter(
        col("segment").isin(*CHURNING_SEGMENTS)
    )
    return churning_customers.orderBy(desc_nulls_last("monetary_value"), "customer_id")


def rfm_segment_migration(shop: Shop, start_date: date, end_date: date) -> DataFrame:
    """Count customers per segment transition between two dates. First-time buyers start in `New`."""
    if end_date <= start_date:
        raise ValueError(f"{end_date} is not after {start_date}")
    transitions = (
        _score_customers(shop, [start_date, end_date])
        .groupBy("customer_id")
        .agg(
            F.max(when(col("as_of") == start_date, col("segment"))).alias(
                "from_segment"
            ),
            F.max(when(col("as_of") == end_date, col("segment"))).alias("to_segment"),
        )
        .fillna({"from_segment": UNSCORED_SEGMENT})
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("customer_count")
    )


def segment_category_revenue(shop: Shop, as_of: date) -> DataFrame:
    """Return distinct buyers, units and line revenue by segment and category."""
    purchases = (
        facts.sold_products(shop.as_of(as_of))
        .groupBy("customer_id", "category")
        .agg(*facts.line_totals())
    )
    return (
        purchases.join(
            _score_customers(shop, [as_of]).select("customer_id", "segment"),
            "customer_id",
        )
        .groupBy("segment", "category")
        .agg(
            count("*").alias("buyers"),
            F.sum("total_units").alias("total_units"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def customer_spend(shop: Shop) -> DataFrame:
    """Return each known buyer's total `spend`, which is null if all their order amounts are null."""
    spend = (
        facts.completed_orders(shop)
        .groupBy("customer_id")
        .agg(sum_money("total_amount").alias("spend"))
    )
    return spend.join(facts.accounts(shop), "customer_id", "left_semi")


def customer_spend_ranking(shop: Shop) -> DataFrame:
    """Return each buyer's row number, running total and quintile by ascending spend, and rank by descending spend."""
    spend = col("spend")
    ranked = with_window_measures(
        materialize(customer_spend(shop)),
        [],
        [spend.isNull(), -spend],
        spend_rank=rank(),
    )
    numbered = with_window_measures(
        materialize(ranked),
        partition_by=[],
        order_by=["spend", "customer_id"],
        place=position(),
        cumulative_spend=running_sum(spend),
        buyers=group_size(),
    )
    quintile = ntile_from_rank(col("place"), col("buyers"), QUINTILES)
    return numbered.select(
        "customer_id",
        "spend",
        "place",
        "cumulative_spend",
        quintile.alias("quintile"),
        "spend_rank",
    )
