"""Approximate metrics from small mergeable sketches, for queries that run too often to compute exactly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    to_date,
    unix_date,
    when,
)

from tillmark.functions.dates import Period, month_start
from tillmark.operators.calendars import build_date_spine
from tillmark.operators.joins import salted_join, union_all
from tillmark.reports import facts
from tillmark.reports.segments import QUINTILES, customer_spend
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize

# HyperLogLog sketches of 2^14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Approximate percentiles have a rank error of at most 1 / PERCENTILE_ACCURACY of the row count.
PERCENTILE_ACCURACY = 2_000


def _buyer_sketch() -> Column:
    return hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("buyers")


def category_buyer_sketches(shop: Shop) -> DataFrame:
    """Return an HLL sketch of distinct buyers and the exact line count per category and month."""
    return (
        facts.sold_products(shop)
        .filter(facts.is_set("customer_id", "order_date"))
        .groupBy("category", month_start("order_date").alias("sales_month"))
        .agg(count("*").alias("line_count"), _buyer_sketch())
    )


def estimate_category_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate buyers per category and month from `category_buyer_sketches`. All-time totals have a null month."""
    return sketches.groupingSets(
        [["category", "sales_month"], ["category"]], "category", "sales_month"
    ).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def daily_buyer_sketches(shop: Shop) -> DataFrame:
    """Return an HLL sketch of distinct buyers for each day with a sale."""
    return (
        facts.customer_orders(shop)
        .groupBy(to_date("order_date").alias("sales_date"))
        .agg(_buyer_sketch())
    )


def _build_trailing_sketches(daily_sketches: DataFrame, span: int) -> DataFrame:
    """Build up to two sketches per day that together cover that day and the previous `span - 1` days.

    Dates are partitioned into blocks of `span` days. Each trailing window is a suffix of one block plus a
    prefix of the next, so two running unions per block replace `span` unions per day.
    """
    block_window = Window.partitionBy(floor(unix_date("sales_date") / span))

    def build_partial_sketch(sort_order: Column, target_date: Column) -> Column:
        frame = block_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        buyers = when(
            count("buyers").over(frame) > 0, hll_union_agg("buyers").over(frame)
        )
        return struct(
            target_date.alias("sales_date"),
            lit(span).alias("span"),
            buyers.alias("buyers"),
        )

    day = col("sales_date")
    partial_sketches = array(
        build_partial_sketch(day.asc(), day),
        build_partial_sketch(day.desc(), date_add(day, span - 1)),
    )
    return daily_sketches.select(partial_sketches.alias("parts")).select(
        inline("parts")
    )


def estimate_rolling_customers(
    sketches: DataFrame, period: Period, spans: Sequence[int] = (7, 90)
) -> DataFrame:
    """Estimate distinct buyers per trailing window for each day of `period`, using only `daily_buyer_sketches`."""
    input_period = Period.ending(period.last, period.days + max(spans) - 1)
    daily_sketches = build_date_spine(
        sketches.sparkSession, input_period, "sales_date"
    ).join(sketches, "sales_date", "left")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("span") == span, col("buyers")))
        ).alias(f"approx_customers_{span}")
        for span in spans
    ]
    return (
        union_all(_build_trailing_sketches(daily_sketches, span) for span in spans)
        .filter(col("sales_date").between(period.first, period.last))
        .groupBy("sales_date")
        .agg(*estimates)
    )


def country_order_value_percentiles(
    shop: Shop, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per country. Guests and unknown customers are grouped under a null country."""
    percentile_values = percentile_approx(
        "total_amount", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    orders = facts.completed_orders(shop).filter(facts.is_set("total_amount"))
    return (
        salted_join(
            orders.drop("order_date", "status"),
            facts.accounts(shop),
            "customer_id",
            "left",
        )
        .groupBy("country")
        .agg(
            count("*").alias("order_count"),
            *(
                percentile_values[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def monetary_scores(shop: Shop, as_of: date) -> DataFrame:
    """Score each buyer's spend from 1 to 5 using approximate quintile cutoffs, avoiding a global sort.

    Equal spends get equal scores, and a null spend counts as the lowest.
    """
    buyer_spend = materialize(customer_spend(shop.as_of(as_of)))
    spend = coalesce(col("spend").cast("double"), lit(float("-inf")))
    probabilities = [i / QUINTILES for i in range(1, QUINTILES)]
    cutoffs = (
        buyer_spend.agg(
            percentile_approx(spend, probabilities, PERCENTILE_ACCURACY)
        ).first()[0]
        or []
    )
    score = sum(
        ((spend > cutoff).cast("long") for cutoff in cutoffs), lit(1).cast("long")
    )
    return buyer_spend.select(
        "customer_id",
        col("spend").alias("monetary_value"),
        score.alias("monetary_score"),
    )


def most_ordered_products(
    shop: Shop, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return line counts for all products on at least `min_share` of lines, and none below `min_share - tolerance`.

    The first scan keeps a fixed number of counters per task (Misra-Gries) and yields at most a few hundred
    candidates. The second scan counts only those, so the full product catalog is never shuffled.
    """
    lines = shop.order_items.select("product_id").filter(facts.is_set("product_id"))
    candidates = lines.freqItems(["product_id"], min_share - tolerance).first()[0]
    counts = lines.groupBy(
        when(col("product_id").isin(candidates), col("product_id")).alias("product_id")
    ).agg(count("*").alias("approx_lines"))
    share = col("approx_lines") / F.sum("approx_lines").over(Window.partitionBy())
    return (
        counts.withColumn("share", share)
        .filter(
            facts.is_set("product_id") & (col("share") >= min_share - tolerance / 2)
        )
        .drop("share")
    )
