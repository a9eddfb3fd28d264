"""Product recommendations for each customer.

Customers are segmented by preferred category: the one where their purchase count most exceeds what
its shop-wide share would predict. A product's score is its recency-weighted share of the segment's
purchases, smoothed towards its global share. Each customer gets the top-scoring products they have not bought.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillmark.functions.dates import calendar_day_diff, is_on_or_before
from tillmark.models.history import recency_weight
from tillmark.operators.joins import lookup_join
from tillmark.operators.sequences import with_window_measures, position
from tillmark.operators.top import get_top_n_per_group
from tillmark.reports import facts
from tillmark.session import get_shuffle_partitions
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize

# Strength of the global popularity prior in each segment, as a number of purchases with average recency weight.
GLOBAL_PRIOR_PURCHASES = 1_000

_GLOBAL_LIST_KEY = "whole shop"
_RANKS_PER_ROW = 1_024


def _get_weighted_purchases(shop: Shop, cut_off: date) -> DataFrame:
    """Return one row per customer and product, weighted by the recency of the latest purchase.

    `taste` is a category key that is non-null even when the category is null.
    """
    category_key = concat_ws(":", lit("category"), "category").alias("taste")
    return (
        facts.portioned_sold_lines(shop)
        .filter(
            facts.is_set("customer_id")
            & (col("quantity") > 0)
            & is_on_or_before("order_date", cut_off)
        )
        .groupBy("customer_id", "product_id")
        .agg(
            (
                recency_weight(calendar_day_diff(lit(cut_off), F.max("order_date"))) + 1
            ).alias("weight")
        )
        .join(facts.catalog(shop).select("product_id", category_key), "product_id")
    )


def _compute_category_preferences(
    purchases: DataFrame, total_purchases: int
) -> DataFrame:
    """Return each customer's preferred category (`taste`) and number of distinct products purchased (`bought`)."""
    global_shares = purchases.groupBy("taste").agg(
        (F.count("*") / total_purchases).alias("share")
    )
    category_counts = lookup_join(
        purchases.groupBy("customer_id", "taste").count(), global_shares, "taste"
    ).withColumn("bought", F.sum("count").over(Window.partitionBy("customer_id")))
    excess_count = col("count") - col("bought") * col("share")
    preferences = get_top_n_per_group(
        category_counts, ["customer_id"], [excess_count.desc(), "taste"], 1
    )
    return preferences.select("customer_id", "taste", "bought")


def _rank_products(
    purchases: DataFrame, preferences: DataFrame, total_purchases: int
) -> DataFrame:
    """Rank products by smoothed purchase weight (`merit`), both per segment and globally."""
    priors = purchases.groupBy("product_id").agg(
        (F.sum("weight") / total_purchases * GLOBAL_PRIOR_PURCHASES).alias("smoothing")
    )
    segment_weights = (
        purchases.drop("taste")
        .join(preferences, "customer_id")
        .groupBy("taste", "product_id")
        .agg(F.sum("weight").alias("weight"))
        .join(priors, "product_id")
    )
    global_weights = priors.withColumns(
        {"taste": lit(_GLOBAL_LIST_KEY), "weight": lit(0)}
    )
    scores = segment_weights.unionByName(global_weights).select(
        col("taste").alias("list"),
        "product_id",
        "weight",
        (col("weight") + col("smoothing")).alias("merit"),
    )
    return with_window_measures(
        materialize(scores),
        ["list"],
        [-col("merit"), "product_id"],
        list_rank=position(),
    )


def _generate_candidate_ranks(customers: DataFrame, count: int) -> DataFrame:
    """Generate one row per customer and candidate rank.

    For a customer who has bought m products, the top m + `count` ranks contain `count` unpurchased ones,
    so candidates scale with purchases rather than customers times products. Shorter segment rankings
    fall back to the global ranking. Long rank ranges are split across partitions to avoid skew.
    """
    max_rank = col("bought") + count
    first_rank = col("first_rank")
    return (
        customers.withColumn(
            "list",
            when(col("list_size") >= max_rank, col("taste")).otherwise(
                _GLOBAL_LIST_KEY
            ),
        )
        .withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition(
            get_shuffle_partitions(customers.sparkSession), "customer_id", "first_rank"
        )
        .withColumn(
            "list_rank",
            explode(
                sequence(first_rank, least(first_rank + _RANKS_PER_ROW - 1, max_rank))
            ),
        )
    )


def recommend_products(shop: Shop, cut_off: date, count: int = 10) -> DataFrame:
    """Recommend `count` products to each customer with a purchase by the cut-off.

    A customer gets fewer only if they have already bought nearly every ranked product.
    """
    purchases = materialize(_get_weighted_purchases(shop, cut_off))
    total_purchases, total_weight = purchases.agg(
        greatest(F.count("*"), lit(1)), F.sum("weight")
    ).first()
    preferences = materialize(_compute_category_preferences(purchases, total_purchases))
    rankings = _rank_products(purchases, preferences, total_purchases)

    total_prior_weight = (total_weight or 0) / total_purchases * GLOBAL_PRIOR_PURCHASES
    ranking_totals = rankings.groupBy(col("list").alias("taste")).agg(
        F.count("*").alias("list_size"),
        (F.sum("weight") + total_prior_weight).alias("list_merit"),
    )
    candidates = (
        _generate_candidate_ranks(
            lookup_join(preferences, ranking_totals, "taste"), count
        )
        .join(rankings, ["list", "list_rank"])
        .select(
            "customer_id",
            "product_id",
            (col("merit") / col("list_merit")).alias("score"),
        )
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = get_top_n_per_group(
        candidates, ["customer_id"], [desc("score"), "product_id"], count
    )
    return recommendations.select("customer_id", "place", "product_id", "score")
