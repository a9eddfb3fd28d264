"""Market basket analysis. A basket is the set of products bought in one completed order, ignoring return lines."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, size

from tillmark.functions.money import safe_divide
from tillmark.operators.components import find_connected_components
from tillmark.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_itemsets,
    with_item_basket_counts,
)
from tillmark.reports import facts
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize


def _get_basket_items(shop: Shop) -> DataFrame:
    """Return one row per (basket, item). Lines are deduplicated before the join to orders."""
    return materialize(
        shop.order_items.filter(facts.is_set("product_id") & (col("quantity") > 0))
        .select("order_id", "product_id")
        .distinct()
        .join(facts.completed_orders(shop), "order_id", "left_semi")
        .toDF("basket", "item")
    )


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.select("basket").distinct().count()


def basket_pairs(shop: Shop, min_baskets: int = 5) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_baskets` baskets.

    Lift is the ratio of the observed count to the count expected if the products sold independently.
    """
    baskets = _get_basket_items(shop)
    expected_count = safe_divide(
        col("baskets_a").cast("double") * col("baskets_b"), lit(_count_baskets(baskets))
    )
    return with_item_basket_counts(
        find_frequent_pairs(baskets, min_baskets), baskets
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        safe_divide("baskets", expected_count).alias("lift"),
    )


def frequent_product_sets(
    shop: Shop, min_baskets: int = 20, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return the itemsets of two or more products that meet both the `min_baskets` and `min_support` thresholds."""
    baskets = _get_basket_items(shop)
    total_baskets = _count_baskets(baskets)
    return find_frequent_itemsets(
        baskets, max(min_baskets, ceil(total_baskets * min_support))
    ).select(
        col("items").alias("product_ids"),
        size("items").cast("long").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(total_baskets)).alias("support"),
    )


def product_families(
    shop: Shop, min_baskets: int = 5, min_confidence_pct: int = 5
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products are linked if they share at least `min_baskets` baskets and these make up at least
    `min_confidence_pct` percent of each product's baskets. This prevents a best-seller from merging
    everything into one family.
    """
    baskets = _get_basket_items(shop)
    products = shop.products.select("id")
    edges = (
        with_item_basket_counts(find_frequent_pairs(baskets, min_baskets), baskets)
        .filter(
            col("baskets") * 100
            >= greatest("baskets_a", "baskets_b") * min_confidence_pct
        )
        .join(products.toDF("item_a"), "item_a")
        .join(products.toDF("item_b"), "item_b")
    )
    return find_connected_components(products, edges.select("item_a", "item_b")).toDF(
        "product_id", "family_id", "family_size"
    )
