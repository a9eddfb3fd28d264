"""Exact item co-occurrence counts that avoid quadratic cost on very large baskets.

The input must have one row per distinct (basket, item). It is read several times, so materialize it first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillmark.functions.money import ceil_div
from tillmark.operators.joins import lookup_join, union_all
from tillmark.operators.top import get_top_n_per_group
from tillmark.session import get_shuffle_partitions
from tillmark.workspace import materialize

# Approximate maximum number of items collected into one row. Counts remain exact for larger baskets.
BLOCK_SIZE = 256
# Maximum number of large baskets per item that may be skipped during candidate generation.
MAX_DEFERRED = 32


def find_frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return (item_a, item_b, baskets) for all pairs in at least `min_baskets` baskets, with `item_a < item_b`.

    Small baskets yield fewer than `BLOCK_SIZE / 2` pairs per row, which are partially aggregated
    before the shuffle. Large baskets use prefix filtering: each item skips up to `min_baskets - 1`
    of its largest baskets, since a frequent pair must still co-occur in its smallest shared basket.
    These deferred baskets are only checked against candidate pairs and are never expanded into pairs.
    """
    basket_sizes = baskets.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > BLOCK_SIZE))
    if large_baskets.isEmpty():
        return _count_pairs(_generate_small_basket_pairs(baskets)).filter(
            col("baskets") >= min_baskets
        )

    large_basket_items = materialize(baskets.join(large_baskets, "basket"))
    deferred = materialize(
        get_top_n_per_group(
            large_basket_items,
            ["item"],
            [desc("size"), "basket"],
            min(min_baskets - 1, MAX_DEFERRED),
        )
    )
    pairs = _generate_small_basket_pairs(
        baskets.join(large_baskets, "basket", "left_anti")
    ).unionByName(
        _generate_large_basket_pairs(
            large_basket_items.join(deferred, ["basket", "item"], "left_anti")
        )
    )
    return _add_deferred_counts(
        _count_pairs(pairs), deferred, large_basket_items, min_baskets
    ).filter(col("baskets") >= min_baskets)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _slice_after(array_col: str, position_col: str) -> Column:
    """Return the array elements after the given zero-based position."""
    return F.slice(array_col, col(position_col) + 2, size(array_col))


def _generate_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    return (
        baskets.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("position", "item_a"))
        .select("item_a", explode(_slice_after("items", "position")).alias("item_b"))
    )


def _build_block_pairs(basket_items: DataFrame) -> DataFrame:
    """Hash each basket's items into blocks and pair every block with itself and all later blocks.

    Both the explode and the join are partitioned by (basket, block) to spread the work across all tasks.
    The explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    """
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    block_count = ceil_div(col("size"), BLOCK_SIZE)
    blocks = (
        basket_items.withColumns(
            {
                "block": pmod(xxhash64("item"), block_count),
                "last_block": block_count - 1,
            }
        )
        .repartition(num_partitions, "basket", "block")
        .groupBy("basket", "block", "last_block")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    return (
        blocks.toDF("basket", "block_a", "last_block", "items_a")
        .select(
            "basket",
            "block_a",
            "items_a",
            explode(sequence("block_a", "last_block")).alias("block"),
        )
        .repartition(num_partitions, "basket", "block")
        .join(blocks, ["basket", "block"])
    )


def _generate_large_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate each pair once per large basket from the items remaining after prefix filtering."""
    paired_items = when(
        col("block_a") == col("block"), _slice_after("items", "position")
    ).otherwise(col("items"))
    return (
        _build_block_pairs(basket_items)
        .select(
            "block_a", "block", "items", posexplode("items_a").alias("position", "item")
        )
        .select("item", explode(paired_items).alias("partner"))
        .select(
            least("item", "partner").alias("item_a"),
            greatest("item", "partner").alias("item_b"),
        )
    )


def _add_deferred_counts(
    pair_counts: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add co-occurrences from either item's deferred baskets to the pairs that can still reach `min_baskets`."""
    deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    unchecked_baskets = array_union(
        *(coalesce(name, array()) for name in ("skipped_a", "skipped_b"))
    )
    pair_counts = lookup_join(
        pair_counts, deferred_by_item.toDF("item_a", "skipped_a"), "item_a", "left"
    )
    pair_counts = lookup_join(
        pair_counts, deferred_by_item.toDF("item_b", "skipped_b"), "item_b", "left"
    )
    candidates = materialize(
        pair_counts.select(
            "item_a", "item_b", "baskets", unchecked_baskets.alias("unchecked")
        ).filter(col("baskets") + size("unchecked") >= min_baskets)
    )
    verified_pairs = candidates.select(
        "item_a", "item_b", explode("unchecked").alias("basket")
    )
    for item_col in ("item_a", "item_b"):
        verified_pairs = verified_pairs.join(
            large_basket_items.withColumnRenamed("item", item_col),
            ["basket", item_col],
            "left_semi",
        )
    partial_counts = candidates.drop("unchecked").unionByName(
        _count_pairs(verified_pairs)
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )


def with_item_basket_counts(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add `baskets_a` and `baskets_b`, the number of baskets containing each item of the pair."""
    item_counts = baskets.groupBy("item").count()
    pairs = lookup_join(pairs, item_counts.toDF("item_a", "baskets_a"), "item_a")
    return lookup_join(pairs, item_counts.toDF("item_b", "baskets_b"), "item_b")


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return (items, baskets) for all itemsets of two or more items that occur in at least `min_baskets` baskets.

    Itemsets grow from their least frequent item, one item per iteration. Each occurrence has a `tail`
    of candidate extensions from its basket, all of which form a frequent pair with that first item.
    Identical occurrences are aggregated into one weighted row, and infrequent itemsets are pruned.
    """
    frequent_items = baskets.groupBy("item").count().filter(col("count") >= min_baskets)
    baskets = materialize(lookup_join(baskets, frequent_items, "item", "left_semi"))
    pairs = materialize(
        with_item_basket_counts(find_frequent_pairs(baskets, min_baskets), baskets)
    )
    results = [pairs.select(array("item_a", "item_b").alias("items"), "baskets")]

    occurrences = _extend_itemsets(_build_seed_itemsets(baskets, pairs))
    while True:
        occurrences = materialize(_extend_itemsets(occurrences))
        support_counts = occurrences.groupBy("items").agg(
            F.sum("baskets").alias("baskets")
        )
        frequent_itemsets = materialize(
            support_counts.filter(col("baskets") >= min_baskets)
        )
        if frequent_itemsets.isEmpty():
            return union_all(results).withColumn("items", sort_array("items"))
        results.append(frequent_itemsets)
        occurrences = occurrences.join(frequent_itemsets, "items", "left_semi")


def _build_seed_itemsets(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the single-item occurrences that can be extended to at least three items.

    `tail` holds the basket's more frequent items that form a frequent pair with the seed item.
    """
    a_is_rarer = col("baskets_a") <= col("baskets_b")
    directed_pairs = pairs.select(
        when(a_is_rarer, col("item_a")).otherwise(col("item_b")).alias("item"),
        when(a_is_rarer, col("item_b")).otherwise(col("item_a")).alias("partner"),
    )
    return (
        baskets.join(directed_pairs, "item")
        .join(
            baskets.withColumnRenamed("item", "partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .groupBy("basket", "item")
        .agg(sort_array(collect_list("partner")).alias("tail"))
        .filter(size("tail") >= 2)
        .groupBy(array("item").alias("items"), "tail")
        .agg(count("*").alias("baskets"))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset with each item of its tail in turn, keeping only the subsequent items as the new tail."""
    return (
        occurrences.select("*", posexplode("tail").alias("position", "added"))
        .groupBy(
            array_append("items", col("added")).alias("items"),
            _slice_after("tail", "position").alias("tail"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
