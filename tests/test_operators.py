"""Test the skew-resistant operators against native window functions and brute-force implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    last,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from tests.helpers import values
from tillmark.operators import components, cooccurrence, joins, sequences
from tillmark.operators.joins import salted_join
from tillmark.operators.sampling import sample_rows
from tillmark.operators.sequences import with_window_measures
from tillmark.workspace import materialize


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(2)
    rows = [
        (
            id,
            rng.choice(["hot", "hot", None, str(rng.randrange(200))]),
            rng.choice([0, 0, None, rng.randrange(50)]),
        )
        for id in range(3_000)
    ]
    return materialize(spark.createDataFrame(rows, "id long, part string, value long"))


@pytest.mark.parametrize("partition_by", [[], ["part"]])
@pytest.mark.parametrize(
    ("fences_per_task", "samples_per_fence"), [(0, 8), (8, 8), (5_000, 1)]
)
def test_window_measures_match_native_windows(
    skewed, monkeypatch, partition_by, fences_per_task, samples_per_fence
):
    monkeypatch.setattr(sequences, "FENCES_PER_TASK", fences_per_task)
    monkeypatch.setattr(sequences, "SAMPLES_PER_FENCE", samples_per_fence)
    value = col("value")
    sparse_value = when(col("id") % 400 == 0, col("id"))
    window = Window.partitionBy(*partition_by).orderBy("value", "id")
    pairs = {
        "place": (sequences.position(), row_number().over(window)),
        "running": (
            sequences.running_sum(value),
            coalesce(F.sum(value).over(window), lit(0)),
        ),
        "total": (
            sequences.group_sum(value),
            F.sum(value).over(Window.partitionBy(*partition_by)),
        ),
        "before": (sequences.lag(value), lag(value).over(window)),
        "after": (sequences.following(value), lead(value).over(window)),
        "carried": (
            sequences.latest(sparse_value),
            last(sparse_value, ignorenulls=True).over(window),
        ),
    }
    actual = with_window_measures(
        skewed,
        partition_by,
        ["value", "id"],
        **{name: pair[0] for name, pair in pairs.items()},
    )
    assert sorted(values(actual)) == sorted(
        values(skewed.withColumns({name: pair[1] for name, pair in pairs.items()}))
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_ranks_match_native_windows_with_many_ties(skewed, partition_by):
    window = Window.partitionBy(*partition_by)
    measures = {
        "rank": sequences.rank(),
        "size": sequences.group_size(),
        "ties": sequences.tie_count(),
    }
    actual = with_window_measures(skewed, partition_by, [-col("value")], **measures)
    tie_count = F.count("*").over(Window.partitionBy(*partition_by, "value"))
    expected = skewed.select(
        "*",
        rank().over(window.orderBy(-col("value"))),
        F.count("*").over(window),
        tie_count,
    )
    assert sorted(values(actual)) == sorted(values(expected))


@pytest.mark.parametrize("order_by", ["id", "tie"])
def test_single_window_group_is_distributed_across_partitions(
    spark, settings, order_by
):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    single_group_df = materialize(
        spark.range(50_000).withColumns({"part": lit(1), "tie": lit(1)})
    )
    ranked = with_window_measures(
        single_group_df, ["part"], [order_by], rank=sequences.rank()
    )
    partition_counts = ranked.groupBy(spark_partition_id()).agg(
        count_if(col("rank") > 0).alias("rows")
    )
    assert max(values(partition_counts, "rows")) < 50_000 / 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join_and_distributes_hot_and_null_keys(
    spark, settings, how
):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    id = col("id")
    fact_df = spark.range(30_000).withColumn(
        "key", when(id % 3 == 0, 7).when(id % 3 == 1, id)
    )
    lookup_df = spark.range(20_000).select(
        id.cast("int").alias("key"), id.cast("string").alias("name")
    )
    joined = values(
        salted_join(fact_df, lookup_df, "key", how).select(
            "id", "name", spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in joined) == sorted(
        values(fact_df.join(lookup_df, "key", how), "id", "name")
    )
    assert (
        max(Counter(partition_id for *_, partition_id in joined).values())
        < len(joined) / 5
    )


def test_sample_is_uniform_across_and_within_partitions(spark):
    sample = values(sample_rows(spark.range(0, 400_000, numPartitions=40), 2_000), "id")
    assert len(set(sample)) == 2_000
    for get_quartile in (lambda id: id // 100_000, lambda id: id % 10_000 // 2_500):
        assert list(Counter(map(get_quartile, sample)).values()) == pytest.approx(
            [500] * 4, rel=0.15
        )


def test_lookup_join_preserves_higher_shuffle_partition_count(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "24",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    fact_df = spark.range(5_000).select((col("id") % 1_000).alias("key"))
    key_counts = fact_df.groupBy("key").count().withColumn("task", spark_partition_id())
    assert len(set(values(joins.lookup_join(fact_df, key_counts, "key"), "task"))) == 24
    assert joins.hide_partitioning(key_counts).rdd.getNumPartitions() == 24


@pytest.mark.parametrize("most_bins", [256, 16_384])
def test_key_range_filter_keeps_batch_keys_and_excludes_largest_gaps(
    spark, monkeypatch, most_bins
):
    monkeypatch.setattr(joins, "MAX_KEY_BINS", most_bins)
    keys = [
        None,
        -(2**63),
        *Random(6).sample(range(200_000), 400),
        5_000_000,
        2**63 - 1,
    ]
    batch_df, gap_df = (
        spark.createDataFrame(list(zip(key_values)), "key long")
        for key_values in (keys, [-5, 3_000_000, 2**40])
    )
    assert Counter(
        values(
            joins.filter_by_key_ranges(batch_df.union(gap_df), batch_df, "key"), "key"
        )
    ) == Counter(keys)
    assert values(joins.filter_by_key_ranges(batch_df, batch_df.limit(0), "key")) == []


def _reference_components(ids, edges):
    neighbours = {id: set() for id in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    assignments = {}
    for start in sorted(ids):
        if start not in assignments:
            members = frontier = {start}
            while (
                frontier := {
                    neighbour for id in frontier for neighbour in neighbours[id]
                }
                - members
            ):
                members = members | frontier
            assignments |= {id: (id, start, len(members)) for id in members}
    return sorted(assignments.values())


def test_connected_components_handles_chains_hubs_and_isolated_nodes_across_partitions(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.shuffle.partitions": "6",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 100)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = Random(3)
    ids = [-(2**63), *range(4_000), 2**63 - 1]
    edges = [
        *pairwise(range(1_500)),
        *((id, 2**63 - 1) for id in range(1_500, 2_500)),
        (7, 7),
        (-(2**63), 900),
    ]
    edges += [
        (rng.randrange(2_500, 3_900), rng.randrange(2_500, 3_900)) for _ in range(700)
    ]
    components_df = components.find_connected_components(
        spark.createDataFrame([(id,) for id in ids], "id long"),
        spark.createDataFrame(edges, "a long, b long"),
    )
    assert sorted(values(components_df)) == _reference_components(ids, edges)


def _make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(spark.createDataFrame(rows, "basket long, item long"))


def _count_frequent_itemsets(baskets, sizes, min_support):
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


@pytest.mark.parametrize(
    ("block_size", "min_baskets"), [(4, 1), (4, 5), (12, 5), (4, 40)]
)
def test_pair_counts_are_exact_for_any_number_of_large_baskets(
    spark, monkeypatch, block_size, min_baskets
):
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", block_size)
    rng = Random(4)
    baskets = [
        {0, *rng.sample(range(60), rng.choice([1, 2, 3, 6, 9, 30]))} for _ in range(260)
    ]
    pairs = cooccurrence.find_frequent_pairs(
        _make_baskets_df(spark, baskets), min_baskets
    )
    expected = _count_frequent_itemsets(baskets, [2], min_baskets)
    assert expected and {(a, b): count for a, b, count in values(pairs)} == expected


def test_large_baskets_are_counted_without_pair_explosion(spark):
    large_baskets = spark.range(300_000).select(
        (-1 - col("id") % 3).alias("basket"), floor(col("id") / 3).alias("item")
    )
    baskets = materialize(
        large_baskets.unionByName(
            _make_baskets_df(spark, [{1, 2, 3}, {1, 2, 3}, {4, 5}])
        )
    )
    itemsets = cooccurrence.find_frequent_itemsets(baskets, 5)
    assert sorted(values(itemsets)) == [
        ([1, 2], 5),
        ([1, 2, 3], 5),
        ([1, 3], 5),
        ([2, 3], 5),
    ]


def test_overlapping_large_baskets_are_counted_exactly_and_distributed_across_partitions(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 8)
    baskets = [set(Random(seed).sample(range(400), 320)) for seed in range(6)]
    baskets_df = _make_baskets_df(spark, baskets)
    pairs = cooccurrence.find_frequent_pairs(baskets_df, 5)
    assert {(a, b): count for a, b, count in values(pairs)} == _count_frequent_itemsets(
        baskets, [2], 5
    )

    block_pairs = cooccurrence._build_block_pairs(
        baskets_df.withColumn("size", lit(320))
    )
    basket_partition_counts = Counter(
        values(block_pairs.select("basket", spark_partition_id()))
    )
    assert (
        basket_partition_counts.total() <= 6 * 40 * 41 / 2
        and max(basket_partition_counts.values()) < 40 * 41 / 2 / 3
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(5)
    baskets = [set(rng.sample(range(14), rng.randint(1, 8))) for _ in range(150)] + [
        {1, 3, 5, 7, 9, 20}
    ] * 8
    itemsets = cooccurrence.find_frequent_itemsets(_make_baskets_df(spark, baskets), 8)
    assert sorted((tuple(items), count) for items, count in values(itemsets)) == sorted(
        _count_frequent_itemsets(baskets, range(2, 9), 8).items()
    )
