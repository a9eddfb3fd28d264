"""Skew-resistant join helpers.

A plain join of two scanned tables needs no special handling: Spark broadcasts a side that it has
measured to be small, and otherwise splits skewed shuffle partitions across tasks. It can only split
them when both sides come directly from a shuffle, which `lookup_join` ensures.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tillmark.functions.bands import first_match
from tillmark.operators.sampling import sample_rows
from tillmark.session import get_shuffle_partitions

SAMPLES_PER_TASK = 16
# One task can sort and group this many narrow rows within a few hundred megabytes.
ROWS_PER_TASK = 500_000
# Exceeds the partition count of any shuffle, regardless of session config.
_MAX_COALESCE_PARTITIONS = 1 << 24
# Limits on the bins that summarise a batch's keys and on the ranges those bins are merged into.
MAX_KEY_BINS, MAX_KEY_RANGES = 16_384, 2048
# A smaller gap cannot skip a whole Parquet page, and a filter on more ranges is too long for the JVM to compile.
_MIN_KEY_GAP, _RANGES_PER_SCAN = 1024, 64


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op `coalesce`."""
    return df.coalesce(_MAX_COALESCE_PARTITIONS)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup table that was just aggregated or joined on the same key.

    The lookup table is already partitioned by the join key. Spark would reuse that partitioning and
    send all fact rows of a hot key to one task. Hiding it forces a shuffle on both sides, so adaptive
    query execution (AQE) can split skewed partitions.
    """
    return fact_df.join(hide_partitioning(lookup_df), on, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each hot key (including null) in proportion to its frequency.

    AQE detects skew by compressed size, so it can miss a hot key whose shuffled rows compress well.
    This join finds hot keys from a small sample and replicates only their rows in `lookup_df`. The
    sample affects only the partitioning, never the result. `fact_df` should be a plain scan.
    If `tasks` is set, the join uses at least that many partitions, which AQE does not coalesce.
    """
    sample_size = SAMPLES_PER_TASK * max(
        tasks or 0, get_shuffle_partitions(fact_df.sparkSession)
    )
    key_hash = xxhash64(col(key).cast(fact_df.schema[key].dataType))
    sample = sample_rows(
        fact_df.select(key_hash.alias("key_hash")), sample_size
    ).collect()
    hot_key_cases = [
        (key_hash == value, count)
        for (value,), count in Counter(sample).items()
        if count > SAMPLES_PER_TASK
    ]
    num_salts = first_match(hot_key_cases, 1)
    salted_df = fact_df.withColumn("_salt", pmod(F.hash(*fact_df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if tasks:
        salted_df, replicated_df = (
            df.repartition(tasks, key, "_salt") for df in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def get_partition_count(row_count: int) -> int:
    """Return the number of partitions needed for about `ROWS_PER_TASK` rows each."""
    return ceil(row_count / ROWS_PER_TASK)


def size_partitioned_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join whose partition count scales with the row count of `fact_df`.

    Use it before a high-cardinality aggregation with nearly one group per row. Each join task then
    holds its sorted input and all its groups, tens of times the compressed size that AQE uses to
    size partitions. `fact_df` is counted and sampled, so it should be cheap to read.
    """
    spark = fact_df.sparkSession
    num_partitions = get_partition_count(fact_df.count())
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return fact_df.join(lookup_df, key, how)
    return salted_join(fact_df, lookup_df, key, how, num_partitions)


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in `keys_df`, using null-safe equality."""
    distinct_keys_df = keys_df.select(
        *(col(name).alias(f"_wanted_{name}") for name in on)
    ).distinct()
    return df.join(
        distinct_keys_df,
        [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in on],
        "left_semi",
    )


def filter_by_key_bounds(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key lies between the minimum and maximum key of `batch_df`.

    Applied before a join with `batch_df`, it leaves the result unchanged but enables file skipping on
    a large history table when the batch's ids are close together. For sparse ids, use `filter_by_key_ranges`.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return df.filter(col(key).between(lit(min_key), lit(max_key)))


def filter_by_key_ranges(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to integer key ranges that cover all keys of `batch_df`, including null.

    Applied before a join with `batch_df`, it leaves the result unchanged. The ranges exclude the largest
    gaps, so a scan of data sorted by key reads about one page per isolated key and skips the rest.
    """
    for bin_bits in range(8, 64, 8):
        binned = batch_df.groupBy(shiftright(col(key).cast("long"), bin_bits))
        bins = binned.agg(F.min(key), F.max(key)).take(MAX_KEY_BINS + 1)
        if len(bins) <= MAX_KEY_BINS:
            break
    bounds = sorted(
        (min_key, max_key) for _, min_key, max_key in bins if min_key is not None
    )
    gaps = {i: bounds[i][0] - bounds[i - 1][1] for i in range(1, len(bounds))}
    largest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: MAX_KEY_RANGES - 1]
    splits = sorted(
        {0, len(bounds), *(i for i in largest_gap_indices if gaps[i] > _MIN_KEY_GAP)}
    )
    predicates = [
        f"`{key}` >= {bounds[start][0]} AND `{key}` <= {bounds[end - 1][1]}"
        for start, end in pairwise(splits)
    ]
    predicates.append(f"`{key}` IS NULL" if len(bounds) < len(bins) else "false")
    offsets = range(0, len(predicates), _RANGES_PER_SCAN)
    return union_all(
        df.filter(" OR ".join(predicates[offset : offset + _RANGES_PER_SCAN]))
        for offset in offsets
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
