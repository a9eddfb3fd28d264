"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so no hash ring or lookup table is needed.
Growing from n to m shards moves a fraction (m - n) / m of the rows, all of them into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from tillmark.llm.frames import restore_columns, prevent_inlining, stash_columns
from tillmark.operators.sequences import with_window_measures, position
from tillmark.workspace import materialize

# Multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key, which is its last pseudo-random jump target below `num_shards`."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * np.uint64(_MULTIPLIER) + np.uint64(1)
        targets = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def _hash_key(key_column: str) -> Column:
    """Hash the key as a string so that its shard is stable if the column type changes from int to long or string."""
    return xxhash64(col(key_column).cast("string"))


def compute_shard_id(key_column: str, num_shards: int) -> Column:
    """Map each key to a shard id from 0 to `num_shards` - 1. Null is treated like any other key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return jump_hash_udf(_hash_key(key_column))


def assign_shards(
    df: DataFrame, num_shards: int, *, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard, ordered by key hash.

    Only the key is used, so null, empty and long texts have no effect. Rows with duplicate keys, including
    null, are all kept and get consecutive slots in arbitrary order. Large shards are numbered across
    multiple tasks. All columns are shuffled once, so pass only those that are needed.
    """
    keyed_df = stash_columns(
        df,
        shard=compute_shard_id(key_column, num_shards),
        key_hash=_hash_key(key_column),
        tie_break=monotonically_increasing_id(),
    )
    numbered_df = with_window_measures(
        materialize(keyed_df), ["shard"], ["key_hash", "tie_break"], place=position()
    )
    return restore_columns(numbered_df, df, shard=col("shard"), slot=col("place") - 1)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when shards are added, with their old `shard` and new `grown_shard`."""
    shard_pair = array(
        compute_shard_id(key_column, num_shards),
        compute_shard_id(key_column, new_num_shards),
    )
    old_shard = col("both")[0]
    new_shard = col("both")[1]
    reassigned_df = stash_columns(df, both=prevent_inlining(shard_pair)).filter(
        old_shard != new_shard
    )
    return restore_columns(reassigned_df, df, shard=old_shard, grown_shard=new_shard)


def write_shards(
    df: DataFrame, path: str, num_shards: int, *, key_column: str = "doc_id"
) -> None:
    """Write `df` as Parquet under `path`/shard=N, splitting large shards across files. `path` must not exist yet."""
    sharded_df = restore_columns(
        stash_columns(df, shard=compute_shard_id(key_column, num_shards)),
        df,
        shard=col("shard"),
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
