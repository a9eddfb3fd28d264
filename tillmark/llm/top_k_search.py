"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into shards and queries into blocks, both of a fixed target size, and each
task searches one shard for one block. It builds one list per dimension, sorted by descending magnitude,
and scans all lists sequentially. The components scanned so far give each candidate a partial score, and
the next magnitude in each list bounds the remainder. A query terminates early once no candidate outside
its top k has an upper bound that reaches the k-th lower bound. Spark then merges the per-shard results.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from tillmark.operators.top import get_top_n_per_group
from tillmark.workspace import materialize

_QUERY_BATCH_SIZE = 32


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _sorted_reads(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the per-dimension sorted lists, consuming half of the remaining entries at each step.

    Yields the components read so far (0 where unread) and an upper bound on the magnitude of the unread ones.
    """
    num_vectors = len(vectors)
    dim_indices = np.arange(vectors.shape[1])
    sorted_indices = np.argsort(-abs(vectors), axis=0, kind="stable")
    sorted_values = vectors[sorted_indices, dim_indices]
    read_values = np.zeros_like(vectors)
    unread_mask = np.ones(vectors.shape, bool)
    depth = 0
    while depth < num_vectors:
        chunk = slice(depth, depth := (depth + num_vectors + 1) // 2)
        read_values[sorted_indices[chunk], dim_indices] = sorted_values[chunk]
        unread_mask[sorted_indices[chunk], dim_indices] = False
        yield read_values, unread_mask * abs(sorted_values[min(depth, num_vectors - 1)])


def find_top_k_indices(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top `k` row indices into `vectors`, in ascending order. Ties go to the lower index."""
    num_vectors = len(vectors)
    # Scale the scores so that the tiebreaker resolves every tie without reordering distinct scores.
    weights = queries * num_vectors
    tiebreaker = np.arange(num_vectors)[::-1].astype(vectors.dtype)
    top_indices = np.empty((len(queries), k), np.int64)
    is_active = np.ones(len(queries), bool)
    for read_values, unread_bounds in _sorted_reads(vectors):
        active_indices = np.flatnonzero(is_active)
        for batch in np.array_split(
            active_indices, ceil(len(active_indices) / _QUERY_BATCH_SIZE)
        ):
            partial_scores = weights[batch] @ read_values.T + tiebreaker
            slack = abs(weights[batch]) @ unread_bounds.T
            kth_lower_bound = np.partition(
                partial_scores - slack, num_vectors - k, axis=1
            )[:, [num_vectors - k]]
            can_qualify = partial_scores + slack >= kth_lower_bound
            is_done = can_qualify.sum(axis=1) == k
            top_indices[batch[is_done]] = np.nonzero(can_qualify[is_done])[1].reshape(
                -1, k
            )
            is_active[batch[is_done]] = False
        if not is_active.any():
            break
    return top_indices


def _to_padded_matrices(queries: pa.Table, shard: pa.Table) -> list[np.ndarray]:
    """Zero-pad both inputs to equal width, as doubles if those represent every bound exactly, else as Python ints."""
    vectors = pa.concat_arrays([*queries["vector"].chunks, *shard["vector"].chunks])
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_bound = (np.square(matrix, dtype=float).max(axis=0).sum() + 1) * len(shard)
    return np.split(
        matrix.astype(float if max_bound < 2**52 else object), [len(queries)]
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(shard):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
        )
    shard, k = shard.sort_by("id"), min(k, len(shard))
    query_matrix, shard_matrix = _to_padded_matrices(queries, shard)
    top_indices = find_top_k_indices(query_matrix, shard_matrix, k)
    scores = np.column_stack(
        [
            (query_matrix * shard_matrix[indices]).sum(axis=1)
            for indices in top_indices.T
        ]
    )
    return pa.table(
        {
            "query_id": np.repeat(queries["id"].to_numpy(), k),
            "vec_id": shard["id"].to_numpy()[top_indices.ravel()],
            "score": scores.astype(np.int64).ravel(),
        }
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    valid_df = typed_df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_df.groupBy("id").agg(F.max("vector").alias("vector")))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_size: int = 8192,
    block_size: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` highest inner products for each query, as (query_id, rank, vec_id, score).

    Both inputs must have integer ids and integer vectors (see `quantize`) whose scores fit in 64 bits.
    Ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the greatest vector. Shorter vectors, including empty ones, are zero-padded. Shards and
    blocks are hash-partitioned by id, so duplicate vectors do not cause skew.
    """
    if min(k, shard_size, block_size) < 1:
        raise ValueError("k, shard_size and block_size must be positive")
    queries, candidates = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, candidates)
    )
    counts = {
        "block": ceil(queries.count() / block_size) or 1,
        "shard": ceil(candidates.count() / shard_size) or 1,
    }

    def partition_and_replicate(df: DataFrame, bucket_column: str, replica_column: str):
        bucket = pmod(F.hash("id"), lit(counts[bucket_column]))
        replicas = sequence(lit(0), lit(counts[replica_column] - 1))
        return df.select(
            "*", bucket.alias(bucket_column), explode(replicas).alias(replica_column)
        ).groupBy("block", "shard")

    k_per_shard = k + 1 if skip_own_id else k
    matches = (
        partition_and_replicate(queries, "block", "shard")
        .cogroup(partition_and_replicate(candidates, "shard", "block"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k_per_shard),
            "query_id long, vec_id long, score long",
        )
    )
    if skip_own_id:
        matches = matches.filter(col("query_id") != col("vec_id"))
    top_matches = get_top_n_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_matches.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
    )
