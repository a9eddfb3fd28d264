"""Best-fit packing of documents into training sequences, keeping related documents in separate sequences.

Documents longer than a sequence are split into chunks. Chunks are assigned to fixed-size pools in
hash order, so each pool reflects the corpus's source distribution and a hot source or cluster is
spread across all pools. Each pool is then packed independently, longest chunk first.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillmark.operators.sequences import with_window_measures, position
from tillmark.workspace import materialize


class _Bin(NamedTuple):
    """A bin, ordered by remaining capacity (`room`). `sources` and `clusters` are bitmaps of its contents."""

    room: int
    number: int
    sources: int = 0
    clusters: int = 0


def _encode_as_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value in a pool to its own bit so that bitmaps are exact. Nulls map to 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _pack_pool(capacity: int, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by([("n_tokens", "descending"), ("place", "ascending")])
    first_bin_id = pool["pool"][0].as_py()
    bins: list[_Bin] = []
    bin_ids, offsets = [], []
    for size, source, cluster in zip(
        pool["n_tokens"].to_pylist(),
        _encode_as_bitmasks(pool["source"]),
        _encode_as_bitmasks(pool["cluster"]),
    ):
        index = bisect_left(bins, (size,))
        while index < len(bins) and (
            bins[index].sources & source or bins[index].clusters & cluster
        ):
            index += 1
        best_bin = bins.pop(index) if index < len(bins) else _Bin(capacity, len(bins))
        bin_ids.append(first_bin_id + best_bin.number)
        offsets.append(capacity - best_bin.room)
        insort(
            bins,
            _Bin(
                best_bin.room - size,
                best_bin.number,
                best_bin.sources | source,
                best_bin.clusters | cluster,
            ),
        )
    return pool.append_column("bin_id", pa.array(bin_ids)).append_column(
        "bin_offset", pa.array(offsets)
    )


def pack_documents(
    docs: DataFrame,
    capacity: int,
    *,
    pool_size: int = 4096,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
    source_column: str | None = "source",
    cluster_column: str | None = "cluster",
) -> DataFrame:
    """Pack all documents into bins of `capacity` tokens so that no two chunks in a bin share a source or cluster.

    Returns one row per chunk: `doc_id`, `source` and `cluster` (as strings), the chunk's `token_start`
    in its document, `n_tokens`, `bin_id` (unique but not consecutive) and `bin_offset`. Each chunk
    goes to the best-fitting compatible bin in its pool of `pool_size` chunks, with ties going to the
    oldest bin. The result does not depend on how `docs` is partitioned.

    Null sources and clusters never conflict, and passing None for either column disables its constraint.
    A document with a null or non-positive token count yields one empty chunk with a null bin. Null
    ids and duplicate rows are packed like any other row.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    conflict_columns = {"source": source_column, "cluster": cluster_column}
    doc_sizes = docs.select(
        col(id_column).alias("doc_id"),
        *(
            (col(column) if column else lit(None)).cast("string").alias(name)
            for name, column in conflict_columns.items()
        ),
        greatest(col(tokens_column).cast("long"), lit(0)).alias("total"),
    )
    chunk_starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(capacity))
    chunks_df = (
        doc_sizes.withColumn("token_start", explode(chunk_starts))
        .withColumn("n_tokens", least(col("total") - col("token_start"), lit(capacity)))
        .drop("total")
    )
    indexed_df = materialize(
        chunks_df.withColumn("tie_break", monotonically_increasing_id())
    )

    has_tokens = col("n_tokens") > 0
    ranked_df = with_window_measures(
        indexed_df.filter(has_tokens),
        [],
        [xxhash64(*chunks_df.columns), "tie_break"],
        place=position(),
    )
    # A pool's id is the number of preceding chunks. It has at most one bin per chunk, so its bin ids can start there.
    pooled_df = ranked_df.withColumn(
        "pool", (col("place") - 1) - (col("place") - 1) % pool_size
    )
    schema = (
        StructType(list(pooled_df.schema))
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )
    packed_df = pooled_df.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(capacity, pool), schema
    )
    result_df = packed_df.unionByName(
        indexed_df.filter(~has_tokens), allowMissingColumns=True
    )
    return result_df.select(*chunks_df.columns, "bin_id", "bin_offset")
