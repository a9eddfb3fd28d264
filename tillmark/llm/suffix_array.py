"""Distributed suffix array construction and repeat detection over the symbol sequences of documents.

Each DataFrame has one row per suffix, keyed by `doc` and its `pos` in that document. A symbol that
occurs only once cannot be part of a repeat. Its suffix is dropped as soon as symbols are ranked,
and it terminates the preceding suffixes just as the end of a document does.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillmark.operators.joins import salted_join, union_all
from tillmark.operators.sequences import (
    with_window_measures,
    rank,
    running_sum,
    tie_count,
)
from tillmark.workspace import materialize

# Maximum number of adjacent suffixes sorted or traversed as one group.
BLOCK_SUFFIXES = 1 << 12
# Number of blocks whose unresolved suffixes are merged into one block at the next level.
BLOCKS_PER_MERGE = 1 << 10

_UNLIMITED = (1 << 31) - 1


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc").orderBy("pos")


def _value_at_offset(column: str, offset: int) -> Column:
    """Return the value `offset` positions away, or null if that crosses a document boundary or a dropped symbol."""
    is_contiguous = lead("pos", offset).over(_document_window()) == col("pos") + offset
    return when(is_contiguous, lead(column, offset).over(_document_window()))


def _build_initial_buckets(symbols_df: DataFrame) -> DataFrame:
    """Return the suffixes whose first symbol repeats, with the lowest `rank` and the `size` of that symbol's bucket.

    Symbol counts are pre-aggregated before the shuffle, and only distinct repeated symbols are sorted.
    """
    size = col("size")
    repeated_df = materialize(
        symbols_df.groupBy("symbol").agg(F.count("*").alias("size")).filter(size > 1)
    )
    ranked_df = with_window_measures(
        repeated_df, [], ["symbol"], last_rank=running_sum(size)
    )
    buckets_df = materialize(
        ranked_df.select("symbol", "size", (col("last_rank") - size + 1).alias("rank"))
    )
    return salted_join(symbols_df, buckets_df, "symbol")


def _rank_within_buckets(tied_df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Add `place`, each suffix's rank by `next_rank` within its bucket, and `ties`, the row count at that rank."""
    sort_keys = ["next_rank", when(col("next_rank").isNull(), struct("doc", "pos"))]
    bucket_window = Window.partitionBy("rank").orderBy(*sort_keys)
    is_small = col("size") <= BLOCK_SUFFIXES
    local_rank = F.rank().over(bucket_window).cast("long")
    small_buckets_df = tied_df.filter(is_small).withColumns(
        {"place": local_rank, "ties": F.count("*").over(bucket_window) - local_rank + 1}
    )
    if max_bucket_size <= BLOCK_SUFFIXES:
        return small_buckets_df
    return small_buckets_df.unionByName(
        with_window_measures(
            tied_df.filter(~is_small),
            ["rank"],
            sort_keys,
            place=rank(),
            ties=tie_count(),
        )
    )


def build_suffix_array(symbols_df: DataFrame) -> DataFrame:
    """Sort the suffixes of (doc, pos, symbol) rows by prefix doubling, breaking ties by doc and pos.

    Returns each suffix's `rank`, the ids of its first `symbol` and of the one `before` it, and
    `shared`, which bounds its longest common prefix (LCP) with the suffix one rank lower: the LCP
    has at least `shared` symbols and fewer than twice as many.

    Suffixes with the same first w symbols share the lowest rank of their bucket. Sorting a bucket
    by the rank w positions ahead orders it by 2w symbols. Only buckets with ties are sorted, large
    ones across multiple tasks, and a document is finished once none of its suffixes is tied.
    `symbols_df` is scanned three times, so it should come directly from a materialized table.
    """
    suffixes_df = _build_initial_buckets(symbols_df).select(
        "doc",
        "pos",
        col("rank").alias("symbol"),
        "rank",
        "size",
        lit(0).alias("shared"),
    )
    columns = suffixes_df.columns
    finished_dfs = []
    is_tied = col("size") > 1
    full_doc_window = _document_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for prefix_length in (1 << power for power in count()):
        paired_df = materialize(
            suffixes_df.withColumns(
                {
                    "next_rank": when(is_tied, _value_at_offset("rank", prefix_length)),
                    "before": _value_at_offset("symbol", -1),
                    "goes_on": F.max("size").over(full_doc_window) > 1,
                }
            )
        )
        finished_dfs.append(
            paired_df.filter(~col("goes_on")).select(
                "doc", "pos", "symbol", "before", "rank", "shared"
            )
        )
        max_bucket_size = paired_df.agg(F.max("size")).first()[0] or 1
        if max_bucket_size == 1:
            return materialize(union_all(finished_dfs))

        reranked_df = _rank_within_buckets(
            paired_df.filter(is_tied), max_bucket_size
        ).withColumns(
            {
                "rank": col("rank") + col("place") - 1,
                "size": col("ties"),
                "shared": when(col("place") > 1, prefix_length).otherwise(
                    col("shared")
                ),
            }
        )
        suffixes_df = reranked_df.select(columns).union(
            paired_df.filter(col("goes_on") & ~is_tied).select(columns)
        )


def with_common_prefixes(suffixes_df: DataFrame) -> DataFrame:
    """Return (doc, pos, rank, lcp), where `lcp` is the exact common prefix length with the suffix one rank lower.

    If both suffixes follow the same symbol, the LCP is one less than at the previous position. Only
    the remaining (irreducible) pairs are compared symbol by symbol, and their LCPs sum to at most
    O(n log n) (Karkkainen, Manzini and Puglisi, 2009).
    """
    predecessors_df = suffixes_df.select(
        (col("rank") + 1).alias("rank"), struct("doc", "pos", "before").alias("lower")
    )
    comparisons_df = (
        suffixes_df.filter(col("shared") > 1)
        .join(predecessors_df, "rank")
        .filter(~(col("before") == col("lower.before")).eqNullSafe(True))
        .select(
            "doc",
            "pos",
            "lower",
            explode(sequence("shared", 2 * col("shared") - 1)).alias("offset"),
        )
    )
    for side, doc_column, pos_column in (
        ("own", "doc", "pos"),
        ("other", "lower.doc", "lower.pos"),
    ):
        symbols_df = suffixes_df.select("doc", "pos", "symbol").toDF(
            "at_doc", "at_pos", side
        )
        keyed_df = comparisons_df.withColumns(
            {"at_doc": col(doc_column), "at_pos": col(pos_column) + col("offset")}
        )
        comparisons_df = keyed_df.join(symbols_df, ["at_doc", "at_pos"], "left")
    first_mismatch_df = (
        comparisons_df.filter(~(col("own") == col("other")).eqNullSafe(True))
        .groupBy("doc", "pos")
        .agg(F.min("offset").alias("measured"))
    )
    match_end = F.max(col("pos") + coalesce("measured", "shared")).over(
        _document_window()
    )
    joined_df = suffixes_df.join(first_mismatch_df, ["doc", "pos"], "left")
    return joined_df.select("doc", "pos", "rank", (match_end - col("pos")).alias("lcp"))


def _scan_earlier_suffixes(
    corpus_positions: list[int], lcps: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in a block, find the nearest preceding suffix that also occurs earlier in the corpus.

    `lcps` holds each suffix's LCP with the previous one. Returns two arrays: the LCP interval depth to that
    suffix (0 if there is none), and the depth to the block boundary (0 if such a suffix was found).
    """
    match_depths, boundary_depths = [], []
    stack: list[tuple[int, int]] = []
    for corpus_pos, depth in zip(corpus_positions, lcps, strict=True):
        while stack and stack[-1][0] > corpus_pos:
            depth = min(depth, stack.pop()[1])
        match_depths.append(depth if stack else 0)
        boundary_depths.append(0 if stack else depth)
        stack.append((corpus_pos, depth))
    return np.array(match_depths, np.int32), np.array(boundary_depths, np.int32)


def _traverse_block(block: pa.Table) -> pa.Table:
    """Add the `length` of each suffix's longest earlier match in the block, and `is_open` if a longer one may exist."""
    block = block.sort_by("rank")
    corpus_positions = np.argsort(
        pc.sort_indices(block, [("doc", "ascending"), ("pos", "ascending")]).to_numpy()
    ).tolist()
    lcp = block["lcp"].to_numpy().copy()
    lower_match_lcp, lower_boundary_lcp = _scan_earlier_suffixes(
        corpus_positions, lcp.tolist()
    )
    upper_match_lcp, upper_boundary_lcp = _scan_earlier_suffixes(
        corpus_positions[::-1], [_UNLIMITED, *lcp[:0:-1].tolist()]
    )
    match_length = np.maximum(lower_match_lcp, upper_match_lcp[::-1])
    is_unresolved = (
        np.maximum(lower_boundary_lcp, upper_boundary_lcp[::-1]) > match_length
    )

    # Unresolved suffixes become adjacent at the next level. The block's last suffix is always unresolved.
    lcp[is_unresolved] = np.minimum.reduceat(
        lcp, [0, *(np.flatnonzero(is_unresolved)[:-1] + 1)]
    )
    return pa.table(
        {
            **dict(zip(block.column_names, block.columns)),
            "lcp": lcp,
            "length": match_length,
            "is_open": is_unresolved,
        }
    )


def find_repeated_runs(suffixes_df: DataFrame) -> DataFrame:
    """Find the maximal runs (doc, pos, length) that also start at an earlier doc and pos, from `build_suffix_array`.

    A suffix's longest earlier match is the depth of the deepest LCP interval in which it is not the
    earliest. Blocks of adjacent ranks resolve this for every suffix except the earliest of each
    interval that crosses a block boundary. Those few are merged into progressively wider blocks,
    so no single task has to hold an arbitrarily large interval.
    """
    max_rank = suffixes_df.agg(F.max("rank")).first()[0] or 0
    pending_df = with_common_prefixes(suffixes_df)
    match_dfs = []
    for block_width in (BLOCK_SUFFIXES * BLOCKS_PER_MERGE**level for level in count()):
        blocks_df = pending_df.withColumn(
            "block", col("rank") - col("rank") % block_width
        )
        schema = (
            StructType(list(blocks_df.schema))
            .add("length", "integer")
            .add("is_open", "boolean")
        )
        traversed_df = materialize(
            blocks_df.groupBy("block").applyInArrow(_traverse_block, schema)
        )
        match_dfs.append(
            traversed_df.filter(col("length") > 0).select("doc", "pos", "length")
        )
        if block_width > max_rank:
            break
        pending_df = traversed_df.filter("is_open").select(pending_df.columns)

    match_end = col("pos") + col("length")
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("pos", desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = union_all(match_dfs).withColumn(
        "covered_to", F.max(match_end).over(preceding_window)
    )
    return coverage_df.filter(match_end > coalesce("covered_to", lit(0))).drop(
        "covered_to"
    )
