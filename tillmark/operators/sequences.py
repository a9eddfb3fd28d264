"""Exact window functions over groups of any size.

A Spark window sorts each group in a single task, and an unpartitioned window sorts the whole
table in one task. `with_window_measures` computes the same results in parallel:

1. A small sample of sort keys provides boundaries (fences) that range-partition the table into slices.
   A group is split roughly in proportion to its row count, so most groups are not split at all.
2. Each slice of a split group is aggregated to one row, and these partial aggregates determine what
   each slice inherits from the others. That table has at most three rows per boundary and is broadcast.
3. A regular window runs within each slice and combines its result with the inherited value.

The sample affects only the partitioning, never the result.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    from_json,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillmark.functions.money import zero_if_null
from tillmark.operators.sampling import sample_rows
from tillmark.session import get_shuffle_partitions

# Several slices per task balance the load, and several sampled keys per boundary balance the slice sizes.
FENCES_PER_TASK = 8
SAMPLES_PER_FENCE = 8
MAX_BOUNDARIES = 16_384

_KEY = "_sort_key"
_GROUP = "_group"
_IS_CUT = "_is_cut"
_SLICE = "_slice"
_SALT = "_salt"
_BOUNDARY_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function in three stages: per-slice aggregate, value inherited from other slices, and per-row result."""

    summary: Column
    inherit: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_preceding(summary: Column, window: WindowSpec) -> Column:
    return F.sum(summary).over(_preceding_frame(window))


def _is_tie_slice() -> Column:
    return F.col(_SLICE).bitwiseAND(1) == 1


def position() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a 64-bit integer."""
    return WindowMeasure(
        F.count("*"),
        _sum_preceding,
        lambda offset, window: zero_if_null(offset) + row_number().over(window),
    )


def rank() -> WindowMeasure:
    """Compute the 1-based rank within the group, with gaps after ties."""
    return WindowMeasure(
        F.count("*"),
        _sum_preceding,
        lambda offset, window: zero_if_null(offset) + F.rank().over(window),
    )


def tie_count() -> WindowMeasure:
    """Count the rows in the group with the same sort key, including the current row."""
    return WindowMeasure(
        F.count("*"),
        lambda summary, _: when(_is_tie_slice(), summary),
        lambda tie_slice_size, window: coalesce(
            tie_slice_size, F.count("*").over(window) - F.rank().over(window) + 1
        ),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum up to and including the current row, treating null as 0."""
    return WindowMeasure(
        F.sum(value),
        _sum_preceding,
        lambda offset, window: zero_if_null(offset)
        + zero_if_null(F.sum(value).over(_cumulative_frame(window))),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Compute the sum over the entire group."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda total, window: coalesce(
            total, F.sum(value).over(_unbounded_frame(window))
        ),
    )


def group_size() -> WindowMeasure:
    """Count the rows in the group."""
    return group_sum(lit(1))


def lag(value: Column) -> WindowMeasure:
    """Get the value from the previous row, or null for the group's first row."""
    return WindowMeasure(
        max_by(value, _KEY),
        lambda summary, window: F.lag(summary).over(window),
        lambda inherited, window: when(
            F.lag(lit(True)).over(window), F.lag(value).over(window)
        ).otherwise(inherited),
    )


def following(value: Column) -> WindowMeasure:
    """Get the value from the next row (SQL `lead`), or null for the group's last row."""
    return WindowMeasure(
        min_by(value, _KEY),
        lambda summary, window: lead(summary).over(window),
        lambda inherited, window: when(
            lead(lit(True)).over(window), lead(value).over(window)
        ).otherwise(inherited),
    )


def latest(value: Column) -> WindowMeasure:
    """Forward-fill the last non-null value, up to and including the current row."""
    return WindowMeasure(
        max_by(value, when(value.isNotNull(), F.col(_KEY))),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda inherited, window: coalesce(
            last(value, ignorenulls=True).over(_cumulative_frame(window)), inherited
        ),
    )


def with_window_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group in ascending order with nulls first.

    Negate a number to sort it descending. `order_by` may have ties for `rank`, `tie_count`, `group_sum`
    and `group_size`; for the other measures it must be unique within each group. `df` is read
    several times, so materialise it first unless it is a plain scan.
    """
    sort_cols = [
        F.col(col) if isinstance(col, str) else col
        for col in (*partition_by, *order_by)
    ]
    keyed_df = df.withColumns(
        {
            _KEY: struct(
                *(col.alias(f"part_{index}") for index, col in enumerate(sort_cols))
            ),
            _GROUP: struct(lit(True).alias("_all"), *partition_by),
        }
    )
    sliced_df = _with_slices(keyed_df, *_sample_boundaries(keyed_df))

    # At most 3 * MAX_BOUNDARIES rows, regardless of input size.
    cross_slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    inherited_df = (
        sliced_df.filter(_IS_CUT)
        .groupBy(_GROUP, _SLICE)
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .select(
            _GROUP,
            _SLICE,
            *(
                measure.inherit(F.col(name), cross_slice_window).alias(
                    f"_inherited_{name}"
                )
                for name, measure in measures.items()
            ),
        )
    )

    # Rows in an odd-numbered slice share a sort key, so they need not be co-located and can be salted to avoid skew.
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = when(_is_tie_slice(), xxhash64(*hashable_cols))
    slice_window = Window.partitionBy(*partition_by, _SLICE, _SALT).orderBy(*order_by)
    measure_cols = [
        measure.finish(F.col(f"_inherited_{name}"), slice_window).alias(name)
        for name, measure in measures.items()
    ]
    return (
        sliced_df.join(broadcast(inherited_df), [_GROUP, _SLICE], "left")
        .withColumn(_SALT, salt)
        .select(*df.columns, *measure_cols)
    )


def _sample_boundaries(keyed_df: DataFrame) -> tuple[list[str], set[int]]:
    """Return the slice boundaries as JSON in ascending order, and the hashes of the groups they split.

    A group with no more than one slice's share of the sample is not split.
    """
    sample_size = SAMPLES_PER_FENCE * min(
        MAX_BOUNDARIES, FENCES_PER_TASK * get_shuffle_partitions(keyed_df.sparkSession)
    )
    sample = (
        sample_rows(keyed_df.select(_KEY, _GROUP), sample_size)
        .orderBy(_KEY)
        .select(to_json(_KEY, _BOUNDARY_JSON_OPTIONS), xxhash64(_GROUP))
        .collect()
    )
    split_groups = {
        group
        for group, count in Counter(group for _, group in sample).items()
        if count > SAMPLES_PER_FENCE
    }
    keys = [key for key, group in sample if group in split_groups]
    return list(dict.fromkeys(keys[::SAMPLES_PER_FENCE])), split_groups


def _with_slices(
    keyed_df: DataFrame, boundaries: list[str], split_groups: set[int]
) -> DataFrame:
    """Flag the rows of split groups and assign each a slice id.

    Slice 2i holds the keys between boundaries i - 1 and i, and slice 2i + 1 those equal to boundary i.
    The boundaries are literals in the query plan, so a recomputed task assigns the same slice ids.
    """
    key = F.col(_KEY)
    slice_id = F.col(_SLICE)
    boundaries_type = ArrayType(keyed_df.schema[_KEY].dataType)

    def get_next_boundary(candidates: list[str]) -> Column:
        return get(
            from_json(
                lit(f"[{','.join(candidates)}]"),
                boundaries_type,
                _BOUNDARY_JSON_OPTIONS,
            ),
            slice_id,
        )

    # Binary search, computing one bit of the slice id per projection so that it stays within codegen.
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    bits = [
        get_next_boundary(boundaries[stride - 1 :: 2 * stride]) < key
        for stride in strides
    ] + [get_next_boundary(boundaries) == key]
    is_split = xxhash64(_GROUP).isin(split_groups)
    sliced_df = keyed_df.withColumns({_IS_CUT: is_split, _SLICE: when(is_split, 0)})
    for bit in bits:
        sliced_df = sliced_df.withColumn(
            _SLICE, slice_id * 2 + when(bit, 1).otherwise(0)
        )
    return sliced_df
