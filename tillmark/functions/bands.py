"""Column expressions for bucketing measures into scores and labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tillmark.functions.money import ceil_div, floor_div


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first case whose condition is true. A null condition does not match."""
    case_expr = when(lit(False), otherwise)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def ntile_from_rank(rank: Column, row_count: Column, num_buckets: int) -> Column:
    """Compute `ntile` from a precomputed 1-based rank among `row_count` rows.

    If the rows do not divide evenly, the first buckets each get one extra row.
    """
    base_size = floor_div(row_count, num_buckets)
    remainder = row_count - base_size * num_buckets
    in_larger_bucket = rank <= remainder * (base_size + 1)
    return when(in_larger_bucket, ceil_div(rank, base_size + 1)).otherwise(
        ceil_div(rank - remainder, base_size)
    )
