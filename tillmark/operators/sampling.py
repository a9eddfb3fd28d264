"""Fixed-size sampling from a table of unknown size, used to plan partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
)

# How many times larger than earlier partitions a partition can be before its last rows are undersampled.
_SKEW_FACTOR = 4
# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample the `size` rows with the lowest random values, in one pass and without a count.

    Row i of partition p suggests a table of at least i * p rows, so only a random value below about
    size / (i * p) is likely to be selected. Each task filters out the rest early, so its output grows
    only logarithmically with i and p. The values depend on the layout of `df`, so collect the sample once.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    scored_df = df.withColumns(
        {"_draw": rand(1), "_rows": (spark_partition_id() + 1) * (row_index + 1)}
    )
    candidates_df = scored_df.filter(col("_draw") * col("_rows") < _SKEW_FACTOR * size)
    return candidates_df.orderBy("_draw").limit(size).drop("_draw", "_rows")
