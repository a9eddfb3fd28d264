"""Global and per-group top-N queries. Each task applies a local limit before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows, numbered in a leading `place` column. The limit is applied before the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), *df.columns)


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered in `place`.

    Spark turns the filter on the row number into a limit on both sides of the shuffle, so a skewed
    group shuffles at most `n` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    ranked_df = df.withColumn("place", row_number).filter(col("place") <= n)
    return ranked_df.withColumn("place", col("place").cast("long"))


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version."""
    return get_top_n_per_group(df, key_cols, [desc(version_col)], 1).select(*df.columns)
