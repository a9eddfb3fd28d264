"""Type 2 slowly changing dimension (SCD) histories, with one row per validity period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillmark.operators.sequences import following, with_window_measures, position, lag
from tillmark.workspace import materialize


def build_state_history(
    snapshot_df: DataFrame, changes_df: DataFrame, key: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive equal states into rows of (key, period_no, *state_cols, valid_from, valid_to).

    A key's row in `snapshot_df`, if any, is its initial state and has a null `valid_from`. Its rows in
    `changes_df` are deduplicated and applied in `change_id` order, each valid from its `sent_at`.
    Most keys never change, so they skip the sort and get a single period.
    """
    snapshot_df = snapshot_df.select(key, *state_cols)
    changed_keys_df = changes_df.select(key).distinct()
    states_df = (
        changes_df.select(
            key, *state_cols, "change_id", col("sent_at").alias("valid_from")
        )
        .distinct()
        .unionByName(
            snapshot_df.join(changed_keys_df, key, "left_semi"),
            allowMissingColumns=True,
        )
    )
    period_starts_df = (
        with_window_measures(
            materialize(states_df),
            [key],
            ["change_id"],
            previous_state=lag(struct(*state_cols)),
        )
        .filter(~col("previous_state").eqNullSafe(struct(*state_cols)))
        .drop("previous_state")
    )
    periods_df = with_window_measures(
        materialize(period_starts_df),
        [key],
        ["change_id"],
        period_no=position(),
        valid_to=following(col("valid_from")),
    )
    unchanged_df = snapshot_df.join(changed_keys_df, key, "left_anti").withColumn(
        "period_no", lit(1)
    )
    columns = [key, "period_no", *state_cols, "valid_from", "valid_to"]
    return periods_df.select(*columns).unionByName(
        unchanged_df, allowMissingColumns=True
    )
