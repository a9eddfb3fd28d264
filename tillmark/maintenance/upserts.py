"""Upsert the customer and product feeds into their target tables.

Each table has two metadata columns in addition to the entity's own. `change_id` identifies the change
that last wrote the row, so a late-arriving change cannot overwrite a newer one. `outcome` is the row's
result in the latest upsert: `inserted`, `updated` or `kept`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillmark.functions.bands import first_match
from tillmark.operators.joins import lookup_join
from tillmark.operators.top import get_latest_records
from tillmark.sinks.tables import Batch, StoredTable
from tillmark.sources.rules import CUSTOMER, PRODUCT, Entity
from tillmark.sources.schemas import SCHEMAS
from tillmark.workspace import materialize


def initialize_table(table: StoredTable, df: DataFrame) -> None:
    """Create the target table from a customer or product extract if it does not exist."""
    if not table.exists():
        table.replace(
            df.withColumns(
                {"outcome": lit("kept"), "change_id": lit(None).cast("long")}
            )
        )


def upsert_products(
    table: StoredTable, feed: DataFrame, quarantine: StoredTable
) -> None:
    """Upsert the latest valid version of each product. Invalid feed rows are quarantined with a `reason`."""
    _upsert(PRODUCT, table, feed, quarantine)


def upsert_customers(
    table: StoredTable, feed: DataFrame, quarantine: StoredTable
) -> None:
    """Upsert customers like `upsert_products`, also rejecting a latest version that violates email uniqueness.

    There is no fallback to an older version when the latest is rejected for an email conflict.
    """
    _upsert(CUSTOMER, table, feed, quarantine, _reject_email_conflicts)


def _reject_email_conflicts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Set `reason` where a candidate's email belongs to another customer, or is new but shared by several candidates."""
    email_usage = (
        stored.select("email", col("id").alias("owner"))
        .unionByName(
            candidates.select("email", col("id").alias("claimant")),
            allowMissingColumns=True,
        )
        .groupBy("email")
        .agg(
            F.min("owner").alias("first_owner"),
            count("owner").alias("owners"),
            count("claimant").alias("claimants"),
        )
        .filter(col("claimants") > 0)
    )
    reason = first_match(
        [
            ((col("owners") > 1) | (col("first_owner") != col("id")), "email_taken"),
            ((col("owners") == 0) & (col("claimants") > 1), "email_contested"),
        ]
    )
    return (
        lookup_join(candidates, email_usage, "email")
        .withColumn("reason", reason)
        .select(*candidates.columns)
    )


def _upsert(
    entity: Entity,
    table: StoredTable,
    feed: DataFrame,
    quarantine: StoredTable,
    check_constraints: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    batch = Batch.of_content(feed)
    if table.has_applied(batch):
        return
    target_df = table.read()
    is_valid = col("reason").isNull()
    validated_df = feed.withColumn("reason", entity.first_breach())
    rejected_df = validated_df.filter(~is_valid).distinct()
    candidates = get_latest_records(validated_df.filter(is_valid), ["id"], "change_id")
    if check_constraints:
        checked_df = materialize(check_constraints(candidates, target_df))
        rejected_df = rejected_df.unionByName(checked_df.filter(~is_valid))
        candidates = checked_df.filter(is_valid)

    # Write the target table last: as long as it is unchanged, a rerun produces the same validation results.
    quarantine.append(rejected_df, batch)
    table.replace(_merge(target_df, candidates, SCHEMAS[entity.table].names), batch)


def _merge(stored: DataFrame, updates: DataFrame, columns: list[str]) -> DataFrame:
    row = struct(*columns, "change_id")
    old, new = col("old"), col("new")
    outcome = first_match(
        [
            (old.isNull(), "inserted"),
            (new.isNull() | (new.change_id <= old.change_id), "kept"),
        ],
        "updated",
    )
    return (
        stored.select("id", row.alias("old"))
        .join(updates.select("id", row.alias("new")), "id", "full")
        .select(
            when(outcome == "kept", old).otherwise(new).alias("row"),
            outcome.alias("outcome"),
        )
        .select(*(f"row.{name}" for name in columns), "outcome", "row.change_id")
    )
