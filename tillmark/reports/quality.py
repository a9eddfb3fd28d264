"""Data quality reports: column profiling and an audit of database constraints."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillmark.functions.money import zero_if_null
from tillmark.operators.joins import union_all
from tillmark.sources.rules import ENTITIES, Entity
from tillmark.sources.schemas import SCHEMAS, SHOP_TABLES
from tillmark.sources.shop import Shop


def _profile_column(shop: Shop, table: str, column: str) -> DataFrame:
    value_counts = shop.table(table).groupBy(column).agg(count("*").alias("rows"))
    return value_counts.agg(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        zero_if_null(F.sum(when(col(column).isNull(), col("rows")))).alias(
            "null_count"
        ),
        count(column).alias("distinct_count"),
    )


def column_profile(shop: Shop) -> DataFrame:
    """Return row, null and exact distinct counts for every column of the four shop tables.

    Each column is scanned separately. Multiple distinct counts in one aggregation would replicate every row
    once per column and shuffle all copies at the table's full width.
    """
    return union_all(
        _profile_column(shop, table, column)
        for table in SHOP_TABLES
        for column in SCHEMAS[table].names
    )


def _count_violations(
    df: DataFrame, table: str, count_exprs: dict[tuple[str, str], Column]
) -> DataFrame:
    """Evaluate violation counts keyed by (column, rule) in a single pass and return one row per key."""
    result_structs = [
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(rule).alias("rule_name"),
            violation_count.alias("violations"),
        )
        for (column, rule), violation_count in count_exprs.items()
    ]
    return df.agg(array(*result_structs).alias("findings")).select(inline("findings"))


def _audit_table(shop: Shop, entity: Entity, table: str) -> Iterator[DataFrame]:
    df = shop.table(table)
    count_exprs = {
        rule: count_if(is_violated)
        for rule, is_violated in entity.row_breaches().items()
    }
    count_exprs |= {
        (name, "unique"): count(name) - count_distinct(name) for name in entity.unique
    }
    yield _count_violations(df, table, count_exprs)

    for column, parent in entity.parents.items():
        parent_tables = (
            [parent.table, parent.feed] if table == entity.feed else [parent.table]
        )
        parent_ids = union_all(
            shop.table(name).select("id") for name in parent_tables
        ).distinct()
        key_counts = (
            df.filter(col(column).isNotNull()).groupBy(col(column).alias("id")).count()
        )
        orphans = key_counts.join(parent_ids, "id", "left_anti")
        yield _count_violations(
            orphans, table, {(column, "foreign_key"): zero_if_null(F.sum("count"))}
        )


def constraint_audit(shop: Shop) -> DataFrame:
    """Count the rows that violate each rule in the four tables and their feeds, including zero counts.

    A feed row may reference a parent that is itself still in a feed. Foreign keys are aggregated by
    value before the join to the parent, so hot keys do not skew it.
    """
    return union_all(
        violation_counts
        for entity in ENTITIES
        for table in (entity.table, entity.feed)
        for violation_counts in _audit_table(shop, entity, table)
    )
