"""Access to the shop's tables through a single object that is passed to every report."""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.functions.dates import Period, is_on_or_after, is_on_or_before
from tillmark.operators.joins import filter_by_key_bounds
from tillmark.sources.schemas import SCHEMAS, check_schema

# Month-partitioned orders store the first day of the month in this extra column. Spark cannot skip
# Parquet files on a TIMESTAMP_NTZ predicate, so date filters are also applied to this column if present.
ORDER_MONTH = "order_month"


def _has_month_column(orders: DataFrame) -> bool:
    return (ORDER_MONTH, "date") in orders.dtypes


def filter_orders_since(orders: DataFrame, start_date: date) -> DataFrame:
    """Return the orders dated on or after `start_date`."""
    if _has_month_column(orders):
        orders = orders.filter(col(ORDER_MONTH) >= start_date.replace(day=1))
    return orders.filter(is_on_or_after("order_date", start_date))


def filter_orders_in_period(orders: DataFrame, period: Period) -> DataFrame:
    """Return the orders dated within `period`."""
    if _has_month_column(orders):
        orders = orders.filter(col(ORDER_MONTH) <= period.last)
    return filter_orders_since(orders, period.first).filter(
        is_on_or_before("order_date", period.last)
    )


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table with its declared schema, after checking that the stored schema is compatible."""
    check_schema(table, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


class Shop:
    """A catalog of the tables in `SCHEMAS`, each loaded lazily by `open_table`.

    A source that can push down date filters, such as a database, also provides `open_period` for `during` to use.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_period: Callable[[Period], "Shop"] | None = None,
    ) -> None:
        self._open_table = cache(open_table)
        self._open_period = open_period and cache(open_period)

    @classmethod
    def from_folder(cls, spark: SparkSession, base_path: str) -> "Shop":
        """Create a shop from the Parquet files or folders at `<base_path>/<table>.parquet`."""
        return cls(
            lambda table: read_table(spark, f"{base_path}/{table}.parquet", table)
        )

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> "Shop":
        """Create a shop from arbitrary DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    def with_tables(self, **overrides: DataFrame) -> "Shop":
        """Return a copy of this shop with the given tables overridden."""
        return Shop(
            lambda table: overrides[table] if table in overrides else self.table(table)
        )

    def as_of(self, as_of_date: date) -> "Shop":
        """Return a shop without orders dated after `as_of_date`, for historical reports. Undated orders are kept."""
        as_of_filter = col("order_date").isNull() | is_on_or_before(
            "order_date", as_of_date
        )
        return self.with_tables(shop_orders=self.orders.filter(as_of_filter))

    def during(self, period: Period) -> "Shop":
        """Return a shop with only the orders dated within `period`, for reports limited to that period.

        Order items have no date, but order IDs increase over time, so items are filtered to the ID range
        of those orders. This lets the scan of the largest table skip most of its files.
        """
        if self._open_period:
            return self._open_period(period)
        orders = filter_orders_in_period(self.orders, period)

        def open_table(table: str) -> DataFrame:
            if table == "shop_order_items":
                return filter_by_key_bounds(
                    self.order_items,
                    orders.select(col("id").alias("order_id")),
                    "order_id",
                )
            return orders if table == "shop_orders" else self.table(table)

        return Shop(open_table)

    def table(self, name: str) -> DataFrame:
        """Return a table or feed by name."""
        return self._open_table(name)

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("shop_order_items")
