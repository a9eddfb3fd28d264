"""Constraints from the shop's database. Parquet enforces none, so audits count violations and loads reject them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import char_length, col

from tillmark.functions.bands import first_match

# Valid order statuses.
PENDING = "pending"
COMPLETED = "completed"
CANCELLED = "cancelled"


@dataclass(frozen=True)
class Entity:
    """A record type with its target table, source feed and constraints."""

    table: str
    feed: str
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ("id",)
    max_length: Mapping[str, int] = field(default_factory=dict)
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, "Entity"] = field(default_factory=dict)

    def row_breaches(self) -> dict[tuple[str, str], Column]:
        """Return the violation condition for each row-level constraint, keyed by (column, rule)."""
        return {
            **{(name, "not_null"): col(name).isNull() for name in self.not_null},
            **{
                (name, "max_length"): char_length(name) > limit
                for name, limit in self.max_length.items()
            },
            **{
                (name, "allowed_value"): ~col(name).isin(*values)
                for name, values in self.allowed_values.items()
            },
        }

    def first_breach(self) -> Column:
        """Return a row's first constraint violation as `rule:column`, or null for a valid row."""
        return first_match(
            (is_violated, f"{rule}:{name}")
            for (name, rule), is_violated in self.row_breaches().items()
        )


CUSTOMER = Entity(
    table="shop_customers",
    feed="customer_feed",
    not_null=("id", "email", "name"),
    unique=("id", "email"),
    max_length={"email": 255, "name": 255, "country": 100},
)
PRODUCT = Entity(
    table="shop_products",
    feed="product_feed",
    not_null=("id", "name", "price"),
    max_length={"name": 255, "category": 100},
)
ORDER = Entity(
    table="shop_orders",
    feed="order_feed",
    not_null=("id",),
    max_length={"status": 50},
    allowed_values={"status": (PENDING, COMPLETED, CANCELLED)},
    parents={"customer_id": CUSTOMER},
)
ORDER_ITEM = Entity(
    table="shop_order_items",
    feed="order_item_feed",
    not_null=("id", "quantity", "unit_price"),
    parents={"order_id": ORDER, "product_id": PRODUCT},
)
ENTITIES = (CUSTOMER, PRODUCT, ORDER, ORDER_ITEM)
