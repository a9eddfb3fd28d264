"""Schemas for all inputs, using 64-bit IDs, decimal amounts and timestamps without a time zone."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
AMOUNT = DecimalType(10, 2)
TIME = TimestampNTZType()

_CUSTOMER_COLUMNS = {
    "id": ID,
    "email": TEXT,
    "name": TEXT,
    "country": TEXT,
    "created_at": TIME,
}
_PRODUCT_COLUMNS = {
    "id": ID,
    "name": TEXT,
    "category": TEXT,
    "price": AMOUNT,
    "stock_quantity": COUNT,
}
_ORDER_VALUE_COLUMNS = {
    "customer_id": ID,
    "order_date": TIME,
    "status": TEXT,
    "total_amount": AMOUNT,
}
_ORDER_ITEM_COLUMNS = {
    "id": ID,
    "order_id": ID,
    "product_id": ID,
    "quantity": COUNT,
    "unit_price": AMOUNT,
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "shop_customers": _build_schema(**_CUSTOMER_COLUMNS),
    "shop_products": _build_schema(**_PRODUCT_COLUMNS),
    "shop_orders": _build_schema(id=ID, **_ORDER_VALUE_COLUMNS),
    "shop_order_items": _build_schema(**_ORDER_ITEM_COLUMNS),
    "customer_feed": _build_schema(change_id=ID, **_CUSTOMER_COLUMNS, sent_at=TIME),
    "product_feed": _build_schema(change_id=ID, **_PRODUCT_COLUMNS, sent_at=TIME),
    "order_feed": _build_schema(id=ID, **_ORDER_VALUE_COLUMNS, sent_at=TIME),
    "order_item_feed": _build_schema(**_ORDER_ITEM_COLUMNS, sent_at=TIME),
    "order_changes": _build_schema(
        change_id=ID, op=TEXT, order_id=ID, **_ORDER_VALUE_COLUMNS, sent_at=TIME
    ),
    "order_dump_lines": _build_schema(line_id=ID, file_name=TEXT, raw_line=TEXT),
}
SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaError(ValueError):
    """Raised when a stored table is incompatible with its declared schema."""


def _can_upcast(source: DataType, target: DataType) -> bool:
    """Return whether `source` can be losslessly upcast to `target`."""
    if source in _INTEGERS_BY_WIDTH and target in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source) <= _INTEGERS_BY_WIDTH.index(target)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    return source == target


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError`, naming the table and column, if a declared column is missing or cannot be safely upcast."""
    for field in SCHEMAS[table]:
        if field.name not in actual_schema.names:
            raise SchemaError(f"table {table} has no column {field.name}")
        actual_type = actual_schema[field.name].dataType
        if not _can_upcast(actual_type, field.dataType):
            raise SchemaError(
                f"column {field.name} of table {table} is {actual_type.simpleString()}, "
                f"which does not fit {field.dataType.simpleString()}"
            )
