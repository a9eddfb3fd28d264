"""Test helpers for building small shop datasets and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from math import isclose
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark import Shop
from tillmark.sinks.files import Folder
from tillmark.sources.schemas import SCHEMAS


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def customer(id, email=None, name=None, country=None, created_at=None):
    return (
        id,
        email or f"c{id}@shop.example",
        name or f"Customer {id}",
        country,
        at(created_at),
    )


def product(id, category="Books", stock=0, price=1, name=None):
    return id, name or f"Product {id}", category, to_decimal(price), stock


def order(id, customer_id, order_date, total=10, status="completed"):
    return id, customer_id, at(order_date), status, to_decimal(total)


def line(id, order_id, product_id, quantity=1, price=1):
    return id, order_id, product_id, quantity, to_decimal(price)


def sent(row, sent_at="2025-05-01"):
    """Build a feed record by appending a sent timestamp to the row."""
    return *row, at(sent_at)


def change(change_id, op, row, sent_at="2025-05-01"):
    return change_id, op, *row, at(sent_at)


def _make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_shop(spark: SparkSession, **rows_by_table) -> Shop:
    """Build a Shop from rows keyed by table name. All other tables are empty."""
    return Shop(
        lambda table_name: make_dataframe(
            spark, table_name, rows_by_table.get(table_name, [])
        )
    )


def write_tables(output_dir: Path, rows_by_table: dict) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if exactly one column is given."""
    tuples = [
        tuple(record.values())
        for record in collect_records(df.select(*columns) if columns else df)
    ]
    return [value for (value,) in tuples] if len(columns) == 1 else tuples


def _aggregate_stage_metric(
    spark: SparkSession, action, metric: str, agg_func=sum
) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return agg_func(
        getattr(store.lastStageAttempt(stage), metric)()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def count_scanned_rows(spark: SparkSession, action) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    return _aggregate_stage_metric(spark, action, "inputRecords")


def count_shuffled_rows(spark: SparkSession, action) -> int:
    """Run `action` and return the number of shuffle records its tasks write."""
    return _aggregate_stage_metric(spark, action, "shuffleWriteRecords")


def get_max_stage_tasks(spark: SparkSession, action) -> int:
    """Run `action` and return the maximum number of completed tasks in any of its stages."""
    return _aggregate_stage_metric(spark, action, "numCompleteTasks", max)


def run_sql(input_dir, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `input_dir` and return the rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{input_dir}/{table_name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: list[dict], expected: list[dict], context: object = ""
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""

    def sort_key(record: dict) -> str:
        return repr(
            [value for value in record.values() if not isinstance(value, float)]
        )

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    assert len(actual) == len(expected), context
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row), context
        assert all(map(values_match, actual_row.values(), expected_row.values())), (
            context,
            actual_row,
            expected_row,
        )


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_publishing(path_part: str):
    """Inject and expect a job failure after data is written but before it is published under `path_part`."""
    original_publish = Folder.publish_record

    def fail_or_publish(folder, name, record):
        if path_part in f"{folder.path}/{name}":
            raise Stopped
        original_publish(folder, name, record)

    with (
        patch.object(Folder, "publish_record", fail_or_publish),
        pytest.raises((Stopped, StreamingQueryException)) as exc_info,
    ):
        yield
    assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)
