"""Test that physical plans scale to large datasets, covering predicate pushdown, pruning and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.helpers import (
    change,
    make_dataframe,
    order,
    collect_records,
    count_scanned_rows,
    count_shuffled_rows,
    values,
)
from tillmark import Shop
from tillmark.functions.dates import Period
from tillmark.jobs.exports import REPORTS
from tillmark.maintenance.order_table import OrderTable
from tillmark.maintenance.views import CustomerSummary
from tillmark.models import unusual_orders
from tillmark.reports import cohorts, customers, inventory, orders, sales, segments
from tillmark.workspace import materialize

DAY = date(2025, 3, 31)


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop.from_folder(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_nested_loop_joins_and_python_udfs(shop, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow",
        plan_of(REPORTS[name].build(shop, DAY)),
    )


def test_inventory_status_pushes_down_filters_and_prunes_columns(shop, plan_of):
    plan = plan_of(inventory.inventory_status(shop, DAY))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        "EqualTo(status,completed)" in pushed_filters
        and "GreaterThanOrEqual(order_date,2025-01-01" in pushed_filters
    )
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in plan


def test_period_report_pushes_down_month_and_order_id_ranges(
    spark, tmp_path, shop, plan_of
):
    order_table = OrderTable(spark, str(tmp_path))
    order_table.store(shop.orders)
    as_of = date(2024, 6, 15)
    report = inventory.inventory_status(order_table.serving(shop), as_of)
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan_of(report)))
    assert (
        "GreaterThanOrEqual(order_month,2024-03-01)" in pushed_filters
        and "LessThanOrEqual(order_month,2024-06" in pushed_filters
    )
    assert (
        "GreaterThanOrEqual(order_id," in pushed_filters
        and "LessThanOrEqual(order_id," in pushed_filters
    )
    assert values(report) == values(inventory.inventory_status(shop, as_of))


def test_single_day_summary_scans_only_its_month_partition(spark, tmp_path, shop):
    order_table = OrderTable(spark, str(tmp_path))
    order_table.store(shop.orders)
    month_row_count = order_table.read(Period.month(DAY)).count()
    totals = sales.daily_sales_totals(order_table.serving(shop), Period(DAY, DAY))
    assert (
        month_row_count
        <= count_scanned_rows(spark, totals.toArrow)
        <= month_row_count + 1
    )


def test_cohort_retention_pushes_down_order_date_upper_bound(shop, plan_of):
    plan = plan_of(cohorts.cohort_retention(shop, date(2024, 1, 1), date(2025, 1, 1)))
    assert re.search(r"PushedFilters: .*LessThan\(order_date,2025-02-01T00:00\)", plan)


def test_summary_repair_filters_to_affected_customers_before_aggregating(
    spark, tmp_path, shop, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    summary = CustomerSummary(spark, str(tmp_path))
    upserted_dfs = []
    monkeypatch.setattr(
        summary.table, "upsert", lambda rows, remove: upserted_dfs.append(rows)
    )
    summary.repair(
        shop.orders,
        make_dataframe(
            spark, "order_changes", [change(1, "update", order(5, 1, None))]
        ),
    )
    plan_nodes = re.findall(
        r"Aggregate|Join LeftSemi",
        upserted_dfs[0]._jdf.queryExecution().optimizedPlan().toString(),
    )
    assert plan_nodes == ["Aggregate", "Join LeftSemi"]


def test_explain_flagged_days_filters_orders_and_items_before_joining(
    spark, shop, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    explanations = unusual_orders.explain_flagged_days(shop, DAY)
    all_scores = unusual_orders.score_orders(shop, DAY)
    order_scans = re.findall(
        r"shop_orders.parquet\]\nPushedFilters: (.*)", plan_of(explanations)
    )
    assert order_scans and all(
        "GreaterThanOrEqual(order_date,2025-" in pushed_filters
        for pushed_filters in order_scans
    )
    assert (
        count_shuffled_rows(spark, lambda: collect_records(explanations))
        < count_shuffled_rows(spark, lambda: collect_records(all_scores)) / 2
    )


@pytest.mark.parametrize(
    "report",
    [lambda shop: segments.rfm_segments(shop, DAY), segments.customer_spend_ranking],
)
def test_global_customer_ranking_avoids_single_partition_shuffle(shop, plan_of, report):
    customer_partitionings = re.findall(
        r"Input \[\d+\]: \[customer_id.*\nArguments: (\w+)", plan_of(report(shop))
    )
    assert (
        "hashpartitioning" in customer_partitionings
        and "SinglePartition" not in customer_partitionings
    )


@pytest.fixture(scope="module")
def skewed_shop(spark):
    """Build a shop where one product accounts for a third of the order items and one order for another third."""
    id = col("id")
    price = (pmod(F.hash("id"), lit(10_000)) / 100).cast("decimal(10,2)")

    def make_table(num_rows: int, **columns) -> DataFrame:
        return materialize(
            spark.range(0, num_rows, numPartitions=8).withColumns(columns)
        )

    def make_skewed_key(remainder: int):
        return when(id % 3 == remainder, 0).otherwise(
            pmod(xxhash64(id, lit(remainder)), lit(20_000))
        )

    text = (id % 9).cast("string")
    timestamp = lit(DAY).cast("timestamp_ntz")
    return Shop.from_frames(
        shop_products=make_table(20_000, name=text, category=text),
        shop_orders=make_table(
            20_000, customer_id=id, order_date=timestamp, status=lit("completed")
        ),
        shop_order_items=make_table(
            150_000,
            order_id=make_skewed_key(0),
            product_id=make_skewed_key(1),
            quantity=F.hash(id),
            unit_price=price,
        ),
    )


@pytest.mark.parametrize(
    "report",
    [
        orders.order_details,
        sales.monthly_category_revenue,
        customers.customer_category_ranks,
    ],
)
def test_aqe_splits_skewed_partitions_when_broadcast_is_disabled(
    skewed_shop, settings, plan_of, report
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    report_df = report(skewed_shop)
    report_df.toArrow()
    skew_join_keys = re.findall(
        r"Join\(skew=true\).*\nLeft keys \[1\]: \[([a-z_]+)", plan_of(report_df)
    )
    assert set(skew_join_keys) == {"order_id", "product_id"}
