"""Check that memory-intensive stages scale their task count with input size without changing results."""

from datetime import date

import pytest

from tests.helpers import (
    assert_same_rows,
    line,
    make_shop,
    get_max_stage_tasks,
    order,
    product,
    collect_records,
)
from tillmark.models import categories, forecasts, unusual_orders
from tillmark.operators import joins
from tillmark.reports import inventory
from tillmark.reports.products import product_repurchase

DAY = date(2025, 2, 28)
PRODUCTS = 200
CATEGORIES = 7
ORDERS = 300
LINES = 1200


@pytest.fixture(scope="module")
def shop(spark):
    """Build a skewed shop: one product and one order each have a third of the lines; some keys are null or unmatched."""

    def make_skewed_key(id: int, hot_bucket: int, num_keys: int) -> int | None:
        return 1 if id % 3 == hot_bucket else id % (num_keys + 11) or None

    products = [
        product(id, f"Aisle {id % CATEGORIES}", 3, id, f"kind{id % 14} no{id}")
        for id in range(PRODUCTS)
    ]
    orders = [
        order(id, id % 40 or None, f"2024-{id % 12 + 1:02}-{id % 28 + 1:02}", id)
        for id in range(ORDERS)
    ]
    lines = [
        line(
            id,
            make_skewed_key(id, 0, ORDERS),
            make_skewed_key(id, 1, PRODUCTS),
            id % 7 - 1,
            id % 50,
        )
        for id in range(LINES)
    ]
    return make_shop(
        spark, shop_products=products, shop_orders=orders, shop_order_items=lines
    )


@pytest.fixture
def assert_tasks_follow(spark, shop, monkeypatch):
    """Return a function asserting that a report's task count scales with row count beyond the default parallelism."""

    def check(report, row_count: int) -> None:
        expected = collect_records(report(shop))
        actual = []
        min_tasks = 2 * spark.sparkContext.defaultParallelism
        monkeypatch.setattr(joins, "ROWS_PER_TASK", row_count / min_tasks)
        assert (
            get_max_stage_tasks(
                spark, lambda: actual.extend(collect_records(report(shop)))
            )
            >= min_tasks
        )
        assert expected
        assert_same_rows(actual, expected)

    return check


def test_order_scoring_tasks_scale_with_line_count(assert_tasks_follow):
    assert_tasks_follow(lambda shop: unusual_orders.score_orders(shop, DAY), LINES)


def test_demand_forecast_tasks_scale_with_line_count(assert_tasks_follow):
    assert_tasks_follow(
        lambda shop: forecasts.forecast_product_demand(shop, DAY), LINES
    )


@pytest.mark.parametrize(
    "report", [inventory.product_sales_rate_history, product_repurchase]
)
def test_daily_product_report_tasks_scale_with_line_count(
    assert_tasks_follow, settings, report
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_tasks_follow(report, LINES)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_category_prediction_tasks_scale_with_product_category_pairs(
    assert_tasks_follow, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    assert_tasks_follow(
        categories.predict_missing_categories, PRODUCTS // 5 * CATEGORIES
    )
