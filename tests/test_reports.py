"""Report edge cases and row ordering, checked against hand-calculated results."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.helpers import (
    customer,
    line,
    make_shop,
    order,
    product,
    collect_records,
    sent,
    values,
)
from tillmark.functions.dates import Period
from tillmark.reports import (
    cohorts,
    customers,
    inventory,
    orders,
    products,
    quality,
    sales,
    segments,
)

AS_OF = date(2024, 12, 31)


def _days_ago(days: int) -> str:
    return str(AS_OF - timedelta(days=days))


def _make_rows_with_ids(row_factory, rows):
    return [row_factory(id, *row) for id, row in enumerate(rows, 1)]


def test_cohort_retention_ignores_prior_orders_and_counts_only_next_month(spark):
    history = [
        (1, "2023-12-05", 99),
        (1, "2024-01-02", 10),
        (1, "2024-01-20", 20),
        (1, "2024-02-01", 5),
    ]
    history += [
        (2, "2024-01-09", 30),
        (2, "2024-03-01", 5),
        (3, "2024-01-31 23:59:59.999999", 40),
    ]
    history += [(4, "2024-12-24", None), (4, "2025-01-03", 7), (5, "2025-01-01", 7)]
    shop = make_shop(spark, shop_orders=_make_rows_with_ids(order, history))
    report = cohorts.cohort_retention(shop, date(2024, 1, 1), date(2025, 1, 1))
    assert values(report) == [
        (date(2024, 1, 1), 3, 100, 3, 33.33),
        (date(2024, 12, 1), 1, None, 4, 100.0),
    ]


def test_product_performance_rank_share_and_monthly_change(spark):
    shop = make_shop(
        spark,
        shop_products=[
            product(1),
            product(2),
            product(3),
            product(4, None),
            product(5, "Unsold"),
        ],
        shop_orders=[order(1, 1, "2024-11-30"), order(2, 1, "2024-12-01")],
        shop_order_items=_make_rows_with_ids(
            line,
            [
                (1, 1, 1, 80),
                (2, 1, 1, 100),
                (1, 2, 1, 180),
                (2, 3, 1, 90),
                (2, 4, 1, 1),
            ],
        ),
    )
    columns = (
        "product_id",
        "revenue_rank",
        "pct_of_category_revenue",
        "mom_revenue_change_pct",
        "top_20_flag",
    )
    assert values(products.product_performance(shop), *columns) == [
        (1, 1, 40.0, 25.0, "Top 20%"),
        (2, 1, 40.0, -100.0, "Top 20%"),
        (3, 3, 20.0, None, "Normal"),
        (4, 1, None, None, "Top 20%"),
    ]
    november_report = products.product_performance(shop.as_of(date(2024, 11, 30)))
    assert values(november_report, "product_id", "last_month_revenue") == [
        (2, 180),
        (1, 80),
    ]


def test_top_products_sums_maximum_line_values_exactly(spark):
    lines = _make_rows_with_ids(line, [(1, 1, 2**31 - 1, "99999999.99")] * 3)
    shop = make_shop(
        spark,
        shop_products=[product(1)],
        shop_orders=[order(1, 1, "2024-01-01")],
        shop_order_items=lines,
    )
    units = 3 * (2**31 - 1)
    revenue = units * Decimal("99999999.99")
    assert values(products.top_products(shop), "total_revenue", "total_units") == [
        (revenue, units)
    ]


def test_rfm_recency_boundaries_and_monetary_quintiles(spark):
    order_ages = [366, 365, 181, 180, 91, 90, 31, 30]
    shop = make_shop(
        spark,
        shop_customers=[customer(id) for id in range(8)],
        shop_orders=[
            order(id, id, _days_ago(age), 10 * id) for id, age in enumerate(order_ages)
        ],
    )
    recency = [1, 2, 2, 3, 3, 4, 4, 5]
    monetary = [1, 1, 2, 2, 3, 3, 4, 5]
    expected = [(id, recency[id] + 1 + monetary[id]) for id in reversed(range(8))]
    assert (
        values(segments.rfm_segments(shop, AS_OF), "customer_id", "rfm_score")
        == expected
    )
    expected_churn = [
        (5, "At Risk"),
        (4, "At Risk"),
        (3, "At Risk"),
        (2, "Lost"),
        (1, "Lost"),
        (0, "Lost"),
    ]
    assert (
        values(segments.churn_risk(shop, AS_OF), "customer_id", "segment")
        == expected_churn
    )


def test_rfm_frequency_boundaries_with_spend_ties_broken_by_id(spark):
    order_counts = [2, 3, 5, 6, 10, 11, 19, 20]
    history = [
        (id, str(AS_OF), 0)
        for id, count in enumerate(order_counts)
        for _ in range(count)
    ]
    shop = make_shop(
        spark,
        shop_customers=[customer(id) for id in range(8)],
        shop_orders=_make_rows_with_ids(order, history),
    )
    assert values(segments.rfm_segments(shop, AS_OF), "rfm_score", "segment") == [
        *[(score, "Champions") for score in (15, 13, 12)],
        *[(score, "Loyal") for score in (11, 10, 9)],
        *[(score, "At Risk") for score in (8, 7)],
    ]


def test_sales_trend_flags_only_beyond_threshold_and_covers_full_days(spark):
    history = [
        (1, _days_ago(90), 500),
        (1, _days_ago(89), 70),
        (1, _days_ago(88), 130),
        (1, f"{AS_OF} 23:59", 70),
    ]
    trend = sales.sales_trend(
        make_shop(spark, shop_orders=_make_rows_with_ids(order, history)), AS_OF
    )
    days = values(
        trend,
        "avg_7_days_revenue",
        "current_date_revenue_vs_7_days_avg_pct",
        "flag",
        "day_of_week",
    )
    assert len(days) == 90
    assert days[1] == (100.0, 30.0, "Normal", "Fri")
    assert days[-2:] == [
        (0.0, None, "Normal", "Mon"),
        (10.0, 600.0, "Need to be Check", "Tue"),
    ]


def test_inventory_status_boundaries_reorder_quantities_and_urgency_order(spark):
    stock_levels = {1: 91, 2: 90, 3: 30, 4: 7, 5: 6, 6: None}
    shop = make_shop(
        spark,
        shop_products=[
            *(
                product(id, stock=stock)
                for id, stock in {**stock_levels, 7: 10, 8: 5, 9: 0}.items()
            )
        ],
        shop_orders=[
            order(1, 1, _days_ago(89)),
            order(2, 1, _days_ago(90)),
            order(3, 1, str(AS_OF), 1, "cancelled"),
        ],
        shop_order_items=_make_rows_with_ids(
            line,
            [*((1, id, 90) for id in stock_levels), (1, 7, 45), (2, 8), (3, 8), (2, 9)],
        ),
    )
    report = inventory.inventory_status(shop, AS_OF)
    assert values(
        report, "product_id", "days_until_stockout", "stock_status", "reorder_quantity"
    ) == [
        (6, 0.0, "Critical", 45),
        (5, 6.0, "Critical", 39),
        (4, 7.0, "Low", 38),
        (7, 20.0, "Low", 13),
        (3, 30.0, "Adequate", 15),
        (2, 90.0, "Adequate", 0),
        (8, None, "Dead Stock", 0),
        (1, 91.0, "Overstocked", 0),
    ]
    assert values(inventory.low_stock_alert(shop, AS_OF), "product_id") == [6, 5, 4, 7]


def test_purchase_patterns_cadence_trend_and_tied_top_categories(spark):
    history = [(1, "2024-01-01", 10), (1, "2024-01-11", 20), (1, "2024-01-31", 30)]
    history += [(2, "2024-05-05", total) for total in (10, 20, 30, 40)] + [
        (3, "2023-05-05", 1)
    ] * 3
    shop = make_shop(
        spark,
        shop_customers=[customer(1), customer(2), customer(3)],
        shop_products=[product(1, "Toys"), product(2, "Books"), product(3, None)],
        shop_orders=_make_rows_with_ids(order, history),
        shop_order_items=_make_rows_with_ids(line, [(4, 1, 2), (5, 2, 2), (6, 3, 2)]),
    )
    assert values(
        customers.purchase_patterns(shop, 2024).drop("customer_name", "email")
    ) == [
        (2, 4, 0.0, 0.0, "Books, Toys", 25.0, "Increasing", 0),
        (1, 3, 15.0, 5.0, None, 20.0, "Decreasing", 30),
    ]


def test_frequent_customers_need_more_than_five_orders_of_any_status(spark):
    history = (
        [(1, "2024-02-02")] * 5
        + [(2, "2024-02-02", 1, "cancelled")] * 6
        + [(3, "2024-02-02", 2, None)] * 6
    )
    shop = make_shop(
        spark,
        shop_customers=[customer(id) for id in (1, 2, 3)],
        shop_orders=_make_rows_with_ids(order, history),
    )
    report = customers.frequent_customers(shop, date(2024, 1, 1))
    assert values(report, "customer_id", "total_revenue") == [(3, 12), (2, 6)]


def test_daily_sales_payload_includes_null_amount_orders_and_empty_days(spark):
    shop = make_shop(
        spark,
        shop_orders=[order(1, 1, "2024-05-01", 10), order(2, 1, "2024-05-01", None)],
    )
    generated_at = datetime(2024, 5, 3, 10, 30, tzinfo=timezone(timedelta(hours=2)))
    payloads = sales.daily_sales_payload(
        shop, Period.ending(date(2024, 5, 2), 2), generated_at
    )
    first, second = collect_records(payloads.orderBy("date"))
    assert first == {
        "report_type": "daily_sales",
        "date": "2024-05-01",
        "data": {
            "total_revenue": 10.0,
            "total_orders": 2,
            "average_order_value": 5.0,
            "top_category": "N/A",
        },
        "generated_at": "2024-05-03T08:30:00Z",
    }
    assert list(second["data"].values()) == [0.0, 0, 0.0, "N/A"]


def test_duplicate_orders_groups_consecutive_orders_at_most_one_minute_apart(spark):
    times = ["10:00:00", "10:01:00", "10:02:00", "10:03:00.000001", "10:03:00.000001"]
    shop = make_shop(
        spark,
        shop_orders=_make_rows_with_ids(
            order, [(1, f"2024-01-01 {time}") for time in times]
        ),
    )
    duplicates = values(
        orders.duplicate_orders(shop), "order_id", "first_order_id", "repeat_no"
    )
    assert sorted(duplicates) == [(2, 1, 1), (3, 1, 2), (5, 4, 1)]


def test_constraint_audit_reports_only_injected_violations(spark):
    shop = make_shop(
        spark,
        shop_customers=[
            customer(1, "same@shop.example"),
            customer(2, "same@shop.example"),
        ],
        shop_products=[product(1)],
        shop_orders=[order(1, 1, None, 1, "shipped")],
        shop_order_items=[line(1, 2, 1)],
        order_feed=[sent(order(2, None, None))],
        order_item_feed=[sent(line(2, 2, 1))],
    )
    findings = values(quality.constraint_audit(shop))
    assert len(findings) == 50
    assert sorted(finding for finding in findings if finding[-1]) == [
        ("shop_customers", "email", "unique", 1),
        ("shop_order_items", "order_id", "foreign_key", 1),
        ("shop_orders", "status", "allowed_value", 1),
    ]
