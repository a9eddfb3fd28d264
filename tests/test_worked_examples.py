"""Report tests with hand-calculated results, each covering a tie, a null and a boundary value."""

from datetime import date, timedelta
from math import sqrt

from pytest import approx

from tests.helpers import (
    at,
    customer,
    make_dataframe,
    line,
    make_shop,
    order,
    product,
    sent,
    values,
)
from tillmark.functions.dates import Period
from tillmark.maintenance.histories import build_price_history
from tillmark.reports import accounts, cohorts, inventory, products, sales, segments

AS_OF = date(2024, 12, 31)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
END_OF_JANUARY = "2024-01-31 23:59:59.999999"


def _days_ago(days: int) -> str:
    return str(AS_OF - timedelta(days=days))


def _make_rows_with_ids(row_factory, rows):
    return [row_factory(id, *row) for id, row in enumerate(rows, 1)]


def _make_shop_with_sales(spark, product_rows, sales_rows):
    """Build a shop with one order per (timestamp, product ID, quantity, price) tuple."""
    return make_shop(
        spark,
        shop_products=product_rows,
        shop_orders=[order(id, 1, row[0]) for id, row in enumerate(sales_rows)],
        shop_order_items=[line(id, id, *row[1:]) for id, row in enumerate(sales_rows)],
    )


def test_reorder_points(spark):
    # Products 1 and 2 each sell 8 units in 4 days: the first 2 a day, the second 4 on two days (standard deviation 2).
    sales_rows = [(_days_ago(days), 1, 2, 1) for days in range(5)] + [
        (_days_ago(days), 2, 4, 1) for days in (0, 3)
    ]
    sales_rows += [
        (None, 2, 50, 1),
        (_days_ago(1), 3, 1, 1),
        (_days_ago(1), 4, 1, 1),
        (_days_ago(0), 4, -1, 1),
    ]
    shop = _make_shop_with_sales(
        spark,
        [
            product(1, stock=18),
            product(2, stock=28),
            product(3, stock=None),
            product(4),
        ],
        sales_rows,
    )
    assert sorted(
        values(inventory.reorder_points(shop, AS_OF, days=4, lead_days=9, spreads=1.5))
    ) == [
        (1, 18, 2.0, 0.0, 0, 18, True),
        (2, 28, 2.0, 2.0, 9, 27, False),
        (3, 0, 0.25, approx(sqrt(3) / 4), 2, 5, True),
    ]


def test_product_stock_classes(spark):
    # Product ID -> (first-week units, second-week units, unit price).
    weekly_sales = {1: (2, 2, 10), 2: (1, 3, 10), 3: (0, 3, 5), 4: (2, 3, 1)}
    sales_rows = [
        (_days_ago(days), id, row[week], row[2])
        for id, row in weekly_sales.items()
        for week, days in enumerate((7, 6))
    ]
    sales_rows += [
        (_days_ago(14), 4, 99, 9),
        (None, 4, 99, 9),
        (_days_ago(0), None, 99, 9),
    ]
    shop = _make_shop_with_sales(
        spark, [product(id) for id in weekly_sales], sales_rows
    )
    assert sorted(values(inventory.product_stock_classes(shop, AS_OF, weeks=2))) == [
        (1, 40, 40.0, "A", 0.0, "X"),
        (2, 40, 80.0, "A", 0.5, "Y"),
        (3, 15, 95.0, "B", 1.0, "Z"),
        (4, 5, 100.0, "C", approx(0.2), "X"),
    ]


def test_category_revenue_bridge(spark):
    sales_rows = [
        ("2024-01-01", 1, 4, 8),
        (END_OF_JANUARY, 1, 4, 8),
        ("2024-01-09", 1, -1, 8),
        ("2024-01-09", 1, 0, 8),
    ]
    sales_rows += [("2024-02-01", 1, 1, 10), ("2024-02-01", 2, -2, 5), (None, 1, 7, 1)]
    shop = _make_shop_with_sales(
        spark, [product(1, "Books", price=10), product(2, None, price=5)], sales_rows
    )
    assert set(values(sales.category_revenue_bridge(shop))) == {
        (JANUARY, "Books", 80, 16, 8, 56, 12.5),
        (FEBRUARY, "Books", 10, 0, 0, 10, 0.0),
        (FEBRUARY, None, 0, 0, 10, -10, None),
    }


def test_product_price_history(spark):
    # The second and third changes share a timestamp, and the fourth has a null price.
    changes = [
        (1, 1, 5, "2025-05-01"),
        (1, 1, 6, "2025-05-02"),
        (1, 0, 6, "2025-05-02"),
        (1, 9, None, "2025-05-03"),
    ]
    changes += [(1, None, 6, "2025-05-04"), (3, 2, 7, "2025-05-05")]
    feed = [
        sent((n, *product(id, stock=stock, price=price)), day)
        for n, (id, stock, price, day) in enumerate(changes)
    ]
    products_df = make_dataframe(
        spark,
        "shop_products",
        [product(1, stock=3, price=5), product(2, stock=None, price=4)],
    )
    assert sorted(
        values(
            build_price_history(
                products_df, make_dataframe(spark, "product_feed", feed[::-1] + feed)
            )
        )
    ) == [
        (1, 1, 5, True, None, at("2025-05-02")),
        (1, 2, 6, True, at("2025-05-02"), at("2025-05-02")),
        (1, 3, 6, False, at("2025-05-02"), None),
        (2, 1, 4, False, None, None),
        (3, 1, 7, True, at("2025-05-05"), None),
    ]


def test_person_rfm_segments(spark):
    # Accounts 1 and 2 share an email address that account 3 also used at one point.
    history = [
        (1, _days_ago(400), 10),
        (2, _days_ago(30), 20),
        (3, None, None),
        (4, _days_ago(31), 30),
    ]
    shop = make_shop(
        spark,
        shop_customers=[
            customer(1, "a@shop.example"),
            customer(2, "A@shop.example "),
            *map(customer, (3, 4, 5)),
        ],
        customer_feed=[sent((1, *customer(3, "a@shop.example")))],
        shop_orders=_make_rows_with_ids(
            order, [*history, (5, _days_ago(366), None), (None, _days_ago(1), 99)]
        ),
    )
    report = segments.rfm_segments(
        accounts.with_merged_accounts(shop, accounts.linked_accounts(shop)), AS_OF
    )
    assert values(report.drop("customer_name", "email")) == [
        (1, 30, 3, 30, 5 + 2 + 2, "Loyal"),
        (4, 31, 1, 30, 4 + 1 + 3, "At Risk"),
        (5, 366, 1, None, 1 + 1 + 1, "Lost"),
    ]


def test_sales_cube(spark):
    shop = make_shop(
        spark,
        shop_customers=[customer(1, country="NZ")],
        shop_products=[product(1, "Books")],
        shop_orders=[order(1, 1, END_OF_JANUARY), order(2, None, "2024-02-01")],
        shop_order_items=_make_rows_with_ids(
            line, [(1, 1, 1, 5), (1, 1, 1, 5), (1, None, 3, 1), (2, 1, 4, 5)]
        ),
    )
    cube = values(sales.sales_cube(shop))
    cells = {
        tuple(
            key if is_grouped else "all" for is_grouped, key in zip(row[:3], row[3:6])
        ): row[6:]
        for row in cube
    }
    books = (10, 2, 1)
    unknown = (3, 3, 1)
    first_order = (13, 5, 1)
    second_order = (20, 4, 1)
    expected = {
        ("all", "all", "all"): (33, 9, 2),
        ("all", "all", "Books"): (30, 6, 2),
        ("all", "all", None): unknown,
    }
    for month_country in [(JANUARY, "NZ"), (JANUARY, "all"), ("all", "NZ")]:
        expected |= {
            (*month_country, "Books"): books,
            (*month_country, None): unknown,
            (*month_country, "all"): first_order,
        }
    for month_country in [(FEBRUARY, None), (FEBRUARY, "all"), ("all", None)]:
        expected |= {
            (*month_country, "Books"): second_order,
            (*month_country, "all"): second_order,
        }
    assert cells == expected and len(cube) == 18


def test_rolling_active_customers(spark):
    history = [
        (1, "2024-01-29"),
        (1, "2024-01-29"),
        (2, END_OF_JANUARY),
        (2, "2024-02-01"),
        (None, "2024-02-01"),
    ]
    shop = make_shop(
        spark,
        shop_orders=_make_rows_with_ids(
            order, [*history, (3, None), (4, "2024-01-28")]
        ),
    )
    report = cohorts.rolling_active_customers(
        shop, Period(date(2024, 1, 31), date(2024, 2, 4)), bands=(0, 2)
    )
    assert [row[1:] for row in sorted(values(report))] == [
        (1, 2),
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 0),
    ]


def test_cohort_retention_matrix(spark):
    history = [
        (1, END_OF_JANUARY, 10),
        (2, END_OF_JANUARY, 10),
        (3, "2024-01-01", None),
        (1, "2024-03-05", 5),
    ]
    history += [
        (1, "2024-03-05", 5),
        (4, "2024-02-01", None),
        (None, "2024-04-01", 9),
        (2, None, 9),
    ]
    shop = make_shop(spark, shop_orders=_make_rows_with_ids(order, history))
    assert sorted(values(cohorts.cohort_retention_matrix(shop))) == [
        (JANUARY, 0, 3, 3, 100.0, 20, 20),
        (JANUARY, 1, 3, 0, 0.0, 0, 20),
        (JANUARY, 2, 3, 1, 33.33, 10, 30),
        (FEBRUARY, 0, 1, 1, 100.0, 0, 0),
        (FEBRUARY, 1, 1, 0, 0.0, 0, 0),
    ]


def test_pending_order_allocation(spark):
    # Orders 2 and 3 tie on order date. Order 1 has a null date and is allocated last.
    order_dates = [None, "2024-05-01", "2024-05-01", "2024-04-30"]
    shop = make_shop(
        spark,
        shop_products=[
            product(1, stock=5),
            product(2, stock=None),
            product(3, stock=4),
        ],
        shop_orders=[
            *(
                order(id, 1, order_date, status="pending")
                for id, order_date in enumerate(order_dates, 1)
            ),
            order(5, 1, None),
        ],
        shop_order_items=_make_rows_with_ids(
            line,
            [
                (1, 1, 1, 2),
                (3, 1, 2, 2),
                (2, 1, 2, 2),
                (4, 1, 2, 2),
                (4, 2, 3, 7),
                (4, 3, 4, 1),
                (5, 3, 1, 1),
            ],
        ),
    )
    assert sorted(values(inventory.pending_order_allocation(shop))) == [
        (1, 1, 1, 0, 1, 2),
        (2, 3, 1, 1, 1, 2),
        (3, 2, 1, 2, 0, 0),
        (4, 4, 1, 2, 0, 0),
        (5, 4, 2, 0, 3, 21),
        (6, 4, 3, 4, 0, 0),
    ]


def test_product_monthly_trend(spark):
    sales_rows = [
        (END_OF_JANUARY, 1, 1, 30),
        ("2024-01-01", 2, 3, 10),
        ("2024-02-01", 2, 1, 10),
        ("2024-03-31", 1, 2, 6),
    ]
    sales_rows += [("2024-02-10", 3, 1, 99), (None, 3, 1, 99)]
    shop = _make_shop_with_sales(
        spark, [product(1), product(2), product(3, None)], sales_rows
    )
    assert sorted(values(products.product_monthly_trend(shop))) == [
        (1, JANUARY, "Books", 30, 1, None, 1),
        (1, FEBRUARY, "Books", 0, 0, -100.0, 2),
        (1, MARCH, "Books", 12, 2, None, 1),
        (2, JANUARY, "Books", 30, 3, None, 1),
        (2, FEBRUARY, "Books", 10, 1, -66.67, 1),
        (2, MARCH, "Books", 0, 0, -100.0, 2),
        (3, FEBRUARY, None, 99, 1, None, 1),
        (3, MARCH, None, 0, 0, -100.0, 1),
    ]
