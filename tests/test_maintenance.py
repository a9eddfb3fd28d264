"""Test maintenance jobs for failure recovery, idempotency and write scope. Results are compared with SQL elsewhere."""

from datetime import date

from tests.helpers import (
    change,
    customer,
    make_dataframe,
    line,
    make_shop,
    order,
    product,
    sent,
    stopped_before_publishing,
    values,
)
from tillmark.functions.dates import Period
from tillmark.maintenance.changes import append_new_orders
from tillmark.maintenance.feed_load import OrderLoader
from tillmark.maintenance.order_table import OrderTable
from tillmark.maintenance.upserts import (
    initialize_table,
    upsert_customers,
    upsert_products,
)
from tillmark.maintenance.views import CustomerSummary, MonthlySalesView
from tillmark.sinks.tables import StoredTable

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
ORDERS = [
    order(1, 1, "2024-01-31 23:59:59.999999"),
    order(2, 2, "2024-02-01"),
    order(3, 3, "2024-03-31"),
    order(4, 3, None),
]


def _tables(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "main")), StoredTable(
        spark, str(tmp_path / "quarantine")
    )


def test_customer_upsert_quarantines_invalid_rows_and_is_idempotent_after_failure(
    spark, tmp_path
):
    table, quarantine = _tables(spark, tmp_path)
    initialize_table(
        table,
        make_dataframe(
            spark, "shop_customers", [customer(1, "one"), customer(2, "two")]
        ),
    )
    versions = [(1, "moved"), (2, "older"), (2, "one"), (3, "twin"), (4, "twin")]
    versions += [(5, "five"), (5, "x" * 256), (None, "no id")]
    feed = make_dataframe(
        spark,
        "customer_feed",
        [sent((n, *customer(*version))) for n, version in enumerate(versions)] * 2,
    )

    with stopped_before_publishing("main/versions"):
        upsert_customers(table, feed, quarantine)
    assert sorted(values(table.read(), "email")) == ["one", "two"]
    for _ in range(2):
        upsert_customers(table, feed, quarantine)
    expected = [(1, "moved", "updated"), (2, "two", "kept"), (5, "five", "inserted")]
    assert sorted(values(table.read(), "id", "email", "outcome")) == expected
    assert values(quarantine.read().orderBy("change_id"), "reason") == [
        "email_taken",
        "email_contested",
        "email_contested",
        "max_length:email",
        "not_null:id",
    ]


def test_late_arriving_feed_does_not_overwrite_newer_product_version(spark, tmp_path):
    table, quarantine = _tables(spark, tmp_path)
    for change_id, stock in [(7, 70), (5, 50)]:
        initialize_table(
            table, make_dataframe(spark, "shop_products", [product(1, stock=1)])
        )
        upsert_products(
            table,
            make_dataframe(
                spark, "product_feed", [sent((change_id, *product(1, stock=stock)))]
            ),
            quarantine,
        )
    assert values(table.read(), "stock_quantity") == [70]


def test_feed_load_inserts_rows_exactly_once_after_partial_failure(spark, tmp_path):
    shop = make_shop(
        spark,
        shop_customers=[customer(1)],
        shop_products=[product(1)],
        shop_orders=[order(1, 1, None)],
        shop_order_items=[line(1, 1, 1)],
        order_feed=[
            sent(row)
            for row in (
                order(1, 1, None),
                order(2, 1, None),
                order(2, 1, None),
                order(3, 9, None),
            )
        ],
        order_item_feed=[sent(line(2, 2, 1)), sent(line(3, 3, 1))],
    )
    OrderLoader(spark, str(tmp_path)).start_from(shop)
    with stopped_before_publishing("order_items/versions"):
        OrderLoader(spark, str(tmp_path)).load(shop)
    for _ in range(2):
        loader = OrderLoader(spark, str(tmp_path))
        loader.start_from(shop)
        assert sorted(values(loader.load(shop))) == [
            ("order_feed", 1, 1, "already_stored"),
            ("order_feed", 2, 2, "loaded"),
            ("order_feed", 3, 1, "unknown_customer"),
            ("order_item_feed", 2, 1, "loaded"),
            ("order_item_feed", 3, 1, "unknown_order"),
        ]
    assert sorted(values(loader.orders.read())) == [
        order(1, 1, None),
        order(2, 1, None),
    ]
    assert sorted(values(loader.order_items.read())) == [line(1, 1, 1), line(2, 2, 1)]
    assert values(loader.quarantine("order_item_feed").read(), "id", "outcome") == [
        (3, "unknown_order")
    ]


def test_retry_after_overlapping_load_creates_no_duplicates(spark, tmp_path):
    first, second = (
        make_shop(spark, order_feed=[sent(order(id, None, None)) for id in ids])
        for ids in ([1, 2], [2])
    )
    loader = OrderLoader(spark, str(tmp_path))
    loader.start_from(first)
    with stopped_before_publishing("/orders/versions"):
        loader.load(first)
    loader.load(second)
    loader.load(first)
    assert sorted(values(loader.orders.read(), "id")) == [1, 2]


def _make_order_table(spark, tmp_path) -> OrderTable:
    table = OrderTable(spark, str(tmp_path))
    table.store(make_dataframe(spark, "shop_orders", ORDERS))
    return table


def _get_rewritten_months(before: dict, after: dict) -> set:
    return {month for month in before | after if before.get(month) != after.get(month)}


def test_date_range_read_prunes_partitions_and_store_is_idempotent(spark, tmp_path):
    _make_order_table(spark, tmp_path)
    table = _make_order_table(spark, tmp_path)
    assert sorted(values(table.read())) == ORDERS
    period_df = table.read(Period(date(2024, 2, 2), date(2024, 3, 31)))
    assert values(period_df, "id") == [3]
    assert sorted(path.split("/")[-2] for path in period_df.inputFiles()) == [
        "month=2024-02-01",
        "month=2024-03-01",
    ]


def test_replace_and_drop_month_are_idempotent_and_preserve_other_partitions(
    spark, tmp_path
):
    table = _make_order_table(spark, tmp_path)
    before = table.months.partitions()
    feed_rows = [
        *(order(id, 1, "2024-03-02") for id in (5, 5, 1, 2)),
        order(6, 1, "2024-04-01"),
    ]
    extract = append_new_orders(
        make_dataframe(spark, "shop_orders", ORDERS),
        make_dataframe(spark, "order_feed", map(sent, feed_rows)),
    )
    with stopped_before_publishing("orders/versions"):
        table.replace_month(MARCH, extract)
    for _ in range(2):
        table.replace_month(MARCH, extract)
        table.drop_month(JANUARY)
    assert sorted(values(table.read(), "id")) == [2, 3, 4, 5]
    assert _get_rewritten_months(before, table.months.partitions()) == {JANUARY, MARCH}
    obsolete_dirs = table.months.retired_folders()
    assert {
        month
        for month, partition_dir in before.items()
        if f"{table.months.path}/{partition_dir}" in obsolete_dirs
    } == {JANUARY, MARCH}


def test_merge_changes_is_idempotent_and_handles_out_of_order_batches(spark, tmp_path):
    table = _make_order_table(spark, tmp_path)
    before = table.months.partitions()
    newer = [
        change(8, "delete", order(1, None, None, None, None)),
        change(9, "update", order(4, 7, "2024-04-04")),
    ]
    older = [
        change(1, "update", order(1, 1, "2024-02-02")),
        change(2, "update", order(4, 1, "2024-02-02")),
    ]
    with stopped_before_publishing("applied_changes/versions"):
        table.merge_changes(make_dataframe(spark, "order_changes", newer))
    for batch in (newer, older, newer + older):
        table.merge_changes(make_dataframe(spark, "order_changes", batch))
    assert sorted(values(table.read())) == [*ORDERS[1:3], order(4, 7, "2024-04-04")]
    assert _get_rewritten_months(before, table.months.partitions()) == {
        JANUARY,
        APRIL,
        None,
    }


def test_monthly_view_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    orders = make_dataframe(spark, "shop_orders", ORDERS)
    view = MonthlySalesView(spark, str(tmp_path))
    view.refresh(orders)
    before = view.table.partitions()
    changes = make_dataframe(
        spark, "order_changes", [change(1, "update", order(1, 1, "2024-03-01", 5))]
    )
    with stopped_before_publishing("versions"):
        view.refresh_for_changes(orders, changes)
    for _ in range(2):
        view.refresh_for_changes(orders, changes)
    assert sorted(values(view.read())) == [(FEBRUARY, 10, 1, 10.0), (MARCH, 15, 2, 7.5)]
    assert _get_rewritten_months(before, view.table.partitions()) == {JANUARY, MARCH}
    view.refresh_months(orders, [date(2024, 1, 15)])
    assert sorted(values(view.read(), "total_revenue")) == [10, 10, 15]


def test_summary_repair_is_idempotent_and_writes_only_affected_customers(
    spark, tmp_path
):
    orders = make_dataframe(spark, "shop_orders", ORDERS)
    summary = CustomerSummary(spark, str(tmp_path))
    summary.rebuild(orders)
    for _ in range(2):
        summary.repair(
            orders,
            make_dataframe(
                spark, "order_changes", [change(1, "update", order(1, 2, None, None))]
            ),
        )
    assert sorted(values(summary.read())) == [(2, 2, 10), (3, 2, 20)]
    assert values(summary.table.last_written(), "customer_id") == [2]
