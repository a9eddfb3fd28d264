import logging
import re

from tests.helpers import (
    change,
    customer,
    line,
    make_shop,
    order,
    product,
    run_sql,
    sent,
    stopped_before_publishing,
    values,
    write_tables,
)
from tillmark.maintenance.nightly import ShopStore
from tillmark.plans import get_reference_sql
from tillmark.sources.schemas import SCHEMAS, SHOP_TABLES


def _run_sql_refresh(source_dir: str, output_dir) -> str:
    """Run the reference SQL for the four refresh stages in sequence on a copy of the tables."""
    tables = {
        name: [tuple(row.values()) for row in run_sql(source_dir, f"FROM {name}")]
        for name in SCHEMAS
    }

    def run_stage(**queries: str) -> None:
        snapshot_dir = write_tables(output_dir, tables)
        for name, sql in queries.items():
            tables[name] = [
                tuple(row[column] for column in SCHEMAS[name].names)
                for row in run_sql(snapshot_dir, sql)
            ]

    def build_load_query(table: str, feed: str) -> str:
        outcomes_sql = get_reference_sql("feed_load_outcomes")
        loaded_ids_sql = f"SELECT id FROM ({outcomes_sql}) WHERE table_name = '{feed}' AND outcome = 'loaded'"
        return f"FROM {table} UNION SELECT * EXCLUDE (sent_at) FROM {feed} WHERE id IN ({loaded_ids_sql})"

    run_stage(
        shop_customers=get_reference_sql("upserted_customers"),
        shop_products=get_reference_sql("upserted_products"),
    )
    run_stage(
        shop_orders=build_load_query("shop_orders", "order_feed"),
        shop_order_items=build_load_query("shop_order_items", "order_item_feed"),
    )
    run_stage(shop_orders=get_reference_sql("corrected_orders"))
    return write_tables(output_dir, tables)


def test_refresh_publishes_atomically_across_failures_and_reruns(
    spark, tmp_path, caplog
):
    shop = make_shop(
        spark,
        shop_customers=[customer(1)],
        shop_orders=[order(1, 1, None)],
        customer_feed=[sent((1, *customer(2))), sent((2, *customer(None)))],
        product_feed=[sent((1, *product(5))), sent((2, *product(6, price=None)))],
        order_feed=[sent(order(2, 2, None)), sent(order(3, 9, None))],
        order_item_feed=[sent(line(1, 2, 5)), sent(line(2, 2, 6))],
        order_changes=[
            change(1, "delete", order(1, None, None)),
            change(3, "update", order(2, 2, None, 77)),
        ],
    )

    def get_published_ids() -> list[list[int]]:
        snapshot = ShopStore(spark, str(tmp_path)).published()
        return [sorted(values(snapshot.table(name), "id")) for name in SHOP_TABLES]

    def run_refresh(feeds=shop) -> None:
        store = ShopStore(spark, str(tmp_path))
        store.start_from(shop)
        store.refresh(feeds)

    for failure_point in (
        "products/versions/0000000002",
        "applied_changes",
        "releases/0000000002",
    ):
        with stopped_before_publishing(failure_point):
            run_refresh()
        assert get_published_ids() == [[1], [], [1], []]
    run_refresh()
    with caplog.at_level(logging.INFO, "tillmark"):
        stale_feeds = make_shop(
            spark, order_changes=[change(2, "delete", order(2, None, None))]
        )
        run_refresh(shop.with_tables(order_changes=stale_feeds.table("order_changes")))

    store = ShopStore(spark, str(tmp_path))
    assert get_published_ids() == [[1, 2], [5], [2], [1]] and values(
        store.published().orders, "total_amount"
    ) == [77]
    assert len(list((tmp_path / "releases").glob("*.json"))) == 2
    assert len(re.findall(r"\d+ rows in \w+ after [\d.]+ s", caplog.text)) >= 4
    assert sorted(values(store.quarantine(), "feed", "reason")) == [
        ("customer_feed", "not_null:id"),
        ("order_feed", "unknown_customer"),
        ("order_item_feed", "unknown_product"),
        ("product_feed", "not_null:price"),
    ]
