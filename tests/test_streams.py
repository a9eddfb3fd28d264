"""Check that each stream converges to the batch result despite out-of-order rows and mid-batch crashes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, floor, lit

from tests.helpers import (
    to_decimal,
    assert_same_rows,
    make_dataframe,
    line,
    order,
    product,
    collect_records,
    count_scanned_rows,
    sent,
    stopped_before_publishing,
    values,
)
from tillmark import Shop
from tillmark.functions.dates import start_of_day
from tillmark.functions.money import sum_money_or_zero
from tillmark.plans import get_reference_sql, streams, upkeep
from tillmark.plans.dates import EXTRACT_DATE, REPORT_YEAR
from tillmark.sinks import tables
from tillmark.sinks.tables import Batch
from tillmark.streaming.base import read_feed
from tillmark.streaming.changes import OrderStatusTotalsStream
from tillmark.streaming.order_lines import (
    DailyTopCategoryStream,
    OrderCompletenessStream,
)
from tillmark.streaming.orders import (
    CohortRetentionStream,
    CustomerSummaryStream,
    DailySalesStream,
)
from tillmark.streaming.raw_lines import OrderDumpStream
from tillmark.streaming.stock import LowStockStream

# SQL definition -> (job class, factory for its extra arguments, last table written in a micro-batch).
JOBS = {
    "customer_summary_with_feed": (
        CustomerSummaryStream,
        lambda shop: [shop.orders],
        "summary",
    ),
    "daily_feed_sales": (DailySalesStream, lambda shop: [], "daily_sales"),
    "cohorts_with_feed": (
        CohortRetentionStream,
        lambda shop: [shop.orders, REPORT_YEAR.first],
        "activity",
    ),
    "corrected_status_totals": (
        OrderStatusTotalsStream,
        lambda shop: [shop.orders],
        "counted_changes",
    ),
    "low_stock_with_feed": (
        LowStockStream,
        lambda shop: [shop, EXTRACT_DATE],
        "alerts",
    ),
    "daily_feed_top_category": (
        DailyTopCategoryStream,
        lambda shop: [shop.products],
        "winners",
    ),
    "order_completeness": (OrderCompletenessStream, lambda shop: [], "outcomes"),
}


def _run_with_crashes(spark, job_factory, data_dir, landing_dir, last_table):
    """Ingest the feeds in three interleaved chunks, crashing once before the last write and once before the first."""
    feeds = job_factory().feeds

    def catch_up():
        job_factory().catch_up(
            *(read_feed(spark, str(landing_dir / feed), feed) for feed in feeds)
        )

    for chunk_index, crash_table in enumerate([None, last_table, "arrivals"]):
        for feed in feeds:
            rows = pq.read_table(f"{data_dir}/{feed}.parquet")
            (landing_dir / feed).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                rows.take(list(range(chunk_index, len(rows), 3))),
                landing_dir / feed / f"{chunk_index}.parquet",
            )
        if crash_table:
            with stopped_before_publishing(f"/{crash_table}/versions"):
                catch_up()
        catch_up()
    catch_up()
    return collect_records(job_factory().result())


def test_running_stream_processes_feeds_arriving_separately(spark, tmp_path):
    job = OrderCompletenessStream(spark, str(tmp_path / "job"))
    for feed in job.feeds:
        (tmp_path / feed).mkdir()
    line_event = sent(line(1, 7, 1), "2025-05-01 09:00")
    order_event = sent(order(7, 1, None), "2025-05-01 10:00")
    steps = [
        ("order_item_feed", line_event, (7, 0, 1, "no_order")),
        ("order_feed", order_event, (7, 1, 0, "complete")),
        ("order_item_feed", line_event, (7, 1, 0, "complete")),
        ("order_feed", order_event, (7, 1, 0, "complete")),
        (
            "order_item_feed",
            sent(line(2, 7, 1), "2025-05-01 11:00:00.000001"),
            (7, 1, 1, "late_lines"),
        ),
    ]
    query = job.start(
        *(read_feed(spark, str(tmp_path / feed), feed) for feed in job.feeds),
        processingTime="0 seconds",
    )
    try:
        for feed, row, expected in steps:
            make_dataframe(spark, feed, [row]).write.mode("append").parquet(
                str(tmp_path / feed)
            )
            query.processAllAvailable()
            assert values(job.result()) == [expected]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("provider", "state_files"), [(None, "*.changelog"), ("HDFSBacked", "*.delta")]
)
def test_state_store_holds_only_ids_and_is_disk_backed_by_default(
    spark, tmp_path, settings, provider, state_files
):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    if provider:
        settings(
            {
                config_key: f"org.apache.spark.sql.execution.streaming.state.{provider}StateStoreProvider"
            }
        )
    make_dataframe(
        spark, "order_feed", [sent(order(7, 1, "2025-05-01"))] * 3
    ).write.parquet(str(tmp_path / "feed"))
    DailySalesStream(spark, str(tmp_path)).catch_up(
        read_feed(spark, str(tmp_path / "feed"), "order_feed")
    )
    state = spark.read.format("statestore").load(str(tmp_path / "progress"))
    assert (
        values(state, "key") == [{"id": 7}]
        and "status" not in state.schema.simpleString()
    )
    assert list(tmp_path.rglob(state_files)) and bool(
        spark.conf.get(config_key, None)
    ) == bool(provider)


@pytest.mark.parametrize(
    "definition",
    ["customer_summary_with_feed", "corrected_status_totals", "order_completeness"],
)
def test_rows_scanned_per_batch_do_not_scale_with_history_size(
    spark, tmp_path, definition
):
    job_type, get_args, _ = JOBS[definition]

    def measure_scanned_rows(history_size: int) -> int:
        id = col("id")
        timestamp = start_of_day(EXTRACT_DATE)
        orders = spark.range(0, history_size, numPartitions=2).withColumns(
            {
                "customer_id": id,
                "order_date": timestamp,
                "status": lit("pending"),
                "total_amount": id,
                "sent_at": timestamp,
            }
        )
        orders.write.option("parquet.page.row.count.limit", 2_000).parquet(
            str(tmp_path / f"orders-{history_size}")
        )
        shop = Shop.from_frames(
            shop_orders=spark.read.parquet(str(tmp_path / f"orders-{history_size}"))
        )
        job = job_type(spark, str(tmp_path / str(history_size)), *get_args(shop))
        job.open_tables()

        feed = orders.withColumns(
            {
                "change_id": id,
                "op": lit("update"),
                "order_id": id,
                "is_order": lit(True),
            }
        )
        feed = feed.withColumns(
            dict.fromkeys(["product_id", "quantity", "unit_price"], lit(1))
        )
        feed = feed.drop("id") if job_type is OrderStatusTotalsStream else feed
        job._store_arrivals(feed, Batch("stream", 0))
        job.apply(job.arrivals.last_written(), Batch("stream", 0))
        job._store_arrivals(
            feed.filter(id.isin(5, 9_000, history_size - 1)), Batch("stream", 1)
        )
        return count_scanned_rows(
            spark, lambda: job.apply(job.arrivals.last_written(), Batch("stream", 1))
        )

    assert 0 < measure_scanned_rows(400_000) <= 1.5 * measure_scanned_rows(40_000)


def _measure_read_amplification(spark, job) -> float:
    """Return rows scanned per input row in the second batch. Each order has nine lines, and some lines arrive late."""
    id = col("id")
    timestamp = start_of_day(EXTRACT_DATE)
    feed = spark.range(0, 200_000, numPartitions=1).withColumns(
        {
            "order_id": floor(id / 10),
            "is_order": id % 10 == 0,
            "status": lit("completed"),
        }
        | dict.fromkeys(["order_date", "sent_at"], timestamp)
        | dict.fromkeys(["product_id", "quantity", "unit_price"], lit(1))
    )
    in_second_batch = (id >= 100_000) | (id % 100 == 1)
    job._store_arrivals(feed.filter(~in_second_batch), Batch("stream", 0))
    job.apply(job.arrivals.last_written(), Batch("stream", 0))
    job._store_arrivals(feed.filter(in_second_batch), Batch("stream", 1))
    batch_df = job.arrivals.last_written()
    return (
        count_scanned_rows(spark, lambda: job.apply(batch_df, Batch("stream", 1)))
        / batch_df.count()
    )


def test_late_lines_are_joined_without_rescanning_earlier_lines(spark, tmp_path):
    job = DailyTopCategoryStream(
        spark, str(tmp_path), make_dataframe(spark, "shop_products", [product(1)])
    )
    assert _measure_read_amplification(spark, job) < 2.5
    assert values(job.result()) == [(EXTRACT_DATE, "Books", to_decimal(20_000 * 9))]


def test_outcomes_are_updated_without_rescanning_earlier_lines(spark, tmp_path):
    job = OrderCompletenessStream(spark, str(tmp_path))
    assert _measure_read_amplification(spark, job) < 4.5
    assert sorted(values(job.result())) == [
        (id, 9, 0, "complete") for id in range(20_000)
    ]


# Synthetic (orders, lines) batches covering nulls, duplicates, IDs resent with different values, and an empty batch.
EDGE_CASE_BATCHES = [
    (
        [
            order(2, None, "2025-05-01"),
            order(4, 1, None),
            order(6, 1, "2025-05-01", status=None),
        ],
        [
            line(1, 2, 1),
            line(1, 2, 1),
            line(2, 3, 2, price=5),
            line(3, None, 1),
            line(4, 5, 1),
            line(5, 4, 1),
        ],
    ),
    ([], []),
    (
        [
            order(1, 1, "2025-05-03"),
            order(3, 1, "2025-05-02"),
            order(6, 1, "2025-05-01"),
            order(7, 1, "2025-05-03"),
        ],
        [
            line(1, 3, 1),
            line(6, 2, 1, price=2),
            line(7, 2, None),
            line(8, 6, 1),
            line(9, 7, 1, quantity=None),
        ],
    ),
]


def _run_edge_case_batches(spark, job, landing_dir) -> list:
    for batch in EDGE_CASE_BATCHES:
        for feed, rows in zip(job.feeds, batch, strict=True):
            make_dataframe(spark, feed, [sent(row) for row in rows]).write.mode(
                "append"
            ).parquet(str(landing_dir / feed))
        job.catch_up(
            *(read_feed(spark, str(landing_dir / feed), feed) for feed in job.feeds)
        )
    return sorted(values(job.result()))


def test_top_categories_count_each_line_once_in_edge_case_batches(spark, tmp_path):
    products = make_dataframe(
        spark, "shop_products", [product(1), product(2, category=None)]
    )
    job = DailyTopCategoryStream(spark, str(tmp_path / "job"), products)
    expected = [
        (date(2025, 5, 1), "Books", to_decimal(3)),
        (date(2025, 5, 2), "N/A", to_decimal(5)),
    ]
    assert _run_edge_case_batches(spark, job, tmp_path) == expected


def test_completeness_counts_each_line_once_in_edge_case_batches(spark, tmp_path):
    assert _run_edge_case_batches(
        spark, OrderCompletenessStream(spark, str(tmp_path / "job")), tmp_path
    ) == [
        (1, 0, 0, "no_lines"),
        (2, 3, 0, "complete"),
        (3, 1, 0, "complete"),
        (4, 1, 0, "complete"),
        (5, 0, 1, "no_order"),
        (6, 1, 0, "complete"),
        (7, 1, 0, "complete"),
    ]


def _get_batch_ingest_counts(spark, folder):
    lines = Shop.from_folder(spark, folder).table("order_dump_lines")
    outcomes = upkeep.order_dump_ingest(spark, folder)
    assert outcomes.count() == lines.count()
    return collect_records(
        lines.join(outcomes, "line_id")
        .groupBy("file_name")
        .agg(
            count_if("accepted").alias("accepted_lines"),
            count_if(~col("accepted")).alias("rejected_lines"),
            sum_money_or_zero("total_amount").alias("accepted_amount"),
        )
    )


def test_raw_lines_are_ingested_exactly_once_despite_crashes(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_BEFORE_COMPACTION", 2)
    folder = str(tmp_path / "job")
    stream_counts = _run_with_crashes(
        spark, lambda: OrderDumpStream(spark, folder), awkward_dir, tmp_path, "rejects"
    )
    assert_same_rows(stream_counts, _get_batch_ingest_counts(spark, awkward_dir))
    assert len(OrderDumpStream(spark, folder).dump.orders.retired_folders()) == 2


def test_replayed_raw_lines_match_batch_ingest(spark, data_dir, empty_dir):
    def assert_stream_matches_batch(folder):
        assert_same_rows(
            collect_records(streams.order_dump_stream(spark, folder)),
            _get_batch_ingest_counts(spark, folder),
        )

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_stream_matches_batch, [str(data_dir / "sf0.001"), empty_dir]
            )
        )
