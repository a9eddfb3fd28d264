"""Tests for delivery to an HTTP endpoint. All tokens are dummy values, and no port is opened."""

import re
from contextlib import nullcontext
from datetime import date
from threading import Event
from types import SimpleNamespace
from urllib import error, request

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    collect_records,
    run_sql,
    stopped_before_publishing,
    values,
)
from tillmark.plans import automation, get_reference_sql
from tillmark.sinks.delivery import DeliveryError, to_json_documents, deliver_documents
from tillmark.sinks.endpoint import (
    Endpoint,
    DeliveryReceipt,
    Response,
    create_stub_endpoint,
)
from tillmark.sinks.tables import StoredTable

URL = "https://reports.example/v1"


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    return sleep_durations


def _make_mock_transport(*outcomes):
    remaining = list(outcomes)

    def transport(_):
        outcome = remaining.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return Response(outcome, "body")

    return transport


def test_retries_exceptions_and_http_errors_after_three_seconds(waits):
    assert Endpoint(URL, "t", _make_mock_transport(TimeoutError(), 400, 200)).send(
        "k", "{}"
    ) == DeliveryReceipt("k", True, 3, "body")
    assert waits == [3, 3]


def test_stops_after_third_failure_without_final_sleep(waits):
    assert Endpoint(URL, "t", _make_mock_transport(503, 503, 500, 200)).send(
        "k", "{}"
    ) == DeliveryReceipt("k", False, 3, "status 500")
    assert waits == [3, 3]


def test_slow_response_times_out_and_counts_as_failed_attempt(waits):
    test_finished, delays = Event(), iter([60, 0, 60])

    def transport(_):
        test_finished.wait(next(delays))
        return Response(200, "body")

    assert Endpoint(URL, "t", transport, timeout_seconds=0.5).send(
        "k", "{}"
    ) == DeliveryReceipt("k", True, 2, "body")
    timeout_receipt = Endpoint(
        URL, "made-up", transport, attempts=1, timeout_seconds=0.05
    ).send("k", "{}")
    test_finished.set()
    assert timeout_receipt == DeliveryReceipt("k", False, 1, "TimeoutError()")


def test_receipt_does_not_leak_token(waits):
    endpoint = Endpoint(
        URL,
        "made-up\n",
        _make_mock_transport(ValueError("Invalid header value Bearer made-up\n")),
        attempts=1,
    )
    assert "made-up" not in endpoint.send("k", "{}").answer


def test_http_request_sets_token_content_type_idempotency_key_and_timeout(
    monkeypatch, waits
):
    sent_requests = []

    def fake_open(_, http_request, timeout):
        sent_requests.append(
            (
                http_request.method,
                http_request.full_url,
                http_request.data,
                http_request.headers,
                timeout,
            )
        )
        if len(sent_requests) < 3:
            raise error.HTTPError(
                URL, [302, 503][len(sent_requests) - 1], "not now", {}, None
            )
        return nullcontext(SimpleNamespace(status=201, read=lambda: b"thanks"))

    monkeypatch.setattr(request.OpenerDirector, "open", fake_open)
    monkeypatch.setenv("API_TOKEN", "made-up")
    assert Endpoint(URL).send("k", "{}") == DeliveryReceipt("k", True, 3, "thanks")
    headers = {
        "Authorization": "Bearer made-up",
        "Content-type": "application/json",
        "Idempotency-key": "k",
    }
    assert sent_requests == [("POST", URL, b"{}", headers, 10)] * 3
    assert "made-up" not in repr(Endpoint(URL))


def test_missing_token_fails_before_sending(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("API_TOKEN", raising=False)
    receipts = StoredTable(spark, str(tmp_path))
    with pytest.raises(DeliveryError, match="API_TOKEN"):
        deliver_documents(
            to_json_documents(spark.range(1), "ids", ["id"]), Endpoint(URL), receipts
        )
    assert not receipts.exists()


def test_idempotency_keys_are_unique_and_printable_ascii(spark):
    ambiguous_rows = [("a:b", "c"), ("a", "b:c"), (None, "~"), ("~", None), ("", "\n")]
    df = spark.createDataFrame(ambiguous_rows, "x string, y string")
    keys = values(to_json_documents(df, "report", ["x", "y"]), "key")
    assert len(set(keys)) == 5 and all(
        key.isascii() and key.isprintable() for key in keys
    )


def test_restart_sends_only_undelivered_documents(spark, tmp_path):
    documents = to_json_documents(spark.range(100, 200), "ids", ["id"])
    receipts = StoredTable(spark, str(tmp_path))
    with pytest.raises(DeliveryError, match="3 attempts: status 503"):
        deliver_documents(
            documents, create_stub_endpoint(down_from="ids:160"), receipts
        )
    delivered_before_restart = receipts.read().filter("delivered").count()
    assert 0 < delivered_before_restart <= 60

    deliver_documents(documents, create_stub_endpoint(refusals=1), receipts)
    delivered_df = receipts.read().filter("delivered")
    assert sorted(values(delivered_df, "key")) == [
        f"ids:{id}" for id in range(100, 200)
    ]
    assert (
        delivered_df.filter(col("attempts") == 2).count()
        == 100 - delivered_before_restart
    )


def test_interrupted_delivery_preserves_receipts_of_completed_batches(spark, tmp_path):
    documents = to_json_documents(spark.range(90), "ids", ["id"])
    receipts = StoredTable(spark, str(tmp_path))
    with stopped_before_publishing("versions/0000000002"):
        deliver_documents(documents, create_stub_endpoint(), receipts, waves=3)
    assert 0 < receipts.read().count() < 90
    deliver_documents(documents, create_stub_endpoint(), receipts, waves=3, tasks=2)
    assert sorted(values(receipts.read(), "key")) == sorted(values(documents, "key"))


DOCUMENTS_SQL = f"""
    SELECT 'daily_sales' AS report_type, sales_date::VARCHAR AS report_date, total_revenue::DOUBLE AS total_revenue,
           total_orders, average_order_value, top_category
    FROM ({get_reference_sql("daily_sales_totals")}) JOIN ({get_reference_sql("daily_top_category")}) USING (sales_date)
"""


def test_daily_summary_is_delivered_on_third_attempt(spark, awkward_dir):
    (document,) = collect_records(automation.daily_sales_api(spark, awkward_dir))
    assert document.pop("attempts") == 3
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", document.pop("generated_at")
    )
    assert_same_rows(
        [document],
        run_sql(awkward_dir, f"{DOCUMENTS_SQL} WHERE sales_date = '2025-03-31'"),
    )


def test_backfill_delivers_each_day_once_despite_outage(spark, awkward_dir):
    delivered_df = automation.daily_sales_backfill(spark, awkward_dir).drop(
        "generated_at"
    )
    assert_same_rows(collect_records(delivered_df), run_sql(awkward_dir, DOCUMENTS_SQL))
