import json
import logging
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from tests.helpers import (
    make_shop,
    order,
    collect_records,
    count_scanned_rows,
    count_shuffled_rows,
    run_sql,
    values,
)
from tillmark import Shop, cli
from tillmark.jobs.exports import (
    ANALYTICAL_REPORTS,
    REPORTS,
    ReportSpec,
    make_cached_report_builder,
    export_report_bundle,
    export_report,
    get_latest_alert_changes,
)
from tillmark.jobs.period_reports import REPORT_PERIODS
from tillmark.jobs.recurring import ReportRun
from tillmark.maintenance.order_table import OrderTable
from tillmark.plans import automation, get_reference_sql
from tillmark.sinks.endpoint import create_stub_endpoint
from tillmark.sinks.exports import list_complete_snapshots
from tillmark.sinks.tables import StoredTable

DAY = date(2025, 3, 31)


@pytest.mark.parametrize("name", [None, "", "profit"])
def test_rejects_missing_or_unknown_report_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="unknown report"):
        export_report(make_shop(spark), name, str(tmp_path))
    with pytest.raises(ValueError, match="unknown report"):
        ReportRun(spark, ["low_stock_alert", name], DAY, str(tmp_path))


@pytest.mark.parametrize(
    ("names", "file_format"), [(["rfm", "profit"], "csv"), (["rfm"], "xml")]
)
def test_bundle_with_unknown_report_or_format_writes_nothing(
    spark, tmp_path, names, file_format
):
    with pytest.raises(ValueError, match="unknown"):
        export_report_bundle(spark, make_shop(spark), names, file_format, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


# Maps each report to its reference SQL query name and control total column.
CONTROL_TOTAL_CASES = {
    "customer_cohort_export": ("cohorts_of_report_year", "first_month_revenue"),
    "product_performance": ("product_performance", "total_revenue"),
    "rfm_export": ("rfm_segments", "monetary_value"),
    "sales_trend": ("sales_trend", "total_revenue"),
    "inventory_status": ("inventory_status", "reorder_quantity"),
    "purchase_patterns": ("purchase_patterns", "total_orders"),
    "frequent_customers": ("frequent_customers", "total_revenue"),
}


def _verify_summary_against_sql(folder: str, summary: dict) -> list[dict]:
    """Check the summary's row count and control total against the reference SQL, and return the reference rows."""
    query_name, control_column = CONTROL_TOTAL_CASES[summary["report_name"]]
    rows = run_sql(folder, get_reference_sql(query_name))
    assert (summary["row_count"], summary["control_total"]) == (
        len(rows),
        sum(row[control_column] or 0 for row in rows),
    )
    return rows


def test_bundle_computes_each_report_once_and_preserves_row_order_in_both_formats(
    spark, empty_dir, monkeypatch, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    build_calls = []
    expected = sorted(range(900), key=lambda id: (id % 7, -id))

    def build_report(shop, day):
        build_calls.append(day)
        return spark.range(900).orderBy(col("id") % 7, desc("id"))

    for name in ANALYTICAL_REPORTS:
        monkeypatch.setitem(
            REPORTS, name, ReportSpec(build_report, control_column="id")
        )
    for path in values(automation.report_pack_export(spark, empty_dir), "export_path"):
        part_files = sorted(Path(path).glob("part-*"))
        assert len(part_files) > 1
        assert [
            int(id)
            for part_file in part_files
            for id in re.findall(r"\d+", part_file.read_text())
        ] == expected
    assert len(build_calls) == len(ANALYTICAL_REPORTS)


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_cached_report_is_exported_without_extra_sort(spark, tmp_path, file_format):
    shop = make_shop(spark, shop_orders=[order(1, 1, "2025-03-05")])
    build_report = make_cached_report_builder()
    row_count = build_report(shop, "sales_trend", DAY).count()

    def run_export():
        assert (
            export_report(
                shop, "sales_trend", str(tmp_path), DAY, None, file_format, build_report
            ).row_count
            == row_count
        )

    assert count_shuffled_rows(spark, run_export) == 0
    assert count_scanned_rows(spark, run_export) <= row_count


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None), (None, ""), (1, None), (1, 'a,"b"'), (1, 'a,"b"'), (2, " é\n")],
    ],
)
def test_cached_report_round_trips_nulls_duplicates_and_empty_input(
    spark, tmp_path, monkeypatch, rows
):
    report_df = spark.createDataFrame(rows[::-1], "id long, text string").orderBy(
        "id", "text"
    )
    monkeypatch.setitem(REPORTS, "rfm", ReportSpec(lambda shop, day: report_df))
    shop = make_shop(spark)
    build_report = make_cached_report_builder()
    for file_format in ("json", "csv"):
        export = export_report_bundle(
            spark, shop, ["rfm"], file_format, str(tmp_path), DAY, build_report
        )["rfm"]
        assert (export.row_count, values(export.read(spark))) == (len(rows), rows)


def test_period_reports_prune_partitions_to_report_period(spark, tmp_path, data_dir):
    shop = Shop.from_folder(spark, str(data_dir / "sf0.001"))
    order_table = OrderTable(spark, str(tmp_path))
    order_table.store(shop.orders)
    for name, get_period in REPORT_PERIODS.items():
        scanned_months = re.findall(
            r"month=([\w-]+)",
            " ".join(REPORTS[name].build(order_table.serving(shop), DAY).inputFiles()),
        )
        assert set(scanned_months) == set(
            map(str, order_table.months_in(get_period(DAY)))
        )


def test_cli_accepts_format_and_partitioned_orders_table(spark, tmp_path, empty_dir):
    OrderTable(spark, str(tmp_path)).store(
        make_shop(spark, shop_orders=[order(1, 1, "2024-05-05")]).orders
    )
    command = [
        "--report",
        "customer_cohort",
        "--date",
        str(DAY),
        "--data",
        empty_dir,
        "--resume",
    ]
    for file_format in ("csv", "json", "csv"):
        cli.main(
            [
                *command,
                "--orders",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--format",
                file_format,
            ]
        )
    exports = list_complete_snapshots(spark, str(tmp_path), "customer_cohort")
    assert [(export.file_format, export.row_count) for export in exports] == [
        ("csv", 1),
        ("json", 1),
    ]


def test_export_logs_row_count_duration_and_path(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tillmark"):
        export_report(
            make_shop(spark, shop_orders=[order(1, 1, "2024-05-05")]),
            "customer_cohort",
            str(tmp_path),
            DAY,
        )
    assert re.search(
        r"1 rows in [\d.]+ s to .*/customer_cohort_\d{8}_\d{6}", caplog.text
    )


def test_alert_comparison_requires_two_snapshots(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="needs two"):
        get_latest_alert_changes(spark, str(tmp_path))


def test_interrupted_run_resumes_on_next_invocation(spark, awkward_dir):
    summary = sorted(
        values(automation.scheduled_reports_run(spark, awkward_dir)),
        key=lambda row: row[1],
    )
    query_names = {
        "low_stock_alert": "low_stock_alert",
        "weekly_sales_report": "weekly_sales",
        "monthly_category_revenue": "monthly_category_revenue",
        "churn_risk_report": "churn_risk",
    }
    assert [row[:4] for row in summary] == [
        (
            name,
            position,
            len(run_sql(awkward_dir, get_reference_sql(query_name))),
            1 if position <= 2 else 2,
        )
        for position, (name, query_name) in enumerate(query_names.items(), 1)
    ]
    for name, *_, path in summary:
        assert [
            snapshot.path
            for snapshot in list_complete_snapshots(
                spark, path.rpartition("/")[0], name
            )
        ] == [path]


def test_failed_reports_are_retried_and_recorded_without_blocking_others(
    spark, tmp_path, monkeypatch
):
    def make_flaky_report(failure_count):
        call_counter = iter(range(10))
        return ReportSpec(
            lambda *_: spark.range(2).selectExpr(
                f"id / {int(next(call_counter) >= failure_count)} AS half_written"
            )
        )

    for name, failures in [
        ("low_stock_alert", 1),
        ("weekly_sales_report", 3),
        ("churn_risk_report", 0),
    ]:
        monkeypatch.setitem(REPORTS, name, make_flaky_report(failures))
    names = ["churn_risk_report", "weekly_sales_report", "low_stock_alert"]
    shop = make_shop(spark)
    with pytest.raises(ExceptionGroup):
        ReportRun(spark, names, DAY, str(tmp_path)).run(shop)
    resumed_run = ReportRun(spark, names, DAY, str(tmp_path))
    assert len(resumed_run.run(shop)) == 1

    attempts = collect_records(resumed_run.attempts().orderBy("started_at"))
    assert [
        (row["report_name"], row["invocation"], row["row_count"]) for row in attempts
    ] == [
        ("low_stock_alert", 1, None),
        ("low_stock_alert", 1, 2),
        *[("weekly_sales_report", 1, None)] * 3,
        ("churn_risk_report", 1, 2),
        ("weekly_sales_report", 2, 2),
    ]
    assert all(
        row["seconds"] > 0 and bool(row["error"]) != bool(row["export_path"])
        for row in attempts
    )
    assert len(ReportRun(spark, names, date(2025, 4, 1), str(tmp_path)).run(shop)) == 3


def test_cli_exports_all_requested_reports(spark, tmp_path, data_dir):
    cli.main(
        [
            "--data",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path),
            "--date",
            str(DAY),
            "--report",
            *REPORTS,
        ]
    )
    for name in REPORTS:
        (export,) = list_complete_snapshots(spark, str(tmp_path), name)
        assert export.row_count > 0


def test_cli_resumes_backfill(spark, tmp_path, empty_dir, monkeypatch):
    monkeypatch.setattr(cli, "Endpoint", lambda url: create_stub_endpoint())
    command = [
        "--report",
        "daily_sales_api",
        "--endpoint",
        "unused",
        "--data",
        empty_dir,
        "--output",
        str(tmp_path),
    ]
    for end_date in ("2025-03-02", "2025-03-05"):
        cli.main([*command, "--resume", "--since", "2025-03-01", "--date", end_date])
    assert (
        StoredTable(spark, str(tmp_path / "daily_sales_receipts")).read().count() == 5
    )


def test_cli_exits_with_error_when_data_source_is_missing(spark, monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    with pytest.raises(SystemExit, match="no database address"):
        cli.main(["--report", "rfm"])


@pytest.mark.parametrize(
    "arguments", [[], ["--report", "profit"], ["--report", "daily_sales_api"]]
)
def test_cli_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
