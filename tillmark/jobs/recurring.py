"""Resumable runner for recurring reports, intended to be called by cron or a workflow orchestrator."""

import logging
import time
from collections.abc import Iterable, Iterator
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillmark.jobs.exports import export_report, get_report_spec
from tillmark.operators.joins import union_all
from tillmark.sinks.exports import Snapshot, list_complete_snapshots
from tillmark.sinks.files import Folder
from tillmark.sources.shop import Shop

log = logging.getLogger(__name__)

# Recurring reports in priority order. The low-stock alert runs first because a stockout loses sales every day.
RECURRING_REPORTS = (
    "low_stock_alert",
    "weekly_sales_report",
    "monthly_category_revenue",
    "churn_risk_report",
)

_LOG_SCHEMA = (
    "report_name string, invocation bigint, attempt bigint, started_at string, seconds double, "
    "row_count bigint, export_path string, error string"
)


def priority(name: str) -> int:
    """Return a report's priority, where 1 is highest. Non-recurring reports share the lowest priority."""
    return (
        RECURRING_REPORTS.index(name)
        if name in RECURRING_REPORTS
        else len(RECURRING_REPORTS)
    ) + 1


class ReportRun:
    """A batch of exports for one report date and output directory that can be resumed across invocations.

    A report is finished when the directory contains a complete export of it for that date. There is no
    separate status flag that an interruption could leave out of sync with the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        names: Iterable[str],
        report_date: date,
        output_dir: str,
        file_format: str | None = None,
    ) -> None:
        self._spark = spark
        self._report_date = report_date
        self._folder = output_dir
        self._file_format = file_format
        self._names = sorted(dict.fromkeys(names), key=priority)
        if not self._names:
            raise ValueError("name at least one report")
        for name in self._names:
            get_report_spec(name)
        self._log = Folder(spark, f"{output_dir}/run_log/{report_date.isoformat()}")

    def finished(self, name: str) -> Snapshot | None:
        """Return the report's latest complete export for the report date and requested format, if any."""
        snapshots = reversed(list_complete_snapshots(self._spark, self._folder, name))
        snapshots_for_date = (
            s for s in snapshots if s.tags.get("report_date") == str(self._report_date)
        )
        return next(
            (
                s
                for s in snapshots_for_date
                if self._file_format in (None, s.file_format)
            ),
            None,
        )

    def steps(self, shop: Shop, max_attempts: int = 3) -> Iterator[Snapshot]:
        """Export unfinished reports in priority order, yielding each snapshot so the caller can notify or stop.

        A report that exhausts its retries does not block the others; the errors are raised together at the end.
        """
        invocation = len(self._log.names()) + 1
        failures = []
        for name in self._names:
            if self.finished(name):
                log.info(
                    "skipping %s: already exported for %s", name, self._report_date
                )
                continue
            for attempt in range(1, max_attempts + 1):
                try:
                    snapshot = self._attempt(shop, name, invocation, attempt)
                except Exception as exc:
                    log.warning(
                        "attempt %d of %d at %s failed: %s",
                        attempt,
                        max_attempts,
                        name,
                        exc,
                    )
                    if attempt == max_attempts:
                        failures.append(exc)
                else:
                    yield snapshot
                    break
        if failures:
            raise ExceptionGroup(f"reports failed for {self._report_date}", failures)

    def run(self, shop: Shop, max_attempts: int = 3) -> list[Snapshot]:
        """Run `steps` to completion and return the snapshots written by this invocation."""
        return list(self.steps(shop, max_attempts))

    def _attempt(
        self, shop: Shop, name: str, invocation: int, attempt: int
    ) -> Snapshot:
        start_time = time.monotonic()
        log_entry = {
            "report_name": name,
            "invocation": invocation,
            "attempt": attempt,
            "started_at": datetime.now(UTC).isoformat(),
        }
        try:
            tags = {"invocation": invocation}
            snapshot = export_report(
                shop, name, self._folder, self._report_date, tags, self._file_format
            )
            log_entry |= {"row_count": snapshot.row_count, "export_path": snapshot.path}
            return snapshot
        except Exception as exc:
            log_entry["error"] = str(exc)
            raise
        finally:
            log_entry["seconds"] = time.monotonic() - start_time
            self._log.publish_record(
                f"{invocation:06d}/{name}-{attempt}.json", log_entry
            )

    def attempts(self) -> DataFrame:
        """Return every logged attempt with its start time, duration, and either its row count and path or its error."""
        return self._spark.read.schema(_LOG_SCHEMA).json(
            self._log.path, recursiveFileLookup=True
        )

    def summary(self) -> DataFrame:
        """Return one row per report of a finished run, including the row count read back from its export."""

        def summarize_report(name: str) -> DataFrame:
            snapshot = self.finished(name)
            if snapshot is None:
                raise FileNotFoundError(
                    f"{name} has not been exported for {self._report_date}"
                )
            return snapshot.read(self._spark).agg(
                lit(name).alias("report_name"),
                lit(priority(name)).cast("long").alias("priority"),
                count("*").alias("row_count"),
                lit(snapshot.tags.get("invocation")).cast("long").alias("finished_in"),
                lit(snapshot.path).alias("export_path"),
            )

        return union_all(map(summarize_report, self._names))
