"""JSON Lines and CSV report exports that are written in parallel and round-trip losslessly."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillmark.sinks.files import Folder

SNAPSHOT_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_MANIFEST = "_MANIFEST"

# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
JSON_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}

# RFC 4180 quoting. A null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    # The reader fills empty fields with `nullValue`, then converts every matching value to null. The
    # default also matches "", so use a sentinel that never appears in an export.
    "nullValue": "null-6f1d0c52a7e94b38b5c4e0d9173a8f26",
    # The default is the NUL character, which would be stripped from fields that contain a quote.
    "charToEscapeQuoteEscaping": '"',
}

_WRITE_OPTIONS = {"json": JSON_OPTIONS, "csv": _CSV_OPTIONS}
_READ_OPTIONS = {"json": JSON_OPTIONS, "csv": _CSV_READ_OPTIONS}
FILE_FORMATS = tuple(_WRITE_OPTIONS)


def write_rows(df: DataFrame, path: str, file_format: str) -> int:
    """Write `json` or `csv` part files to a new folder and return the row count.

    If the input is sorted, reading the files in name order preserves the sort order.
    """
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(
        path
    )
    return observation.get["rows"]


def read_rows(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by `write_rows`, failing on any malformed row."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format], mode="FAILFAST")
    )
    return reader.load(path)


@dataclass(frozen=True)
class Snapshot:
    """A completed export of one report run."""

    path: str
    file_format: str
    schema: StructType
    row_count: int
    tags: Mapping[str, object]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported rows with their original schema."""
        return read_rows(spark, self.path, self.file_format, self.schema)


def _open_snapshot(folder: Folder, snapshot_name: str) -> Snapshot:
    manifest = folder.read_record(f"{snapshot_name}/{_MANIFEST}")
    schema = StructType.fromJson(manifest["schema"])
    return Snapshot(
        f"{folder.path}/{snapshot_name}",
        manifest["format"],
        schema,
        manifest["row_count"],
        manifest["tags"],
    )


def write_snapshot(
    df: DataFrame,
    base_path: str,
    report_name: str,
    file_format: str = "json",
    run_at: datetime | None = None,
    tags: Mapping[str, object] | None = None,
) -> Snapshot:
    """Export `df` to `<base_path>/<report_name>_<yyyyMMdd_HHmmss>`, using `run_at` or the current UTC time.

    Existing exports are never overwritten: on a timestamp collision, the next free second is used. The
    manifest is written last, and an export is complete only once it has one.
    """
    export_folder = Folder(df.sparkSession, base_path)
    run_at = run_at or datetime.now(UTC)
    while export_folder.has(
        snapshot_name := f"{report_name}_{run_at.strftime(SNAPSHOT_TIMESTAMP_FORMAT)}"
    ):
        run_at += timedelta(seconds=1)

    row_count = write_rows(df, f"{export_folder.path}/{snapshot_name}", file_format)
    manifest = {
        "format": file_format,
        "schema": df.schema.jsonValue(),
        "row_count": row_count,
        "tags": tags or {},
    }
    export_folder.publish_record(f"{snapshot_name}/{_MANIFEST}", manifest)
    return _open_snapshot(export_folder, snapshot_name)


def list_complete_snapshots(
    spark: SparkSession, base_path: str, report_name: str
) -> list[Snapshot]:
    """Return the completed snapshots of a report, oldest first."""
    export_folder = Folder(spark, base_path)
    snapshot_names = (
        name
        for name in export_folder.names()
        if re.fullmatch(rf"{re.escape(report_name)}_\d{{8}}_\d{{6}}", name)
    )
    return [
        _open_snapshot(export_folder, name)
        for name in snapshot_names
        if export_folder.has(f"{name}/{_MANIFEST}")
    ]
