"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite deletes before it writes, and its append cannot distinguish a retry from new data.
Each write therefore goes to a new folder and is then committed by a small manifest listing the
folders in the table's next version:

    <table>/data/<write>/part-*.parquet
    <table>/versions/0000000001.json

Readers see the previous version until the manifest is published. A table supports one writer at a
time, although another thread may call `compact` concurrently on the same instance.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from threading import RLock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, xxhash64
from pyspark.sql.types import IntegralType, StructType

from tillmark.operators.joins import null_safe_semi_join, filter_by_key_ranges
from tillmark.operators.top import get_latest_records
from tillmark.sinks.files import Folder

# Key lookups read whole Parquet pages, so sorted tables are written with small pages.
ROWS_PER_SORTED_PAGE = 2000
FOLDERS_BEFORE_COMPACTION = 16


class Batch(NamedTuple):
    """The ID of an input batch, which a table applies at most once. Batch numbers must increase per source."""

    source: str
    number: int = 0

    @classmethod
    def of_content(cls, df: DataFrame) -> "Batch":
        """Derive a batch ID from a content hash that ignores row order and duplicates."""
        row_hashes = df.select(xxhash64(*df.columns).alias("hash")).distinct()
        distinct_count, digest = row_hashes.agg(
            count("*"), F.hex(bit_xor("hash"))
        ).first()
        return cls(f"{distinct_count}-{digest}")


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.applied.get(batch.source, -1) >= batch.number


def _match_no_folders(_: str) -> bool:
    return False


def _match_all_folders(_: str) -> bool:
    return True


class _VersionedTable:
    """Base class for stored tables that tracks versions and applied batches."""

    def __init__(
        self, spark: SparkSession, path: str, sort_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self._sort_by = list(sort_by)
        self._last_seen = _TableVersion()
        self._versions_lock = RLock()

    @property
    def path(self) -> str:
        return self._root.path

    @property
    def version(self) -> int:
        """The current version number, starting at 1 with the first commit."""
        return self._version().number

    def exists(self) -> bool:
        return self.version > 0

    def has_applied(self, batch: Batch | None) -> bool:
        return self._version().holds(batch)

    def read(self) -> DataFrame:
        """Read the current version. The returned DataFrame is unaffected by later writes."""
        return self._scan(self._version().folders)

    def retired_folders(self) -> list[str]:
        """List folders the current version does not reference. A retention job may delete them while no job runs."""
        active = set(self._version().folders)
        parents = {"data"} | {folder.rpartition("/")[0] for folder in active}
        existing = {
            f"{parent}/{name}"
            for parent in parents
            for name in self._root.names(parent)
        }
        return [
            f"{self.path}/{folder}" for folder in sorted(existing - active - parents)
        ]

    @staticmethod
    def _record_name(version: int) -> str:
        return f"versions/{version:010d}.json"

    def _version(self) -> _TableVersion:
        with self._versions_lock:
            if self._root.has(self._record_name(self._last_seen.number + 1)):
                self._last_seen = _TableVersion(
                    **self._root.read_record(
                        f"versions/{self._root.names('versions')[-1]}"
                    )
                )
            return self._last_seen

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(self._last_seen.schema))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write_folder(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"data/{uuid4().hex}"
        options = (
            {"parquet.page.row.count.limit": ROWS_PER_SORTED_PAGE}
            if self._sort_by
            else {}
        )
        df.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.path}/{folder}"
        )
        return folder

    def _write(
        self,
        df: DataFrame,
        should_retain: Callable[[str], bool],
        batch: Batch | None,
        *partition_by: str,
    ) -> None:
        """Commit `df` and the retained folders as the next version, unless the batch was already applied."""
        if self._version().holds(batch):
            return
        folder = self._write_folder(df, *partition_by)
        new_folders = (
            [f"{folder}/{partition}" for partition in self._root.names(folder)]
            if partition_by
            else [folder]
        )
        schema = StructType(
            [column for column in df.schema if column.name not in partition_by]
        )
        self._publish(
            lambda folders: [*filter(should_retain, folders), *new_folders],
            schema.jsonValue(),
            batch,
        )

    def _publish(
        self,
        update_folders: Callable[[list[str]], list[str]],
        schema: dict | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Commit on top of the last version this instance saw, failing if another writer has committed since."""
        with self._versions_lock:
            base = self._last_seen
            applied = (
                {**base.applied, batch.source: batch.number} if batch else base.applied
            )
            version = _TableVersion(
                base.number + 1,
                schema or base.schema,
                update_folders(base.folders),
                applied,
            )
            self._root.publish_record(
                self._record_name(version.number), asdict(version)
            )
            self._last_seen = version


class AppendableTable(_VersionedTable):
    """A table that adds a data folder for each incremental write."""

    def compact(self) -> None:
        """Compact small folders once enough have accumulated, without changing the table's contents.

        A folder larger than all later folders combined is skipped, so a row is rewritten only when the
        data around it has doubled. The latest write is excluded so that `last_written` can still read it.
        """
        folders = self._version().folders[:-1]
        if len(folders) < FOLDERS_BEFORE_COMPACTION:
            return
        sizes = [self._root.size(folder) for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(folders) - 2,
        )
        oldest, *newer = folders[start:]
        compacted = self._write_folder(
            self._sorted(
                self._merged(self._scan(folders[start:]), from_start=start == 0)
            )
        )
        self._publish(
            lambda current: [
                compacted if folder == oldest else folder
                for folder in current
                if folder not in newer
            ]
        )

    def _merged(self, df: DataFrame, from_start: bool) -> DataFrame:
        return df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self._sort_by) if self._sort_by else df

    def _sorted_per_file(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._sort_by) if self._sort_by else df


class StoredTable(AppendableTable):
    """A table that supports full overwrites and appends."""

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(self._sorted(df), _match_no_folders, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df`, unless `batch` is given and was already applied."""
        self._write(self._sorted_per_file(df), _match_all_folders, batch)

    def read_version(self, version: int) -> DataFrame:
        """Read an earlier version, provided its data folders still exist."""
        return self._scan(self._root.read_record(self._record_name(version))["folders"])

    def last_written(self) -> DataFrame:
        """Read only the rows from the latest write."""
        return self._scan(self._version().folders[-1:])


class KeyedTable(AppendableTable):
    """A merge-on-read table. Upserts write only the incoming rows, and reads return the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path, sort_by=key)
        self.key = list(key)

    def read(self) -> DataFrame:
        return self._current(super().read())

    def rows_for(
        self, keys_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Look up rows matching `keys_df` on the full key or the key prefix `on`. Only matches are deduplicated.

        If the first key column is an integer ID, only pages near those IDs are scanned and `keys_df` is read twice.
        """
        stored_df = super().read()
        if isinstance(stored_df.schema[self.key[0]].dataType, IntegralType):
            stored_df = filter_by_key_ranges(stored_df, keys_df, self.key[0])
        return self._current(null_safe_semi_join(stored_df, keys_df, on or self.key))

    def last_written(self) -> DataFrame:
        """Read the rows inserted or updated by the latest write."""
        return self._unstamped(self._scan(self._version().folders[-1:]))

    def replace(self, df: DataFrame) -> None:
        self._write(
            self._stamped(self._sorted(df), lit(False)), _match_no_folders, None
        )

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, remove: Column | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key. Rows where `remove` is true delete their key instead."""
        is_deleted = lit(False) if remove is None else remove.eqNullSafe(True)
        self._write(
            self._sorted_per_file(self._stamped(df, is_deleted)),
            _match_all_folders,
            batch,
        )

    def _merged(self, df: DataFrame, from_start: bool) -> DataFrame:
        """Keep the latest row per key, retaining tombstones while an older folder may still contain the key."""
        latest_df = get_latest_records(df, self.key, "_version")
        return latest_df.filter(~col("_removed")) if from_start else latest_df

    def _stamped(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        return df.withColumns(
            {"_version": lit(self.version + 1), "_removed": is_deleted}
        )

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        has_upserts = len(self._version().folders) > 1
        return self._unstamped(
            get_latest_records(versioned_df, self.key, "_version")
            if has_upserts
            else versioned_df
        )

    @staticmethod
    def _unstamped(versioned_df: DataFrame) -> DataFrame:
        return versioned_df.filter(~col("_removed")).drop("_version", "_removed")


class MonthPartitionedTable(_VersionedTable):
    """A table partitioned by a month column. `None` identifies the partition for rows with a null month."""

    _PARTITION = "month"
    _NO_MONTH = "undated"

    def __init__(
        self, spark: SparkSession, path: str, month: str, sort_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, sort_by)
        self._month = month

    def partitions(self) -> dict[date | None, str]:
        """Map each non-empty month to its partition folder, relative to the table root."""
        paths_by_value = {
            folder.rpartition("=")[2]: folder for folder in self._version().folders
        }
        return {
            None if value == self._NO_MONTH else date.fromisoformat(value): path
            for value, path in paths_by_value.items()
        }

    def read_months(self, months: Collection[date | None]) -> DataFrame:
        """Read the given months without listing files in other partitions."""
        return self._scan(self._folders_of(months))

    def replace(self, df: DataFrame) -> None:
        self._write(self._laid_out(df), _match_no_folders, None, self._PARTITION)

    def replace_months(self, df: DataFrame, months: Collection[date | None]) -> None:
        """Atomically overwrite the given months with their rows in `df`. A month with no rows is dropped."""
        partition_values = [
            month.isoformat() if month else self._NO_MONTH for month in months
        ]
        months_df = df.filter(self._label().isin(partition_values))
        replaced_folders = self._folders_of(months)
        self._write(
            self._laid_out(months_df),
            lambda folder: folder not in replaced_folders,
            None,
            self._PARTITION,
        )

    def drop_months(self, months: Collection[date | None]) -> None:
        """Drop the given month partitions in a metadata-only commit."""
        dropped_folders = self._folders_of(months)
        self._publish(
            lambda folders: [
                folder for folder in folders if folder not in dropped_folders
            ]
        )

    def _folders_of(self, months: Collection[date | None]) -> list[str]:
        return [
            folder for month, folder in self.partitions().items() if month in months
        ]

    def _label(self) -> Column:
        return coalesce(col(self._month).cast("string"), lit(self._NO_MONTH))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort by month, so a small month goes to one file and a large one is split across tasks."""
        with_partition_df = df.withColumn(self._PARTITION, self._label())
        return with_partition_df.hint(
            "rebalance", self._PARTITION
        ).sortWithinPartitions(self._PARTITION, *self._sort_by)
