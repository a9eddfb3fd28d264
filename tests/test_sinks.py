import json
from datetime import date, datetime
from pathlib import Path
from random import Random
from string import ascii_letters

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.awkward_shop import EDGE_CASE_STRINGS
from tests.helpers import (
    at,
    make_dataframe,
    count_scanned_rows,
    stopped_before_publishing,
    values,
)
from tillmark.sinks import tables
from tillmark.sinks.exports import list_complete_snapshots, write_snapshot
from tillmark.sinks.tables import Batch, KeyedTable, MonthPartitionedTable, StoredTable

NOON = datetime(2025, 4, 1, 12)


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    timestamps = [
        at("2024-09-08 00:30:00.000001"),
        at("0001-01-01"),
        at("9999-12-31 23:59:59.999999"),
        None,
    ]
    rng = Random(6)
    characters = sorted(set("".join(EDGE_CASE_STRINGS)) - set(ascii_letters))
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "x" * 70_000,
        *("".join(rng.choices(characters, k=n % 7)) for n in range(20_000)),
    ]
    rows = [(id, text, text, text, timestamps[id % 4]) for id, text in enumerate(texts)]
    string_first_df = make_dataframe(spark, "shop_customers", rows).select(
        "email", "id", "name", "created_at", "country"
    )
    snapshot = write_snapshot(string_first_df, str(tmp_path), "people", file_format)
    assert snapshot.row_count == len(rows)
    assert (
        values(
            snapshot.read(spark).orderBy("id"),
            "id",
            "email",
            "name",
            "country",
            "created_at",
        )
        == rows
    )


def test_json_export_preserves_null_fields_and_row_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(90).withColumn("note", lit(None).cast("string")).orderBy(desc("id"))
    )
    snapshot = write_snapshot(df, str(tmp_path), "ids")
    part_files = sorted(Path(snapshot.path).glob("part-*"))
    assert len(part_files) > 1 and snapshot.row_count == 90
    records = [
        json.loads(text)
        for part_file in part_files
        for text in part_file.read_text().splitlines()
    ]
    assert records == [{"id": id, "note": None} for id in reversed(range(90))]


def test_snapshots_are_immutable_and_listed_only_when_complete(spark, tmp_path):
    folder = str(tmp_path / "not" / "yet" / "there")
    write_snapshot(spark.range(1), folder, "alert", run_at=NOON)
    write_snapshot(spark.range(2), folder, "alert", run_at=NOON)
    write_snapshot(spark.range(9), folder, "alert_extra", run_at=NOON)
    with stopped_before_publishing("alert_"):
        write_snapshot(spark.range(3), folder, "alert", run_at=NOON)
    runs = [
        (Path(run.path).name, run.read(spark).count())
        for run in list_complete_snapshots(spark, folder, "alert")
    ]
    assert runs == [("alert_20250401_120000", 1), ("alert_20250401_120001", 2)]


def test_interrupted_replace_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    previous_df = table.read()
    with stopped_before_publishing("versions"):
        table.replace(spark.range(5))
    assert StoredTable(spark, str(tmp_path)).read().count() == 2
    StoredTable(spark, str(tmp_path)).replace(spark.range(7))
    assert (
        table.read().count(),
        previous_df.count(),
        len(table.retired_folders()),
    ) == (7, 2, 2)


def test_batch_append_is_idempotent(spark, tmp_path):
    for source, batch_id in [("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]:
        StoredTable(spark, str(tmp_path)).append(
            spark.range(1), Batch(source, batch_id)
        )
    assert StoredTable(spark, str(tmp_path)).read().count() == 3


def test_batch_is_identified_by_content(spark):
    df = spark.range(5)
    assert Batch.of_content(df) == Batch.of_content(df.union(df).repartition(3))
    assert Batch.of_content(df) != Batch.of_content(spark.range(1, 6))


def test_upsert_updates_inserts_and_deletes_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_BEFORE_COMPACTION", 2)
    table, expected = KeyedTable(spark, str(tmp_path), ["key"]), {}
    for changes in [
        {1: 1, 2: 1, None: 1},
        {1: 2, 3: 2},
        {2: None, None: 3},
        {3: None, 9: None},
        {2: 5},
    ]:
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key int, value int"),
            remove=col("value").isNull(),
        )
        table.compact()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(values(table.read())) == expected
    assert dict(
        values(table.rows_for(spark.createDataFrame([(None,), (3,)], "key int")))
    ) == {None: 3}


@pytest.mark.parametrize("stored", [600_000, 6_000_000])
def test_sparse_lookup_scans_one_page_per_key_regardless_of_table_size(
    spark, tmp_path, stored
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(stored))
    matched_df = table.rows_for(spark.range(0, stored, stored // 150))
    assert sorted(values(matched_df, "id")) == list(range(0, stored, stored // 150))
    assert (
        count_scanned_rows(spark, matched_df.toArrow)
        <= 151 * tables.ROWS_PER_SORTED_PAGE
    )


def test_compaction_skips_large_base_and_preserves_deletes_and_concurrent_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_BEFORE_COMPACTION", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(50_000))
    base_files = set(table.read().inputFiles())
    for id in range(4):
        table.upsert(spark.range(id, id + 1, numPartitions=1), remove=lit(True))

    def inject_concurrent_upsert(df):
        table.upsert(spark.range(1, numPartitions=1))
        return df

    monkeypatch.setattr(table, "_sorted", inject_concurrent_upsert)
    table.compact()
    files = set(table.read().inputFiles())
    assert base_files < files and len({file.rpartition("/")[0] for file in files}) == 4
    assert values(table.read().orderBy("id").limit(2), "id") == [0, 4] and values(
        table.last_written(), "id"
    ) == [0]


def test_large_month_partition_is_written_by_multiple_tasks(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    table = MonthPartitionedTable(spark, str(tmp_path), "first_day")
    table.replace(
        spark.range(0, 200_000, numPartitions=8).withColumn(
            "first_day", lit(date(2024, 1, 1))
        )
    )
    assert len(table.read().inputFiles()) >= 4
    table.drop_months([date(2024, 1, 1)])
    assert values(table.read()) == []
