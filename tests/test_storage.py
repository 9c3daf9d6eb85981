"""Tests for table writes under failures and retries, and for warehouse catalog integration."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import capture_event_log, rows_of, count_rows_read, settings
from trackmart import schemas
from trackmart.operators.loads import (
    DatePartitionRewriter,
    load_dimension,
    load_fact,
    upsert,
)
from trackmart.plans.queries import warehouse_reset
from trackmart.plans.reset import reset_warehouse
from trackmart.session import run_concurrently
from trackmart.star.erasure import erase_users
from trackmart.storage import (
    Table,
    TableSpec,
    Warehouse,
    materialize,
    scratch_folder,
    temporary_steps,
)
from trackmart.storage.files import Folder
from trackmart.storage.rewrites import compact
from trackmart.storage.scratch import materialize_split

NUMBERS = TableSpec("numbers", {"id": "bigint"}, required=("id",))
DATED = TableSpec("dated", {"day": "date", "id": "bigint"}, partition_by="day")
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 12, day) for day in (2, 3, 4))


def ids(df):
    return sorted(row.id for row in df.collect())


def dated(spark, *rows):
    return spark.createDataFrame(list(rows), DATED.ddl)


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


def test_append_preserves_existing_files_and_replace_can_empty_table(spark, warehouse):
    table = warehouse.table(NUMBERS)
    assert ids(table.read()) == []
    load_fact(table, spark.range(2))
    existing_files = set(table.read().inputFiles())
    load_fact(table, "SELECT 7 AS any_name")
    assert ids(table.read()) == [0, 1, 7]
    assert existing_files < set(table.read().inputFiles())
    load_dimension(table, spark.range(0))
    assert ids(table.read()) == []


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table(NUMBERS)
    table.append(spark.range(2))
    with pytest.raises(Exception, match="numbers.id must not be null"):
        write(table, spark.range(10).selectExpr("nullif(id, 9) AS id"))
    assert ids(table.read()) == [0, 1]
    write(table, spark.range(5, 6))
    assert ids(table.read()) == ([0, 1, 5] if write is Table.append else [5])


def test_numbered_loads_support_retries_and_time_travel(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(spark.range(1), load_no=1)
    table.append(spark.range(10, 12), load_no=2)
    table.append(spark.range(20, 21), load_no=2)
    assert (ids(table.read()), ids(table.read(as_of=1)), ids(table.read(since=2))) == (
        [0, 20],
        [0],
        [20],
    )
    compact(table)
    assert (ids(table.read()), len(table.read().inputFiles()), table.last_load) == (
        [0, 20],
        1,
        2,
    )
    with pytest.raises(ValueError, match="cannot keep load 2 apart"):
        table.append(spark.range(1), load_no=2)


def test_table_instance_deletes_only_its_own_superseded_versions(
    spark, warehouse, tmp_path
):
    warehouse.table(NUMBERS).replace(spark.range(1))
    table = warehouse.table(NUMBERS)
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    assert sorted(
        path.name for path in (tmp_path / "warehouse" / "numbers").glob("v*")
    ) == ["v1", "v3", "v4"]
    assert table.superseded() == [f"{table.location}/v1"]


def test_load_retries_retain_previous_version(spark, warehouse):
    table = warehouse.table(NUMBERS)
    for load_no in (1, 2, 2, 2):
        table.replace(spark.range(load_no), load_no)
    assert ids(table.read(as_of=1)) == [0]


def test_temporary_steps_cleans_up_data_materialized_by_other_threads(spark):
    retained_df = materialize(spark.range(3))
    with temporary_steps():
        (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert temp_df.count() == 3
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (retained_df, temp_df)
    ] == [True, False]


def test_materialize_split_avoids_sort_and_allows_partition_pruning(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "nullif(id, 0) % 40 = 0 AS is_rare")

    def write_and_read():
        assert ids(materialize_split(df, "is_rare").filter("is_rare")) == [40, 80]

    event_log = capture_event_log(spark, write_and_read, tmp_path / "log")
    assert count_rows_read(event_log) == 100 + 2
    assert not any(
        "Sort" in event.get("physicalPlanDescription", "") for event in event_log
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert rows_of(materialize_split(df, "is_rare", maxRecordsPerFile=2)) == rows_of(df)


def test_materialize_split_does_not_leak_config_to_other_jobs(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    conf_values = []

    def spy_parquet(writer, *args, **kwargs):
        conf_values.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    materialize_split(spark.range(2).selectExpr("id", "id = 0 AS is_first"), "is_first")
    assert conf_values == ["0"]


def test_replace_partitions_clears_listed_dates_and_preserves_others(
    spark, tmp_path, namespace
):
    table = Warehouse(spark, str(tmp_path), namespace).table(DATED)
    table.replace_partitions(dated(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    table.replace_partitions(dated(spark, (MONDAY, 10)), [MONDAY, TUESDAY])
    assert ids(table.read()) == ids(spark.table(f"{namespace}.dated")) == [3, 10]
    table.replace(dated(spark, (TUESDAY, 20)))
    assert ids(table.read()) == ids(spark.table(f"{namespace}.dated")) == [20]


def test_interrupted_partition_rewrite_resumes_without_reapplying_transform(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(DATED)
    DatePartitionRewriter(table).apply(
        1, [], lambda _: dated(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3))
    )

    def move_to_tuesday(existing_df):
        return existing_df.selectExpr(f"DATE '{TUESDAY}' AS day", "id + 100 AS id")

    def fail_after_partial_write(df, dates):
        Table.replace_partitions(table, df.filter("id = 101"))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "replace_partitions", fail_after_partial_write)
        DatePartitionRewriter(table).apply(2, [MONDAY, TUESDAY], move_to_tuesday)
    DatePartitionRewriter(table).apply(2, [MONDAY, TUESDAY], move_to_tuesday)
    assert rows_of(table.read()) == [(TUESDAY, 101), (TUESDAY, 102), (WEDNESDAY, 3)]


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path, namespace):
    spec = TableSpec(
        "keyed", {"id": "bigint", "value": "bigint"}, key=("id",), cluster_by=("id",)
    )
    table = Warehouse(spark, str(tmp_path), namespace).table(spec)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        upsert(table, spark.range(100).selectExpr("id", "0L AS value"), ["value"])
    files_before = set(table.read().inputFiles())
    upsert(
        table,
        spark.sql("VALUES (3L, 1L), (3L, 2L), (500L, 1L) AS changes(id, value)"),
        ["value"],
    )
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    expected = sorted({**dict.fromkeys(range(100), 0), 3: 2, 500: 1}.items())
    assert (
        rows_of(table.read()) == rows_of(spark.table(f"{namespace}.keyed")) == expected
    )


@pytest.mark.parametrize("moves_before_the_stop", [0, 2, 4])
def test_compaction_skips_large_files_and_recovers_from_interruption(
    spark, warehouse, monkeypatch, moves_before_the_stop
):
    table = warehouse.table(NUMBERS)
    original_move = Folder.move
    allowed_moves = iter(range(moves_before_the_stop))
    table.append(spark.range(100, 3100, numPartitions=1))
    large_files = set(table.read().inputFiles())
    for _ in range(3):
        table.append(spark.range(2, numPartitions=1))
    expected = ids(table.read())
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "move", lambda *args: (next(allowed_moves), original_move(*args))
        )
        compact(warehouse.table(NUMBERS), file_bytes=8000)
    assert ids(table.read()) == expected
    assert compact(table, file_bytes=8000).files_after == 2 and compact(
        table, file_bytes=8000
    ) == (2, 2)
    table.append(spark.range(5000, 5001))
    assert ids(table.read()) == [*expected, 5000] and large_files < set(
        table.read().inputFiles()
    )


def test_date_partitioned_table_is_compacted_per_partition(spark, warehouse):
    table = warehouse.table(DATED)
    for row_id in range(3):
        table.append(dated(spark, (MONDAY, row_id), (TUESDAY, row_id)))
    assert compact(table) == (6, 2)
    assert rows_of(table.read()) == [
        (day, row_id) for day in (MONDAY, TUESDAY) for row_id in range(3)
    ]


def test_erase_users_purges_data_files_or_reports_remaining_paths(
    spark, warehouse, tmp_path
):
    plays_df = spark.sql(
        "VALUES (1L), (1L), (2L), (2L), (NULL) AS plays(user_id)"
    ).coalesce(1)
    owned_table, inherited_table = (
        warehouse.table(TableSpec(name, {"user_id": "bigint"}))
        for name in ("own", "inherited")
    )
    for table in (owned_table, owned_table, warehouse.table(inherited_table.spec)):
        table.replace(plays_df)
    requests_df = spark.sql("VALUES (1L), (1L), (9L), (NULL) AS requests(user_id)")
    for erased_count in (2, 0):
        report = erase_users(requests_df, [owned_table, inherited_table])
        assert report == {
            "own": (erased_count, []),
            "inherited": (erased_count, [f"{inherited_table.location}/_replaced"]),
        }
        assert (
            rows_of(owned_table.read())
            == rows_of(inherited_table.read())
            == [(None,), (2,), (2,)]
        )
    ids_per_file = [
        pq.read_table(path)["user_id"].to_pylist()
        for path in (tmp_path / "warehouse/own").rglob("*.parquet")
    ]
    assert ids_per_file == [[2, 2, None]]


def test_catalog_table_reflects_every_write(spark, tmp_path, namespace):
    table = Warehouse(spark, str(tmp_path), namespace).table(NUMBERS)
    for write, new_id, expected in (
        (table.append, 1, [1]),
        (table.append, 2, [1, 2]),
        (table.replace, 3, [3]),
    ):
        write(spark.range(new_id, new_id + 1))
        assert ids(spark.table(f"{namespace}.numbers")) == expected


def test_reset_drops_only_warehouse_tables_and_their_data(spark, tmp_path, namespace):
    location = tmp_path / "my star"
    warehouse = Warehouse(spark, str(location), namespace)
    other_warehouse = Warehouse(spark, str(tmp_path / "next"), f"{namespace}_2")
    for table in (
        warehouse.table(NUMBERS),
        warehouse.table(NUMBERS),
        other_warehouse.table(NUMBERS),
    ):
        table.replace(spark.range(3))
    spark.sql(f"CREATE VIEW {namespace}.a_view AS SELECT 1 AS id")
    (location / "notes.txt").write_text("not a table")

    first_report = rows_of(reset_warehouse(spark, namespace, str(location)).describe())
    assert first_report == rows_of(
        reset_warehouse(spark, namespace, str(location)).describe()
    )
    assert {row[0] for row in first_report} == {
        spec.name for spec in schemas.STAR_TABLES
    }
    assert [path.name for path in location.rglob("*") if path.is_file()] == [
        "notes.txt"
    ]
    assert ids(spark.table(f"{namespace}_2.numbers")) == [0, 1, 2]
    assert (
        reset_warehouse(spark, namespace, str(location), with_staging=True)
        .describe()
        .count()
        == 31 + 20 + 12
    )


def test_reset_rejects_namespace_registered_at_another_location(
    spark, tmp_path, namespace
):
    Warehouse(spark, str(tmp_path / "theirs"), namespace).table(NUMBERS).append(
        spark.range(1)
    )
    with pytest.raises(ValueError, match="belongs to .*theirs"):
        reset_warehouse(spark, namespace, str(tmp_path / "ours"))
    assert ids(spark.table(f"{namespace}.numbers")) == [0]


def test_reset_empties_preexisting_tables_and_logs_remaining_files(
    spark, tmp_path, namespace, caplog
):
    Warehouse(spark, str(tmp_path)).table(NUMBERS).append(spark.range(3))
    preexisting_table = Warehouse(spark, str(tmp_path), namespace).table(NUMBERS)
    assert ids(spark.table(f"{namespace}.numbers")) == [0, 1, 2]
    reset_warehouse(spark, namespace, str(tmp_path))
    assert ids(preexisting_table.read()) == []
    assert list(Path(tmp_path, "numbers").rglob("*.parquet"))
    assert f"remain in: {preexisting_table.location}/v0" in caplog.text


def test_reset_of_populated_warehouse_reports_schemas_and_zero_row_counts(
    spark, sample_dir
):
    expected = [
        (spec.name, position, name, data_type, 0)
        for spec in schemas.STAR_TABLES
        for position, (name, data_type) in enumerate(spec.columns.items(), start=1)
    ]
    assert rows_of(warehouse_reset(spark, sample_dir)) == sorted(expected)


def test_scratch_folder_is_unique_and_under_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "test")
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir != scratch_folder(spark, "test")
