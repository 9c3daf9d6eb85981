"""End-to-end load tests on real files, covering output tables, failure recovery, reruns and strict mode."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.samples import extract_archive, write_files
from tests.support import assert_matches_sql, get_final_plan, rows_of
from trackmart import schemas
from trackmart.errors import (
    ConstraintError,
    MissingInputError,
    QualityError,
    RejectedRecordsError,
)
from trackmart.plans import dated, keyed, queries, serving, sql, staged
from trackmart.plans.schedule import HOURLY
from trackmart.quality.checks import Check
from trackmart.sources.csv_records import CsvFormat
from trackmart.storage import Table, Warehouse

DAYS = [date(2024, 12, 29), date(2024, 12, 30), date(2024, 12, 31)]
# 2024-12-29, a Sunday, at 00:00:00.100 UTC.
SUNDAY_MS = 1_735_430_400_100
KEYED_TABLES = (*schemas.STAR_TABLES, schemas.EVENT_QUARANTINE)


def make_play_json(**overrides) -> str:
    defaults = {
        "page": "NextSong",
        "ts": SUNDAY_MS,
        "userId": "1",
        "sessionId": 7,
        "firstName": "Ann",
        "level": "free",
    }
    return (
        json.dumps(
            {**defaults, "song": "Kite", "artist": "Vyr", "length": 200.5, **overrides}
        )
        + "\n"
    )


def song(**overrides) -> str:
    defaults = {
        "song_id": "S1",
        "title": "Kite",
        "artist_id": "A1",
        "artist_name": "Vyr",
        "duration": 200.5,
    }
    return json.dumps({**defaults, "artist_latitude": -90.645, **overrides}) + "\n"


def log_path(day: date) -> str:
    return dated.LOG_TEMPLATE.format(ds=day) + ".json"


@pytest.fixture
def folders(tmp_path) -> dict[str, str]:
    """Write three days of logs and a small song catalog. The names and the malformed line are synthetic."""
    logs = {
        log_path(DAYS[0]): make_play_json()
        + make_play_json(ts=SUNDAY_MS + 100, song="Unknown")
        + "{cut off\n",
        log_path(DAYS[1]): make_play_json(firstName="Anna", level="paid")
        + make_play_json(userId=""),
        log_path(DAYS[2]): make_play_json(userId=2, ts=SUNDAY_MS + 5000)
        + make_play_json(page="Home"),
    }
    songs = {
        "a/1.json": song() + song(song_id="S0"),
        "a/2.json": song(title="Renamed"),
        "b/3.txt": song(song_id="S9"),
    }
    return {
        "log_folder": write_files(tmp_path / "logs", logs),
        "song_folder": write_files(tmp_path / "songs", songs),
    }


def read_keyed_tables(star: keyed.KeyedStarSchema) -> dict[str, list]:
    return {spec.name: rows_of(star.read(spec)) for spec in KEYED_TABLES}


def read_dated_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        spec.name: rows_of(warehouse.table(spec).read())
        for spec in (*dated.TABLES, dated.EVENT_QUARANTINE)
    }


def test_keyed_load_populates_all_tables(spark, folders, tmp_path):
    tables = read_keyed_tables(
        keyed.load(spark, location=str(tmp_path / "star"), **folders)
    )
    assert [(row[0], row[4]) for row in tables["songplays"]] == [
        (1, "S1"),
        (2, None),
        (3, "S1"),
        (4, "S1"),
    ]
    assert tables["users"] == [
        (1, "Ann", None, None, "paid"),
        (2, "Ann", None, None, "free"),
    ]
    assert [row[:2] for row in tables["songs"]] == [("S1", "Kite")]
    assert [(row[0], str(row[3])) for row in tables["artists"]] == [("A1", "-90.65")]
    assert tables["time"] == [
        (SUNDAY_MS + offset, 0, 29, 52, 12, 2024, 6) for offset in (0, 100, 5000)
    ]
    assert [row[3][0].reason for row in tables["event_quarantine"]] == [
        "malformed",
        "missing",
    ]


@pytest.mark.parametrize(
    ("failing_table", "failing_load"),
    [("artists", 1), ("loaded_song_files", 1), ("time", 2), ("loaded_log_files", 2)],
)
def test_keyed_load_resumes_after_failure(
    spark, folders, tmp_path, monkeypatch, failing_table, failing_load
):
    target = {
        "location": str(tmp_path / "stopped"),
        "namespace": f"stopped_in_{failing_table}",
    }
    original_draft = Table.draft

    def draft_or_fail(table, rows, load_no, audit):
        if (table.spec.name, load_no) == (failing_table, failing_load):
            raise ConnectionError
        original_draft(table, rows, load_no, audit)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "draft", draft_or_fail)
        keyed.load(spark, files_per_commit=1, **target, **folders)
    catalog_tables = {
        spec.name: rows_of(spark.table(f"{target['namespace']}.{spec.name}"))
        for spec in KEYED_TABLES
    }
    committed_tables = read_keyed_tables(
        keyed.KeyedStarSchema(Warehouse(spark, **target))
    )
    first_file_committed = failing_load == 2
    assert committed_tables == catalog_tables
    assert len(committed_tables["songplays"]) == (2 if first_file_committed else 0)
    assert [row[4] for row in committed_tables["users"]] == (
        ["free"] if first_file_committed else []
    )

    resumed_tables = read_keyed_tables(keyed.load(spark, **target, **folders))
    assert resumed_tables == read_keyed_tables(
        keyed.load(spark, location=str(tmp_path / "unbroken"), **folders)
    )


def test_commit_interrupted_after_ledger_write_is_published_on_recovery(
    spark, folders, tmp_path, monkeypatch
):
    location = str(tmp_path / "star")
    original_publish = Table.publish

    def publish_or_fail(table, *args, **kwargs):
        if table.spec.name == "songplays":
            raise ConnectionError
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "publish", publish_or_fail)
        keyed.load(spark, location=location, **folders)
    assert (
        keyed.KeyedStarSchema(Warehouse(spark, location))
        .read(schemas.SONGPLAYS)
        .count()
        == 4
    )


def test_keyed_load_ingests_only_new_files(spark, folders, tmp_path):
    location = tmp_path / "star"
    before = read_keyed_tables(keyed.load(spark, location=str(location), **folders))
    stored_files = set(location.rglob("*"))
    keyed.load(spark, location=str(location), **folders)
    assert set(location.rglob("*")) == stored_files

    write_files(
        Path(folders["log_folder"]),
        {"a.json": make_play_json(), "z.json": make_play_json()},
    )
    write_files(Path(folders["song_folder"]), {"0.json": song(title="Too late")})
    after = read_keyed_tables(keyed.load(spark, location=str(location), **folders))
    assert [row[0] for row in after["songplays"]] == [1, 2, 3, 4, 5, 6]
    assert (after["songs"], after["time"]) == (before["songs"], before["time"])


def test_keyed_load_commits_nothing_on_duplicate_key(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "new_keys", lambda stored, rows, key, order: rows)
    with pytest.raises(ConstraintError, match="unique_key"):
        keyed.load(
            spark, location=str(tmp_path / "star"), namespace="refused", **folders
        )
    assert spark.table("refused.songs").count() == 0
    assert not Warehouse(spark, str(tmp_path / "star")).table(schemas.SONGS).is_written


def test_keyed_load_from_folders_matches_archive_results(spark, awkward_dir, tmp_path):
    song_folder, log_folder = (
        extract_archive(awkward_dir, name, tmp_path / name)
        for name in ("song_files", "log_lines")
    )
    star = keyed.load(
        spark, song_folder, log_folder, str(tmp_path / "star"), files_per_commit=25
    )
    assert_matches_sql(
        star.read(schemas.SONGPLAYS), sql.KEYED_STAR_LOAD_SQL, awkward_dir
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_staged_facts_have_unique_zero_based_ids(spark, request, data):
    data_dir = request.getfixturevalue(data)
    songplays = queries.staged_star_load(spark, data_dir)
    assert_matches_sql(
        songplays.drop("songplay_id"), sql.STAGED_SONGPLAYS_WITHOUT_IDS_SQL, data_dir
    )
    assert rows_of(
        songplays.selectExpr(
            "min(songplay_id)", "count(*) - count(DISTINCT songplay_id)"
        )
    ) == [(0, 0)]


def test_staged_load_from_config_file_appends_on_each_run(spark, folders, tmp_path):
    options = {**folders, "warehouse": tmp_path / "star"}
    (tmp_path / "load.ini").write_text(
        "[load]\n" + "".join(f"{key} = {value}\n" for key, value in options.items())
    )
    config = staged.StagedConfig.from_file(str(tmp_path / "load.ini"))
    specs = (
        *schemas.STAGING_TABLES,
        *schemas.STAR_TABLES[:4],
        schemas.TIME_BY_SECOND,
        schemas.EVENT_QUARANTINE,
    )
    for run_count in (1, 2):
        warehouse = staged.load(spark, config)
        row_counts = [warehouse.table(spec).read().count() for spec in specs]
        assert row_counts == [
            run_count * rows_per_run for rows_per_run in (6, 3, 7, 3, 3, 1, 2, 2)
        ]
    assert (
        warehouse.table(schemas.SONGPLAYS)
        .read()
        .select("songplay_id")
        .distinct()
        .count()
        == 14
    )
    assert {
        row.weekday for row in warehouse.table(schemas.TIME_BY_SECOND).read().collect()
    } == {0}


@pytest.mark.parametrize("line", ["{cut off\n", make_play_json(userId="")])
def test_strict_staged_load_writes_no_star_tables_on_rejected_records(
    spark, folders, tmp_path, line
):
    log_folder = write_files(tmp_path / "strict", {"day.json": make_play_json() + line})
    config = staged.StagedConfig(
        log_folder, folders["song_folder"], str(tmp_path / "star"), strict=True
    )
    with pytest.raises(RejectedRecordsError):
        staged.load(spark, config)
    assert not any(
        Warehouse(spark, config.warehouse).table(spec).is_written
        for spec in schemas.STAR_TABLES
    )


@pytest.fixture
def config(folders, tmp_path) -> dated.DatedConfig:
    return dated.DatedConfig(
        warehouse=str(tmp_path / "dated"), retry_delay_seconds=0, **folders
    )


def test_backfill_matches_out_of_order_partial_and_repeated_runs(
    spark, config, tmp_path
):
    dated.run(spark, config, DAYS[1], stop_after="fact")
    for day in (DAYS[2], DAYS[1], DAYS[0], DAYS[2]):
        incremental_warehouse = dated.run(spark, config, day)
    backfill_warehouse = dated.backfill(
        spark,
        replace(config, warehouse=str(tmp_path / "other")),
        date(2024, 12, 20),
        DAYS[2],
    )
    tables = read_dated_tables(backfill_warehouse)
    assert tables == read_dated_tables(incremental_warehouse)
    assert [len(rows) for rows in tables.values()] == [6, 3, 7, 3, 3, 1, 7, 2]
    assert tables["artists"][0][3] == -90


def test_reconciliation_detects_run_stopped_before_fact_load(spark, config):
    dated.run(spark, config, DAYS[0], stop_after="fact")
    reconciliation_df = dated.reconcile_row_counts(
        dated.run(spark, config, DAYS[1], stop_after="stage")
    )
    assert rows_of(reconciliation_df) == [
        (DAYS[0], 1, 0, 2, 0, 3, 1),
        (DAYS[1], 0, 0, 2, 1, 0, -1),
    ]


def test_rerun_without_input_files_clears_only_its_partition(spark, config, tmp_path):
    songplays = dated.backfill(spark, config, DAYS[0], DAYS[2]).table(dated.SONGPLAYS)
    other_partition_files = {
        path for path in songplays.read().inputFiles() if str(DAYS[0]) not in path
    }
    dated.run(
        spark,
        replace(config, log_folder=write_files(tmp_path / "none", {"notes.txt": ""})),
        DAYS[0],
    )
    assert {row.ds for row in songplays.read().collect()} == set(DAYS[1:])
    assert other_partition_files <= set(songplays.read().inputFiles())


@pytest.mark.parametrize("folder", ["log_folder", "song_folder"])
def test_missing_input_folder_fails_before_any_write(spark, config, tmp_path, folder):
    with pytest.raises(MissingInputError, match="unmounted"):
        dated.run(
            spark, replace(config, **{folder: str(tmp_path / "unmounted")}), DAYS[0]
        )
    assert not Path(config.warehouse).exists()


def test_extreme_durations_match_on_whole_seconds(spark, config):
    write_files(
        Path(config.log_folder),
        {log_path(DAYS[0]): make_play_json(length=1e19) + make_play_json(length=-0.5)},
    )
    write_files(
        Path(config.song_folder),
        {"c.json": song(song_id="Huge", duration=1e19) + song(duration=0.9)},
    )
    songplays = dated.run(spark, config, DAYS[0], "fact").table(dated.SONGPLAYS).read()
    assert rows_of(songplays.select("song_id")) == [("Huge",), ("S1",)]


def test_hourly_runs_read_templated_inputs_and_overwrite_only_their_partition(
    spark, tmp_path
):
    # The second hour falls in a DST gap in the session time zone.
    hours = [datetime(2024, 3, 9, 23), datetime(2024, 3, 10, 2)]
    files = {f"log/{hour:%Y-%m-%d/%H}/a.json": make_play_json() for hour in hours}
    files |= {f"songs/{day:02}/a.json": song(song_id=f"S{day}") for day in (9, 10, 11)}
    root = write_files(tmp_path / "in", files)
    templates = ("log/{ds}/{at:%H}/", "songs/{at:%d}/")
    config = dated.DatedConfig(
        root, root, str(tmp_path / "star"), "hourly", *templates, HOURLY, retries=0
    )
    warehouse = dated.backfill(spark, config, *hours)
    assert rows_of(spark.sql("SELECT run_hour, song_id FROM hourly.songplays")) == [
        (hours[0], "S9"),
        (hours[1], "S10"),
    ]
    assert rows_of(warehouse.table(dated.SONGS).read().select("song_id")) == [
        ("S10",),
        ("S9",),
    ]
    dated.run(spark, replace(config, log_template="gone/{at:%H}"), hours[1], "fact")
    assert rows_of(spark.sql("SELECT run_hour, song_id FROM hourly.songplays")) == [
        (hours[0], "S9")
    ]


def test_query_and_write_mode_can_be_overridden_per_table(spark, config):
    base_query = "SELECT ds, 'id', now(), user_id, level, song_id, '', 0, '', '' FROM staging_events, staging_songs"
    overrides = {
        "songplays": dated.TableLoadOverride(
            f"{base_query} WHERE song = title AND song_id = 'S0' AND user_id > 0"
        ),
        "users": dated.TableLoadOverride(mode="append"),
        "levels": dated.TableLoadOverride(
            "SELECT level, count(*) AS plays FROM songplays GROUP BY ALL"
        ),
        "totals": dated.TableLoadOverride(
            "SELECT sum(plays) AS plays FROM levels", "append"
        ),
    }
    config = replace(
        config,
        loads=overrides,
        checks=[Check("counted", "SELECT min(plays) FROM totals", 1)],
        retries=0,
    )
    for day in DAYS[:2]:
        dated.run(spark, config, day)
    tables = dated.DatedRun(spark, config, []).tables()
    assert rows_of(tables["users"].select("level")) == [("free",), ("free",), ("paid",)]
    assert (rows_of(tables["levels"]), rows_of(tables["totals"])) == (
        [("free", 1), ("paid", 1)],
        [(1,), (2,)],
    )
    assert (tables["songs"].count(), tables["time"].count()) == (3, 2)
    with pytest.raises(ValueError, match="songplays has no mode 'replace'"):
        replace(config, loads={"songplays": dated.TableLoadOverride(mode="replace")})


def test_dated_run_supports_csv_logs_and_jsonpaths_file(spark, config, tmp_path):
    json_paths = [f"$.event.{field.source}" for field in schemas.LOG_FIELDS]
    files = {
        f"{DAYS[0]}.csv": f"Vyr;;Ann;;0;;200.9;free;;;NextSong;;7;Kite;200;{SUNDAY_MS};1",
        f"nested/{DAYS[0]}.json": f'{{"event": {make_play_json().strip()}}}',
        "paths.txt": json.dumps({"jsonpaths": json_paths}),
    }
    config = replace(config, log_folder=write_files(tmp_path / "formats", files))
    for options in (
        {
            "log_template": "{ds}",
            "log_csv_format": CsvFormat(delimiter=";", header_lines=0),
        },
        {
            "log_template": "nested/{ds}",
            "log_paths_file": f"{config.log_folder}/paths.txt",
        },
    ):
        songplays = (
            dated.run(spark, replace(config, **options), DAYS[0], "fact")
            .table(dated.SONGPLAYS)
            .read()
        )
        assert rows_of(songplays.select("song_id", "session_id")) == [
            ("S0", 7),
            ("S1", 7),
        ]


@pytest.mark.parametrize(("failures", "succeeds"), [(3, True), (4, False)])
def test_failed_task_is_retried_three_times(
    spark, config, monkeypatch, failures, succeeds
):
    attempts = []

    def flaky_stage_songs(_):
        attempts.append(1)
        if len(attempts) <= failures:
            raise ConnectionError

    monkeypatch.setattr(dated.DatedRun, "stage_songs", flaky_stage_songs)
    if succeeds:
        dated.run(spark, config, DAYS[0], stop_after="stage")
    else:
        with pytest.raises(ConnectionError):
            dated.run(spark, config, DAYS[0])
    assert len(attempts) == 4


def test_failed_quality_check_fails_the_run(spark, config):
    checks = (
        *dated.KEY_CHECKS,
        Check("all_matched", "SELECT count(*) FROM songplays WHERE song_id IS NULL", 0),
    )
    with pytest.raises(QualityError, match="all_matched gave 1"):
        dated.run(spark, replace(config, checks=checks, retries=0), DAYS[0])


def test_serving_load_is_idempotent_and_supports_lookups_and_teardown(
    spark, awkward_dir, tmp_path
):
    folder = extract_archive(awkward_dir, "csv_lines", tmp_path / "csv")
    location = tmp_path / "serving"
    specs = (*serving.TABLES, schemas.EVENT_QUARANTINE)
    first_load = serving.load(spark, folder, str(location))
    before = [rows_of(first_load.tables.read(spec)) for spec in specs]
    tables = serving.load(spark, folder, str(location)).tables
    assert [rows_of(tables.read(spec)) for spec in specs] == before
    assert (
        first_load.compact_records == queries.compact_events(spark, awkward_dir).count()
    )

    for result_df in (
        tables.playlist(10, 182),
        tables.listeners("Lanterns Over Velmora"),
    ):
        keys = [row[0] for row in result_df.collect()]
        assert len(keys) > 5 and keys == sorted(keys)
    assert "EqualTo(session_id,338)" in get_final_plan(
        tables.read(serving.SESSION_ITEMS).filter("session_id = 338")
    )

    tables.tear_down()
    assert not any((location / spec.name).exists() for spec in serving.TABLES)
