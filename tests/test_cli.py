"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import json

from tests.samples import make_activity_log, write_files
from tests.test_loads import make_play_json, song
from trackmart import schemas
from trackmart.cli import main
from trackmart.registry import all_queries
from trackmart.sources.dataset import table_path
from trackmart.storage import Warehouse


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())


def test_query_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        main(
            ["query", "fact_preview", sample_dir, "--output", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_reset_warehouse_can_be_loaded_and_queried_by_table_name(
    spark, sample_dir, tmp_path
):
    input_args = [
        "--logs",
        table_path(sample_dir, "log_lines"),
        "--songs",
        table_path(sample_dir, "song_files"),
    ]
    target_args = ["--warehouse", str(tmp_path), "--namespace", "cli_star"]
    for layout, options in (
        ("keyed", []),
        ("dated", ["--date", "2024-12-30", "--through", "2024-12-31"]),
    ):
        assert main(["reset", *target_args, "--layout", layout], spark) == 0
        assert spark.table("cli_star.songplays").count() == 0
        assert main([layout, *input_args, *target_args, *options], spark) == 0
        assert (
            spark.sql(
                "SELECT * FROM cli_star.songplays JOIN cli_star.songs USING (song_id)"
            ).count()
            > 0
        )


def test_lookup_prints_result(spark, sample_dir, tmp_path, capsys):
    target_args = ["--warehouse", str(tmp_path)]
    assert (
        main(
            ["serving", "--csv", table_path(sample_dir, "csv_lines"), *target_args],
            spark,
        )
        == 0
    )
    assert main(["lookup", *target_args, "--item", "338", "4"], spark) == 0
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|")
            ]
        )
        == 2
    )


def test_check_validates_staged_data(spark, sample_dir, tmp_path, capsys):
    target_args = ["--warehouse", str(tmp_path)]
    checks_path = tmp_path / "checks.json"
    check = {
        "name": "has_songs",
        "sql": "SELECT count(*) > 0 FROM staging_songs",
        "expected": True,
    }
    checks_path.write_text(json.dumps([check]))
    assert main(["check", str(checks_path), *target_args], spark) == 1
    assert "has_songs gave false, expected true" in capsys.readouterr().err
    assert (
        main(
            ["stage", "songs", table_path(sample_dir, "song_files"), *target_args],
            spark,
        )
        == 0
    )
    assert main(["check", str(checks_path), *target_args], spark) == 0


def test_invalid_data_prints_error_and_exits_nonzero(
    spark, sample_dir, tmp_path, capsys
):
    logs_path = table_path(sample_dir, "log_lines")
    songs_path = table_path(sample_dir, "song_files")
    config_path = tmp_path / "load.ini"
    config_path.write_text(
        f"[load]\nlog_folder = {logs_path}\nsong_folder = {songs_path}\nwarehouse = {tmp_path}\nstrict = yes\n"
    )
    assert main(["staged", str(config_path)], spark) == 1
    assert "records cannot be loaded" in capsys.readouterr().err
    assert not Warehouse(spark, str(tmp_path)).table(schemas.SONGPLAYS).is_written


def test_hourly_warehouse_supports_load_compact_and_erase(spark, tmp_path, capsys):
    files = {
        "log/05/a.json": make_play_json() + make_play_json(userId=2),
        "songs/a.json": song(),
        "loads": '{"users": {"mode": "append"}}',
    }
    root = write_files(tmp_path / "in", files)
    target_args = ["--warehouse", str(tmp_path / "out")]
    load_args = [
        "--template",
        "log/{at:%H}/",
        "--song-template",
        "songs/",
        "--loads",
        f"{root}/loads",
    ]
    for hour in ("2024-12-31T05", "2024-12-31T06"):
        run_args = ["--hourly", "--date", hour, "--retry-delay", "0"]
        assert (
            main(
                [
                    "dated",
                    "--logs",
                    root,
                    "--songs",
                    root,
                    *target_args,
                    *load_args,
                    *run_args,
                ],
                spark,
            )
            == 0
        )
    spark.sql("SELECT 1L AS user_id").write.parquet(f"{root}/requests")
    for command in (["compact"], ["erase", f"{root}/requests"]):
        assert main([*command, *target_args, "--layout", "hourly"], spark) == 0
    stdout = capsys.readouterr().out
    assert (
        "users: 2 files before, 1 after" in stdout
        and "songplays: 1 rows erased; delete " in stdout
    )
    users = Warehouse(spark, target_args[1]).table(schemas.USERS).read()
    assert [row.user_id for row in users.collect()] == [2, 2]


def test_stream_processes_available_files_in_landing_directory(spark, tmp_path):
    make_activity_log(spark, {}, {}).write.parquet(str(tmp_path / "landing"))
    target_args = ["--warehouse", str(tmp_path / "out"), "--namespace", "cli_live"]
    assert (
        main(["stream", "hourly_plays", str(tmp_path / "landing"), *target_args], spark)
        == 0
    )
    assert spark.table("cli_live.hourly_plays").first().plays == 2
