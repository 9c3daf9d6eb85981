"""Tests for how much data the dated load reads and shuffles."""

from __future__ import annotations

import json
import random
from datetime import date

from tests.samples import write_files
from tests.support import (
    capture_event_log,
    rows_of,
    count_rows_read,
    measure_shuffle_bytes,
)
from trackmart.operators.ordering import can_write_without_shuffle
from trackmart.plans import dated
from trackmart.plans.schedule import HOURLY
from trackmart.storage import Table

PLAY_EVENT = {"page": "NextSong", "ts": 5, "userId": 1, "sessionId": 2}


def make_hourly_job(
    spark, tmp_path, lines_by_hour: dict[int, list[str]]
) -> dated.DatedRun:
    """Write log files for the given hours and return a job covering one day of hourly runs."""
    files = {
        f"{hour:02}/a.json": "\n".join(lines) for hour, lines in lines_by_hour.items()
    }
    log_dir = write_files(tmp_path / "logs", files)
    day = date(2025, 1, 1)
    config = dated.DatedConfig(
        log_dir,
        log_dir,
        str(tmp_path / "warehouse"),
        log_template="{at:%H}/",
        schedule=HOURLY,
    )
    return dated.DatedRun(spark, config, HOURLY.runs(day, day))


def test_stages_events_into_hourly_partitions_without_shuffle(spark, tmp_path):
    # Use random user agents so that compression cannot hide a shuffle.
    events = [(n % 3, random.Random(n).randbytes(120).hex()) for n in range(900)]
    files = {}
    for hour, user_agent in events:
        files[f"{hour:02}/a.json"] = (
            files.get(f"{hour:02}/a.json", "")
            + json.dumps({"userAgent": user_agent})
            + "\n"
        )
    log_dir = write_files(tmp_path / "logs", files)
    day = date(2025, 1, 1)
    config = dated.DatedConfig(
        log_dir,
        log_dir,
        str(tmp_path / "warehouse"),
        log_template="{at:%H}/",
        schedule=HOURLY,
    )
    job = dated.DatedRun(spark, config, HOURLY.runs(day, day))
    for _ in range(2):
        assert measure_shuffle_bytes(spark, job.stage_events) < 20 * len(events)
        assert rows_of(
            job.tables()["staging_events"].selectExpr("hour(run_hour)", "user_agent")
        ) == sorted(events)


def test_unclustered_rows_or_oversized_tasks_require_shuffle(spark):
    df = spark.range(1000, numPartitions=10).selectExpr(
        "id DIV 100 AS together", "id % 10 AS scattered"
    )
    assert can_write_without_shuffle(df, "together")
    assert not can_write_without_shuffle(
        df, "scattered"
    ) and not can_write_without_shuffle(df, "together", task_rows=99)


def test_quarantine_does_not_rescan_valid_records(spark, tmp_path):
    lines = [json.dumps(PLAY_EVENT)] * 500 + [
        json.dumps({**PLAY_EVENT, "ts": None}),
        "[]",
    ]
    job = make_hourly_job(spark, tmp_path, {0: lines})
    assert count_rows_read(
        capture_event_log(spark, job.stage_events, tmp_path / "log")
    ) < 2.1 * len(lines)
    assert job.tables()["staging_events"].count() == len(lines) - 1


def test_invalid_records_are_only_quarantined_and_incomplete_plays_are_also_staged(
    spark, tmp_path
):
    # Synthetic log lines, some deliberately corrupted.
    missing_ts = json.dumps({**PLAY_EVENT, "ts": None})
    too_long = json.dumps({**PLAY_EVENT, "userId": None, "song": "x" * 257})
    lines_by_hour = {
        0: [json.dumps(PLAY_EVENT), missing_ts, missing_ts, "{}", "", too_long],
        1: ["{broken"],
        2: [],
    }
    job = make_hourly_job(spark, tmp_path, lines_by_hour)
    job.stage_events()
    staged_df = job.tables()["staging_events"]
    quarantine = job.warehouse.table(HOURLY.split(dated.EVENT_QUARANTINE))
    assert rows_of(staged_df.selectExpr("hour(run_hour)", "line_no")) == [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
    ]
    quarantined_rows = rows_of(
        quarantine.read().selectExpr(
            "hour(run_hour)", "line_no", "problems[0].reason", "record"
        )
    )
    assert [row[:3] for row in quarantined_rows] == [
        (0, 2, "missing"),
        (0, 3, "missing"),
        (0, 6, "too_long"),
        (1, 1, "malformed"),
    ]
    assert list(json.loads(quarantined_rows[0][3])) == [
        "file_path",
        "line_no",
        "run_hour",
        "page",
        "session_id",
        "user_id",
    ]


def test_quality_checks_read_only_referenced_tables(spark, tmp_path, monkeypatch):
    original_read, tables_read = Table.read, []

    def read_spy(table):
        tables_read.append(table.spec.name)
        return original_read(table)

    monkeypatch.setattr(Table, "read", read_spy)
    make_hourly_job(spark, tmp_path, {0: []}).check_quality()
    assert tables_read == ["users", "songs"]
