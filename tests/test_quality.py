"""Tests for data quality checks, constraints and table maintenance jobs."""

from __future__ import annotations

from datetime import date

import pytest

from tests.samples import FIRST_DAY, make_activity_log
from tests.support import rows_of
from trackmart import schemas
from trackmart.errors import ConstraintError, QualityError, RejectedRecordsError
from trackmart.functions.times import DAY_MS, epoch_ms
from trackmart.operators.loads import DatePartitionRewriter
from trackmart.quality import queries
from trackmart.quality.checks import Check, enforce_checks, run_checks
from trackmart.quality.constraints import check_constraints, enforce_constraints
from trackmart.sources.dataset import read_table
from trackmart.star.maintenance import DAILY_PLAYS, add_to_daily_plays


def test_runs_all_checks_and_reports_all_failures_in_one_error(spark):
    checks = [
        Check("size", "SELECT count(*), 'ignored' FROM numbers;", 3),
        Check(
            "first_row",
            "WITH n AS (SELECT id FROM numbers WHERE '{' != '}') SELECT id FROM n ORDER BY id",
            0,
        ),
        Check("fraction", "SELECT 0.5", 0),
        Check("no_row", "SELECT id FROM numbers WHERE id < 0 -- none", 0),
    ]
    report_df = run_checks(spark, checks, {"numbers": spark.range(3)})
    expected = {"size": True, "first_row": True, "fraction": False, "no_row": False}
    assert dict(report_df.select("check_name", "passed").collect()) == expected
    with pytest.raises(
        QualityError, match="2 quality checks failed: fraction .*; no_row gave None"
    ):
        enforce_checks(report_df)
    enforce_checks(report_df.filter("passed"))
    assert not spark.catalog.tableExists("numbers")


def test_enforce_constraints_raises_on_nulls_and_optionally_on_duplicate_keys(spark):
    users = [(1, "é" * 129), (1, "é" * 128), (None, None), (None, "")]
    users_df = spark.createDataFrame(users, "user_id bigint, level string")
    report_df = check_constraints(users_df, schemas.USERS)
    assert [row[1:] for row in rows_of(report_df)] == [
        ("max_length", 4, 1),
        ("not_null", 4, 2),
        ("unique_key", 4, 1),
    ]
    with pytest.raises(ConstraintError, match="2 rows of users break not_null$"):
        enforce_constraints(report_df)
    non_null_report_df = check_constraints(
        users_df.filter("user_id = 1"), schemas.USERS
    )
    enforce_constraints(non_null_report_df)
    with pytest.raises(ConstraintError, match="unique_key"):
        enforce_constraints(non_null_report_df, unique_keys=True)


def test_strict_load_error_reports_reject_count_and_path(spark, awkward_dir):
    with pytest.raises(RejectedRecordsError) as exc_info:
        queries.load_rejects(spark, awkward_dir, strict=True)
    count, *_, rejects_path = str(exc_info.value).split()
    assert spark.read.parquet(rejects_path).count() == int(count)


def test_fact_preview_returns_five_stored_rows(spark, sample_dir):
    preview_df = queries.fact_preview(spark, sample_dir)
    assert preview_df.count() == 5
    assert preview_df.exceptAll(read_table(spark, sample_dir, "stored_plays")).isEmpty()


def test_daily_plays_load_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(DAILY_PLAYS)
    next_day = date(2024, 12, 3)
    initial_df = make_activity_log(
        spark,
        {"artist": "A"},
        {"artist": "A", "ts": epoch_ms(FIRST_DAY) + DAY_MS, "log_date": next_day},
    )
    late_df = make_activity_log(
        spark, {"artist": "A", "level": "paid", "log_date": next_day}
    )
    assert add_to_daily_plays(warehouse, "first", initial_df)
    unaffected_files = {
        path for path in table.read().inputFiles() if str(next_day) in path
    }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DatePartitionRewriter, "apply", lambda *_: 1 / 0)
        add_to_daily_plays(warehouse, "late", late_df)
    assert add_to_daily_plays(warehouse, "late", late_df)
    assert not add_to_daily_plays(warehouse, "late", late_df)
    assert not add_to_daily_plays(warehouse, "first", initial_df)

    assert rows_of(table.read()) == [
        (FIRST_DAY, "A", 2, 1, 1, next_day),
        (next_day, "A", 1, 0, 0, next_day),
    ]
    assert unaffected_files <= set(table.read().inputFiles())
