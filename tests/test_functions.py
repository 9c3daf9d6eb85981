"""Tests for column expressions, using inputs with known results."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import settings
from trackmart.functions.sql_text import let, sql_literal
from trackmart.functions.text import normalize_nfc, fold, play_hash
from trackmart.functions.times import calendar_parts, utc_second, utc_time


def values(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_and_ids_ignore_session_time_zone_in_dst_gap(spark, zone):
    millis = lit(1_710_037_800_796)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamp, play_id = values(
            spark, utc_time(millis), play_hash(lit(139), utc_second(millis))
        )
    assert timestamp == datetime(2024, 3, 10, 2, 30, 0, 796_000)
    assert play_id == hashlib.md5(b"1392024-03-10 02:30:00").hexdigest()


def test_utc_second_rounds_down_before_epoch(spark):
    assert values(spark, utc_second(lit(-1))) == (datetime(1969, 12, 31, 23, 59, 59),)


@pytest.mark.parametrize(
    ("day", "weekday_zero", "parts"),
    [
        ("2024-12-29", "monday", (23, 29, 52, 12, 2024, 6)),
        ("2024-12-29", "sunday", (23, 29, 52, 12, 2024, 0)),
        ("2024-12-31", "monday", (23, 31, 1, 12, 2024, 1)),
        ("2021-01-01", "sunday", (23, 1, 53, 1, 2021, 5)),
    ],
)
def test_calendar_parts_use_iso_week_and_calendar_year(spark, day, weekday_zero, parts):
    assert (
        values(
            spark,
            *calendar_parts(expr(f"TIMESTAMP_NTZ '{day} 23:00:00'"), weekday_zero),
        )
        == parts
    )


def test_fold_normalizes_case_and_spaces_but_preserves_accents_and_tabs(spark):
    decomposed = lit("  CAFÉ   Noir\t ")
    assert values(spark, fold(decomposed), fold(normalize_nfc(decomposed))) == (
        "café noir\t",
        "café noir\t",
    )


def test_sql_literal_escapes_text_and_let_binds_in_order(spark):
    text = "it's a \\ and a \" and \\'"
    assert values(
        spark, expr(sql_literal(text)), expr(let("a * b", a="2", b="a + 1"))
    ) == (text, 6)
