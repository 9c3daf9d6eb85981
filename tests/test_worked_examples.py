"""Test the predefined jobs on small synthetic datasets against hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.samples import FIRST_DAY, make_activity_log, make_events, write_data_dir
from tests.support import rows_of
from trackmart import schemas
from trackmart.analytics import queries as analytics
from trackmart.functions.times import DAY_MS, HOUR_MS, epoch_ms
from trackmart.quality import queries as quality
from trackmart.star import queries as star
from trackmart.streaming import windows

# Midnight on FIRST_DAY (a Monday), in epoch milliseconds.
START_MS = epoch_ms(FIRST_DAY)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a job on the given events and extra tables and collects its sorted rows."""
    return lambda job, *events, **tables: rows_of(
        job(
            spark, write_data_dir(tmp_path, activity_log=make_events(*events), **tables)
        )
    )


def fact(songplay_id: str, **overrides) -> dict:
    return {
        "songplay_id": songplay_id,
        "start_time": datetime(2024, 12, 2),
        "user_id": 1,
        **overrides,
    }


def record(record_id: int, duration: float, **overrides) -> dict:
    return {
        "record_id": record_id,
        "title": "S",
        "artist_name": "A",
        "duration": duration,
        **overrides,
    }


def test_daily_chart_deduplicates_plays_and_breaks_ties_by_name(answer):
    ties = [{"artist": "B", "song": title} for title in "jihgfedcbaZ"]
    hits = [
        {"artist": "C", "song": "hit", "user_id": user} for user in (1, 1, None, None)
    ]
    actual = answer(
        analytics.daily_top_songs,
        *ties,
        *hits,
        {"artist": "A", "song": "late", "ts": START_MS - 1},
    )
    tied_rows = [
        (day(0), rank, "B", title, 1, 1)
        for rank, title in enumerate("Zabcdefgh", start=2)
    ]
    assert actual == [
        (day(-1), 1, "A", "late", 1, 1),
        (day(0), 1, "C", "hit", 2, 1),
        *tied_rows,
    ]


def test_weekly_chart_reports_previous_position_outside_top_n(answer):
    first_week = [
        fact(str(n), artist_id=f"A{n:02}", start_time=datetime(2024, 12, 1, 23))
        for n in range(1, 22)
    ]
    second_week = [
        fact(key, artist_id=artist)
        for key, artist in zip("aabcde", ["A21"] * 4 + ["New", None])
    ]
    artists = [{"artist_id": "A21", "name": "Last"}]
    actual = answer(
        analytics.weekly_artist_chart,
        stored_plays=first_week + second_week,
        stored_artists=artists,
    )
    assert [row[:3] for row in actual[:20]] == [
        (day(-7), n, f"A{n:02}") for n in range(1, 21)
    ]
    assert actual[20:] == [
        (day(0), 1, "A21", "Last", 3, 1, 21, 0.75),
        (day(0), 2, "New", None, 1, 1, None, 0.25),
    ]


def test_cube_distinguishes_null_level_from_subtotal(answer):
    actual = answer(
        analytics.plays_calendar_cube,
        *({"ts": START_MS + 29 * HOUR_MS, "level": x} for x in (None, "x")),
    )
    times = {0: (1, 5), 2: (1, None), 4: (None, 5), 6: (None, None)}
    levels = [(0, None, 1), (0, "x", 1), (1, None, 2)]
    assert actual == [
        (mask + bit, *time, level, plays, 1)
        for mask, time in times.items()
        for bit, level, plays in levels
    ]


def test_release_decades_keep_plays_with_unknown_song_or_user(answer):
    songs = [
        {"song_id": "old", "year": 1999, "duration": Decimal("2.5")},
        {"song_id": "undated", "year": -5},
    ]
    plays = [
        *(fact(key, song_id="old", level="paid") for key in "aab"),
        fact("c", song_id="undated", user_id=2),
    ]
    tables = {
        "stored_plays": [*plays, fact("d", user_id=3)],
        "stored_users": [{"user_id": 1, "gender": "F"}],
    }
    actual = answer(analytics.plays_by_release_decade, stored_songs=songs, **tables)
    assert actual == [(0, "unknown", "unknown", 2, 2, 0), (1990, "F", "paid", 2, 1, 5)]


def test_top_artists_by_location_ranks_by_distinct_listeners(answer):
    plays = [("d", 1), ("d", 2), *[("c", 3)] * 5, ("b", 4), ("a", 4), ("", 5)]
    events = [
        {"location": "Here", "artist": artist, "user_id": user}
        for artist, user in plays
    ]
    actual = answer(
        analytics.top_artists_by_location, *events, {"location": "", "artist": "a"}
    )
    assert actual == [
        ("Here", 1, "d", 2, 0.5),
        ("Here", 2, "a", 1, 0.25),
        ("Here", 3, "b", 1, 0.25),
    ]


def test_session_summary_uses_latest_record_per_item(answer):
    items = [
        (0, None, 9, 7.0),
        (1, "NextSong", 1, 100.0),
        (1, "NextSong", 5, 30.0),
        (2, "NextSong", 6, None),
    ]
    events = [
        {"item_in_session": n, "page": page, "ts": ts, "length": s, "artist": "A"}
        for n, page, ts, s in items
    ]
    actual = answer(
        analytics.session_summary,
        *events,
        {"page": "Error", "ts": 8, "artist": "B"},
        {"ts": None},
    )
    assert actual == [(1, 1, 5, 9, 4, 2, 1, 30.0, None, "Error")]


def test_listening_profile_finds_longest_streak_and_breaks_top_artist_ties_by_name(
    answer,
):
    plays = [
        (0, "b", "x"),
        (0, "b", "x"),
        (2, "b", "y"),
        (3, "a", "x"),
        (4, "a", "x"),
        (6, "c", "x"),
    ]
    events = [
        {"ts": START_MS + offset * DAY_MS, "artist": artist, "song": song}
        for offset, artist, song in plays
    ]
    assert answer(analytics.user_listening_profile, *events) == [
        (1, 5, 4, 5, 3, "a", 2)
    ]


def test_rolling_active_users_covers_7_and_28_day_windows(answer):
    actual = answer(
        analytics.rolling_active_users,
        {},
        {},
        {"user_id": 2, "ts": START_MS + 28 * DAY_MS},
    )
    counts = [(1, 1, 1), *[(0, 1, 1)] * 6, *[(0, 0, 1)] * 21, (1, 1, 1)]
    assert actual == [(day(offset), *users) for offset, users in enumerate(counts)]


def test_delivery_audit_uses_full_previous_week_as_baseline(answer):
    later = [
        {"item_in_session": 0},
        {"ts": None},
        {"ts": START_MS + 7 * DAY_MS - 1},
        {"ts": START_MS + 9 * DAY_MS},
    ]
    actual = answer(
        quality.daily_delivery_audit,
        *[{}] * 14,
        *({**event, "log_date": day(7)} for event in later),
    )
    assert actual == [(day(0), 14, 0, 0, 0, 0, None), (day(7), 4, 1, 1, 2, 7, 2.0)]


def test_csv_json_reconcile_compares_content_and_row_count(answer):
    json_items = [(0, None), (1, "a"), (3, "a"), (3, "a"), (4, "a"), (4, "a")]
    csv_items = [(0, ""), (2, "a"), (3, "A"), (4, "a")]
    log_lines = [
        json.dumps({"userId": "1", "sessionId": 2, "itemInSession": n, "song": song})
        for n, song in json_items
    ]
    csv_lines = [
        "header",
        *(f",,,,{n},,,,,,,,2,{song},,1.7E+12,1" for n, song in csv_items),
    ]
    tables = {
        name: [
            {"file_path": "f.json", "line_no": n, "line": line}
            for n, line in enumerate(lines, start=1)
        ]
        for name, lines in (("log_lines", log_lines), ("csv_lines", csv_lines))
    }
    expected = [
        (1, 1, 0, "json_only"),
        (2, 0, 1, "csv_only"),
        (3, 2, 1, "content_differs"),
        (4, 2, 1, "count_differs"),
    ]
    assert answer(quality.csv_json_reconcile, **tables) == [
        (1, 2, *row) for row in expected
    ]


def test_match_counts_differ_by_duration_rule(answer):
    events = [
        {"artist": "A", "song": "S", "length": seconds}
        for seconds in (218.93175, 218.9318, 218.9318, None)
    ]
    actual = answer(
        quality.match_rule_comparison,
        *events,
        song_catalog=[record(1, 218.93175), record(2, 218.1)],
    )
    expected = [
        ("exact", 4, 1, 0, 4),
        ("stored_4", 4, 2, 0, 4),
        ("whole_second", 4, 3, 3, 7),
    ]
    assert actual == [(day(0), *row) for row in expected]


def test_unmatched_play_gets_first_applicable_reason(answer):
    cases = {
        ("A", "S", None): "incomplete",
        ("A", "S", 2.0): "length_differs",
        (" a", "s  ", 2.0): "spelling_differs",
        ("a", "Other", 1.0): "title_unknown",
        ("Á", "S", 1.0): "artist_unknown",
    }
    events = [
        dict(zip(("artist", "song", "length"), play))
        for play in [*cases, ("A", "S", 1.0)]
    ]
    actual = answer(
        quality.unmatched_play_reasons, *events, song_catalog=[record(1, 1.0)]
    )
    assert actual == [
        (i, *play, reason) for i, (play, reason) in enumerate(cases.items())
    ]


def test_rematch_backfills_only_plays_without_song_id(answer):
    actual = answer(
        star.fact_rematch_songs,
        *(
            {"artist": "A", "song": "S", "length": seconds}
            for seconds in (1.00005, 2.0, 3.0)
        ),
        stored_songs=[
            {
                "song_id": key,
                "title": "S",
                "artist_id": "R",
                "duration": Decimal("1.0001"),
            }
            for key in "ba"
        ],
        stored_artists=[{"artist_id": "R", "name": "A"}],
        song_catalog=[
            record(1, 1.00005, song_id="w"),
            *(record(n, 2.0, song_id=f"z{n}") for n in (10, 9)),
        ],
    )
    assert [row[3:] for row in actual] == [
        ("a", "R", "stored"),
        ("z9", None, "catalog"),
        (None, None, "none"),
    ]


def test_wide_table_joins_on_fact_artist_id_and_keeps_unmatched_rows(answer):
    actual = answer(
        star.songplays_wide,
        stored_plays=[
            fact(
                "a", song_id="S", artist_id="own", start_time=datetime(2024, 12, 29, 7)
            )
        ]
        * 2,
        stored_songs=[{"song_id": "S", "title": "T", "artist_id": "other", "year": 0}],
        stored_artists=[{"artist_id": key, "name": key} for key in ("own", "other")],
    )
    assert [row[9:] for row in actual] == [
        (*[None] * 4, "T", 0, None, "own", *[None] * 3, 7, 29, 52, 12, 2024, 0)
    ] * 2


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        (star.fact_append, [["session_id"], ["ts", "user_id"]]),
        (star.songs_distinct, [["song_id"]]),
        (star.songs_insert_ignore, [["song_id"]]),
        (star.artists_dimension_append, [["artist_id"]]),
        (star.artists_insert_ignore, [["artist_id"]]),
    ],
)
def test_rows_missing_required_fields_are_quarantined(answer, warehouse, job, missing):
    quarantine = warehouse.table(schemas.QUARANTINE)
    events = [
        {},
        {"ts": None, "user_id": None},
        {"session_id": None},
        {"ts": None, "page": "Home"},
    ]
    catalog = [record(1, 1.0, song_id="S"), record(2, 1.0, artist_id="R")]
    assert (
        len(
            answer(
                lambda *inputs: job(*inputs, quarantine), *events, song_catalog=catalog
            )
        )
        == 1
    )
    assert [
        fields for (fields,) in rows_of(quarantine.read().select("problems.field"))
    ] == missing


def run_stream_batches(spark, job, *batches: list[dict]) -> list[tuple]:
    for load_no, events in enumerate(batches, start=1):
        job.process(make_activity_log(spark, *events), load_no)
    return rows_of(job.result())


def test_hourly_plays_deduplicates_listeners_across_batches(spark, warehouse):
    late = [
        {"length": 2.0},
        {"user_id": 2},
        {"user_id": None},
        {"ts": START_MS - 1, "level": "paid"},
    ]
    actual = run_stream_batches(
        spark,
        windows.HourlyPlays(warehouse),
        [{"length": 1.5, "level": "unknown"}],
        late,
    )
    assert actual == [
        (datetime(2024, 12, 1, 23), "paid", 1, 1, 0.0),
        (datetime(2024, 12, 2), "unknown", 4, 2, 3.5),
    ]


def test_trending_songs_retains_counts_for_tracks_outside_top_n(spark, warehouse):
    early = [{"artist": "A", "song": title} for title in "fedcba"]
    actual = run_stream_batches(
        spark,
        windows.TrendingSongs(warehouse),
        early,
        [{**early[0], "ts": START_MS + 6 * HOUR_MS}],
    )
    charts = {-18: "abcde", -12: "fabcd", -6: "fabcd", 0: "fabcd", 6: "f"}
    assert actual == [
        (
            datetime(2024, 12, 2) + timedelta(hours=hours),
            rank,
            "A",
            title,
            1 + (title == "f" and hours <= 0),
        )
        for hours, titles in charts.items()
        for rank, title in enumerate(titles, start=1)
    ]


def test_upgrade_attribution_counts_late_arriving_views_within_30_minute_lookback(
    spark, warehouse
):
    submits = [{"page": "Submit Upgrade", "user_id": user} for user in (1, 1, 2)]
    views = [
        {"page": "Upgrade", "ts": START_MS + offset}
        for offset in (-1_800_001, -1_800_000, -5, -5, 1)
    ]
    actual = run_stream_batches(
        spark, windows.UpgradeAttribution(warehouse), submits, views
    )
    assert actual == [(1, START_MS, 2, START_MS - 5), (2, START_MS, 0, None)]
