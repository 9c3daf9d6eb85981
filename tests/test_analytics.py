"""Boundary-case tests for analytics queries, using small inputs with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from tests.samples import make_activity_log, make_table_df
from tests.support import rows_of
from trackmart.analytics import audience, concurrency, identity, sessions
from trackmart.functions.times import HOUR_MS, epoch_ms
from trackmart.quality.deliveries import find_item_gaps
from trackmart.star.dimensions import build_user_level_history


def test_play_intervals_are_end_exclusive_and_can_span_hours(spark):
    plays = [
        (0, 10.9),
        (0, 2.0),
        (10_000, 5.0),
        (10_001, 4000.0),
        (HOUR_MS, 1.0),
        (HOUR_MS + 1, 0.9),
    ]
    peaks = concurrency.hourly_peak_concurrency(
        make_activity_log(
            spark, *({"ts": ts, "length": length} for ts, length in plays)
        )
    )
    assert rows_of(peaks) == [
        (datetime(1970, 1, 1), 3, 2, 10_001),
        (datetime(1970, 1, 1, 1), 1, 2, HOUR_MS),
    ]


def test_session_overlap_includes_endpoints(spark):
    spans = {
        1: (0, 10),
        2: (10, 10),
        3: (10, 2 * HOUR_MS),
        4: (HOUR_MS, HOUR_MS),
        5: (2 * HOUR_MS + 1, 3 * HOUR_MS),
    }
    events = make_activity_log(
        spark,
        *(
            {"session_id": session_id, "ts": ts}
            for session_id, span in spans.items()
            for ts in span
        ),
    )
    assert rows_of(concurrency.find_overlapping_sessions(events)) == [(1, 5, 4, 4, 3)]


def test_playing_exactly_half_a_track_is_not_a_skip(spark):
    track = {"artist": "A", "song": "S", "length": 200.002}
    events = make_activity_log(
        spark, *({**track, "ts": ts} for ts in (0, 100_001, 200_001))
    )
    assert rows_of(sessions.skip_rates(events)) == [("A", "S", 2, 1, 0.5)]


def test_retention_includes_inactive_weeks_across_dst_transition(spark):
    week_0 = date(2024, 3, 4)
    week_2 = date(2024, 3, 18)
    plays = ((1, week_0), (2, week_0), (2, week_2), (3, week_2))
    events = make_activity_log(
        spark, *({"user_id": user_id, "ts": epoch_ms(day)} for user_id, day in plays)
    )
    expected = [
        (week_0, 0, 2, 2, 1.0),
        (week_0, 1, 2, 0, 0.0),
        (week_0, 2, 2, 1, 0.5),
        (week_2, 0, 1, 1, 1.0),
    ]
    assert rows_of(audience.cohort_retention(events)) == expected


def test_funnel_step_counts_only_at_or_after_previous_step(spark):
    steps = [("Upgrade", 4), ("NextSong", 5), ("Upgrade", 5), ("Submit Upgrade", 4)]
    events = make_activity_log(
        spark,
        *({"page": page, "ts": ts, "level": "free"} for page, ts in steps),
        {"level": "paid"},
    )
    assert rows_of(audience.funnel(events, audience.UPGRADE_STEPS)) == [
        (1, 5, 5, None, None, 2)
    ]


def test_level_history_orders_late_arriving_events_by_event_time(spark):
    arrivals = [(1, "free"), (9, "free"), (5, "paid"), (5, "free")]
    history = build_user_level_history(
        make_activity_log(
            spark, *({"ts": ts, "level": level} for ts, level in arrivals)
        )
    )
    expected = [
        (1, "free", 1, 5, False, 1),
        (2, "paid", 5, 5, False, 1),
        (3, "free", 5, None, True, 2),
    ]
    assert rows_of(history.drop("user_id")) == expected


def test_item_gaps_span_zero_to_max_item_number(spark):
    events = make_activity_log(
        spark, *({"item_in_session": item} for item in (3, 3, 4, -1, 2**31 - 1))
    )
    assert rows_of(find_item_gaps(events)) == [
        (1, 0, 2, 3),
        (1, 5, 2**31 - 2, 2**31 - 6),
    ]


def test_fuzzy_match_prefers_closest_title_with_duration_diff_under_two_seconds(spark):
    records = [("S1", "Cafés", 129.0), ("S2", "Café", 128.01), ("S3", "Café", 128.02)]
    catalog = [
        {
            "artist_name": "A  B",
            "song_id": song_id,
            "title": title,
            "duration": duration,
        }
        for song_id, title, duration in records
    ]
    events = make_activity_log(
        spark,
        *(
            {"artist": " a b", "song": "CAFÉ", "length": length}
            for length in (126.01, 128, 130.01, 130.5)
        ),
    )
    matches = identity.fuzzy_match_tracks(
        events, make_table_df(spark, "song_catalog", catalog)
    ).drop("artist", "song")
    assert rows_of(matches) == [
        (126.01, None, None),
        (128, "S2", 0),
        (130.01, "S3", 0),
        (130.5, "S1", 1),
    ]
