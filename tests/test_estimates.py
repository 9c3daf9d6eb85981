"""Tests for sketch-based approximate queries against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql
from trackmart.analytics import queries, sketches, sql
from trackmart.star.sql import UTC_DATE, plays_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_weekly_listener_estimates_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT CAST(date_trunc('week', {UTC_DATE}) AS DATE), artist, count(*), count(DISTINCT user_id)
            FROM {plays_sql("artist", "user_id", "ts")} GROUP BY 1, 2""",
        data_dir,
    )
    approx_rows = sorted(queries.approx_artist_listeners(spark, data_dir).collect())
    for estimate, exact in zip(approx_rows, sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate.listeners >= 1 and abs(estimate.listeners - exact[3]) <= max(
            1, 0.05 * exact[3]
        )


def test_quantiles_are_observed_lengths_within_rank_error(spark, data_dir):
    query = f"SELECT log_date, list(length ORDER BY length) FROM {plays_sql('length')} GROUP BY 1"
    lengths_by_day = dict(run_sql(query, data_dir)[1])
    quantiles = queries.approx_length_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(lengths_by_day)
    for day, percentile, plays, length in quantiles:
        assert plays == len(lengths_by_day[day]) and length in lengths_by_day[day]
        assert (
            bisect_left(lengths_by_day[day], length)
            <= (percentile / 100 + 0.005) * plays + 1
        )
        assert (
            bisect_right(lengths_by_day[day], length)
            >= (percentile / 100 - 0.005) * plays - 1
        )


def test_heavy_hitters_include_all_frequent_tracks_and_no_rare_tracks(spark, data_dir):
    _, rows = run_sql(
        f"SELECT artist, song, count(*) FROM {plays_sql('artist', 'song')} GROUP BY 1, 2",
        data_dir,
    )
    exact_counts = {(artist, song): plays for artist, song, plays in rows}
    total = sum(exact_counts.values())
    heavy_hitters = queries.approx_heavy_songs(spark, data_dir).collect()
    assert {
        track for track, plays in exact_counts.items() if plays >= 0.002 * total
    } <= {row[:2] for row in heavy_hitters}
    for artist, song, plays, total_plays in heavy_hitters:
        assert total_plays == total
        assert (
            exact_counts[artist, song]
            >= 0.001 * total
            >= abs(plays - exact_counts[artist, song])
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = "CASE WHEN id % 500 = 0 THEN 'just heavy' WHEN id % 1100 = 1 THEN 'just light' ELSE string(id) END AS song"
    events = spark.range(400_000, numPartitions=8).selectExpr(
        "'NextSong' AS page", "'A' AS artist", song_expr
    )
    (heavy_hitter,) = sketches.find_heavy_hitter_tracks(events).collect()
    assert heavy_hitter.song == "just heavy" and abs(heavy_hitter.plays - 800) <= 400


def test_similar_artists_have_no_false_positives_and_high_recall(spark, data_dir):
    exact_pairs = set(run_sql(sql.SIMILAR_ARTISTS_SQL, data_dir)[1])
    approx_pairs = set(
        map(tuple, queries.approx_similar_artists(spark, data_dir).collect())
    )
    assert (
        approx_pairs <= exact_pairs and len(approx_pairs) >= 0.95 * len(exact_pairs) > 0
    )
