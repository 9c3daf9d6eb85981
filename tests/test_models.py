"""Tests for the ML models, including evaluation on held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from tests.samples import (
    FIRST_DAY,
    make_activity_log,
    generate_edge_case_tables,
    write_data_dir,
)
from tests.support import rows_of, run_sql
from trackmart.functions.times import DAY_MS, HOUR_MS, epoch_ms
from trackmart.ml import churn, queries, recommend, segments, unusual, vectors
from trackmart.sources.dataset import read_table
from trackmart.star.sql import plays_sql

NEW_WEEK_START_MS = epoch_ms(date(2025, 1, 6))


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def tracks_by_user(data_dir: str, condition: str) -> dict[int, set]:
    user_tracks = defaultdict(set)
    query = f"SELECT user_id, artist, song FROM {plays_sql('user_id', 'artist', 'song')} WHERE {condition}"
    for user, *track in run_sql(query, data_dir)[1]:
        user_tracks[user].add(tuple(track))
    return user_tracks


def get_validated_recommendations(spark, data_dir: str) -> dict[int, set]:
    train_tracks = tracks_by_user(data_dir, f"ts < {NEW_WEEK_START_MS}")
    rows_by_user = defaultdict(list)
    catalog = set().union(*train_tracks.values())
    for row in sorted(queries.song_recommendations(spark, data_dir).collect()):
        rows_by_user[row.user_id].append(row)
    assert set(rows_by_user) <= set(train_tracks)
    recommendations = {
        user: {(row.artist, row.song) for row in rows_by_user[user]}
        for user in train_tracks
    }
    for user, played in train_tracks.items():
        scores = [row.score for row in rows_by_user[user]]
        assert recommendations[user] <= catalog and not recommendations[user] & played
        assert len(recommendations[user]) == min(10, len(catalog) - len(played))
        assert [row.position for row in rows_by_user[user]] == list(
            range(1, len(recommendations[user]) + 1)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return recommendations


def test_recommendations_beat_popularity_baseline_on_held_out_week(spark, large_dir):
    recommendations = get_validated_recommendations(spark, large_dir)
    train_tracks = tracks_by_user(large_dir, f"ts < {NEW_WEEK_START_MS}")
    test_tracks = tracks_by_user(large_dir, f"ts >= {NEW_WEEK_START_MS}")
    listener_counts = Counter(
        track for played in train_tracks.values() for track in played
    )
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline_hits = 0
    for user, played in train_tracks.items():
        baseline_hits += len(
            test_tracks[user].intersection(
                islice((track for track in popular_tracks if track not in played), 10)
            )
        )
    assert (
        sum(len(test_tracks[user] & tracks) for user, tracks in recommendations.items())
        > 1.8 * baseline_hits
    )


def test_recommendations_are_valid_on_edge_case_data(spark, awkward_dir):
    get_validated_recommendations(spark, awkward_dir)


def test_recommendations_ignore_future_plays_and_row_order(
    spark, tmp_path_factory, awkward_dir
):
    train_events = [
        event
        for event in generate_edge_case_tables(seed=7)["activity_log"]
        if (event["ts"] or 0) < NEW_WEEK_START_MS
    ]
    truncated_dir = write_data_dir(
        tmp_path_factory.mktemp("earlier"), activity_log=train_events[::-1]
    )
    full_df, truncated_df = (
        queries.song_recommendations(spark, data_dir)
        for data_dir in (awkward_dir, truncated_dir)
    )
    assert rows_of(full_df) == rows_of(truncated_df)


def test_recommends_remaining_tracks_when_user_played_almost_all(spark, warehouse):
    songs_by_user = {1: range(5000), 2: range(4998)}
    events = [
        {"user_id": user, "artist": "A", "song": str(song)}
        for user in songs_by_user
        for song in songs_by_user[user]
    ]
    recommend.train(make_activity_log(spark, *events), warehouse)
    assert rows_of(recommend.recommend(warehouse).select("user_id", "song")) == [
        (2, "4998"),
        (2, "4999"),
    ]


def test_churn_model_meets_auc_threshold_on_held_out_users(spark, large_dir):
    predictions_df = queries.churn_prediction(spark, large_dir)
    held_out = predictions_df.filter("held_out").collect()
    churned_scores = np.array([row.probability for row in held_out if row.churned])
    retained_scores = np.array([row.probability for row in held_out if not row.churned])
    auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc >= 0.68
    assert churn.held_out_auc(predictions_df) == pytest.approx(auc)


def test_churn_labels_match_sql_and_features_do_not_leak_future_data(
    spark, awkward_dir
):
    cutoff = date(2024, 12, 30)
    label_end_ms = epoch_ms(date(2025, 1, 13))
    _, labels = run_sql(
        f"""SELECT user_id, user_id % 5 = 0, NOT bool_or(ts >= {epoch_ms(cutoff)} AND ts < {label_end_ms})
            FROM {plays_sql("user_id", "ts")} GROUP BY 1 HAVING min(ts) < {epoch_ms(cutoff)}""",
        awkward_dir,
    )
    predictions = rows_of(queries.churn_prediction(spark, awkward_dir))
    assert [row[:3] for row in predictions] == sorted(labels)
    assert all(0 <= row[3] <= 1 for row in predictions)
    events_df = read_table(spark, awkward_dir, "activity_log")
    pre_cutoff_df = events_df.filter(f"ts < {epoch_ms(cutoff)}")
    assert rows_of(churn.build_user_features(events_df, cutoff)) == rows_of(
        churn.build_user_features(pre_cutoff_df, cutoff)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_converge(spark, data_root, scale):
    rows = queries.listener_segments(spark, str(data_root / scale)).collect()
    points = np.array([row[1:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert points.sum(axis=1) == pytest.approx(1)
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, warehouse):
    events_df = make_activity_log(
        spark, {"ts": -1}, {"user_id": 2, "ts": 18 * HOUR_MS}, {"user_id": 3, "ts": 0}
    )
    shares_df = segments.compute_day_part_shares(events_df)
    centroids_table = warehouse.table(segments.SEGMENT_CENTROIDS)
    segments.fit_centroids(shares_df, centroids_table)
    result_df = segments.assign_segments(shares_df, centroids_table.read()).select(
        "user_id", "evening", "segment"
    )
    assert rows_of(result_df) == [(1, 1.0, 1), (2, 1.0, 1), (3, 0.0, 0)]


def test_embeddings_rank_next_track_above_random_played_track(spark, large_dir):
    embeddings_df = vectors.train_track_vectors(
        read_table(spark, large_dir, "activity_log").filter(f"ts < {NEW_WEEK_START_MS}")
    )
    embeddings = {
        (row.artist, row.song): np.array(row.vector) for row in embeddings_df.collect()
    }
    _, test_plays = run_sql(
        f"""SELECT (user_id, session_id), (artist, song) FROM {plays_sql("user_id", "session_id")}
            WHERE ts >= {NEW_WEEK_START_MS} ORDER BY 1, item_in_session, arrival_id""",
        large_dir,
    )
    test_plays = [row for row in test_plays if row[1] in embeddings]
    transitions = [
        (prev[1], curr[1])
        for prev, curr in zip(test_plays, test_plays[1:])
        if prev[0] == curr[0] and prev[1] != curr[1]
    ]
    rng = random.Random(1)
    ranked_correctly = [
        embeddings[track]
        @ (embeddings[next_track] - embeddings[rng.choice(test_plays)[1]])
        > 0
        for track, next_track in transitions
    ]
    assert np.mean(ranked_correctly) > 0.6


def test_every_played_track_has_a_unit_vector(spark, awkward_dir):
    embeddings_df = queries.song_vectors(spark, awkward_dir)
    _, tracks = run_sql(
        f"SELECT artist, song, count(*) FROM {plays_sql('artist', 'song')} GROUP BY 1, 2",
        awkward_dir,
    )
    assert rows_of(embeddings_df.drop("vector")) == sorted(tracks)
    assert [
        np.linalg.norm(row.vector) for row in embeddings_df.collect()
    ] == pytest.approx([1] * len(tracks), abs=1e-5)
    nearest = vectors.find_similar_tracks(
        embeddings_df, *tracks[0][:2], count=3
    ).collect()
    assert (
        len(nearest) == 3 and 1.0001 >= nearest[0].similarity >= nearest[2].similarity
    )


def test_injected_bots_and_shared_accounts_are_flagged(spark, sample_dir):
    # Add three synthetic accounts to the sample: one repeats a track, one plays 24/7, one has six concurrent sessions.
    start_ms = epoch_ms(FIRST_DAY)
    track = {"artist": "A"}
    repeat_plays = [
        {
            **track,
            "user_id": -1,
            "song": "Loop",
            "ts": start_ms + n // 9 * DAY_MS + n * 200_000,
        }
        for n in range(90)
    ]
    nonstop_plays = [
        {**track, "user_id": -2, "song": str(n), "ts": start_ms + n * 240_000}
        for n in range(720)
    ]
    concurrent_plays = [
        {
            "user_id": -3,
            "song": str(n),
            "session_id": n % 6,
            "ts": start_ms + n * 200_000,
        }
        for n in range(36)
    ]
    events_df = read_table(spark, sample_dir, "activity_log").union(
        make_activity_log(spark, *repeat_plays, *nonstop_plays, *concurrent_plays)
    )
    scores_df = unusual.score_listeners(events_df)
    flagged = {
        row.user_id: row.main_signal for row in scores_df.filter("is_unusual").collect()
    }
    assert (flagged[-1], flagged[-3]) == (
        "repeat_share",
        "sessions_per_hour",
    ) and -2 in flagged
    assert len(flagged) <= 3 + 0.03 * scores_df.count()
    assert (
        unusual.exclude_unusual_users(events_df, scores_df)
        .filter("user_id < 0")
        .isEmpty()
    )


def test_scripted_accounts_are_detected_in_held_out_set(spark, large_dir):
    reviews_df = read_table(spark, large_dir, "account_reviews").dropna()
    scores_df = (
        queries.scripted_account_scores(spark, large_dir)
        .filter("held_out")
        .join(reviews_df, "user_id")
    )
    flag_rates = dict(
        scores_df.selectExpr("verdict", "int(probability >= 0.5) AS flag")
        .groupBy("verdict")
        .avg()
        .collect()
    )
    assert flag_rates["machine"] > 0.75 and flag_rates["human"] < 0.03
