"""Queries that train and apply each model on a data directory. Model artifacts are written to scratch storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trackmart.functions.times import epoch_ms
from trackmart.ml import churn, recommend, scripted, segments, unusual, vectors
from trackmart.sources.dataset import read_table
from trackmart.storage import Warehouse, materialize, scratch_folder, scratch_table


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 6)
) -> DataFrame:
    """Recommend ten unplayed tracks to each listener, based on plays before the cutoff."""
    model = Warehouse(spark, scratch_folder(spark, "taste_model"))
    recommend.train(
        read_table(spark, data_dir, "activity_log").filter(f"ts < {epoch_ms(cutoff)}"),
        model,
    )
    return scratch_table(
        spark, recommend.RECOMMENDATIONS, recommend.recommend(model)
    ).read()


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 30)
) -> DataFrame:
    """Return each listener's churn probability and actual outcome for the 14 days from the cutoff."""
    events = read_table(spark, data_dir, "activity_log")
    model_folder = scratch_folder(spark, "churn_model")
    users = materialize(
        churn.label_users(churn.build_user_features(events, cutoff), events, cutoff)
    )
    churn.train(users, model_folder)
    scored = churn.score(users, model_folder)
    churn.record_evaluation(scored, cutoff, scratch_table(spark, churn.EVALUATIONS))
    return scored.select("user_id", "held_out", "churned", "probability")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's shares of night, morning, afternoon and evening plays, and the resulting segment."""
    shares = materialize(
        segments.compute_day_part_shares(read_table(spark, data_dir, "activity_log"))
    )
    centroids_table = scratch_table(spark, segments.SEGMENT_CENTROIDS)
    segments.fit_centroids(shares, centroids_table)
    return segments.assign_segments(shares, centroids_table.read())


def song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unit-length embedding for each track. Tracks played close together have similar embeddings."""
    track_vectors = vectors.train_track_vectors(
        read_table(spark, data_dir, "activity_log")
    )
    return scratch_table(spark, vectors.TRACK_VECTORS, track_vectors).read()


def unusual_listener_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's anomaly score for automated or shared listening, with the underlying signals."""
    return unusual.score_listeners(read_table(spark, data_dir, "activity_log"))


def scripted_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audited account's probability of being a bot. A quarter of them are `held_out` from training."""
    accounts = scripted.build_account_features(read_table(spark, data_dir, "audit_log"))
    accounts = materialize(
        accounts.selectExpr("*", "pmod(xxhash64(user_id), 4) = 0 AS held_out")
    )
    model = scripted.train(
        accounts.filter("NOT held_out"), read_table(spark, data_dir, "account_reviews")
    )
    return scripted.score(accounts, model)
