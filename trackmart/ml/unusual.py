"""Anomaly detection for automated or shared accounts, so that they can be excluded from charts.

There are no labels, so each signal is converted to a robust z-score: the distance above the population median, divided
by the typical spread. Medians and percentiles are used because the outliers being detected do not skew them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from trackmart.functions.numbers import floor_to_multiple
from trackmart.functions.times import DAY_MS, HOUR_MS
from trackmart.operators.joins import lookup_join
from trackmart.star.events import SESSION, TRACK_KEY, plays
from trackmart.storage import materialize_measured


class _SignalSpec(NamedTuple):
    """A signal's scaling expression, and the minimum spread to use when the population has little variance."""

    scaled: str
    min_spread: float


SIGNALS = {
    "plays_per_day": _SignalSpec("ln(plays_per_day)", 0.5),
    "peak_hour_plays": _SignalSpec("ln(peak_hour_plays)", 0.3),
    "peak_day_hours": _SignalSpec("ln(peak_day_hours)", 0.3),
    "sessions_per_hour": _SignalSpec("ln(sessions_per_hour)", 0.15),
    "repeat_share": _SignalSpec("repeat_share", 0.1),
}
# For normally distributed values, the 90th percentile lies this many standard deviations above the median.
_P90_Z_SCORE = 1.2816
# Added to the denominator of the repeat share, so that playing one song twice is not flagged.
_SMOOTHING_PLAYS = 20


def score_listeners(events: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each user's signals, combined anomaly `score`, `main_signal` and `is_unusual` flag."""
    percentiles = {
        name: percentile_approx(expr(signal.scaled), [0.5, 0.9])
        for name, signal in SIGNALS.items()
    }
    users, population_stats = materialize_measured(
        _compute_signals(events), **percentiles
    )
    z_scores = {}
    for name, signal in SIGNALS.items():
        median, p90 = population_stats[name] or (0.0, 0.0)
        spread = max((p90 - median) / _P90_Z_SCORE, signal.min_spread)
        z_scores[name] = f"greatest(({signal.scaled} - {median!r}D) / {spread!r}D, 0)"
    score = f"sqrt({' + '.join(f'pow({value}, 2)' for value in z_scores.values())})"
    signal_structs = ", ".join(
        f"named_struct('excess', {value}, 'name', '{name}')"
        for name, value in z_scores.items()
    )
    return users.selectExpr(
        "*",
        f"{score} AS score",
        f"if({score} > 0, greatest({signal_structs}).name, NULL) AS main_signal",
        f"{score} >= {threshold} AS is_unusual",
    )


def exclude_unusual_users(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out events from accounts flagged as unusual. The result can be used as input to any chart."""
    return lookup_join(
        events, scores.filter("is_unusual").select("user_id"), ["user_id"], "left_anti"
    )


def _compute_signals(events: DataFrame) -> DataFrame:
    play_events = (
        plays(events, "user_id", "ts").select(*SESSION, "ts", *TRACK_KEY).distinct()
    )
    hourly_stats = play_events.groupBy(
        "user_id", floor_to_multiple(col("ts"), HOUR_MS).alias("hour")
    ).agg(
        expr("count(*) AS plays"),
        expr("greatest(count(DISTINCT session_id), 1) AS sessions"),
    )
    daily_stats = hourly_stats.groupBy(
        "user_id", floor_to_multiple(col("hour"), DAY_MS)
    ).agg(
        expr("sum(plays) AS plays"),
        expr("max(plays) AS peak_hour_plays"),
        expr("count(*) AS hours"),
        expr("sum(sessions) AS sessions"),
    )
    user_stats = daily_stats.groupBy("user_id").agg(
        expr("sum(plays) AS plays"),
        expr("avg(plays) AS plays_per_day"),
        expr("max(peak_hour_plays) AS peak_hour_plays"),
        expr("max(hours) AS peak_day_hours"),
        expr("sum(sessions) / sum(hours) AS sessions_per_hour"),
    )
    per_track = (
        play_events.filter("song IS NOT NULL").groupBy("user_id", *TRACK_KEY).count()
    )
    repeats = per_track.groupBy("user_id").agg(expr("max(count) - 1 AS repeats"))
    repeat_share = expr(f"coalesce(repeats, 0) / (plays + {_SMOOTHING_PLAYS})")
    return (
        user_stats.join(repeats, "user_id", "left")
        .withColumn("repeat_share", repeat_share)
        .drop("repeats")
    )
