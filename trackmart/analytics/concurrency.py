"""Concurrency metrics, computed with a sweep line over interval starts and ends to avoid a self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trackmart.functions.times import HOUR_MS, utc_hour
from trackmart.operators.ordering import with_running_totals
from trackmart.star.events import SESSION, plays

# Exceeds the entire date range, but does not overflow when added to an epoch timestamp in milliseconds.
_MAX_PLAY_SECONDS = 10**15


def hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return the number of plays started in each hour and the peak concurrency at any of those start times."""
    deduplicated = (
        plays(events, "ts")
        .filter("length >= 1")
        .groupBy(*SESSION, "ts")
        .agg(F.max("length").alias("length"))
    )
    end_ts_expr = f"ts + 1000 * bigint(least(length, {_MAX_PLAY_SECONDS}))"
    deltas = (
        deduplicated.selectExpr(
            f"stack(2, ts, 1, {end_ts_expr}, -1) AS (instant, change)"
        )
        .groupBy("instant")
        .agg(expr("count_if(change = 1) AS started"), expr("sum(change) AS change"))
    )
    cumulative = with_running_totals(
        deltas, [], "instant", {"running": "change"}, HOUR_MS
    ).filter("started > 0")
    return cumulative.groupBy(utc_hour(col("instant")).alias("hour_start")).agg(
        expr("sum(started) AS started"),
        expr("max(running) AS peak"),
        expr("min(struct(-running, instant)).instant AS peak_ts"),
    )


def find_overlapping_sessions(events: DataFrame) -> DataFrame:
    """Return users with overlapping sessions, with overlapping session and pair counts and peak concurrency."""
    spans = (
        plays(events, *SESSION, "ts")
        .groupBy(*SESSION)
        .agg(expr("min(ts) AS first"), expr("max(ts) AS last"))
    )
    deltas = (
        spans.selectExpr(
            "user_id", "stack(2, first, 1, 0, last, 0, 1) AS (instant, opens, closes)"
        )
        .groupBy("user_id", "instant")
        .agg(expr("sum(opens) AS opens"), expr("sum(closes) AS closes"))
    )
    cumulative = with_running_totals(
        deltas, ["user_id"], "instant", {"opened": "opens", "closed": "closes"}, HOUR_MS
    )
    # A segment runs from one session start to the next. A session has no overlap if it is the only one open in its
    # segment and also ends there.
    segments = (
        cumulative.withColumn("open", expr("opened - closed + closes"))
        .groupBy("user_id", "opened")
        .agg(
            expr("max(open) AS peak"),
            expr("max(open) = 1 AND sum(closes) = 1 AS alone"),
            expr("sum(opens * (open - opens) + opens * (opens - 1) DIV 2) AS pairs"),
        )
    )
    per_user = segments.groupBy("user_id").agg(
        expr("max(opened) AS sessions"),
        expr("max(opened) - count_if(alone) AS overlapping_sessions"),
        expr("sum(pairs) AS overlapping_pairs"),
        expr("max(peak) AS peak_sessions"),
    )
    return per_user.filter("overlapping_pairs > 0")
