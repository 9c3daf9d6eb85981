"""Audience metrics: listening profiles, active users, cohort retention and conversion funnels.

Window functions run over each user's distinct days or weeks, so partition size is bounded by the date range
regardless of the user's play count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    least,
    lit,
    row_number,
)

from trackmart.functions.times import utc_date, week_start
from trackmart.operators.joins import lookup_join
from trackmart.star.events import (
    IS_PLAY,
    SUBMIT_UPGRADE_PAGE,
    TRACK_KEY,
    UPGRADE_PAGE,
    plays,
)
from trackmart.storage import materialize

UPGRADE_STEPS = {
    "free_play_ts": f"{IS_PLAY} AND level = 'free'",
    "view_ts": f"page = '{UPGRADE_PAGE}'",
    "submit_ts": f"page = '{SUBMIT_UPGRADE_PAGE}'",
    "paid_play_ts": f"{IS_PLAY} AND level = 'paid'",
}


def _active_days(play_events: DataFrame) -> DataFrame:
    return play_events.select("user_id", utc_date(col("ts")).alias("day")).distinct()


def listening_profiles(events: DataFrame) -> DataFrame:
    """Return each user's play count, distinct tracks, active days, longest daily streak and top artist."""
    play_events = plays(events, "user_id", "ts", *TRACK_KEY)
    per_artist = (
        play_events.groupBy("user_id", *TRACK_KEY)
        .agg(expr("count(DISTINCT ts) AS plays"))
        .groupBy("user_id", "artist")
        .agg(expr("sum(plays) AS plays"), expr("count(*) AS tracks"))
    )
    play_stats = per_artist.groupBy("user_id").agg(
        expr("min(struct(-plays, artist)).artist AS top_artist"),
        expr("max(plays) AS top_artist_plays"),
        expr("sum(plays) AS plays"),
        expr("sum(tracks) AS tracks"),
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = date_sub(
        "day", row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    streaks = (
        _active_days(play_events)
        .withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .count()
    )
    activity_stats = streaks.groupBy("user_id").agg(
        expr("int(sum(count)) AS active_days"),
        expr("int(max(count)) AS longest_streak"),
    )
    return play_stats.join(activity_stats, "user_id").select(
        "user_id",
        "plays",
        "tracks",
        "active_days",
        "longest_streak",
        "top_artist",
        "top_artist_plays",
    )


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return the exact number of distinct listeners in each trailing window, for every calendar day.

    Each active day is carried forward only until the user's next one, so no user is counted twice and the counts are
    additive.
    """
    max_days = max(window_days)
    gap_days = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    user_days = _active_days(plays(events, "user_id", "ts")).withColumn(
        "stands_for", least(gap_days, lit(max_days))
    )
    user_counts = materialize(user_days.groupBy("day", "stands_for").count())
    exploded = user_counts.selectExpr(
        "*", "explode(sequence(0, stands_for - 1)) AS age"
    )
    per_day = exploded.groupBy(date_add("day", "age").alias("play_date")).agg(
        *(
            expr(f"sum(if(age < {days}, count, 0)) AS users_{days}d")
            for days in window_days
        )
    )
    date_spine = user_counts.selectExpr(
        "explode(sequence(min(day), max(day))) AS play_date"
    )
    return date_spine.join(per_day, "play_date", "left").fillna(0)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return weekly active users and retention for each cohort, defined by the week of a user's first play."""
    weeks = (
        plays(events, "user_id", "ts")
        .select("user_id", week_start(utc_date(col("ts"))).alias("week"))
        .distinct()
    )
    with_cohort = weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    active_counts = materialize(
        with_cohort.groupBy("cohort_week", "week").agg(expr("count(*) AS active_users"))
    )
    cohorts = active_counts.filter("week = cohort_week").withColumn(
        "last_week", active_counts.agg(F.max("week")).scalar()
    )
    week_spine = cohorts.selectExpr(
        "cohort_week",
        "active_users AS cohort_users",
        "posexplode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS (week_offset, week)",
    )
    return (
        week_spine.join(active_counts, ["cohort_week", "week"], "left")
        .fillna(0)
        .select("cohort_week", "week_offset", "cohort_users", "active_users")
        .withColumn("retention", expr("active_users / cohort_users"))
    )


def funnel(events: DataFrame, steps: dict[str, str]) -> DataFrame:
    """Return each user's first timestamp for every funnel step, and the number of steps reached.

    `steps` maps each output column to a SQL predicate on an event. An event only counts toward a step if it occurs at
    or after the previous step.
    """
    valid_events = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    (prev_step, condition), *remaining_steps = steps.items()
    progress = (
        valid_events.filter(condition)
        .groupBy("user_id")
        .agg(F.min("ts").alias(prev_step))
    )
    for step, condition in remaining_steps:
        progress = materialize(progress)
        # Events may be heavily skewed toward one user, so keep them on the splittable side of an inner join.
        eligible = progress.filter(f"{prev_step} IS NOT NULL").select(
            "user_id", prev_step
        )
        step_events = lookup_join(
            valid_events.filter(condition), eligible, ["user_id"], "inner"
        ).filter(f"ts >= {prev_step}")
        progress = progress.join(
            step_events.groupBy("user_id").agg(F.min("ts").alias(step)),
            "user_id",
            "left",
        )
        prev_step = step
    return progress.withColumn(
        "stage", expr(" + ".join(f"int({step} IS NOT NULL)" for step in steps))
    )
