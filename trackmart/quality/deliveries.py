"""Audits of the staged log for late-arriving, duplicate and missing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    min_by,
    unix_date,
    when,
)

from trackmart.functions.text import play_hash
from trackmart.functions.times import utc_date, utc_second
from trackmart.operators.ordering import with_next_row
from trackmart.schemas import EVENT_COLUMNS
from trackmart.star.events import plays


def audit_deliveries(events: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Count total, re-sent, undated and late events per delivery date, and compare volume with a trailing average."""
    days_late = datediff("log_date", utc_date(col("ts")))
    daily_stats = events.groupBy("log_date").agg(
        expr("count(*) AS events"),
        expr("count_if(ts IS NULL) AS undated"),
        count_if(days_late > 0).alias("late"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
    )
    first_deliveries = events.groupBy(*EVENT_COLUMNS).agg(
        min_by("log_date", "arrival_id").alias("log_date")
    )
    new_event_counts = first_deliveries.groupBy("log_date").agg(expr("count(*) AS new"))

    # An unpartitioned window is safe here because the input has only one row per day.
    date_window = Window.orderBy(unix_date("log_date"))
    baseline = (
        F.sum("events").over(date_window.rangeBetween(-baseline_days, -1))
        / baseline_days
    )
    has_history = (
        datediff("log_date", F.min("log_date").over(date_window)) >= baseline_days
    )
    return daily_stats.join(new_event_counts, "log_date", "left").select(
        "log_date",
        "events",
        expr("events - coalesce(new, 0) AS resent"),
        "undated",
        "late",
        "max_days_late",
        when(has_history, col("events") / baseline).alias("volume_ratio"),
    )


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of item numbers missing between 0 and each session's maximum, which indicate lost events."""
    numbered_df = events.filter("session_id IS NOT NULL AND item_in_session >= 0")
    # In descending order, the next row holds the next lower item number, and is null for the lowest item.
    items = numbered_df.selectExpr(
        "session_id", "item_in_session AS item", "-item_in_session AS downwards"
    ).distinct()
    return (
        with_next_row(items, ["session_id"], "downwards", ["item"])
        .selectExpr(
            "session_id",
            "coalesce(next.item + 1, 0) AS first_missing",
            "item - 1 AS last_missing",
        )
        .filter("first_missing <= last_missing")
        .withColumn("missing", expr("last_missing - first_missing + 1"))
    )


def find_id_collisions(events: DataFrame) -> DataFrame:
    """Return hashed fact IDs that multiple plays would share. `distinct_plays` is 1 if an event was only re-sent."""
    play_counts = (
        plays(events, "session_id", "ts")
        .groupBy(
            "session_id", "ts", "user_id", "item_in_session", "artist", "song", "length"
        )
        .count()
    )
    id_counts = play_counts.groupBy(
        "session_id", utc_second(col("ts")).alias("start_time")
    ).agg(expr("sum(count) AS plays"), expr("count(*) AS distinct_plays"))
    songplay_id = play_hash(col("session_id"), col("start_time"))
    return id_counts.filter("plays >= 2").select(songplay_id.alias("songplay_id"), "*")
