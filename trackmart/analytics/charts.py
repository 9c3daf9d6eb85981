"""Top-N charts and dimensional breakdowns of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, hour, weekday

from trackmart.functions.times import utc_date, utc_time, week_start
from trackmart.operators.joins import lookup_join
from trackmart.operators.ordering import top_per_group
from trackmart.star.events import SESSION, TRACK_KEY, plays
from trackmart.storage import materialize


def daily_chart(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most played tracks for each event date, after deduplicating redelivered plays."""
    deduplicated = (
        plays(events, "ts", *TRACK_KEY).select(*SESSION, "ts", *TRACK_KEY).distinct()
    )
    per_track = deduplicated.groupBy(
        utc_date(col("ts")).alias("play_date"), *TRACK_KEY
    ).agg(expr("count(*) AS plays"), expr("count(DISTINCT user_id) AS listeners"))
    chart = top_per_group(per_track, ["play_date"], [desc("plays"), *TRACK_KEY], top_n)
    return chart.select("play_date", "position", *TRACK_KEY, "plays", "listeners")


def weekly_chart(facts: DataFrame, artists: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's most played artists, with their share of plays and their rank in the previous week."""
    week = week_start(col("start_time").cast("date")).alias("week_start")
    weekly_counts = materialize(
        facts.filter("artist_id IS NOT NULL")
        .groupBy(week, "artist_id")
        .agg(
            expr("count(DISTINCT songplay_id) AS plays"),
            expr("count(DISTINCT user_id) AS listeners"),
        )
    )
    chart = top_per_group(
        weekly_counts, ["week_start"], [desc("plays"), "artist_id"], top_n
    )

    # The previous rank may be far outside the top N. Counting higher-ranked artists avoids sorting the whole week.
    # Each broadcast DataFrame has at most `top_n` rows per week.
    prev_counts = weekly_counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "artist_id", "plays"
    )
    chart_prev_counts = prev_counts.join(
        broadcast(chart), ["week_start", "artist_id"], "left_semi"
    )
    prev_positions = (
        prev_counts.toDF("week_start", "rival_id", "rival_plays")
        .join(broadcast(chart_prev_counts), "week_start")
        .filter("rival_plays > plays OR rival_plays = plays AND rival_id <= artist_id")
        .groupBy("week_start", "artist_id")
        .agg(expr("int(count(*)) AS previous_position"))
    )
    return (
        chart.join(
            weekly_counts.groupBy("week_start").agg(expr("sum(plays) AS all_plays")),
            "week_start",
        )
        .join(prev_positions, ["week_start", "artist_id"], "left")
        .join(artists.select("artist_id", "name"), "artist_id", "left")
        .withColumn("share", expr("plays / all_plays"))
        .select(
            "week_start",
            "position",
            "artist_id",
            "name",
            "plays",
            "listeners",
            "previous_position",
            "share",
        )
    )


def calendar_cube(events: DataFrame) -> DataFrame:
    """Cube plays and listeners by weekday, hour and level; `rolled_up` is the `grouping_id` bitmask."""
    event_time = utc_time(col("ts"))
    play_events = plays(events, "ts").withColumns(
        {"weekday": weekday(event_time), "hour": hour(event_time)}
    )
    dimensions = ("weekday", "hour", "level")
    # Pre-aggregate per user, since the cube expands every input row into eight grouping sets.
    per_user = play_events.groupBy(*dimensions, "user_id").count()
    cube = per_user.cube(*dimensions).agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr("sum(count) AS plays"),
        expr("count(DISTINCT user_id) AS listeners"),
    )
    return cube.select("rolled_up", *dimensions, "plays", "listeners")


def release_decades(facts: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and listening time by release decade (0 if unknown), gender and level."""
    play_counts = facts.distinct().groupBy("user_id", "song_id", "level").count()
    enriched = lookup_join(
        play_counts, songs.select("song_id", "year", "duration"), ["song_id"]
    )
    per_user = enriched.groupBy(
        expr("if(year > 0, year - year % 10, 0) AS decade"), "level", "user_id"
    ).agg(expr("sum(count) AS plays"), expr("sum(count * duration) AS seconds"))
    return (
        per_user.join(users.select("user_id", "gender"), "user_id", "left")
        .fillna("unknown", ["gender", "level"])
        .groupBy("decade", "gender", "level")
        .agg(
            expr("sum(plays) AS plays"),
            expr("count(DISTINCT user_id) AS listeners"),
            expr("CAST(coalesce(sum(seconds), 0) AS decimal(20, 4)) AS seconds"),
        )
    )


def local_favourites(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each location's top artists by distinct listeners, with the share of its listeners they reach."""
    valid_plays = plays(events, "user_id").filter("location != '' AND artist != ''")
    per_artist = valid_plays.groupBy("location", "artist").agg(
        expr("count(DISTINCT user_id) AS listeners")
    )
    per_location = valid_plays.groupBy("location").agg(
        expr("count(DISTINCT user_id) AS users")
    )
    return (
        top_per_group(per_artist, ["location"], [desc("listeners"), "artist"], top_n)
        .join(per_location, "location")
        .selectExpr(
            "location", "position", "artist", "listeners", "listeners / users AS reach"
        )
    )
