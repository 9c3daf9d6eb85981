"""DuckDB reference queries over the full input. Tests compare their output with the streaming jobs' final results."""

from __future__ import annotations

from trackmart.sources.sql import LOG_RECORDS
from trackmart.star.sql import (
    FACT_DETAIL_COLUMNS,
    TRACK_JOIN_CONDITION,
    UTC_TIME,
    plays_sql,
)

STREAM_LOG_INGEST_SQL = f"""
    SELECT file_path, count(*) FILTER (fits) AS staged, count(*) FILTER (NOT fits) AS rejected,
           count(*) FILTER (fits AND page = 'NextSong') AS plays, min(ts) FILTER (fits) AS min_ts,
           max(ts) FILTER (fits) AS max_ts
    FROM (SELECT *, len(problems) = 0 AS fits FROM ({LOG_RECORDS})) GROUP BY 1"""

STREAM_SONGPLAYS_SQL = f"""
    SELECT arrival_id, {UTC_TIME} AS start_time, {FACT_DETAIL_COLUMNS}
    FROM {plays_sql("ts", "user_id")} LEFT JOIN (FROM song_catalog WHERE song_id IS NOT NULL) ON {TRACK_JOIN_CONDITION}
      AND duration = length
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY record_id) = 1"""

STREAM_DROP_RESENT_SQL = (
    "SELECT DISTINCT * EXCLUDE (arrival_id, log_date) FROM activity_log"
)

STREAM_USERS_UPSERT_SQL = f"""
    SELECT user_id, first(first_name ORDER BY played, ts, arrival_id) AS first_name,
           first(last_name ORDER BY played, ts, arrival_id) AS last_name,
           first(gender ORDER BY played, ts, arrival_id) AS gender,
           last(level ORDER BY played, ts, arrival_id) AS level, max(ts) AS level_ts
    FROM (SELECT *, false AS played FROM stored_users UNION ALL BY NAME SELECT *, true AS played
          FROM {plays_sql("user_id", "ts")})
    GROUP BY 1"""

STREAM_SONG_LISTENERS_SQL = """
    SELECT song, user_id, first_name, last_name, arrival_id FROM activity_log
    WHERE artist != '' AND song IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song, user_id ORDER BY arrival_id DESC) = 1"""

STREAM_HOURLY_PLAYS_SQL = f"""
    SELECT date_trunc('hour', {UTC_TIME}) AS hour_start, coalesce(level, 'unknown') AS level, count(*) AS plays,
           count(DISTINCT user_id) AS listeners, coalesce(sum(length), 0) AS seconds
    FROM {plays_sql("ts")} GROUP BY 1, 2"""

STREAM_TRENDING_SONGS_SQL = f"""
    SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist,
           song) AS INT) AS position,
           artist, song, count(*) AS plays
    FROM (SELECT artist, song,
                 time_bucket(INTERVAL 6 HOURS, {UTC_TIME}) - to_hours(unnest([0, 6, 12, 18])) AS window_start
          FROM {plays_sql("ts", "artist", "song")})
    GROUP BY window_start, artist, song QUALIFY position <= 5"""

STREAM_UPGRADE_ATTRIBUTION_SQL = """
    WITH steps AS (SELECT DISTINCT user_id, ts, page FROM activity_log WHERE user_id IS NOT NULL AND ts IS NOT NULL)
    SELECT s.user_id, s.ts AS submit_ts, count(v.ts) AS views, max(v.ts) AS last_view_ts
    FROM (FROM steps WHERE page = 'Submit Upgrade') s
    LEFT JOIN (FROM steps WHERE page = 'Upgrade') v ON v.user_id = s.user_id AND v.ts BETWEEN s.ts - 1800000 AND s.ts
    GROUP BY 1, 2"""

STREAM_LISTENING_SPELLS_SQL = """
    SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays
    FROM (SELECT *, count(*) FILTER (silence > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS spell
          FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS silence
                FROM activity_log WHERE user_id IS NOT NULL AND ts IS NOT NULL))
    GROUP BY user_id, spell"""
