"""What the whole loads return, stated plainly in DuckDB SQL. The tests compare each query with its statement."""

from __future__ import annotations

from trackmart.schemas import CSV_FIELDS, LOG_FIELDS, SONG_FIELDS, Field
from trackmart.sources.sql import (
    FIRST_SONG_RECORDS_SQL,
    LOG_RECORDS,
    STAGE_LOG_FILES_SQL,
    STAGE_SONG_FILES_SQL,
    csv_records_sql,
    valid_records_sql,
)
from trackmart.star.sql import (
    FACT_DETAIL_COLUMNS,
    PLAY_HASH,
    TRACK_JOIN_CONDITION,
    UTC_SECOND,
    decimal_sql,
    plays_sql,
)

_NUMBERED_PLAYS = f"""
    SELECT row_number() OVER (ORDER BY file_path, line_no) AS songplay_id, *
    FROM {plays_sql("ts", "user_id", source=f"({STAGE_LOG_FILES_SQL})")}"""

KEYED_STAR_LOAD_SQL = f"""
    WITH records AS MATERIALIZED ({FIRST_SONG_RECORDS_SQL}),
    songs AS (SELECT song_id, title, artist_id, {decimal_sql("duration", 10, 4)} AS duration FROM records
              WHERE song_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1),
    artists AS (SELECT artist_id, artist_name FROM records
                QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path) = 1)
    SELECT songplay_id, ts AS start_time, {FACT_DETAIL_COLUMNS}
    FROM ({_NUMBERED_PLAYS})
    LEFT JOIN (SELECT * FROM songs JOIN artists USING (artist_id))
      ON {TRACK_JOIN_CONDITION} AND duration = {decimal_sql("length", 38, 20)}
    QUALIFY row_number() OVER (PARTITION BY songplay_id ORDER BY song_id) = 1"""

KEYED_STAR_RESUME_SQL = f"""
    SELECT user_id, first(first_name ORDER BY songplay_id) AS first_name,
           first(last_name ORDER BY songplay_id) AS last_name,
           first(gender ORDER BY songplay_id) AS gender, last(level ORDER BY songplay_id) AS level,
           count(*) AS plays, min(songplay_id) AS first_songplay_id, max(songplay_id) AS last_songplay_id
    FROM ({_NUMBERED_PLAYS}) GROUP BY user_id"""

# The staged load leaves the order of its ids open, so this states all of its result but them.
STAGED_SONGPLAYS_WITHOUT_IDS_SQL = f"""
    SELECT ts AS start_time, {FACT_DETAIL_COLUMNS}
    FROM {plays_sql("ts", "user_id", source=f"({STAGE_LOG_FILES_SQL})")}
    LEFT JOIN ({STAGE_SONG_FILES_SQL}) ON {TRACK_JOIN_CONDITION} AND duration = length"""


def text_length_filter_sql(fields: tuple[Field, ...]) -> str:
    """A condition for the records whose text fields all fit the warehouse."""
    return " AND ".join(
        f"coalesce(strlen({field.column}), 0) <= 256"
        for field in fields
        if field.type == "string"
    )


def _join_run_dates_sql(records: str, first: str, last: str) -> str:
    return f"""({records}) e
        JOIN (SELECT CAST(day AS DATE) AS ds FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(day))
          ON starts_with(file_path, strftime(ds, 'log_data/%Y/%m/%Y-%m-%d-events'))"""


def _dated_events_sql(first: str, last: str) -> str:
    return f"""
        SELECT ds, e.* REPLACE (trunc(length) AS length, trunc(registration) AS registration)
        FROM {_join_run_dates_sql(STAGE_LOG_FILES_SQL, first, last)} WHERE {text_length_filter_sql(LOG_FIELDS)}"""


def _dated_tables_sql(first: str, last: str) -> str:
    return f"""
        WITH staging_events AS MATERIALIZED ({_dated_events_sql(first, last)}),
        staging_songs AS MATERIALIZED (
            SELECT * REPLACE (trunc(duration) AS duration, trunc(artist_latitude) AS artist_latitude,
                              trunc(artist_longitude) AS artist_longitude)
            FROM ({STAGE_SONG_FILES_SQL}) WHERE {text_length_filter_sql(SONG_FIELDS)}),
        plays AS {plays_sql("ts", "user_id", "session_id", source="staging_events")},
        songplays AS (SELECT ds, {PLAY_HASH} AS songplay_id, {UTC_SECOND} AS start_time, {FACT_DETAIL_COLUMNS}
                      FROM plays LEFT JOIN staging_songs ON {TRACK_JOIN_CONDITION} AND duration = length)"""


STAGE_DATED_LOGS_SQL = _dated_events_sql("2024-12-02", "2025-01-12")
DATED_STAR_RUN_SQL = (
    f"{_dated_tables_sql('2024-12-31', '2024-12-31')} SELECT * FROM songplays"
)
DATED_STAR_BACKFILL_SQL = (
    f"{_dated_tables_sql('2024-12-02', '2025-01-12')} SELECT * FROM songplays"
)

SCHEDULED_SQL_LOADS_SQL = f"""{_dated_tables_sql("2024-12-02", "2025-01-12")}
    SELECT 'users' AS table_name, user_id, first_name, last_name, gender, level
    FROM staging_events JOIN (VALUES (DATE '2024-12-22'), (DATE '2025-01-12')) runs(through) ON ds <= through
    WHERE user_id IS NOT NULL GROUP BY through, user_id, first_name, last_name, gender, level
    UNION ALL BY NAME
    SELECT 'user_plays' AS table_name, user_id, level, count(*) AS plays FROM songplays GROUP BY user_id, level"""

DATED_LOAD_ACCOUNTS_SQL = f"""{_dated_tables_sql("2024-12-02", "2025-01-12")}
    SELECT ds, records - staged AS rejected_records, staged - staged_plays AS other_events, staged_plays,
           staged_plays - complete AS incomplete_plays, fact_rows, fact_rows - complete AS extra_fact_rows
    FROM (SELECT *, (SELECT count(*) FROM staging_events WHERE ds = d.ds) AS staged,
                 (SELECT count(*) FROM staging_events WHERE ds = d.ds AND page = 'NextSong') AS staged_plays,
                 (SELECT count(*) FROM plays WHERE ds = d.ds) AS complete,
                 (SELECT count(*) FROM songplays WHERE ds = d.ds) AS fact_rows
          FROM (SELECT ds, count(*) AS records FROM {_join_run_dates_sql(LOG_RECORDS, "2024-12-02", "2025-01-12")}
                GROUP BY ds) d)"""

DATED_STAR_RETRY_SQL = f"""{_dated_tables_sql("2024-12-30", "2024-12-31")}
    SELECT 'staging_events' AS table_name, count(*) AS row_count FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
    UNION ALL SELECT 'songplays', count(*) FROM songplays
    UNION ALL SELECT 'time', count(*) FROM songplays
    UNION ALL SELECT 'users', count(DISTINCT (user_id, first_name, last_name, gender, level)) FROM plays
    UNION ALL SELECT 'songs', count(DISTINCT (song_id, title, artist_id, year, duration))
              FROM staging_songs WHERE song_id IS NOT NULL
    UNION ALL SELECT 'artists',
    count(DISTINCT (artist_id, artist_name, artist_location, artist_latitude, artist_longitude))
              FROM staging_songs WHERE artist_id IS NOT NULL"""

_CSV_STRING_RECORDS_SQL = valid_records_sql(
    csv_records_sql(
        [Field(field.source, field.source, "string") for field in CSV_FIELDS]
    )
)
COMPACT_EVENTS_SQL = f"""
    SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
    FROM ({_CSV_STRING_RECORDS_SQL}) WHERE artist != ''"""

COMPACT_CSV_EXPORT_SQL = f"""
    SELECT array_to_string(list_transform([*COLUMNS(*)], lambda text: '"' || replace(text, '"', '""') || '"'),
           ',') AS line
    FROM ({COMPACT_EVENTS_SQL})"""

_UNVALIDATED_FIELDS = ("registration", "status", "ts")
_CSV_TYPED_RECORDS_SQL = csv_records_sql(
    [
        field._replace(type="string") if field.source in _UNVALIDATED_FIELDS else field
        for field in CSV_FIELDS
    ]
)
TYPED_COMPACT_EVENTS_SQL = f"""
    SELECT * EXCLUDE (auth, method, page, registration, status, ts) FROM ({valid_records_sql(_CSV_TYPED_RECORDS_SQL)})
    WHERE artist != '' AND user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
      AND length IS NOT NULL"""


def _last_per_key_sql(key: str, values: str) -> str:
    return f"""(SELECT {key}, {values} FROM heard
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_path DESC, line_no DESC) = 1)"""


_SERVING_TABLES_SQL = f"""
    WITH heard AS MATERIALIZED ({TYPED_COMPACT_EVENTS_SQL}),
    session_item_hist AS
        {_last_per_key_sql("session_id, item_in_session", "user_id, artist, song, CAST(length AS FLOAT) AS length")},
    user_session_hist AS {_last_per_key_sql("user_id, session_id, item_in_session", "artist, song, first_name, last_name")},
    song_title AS {_last_per_key_sql("song, user_id", "first_name, last_name")}"""

SERVING_TABLES_LOAD_SQL = f"""{_SERVING_TABLES_SQL}
    SELECT table_name, user_id, session_id, item_in_session, artist, song, length, first_name, last_name
    FROM (SELECT 'session_item_hist' AS table_name, * FROM session_item_hist
          UNION ALL BY NAME SELECT 'user_session_hist' AS table_name, * FROM user_session_hist
          UNION ALL BY NAME SELECT 'song_title' AS table_name, * FROM song_title)"""

SESSION_ITEM_LOOKUP_SQL = f"""{_SERVING_TABLES_SQL}
    SELECT artist, song, length FROM session_item_hist WHERE session_id = 338 AND item_in_session = 4"""

USER_SESSION_PLAYLIST_SQL = f"""{_SERVING_TABLES_SQL}
    SELECT item_in_session, artist, song, first_name, last_name FROM user_session_hist
    WHERE user_id = 10 AND session_id = 182 ORDER BY item_in_session"""

SONG_LISTENERS_SQL = f"""{_SERVING_TABLES_SQL}
    SELECT user_id, first_name, last_name FROM song_title WHERE song = 'Lanterns Over Velmora' ORDER BY user_id"""

SESSION_ITEMS_UPSERT_SQL = """
    SELECT session_id, item_in_session, user_id, artist, song, CAST(length AS FLOAT) AS length
    FROM activity_log
    WHERE artist != '' AND user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
      AND length IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_id, item_in_session
        ORDER BY log_date >= DATE '2024-12-30' DESC, log_date >= DATE '2024-12-16' DESC, arrival_id DESC)"""
