"""What the fact and dimension queries return, stated plainly in DuckDB SQL. The tests compare each with its query."""

from __future__ import annotations


def plays_sql(*required: str, source: str = "activity_log") -> str:
    """A subquery for the plays that have the required values."""
    return f"(SELECT * FROM {source} WHERE page = 'NextSong'{''.join(f' AND {name} IS NOT NULL' for name in required)})"


def decimal_sql(value: str, precision: int, scale: int) -> str:
    """A double, read as its shortest decimal text, rounded half up; null on overflow."""
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL({precision}, {scale}))"


def _calendar_columns_sql(time: str, weekday: str) -> str:
    parts = {
        "hour": "hour",
        "day": "day",
        "week": "weekofyear",
        "month": "month",
        "year": "year",
    }
    columns = [
        f"CAST({function}({time}) AS INT) AS {name}" for name, function in parts.items()
    ]
    return ", ".join([*columns, f"CAST({weekday.format(time)} AS INT) AS weekday"])


UTC_TIME = "make_timestamp(ts * 1000)"
UTC_DATE = f"CAST({UTC_TIME} AS DATE)"
UTC_SECOND = "make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000)"
PLAY_HASH = f"md5(session_id || strftime({UTC_SECOND}, '%Y-%m-%d %H:%M:%S'))"
FACT_DETAIL_COLUMNS = (
    "user_id, level, song_id, artist_id, session_id, location, user_agent"
)
TRACK_JOIN_CONDITION = "title = song AND artist_name = artist"

SONG_COLUMNS = (
    f"song_id, title, artist_id, year, {decimal_sql('duration', 10, 4)} AS duration"
)
ARTIST_COLUMNS = f"""artist_id, artist_name AS name, artist_location AS location,
    {decimal_sql("artist_latitude", 10, 2)} AS latitude, {decimal_sql("artist_longitude", 10, 2)} AS longitude"""
_STORED_SONGS_WITH_ARTISTS = "(SELECT s.*, name AS artist_name FROM stored_songs s JOIN stored_artists USING (artist_id))"

SONGPLAYS_CATALOG_JOIN_SQL = f"""
    SELECT arrival_id, record_id, ts AS start_time, {FACT_DETAIL_COLUMNS}
    FROM {plays_sql()} LEFT JOIN song_catalog ON {TRACK_JOIN_CONDITION} AND duration = length"""

SONGPLAYS_LOOKUP_SQL = f"""
    SELECT arrival_id, ts AS start_time, {FACT_DETAIL_COLUMNS}
    FROM {plays_sql()} LEFT JOIN {_STORED_SONGS_WITH_ARTISTS} ON {TRACK_JOIN_CONDITION} AND duration = {decimal_sql("length", 38, 20)}
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY song_id) = 1"""

SONGPLAYS_ROUNDED_LOOKUP_SQL = f"""
    SELECT arrival_id, ts AS start_time, {FACT_DETAIL_COLUMNS}
    FROM {plays_sql()} LEFT JOIN {_STORED_SONGS_WITH_ARTISTS} ON {TRACK_JOIN_CONDITION} AND duration = {decimal_sql("length", 38, 4)}
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY song_id) = 1"""

SONGPLAYS_HASHED_SQL = f"""
    SELECT {PLAY_HASH} AS songplay_id, {UTC_SECOND} AS start_time, {FACT_DETAIL_COLUMNS}
    FROM {plays_sql("ts", "user_id", "session_id")}
    LEFT JOIN song_catalog ON {TRACK_JOIN_CONDITION} AND trunc(duration) = trunc(length)"""

SONGPLAYS_NUMBERED_SQL = f"""
    SELECT row_number() OVER (ORDER BY load_no, arrival_id) AS songplay_id, *
    FROM (SELECT if(log_date < DATE '2025-01-01', 1, 2) AS load_no, arrival_id, ts AS start_time, user_id, session_id
          FROM {plays_sql("ts", "user_id")})"""

FACT_APPEND_SQL = f"SELECT * FROM stored_plays UNION ALL {SONGPLAYS_HASHED_SQL}"

FACT_REMOVE_REPEATS_SQL = "SELECT *, count(*) AS copies FROM stored_plays GROUP BY ALL"

FACT_REMATCH_SONGS_SQL = f"""
    SELECT arrival_id, start_time, first.user_id, coalesce(first.song_id, later.song_id) AS song_id,
           coalesce(first.artist_id, later.artist_id) AS artist_id,
           CASE WHEN first.song_id IS NOT NULL THEN 'stored' WHEN later.song_id IS NOT NULL THEN 'catalog'
                ELSE 'none' END AS matched_in
    FROM ({SONGPLAYS_ROUNDED_LOOKUP_SQL}) first JOIN activity_log USING (arrival_id)
    LEFT JOIN (SELECT * FROM song_catalog WHERE song_id IS NOT NULL) later
      ON {TRACK_JOIN_CONDITION} AND {decimal_sql("duration", 38, 4)} = if(first.song_id IS NULL, {decimal_sql("length", 38, 4)},
          NULL)
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY record_id) = 1"""

DAILY_PLAYS_INCREMENTAL_SQL = f"""
    SELECT {UTC_DATE} AS play_date, artist, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           count(*) FILTER (log_date > {UTC_DATE}) AS late_plays, max(log_date) AS last_log_date
    FROM {plays_sql("ts", "artist")} GROUP BY 1, 2"""

FIND_SONG_SQL = f"""
    SELECT song_id, artist_id FROM {_STORED_SONGS_WITH_ARTISTS}
    WHERE title = 'Lanterns Over Velmora' AND artist_name = 'Tavrith Ensemble' AND duration = 187.3171"""

STAGED_PLAYS_SQL = f"SELECT * FROM {plays_sql()}"
PLAY_USERS_SQL = (
    f"SELECT user_id, first_name, last_name, gender, level FROM {plays_sql()}"
)
CATALOG_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_catalog"
CATALOG_ARTISTS_SQL = """
    SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
           artist_longitude AS longitude
    FROM song_catalog"""

PLAY_TIME_KEYS_SQL = f"""
    SELECT arrival_id, ts, {UTC_TIME} AS played_at, {UTC_SECOND} AS start_time, {PLAY_HASH} AS songplay_id
    FROM {plays_sql()}"""

USERS_DISTINCT_SQL = (
    f"SELECT DISTINCT * FROM ({PLAY_USERS_SQL}) WHERE user_id IS NOT NULL"
)
USERS_DIMENSION_REPLACE_SQL = USERS_DISTINCT_SQL

USERS_CURRENT_SQL = f"""
    SELECT user_id, first(first_name ORDER BY arrival_id) AS first_name,
           first(last_name ORDER BY arrival_id) AS last_name,
           first(gender ORDER BY arrival_id) AS gender, last(level ORDER BY arrival_id) AS level
    FROM {plays_sql("user_id")} GROUP BY user_id"""

USERS_UPSERT_LEVEL_SQL = f"""
    WITH played AS ({USERS_CURRENT_SQL})
    SELECT s.* REPLACE (if(p.user_id IS NULL, s.level, p.level) AS level)
    FROM stored_users s LEFT JOIN played p ON s.user_id = p.user_id
    UNION ALL SELECT * FROM played ANTI JOIN stored_users USING (user_id)"""

USER_LEVEL_HISTORY_SQL = """
    WITH marked AS (
        SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, arrival_id) AS changed
        FROM activity_log WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
    numbered AS (
        SELECT *, CAST(count_if(changed) OVER (PARTITION BY user_id ORDER BY ts, arrival_id) AS INT) AS version
        FROM marked)
    SELECT user_id, version, level, min(ts) AS valid_from,
           lead(min(ts)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
           valid_to IS NULL AS is_current, count(*) AS events
    FROM numbered GROUP BY user_id, version, level"""

SONGS_DISTINCT_SQL = f"""
    SELECT {SONG_COLUMNS} FROM (SELECT DISTINCT * FROM ({CATALOG_SONGS_SQL})) WHERE song_id IS NOT NULL"""
ARTISTS_DISTINCT_SQL = f"""
    SELECT {ARTIST_COLUMNS} FROM (SELECT DISTINCT COLUMNS('artist_') FROM song_catalog) WHERE artist_id IS NOT NULL"""
ARTISTS_DIMENSION_APPEND_SQL = (
    f"SELECT * FROM stored_artists UNION ALL {ARTISTS_DISTINCT_SQL}"
)

SONGS_KEYED_SQL = f"""
    SELECT {SONG_COLUMNS} FROM song_catalog WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY record_id) = 1"""
ARTISTS_KEYED_SQL = f"""
    SELECT {ARTIST_COLUMNS} FROM song_catalog WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY record_id) = 1"""
SONGS_INSERT_IGNORE_SQL = f"""
    SELECT * FROM stored_songs UNION ALL SELECT * FROM ({SONGS_KEYED_SQL}) ANTI JOIN stored_songs USING (song_id)"""
ARTISTS_INSERT_IGNORE_SQL = f"""
    SELECT * FROM stored_artists UNION ALL SELECT * FROM ({ARTISTS_KEYED_SQL}) ANTI JOIN stored_artists
      USING (artist_id)"""

ARTISTS_ADD_MISSING_SQL = f"""
    SELECT * FROM stored_artists UNION ALL
    SELECT * FROM (SELECT artist_id FROM stored_plays UNION SELECT artist_id FROM stored_songs)
    ANTI JOIN stored_artists USING (artist_id) LEFT JOIN ({ARTISTS_KEYED_SQL}) USING (artist_id)
    WHERE artist_id IS NOT NULL"""

TIME_KEYED_SQL = f"SELECT DISTINCT ts AS start_time, {_calendar_columns_sql(UTC_TIME, 'isodow({}) - 1')} FROM {plays_sql('ts')}"
TIME_DISTINCT_SQL = f"""
    SELECT DISTINCT {UTC_SECOND} AS start_time, {_calendar_columns_sql(UTC_SECOND, "dayofweek({})")} FROM {plays_sql("ts")}"""
TIME_FROM_FACT_SQL = f"SELECT start_time, {_calendar_columns_sql('start_time', 'dayofweek({})')} FROM stored_plays"

CATALOG_CONFORM_SQL = f"""
    SELECT * EXCLUDE (given), given > len(list_filter([duration, latitude, longitude], lambda x: x IS NOT NULL))
           AS overflow
    FROM (SELECT record_id, song_id,
                 {decimal_sql("c.duration", 10, 4)} AS duration,
                 {decimal_sql("artist_latitude", 10, 2)} AS latitude,
                 {decimal_sql("artist_longitude", 10, 2)} AS longitude,
                 {decimal_sql("trunc(c.duration)", 18, 0)} AS duration_cut,
                 {decimal_sql("trunc(artist_latitude)", 18, 0)} AS latitude_cut,
                 {decimal_sql("trunc(artist_longitude)", 18, 0)} AS longitude_cut,
                 list_count([c.duration, artist_latitude, artist_longitude]) AS given
          FROM song_catalog c)"""

SONGPLAYS_WIDE_SQL = f"""
    SELECT songplay_id, start_time, p.user_id, p.level, p.song_id, p.artist_id, session_id, p.location, user_agent,
           first_name, last_name, gender, u.level AS current_level, title, s.year AS release_year, duration,
           a.name AS artist_name, a.location AS artist_location, latitude, longitude,
           {_calendar_columns_sql("start_time", "dayofweek({})")}
    FROM stored_plays p LEFT JOIN stored_users u ON u.user_id = p.user_id
    LEFT JOIN stored_songs s ON s.song_id = p.song_id LEFT JOIN stored_artists a ON a.artist_id = p.artist_id"""
