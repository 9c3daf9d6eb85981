"""DuckDB reference SQL for the quality reports. The tests compare each query's output against its reference."""

from __future__ import annotations

from trackmart.schemas import EVENT_COLUMNS, LOG_FIELDS
from trackmart.sources import sql as files
from trackmart.sources.dataset import TYPED_TABLES
from trackmart.star.sql import (
    ARTIST_COLUMNS,
    PLAY_HASH,
    TRACK_JOIN_CONDITION,
    SONG_COLUMNS,
    UTC_DATE,
    UTC_SECOND,
    decimal_sql,
    plays_sql,
)


def normalize_text_sql(expr: str) -> str:
    """Return SQL that lowercases a string, trims it and collapses repeated spaces."""
    return f"regexp_replace(trim(lower({expr}), ' '), ' +', ' ', 'g')"


_UNION_ALL = "\nUNION ALL ".join
_COLUMNS = [
    (table, column) for table, spec in TYPED_TABLES.items() for column in spec.columns
]

FILE_MANIFEST_SQL = rf"""
    SELECT source, file_path, source = 'csv' OR ends_with(file_path, '.json') AS loadable, count(line) AS lines,
           count(*) FILTER (regexp_matches(line, '\S') AND (source != 'csv' OR line_no > 1)) AS records,
           CAST(coalesce(sum(strlen(line)), 0) AS BIGINT) AS text_bytes
    FROM (SELECT 'log' AS source, * FROM log_lines
          UNION ALL SELECT 'csv', * FROM csv_lines
          UNION ALL SELECT 'song', file_path, line_no, line FROM song_files LEFT JOIN ({files.ALL_SONG_LINES})
            USING (file_path))
    GROUP BY source, file_path"""

LOAD_REJECTS_SQL = _UNION_ALL(
    f"SELECT '{source}' AS source, file_path, line_no, unnest(problems, recursive := true) FROM ({records_sql})"
    for source, records_sql in (
        ("log", files.LOG_RECORDS),
        ("csv", files.CSV_RECORDS),
        ("song", files.SONG_RECORDS),
    )
)

LOG_SCHEMA_DRIFT_SQL = f"""
    WITH members AS (
        SELECT file_path, unnest(json_keys(parsed)) AS json_key, unnest(json_type(parsed, '$.*')) AS kind
        FROM (SELECT *, {files.JSON_OBJECT} AS parsed FROM ({files.LOG_LINES})))
    SELECT json_key,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS records, count(DISTINCT file_path) AS files, min(file_path) AS first_file,
           max(file_path) AS last_file, json_key IN {tuple(field.source for field in LOG_FIELDS)} AS expected
    FROM members GROUP BY 1, 2"""

CSV_JSON_RECONCILE_SQL = f"""
    WITH sides AS (
        SELECT user_id, session_id, item_in_session, side, count(*) AS records,
               list_sort(list(DISTINCT (nullif(page, ''), nullif(artist, ''), nullif(song, ''), length,
                   nullif(level, '')))) AS contents
        FROM (SELECT 'json' AS side, * FROM ({files.STAGE_LOG_FILES_SQL})
              UNION ALL BY NAME SELECT 'csv' AS side, * FROM ({files.STAGE_CSV_FILES_SQL}))
        WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL GROUP BY ALL)
    SELECT user_id, session_id, item_in_session, coalesce(j.records, 0) AS json_rows,
           coalesce(c.records, 0) AS csv_rows,
           CASE WHEN c.records IS NULL THEN 'json_only' WHEN j.records IS NULL THEN 'csv_only'
                WHEN j.contents IS DISTINCT FROM c.contents THEN 'content_differs'
                WHEN j.records != c.records THEN 'count_differs' END AS problem
    FROM (FROM sides WHERE side = 'json') j FULL JOIN (FROM sides WHERE side = 'csv') c
      USING (user_id, session_id, item_in_session)
    WHERE problem IS NOT NULL"""

TABLE_ROW_COUNTS_SQL = _UNION_ALL(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in TYPED_TABLES
)

COLUMN_NULL_COUNTS_SQL = _UNION_ALL(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count FROM {table}"
    for table, column in _COLUMNS
)

COLUMN_PROFILE_SQL = _UNION_ALL(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (CAST({column} AS VARCHAR) = '') AS empty_count,
               count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table, column in _COLUMNS
)

QUALITY_GATE_SQL = """
    SELECT check_name, CAST(actual AS BIGINT) AS actual, CAST(0 AS BIGINT) AS expected,
           coalesce(actual = 0, false) AS passed
    FROM (VALUES ('users_null_id', (SELECT count(*) - count(user_id) FROM stored_users)),
                 ('songs_null_id', (SELECT count(*) - count(song_id) FROM stored_songs)),
                 ('plays_null_level', (SELECT count(*) - count(level) FROM stored_plays)),
                 ('plays_extra_ids', (SELECT count(*) - count(DISTINCT songplay_id) FROM stored_plays)),
                 ('songs_min_year', (SELECT min(year) FROM stored_songs)),
                 ('probe_song_year', (SELECT year FROM stored_songs
                                      WHERE song_id = 'SO_PROBE'))) checks(check_name, actual)"""


def _violations_sql(
    table: str,
    source_sql: str,
    key: tuple[str, ...],
    text_columns: str,
    extra_not_null: str = "true",
) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    count_exprs = {
        "not_null": f"count(*) FILTER (NOT ({key_not_null} AND {extra_not_null}))",
        "unique_key": f"count(*) FILTER ({key_not_null}) - count(DISTINCT ({', '.join(key)})) FILTER ({key_not_null})",
        "max_length": f"count(*) FILTER (list_max(list_transform([{text_columns}], lambda text: strlen(text))) > 256)",
    }
    return _UNION_ALL(
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked, {count_expr} AS violations
            FROM ({source_sql})"""
        for rule, count_expr in count_exprs.items()
    )


_USERS = (
    f"SELECT DISTINCT user_id, first_name, last_name, gender, level FROM {plays_sql()}"
)
_SONGS = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"
_ARTISTS = "SELECT DISTINCT COLUMNS('artist_') FROM song_catalog"
_PLAY_KEY = ("session_id", "floor(ts / 1000)")
CONSTRAINT_REPORT_SQL = _UNION_ALL(
    [
        _violations_sql(
            "users", _USERS, ("user_id",), "first_name, last_name, gender, level"
        ),
        _violations_sql("songs", _SONGS, ("song_id",), "song_id, title, artist_id"),
        _violations_sql(
            "artists",
            _ARTISTS,
            ("artist_id",),
            "artist_id, artist_name, artist_location",
        ),
        _violations_sql(
            "songplays",
            plays_sql(),
            _PLAY_KEY,
            "level, location, user_agent",
            "user_id IS NOT NULL",
        ),
    ]
)

STAR_ORPHAN_KEYS_SQL = _UNION_ALL(
    f"""SELECT '{child}_{parent}' AS link, CAST({key} AS VARCHAR) AS missing_key, count(*) AS referring_rows
        FROM stored_{child} ANTI JOIN stored_{parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, parent, key in (
        ("plays", "users", "user_id"),
        ("plays", "songs", "song_id"),
        ("plays", "artists", "artist_id"),
        ("songs", "artists", "artist_id"),
    )
)

MATCH_RULE_COMPARISON_SQL = _UNION_ALL(
    f"""SELECT log_date, '{rule}' AS rule, count(*) AS plays, count(*) FILTER (matches >= 1) AS matched,
               count(*) FILTER (matches >= 2) AS ambiguous, CAST(sum(greatest(matches, 1)) AS BIGINT) AS joined_rows
        FROM (SELECT arrival_id, log_date, count(record_id) AS matches
              FROM {plays_sql()} LEFT JOIN song_catalog ON {TRACK_JOIN_CONDITION} AND {condition} GROUP BY ALL)
        GROUP BY log_date"""
    for rule, condition in (
        ("exact", "duration = length"),
        (
            "stored_4",
            f"CAST(CAST({decimal_sql('duration', 38, 4)} AS VARCHAR) AS DOUBLE) = length",
        ),
        ("whole_second", "trunc(duration) = trunc(length)"),
    )
)

UNMATCHED_PLAY_REASONS_SQL = f"""
    SELECT arrival_id, artist, song, length,
           CASE WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'incomplete'
                WHEN EXISTS (FROM song_catalog WHERE {TRACK_JOIN_CONDITION}) THEN 'length_differs'
                WHEN EXISTS (FROM song_catalog WHERE {normalize_text_sql("title")} = {normalize_text_sql("song")}
                             AND {normalize_text_sql("artist_name")} = {normalize_text_sql("artist")}) THEN 'spelling_differs'
                WHEN EXISTS (FROM song_catalog
                             WHERE {normalize_text_sql("artist_name")} = {normalize_text_sql("artist")}) THEN 'title_unknown'
                ELSE 'artist_unknown' END AS reason
    FROM {plays_sql()} ANTI JOIN song_catalog ON {TRACK_JOIN_CONDITION} AND duration = length"""

CATALOG_KEY_CONFLICTS_SQL = _UNION_ALL(
    f"""SELECT '{entity}' AS entity, {entity}_id AS entity_id, '{column}' AS column_name,
               count(DISTINCT [{column}]) AS variants, count(*) AS records,
               count(*) FILTER ({column} IS DISTINCT FROM winner) AS overruled
        FROM (SELECT *, first_value({column}) OVER (PARTITION BY {entity}_id ORDER BY record_id) AS winner
              FROM song_catalog WHERE {entity}_id IS NOT NULL)
        GROUP BY {entity}_id HAVING variants >= 2"""
    for entity, columns in (
        ("song", ("title", "artist_id", "year", "duration")),
        (
            "artist",
            ("artist_name", "artist_location", "artist_latitude", "artist_longitude"),
        ),
    )
    for column in columns
)

STALE_DIMENSION_VALUES_SQL = _UNION_ALL(
    f"""SELECT '{entity}s' AS table_name, CAST({entity}_id AS VARCHAR) AS key, '{column}' AS column_name,
               CAST(s.{column} AS VARCHAR) AS stored_value, CAST(l.{column} AS VARCHAR) AS latest_value
        FROM stored_{entity}s s
        JOIN (SELECT {columns} FROM {source}
              QUALIFY row_number() OVER (PARTITION BY {entity}_id ORDER BY {order_col} DESC) = 1) l USING ({entity}_id)
        WHERE s.{column} IS DISTINCT FROM l.{column}"""
    for entity, columns, source, order_col in (
        ("user", "*", plays_sql(), "arrival_id"),
        ("song", SONG_COLUMNS, "song_catalog", "record_id"),
        ("artist", ARTIST_COLUMNS, "song_catalog", "record_id"),
    )
    for column in list(TYPED_TABLES[f"stored_{entity}s"].columns)[1:]
)

HASH_ID_COLLISIONS_SQL = f"""
    SELECT {PLAY_HASH} AS songplay_id, session_id, {UTC_SECOND} AS start_time, count(*) AS plays,
           count(DISTINCT (user_id, ts, item_in_session, artist, song, length)) AS distinct_plays
    FROM {plays_sql("session_id", "ts")} GROUP BY 1, 2, 3 HAVING plays >= 2"""

DAILY_DELIVERY_AUDIT_SQL = f"""
    WITH days AS (
        SELECT log_date, count(*) AS events, count(*) FILTER (copy > 1) AS resent, count(*) - count(ts) AS undated,
               count(*) FILTER (delay > 0) AS late,
               CAST(coalesce(max(delay) FILTER (delay > 0), 0) AS INT) AS max_days_late
        FROM (SELECT *, log_date - {UTC_DATE} AS delay,
                     row_number() OVER (PARTITION BY {", ".join(EVENT_COLUMNS)} ORDER BY arrival_id) AS copy
              FROM activity_log)
        GROUP BY log_date)
    SELECT *, CASE WHEN log_date - 7 >= (SELECT min(log_date) FROM days) THEN events / (
                  SELECT sum(events) / 7 FROM days earlier WHERE earlier.log_date BETWEEN d.log_date - 7
                    AND d.log_date - 1
              ) END AS volume_ratio
    FROM days d"""

SESSION_ITEM_GAPS_SQL = """
    SELECT *, last_missing - first_missing + 1 AS missing
    FROM (SELECT session_id, lag(item, 1, -1) OVER (PARTITION BY session_id ORDER BY item) + 1 AS first_missing,
                 item - 1 AS last_missing
          FROM (SELECT DISTINCT session_id, item_in_session AS item FROM activity_log)
          WHERE session_id IS NOT NULL AND item >= 0)
    WHERE first_missing <= last_missing"""
