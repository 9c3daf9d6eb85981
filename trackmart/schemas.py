"""Schemas for the input formats and warehouse tables."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from trackmart.storage import TableSpec


class Field(NamedTuple):
    """Mapping from a field in the source files to a staging column and its type."""

    source: str
    column: str
    type: str


def get_staging_columns(fields: tuple[Field, ...]) -> dict[str, str]:
    """Return the staging column names and types for a record format."""
    return {field.column: field.type for field in fields}


# The 18 fields of an activity event, in the order they appear in the log files.
LOG_FIELDS = (
    Field("artist", "artist", "string"),
    Field("auth", "auth", "string"),
    Field("firstName", "first_name", "string"),
    Field("gender", "gender", "string"),
    Field("itemInSession", "item_in_session", "int"),
    Field("lastName", "last_name", "string"),
    Field("length", "length", "double"),
    Field("level", "level", "string"),
    Field("location", "location", "string"),
    Field("method", "method", "string"),
    Field("page", "page", "string"),
    Field("registration", "registration", "double"),
    Field("sessionId", "session_id", "bigint"),
    Field("song", "song", "string"),
    Field("status", "status", "int"),
    Field("ts", "ts", "bigint"),
    Field("userAgent", "user_agent", "string"),
    Field("userId", "user_id", "bigint"),
)
CSV_FIELDS = tuple(field for field in LOG_FIELDS if field.source != "userAgent")

# The 10 fields of a catalog record, in the order they appear in the song files.
SONG_FIELDS = (
    Field("num_songs", "num_songs", "int"),
    Field("artist_id", "artist_id", "string"),
    Field("artist_latitude", "artist_latitude", "double"),
    Field("artist_longitude", "artist_longitude", "double"),
    Field("artist_location", "artist_location", "string"),
    Field("artist_name", "artist_name", "string"),
    Field("song_id", "song_id", "string"),
    Field("title", "title", "string"),
    Field("duration", "duration", "double"),
    Field("year", "year", "int"),
)

EVENT_COLUMNS = get_staging_columns(LOG_FIELDS)
CATALOG_COLUMNS = get_staging_columns(SONG_FIELDS)
ORIGIN_COLUMNS = {"file_path": "string", "line_no": "bigint"}
LOAD_ORDER = tuple(ORIGIN_COLUMNS)

STAGING_EVENTS = TableSpec("staging_events", {**ORIGIN_COLUMNS, **EVENT_COLUMNS})
STAGING_SONGS = TableSpec(
    "staging_songs", {**ORIGIN_COLUMNS, **CATALOG_COLUMNS}, packed=True
)
STAGING_CSV_EVENTS = TableSpec(
    "staging_csv_events", {**ORIGIN_COLUMNS, **get_staging_columns(CSV_FIELDS)}
)
STAGING_MULTILINE_CSV = replace(
    STAGING_CSV_EVENTS,
    columns={
        **ORIGIN_COLUMNS,
        "record_no": "bigint",
        **get_staging_columns(CSV_FIELDS),
    },
)

QUARANTINE = TableSpec(
    "quarantine",
    {
        **ORIGIN_COLUMNS,
        "record": "string",
        "problems": "array<struct<field: string, raw_value: string, reason: string>>",
    },
)
EVENT_QUARANTINE = replace(QUARANTINE, name="event_quarantine")
SONG_QUARANTINE = replace(QUARANTINE, name="song_quarantine")

# Maximum length of a string value in a warehouse column, in UTF-8 bytes.
MAX_TEXT_BYTES = 256


def _star_table_spec(
    name: str, extra_required: tuple[str, ...] = (), /, **columns: str
) -> TableSpec:
    """Build the spec for a star schema table, using its first column as the primary key."""
    key = tuple(columns)[:1]
    return TableSpec(
        name,
        columns,
        key=key,
        required=key + extra_required,
        max_text_bytes=MAX_TEXT_BYTES,
    )


def with_column_types(spec: TableSpec, **types: str) -> TableSpec:
    """Return a copy of the table spec with the given column types overridden."""
    return replace(spec, columns={**spec.columns, **types})


SONGPLAYS = _star_table_spec(
    "songplays",
    ("start_time", "user_id"),
    songplay_id="bigint",
    start_time="bigint",
    user_id="bigint",
    level="string",
    song_id="string",
    artist_id="string",
    session_id="bigint",
    location="string",
    user_agent="string",
)
USERS = _star_table_spec(
    "users",
    user_id="bigint",
    first_name="string",
    last_name="string",
    gender="string",
    level="string",
)
SONGS = _star_table_spec(
    "songs",
    song_id="string",
    title="string",
    artist_id="string",
    year="int",
    duration="decimal(10,4)",
)
ARTISTS = _star_table_spec(
    "artists",
    artist_id="string",
    name="string",
    location="string",
    latitude="decimal(10,2)",
    longitude="decimal(10,2)",
)
TIME = _star_table_spec(
    "time",
    start_time="bigint",
    hour="int",
    day="int",
    week="int",
    month="int",
    year="int",
    weekday="int",
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)

# Variants for loads that store timestamps at second precision instead of as epoch milliseconds.
HASHED_SONGPLAYS = with_column_types(
    SONGPLAYS, songplay_id="string", start_time="timestamp_ntz"
)
TIME_BY_SECOND = with_column_types(TIME, start_time="timestamp_ntz")
