"""Build rows for the users, songs, artists and time dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackmart.functions.times import calendar_parts, utc_second, utc_time
from trackmart.operators.conform import conform_to_schema
from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.ordering import run_length_encode
from trackmart.schemas import ARTISTS, SONGS, USERS
from trackmart.star.events import plays
from trackmart.storage import TableSpec

LEVEL_HISTORY = TableSpec(
    "user_level_history",
    {
        "user_id": "bigint",
        "version": "int",
        "level": "string",
        "valid_from": "bigint",
        "valid_to": "bigint",
        "is_current": "boolean",
        "events": "bigint",
    },
    key=("user_id", "version"),
)


def select_user_columns(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the user attributes of each event."""
    return events.select(*USERS.columns, *extra_cols)


def song_columns(catalog: DataFrame, *also: str) -> DataFrame:
    """Select the song attributes of each catalog record, without rounding."""
    return catalog.select(*SONGS.columns, *also)


def artist_columns(catalog: DataFrame, *also: str) -> DataFrame:
    """Select the artist attributes of each catalog record, without rounding."""
    attribute_cols = [
        f"artist_{name} AS {name}" for name in ARTISTS.columns if name != "artist_id"
    ]
    return catalog.selectExpr("artist_id", *attribute_cols, *also)


def conform_keyed_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Drop rows with a null key and cast the rest to the table's schema. Extra columns are preserved."""
    return conform_to_schema(
        filter_complete_rows(df, spec.key), {**dict(df.dtypes), **spec.columns}
    )


def distinct_users(events: DataFrame) -> DataFrame:
    """Return the distinct user rows from play events. A user seen on two subscription levels appears twice."""
    return select_user_columns(plays(events, "user_id")).distinct()


def get_distinct_songs(catalog: DataFrame, spec: TableSpec = SONGS) -> DataFrame:
    """Return the distinct song rows with a non-null ID, deduplicated before rounding."""
    return conform_keyed_rows(spec, song_columns(catalog).distinct())


def get_distinct_artists(catalog: DataFrame, spec: TableSpec = ARTISTS) -> DataFrame:
    """Return the distinct artist rows with a non-null ID, deduplicated before rounding."""
    return conform_keyed_rows(spec, artist_columns(catalog).distinct())


def build_new_time_rows(events: DataFrame, existing_time_dim: DataFrame) -> DataFrame:
    """Build a time dimension row (Monday = 0) for each millisecond play timestamp not yet in the dimension."""
    timestamps = plays(events, "ts").selectExpr("ts AS start_time")
    # The earliest incoming timestamp is pushed down to the scan, which skips the files of all older loads.
    recent_times = existing_time_dim.select("start_time").filter(
        col("start_time") >= timestamps.agg(F.min("start_time")).scalar()
    )
    new_times = timestamps.distinct().join(recent_times, "start_time", "left_anti")
    return new_times.select(
        "start_time", *calendar_parts(utc_time(col("start_time")), "monday")
    )


def build_time_dim_per_second(events: DataFrame) -> DataFrame:
    """Build a time dimension row (Sunday = 0) for each distinct second that has a play."""
    return build_time_dim_from_facts(
        plays(events, "ts").select(utc_second(col("ts")).alias("start_time")).distinct()
    )


def build_time_dim_from_facts(facts: DataFrame) -> DataFrame:
    """Build a time dimension row (Sunday = 0) from the `start_time` timestamp of every input row."""
    return facts.select("start_time", *calendar_parts(col("start_time"), "sunday"))


def build_user_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, ordered by event time."""
    runs = run_length_encode(
        filter_complete_rows(events, ["user_id", "ts", "level"]),
        "user_id",
        ["ts", "arrival_id"],
        "level",
    )
    return runs.selectExpr(
        "user_id",
        "int(run) AS version",
        "level",
        "start AS valid_from",
        "next_start AS valid_to",
        "next_start IS NULL AS is_current",
        "rows AS events",
    )
