"""Denormalize the star schema into one wide table that analysts can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackmart.functions.times import calendar_parts
from trackmart.storage import Table, TableSpec, Warehouse

WIDE_TABLE = "songplays_wide"


def build_wide_songplays(
    songplays_df: DataFrame,
    users_df: DataFrame,
    songs_df: DataFrame,
    artists_df: DataFrame,
) -> DataFrame:
    """Enrich each fact row with user, song, artist and calendar attributes. Dimension keys must be unique.

    A null or unmatched foreign key leaves that dimension's columns null. Both sides of each join come directly from a
    scan or a shuffle, so adaptive query execution can split partitions skewed by a hot user or song, or by null keys.
    """
    dimensions_by_key = {
        "user_id": users_df.selectExpr(
            "user_id", "first_name", "last_name", "gender", "level AS current_level"
        ),
        "song_id": songs_df.selectExpr(
            "song_id", "title", "year AS release_year", "duration"
        ),
        "artist_id": artists_df.selectExpr(
            "artist_id",
            "name AS artist_name",
            "location AS artist_location",
            "latitude",
            "longitude",
        ),
    }
    wide_df = songplays_df
    for join_key, dimension_df in dimensions_by_key.items():
        wide_df = wide_df.join(dimension_df, join_key, "left").select(
            *wide_df.columns, *dimension_df.columns[1:]
        )
    return wide_df.select("*", *calendar_parts(col("start_time"), "sunday"))


def publish_wide_table(
    warehouse: Warehouse,
    songplays_df: DataFrame,
    users_df: DataFrame,
    songs_df: DataFrame,
    artists_df: DataFrame,
) -> Table:
    """Write the wide table to the warehouse, replacing any previous version."""
    wide_df = build_wide_songplays(songplays_df, users_df, songs_df, artists_df)
    table = warehouse.table(TableSpec(WIDE_TABLE, dict(wide_df.dtypes)))
    table.replace(wide_df)
    return table
