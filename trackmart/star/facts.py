"""Match plays to songs. The log has no song IDs, so the join key is title, artist name and length.

Joins return one row per play and matching catalog record. Lookups return exactly one row per play.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from trackmart.functions.numbers import truncate_toward_zero
from trackmart.functions.text import play_hash
from trackmart.functions.times import utc_second
from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.joins import fan_out_join, lookup_join
from trackmart.operators.loads import get_next_id
from trackmart.operators.merge import first_per_key
from trackmart.operators.ordering import number_rows
from trackmart.schemas import HASHED_SONGPLAYS
from trackmart.star.events import plays
from trackmart.storage import Table, temporary_steps

# Columns that must be non-null for a play to be loaded as a fact row.
FACT_REQUIRED_COLUMNS = ("ts", "user_id")
HASHED_FACT_REQUIRED_COLUMNS = (*FACT_REQUIRED_COLUMNS, "session_id")
# Fact table columns that follow the ID and start time.
FACT_DETAIL_COLUMNS = (
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
)
# Decimal scale of `duration` in the songs dimension.
STORED_DECIMALS = 4

SONG_JOIN_KEY = ("song", "artist", "seconds")


def _round_seconds(seconds: Column, decimals: int | None) -> Column:
    return seconds if decimals is None else F.round(seconds, decimals)


def _select_join_columns(
    catalog: DataFrame, seconds: Column, *extra_cols: Column | str
) -> DataFrame:
    name_cols = (col("title").alias("song"), col("artist_name").alias("artist"))
    return catalog.select(
        *name_cols, seconds.alias("seconds"), "song_id", "artist_id", *extra_cols
    )


def join_catalog(
    plays_df: DataFrame,
    catalog: DataFrame,
    record_key: Sequence[str],
    whole_seconds: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left join plays to the catalog, adding the `song_id` and `artist_id` of every matching record.

    `record_key` names the columns that uniquely identify a catalog record; they are returned in the `record` struct.
    With `whole_seconds`, lengths and durations are truncated to whole seconds before they are compared. `within` names
    additional join key columns.
    """
    length = col("length")
    duration = col("duration")
    if whole_seconds:
        length = truncate_toward_zero(length)
        duration = truncate_toward_zero(duration)
    records = _select_join_columns(
        catalog, duration, struct(*record_key).alias("record"), *within
    )
    return fan_out_join(
        plays_df.withColumn("seconds", length), records, [*SONG_JOIN_KEY, *within]
    ).drop("seconds")


def join_first_catalog_match(
    play_df: DataFrame, catalog: DataFrame, record_key: Sequence[str]
) -> DataFrame:
    """Add the smallest `record` that `join_catalog` would match. `play_df` must contain a single play."""
    records = _select_join_columns(
        catalog, col("duration"), struct(*record_key).alias("record")
    )
    matches = records.join(
        play_df.withColumnRenamed("length", "seconds"), list(SONG_JOIN_KEY), "left_semi"
    )
    return play_df.withColumn("record", matches.agg(F.min("record")).scalar())


def build_hashed_songplays(
    events: DataFrame,
    catalog: DataFrame,
    record_key: Sequence[str],
    *extra_cols: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows at second precision. The ID hashes session and start time, so no sequence is needed."""
    start_time = utc_second(col("ts"))
    matched_df = join_catalog(
        plays(events, *HASHED_FACT_REQUIRED_COLUMNS),
        catalog,
        record_key,
        whole_seconds=True,
        within=within,
    )
    songplays = matched_df.withColumns(
        {
            "start_time": start_time,
            "songplay_id": play_hash(col("session_id"), start_time),
        }
    )
    return songplays.select(*extra_cols, *HASHED_SONGPLAYS.columns)


def _join_artist_names(songs: DataFrame, artists: DataFrame) -> DataFrame:
    return songs.join(artists.select("artist_id", "name"), "artist_id")


def find_song_ids(
    songs: DataFrame,
    artists: DataFrame,
    title: str,
    artist: str,
    duration: Decimal | float,
) -> DataFrame:
    """Return the IDs of all songs with this title, artist name and duration. Filters are pushed down to the scans."""
    predicate = (
        (col("title") == title)
        & (col("name") == artist)
        & (col("duration") == Decimal(str(duration)))
    )
    return (
        _join_artist_names(songs, artists)
        .filter(predicate)
        .select("song_id", "artist_id")
    )


def build_dimension_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Build a lookup from the dimensions, keeping the smallest song ID per title, artist name and duration."""
    candidates = _join_artist_names(songs, artists).selectExpr(
        "title AS song",
        "name AS artist",
        "double(duration) AS seconds",
        "song_id",
        "artist_id",
    )
    return first_per_key(
        filter_complete_rows(candidates, SONG_JOIN_KEY), SONG_JOIN_KEY, ["song_id"]
    )


def build_catalog_lookup(catalog: DataFrame, decimals: int | None = None) -> DataFrame:
    """Build a lookup of the first catalog record with a song ID per title, artist name and (rounded) duration."""
    candidates = filter_complete_rows(
        _select_join_columns(
            catalog, _round_seconds(col("duration"), decimals), "record_id"
        ),
        SONG_JOIN_KEY,
    )
    return first_per_key(
        candidates.filter("song_id IS NOT NULL"), SONG_JOIN_KEY, ["record_id"]
    ).drop("record_id")


def look_up_songs(
    plays_df: DataFrame, lookup: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Add `song_id` and `artist_id` from a lookup table, or nulls if there is no match.

    Play lengths have five decimal places and stored durations have four, so most plays fail to match their stored
    song unless `decimals` rounds the length to the same scale.
    """
    keyed_plays = plays_df.withColumn(
        "seconds", _round_seconds(col("length"), decimals)
    )
    return lookup_join(keyed_plays, lookup, SONG_JOIN_KEY).drop("seconds")


@temporary_steps()
def append_numbered(
    table: Table, rows: DataFrame, order: Sequence[str], first: int = 1, step: int = 1
) -> None:
    """Append fact rows with a gapless `songplay_id` sequence that continues from the table's current maximum."""
    if step < 1:
        raise ValueError("step must be at least 1")
    next_id = get_next_id(table, "songplay_id", first, step)
    table.append(number_rows(rows, order, "songplay_id", next_id, step))
