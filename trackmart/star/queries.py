"""Predefined fact and dimension jobs that run against a data directory.

Jobs that load a table write it to scratch space and return the table's contents; the data directory is never modified.
Jobs that reject rows accept a `quarantine` table for them, which defaults to a table in scratch space.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackmart import schemas
from trackmart.functions.text import play_hash
from trackmart.functions.times import utc_second, utc_time
from trackmart.operators.conform import conform_to_schema
from trackmart.operators.loads import load_dimension, upsert
from trackmart.sources.dataset import read_table
from trackmart.star import dimensions, facts, loads, maintenance, wide
from trackmart.star.events import split_into_loads, plays
from trackmart.storage import Table, TableSpec, Warehouse, scratch_folder, scratch_table

# Delivery-date cutoffs that incremental jobs use to split the activity log into loads.
YEAR_END_CUTOFFS = ("2025-01-01",)
BIWEEKLY_CUTOFFS = ("2024-12-16", "2024-12-30")

NUMBERED_PLAYS = TableSpec(
    "numbered_plays",
    {
        "songplay_id": "bigint",
        "load_no": "int",
        "arrival_id": "bigint",
        "start_time": "bigint",
        "user_id": "bigint",
        "session_id": "bigint",
    },
    key=("songplay_id",),
)


def _create_quarantine_table(spark: SparkSession) -> Table:
    return scratch_table(spark, schemas.QUARANTINE)


def staged_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged events that are song plays."""
    return plays(read_table(spark, data_dir, "activity_log"))


def play_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user attributes of each play, the source rows for the users dimension."""
    return dimensions.select_user_columns(staged_plays(spark, data_dir))


def catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song attributes of each catalog record, the source rows for the songs dimension."""
    return dimensions.song_columns(read_table(spark, data_dir, "song_catalog"))


def catalog_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist attributes of each catalog record, the source rows for the artists dimension."""
    return dimensions.artist_columns(read_table(spark, data_dir, "song_catalog"))


def play_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bridge table for joining the star schemas, with each play's time keys and hashed id."""
    start_time = utc_second(col("ts"))
    return staged_plays(spark, data_dir).select(
        "arrival_id",
        "ts",
        utc_time(col("ts")).alias("played_at"),
        start_time.alias("start_time"),
        play_hash(col("session_id"), start_time).alias("songplay_id"),
    )


def songplays_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join plays to all catalog records that match exactly on title, artist name and length."""
    catalog_df = read_table(spark, data_dir, "song_catalog")
    joined_df = facts.join_catalog(
        staged_plays(spark, data_dir), catalog_df, ["record_id"]
    )
    return joined_df.selectExpr(
        "arrival_id", "record.record_id", "ts AS start_time", *facts.FACT_DETAIL_COLUMNS
    )


def _build_songplays_via_lookup(
    spark: SparkSession, data_dir: str, decimals: int | None
) -> DataFrame:
    songs_df = read_table(spark, data_dir, "stored_songs")
    artists_df = read_table(spark, data_dir, "stored_artists")
    plays_df = staged_plays(spark, data_dir)
    joined_df = facts.look_up_songs(
        plays_df, facts.build_dimension_lookup(songs_df, artists_df), decimals
    )
    return joined_df.selectExpr(
        "arrival_id", "ts AS start_time", *facts.FACT_DETAIL_COLUMNS
    )


def songplays_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play, with the stored song whose four-decimal duration equals the unrounded play length."""
    return _build_songplays_via_lookup(spark, data_dir, None)


def songplays_rounded_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play, with the stored song matched after rounding the length to the stored duration's scale."""
    return _build_songplays_via_lookup(spark, data_dir, facts.STORED_DECIMALS)


def songplays_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows with hashed ids, matching the catalog on durations truncated to whole seconds."""
    events_df = read_table(spark, data_dir, "activity_log")
    catalog_df = read_table(spark, data_dir, "song_catalog")
    return facts.build_hashed_songplays(events_df, catalog_df, ["record_id"])


def songplays_numbered(
    spark: SparkSession, data_dir: str, first_id: int = 1, step: int = 1
) -> DataFrame:
    """Build a fact table in two loads, with sequential surrogate keys that continue across loads."""
    table = scratch_table(spark, NUMBERED_PLAYS)
    plays_df = plays(
        read_table(spark, data_dir, "activity_log"), *facts.FACT_REQUIRED_COLUMNS
    )
    for load_no, load_df in enumerate(
        split_into_loads(plays_df, YEAR_END_CUTOFFS), start=1
    ):
        fact_df = load_df.selectExpr(
            f"{load_no} AS load_no",
            "arrival_id",
            "ts AS start_time",
            "user_id",
            "session_id",
        )
        facts.append_numbered(table, fact_df, ["arrival_id"], first_id, step)
    return table.read()


def fact_append(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Return the stored fact table with the staged plays appended."""
    table = scratch_table(
        spark, schemas.HASHED_SONGPLAYS, read_table(spark, data_dir, "stored_plays")
    )
    events_df = read_table(spark, data_dir, "activity_log")
    catalog_df = read_table(spark, data_dir, "song_catalog")
    loads.append_plays(
        table, events_df, catalog_df, quarantine or _create_quarantine_table(spark)
    )
    return table.read()


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a denormalized table of stored plays with user, song, artist and calendar attributes."""
    star_dfs = (
        read_table(spark, data_dir, f"stored_{name}")
        for name in ("plays", "users", "songs", "artists")
    )
    return wide.publish_wide_table(
        Warehouse(spark, scratch_folder(spark, "wide")), *star_dfs
    ).read()


def fact_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact table without the duplicates appended by reruns, with each row's occurrence count."""
    deduplicated_table = scratch_table(spark, maintenance.REPAIRED_SONGPLAYS)
    maintenance.deduplicate_facts(
        read_table(spark, data_dir, "stored_plays"), deduplicated_table
    )
    return deduplicated_table.read().drop("play_date")


def fact_rematch_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays against the stored dimensions, then backfill unmatched plays from the new catalog."""
    table = scratch_table(spark, maintenance.MATCHABLE_SONGPLAYS)
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("activity_log", "stored_songs", "stored_artists")
    )
    maintenance.load_matchable_plays(table, *input_dfs)
    maintenance.backfill_unmatched_plays(
        table, read_table(spark, data_dir, "song_catalog")
    )
    return table.read().drop("artist", "song", "length")


def daily_plays_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by day and artist over three incremental loads, submitting the last load twice."""
    warehouse = Warehouse(spark, scratch_folder(spark, "daily_plays"))
    batches = list(
        enumerate(
            split_into_loads(
                read_table(spark, data_dir, "activity_log"), BIWEEKLY_CUTOFFS
            ),
            start=1,
        )
    )
    for load_no, events_df in [*batches, batches[-1]]:
        maintenance.add_to_daily_plays(warehouse, f"fortnight-{load_no}", events_df)
    return warehouse.table(maintenance.DAILY_PLAYS).read()


def find_song(
    spark: SparkSession,
    data_dir: str,
    title: str = "Lanterns Over Velmora",
    artist: str = "Tavrith Ensemble",
    duration: Decimal = Decimal("187.3171"),
) -> DataFrame:
    """Return the ids of the stored songs with the given title, artist name and duration."""
    songs_df = read_table(spark, data_dir, "stored_songs")
    artists_df = read_table(spark, data_dir, "stored_artists")
    return facts.find_song_ids(songs_df, artists_df, title, artist, duration)


def users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user rows from the staged plays."""
    return dimensions.distinct_users(read_table(spark, data_dir, "activity_log"))


def users_dimension_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored users dimension after overwriting it with the distinct user rows from the staged plays."""
    table = scratch_table(
        spark, schemas.USERS, read_table(spark, data_dir, "stored_users")
    )
    load_dimension(table, users_distinct(spark, data_dir))
    return table.read()


def _build_upserted_users(
    spark: SparkSession, data_dir: str, existing_df: DataFrame | None
) -> DataFrame:
    table = scratch_table(spark, schemas.USERS, existing_df)
    upsert(
        table,
        plays(read_table(spark, data_dir, "activity_log"), "user_id"),
        ["arrival_id"],
        update=["level"],
    )
    return table.read()


def users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user in the staged plays, with names from the first play and level from the last."""
    return _build_upserted_users(spark, data_dir, None)


def users_upsert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored users dimension after an upsert that inserts new users and updates existing users' level."""
    return _build_upserted_users(
        spark, data_dir, read_table(spark, data_dir, "stored_users")
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Type 2 slowly changing dimension of each user's free and paid periods."""
    history_df = dimensions.build_user_level_history(
        read_table(spark, data_dir, "activity_log")
    )
    return scratch_table(spark, dimensions.LEVEL_HISTORY, history_df).read()


def songs_distinct(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Build a songs dimension from the distinct song rows in the staged catalog."""
    table = scratch_table(spark, schemas.SONGS)
    loads.load_distinct(
        table,
        read_table(spark, data_dir, "song_catalog"),
        quarantine or _create_quarantine_table(spark),
    )
    return table.read()


def artists_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct artist rows from the staged catalog."""
    return dimensions.get_distinct_artists(read_table(spark, data_dir, "song_catalog"))


def artists_dimension_append(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Return the stored artists dimension with the catalog's distinct artist rows appended."""
    table = scratch_table(
        spark, schemas.ARTISTS, read_table(spark, data_dir, "stored_artists")
    )
    loads.load_distinct(
        table,
        read_table(spark, data_dir, "song_catalog"),
        quarantine or _create_quarantine_table(spark),
        "append",
    )
    return table.read()


def _build_keyed_dimension(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    quarantine: Table | None,
    seed_table_name: str | None = None,
) -> DataFrame:
    table = scratch_table(
        spark,
        spec,
        read_table(spark, data_dir, seed_table_name) if seed_table_name else None,
    )
    loads.insert_if_absent(
        table,
        read_table(spark, data_dir, "song_catalog"),
        quarantine or _create_quarantine_table(spark),
    )
    return table.read()


def songs_keyed(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Build a songs dimension from the first catalog record for each song id."""
    return _build_keyed_dimension(spark, data_dir, schemas.SONGS, quarantine)


def artists_keyed(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Build an artists dimension from the first catalog record for each artist id."""
    return _build_keyed_dimension(spark, data_dir, schemas.ARTISTS, quarantine)


def songs_insert_ignore(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Return the stored songs dimension after inserting the first catalog record for each new song id."""
    return _build_keyed_dimension(
        spark, data_dir, schemas.SONGS, quarantine, "stored_songs"
    )


def artists_insert_ignore(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Return the stored artists dimension after inserting the first catalog record for each new artist id."""
    return _build_keyed_dimension(
        spark, data_dir, schemas.ARTISTS, quarantine, "stored_artists"
    )


def artists_add_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored artists dimension with a row added for each orphaned artist id in the stored plays or songs."""
    table = scratch_table(
        spark, schemas.ARTISTS, read_table(spark, data_dir, "stored_artists")
    )
    plays_df, songs_df = (
        read_table(spark, data_dir, name).select("artist_id")
        for name in ("stored_plays", "stored_songs")
    )
    source_df = dimensions.artist_columns(
        read_table(spark, data_dir, "song_catalog"), "record_id"
    )
    maintenance.add_missing_members(
        table,
        plays_df.union(songs_df),
        dimensions.conform_keyed_rows(table.spec, source_df),
        ["record_id"],
    )
    return table.read()


def time_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time dimension at millisecond grain in two loads, the second inserting only new timestamps."""
    table = scratch_table(spark, schemas.TIME)
    for events_df in split_into_loads(
        read_table(spark, data_dir, "activity_log"), YEAR_END_CUTOFFS
    ):
        table.append(dimensions.build_new_time_rows(events_df, table.read()))
    return table.read()


def time_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time dimension with one row for each second in which a song was played."""
    time_df = dimensions.build_time_dim_per_second(
        read_table(spark, data_dir, "activity_log")
    )
    return scratch_table(spark, schemas.TIME_BY_SECOND, time_df).read()


def time_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the time dimension with one row per stored fact row."""
    table = scratch_table(spark, schemas.TIME_BY_SECOND)
    load_dimension(
        table,
        dimensions.build_time_dim_from_facts(
            read_table(spark, data_dir, "stored_plays")
        ),
    )
    return table.read()


def catalog_conform(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast durations and coordinates to the warehouse decimal types, both rounded and truncated, and flag overflows."""
    numeric_columns = ("duration", "artist_latitude", "artist_longitude")
    rounded_types = {
        "duration": "decimal(10,4)",
        "latitude": "decimal(10,2)",
        "longitude": "decimal(10,2)",
    }
    truncated_types = {f"{name}_cut": "decimal(18,0)" for name in rounded_types}
    return conform_to_schema(
        read_table(spark, data_dir, "song_catalog").select(
            "record_id", "song_id", *numeric_columns, *numeric_columns
        ),
        {
            "record_id": "bigint",
            "song_id": "string",
            **rounded_types,
            **truncated_types,
        },
        by="position",
        rounding=dict.fromkeys(truncated_types, "cut"),
        strict=strict,
        overflow_flag="overflow",
    )
