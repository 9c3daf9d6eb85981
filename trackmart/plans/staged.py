"""Staged load: bulk-load two staging tables, then populate the star schema from them with set-based operations.

The load is append-only: each run adds its distinct dimension tuples, and one fact row per play and catalog match.
"""

from __future__ import annotations

import configparser
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

from trackmart import schemas
from trackmart.operators.loads import load_dimension, load_fact, get_next_id
from trackmart.session import run_concurrently
from trackmart.sources.json_records import fields_from_paths, read_json_paths
from trackmart.sources.records import quarantine_incomplete_rows
from trackmart.sources.staging import refuse_any, stage_json
from trackmart.star import dimensions, facts
from trackmart.star.events import plays
from trackmart.storage import Warehouse, temporary_steps

DEFAULT_LOG_PATHS = tuple(f"$['{field.source}']" for field in schemas.LOG_FIELDS)


@dataclass(frozen=True)
class StagedConfig:
    """Configuration for the staged load. Without `log_paths_file`, the 18 log keys are mapped to columns in order."""

    log_folder: str
    song_folder: str
    warehouse: str
    namespace: str | None = None
    log_paths_file: str | None = None
    strict: bool = False

    @classmethod
    def from_file(cls, path: str) -> StagedConfig:
        """Read the `[load]` section of an INI file, whose keys are the fields of this class."""
        parser = configparser.ConfigParser(interpolation=None)
        with open(path, encoding="utf-8") as file:
            parser.read_file(file)
        return cls(
            **{**parser["load"], "strict": parser["load"].getboolean("strict", False)}
        )


@temporary_steps()
def load(spark: SparkSession, config: StagedConfig) -> Warehouse:
    """Stage all `.json` files and append their data to the fact table and the four dimensions.

    In strict mode, an invalid record or a play with no timestamp or user fails the load before any star table changes.
    """
    warehouse = Warehouse(spark, config.warehouse, config.namespace)
    table = warehouse.table
    staging_events = table(schemas.STAGING_EVENTS)
    staging_songs = table(schemas.STAGING_SONGS)
    event_quarantine = table(schemas.EVENT_QUARANTINE)
    song_quarantine = table(schemas.SONG_QUARANTINE)

    json_paths = (
        read_json_paths(spark, config.log_paths_file)
        if config.log_paths_file
        else DEFAULT_LOG_PATHS
    )
    log_fields = fields_from_paths(json_paths, schemas.EVENT_COLUMNS)
    run_concurrently(
        spark,
        lambda: stage_json(
            config.log_folder,
            log_fields,
            staging_events,
            event_quarantine,
            config.strict,
        ),
        lambda: stage_json(
            config.song_folder,
            schemas.SONG_FIELDS,
            staging_songs,
            song_quarantine,
            config.strict,
        ),
    )
    events = staging_events.read(since=staging_events.last_load)
    catalog = staging_songs.read(since=staging_songs.last_load)
    plays_df = plays(events, *facts.FACT_REQUIRED_COLUMNS)
    incomplete_df = quarantine_incomplete_rows(
        plays(events), facts.FACT_REQUIRED_COLUMNS
    )
    if config.strict:
        refuse_any(incomplete_df, event_quarantine)

    def append_songplays() -> None:
        songplays = table(schemas.SONGPLAYS)
        joined_df = facts.join_catalog(plays_df, catalog, schemas.LOAD_ORDER)
        # IDs may have gaps, so no global sort is needed. The first row gets the next ID; the rest are offset from it.
        row_key = struct(*schemas.LOAD_ORDER, "record")
        first_play = plays_df.orderBy(*schemas.LOAD_ORDER).limit(1)
        first_key = (
            facts.join_first_catalog_match(first_play, catalog, schemas.LOAD_ORDER)
            .select(row_key)
            .scalar()
        )
        id_offset = when(row_key == first_key, 0).otherwise(
            monotonically_increasing_id() + 1
        )
        new_columns = {
            "songplay_id": id_offset + get_next_id(songplays, "songplay_id", first=0),
            "start_time": col("ts"),
        }
        load_fact(songplays, joined_df.withColumns(new_columns))

    run_concurrently(
        spark,
        append_songplays,
        lambda: load_dimension(
            table(schemas.USERS), dimensions.distinct_users(plays_df), "append"
        ),
        lambda: load_dimension(
            table(schemas.SONGS), dimensions.get_distinct_songs(catalog), "append"
        ),
        lambda: load_dimension(
            table(schemas.ARTISTS), dimensions.get_distinct_artists(catalog), "append"
        ),
        lambda: load_dimension(
            table(schemas.TIME_BY_SECOND),
            dimensions.build_time_dim_per_second(plays_df),
            "append",
        ),
        lambda: event_quarantine.append(incomplete_df),
    )
    return warehouse
