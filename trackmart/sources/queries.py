"""Predefined staging jobs for a data directory. Each writes to scratch storage and returns the staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackmart import schemas
from trackmart.sources import staging
from trackmart.sources.dataset import table_path
from trackmart.sources.json_records import parse_json, write_json_paths
from trackmart.sources.lines import read_lines
from trackmart.sources.records import filter_valid_records
from trackmart.storage import TableSpec, scratch_folder, scratch_table

# A narrow staging table that flattens nested client fields, and the JSON paths that populate it.
CLIENT_EVENTS = TableSpec(
    "client_events",
    {
        **schemas.ORIGIN_COLUMNS,
        "user_id": "bigint",
        "ts": "bigint",
        "page": "string",
        "registration": "bigint",
        "app_version": "string",
        "first_flag": "string",
        "referrer": "string",
    },
)
CLIENT_PATHS = (
    "$['userId']",
    "$.ts",
    "$['page']",
    "$.registration",
    "$.client.app.version",
    "$.client.flags[0]",
    "$.referrer",
)


def stage_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid records of all JSON logs as typed rows, with their source file and line number."""
    table = scratch_table(spark, schemas.STAGING_EVENTS)
    quarantine = scratch_table(spark, schemas.QUARANTINE)
    staging.stage_json(
        table_path(data_dir, "log_lines"), schemas.LOG_FIELDS, table, quarantine
    )
    return table.read()


def stage_log_by_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage seven fields of each log record, including nested fields, selected by a JSONPaths file."""
    table = scratch_table(spark, CLIENT_EVENTS)
    quarantine = scratch_table(spark, schemas.QUARANTINE)
    paths_file = write_json_paths(
        spark, CLIENT_PATHS, scratch_folder(spark, "json_paths")
    )
    staging.stage_json_by_paths(
        table_path(data_dir, "log_lines"), paths_file, table, quarantine
    )
    return table.read()


def stage_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid records of all song files into one typed table."""
    table = scratch_table(spark, schemas.STAGING_SONGS)
    quarantine = scratch_table(spark, schemas.QUARANTINE)
    staging.stage_json(
        table_path(data_dir, "song_files"), schemas.SONG_FIELDS, table, quarantine
    )
    return table.read()


def stage_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid records of all CSV exports as typed rows."""
    table = scratch_table(spark, schemas.STAGING_CSV_EVENTS)
    quarantine = scratch_table(spark, schemas.QUARANTINE)
    staging.stage_csv(
        table_path(data_dir, "csv_lines"), schemas.CSV_FIELDS, table, quarantine
    )
    return table.read()


def first_song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each song file, if it is valid. The keyed load ignores the rest of the file."""
    lines = read_lines(spark, table_path(data_dir, "song_files"), staging.JSON_SUFFIX)
    return filter_valid_records(
        parse_json(staging.first_nonblank_lines(lines), schemas.SONG_FIELDS)
    )
