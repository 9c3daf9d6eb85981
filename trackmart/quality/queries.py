"""Predefined data quality reports over a data directory."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackmart import schemas
from trackmart.functions.numbers import floor_to_multiple
from trackmart.functions.times import SECOND_MS
from trackmart.quality import deliveries, files, matching, profile
from trackmart.quality.checks import Check, run_checks
from trackmart.quality.constraints import check_constraints
from trackmart.sources.csv_records import parse_csv
from trackmart.sources.dataset import TYPED_TABLES, read_table, table_path
from trackmart.sources.json_records import parse_json
from trackmart.sources.lines import read_lines
from trackmart.sources.records import filter_valid_records
from trackmart.sources.staging import JSON_SUFFIX
from trackmart.star import dimensions
from trackmart.star.events import plays
from trackmart.storage import scratch_table

WAREHOUSE_CHECKS = (
    Check(
        "users_null_id", "SELECT count(*) FROM stored_users WHERE user_id IS NULL", 0
    ),
    Check(
        "songs_null_id", "SELECT count(*) FROM stored_songs WHERE song_id IS NULL", 0
    ),
    Check(
        "plays_null_level", "SELECT count(*) FROM stored_plays WHERE level IS NULL", 0
    ),
    Check(
        "plays_extra_ids",
        "SELECT count(*) - count(DISTINCT songplay_id) FROM stored_plays",
        0,
    ),
    Check("songs_min_year", "SELECT min(year) FROM stored_songs", 0),
    Check(
        "probe_song_year", "SELECT year FROM stored_songs WHERE song_id = 'SO_PROBE'", 0
    ),
)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names or TYPED_TABLES}


def _log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_json(
        read_lines(spark, table_path(data_dir, "log_lines"), JSON_SUFFIX),
        schemas.LOG_FIELDS,
    )


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv(
        read_lines(spark, table_path(data_dir, "csv_lines")), schemas.CSV_FIELDS
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every input file with its size and record count, including empty and unexpected files that loads skip."""
    manifests = {
        "log": files.build_manifest(
            spark, table_path(data_dir, "log_lines"), JSON_SUFFIX
        ),
        "csv": files.build_manifest(
            spark, table_path(data_dir, "csv_lines"), header_lines=1
        ),
        "song": files.build_manifest(
            spark, table_path(data_dir, "song_files"), JSON_SUFFIX
        ),
    }
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS source", "*") for name, df in manifests.items()),
    )


def load_rejects(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Report the file, line, field, invalid value and reason for records that fail to load."""
    song_lines = read_lines(spark, table_path(data_dir, "song_files"), JSON_SUFFIX)
    records_by_source = {
        "log": _log_records(spark, data_dir),
        "csv": _read_csv_records(spark, data_dir),
        "song": parse_json(song_lines, schemas.SONG_FIELDS),
    }
    rejects_table = scratch_table(spark, files.REJECTS)
    files.write_rejects(records_by_source, rejects_table, strict)
    return rejects_table.read()


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in the JSON logs, with the first and last file containing each."""
    return files.detect_schema_drift(
        read_lines(spark, table_path(data_dir, "log_lines"), JSON_SUFFIX),
        schemas.LOG_FIELDS,
    )


def csv_json_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session items that differ between the CSV export and the JSON log."""
    json_records = _log_records(spark, data_dir)
    csv_records = _read_csv_records(spark, data_dir)
    return files.reconcile_exports(
        filter_valid_records(json_records), filter_valid_records(csv_records)
    )


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary fact rows as a sanity check after a load."""
    return profile.preview(read_table(spark, data_dir, "stored_plays"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging and warehouse table."""
    return profile.count_rows(_tables(spark, data_dir))


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the staging and warehouse tables."""
    return profile.count_nulls(_tables(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, empty strings and distinct values for each column of the staging and warehouse tables."""
    return profile.profile_columns(_tables(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse checks and return the full report. Pass it to `enforce_checks` to abort a run on failure."""
    return run_checks(
        spark,
        WAREHOUSE_CHECKS,
        _tables(spark, data_dir, "stored_users", "stored_songs", "stored_plays"),
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that would violate each star table's not-null, unique key and length constraints."""
    plays_df = plays(read_table(spark, data_dir, "activity_log"))
    catalog_df = read_table(spark, data_dir, "song_catalog")
    # The hashed fact ID is derived from these two columns, which are cheaper to compare than their hash.
    natural_key_spec = replace(
        schemas.HASHED_SONGPLAYS, key=("session_id", "second"), required=("user_id",)
    )
    second = floor_to_multiple(col("ts"), SECOND_MS).alias("second")
    candidates = (
        (dimensions.select_user_columns(plays_df).distinct(), schemas.USERS),
        (dimensions.song_columns(catalog_df).distinct(), schemas.SONGS),
        (dimensions.artist_columns(catalog_df).distinct(), schemas.ARTISTS),
        (
            plays_df.select(
                "session_id", second, "user_id", "level", "location", "user_agent"
            ),
            natural_key_spec,
        ),
    )
    return reduce(
        DataFrame.union, (check_constraints(df, spec) for df, spec in candidates)
    )


def star_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys that have no matching row in the referenced dimension."""
    tables = {
        name: read_table(spark, data_dir, f"stored_{name}")
        for name in ("plays", "users", "songs", "artists")
    }
    foreign_keys = (
        ("plays", "users", "user_id"),
        ("plays", "songs", "song_id"),
        ("plays", "artists", "artist_id"),
        ("songs", "artists", "artist_id"),
    )
    orphans = (
        matching.find_orphan_keys(
            f"{child}_{parent}", tables[child], tables[parent], key
        )
        for child, parent, key in foreign_keys
    )
    return reduce(DataFrame.union, orphans)


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three duration match rules of the star loads by matched plays, ambiguous plays and fact rows."""
    return matching.compare_match_rules(
        *_tables(spark, data_dir, "activity_log", "song_catalog").values()
    )


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play that has no catalog match, with the reason."""
    return matching.find_unmatched_plays(
        *_tables(spark, data_dir, "activity_log", "song_catalog").values()
    )


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song and artist IDs with conflicting attribute values, which lose data in a first-write-wins load."""
    catalog_df = read_table(spark, data_dir, "song_catalog")
    attributes_by_entity = {
        "song": ("title", "artist_id", "year", "duration"),
        "artist": (
            "artist_name",
            "artist_location",
            "artist_latitude",
            "artist_longitude",
        ),
    }
    conflicts = (
        matching.find_key_conflicts(
            catalog_df, f"{entity}_id", columns, "record_id"
        ).selectExpr(f"'{entity}' AS entity", "*")
        for entity, columns in attributes_by_entity.items()
    )
    return reduce(DataFrame.union, conflicts)


def stale_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored dimension values that differ from the latest staged row. First-write-wins loads leave these stale."""
    events_df, catalog_df = _tables(
        spark, data_dir, "activity_log", "song_catalog"
    ).values()
    dimension_sources = (
        (schemas.USERS, plays(events_df), "arrival_id"),
        (schemas.SONGS, dimensions.song_columns(catalog_df, "record_id"), "record_id"),
        (
            schemas.ARTISTS,
            dimensions.artist_columns(catalog_df, "record_id"),
            "record_id",
        ),
    )
    reports = []
    for spec, staged_df, order_col in dimension_sources:
        stored_df = read_table(spark, data_dir, f"stored_{spec.name}")
        reports.append(
            matching.find_stale_values(
                stored_df,
                dimensions.conform_keyed_rows(spec, staged_df),
                spec,
                order_col,
            )
        )
    return reduce(DataFrame.union, reports)


def hash_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashed fact IDs that multiple plays would share, distinguishing duplicate events from distinct plays."""
    return deliveries.find_id_collisions(read_table(spark, data_dir, "activity_log"))


def daily_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's volume relative to the previous week, and its late, duplicate and null-timestamp events."""
    return deliveries.audit_deliveries(read_table(spark, data_dir, "activity_log"))


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each session's item sequence, which indicate missing events."""
    return deliveries.find_item_gaps(read_table(spark, data_dir, "activity_log"))
