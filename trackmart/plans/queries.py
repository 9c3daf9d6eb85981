"""Queries that run the end-to-end pipelines on a data directory's file archives, writing to a scratch warehouse."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from trackmart import schemas
from trackmart.operators.loads import upsert
from trackmart.plans import dated, keyed, serving, staged
from trackmart.plans.reset import reset_warehouse
from trackmart.plans.schedule import DAILY
from trackmart.quality.checks import Check
from trackmart.quality.profile import count_rows
from trackmart.session import run_concurrently
from trackmart.sources.dataset import read_table, table_path
from trackmart.sources.lines import list_files, read_lines
from trackmart.sources.records import filter_valid_records
from trackmart.sources.staging import JSON_SUFFIX
from trackmart.star.events import split_into_loads
from trackmart.star.queries import BIWEEKLY_CUTOFFS
from trackmart.storage import TableSpec, Warehouse, scratch_folder, scratch_table

FIRST_DATE = date(2024, 12, 2)
YEAR_END = date(2024, 12, 31)
LAST_DATE = date(2025, 1, 12)
# Maximum number of log files in the interrupted load's single commit. The resumed load processes the rest.
_FILES_PER_COMMIT = 100_000


def _json_inputs(data_dir: str) -> dict[str, str]:
    return {
        "log_folder": table_path(data_dir, "log_lines"),
        "song_folder": table_path(data_dir, "song_files"),
    }


def keyed_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyed load and return its fact table: one row per play, numbered in load order."""
    return keyed.load(
        spark, location=scratch_folder(spark, "keyed"), **_json_inputs(data_dir)
    ).read(schemas.SONGPLAYS)


def keyed_star_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a keyed load halfway, resume it, and return each user with their play count and songplay ID range."""
    inputs = _json_inputs(data_dir)
    run_load = partial(
        keyed.load, spark, location=scratch_folder(spark, "keyed"), **inputs
    )
    log_files = list_files(spark, inputs["log_folder"], JSON_SUFFIX).distinct()
    run_load(
        files_per_commit=min(max(log_files.count() // 2, 1), _FILES_PER_COMMIT),
        max_commits=1,
    )
    star = run_load()
    user_stats = (
        star.read(schemas.SONGPLAYS)
        .groupBy("user_id")
        .agg(
            expr("count(*) AS plays"),
            expr("min(songplay_id) AS first_songplay_id"),
            expr("max(songplay_id) AS last_songplay_id"),
        )
    )
    return star.read(schemas.USERS).join(user_stats, "user_id")


def staged_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged load and return its fact table: one row per play and matching song record."""
    config = staged.StagedConfig(
        warehouse=scratch_folder(spark, "staged"), **_json_inputs(data_dir)
    )
    return staged.load(spark, config).table(schemas.SONGPLAYS).read()


def _build_dated_config(spark: SparkSession, data_dir: str) -> dated.DatedConfig:
    return dated.DatedConfig(
        warehouse=scratch_folder(spark, "dated"),
        retry_delay_seconds=0,
        **_json_inputs(data_dir),
    )


def stage_dated_logs(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Stage the log files matching each date's path template, and return the events partitioned by that date."""
    job = dated.DatedRun(
        spark, _build_dated_config(spark, data_dir), DAILY.runs(first, last)
    )
    job.stage_events()
    return job.warehouse.table(dated.STAGING_EVENTS).read()


def dated_star_run(
    spark: SparkSession, data_dir: str, ds: date = YEAR_END
) -> DataFrame:
    """Run the dated load for one date and return the fact table."""
    return (
        dated.run(spark, _build_dated_config(spark, data_dir), ds)
        .table(dated.SONGPLAYS)
        .read()
    )


def dated_star_retry(
    spark: SparkSession, data_dir: str, ds: date = YEAR_END
) -> DataFrame:
    """Return each table's row count after a run for the day before `ds`, an interrupted run for `ds`, and its retry."""
    config = _build_dated_config(spark, data_dir)
    dated.run(spark, config, ds - timedelta(days=1))
    dated.run(spark, config, ds, stop_after="fact")
    warehouse = dated.run(spark, config, ds)
    return count_rows(
        {spec.name: warehouse.table(spec).read() for spec in dated.TABLES}
    )


def dated_star_backfill(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Backfill a date range in a single job and return the fact table."""
    return (
        dated.backfill(spark, _build_dated_config(spark, data_dir), first, last)
        .table(dated.SONGPLAYS)
        .read()
    )


def scheduled_sql_loads(
    spark: SparkSession, data_dir: str, second_run: date = date(2024, 12, 23)
) -> DataFrame:
    """Return two tables loaded by custom SQL, one in append mode and one in replace mode, after two scheduled runs."""
    users_sql = f"SELECT DISTINCT {', '.join(schemas.USERS.columns)} FROM staging_events WHERE user_id IS NOT NULL"
    overrides = {
        "users": dated.TableLoadOverride(users_sql, "append"),
        "user_plays": dated.TableLoadOverride(
            "SELECT user_id, level, count(*) AS plays FROM songplays GROUP BY ALL"
        ),
    }
    count_diff_sql = "SELECT (SELECT count(*) FROM songplays) - coalesce((SELECT sum(plays) FROM user_plays), 0)"
    checks = (*dated.KEY_CHECKS, Check("every_play_counted", count_diff_sql, 0))
    config = replace(
        _build_dated_config(spark, data_dir), loads=overrides, checks=checks
    )
    dated.backfill(spark, config, FIRST_DATE, second_run - timedelta(days=1))
    dated.backfill(spark, config, second_run, LAST_DATE)
    tables = dated.DatedRun(spark, config, []).tables()
    users, user_plays = (
        tables[name].select(lit(name).alias("table_name"), "*") for name in overrides
    )
    return users.unionByName(user_plays, allowMissingColumns=True)


def dated_load_accounts(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Reconcile the counts of rejected records, staged records and fact rows for each loaded date."""
    return dated.reconcile_row_counts(
        dated.backfill(
            spark, _build_dated_config(spark, data_dir), first, last, stop_after="fact"
        )
    )


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse with the stored dimensions, reset it, and return each table's columns and row count."""
    namespace = f"star_{uuid.uuid4().hex[:12]}"
    location = scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, location, namespace)

    def populate_table(spec: TableSpec) -> None:
        warehouse.table(spec).append(read_table(spark, data_dir, f"stored_{spec.name}"))

    run_concurrently(
        spark,
        *(
            partial(populate_table, spec)
            for spec in (schemas.USERS, schemas.SONGS, schemas.ARTISTS)
        ),
    )
    return reset_warehouse(spark, namespace, location).describe()


def compact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records that have an artist, projected to the eleven compact CSV columns as strings."""
    return serving.compact_events(read_lines(spark, table_path(data_dir, "csv_lines")))


def typed_compact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact records with a numeric user, session, item and length, cast to the lookup table types."""
    records = serving.parse_play_records(
        read_lines(spark, table_path(data_dir, "csv_lines"))
    )
    return serving.heard(filter_valid_records(records)).drop("compact")


def compact_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the compact, fully quoted CSV and read its lines back, excluding headers."""
    output_dir = scratch_folder(spark, "compact_csv")
    serving.export_compact_csv(spark, table_path(data_dir, "csv_lines"), output_dir)
    return read_lines(spark, output_dir).filter("line_no > 1").select("line")


def serving_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving load and return the union of the three lookup tables, with each row tagged by table name."""
    tables = serving.load(
        spark, table_path(data_dir, "csv_lines"), scratch_folder(spark, "serving")
    ).tables
    tagged_dfs = (
        tables.read(spec).withColumn("table_name", lit(spec.name))
        for spec in serving.TABLES
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    ).select(
        "table_name",
        "user_id",
        "session_id",
        "item_in_session",
        "artist",
        "song",
        "length",
        "first_name",
        "last_name",
    )


def _load_serving_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> serving.ServingTables:
    tables = serving.ServingTables(Warehouse(spark, scratch_folder(spark, "serving")))
    tables.load(table_path(data_dir, "csv_lines"), (spec,))
    return tables


def session_item_lookup(
    spark: SparkSession, data_dir: str, session_id: int = 338, item: int = 4
) -> DataFrame:
    """Look up the artist, song and length played at a given position in a session."""
    return _load_serving_table(spark, data_dir, serving.SESSION_ITEMS).session_item(
        session_id, item
    )


def user_session_playlist(
    spark: SparkSession, data_dir: str, user_id: int = 10, session_id: int = 182
) -> DataFrame:
    """Return the songs a user played in a session, in play order."""
    return _load_serving_table(spark, data_dir, serving.USER_SESSIONS).playlist(
        user_id, session_id
    )


def song_listeners(
    spark: SparkSession, data_dir: str, title: str = "Lanterns Over Velmora"
) -> DataFrame:
    """Return every user who listened to the given song title."""
    return _load_serving_table(spark, data_dir, serving.SONG_LISTENERS).listeners(title)


def session_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged log in three batches and return the song played at each position of each session."""
    table = scratch_table(spark, serving.SESSION_ITEMS)
    for events in split_into_loads(
        read_table(spark, data_dir, "activity_log"), BIWEEKLY_CUTOFFS
    ):
        upsert(table, serving.heard(events), ["arrival_id"])
    return table.read()
