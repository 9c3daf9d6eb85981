"""The dated load: a scheduled daily or hourly job, with backfill support.

A run stages its logs and song catalog, loads the fact table, overwrites the dimensions and runs data quality checks.
Each run overwrites only its own partitions, so runs are idempotent, safe to retry, and can execute in any order.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, explode, expr, when

from trackmart import schemas
from trackmart.functions.numbers import truncate_toward_zero
from trackmart.operators.conform import conform_to_schema
from trackmart.operators.loads import LoadMode, load_dimension, load_fact
from trackmart.operators.ordering import can_write_without_shuffle
from trackmart.plans.schedule import DAILY, Schedule, render_path_template
from trackmart.quality.checks import Check, enforce_checks, run_checks
from trackmart.schemas import MAX_TEXT_BYTES, SONG_QUARANTINE, USERS, with_column_types
from trackmart.session import create_literal_df, run_sql_with_tables, run_concurrently
from trackmart.sources.csv_records import CsvFormat, parse_csv
from trackmart.sources.json_records import (
    fields_from_paths,
    parse_json,
    read_json_paths,
)
from trackmart.sources.lines import longest_matching_prefix, read_lines
from trackmart.sources.records import (
    IS_INVALID,
    quarantine_invalid_records,
    quarantine_incomplete_rows,
    filter_valid_records,
)
from trackmart.sources.staging import JSON_SUFFIX
from trackmart.sources.tree import require_input
from trackmart.star import dimensions, facts
from trackmart.star.events import IS_PLAY, plays
from trackmart.storage import (
    Table,
    TableSpec,
    Warehouse,
    materialize,
    materialize_split,
    temporary_steps,
)

_log = logging.getLogger(__name__)

# This warehouse truncates durations and coordinates to whole numbers. They remain doubles so that any source value fits.
STAGING_EVENTS = DAILY.split(schemas.STAGING_EVENTS)
STAGING_SONGS = with_column_types(schemas.STAGING_SONGS, catalog="string")
SONGPLAYS = DAILY.split(schemas.HASHED_SONGPLAYS)
SONGS = with_column_types(schemas.SONGS, duration="double")
ARTISTS = with_column_types(schemas.ARTISTS, latitude="double", longitude="double")
TIME = schemas.TIME_BY_SECOND
EVENT_QUARANTINE = DAILY.split(schemas.EVENT_QUARANTINE)
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
TABLES = (*STAGING_TABLES, *STAR_TABLES)

LOG_TEMPLATE = "log_data/{ds:%Y}/{ds:%m}/{ds}-events"
KEY_CHECKS = (
    Check("users_null_id", "SELECT count(*) FROM users WHERE user_id IS NULL", 0),
    Check("songs_null_id", "SELECT count(*) FROM songs WHERE song_id IS NULL", 0),
)
STEPS = ("stage", "fact", "dimensions", "further", "checks")
# Spark limits the files per task, so capping records per file bounds each task's sort regardless of compression ratio.
_RECORDS_PER_FILE = 20_000


@dataclass(frozen=True)
class TableLoadOverride:
    """A custom query or load mode for one table. Unset fields fall back to the defaults.

    The SQL can reference staging tables, star tables and earlier custom tables by unqualified name. Its columns map to
    a star table's columns by position. Dimensions and custom tables are overwritten unless the mode is `append`. The
    fact table holds history and cannot be fully overwritten: a run filters the query result to its own dates and
    overwrites only those partitions, unless the mode is `append`.
    """

    sql: str | None = None
    mode: LoadMode | None = None


@dataclass(frozen=True)
class DatedConfig:
    """Input paths, output location and retry policy for the dated load.

    The templates render the path prefix of a run's files, relative to the input folder, from the run date `{ds}` and
    timestamp `{at}`. By default, every run reads the full song catalog. Logs are `.json` files parsed by field name,
    unless a JSONPaths file or a CSV format is given. `loads` overrides how star tables are loaded and defines custom
    tables, which are loaded in the order given.
    """

    log_folder: str
    song_folder: str
    warehouse: str
    namespace: str | None = None
    log_template: str = LOG_TEMPLATE
    song_template: str = ""
    schedule: Schedule = DAILY
    log_paths_file: str | None = None
    log_csv_format: CsvFormat | None = None
    loads: Mapping[str, TableLoadOverride] = field(default_factory=dict)
    checks: Sequence[Check] = KEY_CHECKS
    retries: int = 3
    retry_delay_seconds: float = 300

    def __post_init__(self) -> None:
        ingested_tables = {
            spec.name for spec in (*STAGING_TABLES, EVENT_QUARANTINE, SONG_QUARANTINE)
        }
        for name, override in self.loads.items():
            if override.mode not in (
                None,
                "append",
                *(() if name == SONGPLAYS.name else ("replace",)),
            ):
                raise ValueError(f"{name} has no mode {override.mode!r}")
            if name in ingested_tables or not name.isidentifier():
                raise ValueError(f"{name!r} cannot be filled by a query")
            if name in self.further_tables and not override.sql:
                raise ValueError(f"the further table {name} needs SQL")

    @property
    def further_tables(self) -> list[str]:
        """Names of the custom tables that `loads` defines in addition to the star schema."""
        return [
            name
            for name in self.loads
            if name not in {spec.name for spec in STAR_TABLES}
        ]


def run(
    spark: SparkSession, config: DatedConfig, ds: date, stop_after: str = STEPS[-1]
) -> Warehouse:
    """Load one date or, on an hourly schedule, one hour."""
    return backfill(spark, config, ds, ds, stop_after)


def backfill(
    spark: SparkSession,
    config: DatedConfig,
    first_run: date,
    last_run: date,
    stop_after: str = STEPS[-1],
) -> Warehouse:
    """Load all runs from `first_run` to `last_run` in one pass, up to and including the step `stop_after`."""
    job = DatedRun(spark, config, config.schedule.runs(first_run, last_run))
    tasks_by_step = {
        "stage": (job.stage_events, job.stage_songs),
        "fact": (job.load_songplays,),
        "dimensions": (job.load_users, job.load_songs, job.load_artists, job.load_time),
        "further": [partial(job.load_further, name) for name in config.further_tables],
        "checks": (job.check_quality,),
    }
    for step in STEPS[: STEPS.index(stop_after) + 1]:
        _log.info("step %s for %s to %s", step, first_run, last_run)
        retryable_tasks = [
            partial(_run_with_retries, step, task, config)
            for task in tasks_by_step[step]
        ]
        for task_group in (
            [[task] for task in retryable_tasks]
            if step == "further"
            else [retryable_tasks]
        ):
            run_concurrently(spark, *task_group)
    return job.warehouse


def reconcile_row_counts(warehouse: Warehouse) -> DataFrame:
    """Reconcile row counts per date across the staging, quarantine and fact tables.

    `extra_fact_rows` is the join fan-out from plays that match multiple catalog records. A negative value means plays
    are missing from the fact table, for example after a run that stopped before its fact step.
    """
    specs = (STAGING_EVENTS, EVENT_QUARANTINE, SONGPLAYS)
    staged, quarantined, songplays = (warehouse.table(spec).read() for spec in specs)
    is_incomplete = "array_contains(problems.reason, 'missing')"
    outcomes = (
        staged.selectExpr(
            "ds", f"if({IS_PLAY}, 'staged_plays', 'other_events') AS outcome"
        )
        .union(
            quarantined.selectExpr(
                "ds", f"if({is_incomplete}, 'incomplete_plays', 'rejected_records')"
            )
        )
        .union(songplays.selectExpr("ds", "'fact_rows'"))
    )
    outcome_names = (
        "rejected_records",
        "other_events",
        "staged_plays",
        "incomplete_plays",
        "fact_rows",
    )
    counts = outcomes.groupBy("ds").agg(
        *(expr(f"count_if(outcome = '{name}') AS {name}") for name in outcome_names)
    )
    return counts.withColumn(
        "extra_fact_rows", expr("fact_rows - (staged_plays - incomplete_plays)")
    )


class DatedRun:
    """The tasks for one or more scheduled runs.

    Each task reads only source files and persisted tables, so a scheduler can also run the tasks individually. A run
    with no input files produces no rows, but a missing input folder raises an error before anything is written.
    """

    def __init__(self, spark: SparkSession, config: DatedConfig, runs: Sequence[date]):
        for folder in (config.log_folder, config.song_folder):
            require_input(spark, folder)
        self.spark = spark
        self.config = config
        self.runs = runs
        self._run = config.schedule.column
        self._run_of_logs = {
            render_path_template(config.log_template, run): run for run in runs
        }
        if len(self._run_of_logs) < len(runs):
            raise ValueError(
                f"the template {config.log_template!r} gives several runs the same files"
            )
        self._runs_of_catalog: dict[str, list[date]] = {}
        for run in runs:
            self._runs_of_catalog.setdefault(
                render_path_template(config.song_template, run), []
            ).append(run)
        self.warehouse = Warehouse(spark, config.warehouse, config.namespace)

    def tables(self, queries: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Return the staging, star and custom tables as DataFrames, keyed by name.

        Opening a table lists all of its files. If SQL `queries` are given, staging and star tables are therefore
        skipped unless one of those queries or a custom table's query references them.
        """
        custom_queries = [
            self.config.loads[name].sql for name in self.config.further_tables
        ]
        specs = [
            spec
            for spec in TABLES
            if queries is None
            or spec.name in " ".join([*queries, *custom_queries]).lower()
        ]
        tables = {spec.name: self._table(spec).read() for spec in specs}
        for name in self.config.further_tables:
            columns = dict(
                run_sql_with_tables(
                    self.spark, self.config.loads[name].sql, tables
                ).dtypes
            )
            tables[name] = self._table(TableSpec(name, columns)).read()
        return tables

    @temporary_steps()
    def stage_events(self) -> None:
        """Overwrite the runs' partitions of staged events and of quarantined invalid records and incomplete plays."""
        routed = _route_records(self._log_records())
        records = materialize_split(
            routed, "is_aside", compression="zstd", maxRecordsPerFile=_RECORDS_PER_FILE
        )
        accepted, flagged = (
            records.filter(predicate).drop("is_aside")
            for predicate in ("NOT is_aside", "is_aside")
        )
        # Each log file belongs to a single run, so the partitioned write rarely needs a shuffle.
        events = filter_valid_records(accepted)
        skip_shuffle = can_write_without_shuffle(accepted, self._run)
        staged = _truncate_doubles(
            conform_to_schema(
                events, self.config.schedule.split(STAGING_EVENTS).columns
            )
        )
        incomplete = quarantine_incomplete_rows(
            plays(filter_valid_records(flagged)),
            facts.HASHED_FACT_REQUIRED_COLUMNS,
            self._run,
        )
        quarantined = quarantine_invalid_records(flagged, self._run).union(incomplete)
        run_concurrently(
            self.spark,
            lambda: self._table(STAGING_EVENTS).replace_partitions(
                staged, self.runs, skip_shuffle
            ),
            lambda: self._table(EVENT_QUARANTINE).replace_partitions(
                quarantined, self.runs
            ),
        )

    @temporary_steps()
    def stage_songs(self) -> None:
        """Overwrite the song staging and quarantine tables from the runs' catalogs, identified by the `catalog` column."""
        prefixes = list(self._runs_of_catalog)
        lines = read_lines(
            self.spark,
            self.config.song_folder,
            JSON_SUFFIX,
            prefixes if any(prefixes) else None,
        )
        lines = lines.withColumn(
            "catalog", longest_matching_prefix(col("file_path"), prefixes)
        )
        records = materialize(parse_json(lines, schemas.SONG_FIELDS, MAX_TEXT_BYTES))
        run_concurrently(
            self.spark,
            lambda: self._table(STAGING_SONGS).replace(
                _truncate_doubles(filter_valid_records(records))
            ),
            lambda: self._table(SONG_QUARANTINE).replace(
                quarantine_invalid_records(records)
            ),
        )

    def load_songplays(self) -> None:
        """Overwrite the runs' fact table partitions. Each play is joined to the catalog of its own run."""
        table = self._table(SONGPLAYS)
        run_filter = self.config.schedule.is_among

        def build_default() -> DataFrame:
            catalog = coalesce(
                *(
                    when(run_filter(runs), prefix)
                    for prefix, runs in self._runs_of_catalog.items()
                )
            )
            events = self._table(STAGING_EVENTS).read().withColumn("catalog", catalog)
            songs = self._staged_songs()
            return facts.build_hashed_songplays(
                events, songs, schemas.LOAD_ORDER, self._run, within=["catalog"]
            )

        df, mode = self._rows_and_mode(table, build_default)
        if mode == "append":
            load_fact(table, df.filter(run_filter(self.runs)))
        else:
            table.replace_partitions(df.filter(run_filter(self.runs)), self.runs)

    def load_users(self) -> None:
        """Rebuild the users dimension from the plays of all staged runs."""
        play_events = plays(
            self._table(STAGING_EVENTS).read(), *facts.HASHED_FACT_REQUIRED_COLUMNS
        )
        self._load_dimension(USERS, lambda: dimensions.distinct_users(play_events))

    def load_songs(self) -> None:
        """Rebuild the songs dimension from the staged catalog."""
        self._load_dimension(
            SONGS, lambda: dimensions.get_distinct_songs(self._staged_songs(), SONGS)
        )

    def load_artists(self) -> None:
        """Rebuild the artists dimension from the staged catalog."""
        self._load_dimension(
            ARTISTS,
            lambda: dimensions.get_distinct_artists(self._staged_songs(), ARTISTS),
        )

    def load_time(self) -> None:
        """Rebuild the time dimension with one row per fact row."""
        self._load_dimension(
            TIME,
            lambda: dimensions.build_time_dim_from_facts(self._table(SONGPLAYS).read()),
        )

    def load_further(self, name: str) -> None:
        """Load a custom table, inferring its schema from its query."""
        override = self.config.loads[name]
        df = run_sql_with_tables(self.spark, override.sql, self.tables())
        load_dimension(
            self._table(TableSpec(name, dict(df.dtypes))),
            df,
            override.mode or "replace",
        )

    def check_quality(self) -> None:
        """Run all data quality checks against the persisted tables, and raise if any check fails."""
        checks = self.config.checks
        enforce_checks(
            run_checks(self.spark, checks, self.tables([check.sql for check in checks]))
        )

    def _table(self, spec: TableSpec) -> Table:
        return self.warehouse.table(
            self.config.schedule.split(spec) if spec.partition_by else spec
        )

    def _staged_songs(self) -> DataFrame:
        return self._table(STAGING_SONGS).read()

    def _rows_and_mode(
        self, table: Table, build_default: Callable[[], DataFrame]
    ) -> tuple[DataFrame, LoadMode | None]:
        override = self.config.loads.get(table.spec.name, TableLoadOverride())
        if not override.sql:
            return build_default(), override.mode
        df = run_sql_with_tables(self.spark, override.sql, self.tables())
        return (
            conform_to_schema(df, table.spec.columns, by="position", strict=True),
            override.mode,
        )

    def _load_dimension(
        self, spec: TableSpec, build_default: Callable[[], DataFrame]
    ) -> None:
        table = self._table(spec)
        df, mode = self._rows_and_mode(table, build_default)
        load_dimension(table, df, mode or "replace")

    def _log_records(self) -> DataFrame:
        config = self.config
        if csv_format := config.log_csv_format:
            return parse_csv(
                self._log_lines("", csv_format.multiline),
                schemas.CSV_FIELDS,
                csv_format,
                MAX_TEXT_BYTES,
            )
        fields = schemas.LOG_FIELDS
        if config.log_paths_file:
            fields = fields_from_paths(
                read_json_paths(self.spark, config.log_paths_file),
                schemas.EVENT_COLUMNS,
            )
        return parse_json(self._log_lines(JSON_SUFFIX), fields, MAX_TEXT_BYTES)

    def _log_lines(self, suffix: str, keep_returns: bool = False) -> DataFrame:
        """Read the runs' log files, assigning each line to a run by file path rather than by event time."""
        prefixes = list(self._run_of_logs)
        lines = read_lines(
            self.spark,
            self.config.log_folder,
            suffix,
            prefixes,
            keep_returns=keep_returns,
        )
        columns = {"prefix": "string", self._run: self.config.schedule.data_type}
        run_lookup = broadcast(
            create_literal_df(self.spark, self._run_of_logs.items(), columns)
        )
        with_prefix = lines.withColumn(
            "prefix", longest_matching_prefix(col("file_path"), prefixes)
        )
        return with_prefix.join(run_lookup, "prefix").drop("prefix")


def _route_records(records: DataFrame) -> DataFrame:
    """Route each log record to staging or, when `is_aside` is true, to quarantine. Incomplete plays go to both."""
    missing_required = " OR ".join(
        f"{name} IS NULL" for name in facts.HASHED_FACT_REQUIRED_COLUMNS
    )
    destinations = f"""CASE
        WHEN {IS_INVALID} THEN array(true) WHEN {IS_PLAY} AND ({missing_required}) THEN array(false, true) ELSE array(false)
    END"""
    return records.withColumn("is_aside", explode(expr(destinations)))


def _truncate_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: truncate_toward_zero(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def _run_with_retries(step: str, task: Callable[[], None], config: DatedConfig) -> None:
    for retries_left in range(config.retries, 0, -1):
        try:
            return task()
        except Exception:
            _log.warning(
                "a task of step %s failed; %d retries left",
                step,
                retries_left,
                exc_info=True,
            )
            time.sleep(config.retry_delay_seconds)
    return task()
