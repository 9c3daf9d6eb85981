"""Run the load pipelines and built-in queries from the command line."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from trackmart import schemas
from trackmart.errors import DataError
from trackmart.plans import dated, keyed, serving, staged
from trackmart.plans.reset import LAYOUTS, reset_warehouse
from trackmart.plans.schedule import DAILY, HOURLY
from trackmart.quality.checks import Check, enforce_checks, run_checks
from trackmart.registry import all_queries
from trackmart.session import build_session
from trackmart.sources import staging
from trackmart.sources.csv_records import CsvFormat
from trackmart.star.erasure import erase_users
from trackmart.storage import Table, Warehouse, materialize, temporary_steps
from trackmart.storage.rewrites import TARGET_FILE_BYTES, compact
from trackmart.streaming import appends, upserts, windows
from trackmart.streaming.job import BATCH_BYTES

_LOCATION_HELP = {
    "logs": "folder of JSON logs, or a .parquet archive of one",
    "songs": "folder of JSON song files, or a .parquet archive of one",
    "csv": "folder of daily CSV files, or a .parquet archive of one",
    "warehouse": "folder of the tables",
}
_STAGED_KINDS = {
    "logs": (schemas.STAGING_EVENTS, schemas.LOG_FIELDS),
    "songs": (schemas.STAGING_SONGS, schemas.SONG_FIELDS),
    "csv": (schemas.STAGING_CSV_EVENTS, schemas.CSV_FIELDS),
}
# Job name -> (job class, whether it needs a static table: the song catalog or the existing users).
_STREAM_JOBS = {
    "log_ingest": (appends.LogIngest, False),
    "songplays": (appends.SongplayFeed, True),
    "drop_resent": (appends.ResendFilter, False),
    "users": (upserts.UserLevels, True),
    "song_listeners": (upserts.SongListeners, False),
    "hourly_plays": (windows.HourlyPlays, False),
    "trending_songs": (windows.TrendingSongs, False),
    "upgrade_attribution": (windows.UpgradeAttribution, False),
    "listening_spells": (windows.ListeningSpells, False),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit status: 0 on success, 1 on a `DataError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trackmart").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    try:
        args.run(spark or build_session(args.master), args)
    except DataError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _read_json(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _read_checks(path: str) -> list[Check]:
    return [Check(**check) for check in _read_json(path)]


def _parse_date_or_hour(text: str) -> date:
    return datetime.fromisoformat(text) if "T" in text else date.fromisoformat(text)


def _get_layout_tables(spark: SparkSession, args: argparse.Namespace) -> list[Table]:
    warehouse = Warehouse(spark, args.warehouse, getattr(args, "namespace", None))
    return [warehouse.table(spec) for specs in LAYOUTS[args.layout] for spec in specs]


def _keyed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load JSON files into a star schema with unique keys, resuming after any interruption."""
    keyed.load(
        spark,
        args.songs,
        args.logs,
        args.warehouse,
        args.namespace,
        args.files_per_commit,
        args.max_commits,
    )


def _staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bulk-load two staging tables and append them to the star schema."""
    staged.load(spark, staged.StagedConfig.from_file(args.config))


def _dated(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one date or hour, or backfill a range of them."""
    overrides = _read_json(args.loads) if args.loads else {}
    config = dated.DatedConfig(
        args.logs,
        args.songs,
        args.warehouse,
        args.namespace,
        args.template,
        args.song_template,
        HOURLY if args.hourly else DAILY,
        loads={
            name: dated.TableLoadOverride(**override)
            for name, override in overrides.items()
        },
        checks=_read_checks(args.checks) if args.checks else dated.KEY_CHECKS,
        retry_delay_seconds=args.retry_delay,
    )
    dated.backfill(spark, config, args.date, args.through or args.date, args.stop_after)


def _serving(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the compact CSV and load the three lookup tables."""
    serving.load(spark, args.csv, args.warehouse, args.namespace)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the lookup tables."""
    tables = serving.ServingTables.at(spark, args.warehouse, args.namespace)
    if args.item:
        result_df = tables.session_item(*args.item)
    else:
        result_df = (
            tables.playlist(*args.playlist)
            if args.playlist
            else tables.listeners(args.listeners)
        )
    result_df.show(args.rows, truncate=False)


def _tear_down(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the three lookup tables."""
    serving.ServingTables.at(spark, args.warehouse, args.namespace).tear_down()


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append input files of one kind to their staging table and quarantine bad records."""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    spec, fields = _STAGED_KINDS[args.kind]
    spec = (
        schemas.STAGING_MULTILINE_CSV if args.kind == "csv" and args.multiline else spec
    )
    tables = warehouse.table(spec), warehouse.table(schemas.QUARANTINE)
    if args.kind == "csv":
        csv_format = CsvFormat(
            args.delimiter, args.quote, args.header_lines, args.multiline
        )
        staging.stage_csv(args.folder, fields, *tables, csv_format, args.strict)
    elif args.paths_file:
        staging.stage_json_by_paths(args.folder, args.paths_file, *tables, args.strict)
    else:
        staging.stage_json(args.folder, fields, *tables, args.strict)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL checks against a star schema, print the report, and fail if any check does."""
    checks = _read_checks(args.checks)
    tables = {
        table.spec.name: table.read() for table in _get_layout_tables(spark, args)
    }
    with temporary_steps():
        report_df = materialize(run_checks(spark, checks, tables, value_type="string"))
        report_df.show(len(checks), truncate=False)
        enforce_checks(report_df)


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop all tables in a namespace and create empty star schema tables."""
    reset_warehouse(
        spark, args.namespace, args.warehouse, args.layout, args.with_staging
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage JSON log files as they land in a folder."""
    job = appends.LogIngest(Warehouse(spark, args.warehouse, args.namespace))
    job.watch(args.logs, interval=args.interval).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables from Parquet files in a landing folder."""
    job_class, needs_static = _STREAM_JOBS[args.job]
    if needs_static != bool(args.static):
        raise SystemExit(
            f"the job {args.job} {'needs' if needs_static else 'takes no'} --static"
        )
    static_dfs = [spark.read.parquet(args.static)] if needs_static else []
    job = job_class(Warehouse(spark, args.warehouse, args.namespace), *static_dfs)
    job.follow(args.landing, args.batch_bytes, args.interval).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the star schema and staging tables."""
    for table in _get_layout_tables(spark, args):
        print(
            "{}: {} files before, {} after".format(
                table.spec.name, *compact(table, args.file_bytes)
            )
        )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase users from the star schema and staging tables, and list the stale files that still need deleting."""
    tables = [
        table
        for table in _get_layout_tables(spark, args)
        if "user_id" in table.spec.columns
    ]
    for name, erasure in erase_users(spark.read.parquet(args.requests), tables).items():
        print(
            f"{name}: {erasure.erased_rows} rows erased",
            *(f"delete {path}" for path in erasure.left),
            sep="; ",
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query against a data directory."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trackmart", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[..., None], *locations: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for location in locations:
            command_parser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        if "warehouse" in locations:
            command_parser.add_argument(
                "--namespace",
                required=handler is _reset,
                help="catalog namespace of the tables",
            )
        return command_parser

    subparser = add_command("keyed", _keyed, "songs", "logs", "warehouse")
    subparser.add_argument(
        "--files-per-commit", type=int, help="log files per commit; by default all"
    )
    subparser.add_argument(
        "--max-commits", type=int, help="stop after this many commits"
    )

    add_command("staged", _staged).add_argument(
        "config", help="INI file with a [load] section"
    )

    subparser = add_command("dated", _dated, "songs", "logs", "warehouse")
    subparser.add_argument(
        "--date",
        type=_parse_date_or_hour,
        required=True,
        help="such as 2024-12-31, or 2024-12-31T05",
    )
    subparser.add_argument(
        "--through", type=_parse_date_or_hour, help="last run of a backfill"
    )
    subparser.add_argument(
        "--hourly",
        action="store_true",
        help="a run per hour; the template then needs {at:%%H}",
    )
    subparser.add_argument(
        "--template",
        default=dated.LOG_TEMPLATE,
        help="start of a run's paths below --logs",
    )
    subparser.add_argument(
        "--song-template", default="", help="start of a run's paths below --songs"
    )
    subparser.add_argument(
        "--loads",
        help="JSON file with an object that has sql, mode or both for each table",
    )
    subparser.add_argument(
        "--checks", help="JSON file with the checks to run instead of the usual ones"
    )
    subparser.add_argument("--stop-after", choices=dated.STEPS, default=dated.STEPS[-1])
    subparser.add_argument(
        "--retry-delay",
        type=float,
        default=dated.DatedConfig.retry_delay_seconds,
        help="in seconds",
    )

    add_command("serving", _serving, "csv", "warehouse")
    add_command("tear-down", _tear_down, "warehouse")
    lookup_group = add_command(
        "lookup", _lookup, "warehouse"
    ).add_mutually_exclusive_group(required=True)
    lookup_group.add_argument("--item", nargs=2, type=int, metavar=("SESSION", "ITEM"))
    lookup_group.add_argument(
        "--playlist", nargs=2, type=int, metavar=("USER", "SESSION")
    )
    lookup_group.add_argument("--listeners", metavar="TITLE")

    subparser = add_command("stage", _stage, "warehouse")
    subparser.add_argument("kind", choices=_STAGED_KINDS)
    subparser.add_argument(
        "folder", help="folder of the files, or a .parquet archive of one"
    )
    subparser.add_argument(
        "--paths-file", help="JSON-paths file; by default, keys are matched by name"
    )
    subparser.add_argument("--delimiter", default=CsvFormat.delimiter)
    subparser.add_argument("--quote", default=CsvFormat.quote)
    subparser.add_argument("--header-lines", type=int, default=CsvFormat.header_lines)
    subparser.add_argument(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    subparser.add_argument(
        "--strict", action="store_true", help="fail on any bad record"
    )

    subparser = add_command("check", _check)
    subparser.add_argument(
        "checks",
        help="JSON file with a list of objects that have name, sql and expected",
    )
    subparser.add_argument(
        "--warehouse", required=True, help=_LOCATION_HELP["warehouse"]
    )
    subparser.add_argument("--layout", choices=LAYOUTS, default="keyed")

    subparser = add_command("reset", _reset, "warehouse")
    subparser.add_argument("--layout", choices=LAYOUTS, default="keyed")
    subparser.add_argument("--with-staging", action="store_true")

    subparser = add_command("ingest", _ingest, "logs", "warehouse")
    subparser.add_argument(
        "--interval", help="such as '1 minute'; by default, stop after catching up"
    )

    subparser = add_command("stream", _stream, "warehouse")
    subparser.add_argument("job", choices=_STREAM_JOBS)
    subparser.add_argument(
        "landing", help="folder where Parquet files of events, or of log lines, land"
    )
    subparser.add_argument(
        "--static",
        help="Parquet table of the song catalog for songplays, of stored users for users",
    )
    subparser.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)
    subparser.add_argument(
        "--interval", help="such as '1 minute'; by default, stop after catching up"
    )

    subparser = add_command("compact", _compact, "warehouse")
    subparser.add_argument("--layout", choices=LAYOUTS, required=True)
    subparser.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    subparser = add_command("erase", _erase, "warehouse")
    subparser.add_argument("requests", help="Parquet table with a column user_id")
    subparser.add_argument("--layout", choices=LAYOUTS, required=True)

    subparser = add_command("query", _query)
    subparser.add_argument("name", choices=all_queries(), metavar="NAME")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser
