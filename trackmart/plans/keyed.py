"""The keyed load: exactly-once ingestion of JSON files into a star schema with unique keys.

Files are loaded in numbered commits using write-audit-publish. Each commit writes a draft of every table under its load
number, validates the new keys, and records its files in a ledger table. Only then are the drafts published. A commit
that fails validation or is interrupted before its ledger entry is invisible to readers and is rewritten by the next
run. A commit interrupted after its ledger entry is published the next time the star schema is opened.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart import schemas
from trackmart.operators.loads import get_next_id
from trackmart.operators.merge import new_keys, apply_upsert
from trackmart.operators.ordering import number_in_file_order
from trackmart.quality.constraints import check_constraints, enforce_constraints
from trackmart.schemas import (
    ARTISTS,
    EVENT_QUARANTINE,
    LOAD_ORDER,
    SONGPLAYS,
    SONGS,
    SONG_QUARANTINE,
    TIME,
    USERS,
)
from trackmart.session import run_concurrently
from trackmart.sources.json_records import parse_json
from trackmart.sources.lines import list_files, read_lines
from trackmart.sources.records import (
    quarantine_invalid_records,
    quarantine_incomplete_rows,
    filter_valid_records,
)
from trackmart.sources.staging import JSON_SUFFIX, first_nonblank_lines
from trackmart.star import dimensions, facts
from trackmart.star.events import plays
from trackmart.storage import (
    TableSpec,
    Warehouse,
    materialize,
    materialize_measured,
    temporary_steps,
)

_log = logging.getLogger(__name__)

LOADED_SONG_FILES = TableSpec("loaded_song_files", {"file_path": "string"})
LOADED_LOG_FILES = TableSpec("loaded_log_files", {"file_path": "string"})
# Maps each ledger to the tables included in its commits.
_COMMITTED = {
    LOADED_SONG_FILES.name: (SONGS, ARTISTS, SONG_QUARANTINE),
    LOADED_LOG_FILES.name: (USERS, TIME, EVENT_QUARANTINE, SONGPLAYS),
}


class _CommitBatch(NamedTuple):
    """The input files and parsed records for one commit."""

    ledger: TableSpec
    load_no: int
    files: DataFrame
    records: DataFrame
    is_last: bool


class KeyedStarSchema:
    """A star schema in a warehouse, with unique keys enforced on load."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        specs = chain((LOADED_SONG_FILES, LOADED_LOG_FILES), *_COMMITTED.values())
        self._tables = {spec.name: warehouse.table(spec) for spec in specs}
        for ledger_name in _COMMITTED:
            self._publish(ledger_name)

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the committed rows of a table."""
        return self._tables[spec.name].read()

    @temporary_steps()
    def load(
        self,
        song_folder: str,
        log_folder: str,
        files_per_commit: int | None = None,
        max_commits: int | None = None,
    ) -> None:
        """Load all uncommitted `.json` files: the song catalog first, then the logs in path order.

        `files_per_commit` limits how many log files must be reprocessed after an interruption. `max_commits` ends the
        run early, for example to fit a batch window; the next run resumes from the last commit.
        """
        if any(
            limit is not None and limit < 1 for limit in (files_per_commit, max_commits)
        ):
            raise ValueError("files_per_commit and max_commits must be at least 1")
        parse_logs = partial(parse_json, fields=schemas.LOG_FIELDS)
        read_log_batch = partial(
            self._next_batch, LOADED_LOG_FILES, log_folder, parse_logs, files_per_commit
        )
        for commit_no in count(1):
            with temporary_steps():
                # Parse the first log batch while the catalog loads; only the song lookup depends on the catalog.
                catalog_tasks = (
                    [partial(self._load_catalog, song_folder)] if commit_no == 1 else []
                )
                batch, *_ = run_concurrently(self.spark, read_log_batch, *catalog_tasks)
                if batch:
                    self._load_logs(batch)
            if not batch or batch.is_last or commit_no == max_commits:
                return

    def _load_catalog(self, song_folder: str) -> None:
        batch = self._next_batch(
            LOADED_SONG_FILES,
            song_folder,
            lambda lines: parse_json(first_nonblank_lines(lines), schemas.SONG_FIELDS),
        )
        if not batch:
            return

        def build_new_rows(
            spec: TableSpec, select_columns: Callable[..., DataFrame]
        ) -> DataFrame:
            rows = dimensions.conform_keyed_rows(
                spec, select_columns(filter_valid_records(batch.records), *LOAD_ORDER)
            )
            return new_keys(self.read(spec), rows, spec.key, LOAD_ORDER)

        self._commit(
            batch,
            (SONGS, lambda: build_new_rows(SONGS, dimensions.song_columns)),
            (ARTISTS, lambda: build_new_rows(ARTISTS, dimensions.artist_columns)),
            (SONG_QUARANTINE, lambda: quarantine_invalid_records(batch.records)),
        )

    def _load_logs(self, batch: _CommitBatch) -> None:
        events = filter_valid_records(batch.records)
        valid_plays = plays(events, *facts.FACT_REQUIRED_COLUMNS)
        incomplete_plays = quarantine_incomplete_rows(
            plays(events), facts.FACT_REQUIRED_COLUMNS
        )

        def build_songplays() -> DataFrame:
            start_id = get_next_id(self._tables[SONGPLAYS.name], "songplay_id")
            numbered = number_in_file_order(valid_plays, "songplay_id", start_id)
            matched = facts.look_up_songs(
                numbered,
                facts.build_dimension_lookup(self.read(SONGS), self.read(ARTISTS)),
            )
            return matched.withColumnRenamed("ts", "start_time")

        self._commit(
            batch,
            (SONGPLAYS, build_songplays),
            (
                USERS,
                lambda: apply_upsert(
                    self.read(USERS),
                    valid_plays,
                    USERS.key,
                    LOAD_ORDER,
                    update=["level"],
                ),
            ),
            (
                TIME,
                lambda: dimensions.build_new_time_rows(valid_plays, self.read(TIME)),
            ),
            (
                EVENT_QUARANTINE,
                lambda: quarantine_invalid_records(batch.records).union(
                    incomplete_plays
                ),
            ),
        )

    def _next_batch(
        self,
        ledger: TableSpec,
        location: str,
        parse: Callable[[DataFrame], DataFrame],
        limit: int | None = None,
    ) -> _CommitBatch | None:
        self._publish(ledger.name)
        all_files = list_files(self.spark, location, JSON_SUFFIX).distinct()
        pending_files = all_files.join(self.read(ledger), "file_path", "left_anti")
        files, metrics = materialize_measured(
            pending_files.orderBy("file_path").limit(limit) if limit else pending_files,
            count=F.count("*"),
            first=F.min("file_path"),
            last=F.max("file_path"),
        )
        if not metrics["count"]:
            return None
        _log.info("loading %(count)d files, from %(first)s to %(last)s", metrics)
        lines = read_lines(
            self.spark,
            location,
            JSON_SUFFIX,
            between=(metrics["first"], metrics["last"]),
        )
        records = materialize(parse(lines.join(files, "file_path", "left_semi")))
        return _CommitBatch(
            ledger,
            self._tables[ledger.name].last_load + 1,
            files,
            records,
            metrics["count"] != limit,
        )

    def _commit(
        self, batch: _CommitBatch, *outputs: tuple[TableSpec, Callable[[], DataFrame]]
    ) -> None:
        def write_draft(spec: TableSpec, rows: Callable[[], DataFrame]) -> None:
            audit = partial(_validate_keys, spec) if spec.key else None
            self._tables[spec.name].draft(rows(), batch.load_no, audit)

        run_concurrently(
            self.spark, *(partial(write_draft, spec, rows) for spec, rows in outputs)
        )
        self._tables[batch.ledger.name].append(batch.files, batch.load_no)
        self._publish(batch.ledger.name)

    def _publish(self, ledger_name: str) -> None:
        """Publish any remaining drafts from the ledger's latest commit, dimensions before facts."""
        if load_no := self._tables[ledger_name].last_load:
            for spec in _COMMITTED[ledger_name]:
                self._tables[spec.name].publish(load_no, replacing=spec is USERS)


def _validate_keys(spec: TableSpec, rows: DataFrame) -> None:
    enforce_constraints(
        check_constraints(rows.select(*spec.required), spec), unique_keys=True
    )


def load(
    spark: SparkSession,
    song_folder: str,
    log_folder: str,
    location: str,
    namespace: str | None = None,
    files_per_commit: int | None = None,
    max_commits: int | None = None,
) -> KeyedStarSchema:
    """Start or resume loading the star schema at `location`. See `KeyedStarSchema.load`."""
    star = KeyedStarSchema(Warehouse(spark, location, namespace))
    star.load(song_folder, log_folder, files_per_commit, max_commits)
    return star
