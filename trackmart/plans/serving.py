"""Serving load: convert daily CSV files into one compact CSV and three lookup tables, one per query pattern.

Each table is sorted by its key across and within files. A lookup filters on the leading key columns, so Parquet
statistics prune all but the one or two row groups that can contain matching rows.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.loads import upsert
from trackmart.schemas import (
    CSV_FIELDS,
    EVENT_COLUMNS,
    EVENT_QUARANTINE,
    LOAD_ORDER,
    Field,
)
from trackmart.session import run_concurrently
from trackmart.sources.csv_records import parse_csv, write_quoted_csv
from trackmart.sources.lines import read_lines
from trackmart.sources.records import (
    quarantine_invalid_records,
    quarantine_incomplete_rows,
    filter_valid_records,
)
from trackmart.storage import TableSpec, Warehouse, materialize, temporary_steps

_log = logging.getLogger(__name__)

# The columns of the compact CSV, in order.
COMPACT_HEADER = (
    "artist",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "sessionId",
    "song",
    "userId",
)
# Numeric columns a record must have to be loaded. Other numeric columns are not validated.
REQUIRED_NUMERIC_COLUMNS = ("user_id", "session_id", "item_in_session", "length")


def _lookup_table_spec(
    name: str, key: tuple[str, ...], values: tuple[str, ...]
) -> TableSpec:
    types = {**EVENT_COLUMNS, "length": "float"}
    return TableSpec(
        name,
        {column: types[column] for column in key + values},
        key=key,
        required=key,
        cluster_by=key,
    )


SESSION_ITEMS = _lookup_table_spec(
    "session_item_hist",
    ("session_id", "item_in_session"),
    ("user_id", "artist", "song", "length"),
)
USER_SESSIONS = _lookup_table_spec(
    "user_session_hist",
    ("user_id", "session_id", "item_in_session"),
    ("artist", "song", "first_name", "last_name"),
)
SONG_LISTENERS = _lookup_table_spec(
    "song_title", ("song", "user_id"), ("first_name", "last_name")
)
TABLES = (SESSION_ITEMS, USER_SESSIONS, SONG_LISTENERS)


def compact_events(lines: DataFrame) -> DataFrame:
    """Return the compact columns, as strings, of the well-formed CSV records that have an artist."""
    string_fields = [
        field._replace(column=field.source, type="string") for field in CSV_FIELDS
    ]
    return (
        filter_valid_records(parse_csv(lines, string_fields))
        .filter("artist != ''")
        .select(*COMPACT_HEADER)
    )


def export_compact_csv(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> None:
    """Merge the daily CSV files into the compact CSV in a new folder."""
    write_quoted_csv(compact_events(read_lines(spark, csv_folder)), output_folder)


def parse_play_records(lines: DataFrame) -> DataFrame:
    """Return the CSV records that have an artist or are malformed, with the required numeric columns cast.

    The `compact` struct holds each record's compact CSV row, in which numbers keep their original formatting.
    """
    fields = [
        (
            field
            if field.column in REQUIRED_NUMERIC_COLUMNS
            else field._replace(type="string")
        )
        for field in CSV_FIELDS
    ]
    columns = {
        field.source: field.column for field in fields if field.source in COMPACT_HEADER
    }
    raw_columns = {
        source: f"{column}_text"
        for source, column in columns.items()
        if column in REQUIRED_NUMERIC_COLUMNS
    }
    records = parse_csv(
        lines,
        [
            *fields,
            *(
                Field(source, column, "string")
                for source, column in raw_columns.items()
            ),
        ],
    )
    compact = struct(
        *(
            col((columns | raw_columns)[source]).alias(source)
            for source in COMPACT_HEADER
        )
    ).alias("compact")
    records = records.select(
        *LOAD_ORDER, *columns.values(), compact, "record", "problems"
    )
    return records.filter(
        "artist != '' OR array_contains(problems.reason, 'malformed')"
    )


def heard(events: DataFrame) -> DataFrame:
    """Return the events that have an artist and all required numeric columns, regardless of page."""
    return filter_complete_rows(events.filter("artist != ''"), REQUIRED_NUMERIC_COLUMNS)


class ServingTables:
    """The three lookup tables in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, namespace: str | None = None
    ) -> ServingTables:
        """Open the tables at `location`. The default namespace is derived from a hash of the location."""
        default_namespace = (
            f"serving_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        )
        return cls(Warehouse(spark, location, namespace or default_namespace))

    @temporary_steps()
    def load(self, csv_folder: str, tables: tuple[TableSpec, ...] = TABLES) -> None:
        """Upsert the CSV records in file and line order, keeping the last complete record per key."""
        self.load_records(
            materialize(
                parse_play_records(read_lines(self.spark, csv_folder)).drop("compact")
            ),
            tables,
        )

    def load_records(
        self, records: DataFrame, tables: tuple[TableSpec, ...] = TABLES
    ) -> None:
        """Upsert materialized records from `parse_play_records`, and quarantine the invalid or incomplete ones."""
        valid_df = filter_valid_records(records)
        rejected_df = quarantine_invalid_records(records).union(
            quarantine_incomplete_rows(valid_df, REQUIRED_NUMERIC_COLUMNS)
        )
        quarantine = self.warehouse.table(EVENT_QUARANTINE)
        run_concurrently(
            self.spark,
            lambda: quarantine.append(
                rejected_df.join(
                    quarantine.read(), [*LOAD_ORDER, "record"], "left_anti"
                )
            ),
            *(partial(self._upsert, spec, heard(valid_df)) for spec in tables),
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of one lookup table."""
        return self.warehouse.table(spec).read()

    def session_item(self, session_id: int, item_in_session: int) -> DataFrame:
        """Look up the song played at a given position in a session."""
        predicate = (col("session_id") == session_id) & (
            col("item_in_session") == item_in_session
        )
        return (
            self.read(SESSION_ITEMS)
            .filter(predicate)
            .select("artist", "song", "length")
        )

    def playlist(self, user_id: int, session_id: int) -> DataFrame:
        """Return the songs a user played in a session, in playback order."""
        predicate = (col("user_id") == user_id) & (col("session_id") == session_id)
        return (
            self.read(USER_SESSIONS)
            .filter(predicate)
            .drop("user_id", "session_id")
            .orderBy("item_in_session")
        )

    def listeners(self, title: str) -> DataFrame:
        """Return the users who played a song with this title, ordered by user ID."""
        return (
            self.read(SONG_LISTENERS)
            .filter(col("song") == title)
            .drop("song")
            .orderBy("user_id")
        )

    def tear_down(self) -> None:
        """Drop the three tables."""
        self.warehouse.drop(spec.name for spec in TABLES)

    def _upsert(self, spec: TableSpec, df: DataFrame) -> None:
        upsert(self.warehouse.table(spec), df, LOAD_ORDER)


class ServingLoadResult(NamedTuple):
    """The loaded tables, and the path and record count of the compact CSV."""

    tables: ServingTables
    compact_csv: str
    compact_records: int


@temporary_steps()
def load(
    spark: SparkSession, csv_folder: str, location: str, namespace: str | None = None
) -> ServingLoadResult:
    """Write a new compact CSV and load the three tables under `location`, in a single pass over the input files."""
    tables = ServingTables.at(spark, location, namespace)
    compact_csv = (
        f"{tables.warehouse.location}/compact_csv/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    records = materialize(parse_play_records(read_lines(spark, csv_folder)))
    compact_df = records.filter("artist != ''").select("compact.*")
    export = partial(write_quoted_csv, compact_df, compact_csv)
    count, *_ = run_concurrently(
        spark,
        compact_df.count,
        export,
        partial(tables.load_records, records.drop("compact")),
    )
    _log.info("wrote %d records to %s", count, compact_csv)
    return ServingLoadResult(tables, compact_csv, count)
