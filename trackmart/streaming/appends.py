"""Append-only streaming jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, isnull, xxhash64
from pyspark.sql.streaming import StreamingQuery

from trackmart import schemas
from trackmart.functions.times import date_in_filter, partition_date, utc_time
from trackmart.session import run_concurrently
from trackmart.sources.json_records import parse_json
from trackmart.sources.lines import LINES_DDL, clean_lines, number_lines
from trackmart.sources.records import (
    IS_INVALID,
    quarantine_invalid_records,
    quarantine_incomplete_rows,
)
from trackmart.sources.staging import JSON_SUFFIX
from trackmart.star import facts
from trackmart.star.events import IS_PLAY, plays
from trackmart.storage import (
    Table,
    TableSpec,
    Warehouse,
    materialize,
    materialize_split,
)
from trackmart.storage.files import Folder
from trackmart.streaming.job import LANDING_READ_OPTIONS, StreamJob

LIVE_SONGPLAYS = TableSpec(
    "live_songplays",
    {
        "arrival_id": "bigint",
        "start_time": "timestamp_ntz",
        **{name: schemas.SONGPLAYS.columns[name] for name in facts.FACT_DETAIL_COLUMNS},
    },
    key=("arrival_id",),
)
DISTINCT_EVENTS = TableSpec(
    "distinct_events",
    {**schemas.EVENT_COLUMNS, "event_hash": "bigint", "event_date": "date"},
    partition_by="event_date",
)


def _append_idempotently(load_no: int, *outputs: tuple[Table, DataFrame]) -> None:
    """Append each output to its table, skipping any that an earlier attempt at this batch already committed."""
    pending_appends = [
        partial(table.append, df, load_no)
        for table, df in outputs
        if table.last_load < load_no
    ]
    run_concurrently(outputs[0][0].spark, *pending_appends)


class LogIngest(StreamJob):
    """Stages a stream of numbered JSON log lines, and quarantines invalid records with their raw text."""

    INPUT_DDL = LINES_DDL

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.staging = self.open_table(schemas.STAGING_EVENTS)
        self.rejects = self.open_table(schemas.EVENT_QUARANTINE)

    def watch(
        self, log_folder: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Stream existing and new `.json` files under `log_folder`. Use `follow` for lines archived as Parquet."""
        reader = self.spark.readStream.options(
            **LANDING_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        text_df = reader.text(
            log_folder, lineSep="\n", pathGlobFilter=f"*{JSON_SUFFIX}"
        )
        path_col = (
            Folder(self.spark, log_folder)
            .name_of(col("_metadata.file_path"))
            .alias("file_path")
        )
        lines_df = text_df.select(
            path_col, expr("_metadata.file_block_start AS block"), expr("value AS text")
        )
        return self.start(lines_df, interval)

    def process(self, batch_df: DataFrame, load_no: int) -> None:
        def write_quarantine(invalid_df: DataFrame) -> None:
            _append_idempotently(
                load_no, (self.rejects, quarantine_invalid_records(invalid_df))
            )

        if self.staging.last_load < load_no:
            lines_df = clean_lines(
                batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
            )
            self.staging.append_except(
                parse_json(lines_df, schemas.LOG_FIELDS),
                IS_INVALID,
                write_quarantine,
                load_no,
            )

    def result(self) -> DataFrame:
        """Return the staged, rejected and play counts and the timestamp range for each file."""
        staged_df = self.staging.read().selectExpr(
            "file_path", "true AS valid", "page", "ts"
        )
        records_df = staged_df.union(
            self.rejects.read().selectExpr("file_path", "false", "NULL", "NULL")
        )
        return records_df.groupBy("file_path").agg(
            expr("count_if(valid) AS staged"),
            expr("count_if(NOT valid) AS rejected"),
            expr(f"count_if({IS_PLAY}) AS plays"),
            expr("min(ts) AS min_ts"),
            expr("max(ts) AS max_ts"),
        )


class SongplayFeed(StreamJob):
    """Joins plays to a song catalog snapshot taken at job creation, and appends them to a fact table."""

    def __init__(self, warehouse: Warehouse, catalog: DataFrame):
        super().__init__(warehouse)
        self.songplays = self.open_table(LIVE_SONGPLAYS)
        self.quarantine = self.open_table(schemas.EVENT_QUARANTINE)
        self._lookup = materialize(facts.build_catalog_lookup(catalog))

    def process(self, batch_df: DataFrame, load_no: int) -> None:
        enriched_df = facts.look_up_songs(
            plays(batch_df, *facts.FACT_REQUIRED_COLUMNS), self._lookup
        )
        _append_idempotently(
            load_no,
            (self.songplays, enriched_df.withColumn("start_time", utc_time(col("ts")))),
            (
                self.quarantine,
                quarantine_incomplete_rows(
                    plays(batch_df), facts.FACT_REQUIRED_COLUMNS
                ),
            ),
        )

    def result(self) -> DataFrame:
        return self.songplays.read()


class ResendFilter(StreamJob):
    """Deduplicates events, no matter how often or how late they are redelivered.

    Every event is stored with a hash. Each batch probes only that column, in the date partitions it affects. Events
    are compared on all columns only if their hash is already stored or repeats within the batch. These candidate
    hashes are materialized first, so Spark knows when it can broadcast them and avoid shuffling the other events.
    Full stored rows are read only from partitions with a hash match.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.events = self.open_table(DISTINCT_EVENTS)

    def process(self, batch_df: DataFrame, load_no: int) -> None:
        key_cols = {
            "event_hash": xxhash64(*schemas.EVENT_COLUMNS),
            "event_date": partition_date(col("ts")),
        }
        incoming_df = batch_df.select(*schemas.EVENT_COLUMNS).withColumns(key_cols)
        # One row per hash, plus a null-hash row per date. Dates and duplicates are stored apart from the many unique hashes.
        counts_df = incoming_df.groupingSets(
            [list(key_cols), ["event_date"]], *key_cols
        ).count()
        flagged_df = counts_df.withColumn(
            "is_single", expr("count = 1 AND event_hash IS NOT NULL")
        )
        probe_df = materialize_split(flagged_df, "is_single")
        dates_and_duplicates_df = probe_df.filter("NOT is_single")
        stored_hashes_df = self._stored_like(probe_df, dates_and_duplicates_df).select(
            *key_cols
        )
        duplicate_hashes_df = dates_and_duplicates_df.select("event_hash").dropna()
        candidate_hashes_df = materialize(
            duplicate_hashes_df.unionByName(stored_hashes_df, allowMissingColumns=True)
        )
        new_df, candidates_df = (
            incoming_df.join(candidate_hashes_df, "event_hash", how)
            for how in ("left_anti", "left_semi")
        )
        existing_df = self._stored_like(
            candidate_hashes_df, candidate_hashes_df
        ).select(*candidates_df.columns)
        self.events.append(new_df.union(candidates_df.subtract(existing_df)))

    def result(self) -> DataFrame:
        return self.events.read().select(*schemas.EVENT_COLUMNS)

    def _stored_like(self, hashes_df: DataFrame, dates_df: DataFrame) -> DataFrame:
        """Return stored events whose hash is in `hashes_df` and whose date is null or in `dates_df`."""
        dates = dates_df.agg(collect_set("event_date")).first()[0]
        stored_df = self.events.read().filter(
            date_in_filter("event_date", dates) | isnull("event_date")
        )
        return stored_df.join(hashes_df.select("event_hash"), "event_hash", "left_semi")
